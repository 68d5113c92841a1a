"""Row numbers, running aggregates and lag/lead windows over groups of any size.

A window function shuffles each group to a single task. That is fine for groups bounded by the date range,
such as a symbol's daily closes, but not for its ticks or an account's trades. This module sorts rows
globally and splits them into equal-sized blocks. Windows are evaluated per block, and a small table
carries each group's state across block boundaries.
"""

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliomark.functions.evaluation import literal_array
from foliomark.workspace import materialize, get_shuffle_partitions

ROW_INDEX_COL = "_position"
BLOCK_COL = "_block"

# Blocks are hash partitioned, so using several per task reduces skew from hash collisions.
_BLOCKS_PER_TASK = 4


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` globally into range partitions of roughly equal size.

    The source partition ID is used as a tiebreaker, so even large numbers of exact duplicates
    are spread across partitions.
    """
    order_by = [*order_by, "_origin"]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return (
        tagged_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def _add_row_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based global index ordered by ``order_by``, and the total row count."""
    index_cols = {
        "_range": F.spark_partition_id(),
        ROW_INDEX_COL: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        range_partition_and_sort(df, order_by).withColumns(index_cols)
    )
    # Only one row per partition is collected to the driver.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(ROW_INDEX_COL), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    row_index = F.col(ROW_INDEX_COL) + literal_array(offsets, "bigint")[F.col("_range")]
    return sorted_df.withColumn(ROW_INDEX_COL, row_index).drop("_range"), total_rows


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based row number ordered by ``order_by`` without shuffling to a single partition."""
    indexed_df, _ = _add_row_index(df, order_by)
    return indexed_df.withColumn(output_col, F.col(ROW_INDEX_COL) + 1).drop(
        ROW_INDEX_COL
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from the start of a group through the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | int) -> RunningAggregate:
    """Define a running sum that treats nulls as zero."""
    return RunningAggregate(F.coalesce(F.lit(value), F.lit(0)), F.sum, operator.add)


def running_product(value: Column) -> RunningAggregate:
    """Define a running product of non-null values, computed as a double."""
    return RunningAggregate(F.coalesce(value, F.lit(1.0)), F.product, operator.mul)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, sorted within each group and split into blocks of ``block_size``."""

    rows: DataFrame
    keys: tuple[str, ...]
    block_size: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Sort ``df`` and split it into blocks. The keys must not be null."""
        indexed_df, total_rows = _add_row_index(df, [*keys, *order_by])
        num_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        size = max(1, math.ceil(total_rows / num_blocks))
        return cls(
            indexed_df.withColumn(BLOCK_COL, F.floor(F.col(ROW_INDEX_COL) / size)),
            tuple(keys),
            size,
        )

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(BLOCK_COL, *self.keys).orderBy(ROW_INDEX_COL)

    @property
    def _ends_block(self) -> Column:
        return (F.col(ROW_INDEX_COL) + 1) % self.block_size == 0

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add non-window columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_neighbours(
        self, max_offset: int, build_cols: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "OrderedGroups":
        """Add window columns that look at most ``max_offset`` rows back or ahead, such as ``lag`` and ``lead``.

        Rows within ``max_offset`` of a block boundary are temporarily replicated across it to evaluate the window.
        """
        first, last = (
            F.floor((F.col(ROW_INDEX_COL) + step) / self.block_size)
            for step in (-max_offset, max_offset)
        )
        df = (
            self.rows.withColumnRenamed(BLOCK_COL, "_home")
            .withColumn(BLOCK_COL, F.explode(F.sequence(first, last)))
            .withColumns(dict(build_cols(self._in_block)))
            .filter(F.col(BLOCK_COL) == F.col("_home"))
            .drop("_home")
        )
        return replace(self, rows=df)

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates over each group, continuing across block boundaries."""
        running_window = self._in_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_cols = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
        final_cols = {
            name: F.coalesce(
                agg.combine(F.col("_carry")[name], F.col(name)), F.col(name)
            )
            for name, agg in aggregates.items()
        }
        carry_df = F.broadcast(self._carries(aggregates))
        df = self.rows.withColumns(partial_cols).join(
            carry_df, [BLOCK_COL, *self.keys], "left"
        )
        return replace(self, rows=df.withColumns(final_cols).drop("_carry"))

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per block boundary with the last group's running aggregates, keyed by the next block."""
        totals_df = self.rows.groupBy(BLOCK_COL, *self.keys).agg(
            F.bool_or(self._ends_block).alias("_reaches_cut"),
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        running_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COL)
        # Summing widens decimals. Cast back so the next addition does not lose a digit of scale.
        carry_cols = [
            agg.aggregate(F.col(name))
            .over(running_window)
            .cast(totals_df.schema[name].dataType)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        next_block = (F.col(BLOCK_COL) + 1).alias(BLOCK_COL)
        return totals_df.filter("_reaches_cut").select(
            F.struct(*carry_cols).alias("_carry"), next_block, *self.keys
        )

    def with_recurrence(
        self, output_col: str, factor: Column, term: Column
    ) -> "OrderedGroups":
        """Add the linear recurrence ``x[i] = factor * x[i - 1] + term``. ``factor`` must be 0 on a group's first row.

        Each block is solved with an initial value of 0, while tracking the coefficient of its true initial
        value at each row. The initial values are then computed sequentially from each block's last row.
        """
        is_block_start = F.col(ROW_INDEX_COL) % self.block_size == 0
        recurrence_cols = {
            "_keep": F.when(is_block_start, 0.0).otherwise(factor),
            output_col: term.cast("double"),
            "_surviving": F.when(is_block_start, factor).otherwise(0.0),
        }
        sorted_df = (
            self.rows.withColumns(recurrence_cols)
            .repartition(BLOCK_COL)
            .sortWithinPartitions(ROW_INDEX_COL)
        )
        solved_df = materialize(
            _solve_recurrences(sorted_df, "_keep", [output_col, "_surviving"])
        )
        block_ends_df = solved_df.filter(self._ends_block).select(
            BLOCK_COL, output_col, "_surviving"
        )
        initial_values = [0.0]
        for _, partial_value, coefficient in sorted(block_ends_df.collect()):
            initial_values.append(partial_value + coefficient * initial_values[-1])
        value = (
            F.col(output_col)
            + F.col("_surviving")
            * literal_array(initial_values, "double")[F.col(BLOCK_COL)]
        )
        return replace(
            self,
            rows=solved_df.withColumn(output_col, value).drop("_keep", "_surviving"),
        )

    def to_frame(self) -> DataFrame:
        """Return the DataFrame without the internal block and row index columns."""
        return self.rows.drop(BLOCK_COL, ROW_INDEX_COL)


def _solve_recurrences(
    df: DataFrame, factor_col: str, term_cols: list[str]
) -> DataFrame:
    """Replace each column in ``term_cols`` with ``x[i] = factor * x[i - 1] + term``, per partition."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = np.zeros(len(term_cols))
        for batch in batches:
            factors = np.array(batch[factor_col])
            values = np.array([batch[term_col].to_numpy() for term_col in term_cols])
            values[:, 0] += factors[0] * last_values
            # Prefix scan: each pass doubles the number of rows accumulated into each value.
            for shift in (
                1 << power for power in range((len(factors) - 1).bit_length())
            ):
                values[:, shift:] += factors[shift:] * values[:, :-shift]
                factors[shift:] = factors[shift:] * factors[:-shift]
            last_values = values[:, -1]
            solutions = dict(zip(term_cols, values, strict=True))
            columns = [
                solutions.get(column, batch[column]) for column in batch.schema.names
            ]
            yield pa.record_batch(columns, schema=batch.schema)

    return df.mapInArrow(solve_partition, df.schema)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls. Spark's built-in buffers a whole group in one task's memory."""
    non_null_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    indexed_df, _ = _add_row_index(non_null_df, [*keys, value_col])
    midpoint = (F.min(ROW_INDEX_COL) + F.max(ROW_INDEX_COL)) / 2
    midpoints_df = indexed_df.groupBy(*keys).agg(
        F.sequence(F.floor(midpoint), F.ceil(midpoint)).alias("places")
    )
    indices_df = midpoints_df.select(F.explode("places").alias(ROW_INDEX_COL))
    return (
        indexed_df.join(indices_df, ROW_INDEX_COL, "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )

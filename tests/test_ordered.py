"""Test partition-wise ranks, running aggregates and lag/lead against a sequential loop over each group."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from foliomark.operators.ordered import (
    OrderedGroups,
    exact_median,
    running_max,
    running_min,
    running_sum,
    range_partition_and_sort,
    with_global_row_number,
)
from foliomark.sources.tables import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows

_RANDOM = random.Random(7)
GROUPS = {
    key: [_RANDOM.choice([None, *range(-5, 6)]) for _ in range(size)]
    for key, size in {"a": 1, "hot": 150, "m": 2, "": 9, "z": 30}.items()
}


@pytest.fixture
def rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        {"key": key, "step": n, "value": v}
        for key, values in GROUPS.items()
        for n, v in enumerate(values)
    ]
    return create_literal_df(
        spark, records, "key string, step int, value int"
    ).repartition(3)


def test_global_row_number_is_consecutive_across_partitions(rows):
    sorted_rows = sorted(
        collect_sorted_rows(rows, "step", "key"), key=lambda row: (-row[0], row[1])
    )
    ranked_df = with_global_row_number(rows, "rank", [F.desc("step"), "key"])
    assert collect_sorted_rows(ranked_df, "rank", "step", "key") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


def test_running_aggregates_cross_partition_boundaries(rows):
    value_col = F.col("value")
    groups = OrderedGroups.of(rows, ["key"], ["step"])
    result = groups.with_running(
        total=running_sum(value_col),
        low=running_min(value_col),
        high=running_max(value_col),
    )
    expected = []
    for key, values in GROUPS.items():
        for step in range(len(values)):
            prefix = [value for value in values[: step + 1] if value is not None]
            expected.append(
                (
                    key,
                    step,
                    sum(prefix),
                    min(prefix, default=None),
                    max(prefix, default=None),
                )
            )
    assert_rows_equal(collect_sorted_rows(result.to_frame().drop("value")), expected)


@pytest.mark.parametrize("reach", [1, 30])
def test_lag_and_lead_cross_multiple_partition_boundaries(rows, reach):
    result = OrderedGroups.of(rows, ["key"], ["step"]).with_neighbours(
        reach,
        lambda window: {
            "back": F.lag("step", reach).over(window),
            "on": F.lead("step", reach).over(window),
        },
    )
    expected = [
        (
            key,
            step,
            *(
                index if 0 <= index < len(values) else None
                for index in (step - reach, step + reach)
            ),
        )
        for key, values in GROUPS.items()
        for step in range(len(values))
    ]
    assert_rows_equal(collect_sorted_rows(result.to_frame().drop("value")), expected)


def test_recurrence_crosses_partition_and_arrow_batch_boundaries(rows, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    multiplier = F.when(F.col("step") == 0, 0.0).otherwise(0.9)
    increment = F.coalesce("value", F.lit(0))
    result = OrderedGroups.of(rows, ["key"], ["step"]).with_recurrence(
        "x", multiplier, increment
    )
    expected = [
        (key, step, float(x))
        for key, values in GROUPS.items()
        for step, x in enumerate(
            accumulate((value or 0 for value in values), lambda acc, x: 0.9 * acc + x)
        )
    ]
    assert_rows_equal(
        collect_sorted_rows(result.to_frame(), "key", "step", "x"), expected
    )


def test_exact_median_skips_nulls(rows):
    non_null_groups = {
        key: [value for value in values if value is not None]
        for key, values in GROUPS.items()
    }
    expected = [
        (key, statistics.median(values))
        for key, values in non_null_groups.items()
        if values
    ]
    assert_rows_equal(
        collect_sorted_rows(exact_median(rows, ["key"], "value", "median")), expected
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        (F.col("id") * 0).alias("same")
    )
    partition_sizes_df = (
        range_partition_and_sort(duplicates_df, ["same"])
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 1_500

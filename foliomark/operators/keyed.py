"""Per-key DataFrame utilities that handle data skew, where one symbol or account has a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.workspace import materialize_as_parquet

# Maximum number of key hashes to broadcast. Larger sets use a shuffle join.
_MAX_BROADCAST_HASHES = 2**20


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order`` and numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task writes at most that many rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def skew_join(
    rows: DataFrame,
    aggregated_df: DataFrame,
    join_keys: str | list[str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``aggregated_df``, which was just aggregated by the join keys.

    Adaptive query execution splits a hot key across tasks only if both sides of a join come directly from
    a shuffle. A plain join would reuse the aggregate's partitioning and send the hot key to one task.
    The extra shuffle of the small side also lets Spark measure it before deciding whether to broadcast.
    """
    return rows.join(aggregated_df.hint("rebalance"), join_keys, how)


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows``, which have one row per key, to keys missing from the much larger ``existing_df``.

    If the batch is small enough to broadcast, Spark filters the existing keys during the scan and never
    shuffles the table. Otherwise it deduplicates them before the shuffle.
    """
    keys = list(keys)
    matched_keys = (
        existing_df.select(keys).distinct().join(rows.select(keys), keys, "left_semi")
    )
    return rows.join(matched_keys, keys, "left_anti")


def _broadcast_if_small(hashes: DataFrame) -> DataFrame:
    hashes = materialize_as_parquet(hashes)
    return F.broadcast(hashes) if hashes.count() <= _MAX_BROADCAST_HASHES else hashes


def find_candidate_matches(
    existing_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys in ``existing_df`` whose hash matches a key in ``rows``, a superset of the exact matches."""
    hashes = _broadcast_if_small(
        rows.select(F.xxhash64(*key).alias("_hash")).distinct()
    )
    return existing_df.select(*key).join(
        hashes, F.xxhash64(*key) == F.col("_hash"), "left_semi"
    )


def split_potential_duplicates(
    rows: DataFrame, keys: Sequence[Sequence[str]], *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` are all unique across ``rows`` and ``other_dfs``, and potential duplicates.

    Only key hashes are shuffled. Hash collisions count as potential duplicates, so the caller must compare
    those exactly. ``rows`` is evaluated more than once and must be deterministic.
    """
    key_hashes = [F.xxhash64(F.lit(index), *key) for index, key in enumerate(keys)]
    all_hashes = union_all(
        df.select(F.explode(F.array(*key_hashes)).alias("_hash"))
        for df in (rows, *other_dfs)
    )
    duplicate_hashes = _broadcast_if_small(
        all_hashes.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    flagged_df = rows.withColumn("_rival", F.lit(False))
    for key_hash in key_hashes:
        flagged_df = flagged_df.join(
            duplicate_hashes, key_hash == F.col("_hash"), "left"
        )
        flagged_df = flagged_df.withColumn(
            "_rival", F.col("_rival") | F.col("_hash").isNotNull()
        ).drop("_hash")
    return flagged_df.filter("NOT _rival").drop("_rival"), flagged_df.filter(
        "_rival"
    ).drop("_rival")


def global_aggregates(rows: DataFrame, /, **aggregates: Column) -> Column:
    """Aggregate all ``rows`` into a struct-valued scalar subquery, usable in another DataFrame's expressions."""
    return rows.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_name(**dfs: DataFrame) -> DataFrame:
    """Return a single row containing the row count of each named DataFrame."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs.items()
    )
    return tagged_df.agg(
        *(F.count_if(F.col("name") == name).alias(name) for name in dfs)
    )

"""Test the physical plan properties that determine whether a query scales to large, skewed tables."""

import contextlib
import io
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark import Store, workspace
from foliomark.operators import queries, returns
from foliomark.operators.keyed import skew_join
from foliomark.registry import get_builtin_queries
from foliomark.settings import DEFAULTS
from foliomark.sources.views import register_staging
from tests.comparison import collect_sorted_rows

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if query.__module__.split(".")[1] in ("operators", "quality", "sources")
}


def _get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_global_window_or_row_wise_udf(spark, small_data, name):
    plan = _get_query_plan(READ_ONLY_QUERIES[name](spark, small_data))
    assert not any(
        node in plan
        for node in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
            "TakeOrdered",
        )
    )
    lines = plan.splitlines()
    single_partition_nodes = [
        parent
        for parent, line in zip(lines, lines[1:], strict=False)
        if "Exchange SinglePartition" in line
    ]
    assert all("Aggregate" in node for node in single_partition_nodes)


def test_reports_push_down_freshness_filter_and_prune_ticks_before_shuffle(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = _get_query_plan(queries.portfolio_totals(spark, small_data))
    assert "GreaterThanOrEqual(price_timestamp,2025-06-" in plan
    assert "row_number(), 1, Partial" in plan
    assert "open_price" not in plan


def test_skew_join_lets_aqe_split_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in _get_query_plan(joined_df)


def test_returns_are_unchanged_when_price_history_exceeds_broadcast_limit(
    spark, small_data, monkeypatch
):
    broadcast_rows = collect_sorted_rows(
        queries.portfolio_daily_returns(spark, small_data)
    )
    monkeypatch.setattr(returns, "_MAX_BROADCAST_BYTES", 0)
    shuffled_df = queries.portfolio_daily_returns(spark, small_data)
    assert collect_sorted_rows(shuffled_df) == broadcast_rows
    assert "Broadcast" not in _get_query_plan(shuffled_df)


def test_staging_is_planned_quickly_with_many_shuffle_partitions(
    spark, small_data, configure
):
    configure({"spark.sql.shuffle.partitions": "4000"})
    start_time = time.monotonic()
    _get_query_plan(queries.stg_market_data(spark, small_data))
    assert time.monotonic() - start_time < 30


def test_staging_scans_ticks_twice(spark, small_data):
    assert (
        _get_query_plan(queries.stg_market_data(spark, small_data)).count("FileScan")
        == 2
    )


def test_registering_staging_views_triggers_no_spark_jobs(spark, small_data):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    register_staging(Store.scratch(spark, small_data), DEFAULTS)
    assert set(get_job_ids()) <= initial_job_ids


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)


def test_scratch_path_uses_configured_dir(spark, monkeypatch, tmp_path):
    workspace.get_checkpoint_dir(spark)
    monkeypatch.setattr(spark.conf, "get", lambda *_: str(tmp_path))
    assert workspace.scratch_path(spark, "store").startswith(str(tmp_path))

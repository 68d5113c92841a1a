"""Streaming feed monitoring: hourly price quality metrics and vendor outage detection."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import PartitionSpec, Table
from foliomark.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
    utc_hour,
    utc_month_label,
)
from foliomark.functions.money import percentage
from foliomark.operators.keyed import union_all
from foliomark.operators.staging import arrival_time
from foliomark.plans.run import Run
from foliomark.quality.checks import price_in_range, meets_threshold
from foliomark.settings import Settings
from foliomark.sources import vendor
from foliomark.sources.store import Store, get_partition_labels
from foliomark.streaming.batches import append_deduplicated, build_foreach_batch_writer

HOURLY_QUALITY = Table(
    "hourly_price_quality",
    """source string, window_start timestamp, total_records bigint, valid_records bigint,
    late_records bigint, accuracy double, passed boolean""",
    key=("source", "window_start"),
    partitioning=PartitionSpec("partition_month", "window_start", utc_month_label),
)
FAILED_CALLS = Table(
    "failed_vendor_calls",
    "response_id bigint, request_symbol string, fetched_at timestamp",
    key=("response_id",),
    partitioning=PartitionSpec("partition_month", "fetched_at", utc_month_label),
)
OUTAGES = Table(
    "vendor_outages",
    "request_symbol string, first_failure timestamp, last_failure timestamp, failure_count bigint",
    key=("request_symbol", "first_failure"),
    partitioning=PartitionSpec("partition_month", "last_failure", utc_month_label),
)


def _upsert_hourly_quality(run: Run, changed: DataFrame) -> None:
    run.store.upsert(HOURLY_QUALITY, changed, run.label("price_quality"))


def price_quality(
    ticks: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Count valid and late ticks per feed and arrival hour.

    The streaming state holds three counters per feed and hour.
    """
    is_late = (
        seconds_between("price_timestamp", arrival_time())
        > settings.freshness_hours * SECONDS_PER_HOUR
    )
    total_count = F.count("*")
    valid_count = F.count_if(price_in_range(settings))
    hourly_metrics = ticks.groupBy(
        "source", utc_hour(arrival_time()).alias("window_start")
    ).agg(
        total_count.alias("total_records"),
        valid_count.alias("valid_records"),
        F.count_if(is_late).alias("late_records"),
        percentage(valid_count, total_count).alias("accuracy"),
        meets_threshold("price_validity", valid_count, total_count).alias("passed"),
    )
    return build_foreach_batch_writer(
        hourly_metrics, store, settings, "price_quality", _upsert_hourly_quality
    ).outputMode("update")


def _aggregate_failures_by_slot(failures: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate failures per symbol and time slot. Slots are ``gap_seconds`` wide, so none spans two outages."""
    return (
        failures.groupBy(
            "request_symbol", time_bucket("fetched_at", gap_seconds).alias("slot")
        )
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            F.count("*").alias("failure_count"),
        )
        .drop("slot")
    )


def _merge_adjacent_outages(outages: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each symbol's outages that overlap or are at most ``gap_seconds`` apart.

    A symbol has at most two input rows per time slot, which bounds the window partition size.
    """
    symbol_window = Window.partitionBy("request_symbol").orderBy(
        "first_failure", "last_failure"
    )
    previous_end = F.max("last_failure").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outages.withColumn(
            "is_apart", seconds_between(previous_end, "first_failure") > gap_seconds
        )
        .withColumn("outage", F.count_if("is_apart").over(symbol_window))
        .groupBy("request_symbol", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failure_count").alias("failure_count"),
        )
    )


def feed_outages(
    responses: DataFrame,
    store: Store,
    settings: Settings,
    gap: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Sessionize each symbol's failed responses into outages, which end after ``gap`` passes without a failure.

    Late-arriving failures are still counted and may merge two outages into one.
    """
    gap_seconds = int(gap.total_seconds())

    def update_outages(run: Run, failures: DataFrame) -> None:
        new_outages = _aggregate_failures_by_slot(
            append_deduplicated(run, FAILED_CALLS, failures, "response_id"), gap_seconds
        )
        earliest_failure = failures.agg(F.min(F.unix_seconds("fetched_at"))).first()[0]
        merge_candidates = store.read_range(
            OUTAGES, since=datetime.fromtimestamp(earliest_failure, UTC) - gap
        )
        if months := get_partition_labels(
            union_all([merge_candidates, new_outages]), OUTAGES
        ):
            outages = _merge_adjacent_outages(
                union_all([store.read_partitions(OUTAGES, months), new_outages]),
                gap_seconds,
            )
            store.replace_partitions(
                OUTAGES, months, outages, run.label("feed_outages")
            )

    return build_foreach_batch_writer(
        vendor.filter_failed_calls(responses),
        store,
        settings,
        "feed_outages",
        update_outages,
    )

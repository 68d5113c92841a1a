"""Aggregate the tick stream into daily OHLC bars, updating them when late ticks arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import BY_TICK_MONTH, PartitionSpec, Table
from foliomark.functions.dates import month_label, utc_date
from foliomark.functions.money import zero_if_null, ratio
from foliomark.operators.staging import filter_in_range_ticks
from foliomark.plans.run import Run
from foliomark.settings import Settings
from foliomark.sources.store import Store
from foliomark.streaming.batches import (
    build_foreach_batch_writer,
    deduplicate_across_batches,
)

# Both tables are sorted by time, so a micro-batch reads only the row groups for the dates it contains.
PROCESSED_TICKS = Table(
    "daily_bar_ticks",
    "id string, price_timestamp timestamp",
    key=("id",),
    partitioning=BY_TICK_MONTH,
    order=("price_timestamp",),
)
# Alongside its metrics, each bar stores the state needed to merge in more ticks for the same date.
DAILY_BARS = Table(
    "daily_bars",
    """symbol string, price_date date, open_price decimal(19,4), high_price decimal(19,4),
    low_price decimal(19,4), close_price decimal(19,4), tick_count bigint, volume bigint, vwap double,
    turnover decimal(38,4), first_tick struct<price_timestamp: timestamp, id: string>,
    last_tick struct<price_timestamp: timestamp, id: string>""",
    key=("symbol", "price_date"),
    partitioning=PartitionSpec("partition_month", "price_date", month_label),
    order=("price_date", "symbol"),
)
MERGE_COLUMNS = ("turnover", "first_tick", "last_tick")


def _aggregate_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ``ticks`` into one bar per symbol and ``price_date``."""
    volume = F.greatest("volume", F.lit(0))
    sort_key = F.struct("price_timestamp", "id")
    return ticks.groupBy(*DAILY_BARS.key).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("tick_count"),
        F.sum(volume).alias("volume"),
        F.sum(F.col("price") * volume).alias("turnover"),
        F.min(sort_key).alias("first_tick"),
        F.max(sort_key).alias("last_tick"),
    )


def _merge_bars(new_bars: DataFrame, existing_bars: DataFrame) -> DataFrame:
    """Merge each of ``new_bars`` with the existing bar for the same symbol and date, if any."""
    key, old = list(DAILY_BARS.key), F.col("old")
    merged_columns = {
        "open_price": F.when(
            old.first_tick < F.col("first_tick"), old.open_price
        ).otherwise(F.col("open_price")),
        "close_price": F.when(
            old.last_tick > F.col("last_tick"), old.close_price
        ).otherwise(F.col("close_price")),
        **{name: F.least(name, old[name]) for name in ("low_price", "first_tick")},
        **{name: F.greatest(name, old[name]) for name in ("high_price", "last_tick")},
        **{
            name: F.col(name) + zero_if_null(old[name])
            for name in ("tick_count", "volume", "turnover")
        },
    }
    return (
        new_bars.join(
            existing_bars.select(*key, F.struct(*merged_columns).alias("old")),
            key,
            "left",
        )
        .withColumns(merged_columns)
        .withColumn("vwap", ratio("turnover", "volume"))
        .drop("old")
    )


def _update_bars(run: Run, ticks: DataFrame) -> None:
    ticks = deduplicate_across_batches(run, PROCESSED_TICKS, ticks).withColumn(
        "price_date", utc_date("price_timestamp")
    )
    affected_dates = ticks.select("price_date").distinct()
    months, days = affected_dates.agg(
        F.collect_set(DAILY_BARS.partitioning.value()), F.collect_set("price_date")
    ).first()
    if days:
        existing_bars = run.store.read_partitions(DAILY_BARS, months).filter(
            F.col("price_date").isin(days)
        )
        run.store.upsert(
            DAILY_BARS,
            _merge_bars(_aggregate_bars(ticks), existing_bars),
            run.label("daily_bars"),
        )


def daily_bars(ticks: DataFrame, store: Store, settings: Settings) -> DataStreamWriter:
    """Incrementally update ``daily_bars``, counting each in-range tick once and upserting only the affected bars."""
    valid_ticks = filter_in_range_ticks(ticks, settings).select(
        "id", "symbol", "price_timestamp", "price", "volume"
    )
    return build_foreach_batch_writer(
        valid_ticks, store, settings, "daily_bars", _update_bars
    )

"""Backfill entry points that replay a table from a data directory through a streaming job.

The job stops after each chunk and resumes from its checkpoint for the next. Each backfill writes to a
new scratch store in the session's checkpoint directory and returns the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import API_RESPONSES, MARKET_DATA, TRANSACTIONS_FEED, Table
from foliomark.operators.staging import arrival_time
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources.store import Store
from foliomark.sources.tables import read_table
from foliomark.streaming import bars, feed_health, ingest, positions
from foliomark.streaming.batches import replay

StreamingJob = Callable[[DataFrame, Store, Settings], DataStreamWriter]


def _arrival_order(table: Table) -> Column:
    """Return the replay ordering column: ingestion time for ticks, or the sequential key for landing tables."""
    return F.unix_seconds(arrival_time()) if table is MARKET_DATA else F.col(*table.key)


def _backfill(
    job: StreamingJob,
    history: DataFrame,
    table: Table,
    store: Store,
    settings: Settings,
) -> Store:
    replay(
        history,
        table,
        _arrival_order(table),
        lambda stream: job(stream, store, settings),
    )
    return store


def stream_price_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream deduplicated last-trade responses into an empty price table."""
    responses = read_table(spark, data_dir, API_RESPONSES)
    store = _backfill(
        ingest.price_ingest, responses, API_RESPONSES, Store.scratch(spark), settings
    )
    ticks = store.read(ingest.STREAMED_TICKS)
    return ticks.select(
        "response_id", "symbol", "price", "volume", "price_timestamp", "source"
    )


def stream_transactions_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the broker's trades and amendments into the trade table, keeping the latest version of each trade."""
    feed = read_table(spark, data_dir, TRANSACTIONS_FEED)
    store = Store.scratch(spark, data_dir)
    _backfill(ingest.transactions_upsert, feed, TRANSACTIONS_FEED, store, settings)
    return store.read(ingest.STREAMED_TRANSACTIONS).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "symbol",
        "action",
        "shares",
        "price",
        "fees",
        "record_id",
        (~F.col("created_by_stream").eqNullSafe(True)).alias("was_stored"),
    )


def stream_portfolio_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream ticks and value every active holding at its latest price."""
    ticks = read_table(spark, data_dir, MARKET_DATA)
    store = Store.scratch(spark, data_dir)
    return _backfill(
        positions.portfolio_summary, ticks, MARKET_DATA, store, settings
    ).read(positions.LIVE_SUMMARY)


def stream_loss_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream ticks and alert once for each position that a fresh tick prices 20% or more below cost."""
    ticks = read_table(spark, data_dir, MARKET_DATA)
    store = Store.scratch(spark, data_dir)
    _backfill(positions.loss_alerts, ticks, MARKET_DATA, store, settings)
    return store.read(positions.LOSS_ALERTS).drop("breach_tick_id")


def stream_daily_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream ticks into daily open-high-low-close bars."""
    ticks = read_table(spark, data_dir, MARKET_DATA)
    store = _backfill(
        bars.daily_bars, ticks, MARKET_DATA, Store.scratch(spark), settings
    )
    return store.read(bars.DAILY_BARS).drop(*bars.MERGE_COLUMNS)


def stream_price_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream ticks into hourly validity and lateness metrics for each feed."""
    ticks = read_table(spark, data_dir, MARKET_DATA)
    store = _backfill(
        feed_health.price_quality, ticks, MARKET_DATA, Store.scratch(spark), settings
    )
    return store.read(feed_health.HOURLY_QUALITY)


def stream_feed_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream vendor responses and group each symbol's failures into outages."""
    responses = read_table(spark, data_dir, API_RESPONSES)
    store = _backfill(
        feed_health.feed_outages,
        responses,
        API_RESPONSES,
        Store.scratch(spark),
        settings,
    )
    return store.read(feed_health.OUTAGES)

"""Built-in data quality reports over a directory of input tables. The jobs that persist results are in ``plans``."""

from pyspark.sql import DataFrame, SparkSession

from foliomark.catalog import (
    BENCHMARK_DATA,
    CHECK_LOG,
    HOLDINGS,
    HOLDINGS_FEED,
    MARKET_DATA,
    RUN_LOG,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
)
from foliomark.operators.staging import is_in_date_range
from foliomark.quality import checks, constraints, monitoring, price_audit
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources.tables import missing_columns, read_table, table_path


def _read_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the check log with the schema it was written with, so that reports show its counts unchanged."""
    return spark.read.parquet(table_path(data_dir, CHECK_LOG))


def market_data_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the market data freshness check and return its detailed result."""
    return checks.market_data_freshness(
        read_table(spark, data_dir, MARKET_DATA), settings
    )


def price_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the price validity check and return its detailed result."""
    return checks.price_validity(read_table(spark, data_dir, MARKET_DATA), settings)


def portfolio_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the portfolio consistency check and return its detailed result."""
    return checks.portfolio_consistency(read_table(spark, data_dir, HOLDINGS))


def transaction_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the transaction integrity check and return its detailed result."""
    return checks.transaction_integrity(
        read_table(spark, data_dir, TRANSACTIONS), settings
    )


def data_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the data completeness check and return its detailed result."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (MARKET_DATA, HOLDINGS, TRANSACTIONS)
    )
    return checks.data_completeness(*tables, settings)


def validate_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each account's batch in the holdings feed is valid and can replace its existing rows."""
    feed = read_table(spark, data_dir, HOLDINGS_FEED)
    missing = missing_columns(spark, data_dir, HOLDINGS_FEED)
    return constraints.validate_batches(
        feed, "account_id", constraints.spoils_holdings_batch(), missing
    )


def validate_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the recent trades in each batch of the trade feed are valid and can be appended."""
    feed = read_table(spark, data_dir, TRANSACTIONS_FEED)
    missing = missing_columns(spark, data_dir, TRANSACTIONS_FEED)
    recent_trades = feed.filter(
        is_in_date_range(settings.recent_trades_start, settings.today)
    )
    return constraints.validate_batches(
        recent_trades, "batch_id", constraints.spoils_trade_batch(), missing
    )


def quality_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent check results, labelled for display and ranked newest first."""
    return monitoring.quality_history(_read_check_log(spark, data_dir), settings)


def latest_quality_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each check's latest result and recent mean accuracy."""
    return monitoring.get_latest_results(_read_check_log(spark, data_dir), settings)


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of each check into incidents, with their recovery time."""
    return monitoring.quality_incidents(read_table(spark, data_dir, CHECK_LOG))


def run_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily health metrics for each job's tasks from the run log."""
    return monitoring.run_health(read_table(spark, data_dir, RUN_LOG), settings)


def quality_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the freshness and price validity checks for each past day, using the ticks stored by then."""
    return price_audit.quality_replay(
        read_table(spark, data_dir, MARKET_DATA), settings
    )


def price_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trading days missing from each symbol's history, as date ranges to backfill."""
    ticks = read_table(spark, data_dir, MARKET_DATA)
    benchmark = read_table(spark, data_dir, BENCHMARK_DATA)
    return price_audit.price_gaps(ticks, benchmark, settings)


def price_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find prices that pass the range check but are outliers relative to neighbouring ticks."""
    return price_audit.price_spikes(read_table(spark, data_dir, MARKET_DATA), settings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price distribution per year, for tuning the valid price range."""
    return price_audit.price_quantiles(read_table(spark, data_dir, MARKET_DATA))

"""Predefined jobs that run against a directory of input tables.

Each job runs on a scratch store in the session's shared directory, seeded from those tables, and returns its
output. The input directory is never modified. To persist a store, call the underlying jobs or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomark import catalog
from foliomark.catalog import (
    API_RESPONSES,
    BROKER_FILES,
    HOLDINGS,
    HOLDINGS_FEED,
    MARKET_DATA,
    MART,
    RUN_LOG,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Table,
)
from foliomark.operators import activity, staging
from foliomark.operators.keyed import count_rows_by_name, global_aggregates, union_all
from foliomark.plans import (
    bootstrap,
    csv_import,
    loads,
    price_history,
    refresh,
    validation,
)
from foliomark.plans.run import Run
from foliomark.quality import checks, constraints
from foliomark.quality.rules import violations
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources import vendor
from foliomark.sources.tables import read_table
from foliomark.workspace import run_concurrently

_METADATA_COLUMNS = ("id", "source", "created_at", "updated_at")


def daily_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekday pipeline on the landed feeds and return the mart, which is empty if the run stopped early."""
    run = Run.scratch(spark, settings, data_dir)
    outcome = refresh.daily_refresh(run, landing=data_dir)
    return run.store.read(MART).withColumn(
        "overall_score", F.lit(outcome.overall_score).cast("double")
    )


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test recovery: stop the daily refresh after the price load, resume it, and return row counts per table."""
    run = Run.scratch(spark, settings, data_dir)
    tables = (MARKET_DATA, HOLDINGS, TRANSACTIONS, catalog.CHECK_LOG, RUN_LOG, MART)
    snapshots = {table.name: run.store.read(table) for table in tables}
    refresh.daily_refresh(run, landing=data_dir, stop_after="prices")
    refresh.daily_refresh(run, landing=data_dir)
    counts = union_all(
        count_rows_by_name(
            rows_before=snapshots[table.name], rows_after=run.store.read(table)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )
    summary = run.store.rows_written(RUN_LOG, run.label(refresh.JOB_NAME))
    records_processed = global_aggregates(summary, records=F.sum("records_processed"))[
        "records"
    ]
    return counts.withColumn(
        "records_processed",
        F.when(F.col("table_name") == RUN_LOG.name, records_processed),
    )


def simple_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the mart directly from the raw tables, using each symbol's latest price."""
    return refresh.simple_refresh(Run.scratch(spark, settings, data_dir))


def portfolio_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the mart of valid positions valued at fresh prices, with P&L, allocation and labels."""
    return refresh.build_mart(Run.scratch(spark, settings, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the mart, write the dashboard datasets from it, and return the headline metrics."""
    run = Run.scratch(spark, settings, data_dir)
    refresh.build_mart(run)
    return refresh.refresh_dashboard(run)


def market_data_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new last-trade ticks for held symbols to the price table, and return them."""
    run = Run.scratch(spark, settings, data_dir)
    ticks = loads.load_prices(run, read_table(spark, data_dir, API_RESPONSES)).rows
    return ticks.select(
        *MARKET_DATA.key, "price", "volume", "close_price", "adjusted_close", "source"
    )


def holdings_replace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace the stored holdings with the broker's snapshot, and return them with their origin."""
    run = Run.scratch(spark, settings, data_dir)
    loads.replace_holdings(run, read_table(spark, data_dir, HOLDINGS_FEED))
    return (
        run.store.read(loads.REPLACED_HOLDINGS)
        .drop(*_METADATA_COLUMNS)
        .fillna({"origin": "stored"})
    )


def holdings_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the holdings feed into the stored table without deleting rows, and report each change."""
    run = Run.scratch(spark, settings, data_dir)
    merged = loads.upsert_holdings(run, read_table(spark, data_dir, HOLDINGS_FEED))
    return merged.select(*HOLDINGS.key, *loads.POSITION_FIELDS, "updated_at", "change")


def transactions_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the recent trades that are not stored yet, and return them."""
    run = Run.scratch(spark, settings, data_dir)
    return loads.append_transactions(
        run, read_table(spark, data_dir, TRANSACTIONS_FEED)
    ).rows.drop(*_METADATA_COLUMNS)


def _select_import_columns(imported: DataFrame) -> DataFrame:
    key_columns = ["file_id", "record_no"]
    return imported.select(
        *key_columns, *imported.drop(*key_columns, *_METADATA_COLUMNS).columns
    )


def holdings_csv_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Import broker holdings files, and return the typed positions."""
    files = read_table(spark, data_dir, BROKER_FILES)
    return _select_import_columns(
        csv_import.import_holdings(Run.scratch(spark, settings), files)
    )


def transactions_csv_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Import broker trade files, and return the typed trades with their total amounts."""
    files = read_table(spark, data_dir, BROKER_FILES)
    trades = csv_import.import_transactions(Run.scratch(spark, settings), files)
    return _select_import_columns(trades.drop("exchange", "settlement_date"))


def holdings_csv_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each account's stored positions with those from its latest valid file, and return the holdings."""
    files = read_table(spark, data_dir, BROKER_FILES)
    return csv_import.load_holdings(Run.scratch(spark, settings, data_dir), files).drop(
        *_METADATA_COLUMNS
    )


def transactions_csv_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append recent trades from broker files to the transactions table, deriving any missing IDs."""
    files = read_table(spark, data_dir, BROKER_FILES)
    return csv_import.load_transactions(
        Run.scratch(spark, settings, data_dir), files
    ).drop(*_METADATA_COLUMNS)


def split_adjusted_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each position's open lots, adjusted for splits and transfers, and quarantine splits with no ratio."""
    split_terms = read_table(spark, data_dir, catalog.SPLIT_TERMS)
    return refresh.rebuild_lots(Run.scratch(spark, settings, data_dir), split_terms)


def historical_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the landed daily bars into the price table, month by month, and report the outcome for each bar."""
    run = Run.scratch(spark, settings, data_dir)
    return price_history.backfill(run, read_table(spark, data_dir, API_RESPONSES))


def tick_compaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the price table by symbol and timestamp, and report each tick's duplicates and conflicts."""
    ticks = price_history.compact(Run.scratch(spark, settings, data_dir))
    return ticks.select(
        *MARKET_DATA.key, "id", "price", "volume", "copies", "conflicting"
    )


def price_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive ticks older than the lookback window, and return live and archived tick counts per month."""
    return price_history.archive(Run.scratch(spark, settings, data_dir))


def store_keyed_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Seed a store with rows created before this month, then append all rows and report the outcome."""
    seed_run = Run.scratch(spark, settings)
    bootstrap.append_export(
        seed_run, data_dir, created_before=settings.midnight().replace(day=1)
    )
    return bootstrap.append_export(Run(seed_run.store, settings), data_dir)


def store_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create a store, migrate existing rows subject to the tables' value constraints, and return row counts."""
    return bootstrap.bootstrap(Run.scratch(spark, settings), source=data_dir)


def partition_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Partition prices and benchmark prices by UTC year, and summarize each partition."""
    run = Run.scratch(spark, settings, data_dir)
    return union_all(
        bootstrap.write_yearly_partitions(run, table)
        for table in (MARKET_DATA, catalog.BENCHMARK_DATA)
    )


def partition_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load ticks that arrived before this month, then the rest, and summarize changes per monthly partition."""
    run = Run.scratch(spark, settings)
    ticks = read_table(spark, data_dir, MARKET_DATA)
    cutoff = settings.midnight().replace(day=1)
    initial_load = bootstrap.append_arrivals(run, ticks, before=cutoff)
    return bootstrap.summarize_partition_changes(
        initial_load, bootstrap.append_arrivals(run, ticks, since=cutoff)
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run and log the five scored checks, and return each result with the quality gate decision."""
    return validation.score_quality(Run.scratch(spark, settings, data_dir))


def quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the refresh quality gate on the input tables without writing to the check log."""
    standard_checks = validation.build_standard_checks(
        Run.scratch(spark, settings, data_dir)
    )
    return checks.quality_gate(checks.run_checks(spark, standard_checks), settings)


def raw_data_checkpoint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the rule suites for recent prices, active holdings and recent trades, and store the results."""
    return validation.validate_recent_data(Run.scratch(spark, settings, data_dir)).drop(
        "run_name"
    )


def quality_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record one audit row per rule suite, with its success rate."""
    run = Run.scratch(spark, settings, data_dir)
    return validation.record_audit(run, validation.validate_recent_data(run)).select(
        "data_asset_name",
        "expectation_suite_name",
        "run_id",
        "success",
        "evaluated_expectations",
        "successful_expectations",
        "success_percent",
        "failed_rules",
        "audit_timestamp",
    )


def source_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full-table source tests for nulls, keys, ranges and allowed values."""
    return validation.run_source_tests(Run.scratch(spark, settings, data_dir))


def source_test_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the rows and keys that failed each source test, for manual remediation."""
    return validation.store_source_test_failures(
        Run.scratch(spark, settings, data_dir)
    ).drop("test_id")


def payload_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine unusable vendor responses with their bodies, and return the rejection reason for each."""
    run = Run.scratch(spark, settings)
    responses = read_table(spark, data_dir, API_RESPONSES)
    quarantine_table = run.quarantine(
        "screen", "responses", vendor.get_rejected_responses(vendor.parse(responses))
    )
    return run.store.read(quarantine_table).select(
        "response_id", "endpoint", "request_symbol", "reason", "message"
    )


def row_constraints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate incoming trades against the transactions table's constraints, and return every violation."""
    feed = read_table(spark, data_dir, TRANSACTIONS_FEED)
    rules = constraints.declared_rules(TRANSACTIONS, settings, feed.columns)
    flagged = constraints.flag_invalid_rows(feed, rules)
    _, rejected = loads.write_accepted_and_rejected(
        Run.scratch(spark, settings), TRANSACTIONS_FEED, flagged
    )
    return rejected.select("record_id", F.inline(violations(rules))).select(
        "record_id", "column_name", "rule"
    )


def key_constraints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the holdings and transactions feeds against their tables' unique keys, and return each row's status."""
    run = Run.scratch(spark, settings, data_dir)

    def check_keys(feed: Table, target: Table) -> DataFrame:
        flagged = constraints.flag_key_violations(
            read_table(spark, data_dir, feed), run.store.read(target), target.key
        )
        status = F.coalesce("reason", F.lit("accepted")).alias("verdict")
        results = union_all(loads.write_accepted_and_rejected(run, feed, flagged))
        return results.select(
            F.lit(feed.name).alias("feed"), "record_id", status, "first_record_id"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: check_keys(HOLDINGS_FEED, HOLDINGS),
            lambda: check_keys(TRANSACTIONS_FEED, TRANSACTIONS),
        )
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store monthly sketches of each symbol's trading accounts, and use them to estimate active accounts per period."""
    trades = staging.filter_executed_trades(
        read_table(spark, data_dir, TRANSACTIONS), settings
    )
    sketches = Run.scratch(spark, settings).publish(
        "monthly_account_activity", activity.aggregate_monthly_activity(trades)
    )
    return activity.estimate_active_accounts(sketches)

"""Data quality jobs that run checks and rule suites against a store and record the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import (
    AUDIT_LOG,
    CHECK_LOG,
    HOLDINGS,
    MARKET_DATA,
    STORED_TABLES,
    TRANSACTIONS,
    PartitionSpec,
    Table,
)
from foliomark.functions.money import zero_if_null
from foliomark.operators.keyed import global_aggregates, union_all
from foliomark.plans.run import Run
from foliomark.quality import checks, suites
from foliomark.quality.checks import Check
from foliomark.quality.rules import Suite
from foliomark.sources.tables import prepare_for_insert

logger = logging.getLogger(__name__)

VALIDATION_RESULTS = Table(
    "validation_results",
    """run_name string, table_name string, rule string, column_name string, element_count bigint,
    unexpected_count bigint, success boolean""",
)
TEST_FAILURES = Table(
    "source_test_failures",
    "test_id string, table_name string, test string, column_name string, row_id string, row_count bigint",
    partitioning=PartitionSpec("partition_test", "test_id", lambda test_id: test_id),
)

_TABLES = {table.name: table for table in STORED_TABLES}


def get_max_id(run: Run, log_table: Table) -> Column:
    """Return the maximum ID in a log table, or 0 if it is empty."""
    return global_aggregates(run.store.read(log_table), id=zero_if_null(F.max("id")))[
        "id"
    ]


def build_standard_checks(run: Run) -> list[Check]:
    """Build the five scored checks for the run's store. They read only the partitions they need."""
    store, settings = run.store, run.settings

    def read_ticks() -> DataFrame:
        return store.read_range(
            MARKET_DATA, since=settings.midnight(checks.FRESHNESS_WINDOW_DAYS)
        )

    def read_trades() -> DataFrame:
        return store.read_range(
            TRANSACTIONS, since=settings.midnight(years_ago=1).date()
        )

    def read_holdings() -> DataFrame:
        return store.read(HOLDINGS)

    return [
        Check(
            "market_data_freshness",
            MARKET_DATA.name,
            lambda: checks.market_data_freshness(read_ticks(), settings),
        ),
        Check(
            "price_validity",
            MARKET_DATA.name,
            lambda: checks.price_validity(read_ticks(), settings),
        ),
        Check(
            "portfolio_consistency",
            HOLDINGS.name,
            lambda: checks.portfolio_consistency(read_holdings()),
        ),
        Check(
            "transaction_integrity",
            TRANSACTIONS.name,
            lambda: checks.transaction_integrity(read_trades(), settings),
        ),
        Check(
            "data_completeness",
            "all_tables",
            lambda: checks.data_completeness(
                read_ticks(), read_holdings(), read_trades(), settings
            ),
        ),
    ]


def score_quality(
    run: Run,
    quality_checks: Sequence[Check] | None = None,
    task_id: str = "score_quality",
) -> DataFrame:
    """Run the scored checks, log each once per run, and return the scorecard."""
    quality_checks = quality_checks or build_standard_checks(run)
    results = checks.run_checks(run.spark, quality_checks)
    id_offset = F.array_position(
        F.lit([check.name for check in quality_checks]), F.col("check_name")
    )
    entries = results.withColumns(
        {
            "id": get_max_id(run, CHECK_LOG) + id_offset,
            "check_result": F.col("passed"),
            "accuracy_percentage": F.col("accuracy"),
            "check_timestamp": F.lit(run.settings.as_of),
            "dag_run_id": F.lit(run.run_id),
            "task_id": F.lit(task_id),
        }
    )
    run.store.append(CHECK_LOG, entries.coalesce(1), run.label(task_id))
    return checks.build_scorecard(results, run.settings)


def _read_suite_input(run: Run, suite: Suite) -> DataFrame:
    table = _TABLES[suite.table_name]
    return (
        run.store.read_range(table, suite.since)
        if suite.since
        else run.store.read(table)
    )


def validate_recent_data(
    run: Run, rule_suites: Sequence[Suite] | None = None
) -> DataFrame:
    """Evaluate the suites for recent data, store the results under the validation run name, and return them."""
    rule_suites = rule_suites or suites.recent_data_suites(run.settings)
    results = union_all(
        suite.evaluate(_read_suite_input(run, suite)) for suite in rule_suites
    )
    label = run.label("validate")
    with_run_name = results.withColumn(
        "run_name", F.lit(suites.validation_run_name(run.settings))
    )
    run.store.append(VALIDATION_RESULTS, with_run_name, label)
    return run.store.rows_written(VALIDATION_RESULTS, label)


def record_audit(run: Run, results: DataFrame, task_id: str = "audit") -> DataFrame:
    """Append one audit row per suite in the ``validate_recent_data`` results, and return those rows."""
    entries = suites.build_audit_summary(results).withColumns(
        {
            "run_id": F.lit(suites.validation_run_name(run.settings)),
            "audit_timestamp": F.lit(run.settings.as_of),
            "dag_run_id": F.lit(run.run_id),
            "task_id": F.lit(task_id),
        }
    )
    run.store.append(
        AUDIT_LOG,
        prepare_for_insert(entries, AUDIT_LOG, run.settings.as_of),
        run.label(task_id),
    )
    return run.store.rows_written(AUDIT_LOG, run.label(task_id))


def run_source_tests(run: Run, rule_suites: Sequence[Suite] | None = None) -> DataFrame:
    """Count the failures of each full-table source test. Failures are reported as warnings, never errors."""
    results = union_all(
        suite.evaluate(_read_suite_input(run, suite))
        for suite in rule_suites or suites.source_suites()
    )
    return results.select(
        "table_name",
        F.col("rule").alias("test"),
        "column_name",
        F.col("failure_count").alias("failures"),
        F.when(F.col("success"), "pass").otherwise("warn").alias("status"),
    )


def store_source_test_failures(
    run: Run, rule_suites: Sequence[Suite] | None = None
) -> DataFrame:
    """Overwrite the stored source test failures, partitioned by test, and return them."""
    results = union_all(
        suite.failures(_read_suite_input(run, suite))
        for suite in rule_suites or suites.source_suites()
    )
    test_id = F.concat_ws(".", "table_name", "rule", "column_name")
    failures = results.withColumns({"test_id": test_id, "test": F.col("rule")})
    run.store.write(TEST_FAILURES, failures, "replace", run.label("test_sources"))
    return run.store.read(TEST_FAILURES)


def log_failure_warnings(failures: DataFrame) -> None:
    """Log one warning for each test that has stored failures."""
    for test_id, count in sorted(failures.groupBy("test_id").count().collect()):
        logger.warning("source test %s has %d failures", test_id, count)

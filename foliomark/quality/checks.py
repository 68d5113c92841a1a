"""The five scored data quality checks, and the quality gate that determines whether a refresh can proceed.

Each check is a single aggregation that returns one row: ``check_name``, ``passed``, ``accuracy`` and its metrics.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomark.catalog import CORE_ACTIONS
from foliomark.functions.labels import LARGE_POSITION_COST
from foliomark.functions.money import gross_amount, mean, zero_if_null, percentage
from foliomark.operators.keyed import count_rows_by_name, global_aggregates
from foliomark.operators.staging import (
    filter_active_holdings,
    is_in_date_range,
    is_fresh,
)
from foliomark.settings import Settings
from foliomark.sources.tables import create_literal_df
from foliomark.workspace import run_concurrently

logger = logging.getLogger(__name__)

# Minimum accuracy, in percent, required for each check to pass.
PASS_THRESHOLDS = {
    "market_data_freshness": 95,
    "price_validity": 99,
    "portfolio_consistency": 99,
    "transaction_integrity": 98,
    "data_completeness": 66,
}
# Lookback windows for the two price checks, in days before today.
FRESHNESS_WINDOW_DAYS = 2
VALIDITY_WINDOW_DAYS = 1

_RESULT_SCHEMA = """check_name string, table_name string, accuracy double, passed boolean,
    total_records bigint, error_details string"""


def meets_threshold(
    check_name: str, passed_count: Column, total_count: Column
) -> Column:
    """Return whether the pass rate meets the check's threshold. A ``total_count`` of zero fails the check."""
    return (total_count > 0) & (
        passed_count * 100 >= total_count * PASS_THRESHOLDS[check_name]
    )


def price_in_range(settings: Settings) -> Column:
    """Return whether a price is within the configured bounds. Unlike in staging, both bounds are inclusive."""
    return F.col("price").between(settings.min_price, settings.max_price)


def _with_check_score(
    name: str, metrics: DataFrame, passed_count: Column, total_count: Column
) -> DataFrame:
    return metrics.select(
        F.lit(name).alias("check_name"),
        meets_threshold(name, passed_count, total_count).alias("passed"),
        percentage(passed_count, total_count).alias("accuracy"),
        "*",
    )


def _filter_ticks_since(
    ticks: DataFrame, settings: Settings, days_ago: int
) -> DataFrame:
    return ticks.filter(F.col("price_timestamp") >= settings.midnight(days_ago))


def market_data_freshness(
    ticks: DataFrame, settings: Settings, window_days: int = FRESHNESS_WINDOW_DAYS
) -> DataFrame:
    """Score the percentage of ticks in the lookback window that are fresh."""
    metrics = _filter_ticks_since(ticks, settings, window_days).agg(
        F.count("*").alias("total_records"),
        F.count_if(is_fresh(settings)).alias("fresh_records"),
        F.lit(settings.freshness_hours).alias("threshold_hours"),
    )
    return _with_check_score(
        "market_data_freshness", metrics, F.col("fresh_records"), F.col("total_records")
    )


def price_validity(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Score the percentage of prices since yesterday that are in range. Statistics include out-of-range prices."""
    metrics = _filter_ticks_since(ticks, settings, VALIDITY_WINDOW_DAYS).agg(
        F.count("*").alias("total_records"),
        F.count_if(price_in_range(settings)).alias("valid_records"),
        F.count_if(F.col("price") <= 0).alias("zero_negative_prices"),
        zero_if_null(mean("price")).alias("avg_price"),
        zero_if_null(F.min("price")).alias("min_price"),
        zero_if_null(F.max("price")).alias("max_price"),
    )
    return _with_check_score(
        "price_validity", metrics, F.col("valid_records"), F.col("total_records")
    )


def portfolio_consistency(holdings: DataFrame) -> DataFrame:
    """Check that each active holding has positive shares and a positive cost, and count large positions."""
    metrics = filter_active_holdings(holdings).agg(
        F.count("*").alias("total_holdings"),
        F.count_distinct("symbol").alias("unique_symbols"),
        F.count_if(gross_amount(price="avg_cost") > LARGE_POSITION_COST).alias(
            "large_positions"
        ),
        F.count_if(F.col("shares") <= 0).alias("negative_shares"),
        F.count_if(F.col("avg_cost") <= 0).alias("negative_costs"),
    )
    total_count = 2 * F.col("total_holdings")
    passed_count = total_count - F.col("negative_shares") - F.col("negative_costs")
    return _with_check_score(
        "portfolio_consistency", metrics, passed_count, total_count
    )


def transaction_integrity(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Validate the action, shares, price and date of each trade from the last year."""
    rules = {
        "valid_actions": F.col("action").isin(*CORE_ACTIONS),
        "positive_shares": F.col("shares") > 0,
        "positive_prices": F.col("price") > 0,
        "valid_dates": is_in_date_range(end=settings.today),
    }
    metrics = transactions.filter(
        is_in_date_range(settings.midnight(years_ago=1).date())
    ).agg(
        F.count("*").alias("total_transactions"),
        *(F.count_if(condition).alias(name) for name, condition in rules.items()),
    )
    passed_count = sum(F.col(name) for name in rules)
    return _with_check_score(
        "transaction_integrity",
        metrics,
        passed_count,
        len(rules) * F.col("total_transactions"),
    )


def data_completeness(
    ticks: DataFrame, holdings: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Check that each raw table has its minimum number of current rows. A month without trades is allowed."""
    requirements = {
        "market_data_count": (_filter_ticks_since(ticks, settings, 0), 1),
        "holdings_count": (filter_active_holdings(holdings), 1),
        "transactions_count": (
            transactions.filter(is_in_date_range(settings.recent_trades_start)),
            0,
        ),
    }
    metrics = count_rows_by_name(**{name: df for name, (df, _) in requirements.items()})
    passed_count = sum(
        (F.col(name) >= min_rows).cast("int")
        for name, (_, min_rows) in requirements.items()
    )
    return _with_check_score(
        "data_completeness", metrics, passed_count, F.lit(len(requirements))
    )


@dataclass(frozen=True)
class Check:
    """A scored check definition. ``evaluate`` builds its single-row result."""

    name: str
    table_name: str
    evaluate: Callable[[], DataFrame]


def _evaluate_check(check: Check) -> dict[str, object]:
    result = {"passed": False, "accuracy": 0.0, "total_records": 0, "error_details": ""}
    try:
        result |= check.evaluate().first().asDict()
    except Exception as error:
        logger.exception("check %s could not be evaluated", check.name)
        result["error_details"] = str(error)
    return result | {"check_name": check.name, "table_name": check.table_name}


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Run the checks concurrently. A check that raises fails with its error message, without affecting the others."""
    results = run_concurrently(
        spark, *(partial(_evaluate_check, check) for check in checks)
    )
    return create_literal_df(spark, results, _RESULT_SCHEMA)


def _gate_metrics(settings: Settings) -> dict[str, Column]:
    score = percentage(F.count_if("passed"), F.count("*"))
    return {"overall_score": score, "gate_passed": score >= settings.gate_score}


def quality_gate(results: DataFrame, settings: Settings) -> DataFrame:
    """Summarize ``run_checks`` results in one row. The score is the percentage of checks passed, not their accuracy."""
    return results.agg(
        F.count("*").alias("total_checks"),
        F.count_if("passed").alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        *(metric.alias(name) for name, metric in _gate_metrics(settings).items()),
    )


def build_scorecard(results: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``run_checks`` result with the overall score and the quality gate decision."""
    with_gate = results.withColumn(
        "gate", global_aggregates(results, **_gate_metrics(settings))
    )
    return with_gate.select(
        "check_name", "table_name", "accuracy", "passed", "total_records", "gate.*"
    )

"""Standard rule suites and the audit summary of their results."""

from datetime import UTC

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import (
    ALL_ACTIONS,
    CHECK_LOG,
    CORE_ACTIONS,
    HOLDINGS,
    MARKET_DATA,
    TRANSACTIONS,
)
from foliomark.operators.staging import is_in_date_range
from foliomark.quality.constraints import STORABLE_PRICE_RANGE
from foliomark.quality.rules import (
    Rule,
    Suite,
    between,
    in_set,
    matches,
    not_null,
    of_type,
    parseable,
    row_count,
    unique,
)
from foliomark.settings import Settings


def recent_data_suites(settings: Settings) -> list[Suite]:
    """Return the suites that validate prices since yesterday, active holdings and recent trades."""
    price_rules = [
        row_count(1, 10_000),
        not_null("symbol"),
        not_null("price"),
        between("price", *STORABLE_PRICE_RANGE),
        of_type("price_timestamp", "timestamp"),
        parseable("price_timestamp"),
    ]
    holdings_rules = [
        row_count(1, 1_000),
        not_null("symbol"),
        not_null("shares"),
        between("shares", 0),
        between("avg_cost", *STORABLE_PRICE_RANGE),
        matches("symbol", "[A-Z]{1,5}"),
    ]
    trade_rules = [
        not_null("transaction_id"),
        unique("transaction_id"),
        in_set("action", ALL_ACTIONS),
        between("shares", 0),
        between("price", *STORABLE_PRICE_RANGE),
    ]
    yesterday = settings.midnight(days_ago=1)
    trades_start = settings.recent_trades_start
    return [
        Suite(
            MARKET_DATA.name,
            price_rules,
            scope=F.col("price_timestamp") >= yesterday,
            since=yesterday,
        ),
        Suite(HOLDINGS.name, holdings_rules, scope=F.col("shares") > 0),
        Suite(
            TRANSACTIONS.name,
            trade_rules,
            scope=is_in_date_range(trades_start),
            since=trades_start,
        ),
    ]


def _id_and_not_null_rules(*columns: str) -> list[Rule]:
    return [not_null("id"), unique("id"), *map(not_null, columns)]


def _accepted_range(column: str, max_value: int | None = None) -> Rule:
    return between(column, 0, max_value, name="accepted_range")


def source_suites() -> list[Suite]:
    """Return the full-table suites for the raw tables and the check log."""
    price_rules = [
        *_id_and_not_null_rules("symbol", "price", "price_timestamp"),
        _accepted_range("price", 50_000),
        unique("symbol", "price_timestamp"),
    ]
    holdings_rules = [
        *_id_and_not_null_rules("symbol", "shares", "avg_cost"),
        _accepted_range("shares"),
        _accepted_range("avg_cost"),
        unique("account_id", "symbol"),
    ]
    trade_rules = [
        *_id_and_not_null_rules(
            "transaction_date", "symbol", "action", "shares", "price"
        ),
        in_set("action", CORE_ACTIONS, name="accepted_values"),
        _accepted_range("shares"),
        _accepted_range("price"),
    ]
    return [
        Suite(MARKET_DATA.name, price_rules),
        Suite(HOLDINGS.name, holdings_rules),
        Suite(TRANSACTIONS.name, trade_rules),
        Suite(
            CHECK_LOG.name,
            _id_and_not_null_rules("table_name", "check_name", "check_result"),
        ),
    ]


def validation_run_name(settings: Settings) -> str:
    """Return the run name under which the validation results for recent data are stored."""
    return f"{settings.as_of.astimezone(UTC):%Y%m%d-%H%M%S}-raw-data-validation"


def build_audit_summary(results: DataFrame) -> DataFrame:
    """Aggregate ``Suite.evaluate`` output to one row per suite: success rate, failed rules and all results as JSON."""
    evaluated_count = F.count("*").cast("int")
    success_count = F.count_if("success").cast("int")
    failed_rule = F.when(~F.col("success"), F.concat_ws(":", "rule", "column_name"))
    rule_result = F.struct(
        "rule", "column_name", "element_count", "unexpected_count", "success"
    )
    return results.groupBy(
        F.col("table_name").alias("data_asset_name"),
        F.concat("table_name", F.lit("_suite")).alias("expectation_suite_name"),
    ).agg(
        F.bool_and("success").alias("success"),
        evaluated_count.alias("evaluated_expectations"),
        success_count.alias("successful_expectations"),
        (success_count.cast("decimal(10,0)") * 100 / evaluated_count)
        .cast("decimal(5,2)")
        .alias("success_percent"),
        F.array_join(F.sort_array(F.collect_list(failed_rule)), ",").alias(
            "failed_rules"
        ),
        F.to_json(F.sort_array(F.collect_list(rule_result))).alias(
            "expectation_results"
        ),
    )

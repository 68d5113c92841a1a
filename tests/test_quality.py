"""Test boundary conditions of rules and scored checks, and the results that data quality jobs record."""

import json

from pyspark.sql import functions as F

from foliomark.catalog import CHECK_LOG, HOLDINGS, MARKET_DATA
from foliomark.plans import validation
from foliomark.plans.run import Run
from foliomark.quality import checks, rules
from foliomark.quality.rules import RowRule, Suite
from foliomark.settings import DEFAULTS
from foliomark.sources.tables import create_literal_df
from tests.builders import make_df, make_holding, make_tick
from tests.comparison import collect_sorted_rows


def test_each_rule_type_reports_expected_failure_counts(spark):
    values = [
        ("AB", 0, "2025-06-30T20:00:00Z"),
        ("AB", 5, "06/30/2025"),
        ("AB\n", 6, "soon"),
    ]
    values += [(None, None, None)] * 2
    schema = "code string, size int, time string"
    df = create_literal_df(
        spark,
        [dict(zip(("code", "size", "time"), row, strict=True)) for row in values],
        schema,
    )
    expected = {
        rules.not_null("code"): (2, 2, False),
        rules.between("size", 0, 5): (1, 1, False),
        rules.between("size", 0): (0, 0, True),
        rules.in_set("code", ["ab", "AB"]): (1, 1, False),
        rules.matches("code", "[A-Z]+"): (1, 1, False),
        rules.max_length("code", 3): (0, 0, True),
        rules.of_type("size", "int"): (0, 0, True),
        rules.of_type("time", "timestamp"): (5, 5, False),
        rules.parseable("time"): (1, 1, False),
        rules.unique("code"): (2, 1, False),
        rules.unique("size"): (0, 0, True),
        rules.unique("code", "size"): (2, 1, False),
        rules.row_count(5, 5): (None, None, True),
        rules.row_count(1, 4): (None, None, False),
    }
    result_df = (
        Suite("table", list(expected))
        .evaluate(df)
        .select("unexpected_count", "failure_count", "success")
    )
    assert [tuple(row) for row in result_df.collect()] == list(expected.values())


def test_check_passes_at_exact_threshold(spark):
    def passes_freshness_check(fresh_count: int) -> bool:
        ticks_df = make_df(
            spark,
            MARKET_DATA,
            [make_tick("A", 1, "2025-06-29 20:00")] * fresh_count
            + [make_tick("A", 1, "2025-06-28")],
        )
        return checks.market_data_freshness(ticks_df, DEFAULTS).first().passed

    assert (passes_freshness_check(19), passes_freshness_check(18)) == (True, False)


def test_check_error_is_logged_and_quality_gate_passes_with_three_successes(spark, run):
    run.store.append(MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 1)]))
    run.store.append(HOLDINGS, make_df(spark, HOLDINGS, [make_holding("A", 1, 1)]))
    broken_check = checks.Check(
        "broken",
        "nowhere",
        lambda: spark.range(1).select(F.raise_error("no such feed")),
    )
    scorecard_df = validation.score_quality(
        run, [broken_check, *validation.build_standard_checks(run)[1:]], task_id="gate"
    )
    assert set(collect_sorted_rows(scorecard_df, "overall_score", "gate_passed")) == {
        (60, True)
    }
    log = {row.check_name: row for row in run.store.read(CHECK_LOG).collect()}
    assert {(row.dag_run_id, row.task_id) for row in log.values()} == {
        (run.run_id, "gate")
    }
    assert (log["broken"].check_result, log["broken"].accuracy_percentage) == (False, 0)
    assert "no such feed" in log["broken"].error_details
    assert (
        log["price_validity"].check_result,
        log["price_validity"].error_details,
    ) == (True, "")


def test_audit_records_per_rule_results_for_extended_suite(spark, run):
    run.store.append(HOLDINGS, make_df(spark, HOLDINGS, [make_holding("A", "1.5", 1)]))
    suite = Suite(HOLDINGS.name, [rules.not_null("symbol"), rules.row_count(1, 1)])
    extended_suite = suite.extended(
        RowRule("whole", "shares", F.col("shares") == F.floor("shares"))
    )
    audit = validation.record_audit(
        run, validation.validate_recent_data(run, [extended_suite])
    ).first()
    assert (str(audit.success_percent), audit.failed_rules) == ("66.67", "whole:shares")
    assert [result["success"] for result in json.loads(audit.expectation_results)] == [
        True,
        True,
        False,
    ]


def test_corrected_rows_are_removed_from_stored_failures(spark, run):
    suites = [Suite(HOLDINGS.name, [rules.between("shares", 0)])]
    run.store.append(
        HOLDINGS, make_df(spark, HOLDINGS, [make_holding("A", -1, 1, id="short")])
    )
    assert collect_sorted_rows(
        validation.store_source_test_failures(run, suites), "row_id"
    ) == [("short",)]
    run.store.replace(HOLDINGS, make_df(spark, HOLDINGS, [make_holding("A", 1, 1)]))
    assert validation.store_source_test_failures(
        Run(run.store, DEFAULTS), suites
    ).isEmpty()

"""Test valuation and reports against a hand-calculated portfolio with values exactly at the thresholds."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foliomark import Settings
from foliomark.catalog import HOLDINGS, MARKET_DATA, TRANSACTIONS
from foliomark.functions.money import divide_half_even
from foliomark.operators import staging, valuation
from foliomark.settings import DEFAULTS
from foliomark.sources.tables import create_literal_df
from tests.builders import parse_utc, make_df, make_holding, make_tick, make_trade
from tests.comparison import assert_rows_equal, collect_sorted_rows

SETTINGS = Settings(as_of=parse_utc("2024-06-03 20:00"))


@pytest.fixture(scope="module")
def holdings(spark):
    rows = [
        make_holding("UP20", 100, 150, sector="Tech"),
        make_holding("UP5", 50, 2600, sector="Tech"),
        make_holding("DOWN5", 75, 380, sector="Tech"),
        make_holding("DOWN20", 25, 800, sector="Cars"),
        make_holding("STALE", 30, 3200, sector="Tech"),
        make_holding("SPIKE", 40, 450, sector="Tech"),
        make_holding("PENNY", 60, 300, sector="Tech"),
        make_holding("NONE", 20, 400),
    ]
    return make_df(spark, HOLDINGS, rows)


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [
        make_tick("UP20", 175, "2023-06-01 20:00"),
        make_tick("UP20", 180, "2024-06-03 19:00"),
        make_tick("UP5", 2730, "2024-06-03 19:00"),
        make_tick("DOWN5", 361, "2024-06-02 20:00"),
        make_tick("DOWN20", 640, "2024-06-03 19:00"),
        make_tick("STALE", 3300, "2024-06-02 19:59:59"),
        make_tick("SPIKE", 1150, "2024-06-03 18:00"),
        make_tick("SPIKE", 50000, "2024-06-03 19:00"),
        make_tick("PENNY", "0.01", "2024-06-03 19:00"),
    ]
    return make_df(spark, MARKET_DATA, rows)


@pytest.fixture(scope="module")
def mart(holdings, ticks):
    return valuation.build_position_mart(holdings, ticks, SETTINGS)


def test_mart_values_and_classifies_each_position(mart):
    assert_rows_equal(
        collect_sorted_rows(
            mart,
            "symbol",
            "market_value",
            "unrealized_pnl",
            "concentration_risk",
            "performance_category",
        ),
        [
            ("UP5", 136_500, 6_500, "High Concentration", "Neutral"),
            ("SPIKE", 46_000, 28_000, "Medium Concentration", "Strong Performer"),
            ("DOWN5", 27_075, -1_425, "Medium Concentration", "Underperformer"),
            ("UP20", 18_000, 3_000, "Diversified", "Good Performer"),
            ("DOWN20", 16_000, -4_000, "Diversified", "Poor Performer"),
            *(
                (symbol, 0, 0, "Diversified", "Neutral")
                for symbol in ("STALE", "PENNY", "NONE")
            ),
        ],
    )
    assert collect_sorted_rows(valuation.portfolio_totals(mart)) == [
        (243_575, 333_500, 32_075)
    ]


def test_price_change_uses_previous_tick_regardless_of_age(holdings, ticks):
    changed_df = valuation.get_fresh_prices_with_change(
        ticks, holdings, SETTINGS
    ).filter("daily_change_pct != 0")
    assert_rows_equal(
        collect_sorted_rows(changed_df, "symbol", "daily_change_pct"),
        [("UP20", 5 / 175)],
    )


def test_simple_mart_ignores_price_bounds_and_freshness(holdings, ticks):
    simple_mart_df = valuation.build_simple_position_mart(holdings, ticks, SETTINGS)
    assert set(collect_sorted_rows(simple_mart_df, "total_portfolio_value")) == {
        (Decimal("2296575.60"),)
    }


def test_price_bounds_and_freshness_are_configurable(holdings, ticks):
    lenient_settings = replace(
        SETTINGS, freshness_hours=25, min_price=Decimal(0), max_price=Decimal(60_000)
    )
    totals_df = valuation.portfolio_totals(
        valuation.get_fresh_positions(holdings, ticks, lenient_settings)
    )
    assert totals_df.first().total_portfolio_value == Decimal("2296575.60")


def test_portfolio_without_prices_is_classified_as_diversified(spark, holdings):
    mart_df = valuation.build_position_mart(
        holdings, make_df(spark, MARKET_DATA, []), SETTINGS
    )
    assert set(
        collect_sorted_rows(mart_df, "allocation_percentage", "concentration_risk")
    ) == {(0, "Diversified")}


def test_concentration_risk_uses_full_decimal_precision(spark):
    shares_by_account = {
        "a": "2000000000",
        "b": "2000000000.00000001",
        "c": "1000000000",
        "d": "4999999999.99999999",
    }
    holdings_df = make_df(
        spark,
        HOLDINGS,
        [
            make_holding("AAA", shares, 1, account_id=account_id)
            for account_id, shares in shares_by_account.items()
        ],
    )
    mart_df = valuation.build_position_mart(
        holdings_df, make_df(spark, MARKET_DATA, [make_tick("AAA", "0.0101")]), DEFAULTS
    )
    assert dict(collect_sorted_rows(mart_df, "account_id", "concentration_risk")) == {
        "a": "Medium Concentration",
        "b": "High Concentration",
        "c": "Diversified",
        "d": "High Concentration",
    }


def test_division_rounds_exact_quotient_half_to_even(spark):
    numerators = [
        "0.125",
        "0.135",
        "-0.125",
        "0.125000000001",
        "1",
        "250000000000000.000000000001",
        "0",
    ]
    rows = [
        {"part": Decimal(numerator), "whole": Decimal(denominator)}
        for numerator in numerators
        for denominator in ("1", "3", "2e15")
    ]
    df = create_literal_df(spark, rows, "part decimal(38,12), whole decimal(38,12)")
    for numerator, denominator, quotient in df.select(
        "*", divide_half_even(F.col("part"), F.col("whole"), 2)
    ).collect():
        assert quotient == round(Fraction(numerator) / Fraction(denominator), 2)


def test_total_amount_adds_or_subtracts_fees_by_action(spark):
    actions = ["BUY", "TRANSFER_IN", "SELL", "TRANSFER_OUT", "DIVIDEND"]
    rows = [
        *(make_trade(action, "0.5", "0.25", fees=1) for action in actions),
        make_trade("BUY", 1, 1),
        make_trade("SPLIT", 2, 1),
    ]
    amounts = [
        amount
        for _, amount in collect_sorted_rows(
            make_df(spark, TRANSACTIONS, rows), "id", "total_amount"
        )
    ]
    assert amounts == [
        *map(Decimal, ("1.13", "1.13", "-0.88", "-0.88", "0.13")),
        None,
        2,
    ]


def test_ticks_with_same_symbol_and_timestamp_are_ranked_across_blocks(spark):
    ticks_df = make_df(
        spark, MARKET_DATA, [make_tick("HOT", price) for price in range(1, 201)]
    )
    expected = [(201 - price, price, price - 1 or None) for price in range(1, 201)]
    assert_rows_equal(
        collect_sorted_rows(
            staging.stage_market_data(ticks_df, DEFAULTS), "rn", "price", "prev_price"
        ),
        expected,
    )


def test_settings_require_timezone_and_handle_leap_day():
    with pytest.raises(ValueError):
        Settings(as_of=SETTINGS.as_of.replace(tzinfo=None))
    assert Settings(as_of=parse_utc("2024-02-29 12:00")).history_start == parse_utc(
        "2022-02-28"
    )


def test_ranks_and_previous_prices_are_computed_across_time_buckets(spark):
    ticks = [
        make_tick("HOT", price, parse_utc("2025-06-01") + timedelta(seconds=price**2))
        for price in range(1, 201)
    ]
    expected = [(201 - price, price, price - 1 or None) for price in range(1, 201)]
    staged_df = staging.stage_market_data(make_df(spark, MARKET_DATA, ticks), DEFAULTS)
    assert_rows_equal(
        collect_sorted_rows(staged_df, "rn", "price", "prev_price"), expected
    )


def test_amount_overflow_raises_with_ansi_mode_disabled(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="does not fit"):
        make_df(spark, HOLDINGS, [make_holding("A", 10**9, 10**9)]).collect()

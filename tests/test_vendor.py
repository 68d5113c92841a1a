"""Test edge cases in vendor response parsing. All response bodies, including malformed ones, are synthetic."""

import pytest

from foliomark.catalog import API_RESPONSES, Table
from foliomark.plans import loads
from foliomark.sources import vendor
from tests.builders import make_df, make_quote_response, make_response
from tests.comparison import collect_sorted_rows

TRADE_JSON_FRAGMENT = '"results":{"T":"AAPL","p":1.5,"s":7,"t":1751310000000000000}'
OHLC_TEMPLATE = '{"symbol":"A","open":1,"high":1,"low":1,"close":%s,"volume":1}'
BARS = '{"results":[{"t":%s,"o":1,"h":1,"l":1,"c":1,"v":1}]}'
REJECTION_REASON_CASES = [
    ("last_trade", f'{{"x":1,"x":2,{TRADE_JSON_FRAGMENT}}}', None),
    (
        "last_trade",
        f'{{"status":"OK","status":"ERROR",{TRADE_JSON_FRAGMENT}}}',
        "api_error",
    ),
    ("last_trade", f"{{{TRADE_JSON_FRAGMENT}}},0] junk }}", "bad_json"),
    ("last_trade", f"{{{TRADE_JSON_FRAGMENT}}},{{}}", "bad_json"),
    ("last_trade", f"{{{TRADE_JSON_FRAGMENT}}}".replace(":7", ":-1e19"), "bad_field"),
    ("last_trade", f"{{{TRADE_JSON_FRAGMENT}}}".replace(":7", ":-7"), None),
    ("daily_ohlc", OHLC_TEMPLATE % "1e16", "bad_field"),
    ("daily_ohlc", OHLC_TEMPLATE % "1e14", None),
    ("daily_bars", BARS % "1751310000000000000", "bad_field"),
    ("daily_bars", BARS % "999999999999999", "bad_field"),
    ("daily_bars", BARS % "1751310000000", None),
]


def test_rejection_reasons_are_independent_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    responses_df = make_df(
        session,
        API_RESPONSES,
        [make_response(body, endpoint) for endpoint, body, _ in REJECTION_REASON_CASES],
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(
            vendor.parse(responses_df), "response_id", "reason"
        )
    ] == [reason for _, _, reason in REJECTION_REASON_CASES]
    assert collect_sorted_rows(
        vendor.filter_failed_calls(responses_df), "response_id"
    ) == [(2,), (3,), (4,)]


def test_load_prices_parses_once_and_quarantines_volume_overflow(
    spark, run, monkeypatch
):
    def parse_once(text):
        monkeypatch.setattr(
            vendor, "json_object", lambda _: pytest.fail("parsed again")
        )
        return original_json_object(text)

    original_json_object = vendor.json_object
    monkeypatch.setattr(vendor, "json_object", parse_once)
    responses_df = make_df(
        spark,
        API_RESPONSES,
        [
            make_response(REJECTION_REASON_CASES[4][1], request_symbol="AAPL"),
            make_quote_response("MSFT", 5),
        ],
    )
    assert collect_sorted_rows(
        loads.load_prices(run, responses_df).rows, "symbol", "volume"
    ) == [("MSFT", 100)]
    assert collect_sorted_rows(
        run.store.read(Table("quarantine_load_prices_responses", "reason string"))
    ) == [("bad_field",)]

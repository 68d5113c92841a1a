"""Tests for batch job operations: quarantine, logging, early termination, resumption and idempotency."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from foliomark import Store
from foliomark.catalog import (
    API_RESPONSES,
    CHECK_LOG,
    HOLDINGS,
    HOLDINGS_FEED,
    INDICATORS,
    MARKET_DATA,
    MART,
    RUN_LOG,
    STORED_TABLES,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Table,
)
from foliomark.plans import bootstrap, loads, price_history, refresh
from foliomark.plans.run import Run
from foliomark.plans.validation import TEST_FAILURES
from foliomark.quality import queries as quality
from foliomark.settings import DEFAULTS
from foliomark.sources import views
from foliomark.sources.store import TableExistsError
from foliomark.sources.tables import read_table
from tests.builders import (
    parse_utc,
    make_df,
    make_holding,
    make_quote_response,
    make_response,
    make_tick,
    make_trade,
    write_table,
)
from tests.comparison import collect_sorted_rows


def _get_quarantine_reasons(run: Run, name: str) -> list[str]:
    return [
        reason
        for (reason,) in collect_sorted_rows(
            run.store.read(Table(f"quarantine_{name}", "reason string"))
        )
    ]


def _get_row_counts(run: Run, *tables: Table) -> list[int]:
    return [run.store.read(table).count() for table in tables]


def _make_rerun(run: Run) -> Run:
    return Run(run.store, run.settings)


def _write_landing_data(
    spark, landing_dir: Path, holdings: list, responses: list, trades: list | None
) -> str:
    for table, rows in (
        (HOLDINGS_FEED, holdings),
        (API_RESPONSES, responses),
        (TRANSACTIONS_FEED, trades),
    ):
        if rows is not None:
            write_table(spark, landing_dir, table, rows)
    return str(landing_dir)


def test_refresh_resumes_after_crash_and_rerun_adds_no_duplicates(
    spark, run, tmp_path, monkeypatch
):
    landing_dir = _write_landing_data(
        spark,
        tmp_path,
        [make_holding("AAA", 2, 10)],
        [make_quote_response("AAA", 11)],
        [make_trade("BUY", 2, 10)],
    )
    tables = (HOLDINGS, MARKET_DATA, TRANSACTIONS, CHECK_LOG, RUN_LOG, MART)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "build_mart", lambda _: 1 / 0)
        refresh.daily_refresh(run, landing_dir)
    assert _get_row_counts(run, *tables) == [1, 1, 1, 5, 0, 0]

    assert refresh.daily_refresh(run, landing_dir).stopped_because is None
    assert _get_row_counts(run, *tables) == [1, 1, 1, 5, 1, 1]
    assert run.store.exists(TEST_FAILURES)
    mart_rows = collect_sorted_rows(run.store.read(MART))

    refresh.daily_refresh(_make_rerun(run), landing_dir)
    assert _get_row_counts(run, *tables) == [1, 1, 1, 10, 2, 1]
    assert collect_sorted_rows(run.store.read(MART)) == mart_rows
    summaries = collect_sorted_rows(
        run.store.read(RUN_LOG), "id", "status", "records_processed"
    )
    assert summaries == [(1, "SUCCESS", 3), (2, "SUCCESS", 1)]
    assert collect_sorted_rows(run.store.read(CHECK_LOG), "id") == [
        (check_id,) for check_id in range(1, 11)
    ]


def test_refresh_tolerates_trade_load_failure_and_keeps_loaded_data_on_quality_failure(
    spark, run, tmp_path
):
    landing_dir = _write_landing_data(
        spark,
        tmp_path,
        [make_holding("AAA", 2, 10)],
        [make_quote_response("AAA", 11, "2025-01-01")],
        None,
    )
    result = refresh.daily_refresh(run, landing_dir)
    assert (result.records, result.overall_score) == (
        {"holdings": 1, "prices": 1, "trades": 0},
        40,
    )
    assert _get_row_counts(run, HOLDINGS, MARKET_DATA, CHECK_LOG, RUN_LOG, MART) == [
        1,
        1,
        5,
        0,
        0,
    ]


@pytest.mark.parametrize("holdings", [[], [make_holding("BBB", 1, 1)]])
def test_refresh_stops_when_holdings_or_prices_are_missing(
    spark, run, tmp_path, holdings
):
    assert refresh.daily_refresh(
        run,
        _write_landing_data(
            spark, tmp_path, holdings, [make_quote_response("AAA", 1)], []
        ),
    ).stopped_because
    assert _get_row_counts(run, CHECK_LOG, MART) == [0, 0]


def test_replace_holdings_preserves_rejected_accounts_and_deletes_absent_accounts(
    spark, run
):
    existing_rows = [
        make_holding("OLD", 1, 1, account_id=account_id)
        for account_id in ("refused", "absent", "main")
    ]
    run.store.append(HOLDINGS, make_df(spark, HOLDINGS, existing_rows))
    rejected_batch = [
        make_holding("A", 1, 1, account_id="refused"),
        make_holding("B", -1, 1, account_id="refused"),
    ]
    rejected_rows = [*rejected_batch, make_holding(None, 1, 1)]
    assert (
        loads.replace_holdings(run, make_df(spark, HOLDINGS_FEED, rejected_rows)).count
        == 0
    )
    assert _get_row_counts(run, HOLDINGS) == [3]
    assert _get_quarantine_reasons(run, "replace_holdings_rows") == [
        "batch_refused:account_id",
        "batch_refused:account_id,check:shares",
        "not_null:symbol",
    ]
    loads.replace_holdings(
        _make_rerun(run),
        make_df(spark, HOLDINGS_FEED, [*rejected_rows, make_holding("NEW", 0, 1)]),
    )
    assert collect_sorted_rows(
        run.store.read(HOLDINGS), "account_id", "symbol", "created_at"
    ) == [
        ("main", "NEW", DEFAULTS.as_of),
        ("refused", "OLD", None),
    ]


def test_upsert_preserves_id_and_created_at_and_is_idempotent(spark, run):
    run.store.append(
        HOLDINGS,
        make_df(
            spark,
            HOLDINGS,
            [make_holding("A", 1, 1, id="kept", created_at="2020-01-01")],
        ),
    )
    feed_df = make_df(
        spark,
        HOLDINGS_FEED,
        [make_holding("A", 2, 3), make_holding("B", 1, 1), make_holding("C", 1, 0)],
    )
    updated_df = loads.upsert_holdings(run, feed_df).filter("change = 'updated'")
    assert collect_sorted_rows(updated_df, "id", "created_at", "cost_basis") == [
        ("kept", parse_utc("2020-01-01"), 6)
    ]
    assert _get_quarantine_reasons(run, "upsert_holdings_rows") == ["check:avg_cost"]
    assert (
        collect_sorted_rows(loads.upsert_holdings(_make_rerun(run), feed_df), "change")
        == [("unchanged",)] * 2
    )


def test_price_load_falls_back_to_default_symbols_and_can_override_source(spark, run):
    responses = [
        make_quote_response("MSFT", 5),
        make_quote_response("OTHER", 5),
        make_quote_response("META", 0),
        make_response("{", request_symbol="MSFT"),
    ]
    ticks_df = loads.load_prices(
        run,
        make_df(spark, API_RESPONSES, responses),
        source="backup",
        blank_volume=True,
    ).rows
    assert collect_sorted_rows(
        ticks_df, "symbol", "source", "volume", "created_at"
    ) == [("MSFT", "backup", None, DEFAULTS.as_of)]
    assert _get_quarantine_reasons(run, "load_prices_responses") == ["bad_json"]
    assert _get_quarantine_reasons(run, "load_prices_ticks") == ["check:price"]


def test_unknown_action_quarantines_batch_without_failing(spark, run):
    feed_df = make_df(
        spark,
        TRANSACTIONS_FEED,
        [make_trade("BUY", 1, 1), make_trade("TRANSFER_IN", 1, 1)],
    )
    assert loads.append_transactions(run, feed_df).count == 0
    assert (
        _get_quarantine_reasons(run, "append_transactions_rows")
        == ["batch_refused:batch_id"] * 2
    )


def test_backfill_rewrites_only_changed_partitions_and_is_idempotent(spark, run):
    existing_rows = [
        make_tick("AAA", 1, "2025-04-01"),
        *[make_tick("AAA", 2, "2025-05-01")] * 2,
        make_tick("AAA", 7, "2025-05-02"),
    ]
    run.store.append(MARKET_DATA, make_df(spark, MARKET_DATA, existing_rows))
    body_template = '{{"symbol":"AAA","open":1,"high":1,"low":1,"close":{},"volume":1}}'
    closes = {"2025-04-01": 1, "2025-05-01": 3, "2025-06-01": 4, "2025-07-01": 5}
    rows = [
        make_response(body_template.format(close), "daily_ohlc", request_date=day)
        for day, close in closes.items()
    ]
    responses_df = make_df(spark, API_RESPONSES, rows)
    report = collect_sorted_rows(
        price_history.backfill(run, responses_df), "price", "outcome", "rows_after"
    )
    assert report == [(1, "unchanged", 1), (3, "updated", 1), (4, "inserted", 1)]
    assert collect_sorted_rows(run.store.read(MARKET_DATA), "price") == [
        (1,),
        (3,),
        (4,),
        (7,),
    ]
    assert (
        len(
            list(Path(run.store.root).glob("raw_market_data/*/partition_month=2025_04"))
        )
        == 1
    )
    assert _get_quarantine_reasons(run, "backfill_bars") == ["check:price_timestamp"]
    assert (
        collect_sorted_rows(
            price_history.backfill(_make_rerun(run), responses_df), "outcome"
        )
        == [("unchanged",)] * 3
    )


def test_compaction_is_idempotent(spark, run):
    run.store.append(
        MARKET_DATA,
        make_df(
            spark,
            MARKET_DATA,
            [make_tick("A", 1, created_at="2025-01-01"), make_tick("A", 2)],
        ),
    )
    assert collect_sorted_rows(price_history.compact(run), "price", "copies") == [
        (1, 2)
    ]
    assert collect_sorted_rows(
        price_history.compact(_make_rerun(run)), "price", "copies"
    ) == [(1, 1)]


def test_incremental_load_is_idempotent(spark, run):
    ticks_df = make_df(
        spark,
        MARKET_DATA,
        [make_tick("A", 1, "2025-01-05", created_at="2025-06-02")] * 2,
    )
    for attempt in (run, _make_rerun(run)):
        bootstrap.append_arrivals(attempt, ticks_df, since=parse_utc("2025-06-01"))
    assert run.store.read_partitions(MARKET_DATA, ["2025_01"]).count() == 2


def test_bootstrap_creates_all_tables_and_raises_on_rerun_by_default(
    spark, run, small_data
):
    bootstrap.bootstrap(run, small_data)
    assert all(run.store.exists(table) for table in STORED_TABLES)
    assert (
        spark.table("current_portfolio_summary").count()
        == run.store.read(HOLDINGS).filter("shares > 0").count()
    )
    with pytest.raises(TableExistsError):
        bootstrap.bootstrap(_make_rerun(run), small_data)


def test_simple_refresh_creates_check_log_only_if_missing(spark, run):
    refresh.simple_refresh(run)
    assert run.store.exists(CHECK_LOG)
    run.store.append(CHECK_LOG, make_df(spark, CHECK_LOG, [{"check_name": "earlier"}]))
    refresh.simple_refresh(_make_rerun(run))
    assert _get_row_counts(run, CHECK_LOG) == [1]


def test_dashboard_datasets_match_mart_and_staging_views(spark, tmp_path, small_data):
    run = Run(Store(spark, str(tmp_path), base=small_data), DEFAULTS)
    position_count = refresh.build_mart(run).count()
    assert (
        spark.table("stg_portfolio_holdings").filter("is_valid_holding").count()
        == position_count
    )
    later_run = replace(run, settings=replace(DEFAULTS, as_of=parse_utc("2025-07-01")))
    summary_df = refresh.refresh_dashboard(later_run).filter("scope = 'all'")
    assert collect_sorted_rows(summary_df, "position_count", "last_update") == [
        (position_count, DEFAULTS.as_of)
    ]
    assert _get_row_counts(run, Table("dashboard_holdings", "symbol string")) == [
        position_count
    ]


def test_select_binds_parameters_and_rejects_non_query_statements(spark, store):
    store.append(MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 1)]))
    views.register_tables(store)
    statement = "SELECT price FROM latest_market_prices WHERE symbol = :symbol;"
    assert collect_sorted_rows(views.select(spark, statement, {"symbol": "A"})) == [
        (1,)
    ]
    # Simulate a SQL injection attempt.
    assert (
        collect_sorted_rows(views.select(spark, statement, {"symbol": "' OR 1=1 --"}))
        == []
    )
    with pytest.raises(ParseException):
        views.select(spark, "DROP VIEW raw_market_data")


def test_mart_scans_old_partitions_only_when_required_by_a_held_symbol(spark, run):
    ticks = [
        make_tick("BUSY", 10, "2025-06-27"),
        make_tick("BUSY", 11),
        make_tick("THIN", 4, "2024-06-03"),
        make_tick("THIN", 5),
    ]
    run.store.append(MARKET_DATA, make_df(spark, MARKET_DATA, ticks))
    run.store.append(HOLDINGS, make_df(spark, HOLDINGS, [make_holding("THIN", 1, 1)]))
    assert collect_sorted_rows(refresh.build_mart(run), "daily_change_pct") == [(0.25,)]
    # Corrupt the previous year's partition so that any attempt to read it fails.
    (old_partition_file,) = Path(run.store.root).glob(
        "**/partition_month=2024_06/*.parquet"
    )
    old_partition_file.write_bytes(b"not parquet")
    run.store.replace(HOLDINGS, make_df(spark, HOLDINGS, [make_holding("BUSY", 1, 1)]))
    assert collect_sorted_rows(
        refresh.build_mart(_make_rerun(run)), "daily_change_pct"
    ) == [(0.1,)]


def test_feed_may_omit_optional_columns_but_not_required_columns(spark, run, tmp_path):
    feed_df = make_df(spark, HOLDINGS_FEED, [make_holding("A", 1, 1, account_id=None)])
    missing_optional_df = feed_df.drop("account_id", "currency")
    missing_required_df = feed_df.drop("avg_cost")
    variants = {
        "whole": feed_df,
        "lean": missing_optional_df,
        "broken": missing_required_df,
        "empty": feed_df.limit(0),
    }
    for name, df in variants.items():
        df.write.parquet(f"{tmp_path}/{name}/holdings_feed.parquet")
    assert [
        collect_sorted_rows(quality.validate_holdings(spark, f"{tmp_path}/{name}"))
        for name in variants
    ] == [
        [(None, 1, 0, True, "valid")],
        [("default", 1, 0, True, "valid")],
        [(None, 1, 0, False, "missing_columns")],
        [(None, 0, 0, False, "empty")],
    ]
    assert (
        refresh.daily_refresh(run, f"{tmp_path}/broken").stopped_because
        == "holdings_feed lacks avg_cost"
    )
    loaded_df = loads.replace_holdings(
        run, read_table(spark, f"{tmp_path}/lean", HOLDINGS_FEED)
    ).rows
    assert collect_sorted_rows(loaded_df, "account_id", "currency", "asset_class") == [
        ("default", "USD", None)
    ]


def test_strict_mode_stops_refresh_before_modifying_holdings(spark, run, tmp_path):
    feed_rows = [
        make_holding("AAA", 2, 10),
        make_holding("BBB", 10**9, 10**9, account_id="other"),
    ]
    strict_run = replace(run, settings=replace(DEFAULTS, strict=True))
    result = refresh.daily_refresh(
        strict_run,
        _write_landing_data(
            spark, tmp_path, feed_rows, [make_quote_response("AAA", 11)], []
        ),
    )
    assert result.stopped_because == "the holdings feed has invalid rows"
    assert (
        _get_row_counts(run, HOLDINGS, MART),
        _get_quarantine_reasons(run, "replace_holdings_rows"),
    ) == ([0, 0], ["amount_fits:shares"])


def test_append_unique_rejects_duplicate_ids_and_natural_keys(spark, run):
    def make_indicators_df(*rows: tuple[str, int]):
        records = [
            {
                "id": row_id,
                "indicator_name": "rate",
                "indicator_date": f"2025-01-0{day}",
            }
            for row_id, day in rows
        ]
        return make_df(spark, INDICATORS, records)

    run.store.append(INDICATORS, make_indicators_df(("a", 1)))
    incoming_df = make_indicators_df(
        ("a", 2), ("b", 1), ("d", 2), ("c", 2), ("c", 2), ("c", 2), ("e", 3)
    )
    assert collect_sorted_rows(
        loads.append_unique(run, INDICATORS, incoming_df),
        "id",
        "reason",
        "broken_key",
        "copies",
    ) == [
        ("a", "id_stored", "id", 1),
        ("b", "key_stored", "indicator_name,indicator_date", 1),
        ("c", "repeated", "id", 2),
        ("d", "repeated", "indicator_name,indicator_date", 1),
    ]
    loads.append_unique(_make_rerun(run), INDICATORS, incoming_df)
    assert collect_sorted_rows(run.store.read(INDICATORS), "id") == [
        ("a",),
        ("c",),
        ("e",),
    ]


def test_bootstrap_in_append_mode_is_idempotent(run, small_data):
    bootstrap.bootstrap(run, small_data)
    assert set(
        collect_sorted_rows(
            bootstrap.bootstrap(_make_rerun(run), small_data, "append"), "rows_written"
        )
    ) == {(0,)}


def test_archive_rerun_recovers_from_crash_despite_late_arriving_rows(
    spark, run, monkeypatch
):
    extended_table = MARKET_DATA.extended("note string")
    old_ticks = [
        *[make_tick("A", 1, "2023-01-05", id="copy", note="kept")] * 2,
        make_tick("GONE", 2, "2023-01-01"),
    ]
    run.store.append(
        extended_table,
        make_df(
            spark,
            extended_table,
            [
                *old_ticks,
                make_tick("GONE", 3, "2023-02-01"),
                make_tick("A", 4, "2023-06-30"),
            ],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "replace_partitions", lambda *_: 1 / 0)
        price_history.archive(run)
    run.store.append(
        MARKET_DATA,
        make_df(spark, MARKET_DATA, [make_tick("A", 5, "2023-01-06", id="late")]),
    )
    for _ in range(2):
        monthly_summary = collect_sorted_rows(price_history.archive(_make_rerun(run)))
        assert monthly_summary == [
            ("2023_01", 0, 4, 0, 9),
            ("2023_02", 1, 0, 3, 0),
            ("2023_06", 1, 0, 4, 0),
        ]
    archived_df = run.store.read(price_history.PRICE_ARCHIVE.extended("note string"))
    assert collect_sorted_rows(archived_df, "price", "note") == [
        (1, "kept"),
        (1, "kept"),
        (2, None),
        (5, None),
    ]

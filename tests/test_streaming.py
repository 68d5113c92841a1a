"""Test that streaming results are unaffected by late data, duplicates and restarts after a crash."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from foliomark.catalog import (
    API_RESPONSES,
    HOLDINGS,
    MARKET_DATA,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Table,
)
from foliomark.plans import price_history
from foliomark.plans.run import Run
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources.filesystem import FileSystem
from foliomark.streaming import bars, feed_health, ingest, positions
from foliomark.streaming.batches import deduplicate_across_batches, read_file_stream
from tests.builders import (
    parse_utc,
    make_df,
    make_holding,
    make_quote_response,
    make_response,
    make_tick,
    make_trade,
)
from tests.comparison import collect_sorted_rows
from tests.shuffles import generate_incompressible_text, measure_shuffle_bytes


@pytest.fixture
def feed(spark, store, tmp_path, monkeypatch) -> Callable[..., None]:
    """Return a helper that runs a job over two batches, crashing after a write in the second and restarting."""
    landing_path = str(tmp_path / "landing")
    original_touch = FileSystem.touch

    def commit_and_crash(fs: FileSystem, path: str) -> None:
        original_touch(fs, path)
        raise OSError("made-up crash")

    def run_job(
        job: Callable,
        table: Table,
        first_batch: list,
        second_batch: list,
        between_batches: Callable = lambda: None,
    ) -> None:
        def process_available_data() -> None:
            writer = job(read_file_stream(spark, landing_path, table), store, DEFAULTS)
            writer.trigger(availableNow=True).start().awaitTermination()

        make_df(spark, table, first_batch).write.parquet(landing_path, mode="append")
        process_available_data()
        between_batches()
        make_df(spark, table, second_batch).write.parquet(landing_path, mode="append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(FileSystem, "touch", commit_and_crash)
            process_available_data()
        process_available_data()

    return run_job


def test_price_ingest_processes_each_response_exactly_once(store, feed):
    first_batch = [
        make_quote_response("A", 1, response_id=1),
        make_quote_response("A", 0, response_id=2),
    ]
    same_trade_response = make_quote_response("A", 1, response_id=3)
    late_response = make_quote_response("A", 2, "2023-01-01", response_id=4)
    second_batch = [
        first_batch[0],
        same_trade_response,
        late_response,
        make_response(None, response_id=5),
    ]
    feed(ingest.price_ingest, API_RESPONSES, first_batch, second_batch)
    assert collect_sorted_rows(store.read(ingest.STREAMED_TICKS), "response_id") == [
        (1,),
        (3,),
        (4,),
    ]
    for table_suffix, rejected_id in (("ticks", 2), ("responses", 5)):
        assert collect_sorted_rows(
            store.read(
                Table(f"quarantine_price_ingest_{table_suffix}", "response_id bigint")
            )
        ) == [(rejected_id,)]


def test_upsert_moves_trade_between_month_partitions_and_ignores_older_versions(
    spark, store, feed
):
    existing_trades = [
        make_trade("BUY", 1, 1, "2025-04-01", transaction_id="old", id="kept")
    ]
    store.append(TRANSACTIONS, make_df(spark, TRANSACTIONS, existing_trades))
    first_batch = [make_trade("BUY", 1, 5, fees=0, transaction_id="new", record_id=5)]
    second_batch = [
        make_trade("BUY", 1, 4, transaction_id="new", record_id=4),
        make_trade(
            "BUY", 1, 6, "2025-05-01", fees=0, transaction_id="old", record_id=6
        ),
        make_trade("BUY", 1, 0, transaction_id="old", record_id=7),
    ]
    feed(ingest.transactions_upsert, TRANSACTIONS_FEED, first_batch, second_batch)
    trades_df = store.read(ingest.STREAMED_TRANSACTIONS)
    assert collect_sorted_rows(
        trades_df, "transaction_id", "total_amount", "record_id"
    ) == [("new", 5, 5), ("old", 6, 6)]
    assert collect_sorted_rows(
        store.read_partitions(TRANSACTIONS, ["2025_05"]), "id"
    ) == [("kept",)]


def test_late_tick_does_not_overwrite_newer_price(spark, store, feed):
    store.append(
        HOLDINGS,
        make_df(spark, HOLDINGS, [make_holding(symbol, 2, 1) for symbol in "ABC"]),
    )
    feed(
        positions.portfolio_summary,
        MARKET_DATA,
        [make_tick("A", 5)],
        [make_tick("A", 9, "2025-06-01"), make_tick("B", 3)],
    )
    assert collect_sorted_rows(
        store.read(positions.LIVE_SUMMARY), "symbol", "market_value"
    ) == [("A", 10), ("B", 6), ("C", 0)]


def test_out_of_order_tick_updates_loss_alert(spark, store, feed):
    holdings = [make_holding("A", 1, cost, account_id=str(cost)) for cost in (5, 9, 10)]
    store.append(HOLDINGS, make_df(spark, HOLDINGS, holdings))
    second_batch = [
        make_tick("A", 8, "2025-06-30 09:00"),
        make_tick("A", 20),
        make_tick("A", 1, "2025-06-29 19:00"),
    ]
    feed(
        positions.loss_alerts,
        MARKET_DATA,
        [make_tick("A", 7, "2025-06-30 10:00")],
        second_batch,
    )
    alerts_df = store.read(positions.LOSS_ALERTS)
    assert collect_sorted_rows(
        alerts_df, "avg_cost", "breach_price", "lowest_price"
    ) == [(9, 7, 7), (10, 8, 7)]


def test_daily_bars_include_late_ticks_and_ignore_duplicates(store, feed):
    first_batch = [
        make_tick("A", 4, "2025-05-02 12:00", id="b", volume=1),
        make_tick("A", 9, "2025-06-02", id="c"),
    ]
    feed(
        bars.daily_bars,
        MARKET_DATA,
        first_batch,
        [*first_batch, make_tick("A", 8, "2025-05-02 11:00", id="a", volume=3)],
    )
    assert collect_sorted_rows(
        store.read(bars.DAILY_BARS), "open_price", "close_price", "tick_count", "vwap"
    ) == [
        (8, 4, 2, 7.0),
        (9, 9, 1, None),
    ]


def test_late_record_updates_past_hourly_window(store, feed):
    first_batch = [make_tick("A", 1, "2025-01-01 10:30"), make_tick("A", 1)]
    feed(
        feed_health.price_quality,
        MARKET_DATA,
        first_batch,
        [make_tick("A", 0, "2024-01-01", created_at="2025-01-01 10:59")],
    )
    hourly_quality_df = store.read(feed_health.HOURLY_QUALITY)
    assert collect_sorted_rows(
        hourly_quality_df, "window_start", "total_records", "late_records", "passed"
    ) == [
        (parse_utc("2025-01-01 10:00"), 2, 1, False),
        (parse_utc("2025-06-30 19:00"), 1, 0, True),
    ]


def test_late_failure_merges_outages_across_month_boundary(store, feed):
    timestamps = [
        "2025-05-31 23:40",
        "2025-06-01 00:40",
        "2025-06-01 01:10:00.000001",
        "2025-06-01 00:10",
    ]
    failures = [
        make_response(None, response_id=response_id, fetched_at=timestamp)
        for response_id, timestamp in enumerate(timestamps)
    ]
    feed(feed_health.feed_outages, API_RESPONSES, failures[:3], failures[2:])
    assert collect_sorted_rows(
        store.read(feed_health.OUTAGES).drop("request_symbol")
    ) == [
        (parse_utc(timestamps[0]), parse_utc(timestamps[1]), 3),
        (parse_utc(timestamps[2]), parse_utc(timestamps[2]), 1),
    ]


def test_wall_clock_stream_accepts_ticks_after_initial_as_of(spark, store, tmp_path):
    landing_path = str(tmp_path / "landing")
    settings = Settings(as_of=parse_utc("2020-01-01"), follows_clock=True)
    make_df(
        spark,
        API_RESPONSES,
        [
            make_quote_response("A", 1, "2020-01-02"),
            make_quote_response("A", 2, "2200-01-01"),
        ],
    ).write.parquet(landing_path)
    writer = ingest.price_ingest(
        read_file_stream(spark, landing_path, API_RESPONSES), store, settings
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(store.read(MARKET_DATA), "price") == [(1,)]


def test_response_removed_by_compaction_is_not_reingested(run, store, feed):
    same_trade_responses = [
        make_quote_response("A", 1, response_id=1),
        make_quote_response("A", 1, response_id=2),
    ]
    feed(
        ingest.price_ingest,
        API_RESPONSES,
        same_trade_responses,
        same_trade_responses,
        lambda: price_history.compact(run),
    )
    assert collect_sorted_rows(store.read(ingest.STREAMED_TICKS), "response_id") in (
        [(1,)],
        [(2,)],
    )


def test_upsert_ignores_older_versions_after_consolidation_and_matches_batch_loaded_rows(
    spark, store, feed
):
    def consolidate_and_load() -> None:
        store.consolidate(TRANSACTIONS)
        store.append(
            TRANSACTIONS,
            make_df(
                spark,
                TRANSACTIONS,
                [make_trade("BUY", 1, 1, transaction_id="b", id="loaded")],
            ),
        )

    older_trade, amended_trade = (
        make_trade("BUY", 1, n, transaction_id=transaction_id, record_id=n)
        for transaction_id, n in (("a", 4), ("b", 5))
    )
    newer_trade = make_trade("BUY", 1, 9, transaction_id="a", record_id=9)
    feed(
        ingest.transactions_upsert,
        TRANSACTIONS_FEED,
        [newer_trade],
        [older_trade, amended_trade],
        consolidate_and_load,
    )
    assert collect_sorted_rows(
        store.read(TRANSACTIONS).selectExpr("price", "id = 'loaded'")
    ) == [(5, True), (9, False)]


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (positions.portfolio_summary, positions.LIVE_SUMMARY),
        (positions.loss_alerts, positions.LOSS_ALERTS),
        (bars.daily_bars, bars.DAILY_BARS),
        (ingest.transactions_upsert, TRANSACTIONS),
    ],
)
def test_single_row_batch_writes_one_row(spark, store, feed, job, kept):
    store.append(
        HOLDINGS,
        make_df(spark, HOLDINGS, [make_holding(symbol, 2, 10) for symbol in "ABC"]),
    )
    rows = [
        make_tick(symbol, 5)
        | make_trade("BUY", 1, 5, symbol=symbol, transaction_id=symbol)
        for symbol in "ABC"
    ]
    updated_row = rows[0] | {"price": 4, "id": "later", "record_id": 9}
    feed(
        job,
        TRANSACTIONS_FEED if kept is TRANSACTIONS else MARKET_DATA,
        rows,
        [updated_row],
    )
    assert collect_sorted_rows(
        store.rows_written(kept, store.labels(kept)[-1]), "symbol"
    ) == [("A",)]
    assert collect_sorted_rows(store.read(kept), "symbol") == [("A",), ("B",), ("C",)]


def test_summary_values_updated_holdings_at_last_known_prices(spark, store, feed):
    def replace_holdings() -> None:
        store.replace(
            HOLDINGS,
            make_df(
                spark, HOLDINGS, [make_holding("A", 3, 1), make_holding("C", 1, 1)]
            ),
        )

    store.append(
        HOLDINGS,
        make_df(spark, HOLDINGS, [make_holding(symbol, 2, 1) for symbol in "AB"]),
    )
    feed(
        positions.portfolio_summary,
        MARKET_DATA,
        [make_tick(symbol, 5) for symbol in "ABC"],
        [make_tick("D", 1)],
        replace_holdings,
    )
    assert collect_sorted_rows(
        store.read(positions.LIVE_SUMMARY), "symbol", "market_value"
    ) == [("A", 15), ("C", 5)]


def test_deduplication_does_not_shuffle_unique_ticks(spark, store):
    batch_size = 200
    symbol_length = 10_000
    results = []
    ticks = [
        make_tick(generate_incompressible_text(n, symbol_length), 1, id=n)
        for n in range(2 * batch_size)
    ]

    def process_batch(run_id: str, rows: list) -> None:
        deduplicated_df = deduplicate_across_batches(
            Run(store, DEFAULTS, run_id),
            bars.PROCESSED_TICKS,
            make_df(spark, MARKET_DATA, rows),
        )
        results.append(collect_sorted_rows(deduplicated_df))

    process_batch("first", ticks[:batch_size])
    second_batch = [ticks[0], *ticks[batch_size:], ticks[-1]]
    assert (
        measure_shuffle_bytes(spark, lambda: process_batch("second", second_batch))
        < 0.1 * batch_size * symbol_length
    )
    process_batch("second", second_batch)
    assert (
        results[1]
        == results[2]
        == collect_sorted_rows(make_df(spark, MARKET_DATA, ticks[batch_size:]))
    )

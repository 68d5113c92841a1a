"""Tests that per-account metrics avoid replicating price history per holder and shuffling daily rows per account."""

import random
from datetime import timedelta

import pytest

from foliomark.catalog import BENCHMARK_DATA, HOLDINGS, MARKET_DATA, TRANSACTIONS
from foliomark.definitions import load_sql_definitions
from foliomark.operators import queries, returns
from tests.builders import parse_utc, make_holding, make_tick, make_trade, write_table
from tests.comparison import assert_matches_sql
from tests.shuffles import measure_shuffle_bytes

ACCOUNTS, SYMBOLS, DAYS = 150, "ABCDEF", 730
POSITION_DAYS = ACCOUNTS * len(SYMBOLS) * DAYS


@pytest.fixture(scope="module")
def widely_held(spark, tmp_path_factory) -> str:
    """Write synthetic tables where every account holds every symbol and has partially sold each position."""
    data_dir = tmp_path_factory.mktemp("widely_held")
    rng = random.Random(1)
    timestamps = [
        parse_utc("2023-07-01 15:00") + timedelta(days=day) for day in range(DAYS)
    ]
    for table, symbols in ((MARKET_DATA, SYMBOLS), (BENCHMARK_DATA, ["SPY"])):
        write_table(
            spark,
            data_dir,
            table,
            [
                make_tick(s, round(rng.uniform(99, 101), 4), t)
                for s in symbols
                for t in timestamps
            ],
        )
    holdings = [
        make_holding(s, rng.randint(2, 9), 1, account_id=n)
        for n in range(ACCOUNTS)
        for s in SYMBOLS
    ]
    write_table(spark, data_dir, HOLDINGS, holdings)
    purchases = [make_trade("BUY", 1, 1, "2023-01-02") | row for row in holdings]
    sales = [
        row
        | {
            "action": "SELL",
            "shares": 1,
            "transaction_date": rng.choice(timestamps).date(),
        }
        for row in purchases
    ]
    write_table(spark, data_dir, TRANSACTIONS, purchases + sales)
    return str(data_dir)


@pytest.fixture(autouse=True)
def long_history(monkeypatch, configure) -> None:
    monkeypatch.setattr(returns, "_MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def _verify_query_and_measure_shuffle(spark, query_name: str, data_dir: str) -> int:
    query = getattr(queries, query_name)
    sql = load_sql_definitions()[query_name]
    return measure_shuffle_bytes(
        spark, lambda: assert_matches_sql(query(spark, data_dir), sql, data_dir)
    )


@pytest.fixture(scope="module")
def thinly_priced(spark, tmp_path_factory) -> str:
    """Write synthetic tables with many positions and sparse prices covering month boundaries, gaps and future dates."""
    data_dir = tmp_path_factory.mktemp("thinly_priced")
    rng = random.Random(2)
    days = [
        "2023-06-30",
        "2023-07-01",
        "2023-07-31",
        "2024-02-29",
        "2024-03-01",
        "2024-03-31",
        "2024-04-01",
    ]
    days += [
        "2024-12-31",
        "2025-06-01",
        "2025-06-30",
        "2025-07-01",
        "2025-07-30",
        "2031-01-01",
    ]
    symbol_days = [
        (symbol, day) for symbol in SYMBOLS[1:] for day in rng.sample(days, 10)
    ]
    write_table(
        spark,
        data_dir,
        MARKET_DATA,
        [make_tick(s, round(rng.uniform(99, 101), 4), day) for s, day in symbol_days],
    )
    holdings = [
        make_holding(s, round(rng.uniform(2, 9), 8), 1, account_id=n)
        for n in range(ACCOUNTS)
        for s in SYMBOLS
    ]
    write_table(spark, data_dir, HOLDINGS, holdings)
    purchases = [make_trade("BUY", 1, 1, "2023-01-02") | row for row in holdings]
    sales = [
        row | {"action": "SELL", "shares": 3, "transaction_date": rng.choice(days)}
        for row in purchases
    ]
    write_table(spark, data_dir, TRANSACTIONS, purchases + sales)
    return str(data_dir)


def _assert_no_buffering_after_price_join(plan: str) -> None:
    """Assert that no operator buffers rows after the price join, as it would spill in a task with many accounts."""
    post_join_plan = plan[: plan.index("HashJoin")]
    assert [
        operator
        for operator in ("HashAggregate", "Sort [", "Exchange", "Window")
        if operator in post_join_plan
    ] == []


def test_parallelism_scales_with_shuffle_partitions_for_widely_held_symbols(
    spark, widely_held, configure
):
    def count_output_partitions(shuffle_partitions: int) -> int:
        configure({"spark.sql.shuffle.partitions": str(shuffle_partitions)})
        return queries.portfolio_daily_returns(
            spark, widely_held
        ).rdd.getNumPartitions()

    assert count_output_partitions(1_500) >= 2 * count_output_partitions(4)

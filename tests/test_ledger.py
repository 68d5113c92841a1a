"""Test lots, average cost, rates of return and rebalancing against pure-Python reference implementations."""

import random
from collections import defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from foliomark.catalog import HOLDINGS, MARKET_DATA, SPLIT_TERMS, TRANSACTIONS
from foliomark.operators import allocation, ledger, lots, queries, returns, valuation
from foliomark.operators.staging import filter_executed_trades
from foliomark.plans.refresh import rebuild_lots
from foliomark.settings import DEFAULTS
from foliomark.sources.tables import create_literal_df, read_table
from tests.builders import make_df, make_holding, make_tick, make_trade
from tests.comparison import assert_rows_equal, collect_sorted_rows


def _generate_trades() -> list[dict]:
    """Generate trades skewed to one position, with same-day trades, oversold and reopened positions, and ineligible rows."""
    choice = random.Random(3).choice
    return [
        make_trade(
            choice(["BUY", "BUY", "SELL", "SELL", "DIVIDEND", "sell"]),
            choice(["1", "2", "3", "10", "0.00000001", "0", "-1"]),
            choice(["10", "12.3456", "0.0001", "0"]),
            date(2025, 7, 2) - timedelta(days=choice(range(150))),
            symbol=choice(["HOT"] * 5 + ["hot", ""]),
            fees=choice([None, "0", "1.25", "-1"]),
            transaction_id=choice(["T", "t", "é"]) + str(i),
        )
        for i in range(900)
    ]


@pytest.fixture(scope="module", params=["made up", "sample"])
def trades(request, spark, sample_data):
    if request.param == "sample":
        return filter_executed_trades(
            read_table(spark, sample_data, TRANSACTIONS), DEFAULTS
        )
    return filter_executed_trades(
        make_df(spark, TRANSACTIONS, _generate_trades()), DEFAULTS
    )


def _collect_sorted_trades(trades) -> list:
    return sorted(
        trades.collect(),
        key=lambda t: (t.transaction_date, t.action, t.transaction_id.encode()),
    )


def test_fifo_realized_pnl_matches_reference(trades):
    open_lots, expected = defaultdict(deque), []
    for row in _collect_sorted_trades(trades):
        queue = open_lots[row.account_id, row.symbol]
        shares_to_sell = row.shares
        if row.action == "BUY":
            queue.append((row, row.shares))
            continue
        while shares_to_sell and queue:
            lot, lot_shares = queue.popleft()
            matched_shares = min(shares_to_sell, lot_shares)
            shares_to_sell -= matched_shares
            if lot_shares > matched_shares:
                queue.appendleft((lot, lot_shares - matched_shares))
            holding_days = (row.transaction_date - lot.transaction_date).days
            expected.append(
                (
                    row.transaction_id,
                    lot.transaction_id,
                    matched_shares,
                    holding_days,
                    matched_shares * (row.price - lot.price),
                )
            )
    assert_rows_equal(
        collect_sorted_rows(
            lots.realized_pnl_fifo(trades).drop("account_id", "symbol")
        ),
        expected,
    )


def test_average_cost_matches_reference(trades):
    positions = defaultdict(lambda: (0, 0))
    expected = []
    for row in _collect_sorted_trades(trades):
        shares_held, avg_cost = positions[row.account_id, row.symbol]
        if row.action == "BUY":
            avg_cost = (
                shares_held * avg_cost + row.shares * row.price + (row.fees or 0)
            ) / (shares_held + row.shares)
        shares_held = (
            shares_held + row.shares
            if row.action == "BUY"
            else max(shares_held - row.shares, 0)
        )
        positions[row.account_id, row.symbol] = shares_held, avg_cost
        expected.append(
            (row.transaction_id, shares_held, float(avg_cost) if shares_held else None)
        )
    result_df = lots.average_cost_ledger(trades)
    assert_rows_equal(
        collect_sorted_rows(
            result_df, "transaction_id", "shares_after", "avg_cost_after"
        ),
        expected,
    )


def test_average_cost_is_numerically_stable_after_repeated_near_liquidations(spark):
    rows = [make_trade("BUY", "0.00000001", 5, "2020-01-01")]
    for i in range(1, 200):
        day = date(2020, 1, 1) + timedelta(days=i)
        rows += [make_trade("BUY", 10**6, i, day), make_trade("SELL", 10**6, 1, day)]
    last_row = (
        lots.average_cost_ledger(make_df(spark, TRANSACTIONS, rows))
        .orderBy("transaction_id")
        .tail(1)[0]
    )
    assert (last_row.shares_after, last_row.avg_cost_after) == (
        Decimal("0.00000001"),
        pytest.approx(199),
    )


def test_irr_is_a_root_when_search_range_brackets_one(spark, sample_data):
    cash_flows = defaultdict(list)
    for row in filter_executed_trades(
        read_table(spark, sample_data, TRANSACTIONS), DEFAULTS
    ).collect():
        amount = row.shares * row.price * (1 if row.action == "SELL" else -1) - (
            row.fees or 0
        )
        cash_flows[row.account_id].append(
            (float(amount), (DEFAULTS.today - row.transaction_date).days / 365)
        )

    def changes_sign(account, *rates: float) -> bool:
        low, high = (
            float(account.end_value)
            + sum(
                amount * (1 + rate) ** years
                for amount, years in cash_flows[account.account_id]
            )
            for rate in rates
        )
        return low * high < 0

    accounts = queries.money_weighted_return(spark, sample_data).collect()
    assert {row.account_id: row.trade_count for row in accounts} == {
        account_id: len(flows) for account_id, flows in cash_flows.items()
    }
    for account in accounts:
        rate = account.annual_rate
        assert changes_sign(account, -0.99, 10) == (rate is not None)
        assert rate is None or changes_sign(account, rate - 1e-7, rate + 1e-7)


def test_irr_for_single_trade_accounts(spark):
    rows = [
        make_trade("BUY", 10, 100, "2024-06-30", account_id="ten percent"),
        make_trade("BUY", 10, 100, "2024-06-30", account_id="unpriced", symbol="NONE"),
        make_trade("SELL", 10, 100, "2024-06-30", account_id="short"),
    ]
    prices_df = valuation.get_latest_prices(
        make_df(spark, MARKET_DATA, [make_tick("AAA", 110)])
    )
    assert collect_sorted_rows(
        ledger.money_weighted_return(
            make_df(spark, TRANSACTIONS, rows), prices_df, DEFAULTS
        )
    ) == [
        ("short", 1, 0, None),
        ("ten percent", 1, 1100, pytest.approx(0.1, abs=1e-7)),
        ("unpriced", 1, 0, None),
    ]


def _cap_and_redistribute(weights: list[float], cap: float) -> list[float]:
    for _ in weights:
        excess = sum(weight - cap for weight in weights if weight > cap)
        uncapped_total = sum(weight for weight in weights if weight < cap)
        weights = [
            weight * (1 + excess / uncapped_total) if weight < cap else cap
            for weight in weights
        ]
    return weights


@pytest.mark.parametrize("cap", [0.2, 0.07])
def test_capped_rebalance_matches_iterative_redistribution(spark, cap):
    choice = random.Random(5).choice
    shares_by_account = {
        str(size): [choice([1, 1, 3, 50, 2_000, 10**6]) for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [
        make_holding(f"S{i}", count, 1, account_id=account_id)
        for account_id, shares in shares_by_account.items()
        for i, count in enumerate(shares)
    ]
    holdings_df = make_df(
        spark, HOLDINGS, [*rows, make_holding("UNPRICED", 5, 1, account_id="3")]
    )
    ticks_df = make_df(spark, MARKET_DATA, [make_tick(f"S{i}", 2) for i in range(40)])
    expected = []
    for account_id, shares in shares_by_account.items():
        weights = [count / sum(shares) for count in shares]
        targets = _cap_and_redistribute(weights, max(cap, 1 / len(shares)))
        expected += [
            (account_id, f"S{n}", weights[n], target, target * sum(shares))
            for n, target in enumerate(targets)
        ]
    positions_df = valuation.get_fresh_positions(holdings_df, ticks_df, DEFAULTS)
    assert_rows_equal(
        collect_sorted_rows(allocation.capped_rebalance(positions_df, cap)), expected
    )


def test_compound_returns_preserves_total_loss(spark):
    daily_returns_df = create_literal_df(
        spark,
        [{"daily_return": value} for value in (0.5, -1.0, 0.5)],
        "daily_return double",
    )
    assert (
        daily_returns_df.agg(returns.compound_returns("daily_return")).first()[0] == -1
    )


def test_open_lots_match_split_adjusted_fifo_reference(spark, run):
    choice = random.Random(5).choice
    actions = ["BUY"] * 9 + ["TRANSFER_IN", "TRANSFER_OUT"] + ["SELL"] * 7 + ["SPLIT"]
    rows = [
        row | {"action": choice(actions), "symbol": choice("AAABCD")}
        for row in _generate_trades()
    ]
    split_terms = [
        (row["transaction_id"], *choice([(2, 1), (3, 2), (1, 3), (0, 1), (None, 1)]))
        for row in rows * 2
    ]
    split_ratios = {
        transaction_id: Fraction(new, old)
        for transaction_id, new, old in split_terms
        if new
    }
    action_priority = {
        "SPLIT": 0,
        "BUY": 1,
        "TRANSFER_IN": 1,
        "SELL": 2,
        "TRANSFER_OUT": 2,
    }
    rows_to_date = [row for row in rows if row["transaction_date"] <= DEFAULTS.today]
    lots_by_symbol = defaultdict(list)
    for row in sorted(
        rows_to_date,
        key=lambda r: (
            r["transaction_date"],
            action_priority[r["action"]],
            r["transaction_id"].encode(),
        ),
    ):
        queue, shares, priority = (
            lots_by_symbol[row["symbol"]],
            Fraction(row["shares"]),
            action_priority[row["action"]],
        )
        if priority == 0:
            for lot in queue:
                lot.update(
                    {
                        field: lot[field] * split_ratios.get(row["transaction_id"], 1)
                        for field in ("left", "factor")
                    }
                )
        elif min(shares, Fraction(row["price"])) > 0 and priority == 1:
            queue.append(row | {"left": shares, "factor": 1})
        elif min(shares, Fraction(row["price"])) > 0:
            for lot in queue:
                shares, lot["left"] = max(0, shares - lot["left"]), max(
                    0, lot["left"] - shares
                )
    expected = []
    for symbol, queue in lots_by_symbol.items():
        open_lots = [lot for lot in queue if lot["left"] >= Fraction(1, 10**6)]
        total_shares = sum(lot["left"] for lot in open_lots)
        for lot in open_lots:
            metrics = (
                lot["left"],
                lot["factor"],
                Fraction(lot["price"]) / lot["factor"],
                total_shares,
            )
            expected.append(
                (
                    "main",
                    symbol,
                    lot["transaction_id"],
                    lot["transaction_date"],
                    *map(float, metrics),
                )
            )
    run.store.append(TRANSACTIONS, make_df(spark, TRANSACTIONS, rows))
    split_term_rows = [
        dict(zip(("transaction_id", "new_shares", "old_shares"), terms, strict=True))
        for terms in split_terms
    ]
    assert_rows_equal(
        collect_sorted_rows(
            rebuild_lots(run, make_df(spark, SPLIT_TERMS, split_term_rows))
        ),
        expected,
    )
    splits_without_ratio = [
        row
        for row in rows_to_date
        if row["action"] == "SPLIT" and row["transaction_id"] not in split_ratios
    ]
    assert (
        run.quarantined("rebuild_lots", "splits").count()
        == len(splits_without_ratio)
        > 0
    )

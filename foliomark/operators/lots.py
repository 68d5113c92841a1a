"""Tax lots and moving average cost, computed by replaying each position's trades.

Trades can be heavily skewed towards one position, so nothing here loops over a position. Order-dependent
logic is expressed as running sums and minima, which ``OrderedGroups`` distributes across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.functions.money import (
    AMOUNT,
    PRICE,
    SHARES,
    TOTAL_SHARES,
    gross_amount,
    ratio,
)
from foliomark.operators.keyed import skew_join
from foliomark.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_product,
    running_sum,
)
from foliomark.operators.staging import (
    is_in_date_range,
    has_positive_amounts,
    net_amount,
    net_shares,
)
from foliomark.settings import Settings
from foliomark.workspace import materialize_as_parquet

_POSITION_KEY = ("account_id", "symbol")
# Within a day, purchases come before sales because "BUY" sorts before "SELL".
_TRADE_ORDER = ("transaction_date", "action", "transaction_id")
_INFLOWS = ("BUY", "TRANSFER_IN")
_OUTFLOWS = ("SELL", "TRANSFER_OUT")
# Scale share quantities to whole numbers so they can be summed as doubles without rounding error.
_SHARE_SCALE_FACTOR = 10**8
# A lot with fewer shares than this is treated as closed.
_MIN_SHARES = 1e-6


def _compute_running_positions(trades: DataFrame) -> OrderedGroups:
    """Add the cumulative shares ``bought`` and the shares held before and after each trade.

    A sale cannot take a position below 0. The running minimum of the unclamped balance tracks the
    oversold shares that are ignored, so subtracting that minimum gives the actual holding.
    """
    projected_trades = trades.select(
        *_POSITION_KEY, *_TRADE_ORDER, "shares", "price", "fees"
    )
    balance_before = F.col("balance") - net_shares()
    held_before = balance_before - F.col("lowest_balance")
    return (
        OrderedGroups.of(projected_trades, _POSITION_KEY, _TRADE_ORDER)
        .with_running(
            balance=running_sum(net_shares()),
            bought=running_sum(F.greatest(net_shares(), F.lit(0))),
        )
        .with_running(lowest_balance=running_min(balance_before))
        .with_columns(
            held_before=held_before,
            held_after=F.greatest(held_before + net_shares(), F.lit(0)),
        )
    )


def realized_pnl_fifo(trades: DataFrame) -> DataFrame:
    """Compute realized P&L by matching sales from ``staging.filter_executed_trades`` to purchases in FIFO order.

    A position's shares are numbered in purchase order, so each purchase and each sale covers an interval
    of share numbers, and overlapping intervals are matches. Scanning the intervals in start order
    finds every overlap where it begins, which avoids a join between sales and purchases.
    """
    is_buy = F.col("action") == "BUY"
    cumulative_bought = F.col("bought")
    share_intervals = (
        _compute_running_positions(trades)
        .to_frame()
        .select(
            *_POSITION_KEY,
            *_TRADE_ORDER,
            "price",
            (
                cumulative_bought
                - F.when(is_buy, F.col("shares")).otherwise(F.col("held_before"))
            ).alias("start"),
            (
                cumulative_bought - F.when(is_buy, 0).otherwise(F.col("held_after"))
            ).alias("end"),
        )
        .filter(F.col("start") < F.col("end"))
    )
    interval = F.struct("end", "transaction_id", "transaction_date", "price")
    matched_shares = F.least("buy.end", "sell.end") - F.col("start")
    matches = (
        OrderedGroups.of(share_intervals, _POSITION_KEY, ["start", "action"])
        .with_running(
            buy=running_max(F.when(is_buy, interval)),
            sell=running_max(F.when(~is_buy, interval)),
        )
        .to_frame()
        .filter(F.col("sell").isNotNull() & (matched_shares > 0))
    )
    gain_per_share = (F.col("sell.price") - F.col("buy.price")).cast(PRICE)
    return matches.select(
        *_POSITION_KEY,
        F.col("sell.transaction_id").alias("sell_transaction_id"),
        F.col("buy.transaction_id").alias("buy_transaction_id"),
        matched_shares.cast(SHARES).alias("matched_shares"),
        F.datediff("sell.transaction_date", "buy.transaction_date").alias(
            "holding_days"
        ),
        gross_amount(matched_shares.cast(SHARES), gain_per_share)
        .cast(AMOUNT)
        .alias("realized_pnl"),
    )


def average_cost_ledger(trades: DataFrame) -> DataFrame:
    """Return shares held and moving average cost, including fees, after each trade from ``staging.filter_executed_trades``."""
    is_buy = F.col("action") == "BUY"
    is_open = F.col("held_after") > 0
    prior_cost_weight = F.when(is_buy, ratio("held_before", "held_after")).otherwise(
        is_open.cast("double")
    )
    added_cost_per_share = F.when(is_buy, ratio(net_amount(), "held_after")).otherwise(
        0.0
    )
    ledger = (
        _compute_running_positions(trades)
        .with_recurrence("average", prior_cost_weight, added_cost_per_share)
        .to_frame()
    )
    return ledger.select(
        "transaction_id",
        *_POSITION_KEY,
        "transaction_date",
        F.col("held_after").cast(TOTAL_SHARES).alias("shares_after"),
        F.when(is_open, F.col("average")).alias("avg_cost_after"),
    )


def get_split_ratios(
    transactions: DataFrame, split_terms: DataFrame, settings: Settings
) -> DataFrame:
    """Return splits booked by the as-of date, each with the ``ratio`` from its latest valid notice, or null if none."""
    valid_terms = split_terms.filter(
        (F.col("new_shares") > 0) & (F.col("old_shares") > 0)
    )
    latest_ratio = F.max_by(ratio("new_shares", "old_shares"), "record_id")
    ratios = valid_terms.groupBy("transaction_id").agg(latest_ratio.alias("ratio"))
    splits = transactions.filter(
        (F.col("action") == "SPLIT") & is_in_date_range(end=settings.today)
    )
    return splits.select("transaction_id", *_POSITION_KEY, "transaction_date").join(
        ratios, "transaction_id", "left"
    )


def compute_open_lots(
    transactions: DataFrame, splits: DataFrame, settings: Settings
) -> DataFrame:
    """Return the purchase and transfer-in lots still open after sales, transfers out and splits from ``get_split_ratios``.

    Within a day, splits apply first, then inflows, then outflows. Outflows consume shares in FIFO order, and any excess
    over the position is ignored. Trades are normalized to pre-split units by dividing by the cumulative split factor.
    In those units, a lot's remainder is the position just after it opened minus all later outflows, capped at the lot size.
    """
    action = F.col("action")
    units = F.col("units")
    cumulative_factor = F.col("factor")
    is_inflow = action.isin(*_INFLOWS)
    is_valid_flow = (
        action.isin(*_INFLOWS, *_OUTFLOWS)
        & has_positive_amounts()
        & is_in_date_range(end=settings.today)
    )
    share_flows = transactions.filter(is_valid_flow).select(
        *splits.drop("ratio").columns,
        "price",
        F.when(is_inflow, 1).otherwise(2).alias("phase"),
        (
            F.when(is_inflow, F.col("shares")).otherwise(-F.col("shares"))
            * _SHARE_SCALE_FACTOR
        ).alias("booked"),
    )
    events = share_flows.unionByName(
        splits.dropna(subset="ratio").withColumn("phase", F.lit(0)),
        allowMissingColumns=True,
    )
    balance_before = F.col("balance") - units
    running_balances = materialize_as_parquet(
        OrderedGroups.of(
            events, _POSITION_KEY, ["transaction_date", "phase", "transaction_id"]
        )
        .with_running(factor=running_product(F.col("ratio")))
        .with_columns(units=F.coalesce(ratio("booked", cumulative_factor), F.lit(0.0)))
        .with_running(
            balance=running_sum(units),
            given_up=running_sum(F.greatest(-units, F.lit(0.0))),
        )
        .with_running(lowest_balance=running_min(balance_before))
        .to_frame()
    )
    final_states = running_balances.groupBy(*_POSITION_KEY).agg(
        F.max_by(
            F.struct("factor", "given_up"),
            F.struct("transaction_date", "phase", "transaction_id"),
        ).alias("end")
    )
    prior_units = balance_before - F.col("lowest_balance")
    consumed_units = F.greatest(
        F.col("end.given_up") - F.col("given_up") - prior_units, F.lit(0.0)
    )
    split_factor = ratio("end.factor", cumulative_factor)
    open_lots = (
        skew_join(
            running_balances.filter("phase = 1"), final_states, list(_POSITION_KEY)
        )
        .select(
            *_POSITION_KEY,
            F.col("transaction_id").alias("lot_transaction_id"),
            F.col("transaction_date").alias("opened_date"),
            (
                (F.col("booked") - consumed_units * cumulative_factor)
                * split_factor
                / _SHARE_SCALE_FACTOR
            ).alias("lot_shares"),
            split_factor.alias("split_factor"),
            ratio("price", split_factor).alias("cost_per_share"),
        )
        .filter(F.col("lot_shares") >= _MIN_SHARES)
    )
    position_totals = open_lots.groupBy(*_POSITION_KEY).agg(
        F.sum("lot_shares").alias("position_shares")
    )
    return skew_join(open_lots, position_totals, list(_POSITION_KEY))

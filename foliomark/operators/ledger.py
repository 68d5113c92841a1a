"""Trade history analytics: cash flows, historical positions, money-weighted returns and booking errors.

``trades`` is always the output of ``staging.filter_executed_trades``; ``transactions`` is the raw table.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.catalog import CORE_ACTIONS
from foliomark.functions.dates import month_number, month_start
from foliomark.functions.money import (
    AMOUNT,
    PRICE,
    TOTAL_CENTS,
    TOTAL_SHARES,
    bulk_value,
    gross_amount,
    zero_if_null,
    ratio,
)
from foliomark.operators.keyed import skew_join
from foliomark.operators.staging import (
    by_side,
    is_in_date_range,
    has_positive_amounts,
    net_amount,
    net_shares,
)
from foliomark.settings import Settings

_POSITION_KEY = ["account_id", "symbol"]

# Search bounds and tolerance for the annual internal rate of return (IRR).
_RATE_RANGE = (-0.99, 10.0)
_RATE_TOLERANCE = 1e-8


def _invested_amount() -> Column:
    """Return a trade's signed net amount: positive for a purchase, negative for a sale."""
    return by_side(net_amount(), -net_amount())


def monthly_cash_flows(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate purchases, sales, dividends and fees per account and month."""
    action = F.col("action")
    is_valid = (
        is_in_date_range(settings.first_trade_date, settings.today)
        & has_positive_amounts()
    )
    monthly_totals = (
        transactions.filter(is_valid & action.isin(*CORE_ACTIONS))
        .groupBy(
            "account_id", F.trunc("transaction_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("transaction_count"),
            zero_if_null(F.sum(F.when(action == "BUY", net_amount()))).alias("bought"),
            zero_if_null(F.sum(F.when(action == "SELL", net_amount()))).alias("sold"),
            zero_if_null(F.sum(F.when(action == "DIVIDEND", gross_amount()))).alias(
                "dividends"
            ),
            zero_if_null(F.sum("fees")).cast(TOTAL_CENTS).alias("total_fees"),
            F.sum(_invested_amount()).alias("net_invested"),
        )
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month_start")
    return monthly_totals.withColumn(
        "cumulative_invested", F.sum("net_invested").over(cumulative_window)
    )


def holdings_reconciliation(holdings: DataFrame, trades: DataFrame) -> DataFrame:
    """Return positions whose stored shares differ from the net shares of their trades."""
    held_shares = holdings.select(*_POSITION_KEY, F.col("shares").alias("held"))
    traded_shares = trades.groupBy(_POSITION_KEY).agg(
        F.sum(net_shares()).alias("net"), F.count("*").alias("trades")
    )
    difference = zero_if_null("held") - zero_if_null("net")
    break_type = (
        F.when(F.col("held").isNull(), "no_holding")
        .when(F.col("net").isNull(), "no_trades")
        .otherwise("mismatch")
    )
    return (
        held_shares.join(traded_shares, _POSITION_KEY, "full")
        .filter(difference != 0)
        .select(
            *_POSITION_KEY,
            zero_if_null("held").cast(TOTAL_SHARES).alias("held_shares"),
            zero_if_null("net").cast(TOTAL_SHARES).alias("traded_shares"),
            difference.cast(TOTAL_SHARES).alias("difference"),
            zero_if_null("trades").alias("trade_count"),
            break_type.alias("break_type"),
        )
    )


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions that duplicate an earlier one's business key, along with the original's ID."""
    business_key = F.struct(
        "account_id", "symbol", "action", "transaction_date", "shares", "price", "fees"
    )
    keyed_transactions = transactions.select(
        "transaction_id", "created_at", business_key.alias("terms")
    )
    creation_order = F.struct(
        F.col("created_at").isNull(), "created_at", "transaction_id"
    )
    duplicate_groups = (
        keyed_transactions.groupBy("terms")
        .agg(
            F.min_by("transaction_id", creation_order).alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return (
        skew_join(keyed_transactions, duplicate_groups, "terms", "inner")
        .filter(F.col("transaction_id") != F.col("original_id"))
        .select(
            "transaction_id",
            "terms.account_id",
            "terms.symbol",
            "terms.transaction_date",
            F.col("original_id").alias("original_transaction_id"),
            "group_size",
            gross_amount("terms.shares", "terms.price")
            .cast(AMOUNT)
            .alias("gross_amount"),
        )
    )


def trade_slippage(
    trades: DataFrame, closes: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compute each trade's slippage against the latest close at most ``max_age_days`` old; positive is worse.

    Each close is forward-filled over the days it is valid, which turns the as-of join into an equi-join.
    """
    next_close_date = F.lead("price_date").over(
        Window.partitionBy("symbol").orderBy("price_date")
    )
    valid_through = F.least(
        F.date_sub(next_close_date, 1), F.date_add("price_date", max_age_days)
    )
    filled_closes = closes.withColumn("last_day", valid_through).select(
        "symbol",
        F.explode(F.sequence("price_date", "last_day")).alias("transaction_date"),
        F.col("price_date").alias("close_date"),
        "close_price",
    )
    price_diff = F.col("price") - F.col("close_price")
    slippage_per_share = by_side(price_diff, -price_diff).cast(PRICE)
    return trades.join(filled_closes, ["symbol", "transaction_date"], "left").select(
        "transaction_id",
        *_POSITION_KEY,
        "transaction_date",
        "close_date",
        "close_price",
        gross_amount(price=slippage_per_share).cast(AMOUNT).alias("slippage_amount"),
        (10_000 * ratio(slippage_per_share, "close_price")).alias("slippage_bps"),
    )


def holding_spans(trades: DataFrame, settings: Settings) -> DataFrame:
    """Compute the shares held between consecutive trade dates, as input to ``returns.account_returns``."""
    # Collapse trades that predate the price history into an opening balance.
    span_start = F.greatest(
        "transaction_date", F.lit(settings.history_start.date())
    ).alias("held_after")
    position_window = Window.partitionBy(_POSITION_KEY).orderBy("held_after")
    return (
        trades.groupBy(*_POSITION_KEY, span_start)
        .agg(F.sum(net_shares()).alias("change"))
        .withColumns(
            {
                "shares": F.sum("change").over(position_window),
                "held_through": F.lead("held_after").over(position_window),
            }
        )
        .filter(F.col("shares") > 0)
        .drop("change")
    )


def _forward_fill_months(
    monthly_df: DataFrame, keys: list[str], last_month: Column
) -> DataFrame:
    """Forward-fill each key's missing months through ``last_month``."""
    next_month = F.lead("month").over(Window.partitionBy(keys).orderBy("month"))
    return (
        monthly_df.filter(F.col("month") <= last_month)
        .withColumn("until", F.coalesce(next_month - 1, last_month))
        .withColumn("month", F.explode(F.sequence("month", "until")))
        .drop("until")
    )


def account_value_history(
    trades: DataFrame, closes: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild each account's positions from its trades and value them at every month end in the lookback period."""
    first_month = month_number(F.lit(settings.history_start.date()))
    last_month = month_number(F.lit(settings.today + timedelta(days=1))) - 1
    balances = (
        trades.groupBy(
            *_POSITION_KEY,
            F.greatest(month_number("transaction_date"), first_month).alias("month"),
        )
        .agg(F.sum(net_shares()).alias("change"))
        .withColumn(
            "shares",
            F.sum("change").over(Window.partitionBy(_POSITION_KEY).orderBy("month")),
        )
    )
    monthly_closes = closes.groupBy(
        "symbol", month_number("price_date").alias("month")
    ).agg(F.max_by("close_price", "price_date").alias("price"))
    is_open = F.col("shares") > 0
    return (
        _forward_fill_months(balances, _POSITION_KEY, last_month)
        .join(
            _forward_fill_months(monthly_closes, ["symbol"], last_month),
            ["symbol", "month"],
            "left",
        )
        .groupBy(
            "account_id", F.last_day(month_start(F.col("month"))).alias("month_end")
        )
        .agg(
            F.count_if(is_open).alias("position_count"),
            F.count_if(is_open & F.col("price").isNull()).alias("unpriced_count"),
            zero_if_null(F.sum(F.when(is_open, bulk_value("shares", "price")))).alias(
                "market_value"
            ),
        )
    )


def _solve_irr(cash_flows: Column, end_value: Column) -> Column:
    """Use bisection to find the rate at which compounded cash flows offset ``end_value``; null without a sign change."""

    def future_value_sign(rate: Column) -> Column:
        return F.signum(
            F.aggregate(
                cash_flows,
                end_value,
                lambda acc, flow: acc + flow.amount * (1 + rate) ** flow.years,
            )
        )

    min_rate, max_rate = _RATE_RANGE
    num_iterations = math.ceil(math.log2((max_rate - min_rate) / _RATE_TOLERANCE))
    step_sizes = F.lit(
        [(max_rate - min_rate) / 2**n for n in range(1, num_iterations + 1)]
    )

    def update_lower_bound(state: Column, step_size: Column) -> Column:
        midpoint = state.rate + step_size
        return F.when(
            future_value_sign(midpoint) == state.sign, state.withField("rate", midpoint)
        ).otherwise(state)

    initial_state = F.struct(
        F.lit(min_rate).alias("rate"), future_value_sign(F.lit(min_rate)).alias("sign")
    )
    changes_sign = (
        future_value_sign(F.lit(min_rate)) * future_value_sign(F.lit(max_rate)) < 0
    )
    return F.when(
        changes_sign, F.aggregate(step_sizes, initial_state, update_lower_bound).rate
    )


def money_weighted_return(
    trades: DataFrame, prices: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each account's internal rate of return from its purchases, sales and open positions.

    Cash flows are netted per day first, so the solver's input array has at most one element per date.
    """
    years = F.datediff(F.lit(settings.today), "transaction_date") / 365
    cash_flow = F.struct(
        years.alias("years"), (-F.col("invested")).cast("double").alias("amount")
    )
    cash_flows = (
        trades.groupBy("account_id", "transaction_date")
        .agg(F.sum(_invested_amount()).alias("invested"), F.count("*").alias("trades"))
        .groupBy("account_id")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sort_array(F.collect_list(cash_flow)).alias("flows"),
        )
    )
    open_positions = (
        trades.groupBy(_POSITION_KEY)
        .agg(F.sum(net_shares()).alias("shares"))
        .filter("shares > 0")
    )
    account_values = (
        skew_join(open_positions, prices, "symbol")
        .groupBy("account_id")
        .agg(F.sum(bulk_value("shares", "price")).alias("end_value"))
    )
    end_value = zero_if_null("end_value")
    return cash_flows.join(account_values, "account_id", "left").select(
        "account_id",
        "trade_count",
        end_value.alias("end_value"),
        _solve_irr(F.col("flows"), end_value.cast("double")).alias("annual_rate"),
    )

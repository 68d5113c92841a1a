"""Staging layer that filters and flags raw ticks, holdings and transactions for downstream use."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.catalog import CORE_ACTIONS
from foliomark.functions.dates import time_bucket
from foliomark.functions.labels import LARGE_POSITION_COST, position_size_category
from foliomark.functions.money import AMOUNT, SHARES, gross_amount, zero_if_null, ratio
from foliomark.settings import Settings


def latest_tick_order() -> list[Column]:
    """Return the latest-first sort order for ticks, with ``id`` as a tiebreaker for deterministic results."""
    return [F.desc("price_timestamp"), F.desc("id")]


def filter_in_range_ticks(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Return ticks priced strictly between the configured bounds."""
    return ticks.filter(
        (F.col("price") > settings.min_price) & (F.col("price") < settings.max_price)
    )


def filter_valid_ticks(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Return ticks with in-range prices from the start of the lookback period onwards."""
    return filter_in_range_ticks(ticks, settings).filter(
        F.col("price_timestamp") >= settings.history_start
    )


def is_fresh(settings: Settings) -> Column:
    """Check whether a tick is recent enough to value a position."""
    return F.col("price_timestamp") >= settings.fresh_since


def arrival_time() -> Column:
    """Return a tick's ingestion time, falling back to its event time if null."""
    return F.coalesce("created_at", "price_timestamp")


def price_change(prev_price: Column) -> Column:
    """Return the fractional change from ``prev_price``, or 0 for a symbol's first tick."""
    return zero_if_null(ratio(F.col("price") - prev_price, prev_price))


def _with_recency_rank(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Add each tick's rank ``rn`` within its symbol, latest first, and the previous tick's price.

    Ticks are ranked within short time buckets. A summary row per bucket supplies the tick count of newer buckets
    and the previous bucket's closing price. The number of buckets per symbol is bounded by the date range.
    """
    ticks = ticks.withColumn("slot", time_bucket("price_timestamp", bucket_seconds))
    keys = ["symbol", "slot"]
    tick_window = Window.partitionBy(*keys).orderBy(*latest_tick_order())
    bucket_window = Window.partitionBy("symbol").orderBy(F.desc("slot"))
    bucket_stats_df = (
        ticks.groupBy(keys)
        .agg(
            F.count("*").alias("ticks"),
            F.max_by("price", F.struct("price_timestamp", "id")).alias("close"),
        )
        .withColumns(
            {
                "newer": F.sum("ticks").over(bucket_window) - F.col("ticks"),
                "before": F.lead("close").over(bucket_window),
            }
        )
    )
    return (
        ticks.withColumns(
            {
                "rn": F.row_number().over(tick_window),
                "prev_price": F.lead("price").over(tick_window),
            }
        )
        .join(bucket_stats_df, keys, "left")
        .withColumns(
            {
                "rn": F.col("rn") + F.col("newer"),
                "prev_price": F.coalesce("prev_price", "before"),
            }
        )
    )


def stage_market_data(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Return valid ticks with recency rank ``rn``, change from the previous tick, and freshness and volume flags."""
    passthrough_cols = [
        "volume",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adjusted_close",
    ]
    passthrough_cols += ["price_timestamp", "source", "created_at"]
    ranked_df = _with_recency_rank(
        filter_valid_ticks(ticks, settings), settings.ranking_slot_seconds
    )
    return ranked_df.select(
        "symbol",
        "price",
        "prev_price",
        price_change(F.col("prev_price")).alias("price_change_pct"),
        *passthrough_cols,
        "rn",
        is_fresh(settings).alias("is_fresh"),
        (zero_if_null("volume") > 0).alias("has_volume"),
    )


def filter_active_holdings(holdings: DataFrame) -> DataFrame:
    """Return holdings with positive shares."""
    return holdings.filter(F.col("shares") > 0)


def filter_valid_holdings(holdings: DataFrame) -> DataFrame:
    """Return the holdings included in reports: those with positive shares and a positive average cost."""
    return filter_active_holdings(holdings).filter(F.col("avg_cost") > 0)


def stage_holdings(holdings: DataFrame) -> DataFrame:
    """Return active holdings with unrounded cost basis, validity flags and size category."""
    cost = gross_amount(price="avg_cost")
    is_valid = zero_if_null("avg_cost") > 0
    return filter_active_holdings(holdings).select(
        "account_id",
        "symbol",
        "shares",
        "avg_cost",
        "cost_basis",
        "sector",
        "industry",
        "updated_at",
        "created_at",
        F.when(is_valid, cost).otherwise(0).cast(AMOUNT).alias("total_cost_basis"),
        is_valid.alias("is_valid_holding"),
        (zero_if_null(cost) > LARGE_POSITION_COST).alias("is_large_position"),
        position_size_category(cost).alias("position_size_category"),
    )


def is_in_date_range(start: date | None = None, end: date | None = None) -> Column:
    """Check whether the transaction date is within the inclusive bounds, either of which may be omitted."""
    trade_date = F.col("transaction_date")
    return (trade_date >= start if start else F.lit(True)) & (
        trade_date <= end if end else F.lit(True)
    )


def has_positive_amounts() -> Column:
    """Check whether a trade's shares and price are both positive."""
    return (F.col("shares") > 0) & (F.col("price") > 0)


def by_side(buy_value: Column, sell_value: Column) -> Column:
    """Return ``buy_value`` for buys, ``sell_value`` for sells, and 0 for any other action."""
    return (
        F.when(F.col("action") == "BUY", buy_value)
        .when(F.col("action") == "SELL", sell_value)
        .otherwise(0)
    )


def net_shares() -> Column:
    """Return a trade's signed share quantity: positive for buys and negative for sells."""
    return by_side(F.col("shares"), -F.col("shares")).cast(SHARES)


def net_amount() -> Column:
    """Return the unrounded purchase cost including fees, or sale proceeds net of fees."""
    fees = zero_if_null("fees")
    return by_side(gross_amount() + fees, gross_amount() - fees).cast(AMOUNT)


def filter_executed_trades(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Return buys and sells with positive shares and price, executed on or before the as-of date."""
    return transactions.filter(
        F.col("action").isin("BUY", "SELL")
        & has_positive_amounts()
        & is_in_date_range(end=settings.today)
    )


def stage_transactions(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Return ``CORE_ACTIONS`` transactions with net amounts, calendar fields and validity flags."""
    is_core_action = F.col("action").isin(*CORE_ACTIONS)
    return transactions.filter(
        is_in_date_range(settings.first_trade_date) & is_core_action
    ).select(
        "account_id",
        "transaction_date",
        "symbol",
        "action",
        "shares",
        "price",
        "fees",
        "total_amount",
        "notes",
        "created_at",
        net_amount().alias("net_amount"),
        net_shares().alias("net_shares"),
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
        F.quarter("transaction_date").alias("transaction_quarter"),
        is_core_action.alias("is_valid_action"),
        is_in_date_range(end=settings.today).alias("is_valid_date"),
        F.coalesce(has_positive_amounts(), F.lit(False)).alias("is_valid_amounts"),
    )

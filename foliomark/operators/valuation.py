"""Current position valuation and the position mart built from it."""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.catalog import MART
from foliomark.functions.labels import concentration_risk, performance_category
from foliomark.functions.money import (
    AMOUNT,
    TOTAL_CENTS,
    gross_amount,
    zero_if_null,
    percentage,
    ratio,
)
from foliomark.operators import staging
from foliomark.operators.keyed import (
    first_per_key,
    skew_join,
    global_aggregates,
    top_per_key,
)
from foliomark.settings import Settings
from foliomark.workspace import materialize_as_parquet

# Mart columns that depend on the staging layer and are omitted when the mart is built from raw tables.
STAGED_COLUMNS = ("position_size_category", "daily_change_pct", "profit_margin")
# Few symbols have a longer gap between ticks. This value affects performance only, not results.
_RECENT_TICK_LOOKBACK = timedelta(days=7)


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol, without freshness or validity checks."""
    latest_ticks = first_per_key(ticks, ["symbol"], staging.latest_tick_order())
    return latest_ticks.select("symbol", "price", "volume", "price_timestamp", "source")


def get_fresh_prices(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Return each symbol's latest valid tick within the freshness window. Only fresh ticks are scanned."""
    return get_latest_prices(
        staging.filter_valid_ticks(ticks, settings).filter(staging.is_fresh(settings))
    )


def get_recent_window_start(settings: Settings) -> datetime:
    """Return the start of a window covering the last two ticks of nearly every symbol with a fresh tick."""
    return settings.fresh_since - _RECENT_TICK_LOOKBACK


def _filter_ticks_by_symbols(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter ticks to ``symbols``. No ticks are read if ``symbols`` is empty.

    A semi-join alone would decode every row. One range predicate per first character (at most 128) is pushed down
    to the scan so it can skip the row groups of other symbols.
    """
    symbol_ranges = (
        symbols.groupBy(F.least(F.ascii("symbol"), F.lit(127)))
        .agg(F.min("symbol"), F.max("symbol"))
        .collect()
    )
    in_range = reduce(
        operator.or_,
        (F.col("symbol").between(*bounds) for _, *bounds in symbol_ranges),
        F.lit(False),
    )
    return ticks.filter(in_range).join(symbols, "symbol", "left_semi")


def get_fresh_prices_with_change(
    ticks: DataFrame,
    symbols: DataFrame,
    settings: Settings,
    recent_ticks: DataFrame | None = None,
) -> DataFrame:
    """Return ``get_fresh_prices`` for ``symbols`` with the change from the previous valid tick, regardless of its age.

    Equivalent to the staged ticks of rank 1, without ranking the full history. Ticks before
    ``get_recent_window_start`` are read only for symbols with no previous tick in the recent window.
    ``recent_ticks`` can supply a cheaper source for that window, such as a partition-pruned read.
    """
    order = staging.latest_tick_order()
    is_recent = F.col("price_timestamp") >= get_recent_window_start(settings)
    valid_recent_ticks = staging.filter_valid_ticks(
        ticks if recent_ticks is None else recent_ticks, settings
    ).filter(is_recent)
    latest_ticks = materialize_as_parquet(
        top_per_key(valid_recent_ticks, ["symbol"], order, 2, "rn")
        .withColumn(
            "previous",
            F.lead("price").over(Window.partitionBy("symbol").orderBy(*order)),
        )
        .filter((F.col("rn") == 1) & staging.is_fresh(settings))
        .join(symbols.select("symbol").distinct(), "symbol", "left_semi")
        .select("symbol", "price", "volume", "price_timestamp", "previous")
    )
    older_ticks = _filter_ticks_by_symbols(
        staging.filter_valid_ticks(ticks, settings).filter(~is_recent),
        latest_ticks.filter(F.isnull("previous")),
    )
    change_pct = staging.price_change(F.coalesce("previous", "long_ago")).alias(
        "daily_change_pct"
    )
    fallback_prices = first_per_key(older_ticks, ["symbol"], order).select(
        "symbol", F.col("price").alias("long_ago")
    )
    return latest_ticks.join(fallback_prices, "symbol", "left").select(
        "symbol", "price", "volume", "price_timestamp", change_pct
    )


def value_positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Value holdings at one price per symbol. Unpriced positions report zeros rather than a loss."""
    market_value = gross_amount()
    pnl = market_value - F.col("cost_basis")
    metrics = {
        "current_price": zero_if_null("price"),
        "market_value": zero_if_null(market_value).cast(AMOUNT),
        "unrealized_pnl": zero_if_null(pnl),
        "return_percentage": percentage(zero_if_null(pnl), "cost_basis"),
        "profit_margin": F.when(market_value > 0, ratio(pnl, market_value)).otherwise(
            0.0
        ),
    }
    return skew_join(holdings, prices, "symbol").withColumns(metrics).drop("price")


def get_fresh_positions(
    holdings: DataFrame, ticks: DataFrame, settings: Settings
) -> DataFrame:
    """Value valid holdings at fresh prices, for reports that need the mart's rows but not its totals."""
    return value_positions(
        staging.filter_valid_holdings(holdings), get_fresh_prices(ticks, settings)
    )


def portfolio_summary(holdings: DataFrame, ticks: DataFrame) -> DataFrame:
    """Value each active holding at its symbol's latest price."""
    return value_positions(
        staging.filter_active_holdings(holdings), get_latest_prices(ticks)
    ).select(
        "symbol",
        "shares",
        "avg_cost",
        "cost_basis",
        "current_price",
        "market_value",
        "unrealized_pnl",
        "return_percentage",
        "sector",
        "industry",
        "updated_at",
    )


def _total_aggregates() -> dict[str, Column]:
    return {
        "total_portfolio_value": zero_if_null(F.sum("market_value")),
        "total_cost_basis": zero_if_null(F.sum("cost_basis")).cast(TOTAL_CENTS),
        "total_unrealized_pnl": zero_if_null(F.sum("unrealized_pnl")),
    }


def portfolio_totals(positions: DataFrame) -> DataFrame:
    """Sum value, cost and P&L across accounts. Cost includes unpriced positions, so P&L is not value minus cost."""
    return positions.agg(
        *(total.alias(name) for name, total in _total_aggregates().items())
    )


def _build_mart(
    holdings: DataFrame, prices: DataFrame, settings: Settings
) -> DataFrame:
    # The positions are computed twice, for the totals and for the rows, so ``prices`` must be cheap to read.
    positions = value_positions(holdings, prices)
    market_value = F.col("market_value")
    total_value = F.col("total_portfolio_value")
    enriched = (
        positions.withColumn(
            "totals", global_aggregates(positions, **_total_aggregates())
        )
        .select("*", "totals.*")
        .withColumns(
            {
                "allocation_percentage": percentage(market_value, total_value),
                "concentration_risk": concentration_risk(market_value, total_value),
                "performance_category": performance_category(
                    F.col("unrealized_pnl"), F.col("cost_basis")
                ),
                "analysis_timestamp": F.lit(settings.as_of),
            }
        )
    )
    available_columns = set(enriched.columns)
    return enriched.select(
        *(name for name in MART.schema.names if name in available_columns)
    )


def build_position_mart(
    holdings: DataFrame,
    ticks: DataFrame,
    settings: Settings,
    recent_ticks: DataFrame | None = None,
) -> DataFrame:
    """Build the mart of valid positions at fresh prices, with P&L, overall allocation, and risk and performance labels."""
    staged_holdings = staging.stage_holdings(
        staging.filter_valid_holdings(holdings)
    ).drop("total_cost_basis")
    prices = get_fresh_prices_with_change(
        ticks, staged_holdings, settings, recent_ticks
    )
    return _build_mart(staged_holdings, prices, settings).fillna(
        {"daily_change_pct": 0}
    )


def build_simple_position_mart(
    holdings: DataFrame, ticks: DataFrame, settings: Settings
) -> DataFrame:
    """Build the mart directly from raw tables, valuing each active holding at its latest price without validation."""
    prices = materialize_as_parquet(get_latest_prices(ticks))
    return _build_mart(staging.filter_active_holdings(holdings), prices, settings).drop(
        *STAGED_COLUMNS
    )

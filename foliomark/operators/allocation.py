"""Portfolio allocation by symbol, account and asset class, and rebalancing targets."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomark.functions.labels import CONCENTRATION_BANDS, concentration_risk
from foliomark.functions.money import (
    TOTAL_CENTS,
    TOTAL_SHARES,
    bulk_value,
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
from foliomark.operators.valuation import get_latest_prices
from foliomark.settings import Settings
from foliomark.workspace import materialize

_ROLLUP_LEVELS = ("asset_class", "sector", "industry")


def resolve_symbol_sectors(holdings: DataFrame) -> DataFrame:
    """Return the most frequent non-empty sector among each symbol's holdings."""
    sector_counts = (
        holdings.filter(F.col("sector") != "").groupBy("symbol", "sector").count()
    )
    return first_per_key(sector_counts, ["symbol"], [F.desc("count"), "sector"]).drop(
        "count"
    )


def symbol_exposure(
    holdings: DataFrame, ticks: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate exposure to each symbol across accounts and flag its price as fresh, stale or missing."""
    symbol_totals = (
        staging.filter_valid_holdings(holdings)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("shares").cast(TOTAL_SHARES).alias("total_shares"),
            F.sum("cost_basis").cast(TOTAL_CENTS).alias("total_cost"),
        )
    )
    is_fresh = staging.is_fresh(settings)
    priced_totals = symbol_totals.join(
        get_latest_prices(staging.filter_valid_ticks(ticks, settings)), "symbol", "left"
    )
    exposures = materialize(
        priced_totals.withColumn(
            "market_value",
            zero_if_null(F.when(is_fresh, bulk_value("total_shares", "price"))),
        )
    )
    total_value = global_aggregates(exposures, value=F.sum("market_value"))["value"]
    price_status = (
        F.when(is_fresh, "fresh")
        .when(F.col("price").isNotNull(), "stale")
        .otherwise("missing")
    )
    return exposures.select(
        *symbol_totals.columns,
        "market_value",
        percentage("market_value", total_value).alias("allocation_percentage"),
        F.col("price_timestamp").alias("last_price_timestamp"),
        price_status.alias("price_status"),
    )


def account_concentration(positions: DataFrame) -> DataFrame:
    """Compute totals, concentrated position counts and the Herfindahl index per account.

    Only an account's few largest positions can be concentrated, so only those are joined back to its totals.
    """
    market_value = F.col("market_value")
    total_value = F.col("total_value")
    positions = materialize(
        positions.select(
            "account_id", "symbol", market_value, "cost_basis", "unrealized_pnl"
        )
    )
    account_totals = positions.groupBy("account_id").agg(
        F.count("*").alias("position_count"),
        F.sum(market_value).alias("total_value"),
        F.sum("cost_basis").cast(TOTAL_CENTS).alias("total_cost"),
        F.sum("unrealized_pnl").alias("total_pnl"),
        F.sum(market_value**2).alias("squares"),
    )
    (_, high_label), (min_percent, medium_label) = CONCENTRATION_BANDS
    top_positions = top_per_key(
        positions,
        ["account_id"],
        [market_value.desc(), "symbol"],
        100 // min_percent,
        "place",
    )
    risk = concentration_risk(market_value, total_value)
    return (
        account_totals.join(top_positions, "account_id")
        .groupBy(*account_totals.columns)
        .agg(
            F.count_if(risk == high_label).alias("high_count"),
            F.count_if(risk == medium_label).alias("medium_count"),
            F.min_by("symbol", "place").alias("top_symbol"),
            zero_if_null(ratio(F.max(market_value), total_value)).alias("top_weight"),
        )
        .withColumn("herfindahl_index", zero_if_null(ratio("squares", total_value**2)))
        .drop("squares")
    )


def allocation_rollup(positions: DataFrame) -> DataFrame:
    """Roll up value by asset class, sector and industry, with each group's percentage of its parent."""
    labelled_positions = positions.fillna("Unknown", list(_ROLLUP_LEVELS))
    depth = F.col("depth")
    subtotals = materialize(
        labelled_positions.rollup(*_ROLLUP_LEVELS).agg(
            (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("position_count"),
            F.sum("market_value").alias("total_value"),
            F.sum("cost_basis").cast(TOTAL_CENTS).alias("total_cost"),
        )
    )
    path = F.array(*_ROLLUP_LEVELS)
    parents = subtotals.select(
        F.slice(path, 1, depth).alias("parent"),
        F.col("total_value").alias("parent_value"),
    )
    children = subtotals.withColumn(
        "parent", F.when(depth > 0, F.slice(path, 1, depth - 1))
    )
    return children.join(parents, "parent", "left").select(
        depth,
        *(F.coalesce(level, F.lit("All")).alias(level) for level in _ROLLUP_LEVELS),
        "position_count",
        "total_value",
        "total_cost",
        (100 * ratio("total_value", "parent_value")).alias("parent_percentage"),
    )


def capped_rebalance(positions: DataFrame, cap: float = 0.20) -> DataFrame:
    """Compute target weights that limit each priced position to ``cap`` and redistribute the excess pro rata.

    Repeated capping and redistribution converges to ``min(cap, k * weight)`` with one ``k`` per account.
    If the ``j`` largest positions are capped, the others must be scaled by ``(1 - j * cap) / their weight``,
    and ``k`` is the maximum of these factors. Fewer than ``1 / cap`` positions can be capped, so ``k`` is
    computed from the top few rows per account without iterating. An account with too few positions to
    satisfy the cap is weighted equally.
    """
    if not 0 < cap <= 1:
        raise ValueError("cap must be above 0 and at most 1")
    market_value = F.col("market_value")
    total_value = F.col("total")
    priced_positions = materialize(
        positions.filter(market_value > 0).select(
            "account_id", "symbol", "shares", market_value
        )
    )
    account_totals = priced_positions.groupBy("account_id").agg(
        F.sum(market_value).alias("total"),
        F.greatest(F.lit(cap), 1 / F.count("*")).alias("cap"),
    )
    top_positions = top_per_key(
        priced_positions,
        ["account_id"],
        [market_value.desc()],
        math.ceil(1 / cap),
        "place",
    )
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_value = total_value.cast("decimal(37,12)") - F.col("capped_value").cast(
        "decimal(37,12)"
    )
    candidate_factor = (1 - (F.col("place") - 1) * F.col("cap")) * ratio(
        total_value, uncapped_value
    )
    scale_factors = (
        top_positions.withColumn(
            "capped_value", zero_if_null(F.sum(market_value).over(preceding_window))
        )
        .join(account_totals, "account_id")
        .groupBy("account_id", "total", "cap")
        .agg(F.max(candidate_factor).alias("growth"))
    )
    weight = ratio(market_value, total_value)
    target_weight = F.least("cap", F.col("growth") * weight)
    return skew_join(priced_positions, scale_factors, "account_id").select(
        "account_id",
        "symbol",
        weight.alias("weight"),
        target_weight.alias("target_weight"),
        (F.col("shares") * target_weight / weight).alias("target_shares"),
    )

"""Risk metrics computed from daily closes and returns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.functions.money import ratio
from foliomark.operators.keyed import skew_join
from foliomark.settings import Settings

# Minimum sample size for a meaningful estimate of a distribution or correlation.
MIN_DAYS = 20


def is_non_constant(column: str) -> Column:
    """Return an aggregate that checks whether ``column`` varies. Unlike a variance, this has no rounding error."""
    return F.min(column) < F.max(column)


def _correlation(x: str, y: str) -> Column:
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def rolling_volatility(
    returns: DataFrame, settings: Settings, window_size: int = MIN_DAYS
) -> DataFrame:
    """Compute each symbol's moving average, trailing return and annualised volatility over ``window_size`` returns."""
    symbol_window = Window.partitionBy("symbol").orderBy("price_date")
    rolling_window = symbol_window.rowsBetween(1 - window_size, Window.currentRow)
    base_close = F.lag("prev_close", window_size - 1).over(symbol_window)
    annual_volatility = F.stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        settings.trading_days_per_year
    )
    return returns.select(
        "symbol",
        "price_date",
        F.avg(F.col("close_price").cast("double"))
        .over(rolling_window)
        .alias("moving_average"),
        (ratio("close_price", base_close) - 1).alias("trailing_return"),
        annual_volatility.alias("volatility"),
    ).filter(F.col("trailing_return").isNotNull())


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = F.col("close_price")
    running_peak = F.col("peak")
    price_date = F.col("price_date")
    symbol_window = Window.partitionBy("symbol")
    # Use decimal division so equal drawdowns from different peaks tie and the earliest is selected.
    trough = F.struct(
        (close / running_peak).alias("left"),
        price_date.alias("day"),
        running_peak,
        close,
    )
    drawdowns_df = closes.withColumn(
        "peak", F.max(close).over(symbol_window.orderBy(price_date))
    ).withColumn(
        "trough", F.min(F.when(close < running_peak, trough)).over(symbol_window)
    )
    peak_price = F.col("trough.peak")
    trough_price = F.col("trough.close_price")
    trough_date = F.col("trough.day")
    return drawdowns_df.groupBy("symbol").agg(
        F.coalesce(
            F.max(ratio(peak_price - trough_price, peak_price)), F.lit(0.0)
        ).alias("max_drawdown"),
        F.min(F.when(close == peak_price, price_date)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(
            F.when((price_date > trough_date) & (close >= peak_price), price_date)
        ).alias("recovery_date"),
    )


def value_at_risk(account_returns_df: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute each account's one-day historical value at risk and expected shortfall, without interpolation.

    Losses are shuffled as partial lists and merged into one array per account, bounded in size by the date range.
    """
    return_days = F.col("return_days")
    tail = F.col("tail")
    min_tail_loss = F.array_min(tail)
    max_tail_loss = F.array_max(tail)
    mean_tail_loss = F.aggregate(
        tail, F.lit(0.0), lambda acc, loss: acc + loss
    ) / F.array_size(tail)
    losses = F.sort_array(F.collect_list(0 - F.col("daily_return")), asc=False)
    return (
        account_returns_df.groupBy("account_id")
        .agg(F.count("*").alias("return_days"), losses.alias("losses"))
        .withColumn(
            "tail",
            F.slice("losses", 1, F.ceil(return_days * tail_percent / 100).cast("int")),
        )
        .filter((return_days >= MIN_DAYS) & (F.array_size(tail) > 0))
        .select(
            "account_id",
            return_days,
            F.array_size(tail).cast("bigint").alias("tail_days"),
            min_tail_loss.alias("value_at_risk"),
            # Clamp the mean, since floating-point error can push the mean of equal losses outside their range.
            F.greatest(min_tail_loss, F.least(mean_tail_loss, max_tail_loss)).alias(
                "expected_shortfall"
            ),
            max_tail_loss.alias("worst_loss"),
        )
    )


def sector_correlations(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute pairwise covariance and correlation of the sectors' mean daily returns.

    Returns are averaged across symbols first, so the self-join runs on one row per sector and day.
    Sectors with fewer than ``MIN_DAYS`` observations are dropped before the self-join.
    """
    sector_returns_df = (
        returns.join(sectors, "symbol")
        .groupBy("price_date", "sector")
        .agg(F.avg("daily_return"))
        .withColumn("days", F.count("*").over(Window.partitionBy("sector")))
        .filter(F.col("days") >= MIN_DAYS)
        .drop("days")
    )
    return (
        sector_returns_df.toDF("price_date", "sector_a", "a")
        .join(sector_returns_df.toDF("price_date", "sector_b", "b"), "price_date")
        .filter(F.col("sector_a") < F.col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(
            F.count("*").alias("common_days"),
            F.covar_samp("a", "b").alias("covariance"),
            _correlation("a", "b").alias("correlation"),
        )
        .filter(F.col("common_days") >= MIN_DAYS)
    )


def market_model(returns: DataFrame, benchmark_returns_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the benchmark's, returning beta, intercept and R-squared."""
    y, x = "daily_return", "benchmark_return"
    beta = F.when(
        is_non_constant(x),
        F.when(is_non_constant(y), F.regr_slope(y, x)).otherwise(0.0),
    )
    return (
        skew_join(returns, benchmark_returns_df, "price_date", "inner")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("common_days"),
            beta.alias("beta"),
            (F.avg(y) - beta * F.avg(x)).alias("intercept"),
            (_correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter(F.col("common_days") >= MIN_DAYS)
    )

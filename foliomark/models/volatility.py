"""Forecast each symbol's monthly volatility from its historical volatility.

Monthly volatility (``swing`` in column names) is the median absolute daily return. It is persistent but
mean-reverting, so it is regressed on the previous month's volatility, that month's upper quartile and the
trailing six-month average. A log transform keeps a few highly volatile symbols from dominating the fit.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomark.catalog import Table
from foliomark.functions.dates import month_number
from foliomark.operators.keyed import global_aggregates
from foliomark.sources.tables import create_literal_df

_MIN_RETURNS_PER_MONTH = 10
_BASELINE_MONTHS = 6
# Added before the log transform to avoid log(0) for symbols with a constant price.
_VOLATILITY_FLOOR = 1e-4
_FEATURES = ("last_log_swing", "last_log_quartile", "usual_log_swing")

VOLATILITY_MODEL = Table(
    "volatility_model",
    ", ".join(f"{name} double" for name in ("intercept", *_FEATURES))
    + ", trained_before date, training_rows bigint",
)


def compute_monthly_volatility(returns: DataFrame) -> DataFrame:
    """Compute the median and upper quartile of each symbol's absolute returns for months with enough data."""
    abs_return = F.abs("daily_return")
    return (
        returns.groupBy("symbol", F.trunc("price_date", "month").alias("month_start"))
        .agg(
            F.median(abs_return).alias("actual_swing"),
            F.percentile(abs_return, 0.75).alias("upper_quartile"),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= _MIN_RETURNS_PER_MONTH)
        .drop("returns")
    )


def build_forecast_features(monthly_volatility: DataFrame) -> DataFrame:
    """Build lagged features for the month after each observation, with its actual volatility where available."""
    month_window = Window.partitionBy("symbol").orderBy(month_number("month_start"))
    log_volatility = F.log(F.col("actual_swing") + _VOLATILITY_FLOOR)
    return monthly_volatility.select(
        "symbol",
        F.add_months("month_start", 1).alias("month_start"),
        F.max("actual_swing")
        .over(month_window.rangeBetween(1, 1))
        .alias("actual_swing"),
        log_volatility.alias("last_log_swing"),
        F.log(F.col("upper_quartile") + _VOLATILITY_FLOOR).alias("last_log_quartile"),
        F.avg(log_volatility)
        .over(month_window.rangeBetween(1 - _BASELINE_MONTHS, 0))
        .alias("usual_log_swing"),
    )


def fit(features: DataFrame, before: date, l2_penalty: float = 1.0) -> DataFrame:
    """Fit on the months earlier than ``before`` and return a single ``VOLATILITY_MODEL`` row.

    Uses ridge regression on the change in log volatility. With fewer rows, ``l2_penalty`` shrinks the forecast
    closer to the previous month's value. Only the sums for the normal equations are collected to the driver.
    """
    training_df = features.filter(F.col("month_start") < before).dropna(
        subset="actual_swing"
    )
    regressors = [F.lit(1.0), *map(F.col, _FEATURES)]
    target = F.log(F.col("actual_swing") + _VOLATILITY_FLOOR) - F.col("last_log_swing")
    cross_products = training_df.agg(
        *(F.sum(left * right) for left in regressors for right in (*regressors, target))
    ).first()
    augmented_matrix = np.nan_to_num(np.array(cross_products, float)).reshape(
        len(regressors), -1
    )
    coefficients = np.linalg.solve(
        augmented_matrix[:, :-1] + l2_penalty * np.eye(len(regressors)),
        augmented_matrix[:, -1],
    )
    model = dict(zip(("intercept", *_FEATURES), coefficients.tolist(), strict=True))
    model["last_log_swing"] += 1
    model |= {"trained_before": before, "training_rows": int(augmented_matrix[0, 0])}
    return create_literal_df(features.sparkSession, [model], VOLATILITY_MODEL.schema)


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``predicted_swing`` for each row from ``build_forecast_features``."""
    coefficients = global_aggregates(
        model, **{name: F.max(name) for name in ("intercept", *_FEATURES)}
    )
    log_volatility = sum(
        (F.col(f"line.{name}") * F.col(name) for name in _FEATURES),
        F.col("line.intercept"),
    )
    prediction = F.greatest(F.exp(log_volatility) - _VOLATILITY_FLOOR, F.lit(0.0))
    return features.withColumn("line", coefficients).select(
        "symbol", "month_start", "actual_swing", prediction.alias("predicted_swing")
    )

"""Approximate distinct trading accounts per symbol, using HyperLogLog sketches mergeable over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has 2**14 registers, for a standard error of 0.8%.
_HLL_PRECISION = 14


def aggregate_monthly_activity(trades: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of trading accounts per symbol and month."""
    # Hash the ID first because the sketch ignores empty strings.
    account_sketch = F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_PRECISION)
    return trades.groupBy(
        "symbol", F.date_format("transaction_date", "yyyy-MM").alias("month")
    ).agg(F.count("*").alias("trade_count"), account_sketch.alias("accounts"))


def estimate_active_accounts(monthly_activity: DataFrame) -> DataFrame:
    """Estimate distinct accounts per symbol by month, year and ``all``, using only ``aggregate_monthly_activity`` output."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        monthly_activity.withColumn("period", F.explode(periods))
        .groupBy("symbol", "period")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )

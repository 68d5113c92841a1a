"""Audits of the full price history: historical check scores, gaps, outliers and distributions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from foliomark.functions.dates import days_before, utc_date
from foliomark.functions.money import PRICE, percentage, ratio
from foliomark.operators.keyed import global_aggregates
from foliomark.operators.ordered import OrderedGroups
from foliomark.operators.staging import filter_in_range_ticks, filter_valid_ticks
from foliomark.quality.checks import (
    FRESHNESS_WINDOW_DAYS,
    VALIDITY_WINDOW_DAYS,
    price_in_range,
    meets_threshold,
)
from foliomark.settings import Settings

# Number of ticks to compare on each side. Ticks with fewer neighbours than this in total are skipped.
_NEIGHBOURS = 3
# The rank error of a quantile is at most the group's tick count divided by this value.
_QUANTILE_ACCURACY = 1_000


def quality_replay(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Compute point-in-time freshness and price validity scores for each day of the lookback period.

    Each day is scored at the as-of time of day, using the ticks stored by then. A tick affects at most
    three check dates, so it is exploded into those dates instead of being joined to the calendar.
    """
    tick_time = F.col("price_timestamp")
    check_date = F.col("check_date")
    days_ago = F.datediff(F.lit(settings.today), check_date)
    check_time = days_before(settings.as_of, days_ago)
    fresh_since = days_before(settings.fresh_since, days_ago)
    in_validity_window = F.col("age") <= VALIDITY_WINDOW_DAYS
    counts = (
        ticks.filter(
            tick_time
            >= settings.midnight(FRESHNESS_WINDOW_DAYS, settings.lookback_years)
        )
        .withColumn("age", F.explode(F.lit(list(range(FRESHNESS_WINDOW_DAYS + 1)))))
        .withColumn("check_date", F.date_add(utc_date(tick_time), "age"))
        .filter(F.greatest(tick_time, "created_at") <= check_time)
        .groupBy(check_date)
        .agg(
            F.count("*").alias("freshness_total"),
            F.count_if(tick_time >= fresh_since).alias("freshness_met"),
            F.count_if(in_validity_window).alias("validity_total"),
            F.count_if(in_validity_window & price_in_range(settings)).alias(
                "validity_met"
            ),
        )
    )
    dates = F.sequence(F.lit(settings.history_start.date()), F.lit(settings.today))
    calendar = ticks.sparkSession.tvf.explode(dates).toDF("check_date")
    score_cols = []
    for prefix, check_name in (
        ("freshness", "market_data_freshness"),
        ("validity", "price_validity"),
    ):
        passed_count = F.col(f"{prefix}_met")
        total_count = F.col(f"{prefix}_total")
        score_cols += [
            total_count,
            percentage(passed_count, total_count).alias(f"{prefix}_accuracy"),
            meets_threshold(check_name, passed_count, total_count).alias(
                f"{prefix}_passed"
            ),
        ]
    return (
        calendar.join(counts, "check_date", "left")
        .fillna(0)
        .select(check_date, *score_cols)
    )


def price_gaps(ticks: DataFrame, benchmark: DataFrame, settings: Settings) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's history after its first day.

    Trading days are the days on which the benchmark has a price. The lookback period bounds the calendar's size.
    """
    price_date = utc_date("price_timestamp")
    in_lookback = price_date.between(settings.history_start.date(), settings.today)
    benchmark_ticks = benchmark.filter(
        (F.col("symbol") == settings.benchmark_symbol) & in_lookback
    )
    calendar = F.col("calendar")
    missing_days = (
        filter_valid_ticks(ticks, settings)
        .filter(in_lookback)
        .select("symbol", price_date.alias("day"))
        .distinct()
        .groupBy("symbol")
        .agg(F.min("day").alias("first_day"), F.collect_list("day").alias("observed"))
        .withColumn(
            "calendar",
            global_aggregates(
                benchmark_ticks, days=F.sort_array(F.collect_set(price_date))
            )["days"],
        )
        .select(
            "*", F.posexplode(F.array_except(calendar, "observed")).alias("miss", "day")
        )
        .filter(F.col("day") > F.col("first_day"))
    )
    # Gaps and islands: a day's calendar index minus its index among the missing days is constant within a gap.
    gap_id = (F.array_position(calendar, F.col("day")) - F.col("miss")).alias("gap")
    return (
        missing_days.groupBy("symbol", gap_id)
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("missing_days"),
            F.bool_or(F.col("day") == F.element_at(calendar, -1)).alias("is_open"),
        )
        .drop("gap")
    )


def price_spikes(
    ticks: DataFrame, settings: Settings, tolerance: Decimal = Decimal("0.25")
) -> DataFrame:
    """Find in-range prices whose relative deviation from the median of neighbouring ticks exceeds ``tolerance``."""
    lags = {
        f"neighbour_{offset + _NEIGHBOURS}": offset
        for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1)
        if offset
    }

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("price", offset).over(window) for name, offset in lags.items()
        }

    neighbour_count = F.col("found")
    median = F.col("median_price")
    neighbour_cols = {
        "prices": F.sort_array(F.array(*lags), asc=False),
        "found": sum(F.col(name).isNotNull().cast("int") for name in lags),
    }
    lower, upper = (
        F.get("prices", F.shiftright(n, 1))
        for n in (neighbour_count, neighbour_count - 1)
    )
    # Spark stores decimals of up to 18 digits as longs, which is several times faster.
    compact_price = F.col("price").cast("decimal(18,4)")
    deduped = (
        filter_in_range_ticks(ticks, settings)
        .select("id", "symbol", "price_timestamp", compact_price)
        .distinct()
    )
    return (
        OrderedGroups.of(deduped, ["symbol"], ["price_timestamp", "id"])
        .with_neighbours(_NEIGHBOURS, build_lag_columns)
        .to_frame()
        .withColumns(neighbour_cols)
        .filter(neighbour_count >= _NEIGHBOURS)
        .withColumn(
            "median_price", ((lower + upper) * Decimal("0.5")).cast("decimal(20,5)")
        )
        .filter(F.abs(F.col("price") - median) > median * tolerance)
        .withColumns(
            {
                "price": F.col("price").cast(PRICE),
                "deviation": ratio("price", median) - 1,
            }
        )
        .select(*deduped.columns, median, "deviation")
    )


def price_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute exact min and max prices and approximate 1st, 50th and 99th percentiles per symbol and UTC year."""
    quantiles = F.percentile_approx("price", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
    return ticks.groupBy(
        "symbol", F.year(utc_date("price_timestamp")).alias("price_year")
    ).agg(
        F.count("*").alias("tick_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p01", "p50", "p99"))),
    )

"""Per-symbol anomaly detection for tick price, volume and time of day.

The model uses medians and quartiles, so it is robust to the outliers it detects. These are computed on
rounded logarithms, which keeps Spark's per-group histogram small regardless of the number of ticks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.catalog import Table
from foliomark.functions.dates import SECONDS_PER_HOUR, time_bucket, utc_date
from foliomark.functions.money import zero_if_null
from foliomark.models.stored import StoredModel
from foliomark.operators.keyed import skew_join, global_aggregates
from foliomark.workspace import materialize

# A day's baseline price is the rolling median over that day and this many observed days on either side.
_LEVEL_WINDOW_RADIUS_DAYS = 3
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Minimum standard deviations for log price and log volume, so that a constant series can still be scored.
_MIN_PRICE_SPREAD, _MIN_VOLUME_SPREAD = 0.01, 0.5
# Ticks scoring at or above this threshold are flagged. Scores are comparable to z-scores.
ANOMALY_THRESHOLD = 8.0
# An hour reaches the threshold when the symbol's most frequent hour has this many times as many active days.
_RARE_HOUR = 32


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and add log price, log volume, date and ``session`` (the UTC hour, plus 24 at weekends)."""
    day = utc_date("price_timestamp")
    hour = F.pmod(time_bucket("price_timestamp", SECONDS_PER_HOUR), 24)
    return (
        ticks.select("id", "symbol", "price_timestamp", "price", "volume")
        .distinct()
        .withColumns(
            {
                "price_date": day,
                "session": (hour + F.when(F.weekday(day) >= 5, 24).otherwise(0)).cast(
                    "int"
                ),
                "log_price": F.log("price"),
                "log_volume": F.log1p("volume"),
            }
        )
    )


def _robust_stddev(value: Column, min_stddev: float) -> Column:
    quartiles = F.percentile(value, [0.25, 0.75])
    return F.greatest((quartiles[1] - quartiles[0]) / _NORMAL_IQR, F.lit(min_stddev))


def _estimate_session_frequencies(features: DataFrame) -> DataFrame:
    """Estimate each symbol's number of trading days per session, along with the count for its most frequent session.

    A thinly traded symbol may not have ticks in every normal hour yet, so scaled market-wide counts act as a floor.
    """
    by_session = F.map_from_entries(F.collect_list(F.struct("session", "days")))
    day_counts = materialize(
        features.groupBy("symbol", "session").agg(
            F.count_distinct("price_date").alias("days")
        )
    )
    market = global_aggregates(
        day_counts.groupBy("session").agg(F.sum("days").alias("days")),
        days=by_session,
        most=F.max("days"),
    )

    def estimate_days(session: Column, market_days: Column) -> Column:
        scaled_market_days = F.floor(
            F.col("most_session_days") * market_days / F.col("market.most")
        )
        return F.greatest(F.col("session_days")[session], scaled_market_days)

    return (
        day_counts.groupBy("symbol")
        .agg(by_session.alias("session_days"), F.max("days").alias("most_session_days"))
        .withColumn("market", market)
        .withColumn("session_days", F.transform_values("market.days", estimate_days))
        .drop("market")
    )


@dataclass(frozen=True)
class TickModel(StoredModel):
    """Per-symbol baselines: daily price levels, last price, standard deviations, volume and session frequencies."""

    TABLES = (
        Table(
            "tick_model_levels",
            "symbol string, price_date date, usual_log_price double",
        ),
        Table(
            "tick_model_habits",
            """symbol string, price_spread double, last_date date, last_log_price double, usual_log_volume double,
            volume_spread double, session_days map<int, bigint>, most_session_days bigint""",
        ),
    )

    levels: DataFrame
    habits: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "TickModel":
        """Fit the model on the output of ``build_tick_features``."""
        symbol_window = Window.partitionBy("symbol").orderBy("price_date")
        rolling_window = symbol_window.rowsBetween(
            -_LEVEL_WINDOW_RADIUS_DAYS, _LEVEL_WINDOW_RADIUS_DAYS
        )
        sorted_medians = F.sort_array(F.collect_list("middle").over(rolling_window))
        daily_prices = materialize(
            features.dropna(subset="log_price")
            .groupBy("symbol", "price_date")
            .agg(F.median(F.round("log_price", 4)).alias("middle"))
            .withColumn(
                "usual_log_price",
                F.get(sorted_medians, F.shiftright(F.array_size(sorted_medians), 1)),
            )
            .withColumn("move", F.col("middle") - F.lag("middle").over(symbol_window))
            .withColumn(
                "valid_until",
                F.coalesce(
                    F.date_sub(F.lead("price_date").over(symbol_window), 1),
                    "price_date",
                ),
            )
        )
        price_stats = daily_prices.groupBy("symbol").agg(
            _robust_stddev(F.col("move"), _MIN_PRICE_SPREAD).alias("price_spread"),
            F.max("price_date").alias("last_date"),
            F.max_by("usual_log_price", "price_date").alias("last_log_price"),
        )
        log_volume = F.round("log_volume", 2)
        volume_stats = features.groupBy("symbol").agg(
            F.median(log_volume).alias("usual_log_volume"),
            _robust_stddev(log_volume, _MIN_VOLUME_SPREAD).alias("volume_spread"),
        )
        session_stats = _estimate_session_frequencies(features)
        calendar_day = F.explode(
            F.sequence(F.unix_date("price_date"), F.unix_date("valid_until"))
        )
        levels = daily_prices.withColumn("day", calendar_day).withColumn(
            "price_date", F.date_from_unix_date("day")
        )
        symbol_stats = volume_stats.join(session_stats, "symbol").join(
            price_stats, "symbol", "left"
        )
        return cls(
            levels.select("symbol", "price_date", "usual_log_price"), symbol_stats
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Score the output of ``build_tick_features``. Components with missing data, such as a null volume, score 0.

        Dates outside the training range use the symbol's last price level, with the standard deviation scaled as for
        a random walk. A non-positive price or negative volume is not scored, but is flagged as ``is_impossible``.
        """
        is_unseen_day = F.isnull("usual_log_price")
        baseline = F.coalesce("usual_log_price", "last_log_price")
        horizon_scale = F.when(
            is_unseen_day,
            F.sqrt(
                F.abs(F.datediff("price_date", "last_date"))
                + _LEVEL_WINDOW_RADIUS_DAYS / 2
            ),
        )
        active_days = zero_if_null(F.try_element_at("session_days", F.col("session")))
        deviations = {
            "price_score": (F.col("log_price") - baseline)
            / (F.col("price_spread") * horizon_scale.otherwise(1)),
            "volume_score": (F.col("log_volume") - F.col("usual_log_volume"))
            / F.col("volume_spread"),
            "timing_score": ANOMALY_THRESHOLD
            * F.log(
                float(_RARE_HOUR), (F.col("most_session_days") + 1) / (active_days + 1)
            ),
        }
        anomaly_score = F.sqrt(sum(F.col(name) ** 2 for name in deviations))
        is_invalid = (F.col("price") <= 0) | (zero_if_null("volume") < 0)
        enriched = skew_join(
            skew_join(features, self.levels, ["symbol", "price_date"]),
            self.habits,
            "symbol",
        )
        return enriched.withColumns(
            {name: zero_if_null(F.abs(value)) for name, value in deviations.items()}
        ).select(
            "id",
            "symbol",
            "price_timestamp",
            "price",
            "volume",
            F.exp(baseline).alias("usual_price"),
            *deviations,
            anomaly_score.alias("anomaly_score"),
            F.isnull("session_days").alias("is_unknown_symbol"),
            is_invalid.alias("is_impossible"),
            (is_invalid | (anomaly_score >= ANOMALY_THRESHOLD)).alias("is_anomaly"),
        )

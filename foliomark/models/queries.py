"""End-to-end model pipelines over a directory of input tables.

Each pipeline saves its model to the given ``store``, and the model's ``load`` method reads it back.
If no store is given, the model is saved to a new scratch store in the shared directory.
"""

from datetime import date

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomark.catalog import API_RESPONSES, HOLDINGS, MARKET_DATA, TICK_FEED
from foliomark.models import anomalies, neighbours, sectors, segments, volatility
from foliomark.operators.allocation import resolve_symbol_sectors
from foliomark.operators.returns import symbol_returns
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources.store import Store
from foliomark.sources.tables import read_table
from foliomark.sources.vendor import extract_company_profiles
from foliomark.workspace import materialize, materialize_as_parquet


def _last_three_months_start(settings: Settings) -> date:
    return settings.today + relativedelta(months=-2, day=1)


def approx_correlated_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each symbol's approximate top five neighbours by return correlation over the last three calendar months."""
    returns = symbol_returns(read_table(spark, data_dir, MARKET_DATA), settings)
    series = neighbours.build_normalised_series(
        returns, _last_three_months_start(settings), settings.today
    )
    return neighbours.find_correlated_symbols(series)


def account_segments(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Cluster accounts into five investing styles by sector allocation, and save the cluster centres."""
    accounts, model = segments.segment_accounts(read_table(spark, data_dir, HOLDINGS))
    model.save(store or Store.scratch(spark))
    return accounts


def sector_classifier(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Train a sector classifier on company descriptions, save it, and return leave-one-out predictions."""
    profiles = extract_company_profiles(read_table(spark, data_dir, API_RESPONSES))
    symbols = sectors.tokenize_latest_descriptions(
        profiles, resolve_symbol_sectors(read_table(spark, data_dir, HOLDINGS))
    )
    return (
        sectors.SectorModel.fit(symbols)
        .save(store or Store.scratch(spark))
        .predict(symbols)
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Forecast volatility for the last three months with a model fitted on earlier months, and save the model."""
    store = store or Store.scratch(spark)
    test_start = _last_three_months_start(settings)
    returns = symbol_returns(read_table(spark, data_dir, MARKET_DATA), settings)
    features = materialize(
        volatility.build_forecast_features(
            volatility.compute_monthly_volatility(returns)
        )
    )
    store.write(
        volatility.VOLATILITY_MODEL, volatility.fit(features, test_start), "replace"
    )
    test_set = features.filter(
        F.col("month_start").between(test_start, settings.today)
    ).dropna(subset="actual_swing")
    return volatility.predict(test_set, store.read(volatility.VOLATILITY_MODEL))


def tick_anomaly_model(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Fit and save each symbol's price, volume and timing baselines, and score every tick against them."""
    features = materialize_as_parquet(
        anomalies.build_tick_features(read_table(spark, data_dir, MARKET_DATA))
    )
    return (
        anomalies.TickModel.fit(features)
        .save(store or Store.scratch(spark))
        .score(features)
    )


def tick_feed_screening(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Score incoming ticks with the model in ``store``. If no store is given, fit a model on historical ticks first."""
    if store is None:
        tick_anomaly_model(spark, data_dir, store := Store.scratch(spark))
    feed = read_table(spark, data_dir, TICK_FEED).withColumnRenamed("record_id", "id")
    return (
        anomalies.TickModel.load(store)
        .score(anomalies.build_tick_features(feed))
        .withColumnRenamed("id", "record_id")
    )

"""Predefined extraction queries over the raw input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliomark.catalog import API_RESPONSES, BROKER_FILES
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources import broker_csv, vendor, views
from foliomark.sources.store import Store
from foliomark.sources.tables import read_table

TRADES_AGAINST_LATEST_PRICE = """
WITH traded AS (
    SELECT symbol,
           count(*) AS trade_count,
           CAST(sum(shares) AS DECIMAL(38, 8)) AS total_shares,
           sum(shares * price) AS gross_amount
    FROM raw_transactions
    WHERE action = :action AND transaction_date BETWEEN :start AND :end
    GROUP BY symbol
)
SELECT symbol, trade_count, total_shares, gross_amount, price AS latest_price
FROM traded LEFT JOIN latest_market_prices USING (symbol)
"""


def last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tick per usable last-trade response, without applying data quality checks."""
    return vendor.extract_last_trades(
        vendor.parse(read_table(spark, data_dir, API_RESPONSES), vendor.LAST_TRADE)
    )


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily price row per usable open-close response."""
    return vendor.daily_ohlc(
        vendor.parse(read_table(spark, data_dir, API_RESPONSES), vendor.DAILY_OHLC)
    )


def historical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price row per daily bar in each usable history response."""
    return vendor.extract_historical_bars(
        vendor.parse(read_table(spark, data_dir, API_RESPONSES), vendor.DAILY_BARS)
    )


def company_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields of each usable company response."""
    return vendor.extract_company_profiles(
        read_table(spark, data_dir, API_RESPONSES)
    ).drop("request_symbol")


def validate_broker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker file's pre-load validation status, including the reason for any rejection."""
    return broker_csv.validate_files(read_table(spark, data_dir, BROKER_FILES))


def sql_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales and the latest price per symbol, using a parameterised SELECT over the views."""
    views.register_tables(Store.scratch(spark, data_dir))
    parameters = {
        "action": "SELL",
        "start": date(settings.today.year, 1, 1),
        "end": settings.today,
    }
    return views.select(spark, TRADES_AGAINST_LATEST_PRICE, parameters)

"""Test data builders. Omitted columns default to null or a placeholder value."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, TimestampType

from foliomark.catalog import Table
from foliomark.sources.tables import conform_to_schema, create_literal_df, table_path

Row = Mapping[str, object]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampType) and isinstance(value, str):
        return parse_utc(value)
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return (
        f"{value:06d}"
        if isinstance(data_type, StringType) and isinstance(value, int)
        else value
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with the table's schema. Ids default to a sequence starting at 1."""
    typed_rows = []
    for row_number, row in enumerate(rows, 1):
        ids = dict.fromkeys(
            ("id", "transaction_id", "record_id", "response_id", "file_id"), row_number
        )
        timestamps = dict.fromkeys(("received_at", "fetched_at"), "2025-06-30 19:00")
        values = {
            **ids,
            **timestamps,
            "batch_id": 1,
            "source": "feed",
            "file_name": "file.csv",
            **row,
        }
        typed_rows.append(
            {
                c.name: _coerce_value(values.get(c.name), c.dataType)
                for c in table.supplied_schema
            }
        )
    return conform_to_schema(
        create_literal_df(spark, typed_rows, table.supplied_schema), table
    )


def write_table(
    spark: SparkSession, data_dir: object, table: Table, rows: Iterable[Row]
) -> None:
    """Write rows as Parquet to the path that ``read_table`` reads from."""
    make_df(spark, table, rows).drop(*table.generated).coalesce(2).write.parquet(
        table_path(str(data_dir), table)
    )


def make_tick(
    symbol: str,
    price: object,
    timestamp: object = "2025-06-30 19:00",
    **overrides: object,
) -> Row:
    return {"symbol": symbol, "price": price, "price_timestamp": timestamp, **overrides}


def make_holding(
    symbol: str | None, shares: object, avg_cost: object, **overrides: object
) -> Row:
    return {
        "account_id": "main",
        "symbol": symbol,
        "shares": shares,
        "avg_cost": avg_cost,
        **overrides,
    }


def make_trade(
    action: str | None,
    shares: object,
    price: object,
    day: object = "2025-06-20",
    **overrides: object,
) -> Row:
    trade_fields = {
        "action": action,
        "shares": shares,
        "price": price,
        "transaction_date": day,
    }
    return {"account_id": "main", "symbol": "AAA", **trade_fields, **overrides}


def make_response(
    body: str | None, endpoint: str = "last_trade", **overrides: object
) -> Row:
    return {
        "endpoint": endpoint,
        "request_symbol": "AAA",
        "request_date": "2025-06-27",
        "body": body,
        **overrides,
    }


def make_quote_response(
    symbol: str, price: object, timestamp: str = "2025-06-30 19:00", **overrides: object
) -> Row:
    """Build a well-formed last-trade response."""
    nanoseconds = int(parse_utc(timestamp).timestamp()) * 10**9
    body = f'{{"status":"OK","results":{{"T":"{symbol}","p":{price},"s":100,"t":{nanoseconds}}}}}'
    return make_response(body, request_symbol=symbol, **overrides)

"""Parse the price vendor's raw JSON responses into ticks, bars and company profiles.

A separate service fetches the responses. This module consumes them as a table or stream
(``catalog.API_RESPONSES``), and all parsing runs in Spark SQL on the executors. Responses are
deduplicated first, because parsing costs far more per row than the deduplication shuffle.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import API_RESPONSES, PRICE_SOURCE
from foliomark.functions.dates import MICROS_PER_SECOND, utc_midnight
from foliomark.functions.evaluation import prevent_inlining
from foliomark.functions.money import PRICE
from foliomark.functions.parsing import (
    allow_duplicate_json_keys,
    json_object,
    json_string,
    json_text,
    json_type,
    extract_numeric_string,
    whole_number,
)

LAST_TRADE = "last_trade"
DAILY_OHLC = "daily_ohlc"
DAILY_BARS = "daily_bars"
COMPANY = "company"

# Range of timestamps that can be stored and displayed: years 1 to 9999.
_MIN_EPOCH_MICROS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp()) * MICROS_PER_SECOND
_MAX_EPOCH_MICROS = (
    int(datetime(9999, 12, 31, tzinfo=UTC).timestamp()) * MICROS_PER_SECOND
)


def _price(number: Column) -> Column:
    return number.try_cast(PRICE)


def _from_nanoseconds(number: Column) -> Column:
    return F.call_function("div", number.try_cast("decimal(30,9)"), F.lit(1000))


def _from_milliseconds(number: Column) -> Column:
    return (number.try_cast("decimal(18,3)") * 1000).cast("bigint")


# Required numeric fields for each price endpoint, mapped to their JSON path and type converter.
_NUMERIC_FIELDS: Mapping[str, Mapping[str, tuple[str, Callable[[Column], Column]]]] = {
    LAST_TRADE: {
        "price": ("results.p", _price),
        "volume": ("results.s", whole_number),
        "micros": ("results.t", _from_nanoseconds),
    },
    DAILY_OHLC: {name: (name, _price) for name in ("open", "high", "low", "close")}
    | {"volume": ("volume", whole_number)},
    DAILY_BARS: {name: (name[0], _price) for name in ("open", "high", "low", "close")}
    | {"volume": ("v", whole_number), "micros": ("t", _from_milliseconds)},
}
# JSON path of the symbol for endpoints that return a single quote.
_SYMBOL_PATHS = {LAST_TRADE: "results.T", DAILY_OHLC: "symbol"}
# The text fields of a company profile.
_COMPANY_TEXT_FIELDS = (
    "name",
    "market",
    "locale",
    "primary_exchange",
    "type",
    "currency_name",
    "description",
    "homepage_url",
)
_UNKNOWN_ERROR = "Unknown API error"


def _with_document(responses_df: DataFrame) -> DataFrame:
    """Parse the body into the variant column ``document``, which is null unless the body is a JSON object."""
    allow_duplicate_json_keys(responses_df.sparkSession)
    return responses_df.withColumn(
        "document", prevent_inlining(json_object(F.col("body")))
    )


def _is_error() -> Column:
    return json_text("document", "status").eqNullSafe("ERROR")


def _has_results() -> Column:
    return ~F.coalesce(json_text("document", "results"), F.lit("")).isin("", "{}", "[]")


def _parse_quote(parent: Column | str, endpoint: str) -> Column:
    """Parse the required fields into a typed struct. Missing, non-numeric or overflowing numbers become null."""
    fields = [
        convert(extract_numeric_string(json_text(parent, path))).alias(name)
        for name, (path, convert) in _NUMERIC_FIELDS[endpoint].items()
    ]
    if endpoint in _SYMBOL_PATHS:
        fields.append(json_string(parent, _SYMBOL_PATHS[endpoint]).alias("symbol"))
    return F.struct(*fields)


def _is_complete_quote(quote: Column, endpoint: str) -> Column:
    is_complete = (
        quote["symbol"].isNotNull() if endpoint in _SYMBOL_PATHS else F.lit(True)
    )
    for name in _NUMERIC_FIELDS[endpoint]:
        is_complete &= (
            quote[name].between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS)
            if name == "micros"
            else quote[name].isNotNull()
        )
    return is_complete


def _parse_content(endpoint: str) -> Column:
    if endpoint == DAILY_BARS:
        bars = F.try_variant_get("document", "$.results", "array<variant>")
        return F.transform(bars, lambda bar: _parse_quote(bar, endpoint))
    return _parse_quote("document", endpoint)


def _has_complete_content(endpoint: str) -> Column:
    content = F.col("content")[endpoint]
    if endpoint == DAILY_BARS:
        return (F.array_size(content) > 0) & F.forall(
            content, lambda bar: _is_complete_quote(bar, endpoint)
        )
    return _is_complete_quote(content, endpoint)


def parse(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Parse responses from ``endpoints`` (default: all) once for ``get_rejected_responses`` and price extraction.

    Usable responses have typed ``content`` and a null body. Rejected ones have the first failed check in ``reason``.
    """
    endpoint = F.col("endpoint")
    price_endpoints = [
        name for name in _NUMERIC_FIELDS if name in (endpoints or _NUMERIC_FIELDS)
    ]
    content = F.struct(
        *(
            F.when(endpoint == name, _parse_content(name)).alias(name)
            for name in price_endpoints
        )
    )
    reason = (
        F.when(F.coalesce("body", F.lit("")) == "", "no_body")
        .when(F.col("document").isNull(), "bad_json")
        .when(_is_error(), "api_error")
    )
    for name in price_endpoints:
        reason = reason.when(_has_complete_content(name), None)
    reason = reason.when(
        endpoint.isin(LAST_TRADE, DAILY_BARS, COMPANY) & ~_has_results(), "no_results"
    )
    message = F.coalesce(json_text("document", "error"), F.lit(_UNKNOWN_ERROR))
    rejection_cols = {
        "message": F.when(F.col("reason") == "api_error", message),
        "body": F.when(F.col("reason").isNotNull(), F.col("body")),
    }
    return (
        _with_document(
            (
                responses_df.filter(endpoint.isin(*endpoints))
                if endpoints
                else responses_df
            ).distinct()
        )
        .withColumn("content", prevent_inlining(content))
        .withColumn(
            "reason",
            prevent_inlining(reason.when(endpoint.isin(price_endpoints), "bad_field")),
        )
        .withColumns(rejection_cols)
        .drop("document")
    )


def _filter_usable_responses(parsed_df: DataFrame, endpoint: str) -> DataFrame:
    usable_df = parsed_df.filter(
        (F.col("endpoint") == endpoint) & F.col("reason").isNull()
    )
    return usable_df.withColumn("quote", F.col("content")[endpoint])


def _daily_price_columns() -> list[Column]:
    """Map a daily ``quote`` to the price table's columns, using the close as ``price``."""
    ohlc_cols = (
        F.col("quote")[name].alias(f"{name}_price")
        for name in ("open", "high", "low", "close")
    )
    return [
        F.col("quote.close").alias("price"),
        *ohlc_cols,
        F.col("quote.volume"),
        F.lit(PRICE_SOURCE).alias("source"),
    ]


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses with the rejection ``reason`` and the vendor's error ``message``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *API_RESPONSES.schema.names, "reason", "message"
    )


def filter_failed_calls(responses_df: DataFrame) -> DataFrame:
    """Return responses with a missing or malformed body or an API error, excluding merely incomplete ones."""
    failed_df = _with_document(responses_df).filter(
        F.col("document").isNull() | _is_error()
    )
    return failed_df.select("response_id", "request_symbol", "fetched_at")


def extract_last_trades(parsed_df: DataFrame) -> DataFrame:
    """Return one tick per usable last-trade response, without applying data quality checks."""
    return _filter_usable_responses(parsed_df, LAST_TRADE).select(
        "response_id",
        "request_symbol",
        "quote.symbol",
        "quote.price",
        "quote.volume",
        F.timestamp_micros("quote.micros").alias("price_timestamp"),
        F.lit(PRICE_SOURCE).alias("source"),
    )


def daily_ohlc(parsed_df: DataFrame) -> DataFrame:
    """Return one price row per usable open-close response, timestamped 00:00 UTC on the request date."""
    dated_df = _filter_usable_responses(parsed_df, DAILY_OHLC).filter(
        F.col("request_date").isNotNull()
    )
    price_timestamp = utc_midnight("request_date").alias("price_timestamp")
    return dated_df.select(
        "response_id", "quote.symbol", price_timestamp, *_daily_price_columns()
    )


def extract_historical_bars(parsed_df: DataFrame) -> DataFrame:
    """Return one price row per bar in each usable history response. Responses with any invalid bar are excluded."""
    return (
        _filter_usable_responses(parsed_df, DAILY_BARS)
        .select(
            "response_id",
            "request_symbol",
            F.posexplode("quote").alias("place", "quote"),
        )
        .select(
            "response_id",
            (F.col("place") + 1).alias("bar_no"),
            F.col("request_symbol").alias("symbol"),
            F.timestamp_micros("quote.micros").alias("price_timestamp"),
            *_daily_price_columns(),
        )
    )


def extract_company_profiles(responses_df: DataFrame) -> DataFrame:
    """Return one profile per usable company response, with nulls for missing or unparseable fields."""

    def get_text_field(name: str) -> Column:
        return json_text("document", f"results.{name}")

    def get_integer_field(name: str) -> Column:
        return whole_number(extract_numeric_string(get_text_field(name))).alias(name)

    has_profile = json_type("document", "results").rlike("^OBJECT<[^>]")
    return (
        _with_document(responses_df.filter(F.col("endpoint") == COMPANY).distinct())
        .filter(~_is_error() & has_profile)
        .select(
            "response_id",
            "request_symbol",
            "fetched_at",
            json_string("document", "results.ticker").alias("symbol"),
            *(get_text_field(name).alias(name) for name in _COMPANY_TEXT_FIELDS),
            get_integer_field("total_employees"),
            extract_numeric_string(get_text_field("market_cap"))
            .try_cast("double")
            .alias("market_cap"),
            get_integer_field("share_class_shares_outstanding"),
            get_integer_field("weighted_shares_outstanding"),
        )
    )

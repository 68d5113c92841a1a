"""Parse typed values from untrusted JSON and CSV text. Malformed values return null instead of raising."""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?\z"

# RFC 4180. A quote is special only at the start of a field. Possessive quantifiers keep matching
# linear-time and prevent stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Randomly generated per process so that input data cannot spoof it.
_END_MARKER = secrets.token_hex(8)


def extract_numeric_string(text: Column) -> Column:
    """Return ``text`` if numeric (exponents allowed), else an empty string or null, which ``try_cast`` maps to null."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 0)


def sign(text: Column) -> Column:
    """Return the sign (-1, 0 or 1) of a numeric string of any magnitude."""
    is_zero = ~text.rlike(r"\A[^eE]*[1-9]")
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(is_zero, 0).when(text.startswith("-"), -1).otherwise(1),
    )


def whole_number(number: Column) -> Column:
    """Cast a numeric string to bigint, truncating the fractional part."""
    return number.try_cast("decimal(38,18)").try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date, returning null if it is invalid."""
    iso_date = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return F.when(
        iso_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), iso_date.try_cast("date")
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only supports this at session level."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one complete JSON object.

    Variant field lookup is case-sensitive, unlike struct field lookup. Spark ignores content after the first
    value, so to detect trailing content the text is wrapped in an array whose second element must be the end
    marker. Duplicate keys are accepted only after calling ``allow_duplicate_json_keys`` on the session.
    """
    elements = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    ).try_cast("array<variant>")
    parsed_value = F.transform(
        F.array(elements),
        lambda arr: F.when(F.get(arr, 1).try_cast("string") == _END_MARKER, arr[0]),
    )[0]
    return F.when(text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), parsed_value)


def json_text(variant: Column | str, path: str) -> Column:
    """Extract the value at a dotted path as a string, regardless of its JSON type. Numbers keep full precision."""
    return F.try_variant_get(variant, f"$.{path}", "string")


def json_type(variant: Column | str, path: str) -> Column:
    """Return the type of the value at a dotted path, such as ``STRING`` or ``OBJECT<...>``."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{path}", "variant"))


def json_string(variant: Column | str, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON string, otherwise null."""
    return F.when(json_type(variant, path) == "STRING", json_text(variant, path))


def _normalise_csv_text(text: Column) -> Column:
    return F.concat(F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", ""), F.lit("\n"))


def csv_has_unclosed_quote(text: Column) -> Column:
    """Check whether CSV text ends inside a quoted field."""
    return ~_normalise_csv_text(text).rlike(rf"\A(?:{_RECORD_PATTERN}\r?\n)*+\z")


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping blank lines and preserving quoted line breaks."""
    records = F.regexp_extract_all(
        _normalise_csv_text(text), F.lit(rf"\G({_RECORD_PATTERN})\r?\n"), 1
    )
    return F.array_remove(records, "")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty. Whitespace is not trimmed."""
    escaped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    unescaped = F.replace(escaped, F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )

"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``instant``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def days_before(instant: datetime, days: Column) -> Column:
    """Subtract ``days`` days from ``instant``, preserving the UTC time of day."""
    return F.timestamp_micros(
        F.unix_micros(F.lit(instant))
        - days * F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def month_number(day: Column | str) -> Column:
    """Return a consecutive month index for a date, so month ranges can be generated with ``sequence``."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy_MM``."""
    return F.date_format(day, "yyyy_MM")


def utc_month_label(instant: Column) -> Column:
    """Format a timestamp as ``yyyy_MM`` in UTC."""
    return month_label(utc_date(instant))


def utc_year_label(instant: Column) -> Column:
    """Format a timestamp as ``yyyy`` in UTC."""
    return F.date_format(utc_date(instant), "yyyy")

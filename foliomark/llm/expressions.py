"""Column expression helpers for arrays and text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(empty_if_null(text), F.lit(WORD_PATTERN)).cast("bigint")

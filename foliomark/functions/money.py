"""Exact decimal arithmetic on shares and prices.

Spark silently reduces the scale of a result that needs more than 38 digits of precision. The casts in
this module keep every intermediate result within that limit, so amounts and threshold comparisons are
exact and only ratios use floating point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(19,4)"
SHARES = "decimal(18,8)"
CENTS = "decimal(19,2)"
AMOUNT = "decimal(38,12)"
TOTAL_SHARES = "decimal(38,8)"
TOTAL_PRICES = "decimal(38,4)"
TOTAL_CENTS = "decimal(38,2)"
# Types for aggregated shares and realistic prices, narrow enough to multiply without losing scale.
BULK_SHARES = "decimal(24,8)"
BULK_PRICE = "decimal(13,4)"

# Fits any shares * price, with one digit of headroom for a subsequent addition.
_PRODUCT_TYPE = "decimal(37,12)"
# Fits amounts below 10**21, with five digits of headroom for a subsequent multiplication.
_FACTOR_TYPE = "decimal(33,12)"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def gross_amount(
    shares: Column | str = "shares", price: Column | str = "price"
) -> Column:
    """Return ``shares * price`` without rounding."""
    return (_column(shares) * _column(price)).cast(_PRODUCT_TYPE)


def bulk_value(shares: Column | str, price: Column | str) -> Column:
    """Return ``shares * price`` without rounding, for aggregated shares and a price below 10**9."""
    return _column(shares).cast(BULK_SHARES) * _column(price).cast(BULK_PRICE)


def _cast_or_fail(amount: Column, data_type: str) -> Column:
    """Cast ``amount`` to ``data_type``. Overflow fails the job instead of returning null, regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.concat(F.lit("the amount "), amount, F.lit(f" does not fit {data_type}"))
    )
    return F.when(
        amount.isNotNull(), F.coalesce(amount.try_cast(data_type), overflow_error)
    )


def fits_in_cents(amount: Column) -> Column:
    """Check whether an unrounded amount is null or fits the ``CENTS`` type. Loads reject rows that overflow it."""
    return amount.isNull() | amount.try_cast(CENTS).isNotNull()


def cost_basis() -> Column:
    """Return a holding's cost basis, rounded half away from zero to cents. P&L is measured against this value."""
    return _cast_or_fail(gross_amount(price="avg_cost"), CENTS)


def total_amount() -> Column:
    """Return a trade's ``amount_with_fees`` rounded to cents."""
    return _cast_or_fail(amount_with_fees(), CENTS)


def amount_with_fees() -> Column:
    """Return a trade's unrounded amount, plus fees on buys and transfers in, minus fees on sells and transfers out."""
    action, fees = F.col("action"), F.col("fees")
    signed_fees = (
        F.when(action.isin("BUY", "TRANSFER_IN"), fees)
        .when(action.isin("SELL", "TRANSFER_OUT"), -fees)
        .otherwise(0)
    )
    return gross_amount() + signed_fees


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(_column(value), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def percentage(value: Column | str, total: Column | str) -> Column:
    """Return ``100 * value / total`` as a double, or 0 if ``total`` is not positive."""
    return F.when(
        _column(total) > 0, ratio(_column(value).cast("double") * 100, total)
    ).otherwise(0.0)


def mean(value: Column | str) -> Column:
    """Aggregate a decimal column to its mean as a double. Spark's ``avg`` rounds to only a few extra places."""
    return ratio(F.sum(value), F.count(value))


def exceeds_percent(value: Column, total: Column, percent: int) -> Column:
    """Check whether ``value`` exceeds ``percent`` % of a positive ``total``. Cross-multiplies to stay exact."""
    return _cast_or_fail(value, _FACTOR_TYPE) * Decimal(100) > _cast_or_fail(
        total, _FACTOR_TYPE
    ) * Decimal(percent)


def divide_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half to even to ``scale`` places (at most 3). Return 0 if ``denominator`` is not positive.

    Rounding is based on the remainder, because rounding the result of a decimal division would round twice.
    """
    dividend = F.abs(numerator).cast(_FACTOR_TYPE) * Decimal(10**scale)
    divisor = denominator.cast(_FACTOR_TYPE)
    quotient = F.call_function("div", dividend, divisor)
    twice_remainder = (dividend % divisor) * Decimal(2)
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    magnitude = (quotient + should_round_up.cast("bigint")) * Decimal(1).scaleb(-scale)
    return F.when(
        denominator > 0, F.when(numerator < 0, -magnitude).otherwise(magnitude)
    ).otherwise(0)

"""Exact monetary arithmetic. Every result is rounded once, to cents, half away from zero.

Net and VAT are rounded independently from their exact values, so their sum can differ from the
gross by a cent. This matches how tills report them and is not adjusted.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.parameters import RateLike, as_rate
from tillbook.schemas import LONG, MONEY, MONEY_TOTAL, RATE

# Amounts and rates both have four decimal places, so scaling by this factor gives integers.
_SCALE_FACTOR = 10_000


def rate_literal(rate: RateLike) -> Column:
    """Validate a VAT rate and return it as a literal column."""
    return F.lit(as_rate(rate)).cast(RATE)


def gross_amount(amount: Column) -> Column:
    """Round a VAT-inclusive line total to cents."""
    return amount.cast(MONEY)


def net_amount(amount: Column, rate: Column) -> Column:
    """Compute the net amount as ``amount / (1 + rate / 100)``."""
    return _prorate_fixed_point(
        amount, F.lit(100 * _SCALE_FACTOR), _to_fixed_point(rate) + 100 * _SCALE_FACTOR
    )


def vat_amount(amount: Column, rate: Column) -> Column:
    """Compute VAT as the gross amount minus the unrounded net amount."""
    return _prorate_fixed_point(
        amount, _to_fixed_point(rate), _to_fixed_point(rate) + 100 * _SCALE_FACTOR
    )


def unit_price(amount: Column, quantity: Column) -> Column:
    """Return the VAT-inclusive unit price, or null if the quantity is null or 0."""
    return F.when(quantity == 1, gross_amount(amount)).otherwise(
        F.try_divide(amount, quantity).cast(MONEY)
    )


def vat_on_total(amount: Column, rate: Column) -> Column:
    """Compute the VAT included in an aggregated amount, which may be too large for ``vat_amount``.

    Spark keeps only six decimal places when dividing high-precision decimals. Truncating the
    quotient to three places first makes the division exact without affecting rounding to cents.
    """
    numerator, denominator = amount * rate, rate + 100
    truncated_numerator = numerator - numerator % (denominator * Decimal("0.001"))
    return (truncated_numerator / denominator).cast(MONEY_TOTAL)


def prorate(amount: Column, quantity: Column, total_quantity: Column) -> Column:
    """Compute ``amount * quantity / total_quantity`` on sums. Requires ``total_quantity > 0``."""
    cents, quantity, total_quantity = (
        (value * scale).cast("decimal(38,0)")
        for value, scale in ((amount, 100), (quantity, 1000), (total_quantity, 1000))
    )
    doubled = 2 * cents * quantity
    adjusted = doubled + F.when(doubled < 0, -total_quantity).otherwise(total_quantity)
    return ((adjusted - adjusted % (2 * total_quantity)) / (200 * total_quantity)).cast(
        MONEY_TOTAL
    )


def total(
    value: Column | str, where: Column | None = None, kind: DataType = MONEY_TOTAL
) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    filtered_value = value if where is None else F.when(where, value)
    return F.coalesce(F.sum(filtered_value), F.lit(0)).cast(kind)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _to_fixed_point(value: Column) -> Column:
    return (value * _SCALE_FACTOR).cast(LONG)


def _prorate_fixed_point(
    amount: Column, numerator: Column, denominator: Column
) -> Column:
    """Compute ``amount * numerator / denominator`` using 64-bit integer arithmetic.

    This is faster than decimal division. The quotient and remainder are scaled separately so that
    no line amount can overflow.
    """
    scaled_amount = _to_fixed_point(amount)
    divisor = denominator * 100
    rounding_offset = F.when(scaled_amount < 0, -divisor).otherwise(divisor)
    cents = _div(scaled_amount, divisor) * numerator + _div(
        scaled_amount % divisor * numerator * 2 + rounding_offset, divisor * 2
    )
    return (cents.cast("decimal(17,0)") * Decimal("0.01")).cast(MONEY)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

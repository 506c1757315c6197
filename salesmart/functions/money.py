"""Exact money arithmetic.

Money arrives as DOUBLE dollars. All sums, products and ratios are computed
in decimals and rounded half away from zero (Spark's ``round`` on decimals),
then cast back to DOUBLE only in the final projection. Doubles would round
``2.675`` to ``2.67`` in some engines and drift when summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(20, 6)      # unit prices, costs, list prices
RATE = DecimalType(6, 4)        # discounts such as 0.05, for their mean
FINE_RATE = DecimalType(11, 10) # discounts as given, for line totals
COUNT = DecimalType(12, 0)      # quantities and counts used as divisors
CENTS = DecimalType(18, 2)      # rounded money per row


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price(c: Column | str) -> Column:
    return _col(c).cast(PRICE)


def rate(c: Column | str) -> Column:
    return _col(c).cast(RATE)


def round_half_up(c: Column, scale: int) -> Column:
    """Round a decimal expression half away from zero."""
    return F.round(c, scale)


def line_total(unit_price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """round(unit_price * quantity * (1 - discount), 2), exact in decimals for discounts of up to ten places."""
    raw = price(unit_price) * _col(quantity).cast(COUNT) * (F.lit(1).cast(DecimalType(1, 0)) - _col(discount).cast(FINE_RATE))
    return round_half_up(raw, 2).cast(CENTS)


def ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """round(numerator * factor / denominator, scale) on exact decimals.

    NULL when the denominator is zero or NULL. The operands are narrowed so
    that the quotient keeps twelve fractional digits; rounding it again to
    ``scale`` then matches the exact result for any realistic magnitude.
    """
    num = (numerator * F.lit(factor)).cast(DecimalType(26, 4))
    den = denominator.cast(DecimalType(20, 4))
    return round_half_up(F.try_divide(num, den), scale)


def to_double(c: Column) -> Column:
    return c.cast("double")

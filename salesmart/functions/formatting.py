"""Display text for report columns: money, counts and percentages.

Values are rounded half away from zero on their decimal value before being
formatted, because ``format_number`` alone rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _fixed(x: Column, scale: int) -> Column:
    return F.format_number(F.round(x.cast(DecimalType(38, 6)), scale), scale)


def money_text(x: Column, scale: int) -> Column:
    """'$1,234' or '$1,234.56'; a negative value gives '-$1,234'."""
    return F.when(x < 0, F.concat(F.lit("-$"), _fixed(F.abs(x), scale))) \
            .otherwise(F.concat(F.lit("$"), _fixed(x, scale)))


def count_text(x: Column) -> Column:
    """'1,234'."""
    return F.format_number(x.cast("long"), 0)


def percent_text(x: Column, scale: int = 1) -> Column:
    """'12.3%'."""
    return F.concat(_fixed(x, scale), F.lit("%"))


def days_text(x: Column) -> Column:
    """'12 days'."""
    return F.concat(F.round(x.cast(DecimalType(38, 6)), 0).cast("long").cast("string"), F.lit(" days"))

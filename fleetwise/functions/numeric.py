"""Exact decimal arithmetic and report rounding.

Reports round half away from zero on the *exact* value of a ratio.  Doing
that in doubles (``round(avg(x), 2)``) is wrong on ties and differs between
engines, so every rounded measure here is written as numerator / denominator
over exact decimals or integers and rounded with integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for counts and for sums of DECIMAL(14,2) money over very
# large tables, while leaving room for the 10^k scaling in rounded_ratio.
COUNT_TYPE = "decimal(20,0)"


def dec(value: str | int) -> Column:
    """An exact decimal literal; never pass Python floats into money maths."""
    return F.lit(Decimal(str(value)))


def as_count(col: Column) -> Column:
    """A count or other integer column as an exact decimal."""
    return col.cast(COUNT_TYPE)


def whole_quotient(num: Column, den: Column) -> Column:
    """``num / den`` without its remainder, as an exact decimal of any size.

    (SQL's ``div`` returns a 64-bit integer and wraps beyond it.)
    """
    return ((num - num % den) / den).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must be exact (decimal or integral) columns.  The
    quotient is computed with integer division, so ties are decided on the
    exact value, not on a binary approximation.  Null when either side is
    null or ``den`` is zero.  Returns a double.
    """
    scale = 10**places
    n = num
    abs_n = F.abs(n)
    abs_d = F.abs(den)
    q = whole_quotient(abs_n * dec(2 * scale) + abs_d, abs_d * dec(2))
    negative = (n < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(den != 0, signed.cast("double") / F.lit(float(scale)))


def rounded_value(value: Column, places: int) -> Column:
    """An exact decimal value rounded half away from zero, as a double."""
    return rounded_ratio(value, dec(1), places)


def exact_double(value: Column) -> Column:
    """An exact decimal as the nearest double (for unrounded outputs)."""
    return value.cast("double")


def ratio_double(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; null for a zero or null divisor."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rounded_decimal(num: Column, den: Column, places: int) -> Column:
    """Like ``rounded_ratio`` but keeps the result as an exact decimal."""
    scale = 10**places
    abs_n = F.abs(num)
    abs_d = F.abs(den)
    q = whole_quotient(abs_n * dec(2 * scale) + abs_d, abs_d * dec(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q).cast("decimal(38,0)")
    step = dec("1") if places == 0 else dec("0." + "0" * (places - 1) + "1")
    return F.when(den != 0, (signed * step).cast(f"decimal(38,{places})"))

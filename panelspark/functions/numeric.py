"""Rounding, parsing and exact aggregation of money columns.

All helpers build JVM-side expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' part,
# optional exponent. Comma decimals, 'NaN', '-' and 'n/d' do not match.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Money values carry two decimals; sums are taken in this exact type.
MONEY_TYPE = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals: scale the double, round to the nearest
    integer with ties to even, scale back. This matches NumPy's rounding of
    doubles, which neither ``round`` (half up) nor ``bround`` (on the decimal
    form) reproduce for values such as 2.675."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def r0(c: Column | str) -> Column:
    return round_half_even(c, 0)


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r4(c: Column | str) -> Column:
    return round_half_even(c, 4)


def parse_plain_decimal(c: Column | str) -> Column:
    """The number in a raw text value, or null.

    The text is trimmed of spaces and must then be a plain decimal with '.'
    (sign and exponent allowed). Anything else (empty, 'NaN', '-', 'n/d',
    '98,93') gives null instead of failing the job."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is null or zero (never infinity, never an error)."""
    return F.try_divide(_col(a), _col(b))


def money(c: Column | str) -> Column:
    """A two-decimal double as an exact decimal, for sums."""
    return _col(c).cast(MONEY_TYPE)


def exact_sum(c: Column | str, zero_when_empty: bool = True) -> Column:
    """Sum of two-decimal values, exact to the cent, returned as a double.

    Doubles summed in partition order can differ in the last bits between
    runs; the decimal sum cannot. Spark keeps small decimals in longs, so the
    aggregate stays a fixed-width hash aggregate."""
    total = F.sum(money(c))
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0).cast(MONEY_TYPE))
    return total.cast("double")


def exact_mean(c: Column | str) -> Column:
    """Plain mean of non-null two-decimal values: the exact sum over the
    count, null when there are none."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(_col(c)))

"""Column expressions shared by the operators."""

from panelspark.functions.numeric import (
    exact_mean,
    exact_sum,
    money,
    parse_plain_decimal,
    r0,
    r2,
    r4,
    round_half_even,
    safe_divide,
)
from panelspark.functions.timecols import utc_date, utc_month, utc_year, micros_between

__all__ = [
    "exact_mean",
    "exact_sum",
    "money",
    "parse_plain_decimal",
    "r0",
    "r2",
    "r4",
    "round_half_even",
    "safe_divide",
    "utc_date",
    "utc_month",
    "utc_year",
    "micros_between",
]

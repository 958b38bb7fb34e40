"""Calendar parts of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, from its epoch microseconds."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))

"""Helpers for joins against small tables and for bounded driver reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast on the strength of a count.
BROADCAST_MAX_ROWS = 1_000_000
# Rows that a task is meant to sort and add up at once.
TASK_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The count reads at most ``max_rows + 1`` rows, so the check is cheap for a
    small table and stays bounded for a big one; a big side is left to a
    shuffle join (and to adaptive execution)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_values: int = 10_000) -> list:
    """Sorted distinct non-null values of ``column``, read on the driver.

    Raises if there are more than ``max_values``: callers use it only for
    lists with a natural bound (years, catalogue categories)."""
    rows = (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(f"more than {max_values} distinct values of {column}")
    return sorted(r[0] for r in rows)


def dealt_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``keys`` into parts that do not grow with its
    number of ``rows``, so that sorts and windows over it need no more memory
    in a larger table. Rows of one key stay together."""
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate, or None."""
    row = df.first()
    return None if row is None else row[0]


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when they are sent
    to Python workers, so executors need not have this package installed.

    Only modules whose worker functions use nothing but NumPy and pandas are
    shipped this way."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

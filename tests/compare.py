"""Exact comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, rel_tol: float = 0.0, ordered: bool = False):
    """Same columns, same multiset of rows (exact, or to ``rel_tol``)."""
    spdf = spark_df.toPandas()
    assert list(spdf.columns) == list(duck_pdf.columns), (list(spdf.columns), list(duck_pdf.columns))
    a = rows_of(spdf)
    b = rows_of(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) and isinstance(y, float) and rel_tol:
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=rel_tol), (i, spdf.columns[j], ra, rb)
            else:
                assert x == y, f"row {i} column {spdf.columns[j]}: spark {x!r} vs sql {y!r}\n{ra}\n{rb}"

"""Exact quantiles by distributed selection.

Spark's exact ``percentile`` keeps every value of a group in one task. This
selects the needed order statistics instead: approximate quantiles narrow a
bracket around the wanted rank, rows below the bracket are only counted,
and values are read on the driver only once the bracket holds at most
``max_collect`` of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantile(
    df: DataFrame, column: str, q: float, max_collect: int = 200_000, accuracy: int = 10_000
) -> float | None:
    """The q-quantile of the non-null values with linear interpolation
    between order statistics (as NumPy's default); None when empty."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
    lo, hi = -math.inf, math.inf
    below = 0
    inside = values
    m = n
    for _ in range(16):
        if m <= max_collect:
            vals = sorted(r[0] for r in inside.collect())
            a = vals[lo_rank - below]
            b = vals[hi_rank - below]
            return a + (b - a) * (pos - lo_rank)
        # Bracket the wanted ranks within the current slice; the sketch's rank
        # error is at most m / accuracy, so widen by twice that.
        margin = 2.0 / accuracy + 1.0 / m
        p_lo = max(0.0, (lo_rank - below) / m - margin)
        p_hi = min(1.0, (hi_rank - below) / m + margin)
        qs = inside.agg(F.percentile_approx("v", [p_lo, p_hi], accuracy)).first()[0]
        new_lo = qs[0] if p_lo > 0.0 else lo
        new_hi = qs[1] if p_hi < 1.0 else hi
        counts = inside.agg(
            F.count_if(F.col("v") < F.lit(new_lo)).alias("b") if new_lo != -math.inf else F.lit(0).alias("b"),
            F.count_if(
                (F.col("v") >= F.lit(new_lo) if new_lo != -math.inf else F.lit(True))
                & (F.col("v") <= F.lit(new_hi) if new_hi != math.inf else F.lit(True))
            ).alias("m"),
        ).first()
        b_add, m_new = int(counts["b"]), int(counts["m"])
        # The bracket must still contain both wanted ranks; otherwise widen.
        if not (below + b_add <= lo_rank and hi_rank < below + b_add + m_new):
            accuracy = max(100, accuracy // 4)
            continue
        if m_new >= m:
            # Ties fill the bracket: few distinct values, so their counts tell the ranks.
            ties = inside.groupBy("v").count().limit(max_collect + 1).collect()
            if len(ties) <= max_collect:
                a, b = (_at_rank(ties, rank - below) for rank in (lo_rank, hi_rank))
                return a + (b - a) * (pos - lo_rank)
        lo, hi, below, m = new_lo, new_hi, below + b_add, m_new
        cond = F.lit(True)
        if lo != -math.inf:
            cond = cond & (F.col("v") >= F.lit(lo))
        if hi != math.inf:
            cond = cond & (F.col("v") <= F.lit(hi))
        inside = values.where(cond)
    raise RuntimeError("quantile selection did not converge")


def _at_rank(ties: list, rank: int) -> float:
    """The value at ``rank``, counted from 0, among ``(value, count)`` rows."""
    for value, count in sorted(ties):
        if rank < count:
            return float(value)
        rank -= count
    raise IndexError("rank beyond the last value")


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """The q-quantile to within a rank error of n / accuracy (one pass)."""
    row = df.where(F.col(column).isNotNull()).agg(F.percentile_approx(column, q, accuracy)).first()
    return None if row is None else row[0]

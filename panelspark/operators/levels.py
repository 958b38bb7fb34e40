"""Lasting levels of a series: where an entity's withdrawal rate moves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.common import ship_by_value

SHORTEST_LEVEL = 3


def best_cuts(series: np.ndarray, penalty: int, shortest: int = SHORTEST_LEVEL) -> np.ndarray:
    """Where the first level of each best segmentation ends, for every start.

    ``series`` has one row of integers per entity, all of one length. The cost
    of a level is the sum of distances from its median, each cut costs
    ``penalty``. ``result[e, i]`` is the end of the level that begins at ``i``
    in the best segmentation of ``series[e, i:]``; ties go to fewer levels,
    then to the earlier cut. A series shorter than ``shortest`` is one level. Works backwards from the end of the series."""
    entities, n = series.shape
    impossible = np.iinfo(np.int64).max // 4
    cost, levels = np.full((entities, n + 1), impossible), np.zeros((entities, n + 1), np.int64)
    cost[:, n] = -penalty  # the last level has no cut behind it
    first_end = np.full((entities, n + 1), n)
    for begin in range(n - shortest, -1, -1):
        for end in range(begin + shortest, n + 1):
            level = np.sort(series[:, begin:end], axis=1)
            half = (end - begin) // 2
            spread = level[:, end - begin - half :].sum(axis=1) - level[:, :half].sum(axis=1)
            total, count = spread + penalty + cost[:, end], levels[:, end] + 1
            better = (total < cost[:, begin]) | ((total == cost[:, begin]) & (count < levels[:, begin]))
            cost[better, begin], levels[better, begin], first_end[better, begin] = total[better], count[better], end
    return first_end


def rate_levels(rates: DataFrame, penalty: float = 20.0) -> DataFrame:
    """The lasting levels of ``withdrawal_pct`` of each entity, from
    ``entity_id, ref_year, ref_month, withdrawal_pct``.

    An entity's non-null rates in month order are cut into levels of at least
    ``SHORTEST_LEVEL`` values so that the distances from the levels' medians
    and ``penalty`` points for each cut add up to the least. Rates have two
    decimals, so sums are compared exactly as integers; ``penalty`` is taken
    to two decimals too. A shorter series is one level.

    A series has at most one value per month, which bounds what a task holds;
    entities with equally long series are cut together."""
    point = F.struct("ref_year", "ref_month", "withdrawal_pct")
    series = rates.where(F.col("withdrawal_pct").isNotNull()).groupBy("entity_id").agg(F.array_sort(F.collect_list(point)).alias("points"))
    series = series.select("entity_id", F.transform("points", lambda p: p.ref_year * 12 + p.ref_month - 1).alias("months"), F.col("points.withdrawal_pct").alias("rates"))
    cut_cost = round(penalty * 100)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for _, same in frame.groupby(frame["rates"].map(len)):
                rates, months = np.stack(same["rates"].to_numpy()), np.stack(same["months"].to_numpy())
                ends = best_cuts(np.rint(rates * 100).astype(np.int64), cut_cost)
                for entity, values, month, end_of in zip(same["entity_id"], rates, months, ends):
                    begin, level, before = 0, 1, None
                    while begin < len(values):
                        end = int(end_of[begin])
                        pct = float(np.rint(np.median(values[begin:end]) * 100) / 100)
                        change = None if before is None else float(np.rint((pct - before) * 100) / 100)
                        first, last = int(month[begin]), int(month[end - 1])
                        found.append((entity, level, first // 12, first % 12 + 1, last // 12, last % 12 + 1, end - begin, pct, change))
                        begin, level, before = end, level + 1, pct
            yield pd.DataFrame(found, columns=columns)

    columns = ["entity_id", "level", "first_year", "first_month", "last_year", "last_month", "months", "level_pct", "change_pct"]
    return series.mapInPandas(cut, "entity_id bigint, level int, first_year int, first_month int, last_year int, last_month int, months int, level_pct double, change_pct double")


ship_by_value(__name__)

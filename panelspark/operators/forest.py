"""Random-forest forecast and its quality metrics.

Features are cut into bins, and all trees grow together: one pass over the
training rows deepens every tree by a level. A task takes one block of rows and
a few trees, and returns only sums per node and bin, so neither the rows nor a
tree's sample ever have to fit on one machine. Every feature is tried at each
split, as in the backtest's specification.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions import r2, r4
from panelspark.operators.common import ship_by_value

BLOCK_ROWS = 1_000_000
TREES_PER_TASK = 8
# Executors that hold a block when there is only one; more blocks need fewer
# copies. Tasks run where their block is, so others would stay idle.
HOLDERS = 12
# Rows drawn and added up at a time, so that a step stays in cache.
STEP = 1 << 15
# Values of a feature that a block names for choosing the bins.
MARKS = 2_000
# A cut above all bins: every row goes left.
ALL_LEFT = 255


class Forest(NamedTuple):
    """Complete binary trees; the children of node i are 2i + 1 and 2i + 2.
    ``bounds`` are the upper ends of each feature's bins. At a node, rows whose
    bin of ``feature`` is above ``cut`` go right. ``value`` is the mean target."""

    bounds: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean of all trees for each row of ``x``."""
        binned, depth = _binned(x, self.bounds), int(self.value.shape[1]).bit_length() - 1
        row = np.arange(len(binned)) * binned.shape[1]
        return sum(value[_descend(binned.ravel(), row, *tree, depth)] for *tree, value in zip(*self[1:])) / len(self.value)


def _binned(x: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    if np.isnan(x).any():
        raise ValueError("a feature or target is missing")
    return np.stack([np.searchsorted(ends, column) for ends, column in zip(bounds, x.T)], axis=1).astype(np.uint8)


def _descend(bins: np.ndarray, row: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits. ``bins`` holds
    the bins of all rows one after another, ``row`` where each row begins."""
    node = np.zeros(len(row), np.int64)
    for _ in range(levels):
        right = bins[row + feature[node]] > cut[node]
        node *= 2
        node += 1
        node += right
    return node


def _blocks(train: DataFrame, blocks: int) -> RDD:
    """The rows as one array for each of ``blocks`` partitions. Trees draw their
    samples by block and place, so rows are dealt by value and sorted: the same
    rows give the same forest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], ["numbers"])

    width = len(train.columns)
    dealt = train.repartition(blocks, *train.columns).sortWithinPartitions(*train.columns)
    return dealt.mapInArrow(pack, "numbers binary").rdd.map(lambda row: np.frombuffer(row.numbers).reshape(-1, width))


def _held(blocks: int) -> StorageLevel:
    """How blocks are kept, so that about ``HOLDERS`` executors can grow trees."""
    return StorageLevel(True, True, False, False, max(1, HOLDERS // blocks))


def _marks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each feature its values and their counts. Of many values only every
    n-th row's is named, with n as its count."""
    found = []
    for column in x.T:
        values, counts = np.unique(column, return_counts=True)
        if len(values) > MARKS:
            rows = np.linspace(0, len(column), MARKS + 1).astype(np.int64)
            values, counts = np.sort(column)[rows[1:] - 1], np.diff(rows)
        found.append((values, counts))
    return found


def _bin_bounds(marks: Sequence[tuple[np.ndarray, np.ndarray]], bins: int) -> np.ndarray:
    """Upper ends of all bins but the last, half-way between two values. Each
    value has a bin if there are no more than ``bins``."""
    values, place = np.unique(np.concatenate([v for v, _ in marks]), return_inverse=True)
    ends = np.arange(len(values) - 1)
    if len(values) > bins:
        share = np.cumsum(np.bincount(place, np.concatenate([n for _, n in marks])))
        ends = np.unique(np.searchsorted(share, share[-1] * np.arange(1, bins) / bins))
        ends = ends[ends < len(values) - 1]
    return (values[ends] + values[ends + 1]) / 2


def _node_sums(x: np.ndarray, y: np.ndarray, tree: tuple[np.ndarray, np.ndarray], level: int, growing: np.ndarray, bins: int, random: np.random.Generator) -> np.ndarray:
    """Rows drawn and their targets' sum by feature, growing node and bin."""
    slot = np.full(2**level, -1)
    slot[growing] = np.arange(len(growing)) * bins
    size = len(growing) * bins
    sums = np.zeros((x.shape[1], 2, size))
    for begin in range(0, len(y), STEP):
        part, target = x[begin : begin + STEP].ravel(), y[begin : begin + STEP]
        times = np.bincount(random.integers(len(target), size=len(target)), minlength=len(target))
        drawn = np.flatnonzero(times > 0)
        place = slot[_descend(part, drawn * x.shape[1], *tree, level) - (2**level - 1)]
        if len(growing) < len(slot):
            grows = np.flatnonzero(place >= 0)
            place, drawn = place[grows], drawn[grows]
        row, weight = drawn * x.shape[1], times[drawn].astype(float)
        of_target = weight * target[drawn]
        for feature in range(x.shape[1]):
            at = place + part[row + feature]
            sums[feature, 0] += np.bincount(at, weight, size)
            sums[feature, 1] += np.bincount(at, of_target, size)
    return sums.reshape(x.shape[1], 2, len(growing), bins)


def _best_splits(sums: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """For each node the feature and cut that leave the least squared error,
    then rows and sum on the left and in all. The cut is ``ALL_LEFT`` where no
    split lowers the error."""
    left, whole = sums.cumsum(axis=3)[..., :-1], sums[0].sum(axis=2)
    right = whole[None, :, :, None] - left
    allowed = np.minimum(left[:, 0], right[:, 0]) >= min_leaf
    explained = sum(side[:, 1] ** 2 / np.maximum(side[:, 0], 1) for side in (left, right))
    explained = np.where(allowed, explained, -1.0).transpose(1, 0, 2).reshape(whole.shape[1], -1)
    feature, cut = np.divmod(explained.argmax(axis=1), left.shape[3])
    lower = explained.max(axis=1) > whole[1] ** 2 / whole[0] * (1 + 1e-12)
    of_left = left[feature, :, np.arange(len(feature)), cut].T
    return np.where(lower, feature, 0), np.where(lower, cut, ALL_LEFT), of_left, whole


def fit_forest(train: DataFrame, trees: int, depth: int, min_leaf: int, seed: int, max_bins: int) -> Forest:
    """Fit to ``train``, whose first column is the target. Each tree draws as
    many rows from every ``STEP`` rows. Raises ValueError without rows."""
    rows = train.count()
    if not rows:
        raise ValueError("no training rows")
    numbers = _blocks(train, -(-rows // BLOCK_ROWS)).persist(StorageLevel.MEMORY_AND_DISK)
    held = _held(numbers.getNumPartitions())
    blocks = None
    try:
        found = numbers.map(lambda x: (_marks(x[:, 1:]), x[:, 0].sum())).collect()
        bounds = [_bin_bounds(marks, max_bins) for marks in zip(*(marks for marks, _ in found))]
        mean = sum(total for _, total in found) / rows
        bins = max(map(len, bounds)) + 1
        nodes = 2**depth - 1
        feature, cut = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), ALL_LEFT, np.uint8)
        value, growing = np.zeros((trees, 2 * nodes + 1)), np.zeros((trees, nodes), bool)
        growing[:, :1] = True
        # Near 0, sums of targets keep their digits.
        blocks = numbers.mapPartitionsWithIndex(lambda i, arrays: ((i, _binned(x[:, 1:], bounds), x[:, 0] - mean) for x in arrays)).persist(held)
        tasks = blocks.cartesian(train.sparkSession.sparkContext.parallelize(range(0, trees, TREES_PER_TASK), -(-trees // TREES_PER_TASK)))
        for level in range(depth):
            first, end = 2**level - 1, 2 ** (level + 1) - 1
            at = {t: np.flatnonzero(growing[t, first:end]) for t in range(trees) if growing[t, first:end].any()}
            if not at:
                break
            split = feature[:, :first], cut[:, :first]

            def grow(task: tuple, level=level, at=at, split=split) -> Iterator[tuple]:
                (block, x, y), begin = task
                for t in range(begin, begin + TREES_PER_TASK):
                    if t in at:
                        random = np.random.default_rng([seed, t, block])
                        yield t, (block, _node_sums(x, y, (split[0][t], split[1][t]), level, at[t], bins, random))

            # Added up in the order of blocks, so that rounding is always the same.
            added = lambda parts: sum(sums for _, sums in sorted(parts, key=lambda part: part[0]))
            best = tasks.flatMap(grow).groupByKey(min(len(at), tasks.getNumPartitions())).mapValues(lambda parts: _best_splits(added(parts), min_leaf))
            for t, (by, where, left, whole) in best.collect():
                node = at[t] + first
                feature[t, node], cut[t, node] = by, where
                if level == 0:
                    value[t, 0] = whole[1, 0] / whole[0, 0]
                splits = where < ALL_LEFT
                for child, (n, total) in ((2 * node + 1, left), (2 * node + 2, whole - left)):
                    child = child[splits]
                    value[t, child] = total[splits] / n[splits]
                    if level + 1 < depth:
                        growing[t, child] = n[splits] >= 2 * min_leaf
            # A node that stays whole hands its rows and value to its left child.
            t, node = np.nonzero(cut[:, first:end] == ALL_LEFT)
            value[t, 2 * (node + first) + 1] = value[t, node + first]
        else:
            level = depth
        for node in range(2**level - 1, nodes):
            value[:, 2 * node + 1] = value[:, node]
        return Forest(bounds, feature, cut, value + mean)
    finally:
        numbers.unpersist()
        if blocks is not None:
            blocks.unpersist()


def forest_forecast(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str = "target",
    trees: int = 250,
    depth: int = 10,
    min_leaf: int = 2,
    seed: int = 42,
    max_bins: int = 32,
) -> DataFrame:
    """Fit on ``train`` and add ``predicted`` (r2 of the forest's output) to
    ``test``. Raises ValueError when there is nothing to train on."""
    numbers = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate([label, *features])]
    forest = fit_forest(train.select(*numbers), trees, depth, min_leaf, seed, max_bins)

    @F.pandas_udf("double")
    def predict(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.predict(np.column_stack(columns)))

    return test.withColumn("predicted", r2(predict(*numbers[1:])))


def absolute_error(target: str = "target", predicted: str = "predicted"):
    return r2(F.abs(F.col(target) - F.col(predicted)))


def regression_metrics(predictions: DataFrame, model_name: str = "random_forest_regressor") -> DataFrame:
    """One row: model, test year, R² (4 digits), MAE (2 digits), rows.

    R² is 1 - SSE / SST; with constant targets it is 1 for a perfect fit
    and 0 otherwise."""
    stats = predictions.agg(
        F.max("year").alias("test_year"),
        F.count(F.lit(1)).alias("rows_tested"),
        F.sum((F.col("target") - F.col("predicted")) ** 2).alias("_sse"),
        (F.var_pop("target") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(F.col("target") - F.col("predicted"))).alias("_mae"),
    )
    r2_value = (
        F.when(F.col("_sst") > F.lit(0.0), F.lit(1.0) - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == F.lit(0.0), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return stats.where(F.col("rows_tested") > 0).select(
        F.lit(model_name).alias("model"),
        F.col("test_year").cast("int"),
        r4(r2_value).alias("r2"),
        r2(F.col("_mae")).alias("mae"),
        "rows_tested",
    )


ship_by_value(__name__)

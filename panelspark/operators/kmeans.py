"""K-means with restarts.

Points are rows with an id column and ``features``, an array of doubles. All
restarts for all numbers of clusters advance together: one pass over the points
moves the centres of every fit that has not settled yet. So the number of Spark
jobs is that of the slowest fit, not the sum over all fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.common import ship_by_value

# A small table is one partition, so that a pass over it is one task.
POINTS_PER_PARTITION = 10_000
# Points compared with all centres at a time, which bounds a task's memory:
# when first centres are drawn, and when clusters are added up.
STEP = 1_000
SUM_STEP = 500
# Centres that move less than this have become their clusters' means.
TOLERANCE = 1e-9
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class Centres:
    """A fitted model: its cluster centres and the sum of squared distances."""

    values: np.ndarray
    cost: float

    def transform(self, points: DataFrame, column: str = "cluster") -> DataFrame:
        """``points`` with the number of the nearest centre in ``column``."""
        squares = lambda centre: sum((F.col("features")[i] - F.lit(float(c))) ** 2 for i, c in enumerate(centre))
        distances = F.array(*[squares(centre) for centre in self.values])
        return points.withColumn(column, (F.array_position(distances, F.array_min(distances)) - 1).cast("int"))


def feature_points(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """``id_col`` and ``features``, with nulls as 0."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    return df.select(id_col, F.array(*values).alias("features"))


def _to_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (fit, centre, point) less the point's own square. The
    points come last, so that all steps over centres run along whole rows."""
    flat = centres.reshape(-1, x.shape[1])
    return (np.column_stack([-2 * flat, (flat * flat).sum(axis=1)]) @ np.vstack([x.T, np.ones(len(x))])).reshape(*centres.shape[:2], len(x))


def _draw(x: np.ndarray, centres: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each fit a point drawn in proportion to its squared distance from
    the nearest centre so far, and the draw's key: of several blocks the one
    with the smallest key holds the draw from all."""
    keys, drawn = np.full(len(centres), np.inf), np.zeros((len(centres), x.shape[1]))
    for begin in range(0, len(x), STEP):
        part = x[begin : begin + STEP]
        weight = np.ones((len(part), len(centres)))
        if centres.shape[1]:
            weight = np.maximum(_to_centres(part, centres).min(axis=1).T + (part * part).sum(axis=1)[:, None], 1e-300)
        key = rng.exponential(size=weight.shape) / weight
        first = key.argmin(axis=0)
        least = key[first, np.arange(len(centres))]
        better = least < keys
        keys[better], drawn[better] = least[better], part[first[better]]
    return keys, drawn


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fit and cluster the sum of its points and their number, and
    for each fit the sum of squared distances to the nearest centres."""
    fits, k, width = centres.shape
    sums, cost = np.zeros((fits * k, width + 1)), np.zeros(fits)
    for begin in range(0, len(x), SUM_STEP):
        part = x[begin : begin + SUM_STEP]
        distance = _to_centres(part, centres)
        least = distance.min(axis=1)
        member = distance == least[:, None]
        if np.count_nonzero(member) > least.size:  # of equally near centres, the first
            member &= member.cumsum(axis=1) == 1
        sums += member.reshape(fits * k, -1).astype(float) @ np.column_stack([part, np.ones(len(part))])
        cost += least.sum(axis=1) + (part * part).sum()
    return sums.reshape(fits, k, width + 1), cost


def _over_blocks(blocks: RDD, work: Callable, fits: dict[int, np.ndarray]) -> dict[int, list]:
    """``work`` on every block of points and the centres of each k."""

    def run(partition: int, arrays: Iterator[np.ndarray]) -> Iterator[dict]:
        for x in arrays:
            yield {k: work(partition, x, centres) for k, centres in fits.items()}

    found = blocks.mapPartitionsWithIndex(run).collect()
    return {k: [block[k] for block in found] for k in fits}


def _first_centres(blocks: RDD, ks: Sequence[int], restarts: int, width: int, seed: int) -> dict[int, np.ndarray]:
    """k-means++ over all points: ``restarts`` sets of k centres for each k."""
    fits = {k: np.zeros((restarts, 0, width)) for k in ks}
    for step in range(max(ks)):
        draw = lambda partition, x, centres: _draw(x, centres, np.random.default_rng([seed, step, partition]))
        for k, found in _over_blocks(blocks, draw, {k: c for k, c in fits.items() if step < k}).items():
            keys, drawn = (np.stack(part) for part in zip(*found))
            fits[k] = np.concatenate([fits[k], drawn[keys.argmin(axis=0), np.arange(restarts)][:, None]], axis=1)
    return fits


def fit_kmeans(points: DataFrame, ks: Sequence[int], restarts: int = 20, seed: int = 42) -> dict[int, Centres]:
    """For each k, the model with the least within-cluster sum of squared
    distances among ``restarts`` fits to all points. Fits that use all k
    clusters come first.

    The same points give the same models, however they are partitioned. A pass
    returns only sums per cluster to the driver."""
    dealt = points.select("features").repartition(points.count() // POINTS_PER_PARTITION + 1, "features").sortWithinPartitions("features")
    width = len(points.first()["features"])

    def block(rows: Iterator) -> Iterator[np.ndarray]:
        x = np.array([row[0] for row in rows], dtype=float)
        if len(x):
            yield x

    blocks = dealt.rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = _first_centres(blocks, ks, restarts, width, seed)
        cost = {k: np.zeros(restarts) for k in ks}
        full = {k: np.zeros(restarts, bool) for k in ks}
        moving = {k: np.arange(restarts) for k in ks}
        for _ in range(MAX_ITERATIONS):
            active = {k: centres[k][fits] for k, fits in moving.items() if len(fits)}
            if not active:
                break
            for k, found in _over_blocks(blocks, lambda _, x, c: _cluster_sums(x, c), active).items():
                sums, fits = sum(part[0] for part in found), moving[k]
                sizes = sums[:, :, -1:]
                means = np.where(sizes > 0, sums[:, :, :-1] / np.maximum(sizes, 1), active[k])
                cost[k][fits], full[k][fits] = sum(part[1] for part in found), (sizes > 0).all(axis=(1, 2))
                centres[k][fits] = means
                moving[k] = fits[np.sqrt(((means - active[k]) ** 2).sum(axis=2)).max(axis=1) > TOLERANCE]
    finally:
        blocks.unpersist()
    best = {k: min(range(restarts), key=lambda i: (not full[k][i], cost[k][i])) for k in ks}
    return {k: Centres(centres[k][i], float(cost[k][i])) for k, i in best.items()}


def distances_to_mean(labelled: DataFrame, id_col: str, dimensions: int) -> DataFrame:
    """``id_col, cluster, distance``: how far each point is from the mean of
    its cluster. The means, one row per cluster, are broadcast."""
    means = labelled.groupBy("cluster").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(dimensions)]).alias("mean"))
    squares = F.zip_with("features", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return labelled.join(F.broadcast(means), "cluster").select(id_col, "cluster", distance.alias("distance"))


ship_by_value(__name__)

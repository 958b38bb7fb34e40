"""Mean silhouette with plain Euclidean distance.

For a point, a is its mean distance to the other points of its cluster and
b the smallest mean distance to the points of another cluster; its score is
(b - a) / max(a, b), 0 in a singleton cluster. So all that is needed is, for
each point and cluster, the sum of distances and the number of points.

Points are cut into blocks, and a task compares one block with another. It
returns these sums, never pairs of points. A distance counts for both of its
points, so two blocks meet once. The exact score takes time that grows with
the square of the number of points; the estimate scores a sample of points
against all and is linear.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.common import ship_by_value

BLOCK_POINTS = 20_000
ESTIMATE_SAMPLE_ROWS = 4_000
# Points compared with as many others at a time, so that a step stays in cache.
STEP = 256
# Squared distances below this share of the squared lengths are taken again
# from the differences, as the product form would lose their digits.
NEAR = 1e-10

SUMS = "id long, labels array<int>, sums array<double>"


def _steps(member: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """An order that puts points of the same clusters side by side, and steps
    over it that hold only such points."""
    order = np.lexsort((*member.T, np.zeros(len(member))))
    changes = (member[order[1:]] != member[order[:-1]]).any(axis=1)
    ends = [0, *(np.flatnonzero(changes) + 1), len(member)]
    return order, [(i, min(i + STEP, end)) for begin, end in zip(ends, ends[1:]) for i in range(begin, end, STEP)]


def _distance_sums(q: np.ndarray, x: np.ndarray, q_member: np.ndarray, x_member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``q`` its distances to the points ``x`` added up by
    cluster, and for each row of ``x`` those to ``q``. The last two arguments
    hold 1 where a point is in a cluster. All points of a step are in the same
    clusters, so a pair's distance is added once, not once for each cluster."""
    (q_order, q_steps), (x_order, x_steps) = _steps(q_member), _steps(x_member)
    q, x, q_member, x_member = q[q_order], x[x_order], q_member[q_order], x_member[x_order]
    q_sums, x_sums = np.zeros((len(q), x_member.shape[1])), np.zeros((len(x), q_member.shape[1]))
    q_squares, x_squares = (q * q).sum(axis=1), (x * x).sum(axis=1)
    near = NEAR * (q_squares.max() + x_squares.max())
    left = np.column_stack([-2 * q, q_squares, np.ones(len(q))])
    right = np.vstack([x.T, np.ones(len(x)), x_squares])
    room, ones = np.empty(STEP * STEP), np.ones(STEP)
    x_first = [j for j, _ in x_steps]
    for i, i_end in q_steps:
        q_totals, x_totals = np.zeros((i_end - i, len(x_steps))), np.zeros(len(x))
        for step, (j, j_end) in enumerate(x_steps):
            rows, columns = i_end - i, j_end - j
            distance = np.matmul(left[i:i_end], right[:, j:j_end], out=room[: rows * columns].reshape(rows, columns))
            if distance.min() <= near:
                a, b = np.nonzero(distance <= near)
                distance[a, b] = ((q[i + a] - x[j + b]) ** 2).sum(axis=1)
            np.sqrt(distance, out=distance)
            q_totals[:, step] = distance @ ones[:columns]
            x_totals[j:j_end] = ones[:rows] @ distance
        q_sums[i:i_end] = q_totals @ x_member[x_first]
        x_sums += np.outer(x_totals, q_member[i])
    return q_sums[np.argsort(q_order)], x_sums[np.argsort(x_order)]


def point_scores(points: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """``labelling, id, silhouette`` of each query (by default all points)
    against all points, for every labelling in one pass.

    Both tables have ``id``, ``features`` and ``labels``, an array with the
    point's cluster in each labelling. The score is null where a labelling has
    only one cluster. The clusters and their sizes are read on the driver."""
    labels = points.select(F.posexplode("labels").alias("labelling", "cluster"))
    sizes = {(r.labelling, r.cluster): r["count"] for r in labels.groupBy("labelling", "cluster").count().collect()}
    clusters = sorted(sizes)
    both = queries is None
    queries = points if both else queries
    rows, columns = (df.count() // BLOCK_POINTS + 1 for df in (queries, points))

    def member(frame: pd.DataFrame) -> np.ndarray:
        own = np.stack(frame["labels"])
        return np.stack([own[:, s] == c for s, c in clusters], axis=1).astype(float)

    def block_sums(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "labels": [], "sums": []})
        twice = both and key[0] != key[1]
        q_member = member(left) if twice else np.zeros((len(left), 0))
        sums = _distance_sums(np.stack(left["features"]), np.stack(right["features"]), q_member, member(right))
        sides = [(left, sums[0]), (right, sums[1])] if twice else [(left, sums[0])]
        return pd.concat(side[["id", "labels"]].assign(sums=list(total)) for side, total in sides)

    # New names on each side, as both may be the same table.
    data = [F.col(c).alias(c) for c in ("id", "features", "labels")]
    own_block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    first_column, last_row = (own_block(rows), own_block(columns)) if both else (F.lit(0), F.lit(rows - 1))
    left = queries.select(own_block(rows).alias("row"), F.explode(F.sequence(first_column, F.lit(columns - 1))).alias("column"), *data)
    right = points.select(F.explode(F.sequence(F.lit(0), last_row)).alias("row"), own_block(columns).alias("column"), *data)
    sums = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(block_sums, SUMS)

    per_point = sums.groupBy("id", "labels").agg(*[F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(len(clusters))])
    scores = []
    for s in sorted({s for s, _ in clusters}):
        means = [(F.col("labels")[s] == c, F.col(f"sum_{i}"), sizes[t, c]) for i, (t, c) in enumerate(clusters) if t == s]
        a = F.array_max(F.array(*[F.when(own, F.try_divide(total, F.lit(n - 1))) for own, total, n in means]))
        b = F.array_min(F.array(*[F.when(~own, total / F.lit(n)) for own, total, n in means]))
        scores.append(F.struct(F.lit(s).alias("labelling"), a.alias("a"), b.alias("b")))
    per_labelling = per_point.select("id", F.explode(F.array(*scores) if scores else F.array().cast("array<struct<labelling:int,a:double,b:double>>")).alias("s")).select("id", "s.*")
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return per_labelling.select("labelling", "id", F.when(F.col("b").isNotNull(), score).alias("silhouette"))


def one_labelling(points: DataFrame) -> DataFrame:
    """Points with a column ``cluster`` in the form that ``point_scores`` takes."""
    return points.select("id", "features", F.array("cluster").alias("labels"))


def silhouette_exact(points: DataFrame) -> DataFrame:
    """One row: mean silhouette over all points (``id, cluster, features``)
    and their number; no row when there are fewer than two clusters."""
    scores = point_scores(one_labelling(points))
    return scores.agg(F.avg("silhouette").alias("silhouette"), F.count("*").alias("points")).where("silhouette is not null")


def silhouette_estimate(points: DataFrame, sample_rows: int = ESTIMATE_SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """One row: the mean silhouette over a seeded hash sample of points, each
    scored exactly against all points, and the exact number of points. With
    4,000 sampled points the standard error is below 0.01."""
    points = one_labelling(points)
    sample = points.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_rows)
    mean = point_scores(points, sample).agg(F.avg("silhouette").alias("silhouette_estimate"))
    return mean.where("silhouette_estimate is not null").withColumn("points", F.lit(points.count()).cast("bigint"))


def mean_silhouettes(points: DataFrame) -> dict[int, float]:
    """Exact mean silhouette of each labelling, 0 if it has one cluster."""
    means = point_scores(points).groupBy("labelling").agg(F.avg("silhouette").alias("mean"))
    return {row.labelling: row["mean"] or 0.0 for row in means.collect()}


ship_by_value(__name__)

"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fitting: each of the trees is grown on psi = min(256, n) distinct rows. The
rows of a tree are the ones with the smallest seeded hash of (row key, tree),
so the sample does not depend on partitioning. The table is thinned twice by
hash before anything is grouped: a single hash keeps a pool of about
trees x 4 psi rows, and a per-tree hash over the pool leaves each tree about
4 psi candidates. Trees are then grown in parallel, one ``applyInPandas``
group per tree; a tree that got fewer than psi candidates is refitted with a
wider threshold, so the sample is always exact.

Scoring: the forest has at most trees x (2 psi - 1) nodes whatever the table
size. It is shipped with the scoring function and Arrow batches are scored
with NumPy in ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.common import ship_by_value

EULER_GAMMA = 0.5772156649
# Rows that go down a tree at a time, so that a step stays in cache.
STEP = 2_000
_NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, "
    "size long, depth int, candidates long"
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m) = 2(ln(m - 1) + gamma) - 2(m - 1)/m for m > 2, c(2) = 1, c(m <= 1) = 0."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _uniform(keys: Sequence[Column], seed: int, salt: Column | int) -> Column:
    """A seeded uniform number in [0, 1) from a hash of the row key."""
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    h = F.xxhash64(*keys, F.lit(seed), salt_col)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def _grow_tree(psi: int, max_depth: int, seed: int, n_features: int):
    """Worker: grow one tree on the psi candidates with the smallest hash."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        candidates = len(pdf)
        pdf = pdf.sort_values(["u", "rid"]).head(psi)
        x = np.stack(pdf["features"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, n_features))
        rng = np.random.default_rng([seed, tree])
        nodes = []  # feature, threshold, left, right, size, depth

        def grow(idx: np.ndarray, depth: int) -> int:
            me = len(nodes)
            nodes.append([-1, 0.0, -1, -1, len(idx), depth])
            if depth >= max_depth or len(idx) <= 1:
                return me
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.nonzero(hi > lo)[0]
            if len(usable) == 0:
                return me
            f = int(usable[rng.integers(len(usable))])
            t = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < t
            left = grow(idx[go_left], depth + 1)
            right = grow(idx[~go_left], depth + 1)
            nodes[me][0], nodes[me][1], nodes[me][2], nodes[me][3] = f, t, left, right
            return me

        grow(np.arange(len(x)), 0)
        arr = np.array(nodes, dtype=object)
        return pd.DataFrame(
            {
                "tree": np.full(len(nodes), tree, dtype=np.int32),
                "node": np.arange(len(nodes), dtype=np.int32),
                "feature": arr[:, 0].astype(np.int32),
                "threshold": arr[:, 1].astype(float),
                "left": arr[:, 2].astype(np.int32),
                "right": arr[:, 3].astype(np.int32),
                "size": arr[:, 4].astype(np.int64),
                "depth": arr[:, 5].astype(np.int32),
                "candidates": np.full(len(nodes), candidates, dtype=np.int64),
            }
        )

    return fn


class Forest:
    """A fitted forest as flat node arrays (tree-major)."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        self.psi = psi
        self.trees = sorted(nodes["tree"].unique().tolist())
        offset = np.concatenate([[0], np.cumsum(nodes.groupby("tree").size().to_numpy())[:-1]])
        self.roots = offset.astype(np.int64)
        base = np.repeat(offset, nodes.groupby("tree").size().to_numpy())
        self.feature = nodes["feature"].to_numpy(np.int64)
        self.threshold = nodes["threshold"].to_numpy(float)
        left = nodes["left"].to_numpy(np.int64)
        right = nodes["right"].to_numpy(np.int64)
        # Children side by side, left first; a leaf is its own child, so rows
        # that have arrived stay while others go on.
        self.children = np.where(left >= 0, [left + base, right + base], np.arange(len(nodes))).T.ravel()
        self.leaf_value = nodes["depth"].to_numpy(float) + average_path_length(nodes["size"].to_numpy(float))
        self.max_depth = int(nodes["depth"].max()) if len(nodes) else 0

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length over the trees of each row of x."""
        total = np.zeros(len(x))
        feature = np.maximum(self.feature, 0)
        for begin in range(0, len(x), STEP):
            part = x[begin : begin + STEP]
            flat, row = part.ravel(), np.arange(len(part)) * x.shape[1]
            for root in self.roots:
                node = np.full(len(part), root)
                for _ in range(self.max_depth):
                    right = ~(flat[row + feature[node]] < self.threshold[node])
                    node = self.children[2 * node + right]
                total[begin : begin + STEP] += self.leaf_value[node]
        return total / max(1, len(self.roots))

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """-2^(-mean path length / c(psi)), in [-1, 0); lower is more unusual."""
        c = float(average_path_length(np.array([self.psi]))[0]) or 1.0
        return -np.power(2.0, -self.path_lengths(x) / c)


def _score_batches(forest: Forest):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            out = pdf.drop(columns=["features"])
            out["raw_score"] = forest.raw_scores(x)
            yield out

    return fn


def fit_forest(
    df: DataFrame,
    key_cols: Sequence[str],
    n_rows: int | None = None,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    oversample: float = 4.0,
) -> Forest:
    """Fit on ``df`` with key columns and an array column ``features``."""
    ship_by_value(__name__)
    keys = [F.col(c) for c in key_cols]
    n = df.count() if n_rows is None else n_rows
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = int(min(sample_size, n))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    n_features = len(df.select("features").first()[0])
    factor = oversample
    while True:
        per_tree = min(1.0, factor * psi / n)
        pool_frac = min(1.0, per_tree * trees)
        base = df.select(*keys, "features", F.xxhash64(*keys).alias("rid"))
        pool = base.where(_uniform(keys, seed, -1) < F.lit(pool_frac)) if pool_frac < 1.0 else base
        within = min(1.0, per_tree / pool_frac)
        cands = F.filter(
            F.transform(
                F.sequence(F.lit(0), F.lit(trees - 1)),
                lambda t: F.struct(t.alias("tree"), _uniform(keys, seed, t).alias("u")),
            ),
            lambda s: s["u"] < F.lit(within) if within < 1.0 else F.lit(True),
        )
        exploded = pool.select("rid", "features", F.explode(cands).alias("c")).select(
            F.col("c.tree").cast("int").alias("tree"), F.col("c.u").alias("u"), "rid", "features"
        )
        nodes = (
            exploded.groupBy("tree")
            .applyInPandas(_grow_tree(psi, max_depth, seed, n_features), _NODE_SCHEMA)
            .toPandas()
        )
        got = nodes.groupby("tree")["candidates"].first() if len(nodes) else pd.Series(dtype=float)
        short = len(got) < trees or bool((got < psi).any())
        if not short or (per_tree >= 1.0 and pool_frac >= 1.0):
            return Forest(nodes, psi)
        factor *= 4.0


def score(df: DataFrame, forest: Forest) -> DataFrame:
    """Every column of ``df`` but ``features``, plus ``raw_score``."""
    ship_by_value(__name__)
    from pyspark.sql.types import DoubleType, StructField, StructType

    fields = [f for f in df.schema.fields if f.name != "features"]
    schema = StructType(fields + [StructField("raw_score", DoubleType())])
    return df.mapInPandas(_score_batches(forest), schema)

"""The nearest other points of every point, exactly.

Space is cut into cells of similar population, with cuts found on a bounded
sample. Every point first searches its own cell. The distance of its k-th best
find then tells which other cells can hold anything nearer, and only those
are searched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.common import ship_by_value

# Points that a cell is meant to hold and that are compared at once.
CELL_POINTS = 2_048
# Cells at most. Their edges are sent to every executor.
MOST_CELLS = 4_096
# Points that the cuts are found on. They shape the cells, not the result.
SAMPLE_POINTS = 100_000
# Distances are compared to so many decimals.
DECIMALS = 9


def space_cuts(points: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """A tree of cuts ``(dimension, value)`` in heap order, with about
    ``cells`` leaves: the widest dimension is halved at its median."""
    depth = max(0, int(np.ceil(np.log2(max(cells, 1)))))
    cuts, parts = [], [points]
    for _ in range(depth):
        halves = []
        for part in parts:
            dimension = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, dimension])) if len(part) else 0.0
            left = part[:, dimension] <= value
            cuts.append((dimension, value))
            halves += [part[left], part[~left]]
        parts = halves
    return cuts


def cell_of(points: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of the tree that each point falls into."""
    at, dimensions, values = np.zeros(len(points), np.int64), *np.array(cuts or [(0, 0.0)]).T
    for _ in range((len(cuts) + 1).bit_length() - 1):
        right = points[np.arange(len(points)), dimensions[at].astype(int)] > values[at]
        at = 2 * at + 1 + right
    return at - len(cuts)


def nearest(queries: pd.DataFrame, points: pd.DataFrame, columns: list[str], k: int) -> pd.DataFrame:
    """``id, peer_id, distance`` of the ``k`` nearest other ``points``."""
    ids, x = points["id"].to_numpy(), points[columns].to_numpy(float)
    found = []
    for begin in range(0, len(queries), 256):
        part = queries[begin : begin + 256]
        # Coordinate by coordinate, so that both directions give the same distance.
        square = sum((part[c].to_numpy(float)[:, None] - x[None, :, i]) ** 2 for i, c in enumerate(columns))
        distance = np.round(np.sqrt(square), DECIMALS)
        distance[part["id"].to_numpy()[:, None] == ids] = np.inf
        for query, row in zip(part["id"], distance):
            near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1]) if len(row) > k else np.arange(len(row))
            near = near[np.isfinite(row[near])]
            near = near[np.lexsort((ids[near], row[near]))[:k]]
            found.append(pd.DataFrame({"id": query, "peer_id": ids[near], "distance": row[near]}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "peer_id": [], "distance": []})


def nearest_peers(points: DataFrame, columns: list[str], write: Callable[[DataFrame, str], DataFrame], k: int = 5) -> DataFrame:
    """``id, peers``: for each of ``points`` (a unique ``id`` and finite numbers
    in ``columns``) the ids of the ``k`` other points at the smallest Euclidean
    distance, compared to ``DECIMALS`` decimals, nearest first, ties to the
    smaller id; all others where there are fewer.

    ``write`` stores a table under a name and returns it. A cell with many
    points, such as equal ones, is searched in parts."""
    points = write(points.select("id", *columns), "peer_points")
    n = points.count()
    sample = points.select(*columns) if n <= SAMPLE_POINTS else points.select(*columns).orderBy(F.xxhash64("id")).limit(SAMPLE_POINTS)
    cuts = space_cuts(sample.toPandas().to_numpy(float).reshape(-1, len(columns)), min(n // CELL_POINTS, MOST_CELLS))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=cell_of(frame[columns].to_numpy(float), cuts))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return nearest(left, right, columns, k)

    numbers = ", ".join(f"{c} double" for c in columns)
    placed = points.mapInPandas(place, f"id bigint, {numbers}, cell bigint")
    edges = [edge(c).alias(f"{name}_{c}") for c in columns for name, edge in (("low", F.min), ("high", F.max))]
    cells = write(placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_POINTS)).cast("int").alias("parts"), *edges), "peer_cells")
    placed = write(placed.join(cells.select("cell", "parts"), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")), "peer_placed_points")
    best = Window.partitionBy("id").orderBy("distance", "peer_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def searched(queries: DataFrame) -> DataFrame:
        """The nearest points to ``queries`` in the cell and part given there."""
        keys = ["cell", "part"]
        return queries.groupBy(*keys).cogroup(placed.toDF(*placed.columns).groupBy(*keys)).applyInPandas(search, "id bigint, peer_id bigint, distance double")

    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    own = write(ranked(searched(placed.select("id", *columns, "cell", every_part))), "peer_first_search")
    # Without k finds in its own cell a point has to look everywhere.
    reach = own.groupBy("id").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    queries = placed.join(reach, "id", "left").select("id", *columns, F.col("cell").alias("home"), F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    # Cells are ruled out for whole cells first, then for single points.
    farthest = write(queries.groupBy("home").agg(F.max("reach").alias("farthest")), "peer_reach")
    homes = farthest.join(cells.withColumnRenamed("cell", "home"), "home").select("home", "farthest", *[F.col(f"{e}_{c}").alias(f"home_{e}_{c}") for c in columns for e in ("low", "high")])
    slack = 10.0 ** (1 - DECIMALS)
    apart = lambda low, high, c: F.greatest(F.lit(0.0), F.col(f"low_{c}") - high, low - F.col(f"high_{c}"))
    between_cells = F.sqrt(sum((apart(F.col(f"home_low_{c}"), F.col(f"home_high_{c}"), c) ** 2 for c in columns), F.lit(0.0)))
    near_cells = homes.join(F.broadcast(cells), (F.col("home") != F.col("cell")) & (between_cells <= F.col("farthest") + slack)).select("home", *cells.columns)
    to_cell = F.sqrt(sum((apart(F.col(c), F.col(c), c) ** 2 for c in columns), F.lit(0.0)))
    further = queries.join(near_cells, "home").where(to_cell <= F.col("reach") + slack).select("id", *columns, "cell", every_part)
    found = ranked(own.drop("rank").unionByName(searched(further)))
    return found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "peer_id"))).alias("found")).select("id", F.col("found.peer_id").alias("peers"))


ship_by_value(__name__)

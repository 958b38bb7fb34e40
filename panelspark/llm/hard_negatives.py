"""Hard negatives for contrastive training: rows of another label that are
nearly as close to an anchor as its positives.

Every vector is cut into segments, and the mean and deviation of each segment
are stored beside it. The inner product of two segments of n components lies
within n times the product of their deviations of n times the product of their
means. Summed up, this bounds the score of two rows; few coarse segments rule
out most rows, finer ones most of the rest, and only what is left is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored
from panelspark.operators.common import ship_by_value

# Segments of a vector, from coarse to fine.
SEGMENTS = (4, 16)
# Rows and anchors that one task compares.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# Each search goes through a part of the rows before it goes through all.
FIRST_PART = 8
# Scores are taken from integers: components times this, rounded down.
SCALE = 256
LOWEST, HIGHEST = -(2**62), 2**62


class Block(NamedTuple):
    """Rows with their vectors and segment summaries, as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments of each vector, for every entry of
    ``SEGMENTS``, times the root of the segment's length."""
    found = []
    for count in SEGMENTS:
        edges = np.unique(np.linspace(0, vectors.shape[1], count + 1).astype(int))
        sizes = np.diff(edges)
        sums, squares = (np.add.reduceat(x, edges[:-1], axis=1) for x in (vectors.astype(float), vectors.astype(float) ** 2))
        found.append((sums / np.sqrt(sizes), np.sqrt(np.maximum(0, squares - sums**2 / sizes))))
    return found


def best_in_windows(anchors: Block, same_label: bool, lows: np.ndarray, highs: np.ndarray, rows: Block, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For every anchor and each of its windows of scores, up to ``k`` of the
    ``rows`` with the largest scores in the window, ties to smaller ids, as
    ``(anchor, window, places, scores)``."""
    for begin in range(0, len(anchors.ids), 64):
        part = slice(begin, begin + 64)
        (mean, deviation), *_ = anchors.summaries
        centres = mean[part] @ rows.summaries[0][0].T
        reaches = deviation[part] @ rows.summaries[0][1].T
        for at, centre, reach in zip(range(begin, len(anchors.ids)), centres, reaches):
            wanted = ((rows.labels == anchors.labels[at]) == same_label) & (rows.ids != anchors.ids[at])
            left = np.flatnonzero(wanted)
            centre, reach = centre[left], reach[left]
            for level in range(len(SEGMENTS)):
                if level:
                    (mean, deviation), (row_mean, row_deviation) = anchors.summaries[level], rows.summaries[level]
                    centre, reach = row_mean[left] @ mean[at], row_deviation[left] @ deviation[at]
                slack = 1e-9 * (np.abs(centre) + reach) + 1e-6
                possible = needed(centre - reach - slack, centre + reach + slack, lows[at], highs[at], k)
                left, centre, reach = left[possible], centre[possible], reach[possible]
            scores = rows.vectors[left] @ anchors.vectors[at]
            order = np.lexsort((rows.ids[left], -scores))
            left, scores = left[order], scores[order]
            for window, (low, high) in enumerate(zip(lows[at].tolist(), highs[at].tolist())):
                inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                if len(inside):
                    yield at, window, left[inside], scores[inside]


def needed(least: np.ndarray, most: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> np.ndarray:
    """Which rows may be among the ``k`` best of a window, if their scores lie
    between ``least`` and ``most``."""
    possible = np.zeros(len(least), bool)
    for low, high in zip(lows.tolist(), highs.tolist()):
        sure = least[(least >= low) & (most <= high)]
        if len(sure) > k:
            low = max(low, np.partition(sure, -k)[-k])
        possible |= (most >= low) & (least <= high)
    return possible


def _best(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, vec_id, score``: the ``k`` best of ``rows`` in each
    window of every anchor (columns ``lows`` and ``highs``).

    Anchors and rows meet in blocks. The best scores among a part of the rows
    raise the lower ends of the windows, so that few rows leave a block of all
    rows, however many blocks there are."""
    n_anchors, n_rows = counts
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            lows, highs = np.stack(left["lows"].to_numpy()), np.stack(left["highs"].to_numpy())
            block = unpack(right)
            for at, window, places, scores in best_in_windows(unpack(left), same_label, lows, highs, block, k):
                found.append(pd.DataFrame({"anchor_id": left["vec_id"].iat[at], "window": window, "vec_id": block.ids[places], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})

    best, parts = None, [1]
    while n_rows / parts[-1] > BLOCK_ROWS or len(parts) == 1:
        parts.append(parts[-1] * FIRST_PART)
    for part in reversed(parts):
        if best is not None:
            # The k-th best score so far is the new lower end of its window.
            reached = best.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("low")).where(F.col("n") == k)
            reached = reached.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "low"))).alias("reached"))
            raised = F.transform("lows", lambda low, i: F.greatest(low, F.element_at("reached", i)))
            searching = anchors.join(reached, "vec_id", "left").withColumn("lows", F.when(F.col("reached").isNull(), F.col("lows")).otherwise(raised)).drop("reached")
        else:
            searching = anchors
        row_blocks, anchor_blocks = n_rows // (part * BLOCK_ROWS) + 1, n_anchors // BLOCK_ANCHORS + 1
        some = rows.where(F.pmod(F.xxhash64(F.lit("part"), "vec_id"), F.lit(part)) == 0) if part > 1 else rows
        left = _dealt(searching, anchor_blocks, "anchor_block", row_blocks, "row_block")
        right = _dealt(some.toDF(*some.columns), row_blocks, "row_block", anchor_blocks, "anchor_block")
        place = ["anchor_block", "row_block"]
        found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(search, "anchor_id bigint, window int, vec_id bigint, score bigint")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows")
    return best


def _dealt(rows: DataFrame, blocks: int, own: str, others: int, other: str) -> DataFrame:
    """Every row in one of ``blocks`` blocks, once for each of the ``others``."""
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def unpack(rows: pd.DataFrame) -> Block:
    """The arrays of rows that ``_summarised`` has packed."""
    matrix = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), -1)
    found = [(matrix(f"means_{count}", float), matrix(f"deviations_{count}", float)) for count in SEGMENTS]
    return Block(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix("vector", np.int64), found)


def _summarised(vectors: DataFrame) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.floor(SCALE * np.stack(frame["embedding"].to_numpy()).astype(float)).astype(np.int64)
                packed = {"vec_id": frame["vec_id"], "label": frame["label"], "vector": [v.tobytes() for v in x]}
                for count, (means, deviations) in zip(SEGMENTS, summaries(x)):
                    packed |= {f"means_{count}": [v.tobytes() for v in means], f"deviations_{count}": [v.tobytes() for v in deviations]}
                yield pd.DataFrame(packed)

    columns = [f"{name}_{count} binary" for count in SEGMENTS for name in ("means", "deviations")]
    return vectors.mapInPandas(run, ", ".join(["vec_id bigint, label bigint, vector binary", *columns]))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for rows of ``vectors`` (``vec_id``, ``label``,
    ``embedding``; further columns are ignored) where ``is_anchor`` holds.

    Scores are inner products with the anchor of components times ``SCALE``,
    rounded down. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each of them, the ``negatives`` rows of
    other labels with the highest scores follow, of those that score at most as
    high as the positive and at least ``margin`` percent of that; ties go to
    the smaller ``vec_id``. A positive with a score below zero has none.

    Rows with a null label or vector, or with a null or non-finite component,
    take no part, nor do vectors whose length is not the most common one. Of
    rows that repeat a ``vec_id`` only the smallest by label and vector counts.
    An empty table gives an empty result. Components must stay below about a
    million for exact scores."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    usable = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row")).select("vec_id", "row.*")
    usable = stored(usable, "vectors")
    common = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    rows = stored(_summarised(usable.where(F.size("embedding") == common.length)), "segments")
    anchors = rows.where(is_anchor)
    counts = anchors.count(), common.n
    everything = [F.array(F.lit(end)).cast("array<bigint>").alias(name) for name, end in (("lows", LOWEST), ("highs", HIGHEST))]
    found = _best(anchors.select("*", *everything), rows, counts, True, positives)
    positive = found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = F.array_sort(F.collect_list(F.struct("window", "positive_score")))
    windows = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(windows.alias("windows"))
    # The least integer s with 100 * s >= margin * positive score.
    low = F.transform("windows.positive_score", lambda s: F.call_function("div", s * margin + F.pmod(-s * margin, F.lit(100)), F.lit(100)))
    searching = stored(anchors.join(windows, "vec_id").select(*anchors.columns, low.alias("lows"), F.col("windows.positive_score").alias("highs")), "windows")
    negative = _best(searching, rows, counts, False, negatives)
    negative = negative.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positive.join(negative, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of ``embeddings`` for every hundredth row. The label of
    every seventh is moved on by one first, as an annotator's mistake."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


ship_by_value(__name__)

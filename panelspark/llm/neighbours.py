"""Approximate nearest neighbours by inner product with multiprobe hashing."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored
from panelspark.operators.common import ship_by_value

TABLES = 8
HASHES = 8
# Cell widths of the hash functions to choose from, and the share of the true
# neighbours that the chosen one finds in a sample of FIT_VECTORS vectors.
WIDTHS = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
FIT_RECALL = 0.98
FIT_VECTORS = 4096
FIT_QUERIES = 256
PROBES = 300
# Vectors of a hash table that one task holds, about.
BLOCK_VECTORS = 16_384
# Each pass over the shards covers this many times as many as all before it.
PASS_GROWTH = 8
SEED = 20


class Tables:
    """``TABLES`` hash tables of ``HASHES`` p-stable functions
    ``floor((a . x + b) / width)`` each, for vectors of length at most one.

    A further component lifts every vector to length one, so that the largest
    inner product is the smallest distance."""

    def __init__(self, dimensions: int, scale: float, width: float):
        random = np.random.default_rng(SEED)
        self.scale, self.width = scale, width
        self.a = random.standard_normal((TABLES, dimensions + 1, HASHES))
        self.b = random.uniform(0, width, (TABLES, HASHES))
        moves = np.array(list(itertools.product([0, -1, 1], repeat=HASHES)))
        self.moves, self.down, self.up = moves, (moves == -1).astype(float), (moves == 1).astype(float)

    def places(self, x: np.ndarray, table: int) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))
        return (np.hstack([x, rest]) @ self.a[table] + self.b[table]) / self.width

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return code(np.floor(self.places(vectors / self.scale, table)).astype(np.int64))

    def probes(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Each query's buckets, the likeliest to hold neighbours first: the
        success of a bucket falls with the squared distance to its border."""
        place = self.places(queries / np.linalg.norm(queries, axis=1, keepdims=True), table)
        cell = np.floor(place)
        inside = place - cell
        cost = inside**2 @ self.down.T + (1 - inside) ** 2 @ self.up.T
        best = np.argpartition(cost, PROBES, axis=1)[:, :PROBES]
        best = np.take_along_axis(best, np.take_along_axis(cost, best, axis=1).argsort(axis=1), axis=1)
        return code(cell.astype(np.int64)[:, None, :] + self.moves[best])


def code(cells: np.ndarray) -> np.ndarray:
    """One number for the cell of each of the ``HASHES`` functions."""
    return ((cells + 64) << (7 * np.arange(HASHES))).sum(axis=-1)


def fitted_tables(sample: np.ndarray, scale: float, k: int) -> Tables:
    """Tables with the narrowest cells that still find ``FIT_RECALL`` of the
    ``k`` nearest rows in ``sample`` of its first ``FIT_QUERIES`` vectors."""
    queries = sample[:FIT_QUERIES]
    products = queries @ sample.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    for width in WIDTHS:
        tables, met = Tables(sample.shape[1], scale, width), np.zeros(nearest.shape, bool)
        for table in range(TABLES):
            bucket = tables.buckets(sample, table)[nearest]
            met |= np.array([np.isin(b, p) for b, p in zip(bucket, tables.probes(queries, table))])
        if met.size and met.mean() >= FIT_RECALL:
            break
    return tables


def usable(vectors: DataFrame, column: str) -> Column:
    """Whether the vector is not null, not zero and has only finite components."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(column, lambda v: v != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors``
    (``vec_id``, ``embedding``; further columns are ignored) where
    ``is_query`` holds, up to ``k`` rows with the largest inner products found
    among all others, nearest first, ties to the smaller ``vec_id``.

    Null and zero vectors and those with null or non-finite components take no
    part, nor do vectors whose length is not the most common one. Rows with
    the same ``vec_id`` count as one and never find each other. An empty table
    gives an empty result. ``score`` is the inner product of the original
    vectors in double precision.

    Every vector lies in one bucket of each table; a query visits the buckets
    that most likely hold its neighbours. Buckets are gathered in shards of
    bounded size, and a crowded one, such as that of many equal vectors, is
    spread over several parts. A query first visits the shard of its likeliest
    bucket in each table, then all others in passes that cover ever more of
    them. They send back only rows that beat the best ``k`` so far, so the rows
    per query hardly grow with the table. A query that finds fewer than ``k``
    rows this way, although there are more, is compared with all vectors."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")).where(usable(vectors, "embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    shape = vectors.groupBy(F.size("embedding").alias("dimensions")).agg(F.count("*").alias("n"), F.max(norm).alias("scale")).orderBy(F.desc("n"), "dimensions").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = vectors.where(F.size("embedding") == shape.dimensions)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("embedding").toPandas()
    # A sample holds this many of the k nearest of all vectors.
    sampled_k = -(-k * len(sample) // shape.n)
    tables, shards = fitted_tables(np.stack(sample["embedding"].to_numpy()), shape.scale, sampled_k), shape.n // BLOCK_VECTORS + 1

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["embedding"].to_numpy()) if len(frame) else np.empty((0, shape.dimensions))
            for table in range(TABLES):
                bucket = tables.buckets(x, table)
                yield pd.DataFrame({"table": table, "shard": shard_of(bucket, shards), "vec_id": frame["vec_id"], "bucket": bucket, "vector": [v.tobytes() for v in x]})

    def search(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            ids, x = block["vec_id"].to_numpy(), np.frombuffer(b"".join(block["vector"]), float).reshape(len(block), -1)
            bucket = block["bucket"].to_numpy()
            cells, cell = np.unique(bucket, return_inverse=True)
            for begin in range(0, len(queries), 256):
                part = queries[begin : begin + 256]
                vectors = np.frombuffer(b"".join(part["query"]), float).reshape(len(part), -1)
                for query, vector, products, probes, known, least in zip(part["query_id"], vectors, vectors @ x.T, part["probes"], part["known"], part["least"]):
                    probes = np.frombuffer(probes, np.int64)
                    if np.isfinite(least):  # few rows beat it, so their buckets come second
                        rows = np.flatnonzero(products >= least - 1e-9 * abs(least))
                        rows = rows[np.isin(bucket[rows], probes)]
                    else:
                        rows = np.flatnonzero(np.isin(cells, probes)[cell])
                    rows = rows[(ids[rows] != query) & ~np.isin(ids[rows], known)]
                    if len(rows):
                        best = best_of(query, vector, rows, products, ids, x, k)
                        found.append(best[best["score"] >= least])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    indexed = stored(vectors.mapInPandas(index, "table int, shard bigint, vec_id bigint, bucket bigint, vector binary"), "buckets")
    parts = stored(indexed.groupBy("table", "shard").agg(F.ceil(F.count("*") / (2 * BLOCK_VECTORS)).cast("int").alias("parts")), "shard-parts")
    block = indexed.join(parts, ["table", "shard"]).select("table", "shard", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "bucket", "vector")
    place = ["table", "shard", "part"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    queries = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    near = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    begin, end, last = 0, 1, max(shards, parts.agg(F.max("parts")).first()[0])
    while begin < last:
        least = F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf"))
        best = near.groupBy("query_id").agg(F.collect_list("vec_id").alias("known"), least.alias("least"))
        asked = queries.join(best, "query_id", "left").select("query_id", "embedding", F.coalesce("known", F.array().cast("array<bigint>")).alias("known"), F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        visits = asked.mapInPandas(visits_of(tables, shards, end), "table int, shard bigint, turn bigint, query_id bigint, query binary, probes binary, known array<bigint>, least double")
        visits = visits.join(parts, ["table", "shard"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        turn = F.greatest("turn", F.pmod(F.col("part") - F.xxhash64("query_id"), "parts"))
        visits = visits.where((turn >= begin) & (turn < end)).drop("parts", "turn")
        found = visits.groupBy(*place).cogroup(block.groupBy(*place)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
        near = stored(ranked(near.select("query_id", "vec_id", "score").unionByName(found)), "near")
        begin, end = end, end * PASS_GROWTH

    def search_all(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            ids, x = block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy())
            for begin in range(0, len(queries), 256):
                part = queries[begin : begin + 256]
                vectors = np.stack(part["query"].to_numpy())
                found += [best_of(query, vector, np.flatnonzero(ids != query), products, ids, x, k) for query, vector, products in zip(part["query_id"], vectors, vectors @ x.T)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    enough = min(k, vectors.select("vec_id").distinct().count() - 1)
    complete = near.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    short = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).join(complete, "query_id", "left_anti")
    short = stored(short if enough else short.limit(0), "short-queries")
    if short.isEmpty():
        return near
    everywhere = short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    blocks = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("part"), "vec_id", "embedding")
    exact = everywhere.groupBy("part").cogroup(blocks.groupBy("part")).applyInPandas(search_all, "query_id bigint, vec_id bigint, score double")
    return near.join(short.select("query_id").distinct(), "query_id", "left_anti").select(*near.columns).unionByName(ranked(exact))


def shard_of(bucket: np.ndarray, shards: int) -> np.ndarray:
    return bucket % 1_000_003 % shards


def visits_of(tables: Tables, shards: int, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The visits of each query to shards whose turn comes before ``end``. The
    shard of its likeliest bucket has turn 0, and the others follow in a circle."""

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), 256):
                part = frame[begin : begin + 256].reset_index(drop=True)
                x = np.stack(part["embedding"].to_numpy())
                part["query"] = [v.tobytes() for v in x]
                for table in range(TABLES):
                    rows = []
                    for i, probes in enumerate(tables.probes(x, table)):
                        shard = shard_of(probes, shards)
                        turn = (shard - shard[0]) % shards
                        rows += [(i, s, t, probes[shard == s].tobytes()) for s, t in set(zip(shard.tolist(), turn.tolist())) if t < end]
                    visits = pd.DataFrame(rows, columns=["i", "shard", "turn", "probes"])
                    yield visits.join(part[["query_id", "query", "known", "least"]], on="i").assign(table=table)[["table", "shard", "turn", "query_id", "query", "probes", "known", "least"]]

    return visit


def best_of(query: int, vector: np.ndarray, rows: np.ndarray, products: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` of ``rows`` with the largest inner products. ``products``
    has them up to rounding, which may differ between equal vectors."""
    rough = products[rows]
    if len(rough) > k:
        rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
    score = (x[rows] * vector).sum(axis=1)
    first = np.lexsort((ids[rows], -score))[:k]
    return pd.DataFrame({"query_id": query, "vec_id": ids[rows][first], "score": score[first]})


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is
    divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


ship_by_value(__name__)

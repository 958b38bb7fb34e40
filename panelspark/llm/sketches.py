"""Near-duplicate documents by MinHash with fast similarity sketches.

A sketch has ``COORDINATES`` places. In the first rounds every shingle is
thrown into one place by a hash, and each place keeps the smallest value it
gets; rounds are repeated until no place is empty, and the last rounds serve
one place each, so all are filled. Two sketches agree in a place with the
probability of their sets' similarity, and the number of agreements lies
close to its mean, as with a hash function of its own for every place, at the
cost of about one hash per shingle.

Places are joined in bands. Sets that agree in a band meet and are compared
whole, so the sketches only propose links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.jaccard_join import spanning_links
from panelspark.llm.scratch import stored
from panelspark.llm.words import SHINGLE_VALUE, mix, shingle_sets, stream, words_of
from panelspark.operators.common import bounded_broadcast, ship_by_value

# Two sets of a similarity of 0.85 share no band with a chance of 1e-5.
BANDS = 24
BAND_PLACES = 6
COORDINATES = BANDS * BAND_PLACES
# Sets compared with each other at once.
BLOCK_SETS = 512

ROUND_VALUE = stream(12, 2 * COORDINATES)
EMPTY = np.uint64(2**64 - 1)


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values for each of ``sets`` (hashes). An
    empty set keeps empty places."""
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    sketches = np.full((len(sets), COORDINATES), EMPTY)
    flat = sketches.ravel()
    for number, seed in enumerate(ROUND_VALUE):
        if not len(values):
            break
        drawn = mix(values + seed)
        place = drawn % np.uint64(COORDINATES) if number < COORDINATES else np.uint64(number - COORDINATES)
        # Earlier rounds win, as their number leads the value.
        np.minimum.at(flat, rows * COORDINATES + place.astype(np.int64), np.uint64(number) << np.uint64(54) | drawn >> np.uint64(10))
        present = np.unique(rows)
        unfilled = np.zeros(len(sets), bool)
        unfilled[present] = (sketches[present] == EMPTY).any(axis=1)
        again = unfilled[rows]
        values, rows = values[again], rows[again]
    return sketches


def bands(sketches: np.ndarray) -> np.ndarray:
    """``BANDS`` hashes of each sketch, different for every band."""
    parts = sketches.reshape(-1, BANDS, BAND_PLACES)
    return mix((parts * SHINGLE_VALUE[:BAND_PLACES]).sum(axis=2, dtype=np.uint64) + ROUND_VALUE[:BANDS])


def near_duplicate_groups(documents: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of
    ``documents`` (``doc_id``, ``text``; further columns are ignored).

    ``n_shingles`` is the number of distinct shingles. Documents whose sets
    overlap by at least ``percent`` (85 or more) are linked; ``component_id``
    is the smallest ``doc_id`` that links reach, the document's own included,
    and ``kept`` tells whether it is the document itself. A text with fewer
    words than a shingle is one shingle; null, empty and blank texts have none
    and link with nothing. Rows with one ``doc_id`` are documents of the same
    id and share its component. An empty table gives an empty result."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Unequal sets of n shingles and fewer are never similar enough.
    least = percent // (100 - percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                sets = list(shingle_sets(words, shingle_words))
                sizes = np.array([*map(len, sets)])
                keys = np.array([(found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)) for found in sets], np.uint64).reshape(-1, 2).view(np.int64)
                indexed = sizes >= least
                entries = bands(similarity_sketches([found for found, wanted in zip(sets, indexed) if wanted])).view(np.int64)
                ends = np.append(0, np.cumsum(indexed * BANDS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, words.rows), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(entries.ravel()))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
                )

    sketched = stored(documents.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>"), "sketches")
    key = ["n_shingles", "key_a", "key_b"]
    sets = stored(sketched.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("set_id")), "distinct-sets")
    # One document stands for all that have its set.
    first = sketched.where(F.size("bands") > 0).join(sets.where(F.col("n_shingles") >= least).select(*key, F.col("set_id").alias("doc_id")), [*key, "doc_id"], "left_semi")
    entries = first.select(F.col("doc_id").alias("set_id"), F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last").select("band", "head")
    meetings = stored(entries.join(bounded_broadcast(stored(shared, "shared-bands")), "band").select("head", "set_id").distinct(), "meetings")
    groups = connected_components(_links(documents, meetings, percent, shingle_words))
    of_set = sets.join(groups, sets.set_id == groups.node, "left").select(*key, F.coalesce("component", "set_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(of_set, key, "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _links(documents: DataFrame, meetings: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links that connect all similar sets that meet under one ``head``.

    Sets are first compared within parts of ``BLOCK_SETS``, which settles all
    short lists. Of long ones, parts are then compared with each other, except
    those whose sets are known to belong together, so that a large group of
    near copies costs time in proportion to its size."""

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(rows, percent), columns=["a", "b"])

    def compared(placed: DataFrame) -> DataFrame:
        wanted = bounded_broadcast(stored(placed.select(F.col("set_id").alias("doc_id")).distinct(), "compared-sets"))
        sets = documents.join(wanted, "doc_id", "left_semi").mapInArrow(_shingles(shingle_words), "set_id bigint, n_shingles bigint, shingles binary")
        return stored(sets.join(bounded_broadcast(placed), "set_id").groupBy("head", "low", "high").applyInPandas(link, "a bigint, b bigint"), "found-links")

    sizes = meetings.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    parts = stored(meetings.join(sizes, "head").select("head", "set_id", part.alias("low"), part.alias("high"), "parts"), "meeting-parts")
    links = compared(parts.drop("parts"))
    long = parts.where("parts > 1").select("head", "set_id")
    if long.isEmpty():
        return links
    groups = connected_components(links)
    members = stored(long.join(groups, long.set_id == groups.node, "left").select("head", "set_id", F.coalesce("component", "set_id").alias("group")), "long-meetings")
    # Large groups get parts of their own, the others share parts.
    counted = members.groupBy("head", "group").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > BLOCK_SETS // 2)
    small = counted.where("not large").groupBy("head").agg(F.ceil(F.sum("n") / BLOCK_SETS).alias("parts"))
    of_group = counted.join(small, "head", "left").withColumn("parts", F.when(F.col("large"), F.ceil(F.col("n") / BLOCK_SETS)).otherwise(F.col("parts")))
    label = F.struct(F.when(F.col("large"), F.col("group")).alias("group"), F.pmod(F.xxhash64("set_id"), "parts").alias("part"))
    members = stored(members.join(of_group, ["head", "group"]).select("head", "set_id", label.alias("part")), "long-parts")
    labels = members.select("head", "part").distinct()
    other = F.col("low.group").isNull() | F.col("high.group").isNull() | (F.col("low.group") != F.col("high.group"))
    pairs = labels.withColumnRenamed("part", "low").join(labels.withColumnRenamed("part", "high"), "head").where(F.col("low") <= F.col("high")).where(other)
    sides = pairs.select("head", F.explode(F.array_distinct(F.array("low", "high"))).alias("part"), "low", "high")
    more = compared(members.join(sides, ["head", "part"]).select("set_id", "head", "low", "high"))
    return links.union(more)


def _shingles(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                found = list(shingle_sets(words, shingle_words))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, words.rows), pa.array([*map(len, found)], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["set_id", "n_shingles", "shingles"])

    return run


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of ``documents``, three-word shingles
    and a similarity of at least 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


ship_by_value(__name__)

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents link when their sets of five-word shingles overlap by at least 80
percent; linked documents form groups. The candidates come from a prefix
index with token combinations:

* All sets are read in one order: rare shingles first, then the corpus's most
  frequent ones from less to more frequent. Two similar sets cannot differ in
  too many places, so they agree somewhere in a prefix of known length.
* Rare shingles of the prefix are indexed one by one. Frequent ones would
  gather long lists, so they are indexed as pairs of neighbours in the
  order, and the prefix is extended until a common pair is certain.
* All documents of an index entry are listed under its smallest id. Similar
  documents therefore meet in at least one list; there their whole sets are
  compared in blocks of bounded size, and only the links of a spanning
  forest leave the task, never all pairs.

Identical sets are merged before, so exact copies cost nothing further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from panelspark.llm.components import connected_components
from panelspark.llm.scratch import stored
from panelspark.llm.words import SHINGLE_VALUE, mix, shingle_sets, words_of
from panelspark.operators.common import bounded_broadcast, ship_by_value

# Shingles in the class of frequent ones, at most: 4 MB on each executor.
FREQUENT_SHINGLES = 1 << 19
# A shingle is counted when a task meets it this often within one buffer.
FREQUENT_IN_TASK = 3
BUFFER_SHINGLES = 4_000_000
# Sets compared with each other at once.
BLOCK_SETS = 512
# Every so many shingles are compared first.
SAMPLED_PART = 4
# Shared index entries that may be sent to every executor, 16 bytes each.
HEAD_ROWS = 2_000_000
# Size classes between two sets that can just link.
SIZE_STEPS = 4


def near_duplicate_groups(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``
    (``doc_id``, ``text``; further columns are ignored).

    ``n_shingles`` is the number of distinct shingles and ``component_id`` the
    smallest ``doc_id`` that can be reached by links, the document's own
    included. A text with fewer words than a shingle is one shingle; null,
    empty and blank texts have none and link with nothing. Rows with one
    ``doc_id`` are documents of the same id and share its component. An empty
    table gives an empty result. ``percent`` must be over 50."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    frequent = frequent_shingles(documents, shingle_words)
    prefixes = stored(
        documents.mapInArrow(_prefixes(frequent, percent, shingle_words), "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, entries array<bigint>"),
        "prefixes",
    )
    key = ["n_shingles", "key_a", "key_b"]
    sets = prefixes.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("set_id"))
    # Linked sets are at most SIZE_STEPS size classes apart.
    size_class = F.floor(F.log("n_shingles") * (SIZE_STEPS / math.log(100 / percent))).cast("int").alias("size_class")
    # One document stands for all with its set; only its entries are indexed.
    first = bounded_broadcast(stored(sets.where("n_shingles > 3").select(F.col("set_id").alias("doc_id")).distinct(), "first-documents"))
    entries = prefixes.where("n_shingles > 3").join(first, "doc_id", "left_semi")
    lists = stored(_lists(entries.select(F.col("doc_id").alias("set_id"), size_class, F.explode("entries").alias("entry"))), "lists")
    links = _links(documents, lists, percent, shingle_words)
    groups = connected_components(links)
    of_set = sets.join(groups, sets.set_id == groups.node, "left").select(*key, F.coalesce("component", "set_id").alias("component_id"))
    return prefixes.join(of_set, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def frequent_shingles(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """The most frequent shingles of the corpus, from less to more frequent.

    Tasks report only shingles that they meet repeatedly. The list decides how
    a shingle is indexed, not which documents link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= FREQUENT_IN_TASK
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        for batch in batches:
            for words in words_of(batch.column(0)):
                for found in shingle_sets(words, shingle_words):
                    held.append(found)
                    size += len(found)
                if size >= BUFFER_SHINGLES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counts = documents.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    return top["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def prefix_entries(found: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set (sorted hashes). ``frequent`` is sorted,
    ``rank`` gives the place of its members in the common order.

    A similar set lacks at most ``spare`` members of this one. If more rare
    members than that exist, one of them is shared. Otherwise the worst case
    spends all rare ones; each further missing member breaks two pairs of
    neighbours, and one member that only the other set has may break one."""
    n = len(found)
    spare = n + (-percent * n) // 100
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
        often = frequent[place] == found
    else:
        place, often = np.zeros(n, np.int64), np.zeros(n, bool)
    rare = found[~often]
    if len(rare) > spare:
        return rare[: spare + 1]
    common = found[often][np.argsort(rank[place[often]])][: 2 * (spare - len(rare)) + 3]
    pairs = mix(common[:-1] * SHINGLE_VALUE[10] + common[1:] * SHINGLE_VALUE[11])
    return np.concatenate([rare, pairs])


def _prefixes(by_rank: np.ndarray, percent: int, shingle_words: int) -> Callable:
    rank = np.argsort(by_rank)
    frequent = by_rank[rank]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in words_of(batch.column(1)):
                sizes, keys, entries = [], [], []
                for found in shingle_sets(words, shingle_words):
                    sizes.append(len(found))
                    keys.append((found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)))
                    entries.append(prefix_entries(found, frequent, rank, percent) if len(found) else found)
                keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
                ends = np.cumsum([0, *map(len, entries)]).astype(np.int32)
                flat = np.concatenate(entries).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(words.first, words.rows), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "entries"],
                )

    return run


def _lists(entries: DataFrame) -> DataFrame:
    """``head, set_id``: the sets that share an index entry, listed under the
    smallest of them; a head is a member of its own list. Sets are left out
    where no other one of the list has a similar size."""
    shared = entries.groupBy("entry").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last")
    heads = bounded_broadcast(stored(shared.select("entry", "head"), "heads"), max_rows=HEAD_ROWS)
    lists = stored(entries.join(heads, "entry").select("head", "set_id", "size_class").distinct(), "all-lists")
    reach = F.sequence(F.col("size_class") - SIZE_STEPS, F.col("size_class") + SIZE_STEPS)
    sizes = lists.groupBy("head", "size_class").agg(F.count("*").alias("n")).select("head", F.explode(reach).alias("size_class"), "n")
    in_company = sizes.groupBy("head", "size_class").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    return lists.join(in_company, ["head", "size_class"], "left_semi").select("head", "set_id")


def _links(documents: DataFrame, lists: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links that connect all similar sets of each list. Most sets of a list
    share only a passage; a part of each set is enough to rule them out."""

    def likely(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"head": key[0], "set_id": possible_members(rows, percent)})

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(rows, percent), columns=["a", "b"])

    left = _meetings(documents, lists, shingle_words, sampled_part).applyInPandas(likely, "head bigint, set_id bigint")
    left = stored(left.distinct(), "likely-lists")
    return _meetings(documents, left, shingle_words, np.asarray).applyInPandas(link, "a bigint, b bigint")


def _meetings(documents: DataFrame, lists: DataFrame, shingle_words: int, sent: Callable) -> GroupedData:
    """``set_id, n_shingles, shingles`` of the sets that meet in one task;
    ``sent`` gives what is sent of a set. A list is cut into parts of
    ``BLOCK_SETS`` sets and every two parts meet, so no task holds more than
    two parts whatever the length."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                found = list(shingle_sets(words, shingle_words))
                part = [sent(x).tobytes() for x in found]
                ids = batch.column(0).slice(words.first, words.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(list(map(len, found)), pa.int64()), pa.array(part, pa.binary())], ["set_id", "n_shingles", "shingles"])

    wanted = bounded_broadcast(lists.select(F.col("set_id").alias("doc_id")).distinct())
    members = documents.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "set_id bigint, n_shingles bigint, shingles binary")
    parts = lists.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, "part").alias("low"), F.greatest(i, "part").alias("high")))
    placed = lists.join(parts, "head").withColumn("part", part).select("head", "set_id", F.explode(blocks).alias("block"))
    placed = bounded_broadcast(placed.select("set_id", "head", "block.low", "block.high"))
    return members.join(placed, "set_id").groupBy("head", "low", "high")


def sampled_part(found: np.ndarray) -> np.ndarray:
    """Every ``SAMPLED_PART``-th member of a set by hash, cut to 32 bits. Where
    two members become one by the cut, sets only look more alike."""
    part = found[found % np.uint64(SAMPLED_PART) == 0]
    return np.unique((part >> np.uint64(32)).astype(np.uint32))


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two of the ``sets`` share."""
    sizes = np.array([len(x) for x in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[token] > 1
    column = np.cumsum(times > 1) - 1
    row, token = row[shared], column[token[shared]]
    by_token = np.argsort(token, kind="stable")
    row, token = row[by_token], token[by_token]
    common = np.zeros((len(sets), len(sets)), np.float32)
    tokens = int(token[-1]) + 1 if len(token) else 0
    step = max(1, min(tokens, 8_000_000 // len(sets)))
    for begin in range(0, tokens, step):
        a, b = np.searchsorted(token, [begin, begin + step])
        has = np.zeros((len(sets), step), np.float32)
        has[row[a:b], token[a:b] - begin] = 1
        common += has @ has.T
    common = np.rint(common).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return common


def possible_members(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Ids of the sets that may link with another one, judged by parts of
    them. Two sets of a similarity t differ in (1 - t) / (1 + t) of the sum of
    their sizes; where their parts alone differ more, they cannot link."""
    common = common_members([np.frombuffer(x, np.uint32) for x in rows["shingles"]])
    part, size = np.diag(common), rows["n_shingles"].to_numpy()
    differ = part[:, None] + part[None, :] - 2 * common
    possible = (100 + percent) * differ <= (100 - percent) * (size[:, None] + size[None, :])
    np.fill_diagonal(possible, False)
    return rows["set_id"].to_numpy()[possible.any(axis=1)]


def spanning_links(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """For each set the smallest id that it reaches by links within this
    block, as rows ``(id, smallest id)`` without those that reach none."""
    rows = rows.sort_values("set_id")
    ids, sizes = rows["set_id"].to_numpy(), rows["n_shingles"].to_numpy()
    common = common_members([np.frombuffer(x, np.uint64) for x in rows["shingles"]])
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.arange(len(ids))
    while True:
        least = np.minimum(np.where(linked, root[None, :], len(ids)).min(axis=1), root)
        least = least[least]
        if (least == root).all():
            break
        root = least
    moved = root != np.arange(len(ids))
    return np.stack([ids[moved], ids[root[moved]]], axis=1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of ``documents``, five-word shingles
    and a similarity of at least 80 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


ship_by_value(__name__)

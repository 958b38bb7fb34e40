"""Documents scored by a hierarchical Pitman-Yor language model.

A text is its words and then one end mark. Each token is a customer in the
restaurant of its context, the word before, and dishes are words. A table that
opens there sends a customer to the restaurant that all contexts share; a table
that opens there is a word never met before. Seats are drawn by Gibbs sampling,
and the probabilities are averages over several seatings.

The customers of one word in one context are one row of a table. Given how many
tables each context and each word has in all, these rows are independent, so a
pass seats all of them in parallel, and the next one uses its totals. A single
customer always has one table, so only repeated pairs take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored
from panelspark.llm.words import Words, mix, stream, words_of
from panelspark.operators.common import ship_by_value

START, END, PAIR_VALUE = stream(9, 3)
STRENGTH = 1.0
BUFFER_TOKENS = 4_000_000
# The most frequent pairs of words, at most this many, go to every executor
# (16 MB). All other pairs are looked up with a join.
FREQUENT_PAIRS = 1 << 20
PASSES = 3
SEATINGS = 4


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts and words of all tokens of the texts, and where each text
    begins. The context of a first token is ``START``."""
    sizes = np.diff(words.bounds) + 1
    begins = np.append(0, np.cumsum(sizes))
    token = np.full(begins[-1], END)
    context = np.full(begins[-1], START)
    is_word = np.ones(begins[-1], bool)
    is_word[begins[1:] - 1] = False
    token[is_word] = words.hashes
    context[np.flatnonzero(is_word) + 1] = words.hashes
    return context, token, begins


def pair_of(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each context and word."""
    return mix(context * (PAIR_VALUE | np.uint64(1)) + word)


def count_pairs(documents: DataFrame) -> DataFrame:
    """``context, word, n``: how often each word follows each context. Every
    task adds up its own pairs before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            context, word = (np.concatenate(x) for x in zip(*held))
            _, first, n = np.unique(pair_of(context, word), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(context[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(n)], ["context", "word", "n"])

        for batch in batches:
            for words in words_of(batch.column(0)):
                held.append(tokens_of(words)[:2])
                size += len(held[-1][0])
                if size >= BUFFER_TOKENS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    found = documents.select("text").mapInArrow(count, "context bigint, word bigint, n bigint")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that form when the ``customers`` of each dish come in one after
    another; ``opening`` is the weight of a new table. From the 32nd customer
    on, whole blocks come at once, each twice as long as the one before."""
    tables = np.ones(len(customers))
    alive, i, block = np.flatnonzero(customers > 1), 1, 1
    while len(alive):
        come = np.minimum(customers[alive] - i, block)
        seated = i - discount * tables[alive]
        if block == 1:
            tables[alive] += random.random(len(alive)) * (opening[alive] + seated) < opening[alive]
        else:
            rate = opening[alive] * np.log1p(come / (opening[alive] + seated))
            tables[alive] += np.minimum(random.poisson(rate), come)
        i += block
        block = 1 if i < 32 else i
        alive = alive[customers[alive] > i]
    return tables


class Model(NamedTuple):
    """``pairs``: ``context, word, n, chance, seen`` with the log10 of the
    word's probability in that context and of its count plus one. ``contexts``:
    ``context, back_off``, the chance that a customer opens a table. ``words``:
    ``word, n, shared`` with the probability in the shared restaurant.
    ``new_word`` is that of all words never met."""

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    n_tokens: int
    vocabulary: int
    new_word: float


def learn(counts: DataFrame) -> Model:
    """Seat the customers of all pairs in ``counts``, ``PASSES`` times to
    settle and then ``SEATINGS`` times for the averages."""
    single = F.count_if(F.col("n") == 1).alias("single")
    seen = {c: stored(counts.groupBy(c).agg(F.sum("n").alias("customers"), F.count("*").cast("double").alias("tables"), single), f"{c}-counts") for c in ("context", "word")}
    pairs = counts.agg(single, F.count_if(F.col("n") == 2).alias("double")).first()
    once, twice = (F.count_if(F.col("customers") == i) for i in (1, 2))
    words = seen["word"].agg(F.count("*").alias("n"), F.coalesce(F.sum("customers"), F.lit(0)).alias("tokens"), once.alias("once"), twice.alias("twice")).first()
    discount, shared_discount = _discount(pairs.single, pairs.double), _discount(words.once, words.twice)

    def chances(contexts: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame, float]:
        total = STRENGTH + (words.agg(F.sum("tables")).first()[0] or 0.0)
        weight = STRENGTH + discount * F.col("tables")
        shared = (F.col("tables") - shared_discount) / total
        return contexts.select("context", weight.alias("weight"), (STRENGTH + F.col("customers")).alias("room")), words.select("word", F.col("customers").alias("word_n"), shared.alias("shared")), total

    def seated(seatings: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    n, opening = (batch.column(i).to_numpy() for i in (2, 3))
                    random = np.random.default_rng([17, seatings, *(abs(batch.column(i)[0].as_py()) for i in (0, 1))])
                    tables = sum(seat(n, opening, discount, random) for _ in range(seatings)) / seatings
                    yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], ["context", "word", "n", "tables"])

        repeated = counts.where("n > 1").join(contexts, "context").join(shared, "word").select("context", "word", "n", (F.col("weight") * F.col("shared")).alias("opening"))
        # Sorted, so that the same pairs get the same draws in every run.
        return repeated.sortWithinPartitions("word", "context").mapInArrow(run, "context bigint, word bigint, n bigint, tables double")

    contexts, shared, total = chances(seen["context"], seen["word"])
    for step in range(PASSES + 1):
        repeated = stored(seated(SEATINGS), "seated-pairs") if step == PASSES else seated(1)
        sums = stored(repeated.groupingSets([["context"], ["word"]], "context", "word").agg(F.sum("tables").alias("more")), "tables")
        now = [stored(seen[c].join(sums.where(F.col(c).isNotNull()).select(c, "more"), c, "left").select(c, "customers", (F.col("single") + F.coalesce("more", F.lit(0.0))).alias("tables")), f"{c}-tables") for c in seen]
        contexts, shared, total = chances(*now)
    own = (F.col("n") - discount * F.col("tables")) / F.col("room")
    chance = F.log10(own + F.col("weight") / F.col("room") * F.col("shared")).cast("float")
    every = counts.where("n = 1").withColumn("tables", F.lit(1.0)).unionByName(repeated)
    known = every.join(contexts, "context").join(shared, "word").select("context", "word", "n", chance.alias("chance"), F.log10(F.col("word_n") + 1).alias("seen"))
    return Model(
        stored(known, "pair-probabilities"),
        contexts.select("context", (F.col("weight") / F.col("room")).alias("back_off")),
        shared.select("word", F.col("word_n").alias("n"), "shared"),
        int(words.tokens), words.n, (STRENGTH + shared_discount * words.n) / total,
    )


def _discount(once: int, twice: int) -> float:
    """From how many dishes were ordered once and twice, kept inside (0, 1)."""
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def frequent_pairs(pairs: DataFrame) -> DataFrame:
    """The most frequent of ``pairs``, at most ``FREQUENT_PAIRS``. Counts are
    compared by eighths of a power of two, so nothing needs to be sorted."""
    level = F.floor(F.log2("n") * 8)
    least, size = None, 0
    for row in pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        size += row["count"]
        if size > FREQUENT_PAIRS:
            break
        least = row.level
    return pairs.where(level >= least) if least is not None else pairs.limit(0)


def score_documents(documents: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every
    row of ``documents`` (``doc_id``, ``text``; further columns are ignored).

    The model learns from the rows where ``learn_from`` holds. ``score`` is its
    log10 probability of the text; a word that it never met counts as "a new
    word", whichever it is. ``base_score`` is that of single words with one
    added to every count. ``n_known`` counts tokens met in training. Null and
    empty texts are an end mark. Without training rows all words are new, and
    both scores follow from the formulas with zero counts."""
    model = learn(stored(count_pairs(documents.where(learn_from)), "pair-counts"))
    base_total = np.log10(model.n_tokens + model.vocabulary + 1)
    top = frequent_pairs(model.pairs).select("context", "word", "chance", "seen").toArrow()
    context, word, chance, seen = (top[c].to_numpy() for c in top.column_names)
    listed = pair_of(context.view(np.uint64), word.view(np.uint64))
    order = np.argsort(listed)
    listed, chance, seen = listed[order], chance[order], seen[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                context, word, begins = tokens_of(words)
                pair = pair_of(context, word)
                at = np.minimum(np.searchsorted(listed, pair), max(len(listed) - 1, 0))
                known = listed[at] == pair if len(listed) else np.zeros(len(pair), bool)
                base, full = np.zeros(len(pair)), np.zeros(len(pair))
                base[known], full[known] = seen[at[known]], chance[at[known]]
                rare = np.append(0, np.cumsum(~known))[begins].astype(np.int32)
                sums = [np.add.reduceat(x, begins[:-1]) for x in (known.astype(np.int64), base, full)]
                rows = [batch.column(i).slice(words.first, words.rows) for i in (0, 1)]
                rest = [pa.ListArray.from_arrays(pa.array(rare), pa.array(x[~known].view(np.int64))) for x in (context, word)]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(np.diff(begins)), *map(pa.array, sums), *rest], ["row", "doc_id", "n_tokens", "n_known", "base", "full", "contexts", "words"])

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(numbered.mapInArrow(score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, full double, contexts array<bigint>, words array<bigint>"), "token-scores")

    # Pairs met in training are added up by text; the others keep their words.
    rare = scored.select("row", F.explode(F.arrays_zip("contexts", "words")).alias("pair")).select("row", F.col("pair.contexts").alias("context"), F.col("pair.words").alias("word"))
    unmet = F.col("chance").isNull()
    looked_up = rare.join(model.pairs.drop("n"), ["context", "word"], "left").groupBy("row", F.when(unmet, F.col("context")).alias("context"), F.when(unmet, F.col("word")).alias("word"))
    looked_up = stored(looked_up.agg(F.count("*").alias("times"), F.sum("seen").alias("base"), F.sum("chance").alias("full")), "rare-pairs")
    met = looked_up.where("word is null").select("row", F.col("times").alias("known"), "base", "full")
    backed_off = F.log10(F.coalesce("back_off", F.lit(1.0)) * F.coalesce("shared", F.lit(float(model.new_word))))
    others = looked_up.where("word is not null").select("row", "context", "word", "times").join(model.contexts, "context", "left").join(model.words, "word", "left").select(
        "row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"), (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"), (F.col("times") * backed_off).alias("full")
    )
    rest = met.unionByName(others).groupBy("row").agg(F.sum("known").alias("rare_known"), F.sum("base").alias("rare_base"), F.sum("full").alias("rare_full"))
    zero = F.lit(0)
    return scored.drop("contexts", "words").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * F.lit(float(base_total))).alias("base_score"),
        (F.col("full") + F.coalesce("rare_full", zero)).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Every seventh document, by a hash of its id, is kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of ``documents`` by a model of those that are not held out."""
    scores = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_by_value(__name__)

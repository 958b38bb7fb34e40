"""A training mixture: documents sampled to target shares of the tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored


class Tempered(NamedTuple):
    """Shares in proportion to a ``power`` of each value's tokens, which brings
    large values down and small ones up. The ``largest`` values have a share
    each; all others, none of which is larger, have theirs together."""

    power: float = 0.7
    largest: int = 64


# Shares of the tokens that the mixture should have. Every column leaves some to
# the values not listed here, so that these are sampled too.
TARGETS = {
    "source": Tempered(),
    "lang": {"en": 0.57, "de": 0.14, "fr": 0.14, "es": 0.1},
    "topic": {"tables": 0.02, "notes": 0.01},
}
MAX_PASSES = 1_000


def topic_of(text: Column) -> Column:
    """What a text is about in form: ``tables`` (cells between bars),
    ``notes`` (under 600 characters) or ``articles``."""
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return F.when(bars * 50 > F.length(text), "tables").when(F.length(text) < 600, "notes").otherwise("articles")


def rake(tokens: np.ndarray, targets: list[np.ndarray], keep: float = 0.0) -> np.ndarray:
    """Iterative proportional fitting: scale the table ``tokens`` along one
    axis after another until its shares along every axis meet ``targets``.
    Values that have a target but no tokens pass theirs on to the others. No
    cell gets more than it has when ``keep`` of all tokens are taken; where
    that makes the targets impossible, the shares come as near as they can."""
    most = tokens / max(tokens.sum() * keep, 1e-9)
    table = tokens / max(tokens.sum(), 1)
    for _ in range(MAX_PASSES):
        before = table.copy()
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(table.ndim) if i != axis)
            have = table.sum(axis=others)
            want = np.where(have > 0, target, 0)
            want = want / want.sum() if want.sum() else want
            factor = np.divide(want, have, out=np.zeros_like(have), where=have > 0)
            table *= np.expand_dims(factor, others)
        table = np.minimum(table, most)
        if np.abs(table - before).max() < 1e-12:
            break
    return table


def mixture(documents: DataFrame, targets: dict[str, dict[str, float] | Tempered], tokens: Column, keep: float = 0.7, seed: int = 11) -> DataFrame:
    """The sampled rows of ``documents`` with all their columns, ``n_tokens``
    and ``probability``, with which the row was taken; columns that have these
    two names already are replaced. Repeated rows are taken or left together.

    ``targets`` gives, for some columns, the share of the tokens that each
    value should have; what is left to one goes to all other values, null
    included, together. ``Tempered`` derives the shares from the tokens; null
    and the empty string are then one value. ``keep`` is the share of all tokens to take. The
    targets are met in expectation as far as the tokens of each combination of
    values allow, since no row is taken twice. Which rows are taken depends on ``doc_id`` and
    ``seed`` only. Rows without tokens, such as null and empty texts, have
    the probability of their combination, 0 if it has no tokens at all. An empty table gives an empty result.

    Only sums over combinations of values with a share of their own reach the
    driver; their number is bounded by ``targets``."""
    counted = documents.withColumn("n_tokens", F.coalesce(tokens.cast("bigint"), F.lit(0)))
    sums = stored(counted.groupBy(*[_value(c).alias(c) for c in targets]).agg(F.sum("n_tokens").alias("n_tokens")), "mixture-tokens")
    shares = {c: tempered_shares(sums, c, t) if isinstance(t, Tempered) else t for c, t in targets.items()}
    places = [_place(c, list(s)) for c, s in shares.items()]
    table = np.zeros([len(s) + 1 for s in shares.values()])
    for *at, n in sums.groupBy(*[p.alias(f"_{i}") for i, p in enumerate(places)]).agg(F.sum("n_tokens")).collect():
        table[tuple(at)] = n
    wanted = rake(table, [np.array([max(0.0, 1 - sum(s.values())), *s.values()]) for s in shares.values()], keep)
    rate = np.divide(wanted * table.sum() * keep, table, out=np.zeros_like(table), where=table > 0)
    cell = F.lit(0)
    for place, size in zip(places, table.shape):
        cell = cell * size + place
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return counted.withColumn("probability", F.get(F.lit(rate.ravel().tolist()), cell)).where(draw < F.col("probability"))


def tempered_shares(sums: DataFrame, column: str, target: Tempered) -> dict[str, float]:
    """The shares of the largest values of ``column``, given ``n_tokens`` by
    combination of values."""
    weights = sums.groupBy(column).agg(F.sum("n_tokens").alias("n")).where("n > 0").withColumn("weight", F.pow("n", F.lit(target.power)))
    total = weights.agg(F.sum("weight")).first()[0]
    return {row[column]: row.weight / total for row in weights.orderBy(F.desc("n"), column).limit(target.largest).collect()}


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _place(column: str, listed: list[str]) -> Column:
    """The place of a value in ``listed``, counted from 1, or 0."""
    return F.array_position(F.lit(listed), _value(column)).cast("int") if listed else F.lit(0)


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` sampled to ``TARGETS``, counting words as tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mixture(documents.withColumn("topic", topic_of(F.col("text"))), TARGETS, word_count())
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")

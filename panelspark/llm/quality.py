"""A text quality classifier learnt from good examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.words import text_chunks, words_of
from panelspark.operators.common import ship_by_value

# Texts of each kind, trusted and unlabelled, that the classifier is fitted on.
FIT_ROWS = 8_000
HIDDEN_UNITS = 24
STEPS = 600
LEARNING_RATE = 0.01


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each byte occurs (square root of its
    share), and shares and sizes of its words. Empty texts have zeros."""
    out = np.zeros((len(texts), 256 + 4), np.float32)
    for first, data, offsets in text_chunks(texts):
        rows = len(offsets) - 1
        row = np.repeat(np.arange(rows, dtype=np.int32) * 256, np.diff(offsets))
        counts = np.bincount(row + data, minlength=rows * 256).reshape(rows, 256)
        out[first : first + rows, :256] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    for words in words_of(texts):
        n = np.diff(words.bounds)
        distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        ends = np.add.reduceat(np.append(words.last_bytes == ord("."), False).astype(int), words.bounds[:-1]) if len(n) else n
        part = out[words.first : words.first + words.rows, 256:]
        part[:, 0] = np.log1p(n) / 10
        part[:, 1] = distinct / np.maximum(n, 1)
        part[:, 2] = np.where(n > 0, ends, 0) / np.maximum(n, 1)
        part[:, 3] = n == 0
    return out


class Network:
    """One hidden layer; ``score`` is the estimated chance of good quality."""

    def __init__(self, inputs: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = np.zeros(inputs), np.ones(inputs)
        self.weights = [random.normal(0, inputs**-0.5, (inputs, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS), random.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS), np.zeros(1)]

    def logit(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh((x - self.mean) / self.spread @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x)[1])

    def fit(self, trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> "Network":
        """Minimise the non-negative unbiased risk with logistic loss.

        Unlabelled texts stand for bad ones after the share of good ones among
        them, ``prior``, is taken out. Where that difference turns negative
        the network has begun to fit single texts, and the step is undone."""
        x = np.vstack([trusted, unlabelled]).astype(float)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 0.01
        p = len(trusted)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        scaled = (x - self.mean) / self.spread
        for step in range(1, STEPS + 1):
            hidden, logit = self.logit(x)
            good = sigmoid(logit)
            as_bad = np.logaddexp(0, logit)
            slope = np.zeros(len(x))
            if as_bad[p:].mean() - prior * as_bad[:p].mean() >= 0:
                slope[:p] = prior * (good[:p] - 1) / p - prior * good[:p] / p
                slope[p:] = good[p:] / (len(x) - p)
            else:
                slope[:p] = prior * good[:p] / p
                slope[p:] = -good[p:] / (len(x) - p)
            back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            slopes = [scaled.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for i, g in enumerate(slopes):
                g = g + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] -= LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        return self


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column) -> Network:
    """Fit the classifier on ``documents`` (``doc_id``, ``text``) and those
    ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) where ``learn_from``, a
    condition on ``doc_id``, holds.

    Trusted examples are the documents labelled good; all others without a
    label are unlabelled text. The share of good documents is estimated from
    the labels. At most ``FIT_ROWS`` texts of each kind, chosen by a hash of
    their id, are used. Without any trusted example every text scores 0.5."""
    labels = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = labels.where(learn_from).agg(F.avg("quality")).first()[0]
    known = documents.select("doc_id", "text").where(learn_from).join(labels, "doc_id", "left")

    def sample(rows: DataFrame) -> np.ndarray:
        # The hash picks the ids first, so that only the chosen texts are moved.
        chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
        chosen = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(_features, "x array<float>")
        return np.array([row.x for row in chosen.toLocalIterator()], np.float32).reshape(-1, 260)

    network = Network(260)
    trusted = sample(known.where("quality = 1"))
    unlabelled = sample(known.where("quality is null"))
    if not len(trusted) or not len(unlabelled):
        network.weights[2][:] = 0
        return network
    return network.fit(trusted, unlabelled, prior)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0))), pa.list_(pa.float32()))], ["x"])


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for every row of ``documents`` (``doc_id``, ``text``;
    further columns are ignored). Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 2_000):
                part = batch.slice(begin, 2_000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(network.score(features(part.column(1))), pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


# A document is taken as good from this score on.
GOOD_FROM = 0.3


def keep_good(documents: DataFrame, network: Network, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``documents`` whose ``text`` scores at least ``good_from``,
    with all their columns."""
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 2_000):
                part = batch.slice(begin, 2_000)
                yield part.filter(pa.array(network.score(features(part.column(text))) >= good_from))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by a hash of its id, is kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from the ``labels`` of
    the documents that are not held out."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    network = fit_quality(documents, labels, ~held_out())
    return score_quality(documents, network).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


ship_by_value(__name__)

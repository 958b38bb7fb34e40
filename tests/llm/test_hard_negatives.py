"""Hard negatives against a full comparison. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<double>, vector string, lows int"


def expected(ids, labels, x, is_anchor, k=5):
    x = np.floor(256 * np.array(x)).astype(np.int64)
    ids, labels, found = np.array(ids), np.array(labels), []
    for a in np.flatnonzero(is_anchor(ids)):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:k])]
    return sorted(found)


@pytest.mark.parametrize("dimensions,block", [(7, 16_384), (64, 60)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, dimensions, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(dimensions)
    centres = draw.normal(size=(6, dimensions))
    x = centres[draw.integers(0, 6, 900)] + 0.4 * draw.normal(size=(900, dimensions))
    x[300:600] = x[300]  # one vector on a third of the rows
    x[600:620] = 0
    labels = draw.integers(0, 4, 900).tolist()
    rows = [(i, labels[i], x[i].tolist(), "x", 1) for i in range(900)]
    odd = [(900, None, x[0].tolist(), "x", 1), (1000, 1, None, "x", 1), (1010, 1, [None] * dimensions, "x", 1), (1020, 1, [float("nan")] * dimensions, "x", 1), (1030, 1, [1.0], "x", 1), (1040, 1, [], "x", 1)]
    table = spark.createDataFrame([*rows, *rows[:5], *odd], COLUMNS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(range(900), labels, x, lambda i: i % 10 == 0)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 1.0], "x", 1), (1, 1, [1.0, 1.0], "x", 1), (2, 2, [1.0, 0.9], "x", 1)], COLUMNS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r)[:4] for r in got] == [(0, 1, 1, 2)]
    assert hard_negatives.hard_negatives(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_summaries_bound_every_product():
    x = np.random.default_rng(1).integers(-300, 300, (40, 30))
    exact = x @ x.T
    for mean, deviation in hard_negatives.summaries(x):
        reach = deviation @ deviation.T + 1e-6
        assert (np.abs(exact - mean @ mean.T) <= reach).all()

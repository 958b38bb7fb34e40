"""MinHash groups against brute force. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelspark.llm import sketches

COLUMNS = "doc_id long, text string, n_shingles int, bands string"


def expected(texts, percent=85, size=3):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("block", [512, 15])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(sketches, "BLOCK_SETS", block)
    draw = random.Random(3)
    base = [[str(draw.randrange(60)) for _ in range(draw.choice([2, 5, 9, 30, 90]))] for _ in range(12)]
    texts = [None, "", " \t", "one", "One", "long " * 50_000]
    for _ in range(400):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = str(draw.randrange(60))
        texts.append(" ".join(words))
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketches.near_duplicate_groups(documents).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_repeated_rows_and_an_empty_table(spark):
    documents = spark.createDataFrame([(5, "a b c d", 1, "x"), (5, "a b c d", 1, "x"), (9, "A  b c d", 1, "x")], COLUMNS)
    got = sorted((r.doc_id, r.component_id, r.kept) for r in sketches.near_duplicate_groups(documents).collect())
    assert got == [(5, 5, True), (5, 5, True), (9, 5, False)]
    assert sketches.near_duplicate_groups(documents.limit(0)).count() == 0


def test_agreement_of_sketches_is_the_similarity():
    draw = np.random.default_rng(2)
    for size in (1, 3, 20, 150, 4_000):
        agreed = []
        for _ in range(60):
            shared, own = draw.integers(0, 2**64, size, np.uint64), draw.integers(0, 2**64, (2, size // 2), np.uint64)
            a, b = sketches.similarity_sketches([np.append(shared, x) for x in own])
            assert (a != sketches.EMPTY).all()
            agreed.append((a == b).mean())
        assert abs(np.mean(agreed) - size / (size + 2 * (size // 2))) < 0.05

"""Alignment of two tokenizers against the public libraries, text by text. All
texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import alignment

PARTS = ["a", "b", "the", " ", "  ", "\n", "\r\n", "é", "é", "語", " ", "　", "​", "▁", "<s>", "<|endoftext|>", "'s", "1", "23", "!", "\x00", "\x1f", "\x85", "ﬁ", "😀", "<0x0A>"]
COLUMNS = "doc_id long, text string, groups string, n_a int"


@pytest.fixture(scope="module")
def aligner():
    return alignment.read_aligner()


def expected(texts, aligner):
    """The same figures by the plain rule, one document at a time."""
    import sentencepiece
    import tokenizers

    byte_json, model = aligner.files
    a_tokens = tokenizers.Tokenizer.from_str(byte_json)
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_proto=model)
    known = alignment.Tokenizers(byte_json, model)
    found, times = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else [], b_tokens.encode(text or "")
        a_text, b_text = [known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b]
        links, groups, i, j = [], [], 0, 0
        if b"".join(a_text) == whole == b"".join(b_text):
            ends = {end: place for place, end in enumerate(accumulate(map(len, b_text)))}
            for at, end in enumerate(accumulate(map(len, a_text))):
                if end in ends:
                    links.append((a[at], b[ends[end]]))
                    groups.append(",".join(map(str, a[i : at + 1])) + "|" + ",".join(map(str, b[j : ends[end] + 1])))
                    i, j = at + 1, ends[end] + 1
        times.update(links)
        found.append((len(a) if links else 0, len(b) if links else 0, links, ";".join(groups)))
    best = {}
    for (_, b), n in times.items():
        best[b] = max(n, best.get(b, 0))
    return [(n_a, n_b, len(links), len(links), sum(times[x] == best[x[1]] for x in links), sum(times[x] for x in links), groups) for n_a, n_b, links, groups in found]


def test_alignments_equal_the_plain_rule(spark, aligner, monkeypatch):
    draw = random.Random(1)
    texts = [None, "", " ", "\n", "same text", "same text", "a" * 20_000, "word " * 30_000]
    texts += ["".join(draw.choice(PARTS) for _ in range(draw.randrange(25))) for _ in range(1_500)]
    monkeypatch.setattr(alignment, "PART_SLOTS", 50_000)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    documents = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], COLUMNS).repartition(7)
    got = {r[0]: tuple(r[1:]) for r in alignment.align_documents(documents, aligner).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, aligner)
    assert got[4][5] > 0 and got[0] == got[1] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.align_documents(documents.limit(0), aligner).count() == 0


def test_every_pair_has_a_slot_of_its_own():
    draw = np.random.default_rng(3)
    a, b = draw.integers(0, 300, 5_000), draw.integers(0, 300, 5_000)
    slots = alignment.PairSlots(a, b)
    assert np.unique(slots.of(a, b)).tolist() == list(range(len({*zip(a.tolist(), b.tolist())})))
    with pytest.raises(ValueError):
        slots.of(np.array([999]), np.array([999]))


def test_link_table_lists_the_usual_partners(spark, aligner):
    encoded = aligner.encode(spark.createDataFrame([(1, "the cat and the dog")], "doc_id long, text string"))
    counts = aligner.count_links(encoded)
    assert sorted(r.n for r in aligner.link_table(spark, counts).collect())[-1] == 2


def test_aligning_a_large_batch_takes_little_memory(aligner):
    a_ids, b_ids = aligner.slots.keys >> np.uint64(32), aligner.slots.keys & np.uint64(0xFFFFFFFF)
    same = np.flatnonzero(aligner.sizes[0][a_ids] == aligner.sizes[1][b_ids])[0]  # two equal tokens, repeated as made-up text
    a, b = (np.full(1_000, ids[same], "<u4").tobytes() for ids in (a_ids, b_ids))
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_000)), pa.array([a] * 1_000, pa.binary()), pa.array([b] * 1_000, pa.binary())], ["doc_id", "a", "b"])
    tracemalloc.start()
    rows = sum(len(links.groups()) for _, links in aligner.links([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1_000 and peak < 50e6

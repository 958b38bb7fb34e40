"""Every stage of the corpus pipeline on odd rows. All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, topic string"
ARTICLE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, ARTICLE),
    (1, ARTICLE),  # the same row again
    (2, ARTICLE.replace(" ", "  ")),  # a copy up to spaces
    (2, "another text under the same id " * 3),
    (3, ARTICLE + " end"),  # a near copy
    (4, None),
    (5, ""),
    (6, "long " * 300_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", 0, "x") for i, t in ROWS], COLUMNS)


def kept(df):
    return sorted((r.doc_id, r.text or "") for r in df.collect())


def test_exact_copies_leave_one_row_and_no_text_is_lost(spark, docs):
    left = corpus_pipeline.drop_exact_copies(spark, docs, data_dir())
    assert left.columns == docs.columns
    assert kept(left) == sorted((i, t or "") for i, t in [ROWS[0], *ROWS[3:6], ROWS[7]])


def test_near_copies_leave_one_row_of_each_group(spark, docs):
    left = corpus_pipeline.drop_near_copies(spark, docs, data_dir())
    texts = [r.text for r in left.collect()]
    assert left.columns == docs.columns and len(texts) == 5
    assert sum("word59" in (t or "") for t in texts) == 1 and ROWS[3][1] in texts and ROWS[7][1] in texts


def test_quality_mixture_and_tokens_of_odd_rows(spark, docs):
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.mix_sources):
        left = stage(spark, docs, data_dir())
        assert left.columns == docs.columns
        assert set(kept(left)) <= set(kept(docs)) and {r.topic for r in left.collect()} <= {"x"}
    tokens = corpus_pipeline.encode(spark, docs, data_dir())
    got = sorted((r.doc_id, r.n_tokens, len(r.tokens)) for r in tokens.collect())
    assert len(got) == len(ROWS) and all(size == 4 * n for _, n, size in got)
    assert [n for i, n, _ in got if i in (4, 5)] == [0, 0]


def test_every_stage_takes_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), data_dir()).count() == 0


def test_whole_pipeline(spark):
    tokens = corpus_pipeline.run(spark, data_dir())
    documents = spark.read.parquet(os.path.join(data_dir(), "documents.parquet"))
    assert 0 < tokens.count() < documents.count() and tokens.join(documents, "doc_id", "left_anti").count() == 0

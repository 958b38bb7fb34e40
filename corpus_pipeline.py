"""From raw documents to training tokens, in five stages.

Each stage takes what the one before kept. Its result is written to the
shared folder and read again, so a lost executor never sends the pipeline
back to an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from panelspark.llm.scratch import stored
from panelspark.operators.common import bounded_broadcast

# Column that tells rows apart inside a stage.
ROW = "pipeline_row"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts
    are scored like others; repeated rows get the same answer."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels, ~quality.held_out()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of all that have the same text: the one with the smallest
    ``doc_id``, also where an id is repeated."""
    rows = _numbered(docs)
    copies = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", ROW).alias("doc_id"), "text"))
    return _without(rows, copies.where("not kept").select(f"doc_id.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates. Texts without words are
    no duplicates; rows that share a ``doc_id`` are judged by their texts."""
    rows = _numbered(docs)
    groups = jaccard_join.near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return _without(rows, groups.where("component_id <> doc_id").select(F.col("doc_id").alias(ROW)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics.
    Rows without a source or language form groups of their own."""
    # Whole rows travel in one column, so that no column of theirs is replaced.
    rows = docs.select("doc_id", "source", "lang", "text", mixing.topic_of(F.col("text")).alias("topic"), F.struct("*").alias("document"))
    return mixing.mixture(rows, mixing.TARGETS, mixing.word_count()).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, tokens``: the token ids of every document as
    little-endian 32-bit numbers. Null and empty texts have none."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.encode_only(docs, ranks).select("doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row. It is written down, since a row
    may get another number when a plan runs again."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(bounded_broadcast(stored(dropped, "dropped-rows")), ROW, "left_anti").drop(ROW)

"""Exact copies of documents, found by content hash and confirmed by bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(documents: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``documents`` (``doc_id``, ``text``; further columns are ignored).

    Rows are grouped by the 128-bit hash of their normalised text and, inside
    a hash, by the text itself, so a collision never joins two texts. Copies
    collapse within each task before anything is shuffled, which keeps a text
    that fills a third of the table as cheap as any other. The smallest
    ``doc_id`` of a group is kept; if several rows share it, all of them are.
    Null and empty texts form one group. An empty table gives an empty result."""
    text = documents.select("doc_id", normalised("text").alias("text"))
    groups = (
        text.groupBy(content_hash(F.col("text")).alias("content"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = text.select("doc_id", content_hash(F.col("text")).alias("content"), F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["content", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among the rows of ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


# Copies of ``documents``, for engines whose regular expressions know \x escapes.
EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""

"""Boilerplate lines, judged by how many pages of their own site carry them, and
long passages that stand in many pages of any sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored
from panelspark.operators.common import bounded_broadcast

# Rows of a list of lines that may be sent to every executor.
BROADCAST_LINES = 200_000
# A line of so many characters is a passage. Unlike a short phrase, it does not
# come up again by chance, so few copies are enough, wherever they stand.
PASSAGE_LENGTH = 200


def bare(line: Column) -> Column:
    """The line without white space around it, such as the carriage return of
    texts from Windows."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def drop_boilerplate(pages: DataFrame, ratio: float = 0.05, min_pages: int = 10) -> DataFrame:
    """``doc_id, site, text, n_lines, n_dropped`` for every row of ``pages``
    (``doc_id``, ``site``, ``text``; further columns are ignored).

    A line is boilerplate if more than ``ratio`` of its site's pages, and at
    least ``min_pages``, carry it. It is compared without outer white space and
    dropped wherever it stands on that site; blank lines stay. ``text`` is
    what remains, null for a null text. Pages without a site form one site.
    A repeated row counts as a page of its own.

    A line of ``PASSAGE_LENGTH`` characters or more is also dropped if at least
    ``min_pages`` pages of all sites carry it, except on the page with the
    smallest ``doc_id``, so that its text is not lost.

    A site has few boilerplate lines: each needs its share of the pages, so there are
    at most the lines of an average page divided by ``ratio``, however large
    the site is. They come to the pages as one short list per site."""
    pages = pages.select("doc_id", "site", "text", F.coalesce("site", F.lit("")).alias("site_key"))
    lines = F.split("text", "\n")
    seen = pages.select("doc_id", "site_key", F.explode(F.array_distinct(F.transform(lines, bare))).alias("line")).where("line <> ''")
    carried = seen.groupBy("site_key", F.md5("line").alias("line")).agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    totals = pages.groupBy("site_key").agg(F.count("*").alias("pages"))
    frequent = stored(carried.join(totals, "site_key").where(F.col("n") > ratio * F.col("pages")).select("site_key", "line"), "boilerplate")
    by_site = frequent.groupBy("site_key").agg(F.collect_list("line").alias("boilerplate"))
    if frequent.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)
    passages = seen.where(F.length("line") >= PASSAGE_LENGTH).select("doc_id", F.md5("line").alias("line"))
    copied = stored(passages.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_pages), "passages")
    repeats = passages.join(bounded_broadcast(copied, BROADCAST_LINES), "line").where("doc_id <> first")
    by_page = stored(repeats.groupBy("doc_id").agg(F.collect_set("line").alias("repeats")), "repeated-passages")
    none = F.array().cast("array<string>")
    dropped = F.concat(F.coalesce("boilerplate", none), F.coalesce("repeats", none))
    kept = F.when(F.size("dropped") == 0, lines).otherwise(F.filter(lines, lambda line: ~F.array_contains("dropped", F.md5(bare(line)))))
    count = F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).cast("bigint")
    return (
        pages.join(by_site, "site_key", "left")
        .join(bounded_broadcast(by_page, BROADCAST_LINES), "doc_id", "left")
        .withColumn("dropped", dropped)
        .withColumn("kept", kept)
        .select(
            "doc_id", "site", F.array_join("kept", "\n").alias("text"), count.alias("n_lines"),
            (count - F.when(F.col("text").isNotNull(), F.size("kept")).otherwise(0)).cast("bigint").alias("n_dropped"),
        )
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without the boilerplate lines of each source and without
    further copies of long passages."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_boilerplate(documents.select("doc_id", F.col("source").alias("site"), "text"))

"""Jobs over the raw indicator feed: dedupe, ingest, quarantine, current
values, revisions and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import feed as feed_ops
from panelspark.plans import sqlparts as q
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import read_catalog, read_feed

FEED_LINES_TABLE = "feed_lines"
CURRENT_VALUES_TABLE = "feed_current_values"


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with lines delivered twice kept once."""
    return feed_ops.dedupe_lines(read_feed(spark, data_dir))


FEED_DEDUPE_SQL = f"SELECT * FROM {q.DISTINCT_FEED_SQL}"


def ingest_feed(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Validate every distinct feed line and write them once, partitioned by
    status: ``status=good`` holds the typed lines, ``status=quarantine`` the
    rejected ones with their reason. Overwriting the whole table makes a
    rerun after a stop give the same table."""
    ws = workspace or Workspace(spark, data_dir)
    classified = feed_ops.classify_lines(read_feed(spark, data_dir), read_catalog(spark, data_dir))
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    ws.write_table(classified.withColumn("status", status), FEED_LINES_TABLE, ["status"])
    return spark.read.parquet(ws.path(FEED_LINES_TABLE))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed lines as a typed table (value parsed to a double)."""
    return feed_ops.good_lines(ingest_feed(spark, data_dir).where(F.col("status") == "good"))


FEED_INGEST_SQL = f"SELECT * FROM {q.good_lines_sql()}"


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines with the first rule each one breaks."""
    lines = ingest_feed(spark, data_dir).where(F.col("status") == "quarantine")
    return feed_ops.quarantined_lines(lines)


FEED_QUARANTINE_SQL = f"""
SELECT line_id, entity_id, entity_name, state, year, category, indicator, value,
       published_at, reason
FROM {q.classified_lines_sql()} WHERE reason IS NOT NULL
"""


def good_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good distinct lines, computed lazily from the raw tables."""
    classified = feed_ops.classify_lines(read_feed(spark, data_dir), read_catalog(spark, data_dir))
    return feed_ops.good_lines(classified)


def feed_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every indicator cell, written as the current-value
    table. The table is rebuilt from all good lines, which is the upsert of
    every cell at once; the streaming job maintains it incrementally."""
    ws = Workspace(spark, data_dir)
    latest = feed_ops.latest_values(good_feed_lines(spark, data_dir))
    return ws.write_table(latest, CURRENT_VALUES_TABLE)


FEED_LATEST_VALUES_SQL = f"""
SELECT entity_id, year, category, indicator,
       arg_max(value, (published_at, line_id)) AS value,
       arg_max(line_id, (published_at, line_id)) AS line_id,
       max(published_at) AS published_at,
       count(*) AS versions
FROM {q.good_lines_sql()}
GROUP BY entity_id, year, category, indicator
"""


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose published value was corrected, with the change."""
    return feed_ops.value_revisions(good_feed_lines(spark, data_dir))


_CHANGE = (
    "(CASE WHEN first_value = 0 THEN NULL ELSE latest_value / first_value END - 1.0::DOUBLE)"
    " * 100.0::DOUBLE"
)

FEED_REVISIONS_SQL = f"""
SELECT entity_id, year, category, indicator, first_value, latest_value, versions,
       {q.r(_CHANGE, 2)} AS change_pct
FROM (
  SELECT entity_id, year, category, indicator,
         arg_min(value, line_id) AS first_value,
         arg_max(value, (published_at, line_id)) AS latest_value,
         count(*) AS versions, count(DISTINCT value) AS n_values
  FROM {q.good_lines_sql()}
  GROUP BY entity_id, year, category, indicator
) WHERE n_values >= 2
"""


def shared_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (compared by case, spacing and accent encoding) that belong to
    more than one entity code."""
    return feed_ops.shared_names(read_feed(spark, data_dir))


SHARED_ENTITY_NAMES_SQL = """
SELECT name_key, list_sort(list(DISTINCT entity_id)) AS entity_ids,
       count(DISTINCT entity_id) AS n_entities
FROM (
  SELECT entity_id,
         upper(regexp_replace(regexp_replace(nfc_normalize(entity_name), '^\\s+|\\s+$', '', 'g'),
                              '\\s+', ' ', 'g')) AS name_key
  FROM indicator_feed
  WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
)
GROUP BY name_key
HAVING count(DISTINCT entity_id) >= 2
"""


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per category and indicator spelling, and whether the catalogue
    knows the spelling."""
    return feed_ops.catalog_conformance(read_feed(spark, data_dir), read_catalog(spark, data_dir))


CATALOG_CONFORMANCE_SQL = """
SELECT f.category, f.indicator, count(DISTINCT f.line_id) AS lines,
       bool_or(c.indicator IS NOT NULL) AS in_catalog
FROM indicator_feed f
LEFT JOIN (SELECT DISTINCT category, indicator FROM indicator_catalog) c
  ON c.category = f.category AND c.indicator = f.indicator
GROUP BY f.category, f.indicator
"""


def late_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per reference year published more than a year after it ended."""
    return feed_ops.late_publications(read_feed(spark, data_dir))


LATE_PUBLICATIONS_SQL = f"""
SELECT year, lines, late_lines, {q.r('late_lines::DOUBLE / lines::DOUBLE * 100.0::DOUBLE', 2)} AS late_pct
FROM (
  SELECT year, count(*) AS lines,
         count(*) FILTER (WHERE (published_at AT TIME ZONE 'UTC')::DATE >= make_date(year + 2, 1, 1))
           AS late_lines
  FROM {q.DISTINCT_FEED_SQL}
  WHERE year IS NOT NULL
  GROUP BY year
)
"""


def distinct_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting entities per year and category."""
    return feed_ops.distinct_entities_approx(read_feed(spark, data_dir))

"""Operators on the raw yearly indicator feed.

The feed is append-only and dirty: lines are delivered twice, corrected by
later lines, carry unparseable values and misspelt categories. These
operators dedupe, validate against the catalogue and derive the current and
historical value of every indicator cell.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from panelspark.functions import parse_plain_decimal, r2, safe_divide, utc_date
from panelspark.operators.common import bounded_broadcast, ship_by_value

RAW_COLUMNS = [
    "line_id",
    "entity_id",
    "entity_name",
    "state",
    "year",
    "category",
    "indicator",
    "value",
    "published_at",
]

# Reasons a line is quarantined, in the order they are checked.
MISSING_ENTITY = "missing_entity"
MISSING_YEAR = "missing_year"
BAD_VALUE = "bad_value"
UNKNOWN_INDICATOR = "unknown_indicator"

CELL = ["entity_id", "year", "category", "indicator"]


def dedupe_lines(feed: DataFrame) -> DataFrame:
    """One row per line_id. Copies of a line are identical, so any copy will do.

    The shuffle is on line_id, which is close to unique, so it never skews."""
    return feed.dropDuplicates(["line_id"])


def catalog_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (category, indicator) pairs of the catalogue, flagged."""
    return (
        catalog.select("category", "indicator")
        .distinct()
        .withColumn("_in_catalog", F.lit(True))
    )


def classify_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct feed lines with ``number`` (the parsed value) and ``reason``,
    the first validation rule the line breaks, or null for a good line.

    The catalogue is a fixed list of published indicators; it is broadcast
    after a size check, so the feed is never shuffled for this join."""
    pairs = bounded_broadcast(catalog_pairs(catalog))
    lines = dedupe_lines(feed).withColumn("number", parse_plain_decimal("value"))
    joined = lines.join(pairs, ["category", "indicator"], "left")
    reason = (
        F.when(F.col("entity_id").isNull(), F.lit(MISSING_ENTITY))
        .when(F.col("year").isNull(), F.lit(MISSING_YEAR))
        .when(F.col("number").isNull(), F.lit(BAD_VALUE))
        .when(F.col("_in_catalog").isNull(), F.lit(UNKNOWN_INDICATOR))
    )
    return joined.select(*RAW_COLUMNS, "number", reason.alias("reason"))


def good_lines(classified: DataFrame) -> DataFrame:
    """Typed good lines: raw columns with ``value`` as the parsed double."""
    cols = [F.col("number").alias("value") if c == "value" else F.col(c) for c in RAW_COLUMNS]
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines, raw columns unchanged, with the first rule broken."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def _latest_key() -> Column:
    # Latest line of a cell: largest published_at, ties to the larger line_id.
    return F.struct(F.col("published_at"), F.col("line_id"))


def latest_values(good: DataFrame) -> DataFrame:
    """Current value of every cell (entity, year, category, indicator).

    The latest line wins whatever order lines arrived in, so corrections
    published years late still replace older values. ``versions`` counts the
    distinct good lines of the cell; ``good`` must be deduplicated."""
    latest = F.max_by(F.struct("value", "line_id", "published_at"), _latest_key())
    return (
        good.groupBy(*CELL)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select(
            *CELL,
            F.col("_l.value").alias("value"),
            F.col("_l.line_id").alias("line_id"),
            F.col("_l.published_at").alias("published_at"),
            "versions",
        )
    )


def value_revisions(good: DataFrame) -> DataFrame:
    """Cells whose value changed: first value (lowest line_id), latest value
    (latest line), number of versions and the relative change in percent."""
    return (
        good.groupBy(*CELL)
        .agg(
            F.min_by("value", "line_id").alias("first_value"),
            F.max_by("value", _latest_key()).alias("latest_value"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("value").alias("_distinct_values"),
        )
        .where(F.col("_distinct_values") >= 2)
        .select(
            *CELL,
            "first_value",
            "latest_value",
            "versions",
            r2(
                (safe_divide(F.col("latest_value"), F.col("first_value")) - F.lit(1.0))
                * F.lit(100.0)
            ).alias("change_pct"),
        )
    )


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in for it)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def name_key(name: Column) -> Column:
    """Comparable form of a name: NFC, trimmed, inner white space collapsed
    to one space, upper case. Case, spacing and accent encoding then no longer
    separate two spellings of one name."""
    collapsed = F.regexp_replace(F.regexp_replace(nfc(name), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.upper(collapsed)


def shared_names(feed: DataFrame) -> DataFrame:
    """Name keys used by two or more entity codes.

    Names are first reduced to distinct (entity_id, entity_name) pairs, so the
    Python normalisation runs once per spelling, not once per feed line."""
    ship_by_value(__name__)
    spellings = (
        feed.select("entity_id", "entity_name")
        .where(F.col("entity_id").isNotNull() & F.col("entity_name").isNotNull())
        .distinct()
    )
    keyed = spellings.select("entity_id", name_key(F.col("entity_name")).alias("name_key"))
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
        .withColumn("n_entities", F.size("entity_ids").cast("bigint"))
        .where(F.col("n_entities") >= 2)
    )


def catalog_conformance(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct lines per (category, indicator) spelling of the feed, and
    whether the catalogue knows that exact spelling."""
    pairs = bounded_broadcast(catalog_pairs(catalog))
    counts = (
        feed.select("category", "indicator", "line_id")
        .groupBy("category", "indicator")
        .agg(F.count_distinct("line_id").alias("lines"))
    )
    return counts.join(pairs, ["category", "indicator"], "left").select(
        "category",
        "indicator",
        "lines",
        F.coalesce(F.col("_in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def late_publications(feed: DataFrame) -> DataFrame:
    """Per reference year: distinct lines, and those published on or after
    1 January of year + 2 (UTC), i.e. more than a year after the year ended."""
    lines = dedupe_lines(feed.select("line_id", "year", "published_at")).where(
        F.col("year").isNotNull()
    )
    late = utc_date("published_at") >= F.make_date(F.col("year") + 2, F.lit(1), F.lit(1))
    return (
        lines.groupBy("year")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        .withColumn("late_pct", r2(F.col("late_lines") / F.col("lines") * F.lit(100.0)))
    )


def distinct_entities_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct entities per year and category (HyperLogLog++).

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate
    within 2% of the exact count about 95% of the time. Memory per group is
    fixed, so this scales to any number of entities."""
    return (
        feed.where(F.col("entity_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("year", "category")
        .agg(
            F.approx_count_distinct("entity_id", rsd).alias("entities_approx"),
            F.count(F.lit(1)).alias("lines"),
        )
    )

"""Allow and block rules for URLs, found through a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits that an entry sets in the one 64-bit block that it falls into.
BITS_PER_ENTRY = 4
ENTRIES_PER_BLOCK = 4

# The crawl's standing rules: host, beginning of the path, verdict.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _place(blocks: int) -> tuple[Column, Column]:
    """Block and bits of the entry in the columns ``rule_host`` and ``prefix``."""
    spread, one = F.xxhash64(F.lit("bits"), "rule_host", "prefix"), F.lit(1).cast("bigint")
    bits = F.lit(0).cast("bigint")
    for i in range(BITS_PER_ENTRY):
        bit = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, bit))
    return F.pmod(F.xxhash64("rule_host", "prefix"), F.lit(blocks)), bits


def bloom_blocks(rules: DataFrame, blocks: int) -> DataFrame:
    """``block, bits``: one 64-bit word for each block with an entry."""
    block, bits = _place(blocks)
    return rules.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``
    (``page_id``, ``url``; further columns are ignored).

    ``rules`` lists URL beginnings in canonical form: ``host``, ``prefix`` of
    the path, ``verdict``. A rule covers its host, all subdomains and every
    path that begins with its prefix. The longest rule wins, of equally long
    ones the smaller text, of one rule listed twice the smaller verdict. URLs
    without a rule, also null ones and those without ``://`` (empty host and
    path), get ``default`` and a null ``rule``; so do all if there are no rules.

    Each URL is turned into the entries that could cover it: its host and
    parent domains with the beginnings of its path, in the lengths that rules
    have. A blocked Bloom filter drops nearly all of them; the rest meets the
    rules in an exact join, which removes the false positives. Equal URLs are
    looked up once."""
    rules = (
        rules.where("host <> '' and prefix is not null")
        .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), "prefix")
        .agg(F.min("verdict").alias("rule_verdict"))
    )
    shape = rules.agg(
        F.count("*").alias("n"), F.collect_set(F.length("prefix")).alias("lengths"), F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels")
    ).first()
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    domains = F.array(*[F.substring_index("host", ".", -n) for n in sorted(shape.labels)])
    prefixes = F.array(*[F.substring("path", 1, n) for n in sorted(shape.lengths)])
    entries = (
        parsed.select("host", "path")
        .where("host <> ''")
        .distinct()
        .withColumn("rule_host", F.explode(F.array_distinct(domains.cast("array<string>"))))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes.cast("array<string>"))))
    )
    blocks = shape.n // ENTRIES_PER_BLOCK + 1
    block, bits = _place(blocks)
    possible = (
        entries.withColumns({"block": block, "wanted": bits})
        .join(bloom_blocks(rules, blocks), "block")
        .where(F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted"))
    )
    rule = F.concat("rule_host", "prefix")
    winner = F.min(F.struct((-F.length(rule)).alias("order"), rule.alias("rule"), "rule_verdict")).alias("winner")
    found = possible.join(rules, ["rule_host", "prefix"]).groupBy("host", "path").agg(winner)
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.rule_verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl's standing rules applied to every row of ``pages``."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, prefix string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


# Verdicts of the crawl's standing rules for every row of ``pages``.
PAGE_VERDICTS_SQL = r"""
WITH rules(host, prefix, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), u AS (
  SELECT page_id,
         lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), '')) AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
)
SELECT page_id, u.host, path,
       max_by(r.host || prefix, length(r.host || prefix)) AS rule,
       coalesce(max_by(verdict, length(r.host || prefix)), 'allow') AS verdict
FROM u LEFT JOIN rules r
  ON (u.host = r.host OR u.host LIKE '%.' || r.host) AND starts_with(path, prefix)
GROUP BY ALL
"""

"""Streaming jobs: the feed's current values, the incremental panel, the
monthly settlement totals and the live reconciliation with its alerts.

Each job reads its raw table(s) as a file stream, so new files dropped into
the source folder are picked up by the next run, and keeps its result
tables with the ledger pattern of ``panelspark.streaming.ledger``. A call
processes everything available and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelspark.functions.numeric import exact_sum
from panelspark.functions.timecols import utc_date
from panelspark.operators import bursts, episodes
from panelspark.operators import feed as feed_ops
from panelspark.operators import panel as panel_ops
from panelspark.operators import reconciliation as rec
from panelspark.plans.sqlparts import DISTINCT_SETTLEMENTS_SQL, money_sum
from panelspark.sources import schemas
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import CATALOG, FEED, PAYMENTS, SETTLEMENTS, read_table, table_path
from panelspark.streaming.ledger import append_to_ledger, in_groups, live_rows, read_ledger, replace_groups, run_available

# Entity buckets of the incrementally merged panel: a batch rewrites only the
# buckets of the entities it touches.
PANEL_BUCKETS = 64

CURRENT_SCHEMA = "entity_id bigint, year int, category string, indicator string, value double, line_id bigint, published_at timestamp, versions bigint"
PANEL_SCHEMA = (
    "entity_id bigint, entity_name string, year int, amount double, recipients double, avg_benefit double, "
    "amount_growth_pct double, recipients_growth_pct double"
)
MONTHLY_SETTLEMENT_SCHEMA = (
    "entity_id bigint, ref_year int, ref_month int, withdrawn double, withdrawals bigint, settlements bigint, "
    "outlets bigint, last_settled_at timestamp"
)
RECONCILIATION_SCHEMA = (
    "entity_id bigint, ref_year int, ref_month int, paid double, withdrawn double, withdrawal_pct double, gap double, "
    "risk string, has_payment boolean, has_settlement boolean"
)
ALERT_SCHEMA = "entity_id bigint, ref_year int, ref_month int, paid double, withdrawn double, withdrawal_pct double"


def _as_glob(path: str) -> str:
    """The same path written as a glob ('x.parquet' -> 'x.parque[t]').

    A glob source path may name a single file or a folder of files; a plain
    path must be a folder."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    path = _as_glob(path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


# Feed current values --------------------------------------------------------


def feed_stream_latest(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    files_per_trigger: int | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Current value of every indicator cell, kept while feed lines stream
    in; bad lines go to a quarantine table as in the batch ingest."""
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path("streams/feed_latest")
    ledger, current, quarantine = f"{base}/ledger", f"{base}/current", f"{base}/quarantine"
    catalog = read_table(spark, data_dir, CATALOG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        years = append_to_ledger(batch, batch_id, ledger, "year")
        lines = read_ledger(spark, ledger, schemas.INDICATOR_FEED, "year", years)
        classified = feed_ops.classify_lines(lines, catalog)
        latest = feed_ops.latest_values(feed_ops.good_lines(classified))
        replace_groups(spark, latest, years, current, "year")
        replace_groups(spark, feed_ops.quarantined_lines(classified), years, quarantine, "year")

    stream = _file_stream(spark, source or table_path(data_dir, FEED), schemas.INDICATOR_FEED, files_per_trigger)
    run_available(stream, f"{base}/_checkpoint", handle, None)
    return live_rows(spark, current, CURRENT_SCHEMA)


# Incremental panel ----------------------------------------------------------


def _bucket(col: str = "entity_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(PANEL_BUCKETS)).cast("int")


def merge_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger: str, panel_path: str) -> None:
    """Apply one batch of feed lines to the panel table.

    Only entity buckets the batch touches are rebuilt, from every line of
    those entities received so far, so a new line updates its entity-year
    and the growth of the entity's later rows. Applying a batch twice
    rewrites the same ledger partition and gives the same panel."""
    keyed = batch.where(F.col("entity_id").isNotNull()).withColumn("bucket", _bucket())
    buckets = append_to_ledger(keyed, batch_id, ledger, "bucket")
    schema = StructType(schemas.INDICATOR_FEED.fields + [StructField("bucket", IntegerType())])
    lines = read_ledger(spark, ledger, schema, "bucket", buckets).drop("bucket")
    rebuilt = panel_ops.build_panel(lines).withColumn("bucket", _bucket())
    replace_groups(spark, rebuilt, buckets, panel_path, "bucket")


def panel_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    files_per_trigger: int | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """The panel kept current as feed files arrive, without rebuilding it
    from the whole feed."""
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path("streams/panel_merge")
    ledger, panel_path = f"{base}/ledger", f"{base}/panel"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_feed_batch(spark, batch, batch_id, ledger, panel_path)

    stream = _file_stream(spark, source or table_path(data_dir, FEED), schemas.INDICATOR_FEED, files_per_trigger)
    run_available(stream, f"{base}/_checkpoint", handle, None)
    return live_rows(spark, panel_path, PANEL_SCHEMA)


# Settlements ------------------------------------------------------------------


def settlements_stream_monthly(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    files_per_trigger: int | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Monthly withdrawal totals kept current while settlements stream in,
    repeated and late ones included."""
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path("streams/settlements_monthly")
    ledger, monthly = f"{base}/ledger", f"{base}/monthly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        years = append_to_ledger(batch, batch_id, ledger, "ref_year")
        rows = read_ledger(spark, ledger, schemas.WITHDRAWAL_SETTLEMENTS, "ref_year", years)
        totals = rec.settlements_monthly(rec.dedupe_settlements(rows))
        replace_groups(spark, totals, years, monthly, "ref_year")

    src = source or table_path(data_dir, SETTLEMENTS)
    stream = _file_stream(spark, src, schemas.WITHDRAWAL_SETTLEMENTS, files_per_trigger)
    run_available(stream, f"{base}/_checkpoint", handle, None)
    return live_rows(spark, monthly, MONTHLY_SETTLEMENT_SCHEMA)


def outlet_bursts(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    files_per_trigger: int | None = None,
    workspace: Workspace | None = None,
    pause_hours: float = 6.0,
) -> DataFrame:
    """Runs of withdrawals in quick succession at one outlet, kept current
    while settlements stream in. The stream keeps each day's runs; a late
    record renews those of its month, and days are joined on reading, so it
    may also merge two runs into one."""
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path(f"streams/outlet_bursts_{pause_hours:g}h")
    ledger, days = f"{base}/ledger", f"{base}/days"
    schema = StructType(schemas.WITHDRAWAL_SETTLEMENTS.fields + [StructField("settled_month", StringType())])

    def with_month(rows: DataFrame) -> DataFrame:
        return rows.withColumn("settled_month", F.date_format(utc_date("settled_at"), "yyyy-MM"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = append_to_ledger(with_month(batch.drop("remark")), batch_id, ledger, "settled_month")
        rows = read_ledger(spark, ledger, schema, "settled_month", months)
        runs = bursts.daily_runs(rows, pause_hours).withColumn("settled_month", F.date_format("day", "yyyy-MM"))
        replace_groups(spark, runs, months, days, "settled_month")

    src = source or table_path(data_dir, SETTLEMENTS)
    run_available(_file_stream(spark, src, schemas.WITHDRAWAL_SETTLEMENTS, files_per_trigger), f"{base}/_checkpoint", handle, None)
    return bursts.whole_runs(live_rows(spark, days, bursts.RUN_SCHEMA), pause_hours)


# The same runs from the whole table at once.
OUTLET_BURSTS_SQL = f"""
SELECT entity_id, outlet_code, min(settled_at) AS started_at, max(settled_at) AS ended_at, count(*) AS settlements,
       sum(withdrawals)::BIGINT AS withdrawals, {money_sum('amount')} AS withdrawn
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY entity_id, outlet_code ORDER BY settled_at, settlement_id) AS run
  FROM (
    SELECT *, CASE WHEN settled_at - lag(settled_at) OVER (PARTITION BY entity_id, outlet_code ORDER BY settled_at, settlement_id)
                        >= INTERVAL 6 HOURS THEN 1 ELSE 0 END AS begins
    FROM {DISTINCT_SETTLEMENTS_SQL}
  )
) GROUP BY entity_id, outlet_code, run HAVING count(*) > 1
"""


# Reconciliation -------------------------------------------------------------

_MOVEMENT_SCHEMA = (
    "kind string, entity_id bigint, ref_year int, ref_month int, record_id bigint, amount double, "
    "families_paid bigint, batch_type string, outlet_code string, withdrawals int, settled_at timestamp"
)


def _movements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Both streams in one schema, so one query handles their batches in order."""
    p = payments.select(
        F.lit("payment").alias("kind"), "entity_id", "ref_year", "ref_month",
        F.col("payment_id").alias("record_id"), F.col("paid_amount").alias("amount"), "families_paid",
        "batch_type", F.lit(None).cast("string").alias("outlet_code"),
        F.lit(None).cast("int").alias("withdrawals"), F.lit(None).cast("timestamp").alias("settled_at"),
    )
    s = settlements.select(
        F.lit("settlement").alias("kind"), "entity_id", "ref_year", "ref_month",
        F.col("settlement_id").alias("record_id"), "amount", F.lit(None).cast("bigint").alias("families_paid"),
        F.lit(None).cast("string").alias("batch_type"), "outlet_code", "withdrawals", "settled_at",
    )
    return p.unionByName(s)


def _reconcile_ledger(rows: DataFrame) -> DataFrame:
    payments = rows.where(F.col("kind") == "payment").select(
        "entity_id", "ref_year", "ref_month", F.col("amount").alias("paid_amount"), "families_paid", "batch_type"
    )
    settlements = rows.where(F.col("kind") == "settlement").select(
        F.col("record_id").alias("settlement_id"), "entity_id", "ref_year", "ref_month", "amount",
        "outlet_code", "withdrawals", "settled_at",
    )
    # Copies of a settlement agree in every column, so these tell them apart
    # from others, and only these are shuffled.
    distinct = rec.dedupe_settlements(settlements, *rec.MONTH_KEY, "amount")
    withdrawn = distinct.groupBy(*rec.MONTH_KEY).agg(exact_sum("amount").alias("withdrawn"))
    return rec.reconcile(rec.payments_monthly(payments), withdrawn)


def _run_reconciliation(spark: SparkSession, data_dir: str, sources, files_per_trigger, workspace) -> str:
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path("streams/reconciliation")
    ledger, table, alerts = f"{base}/ledger", f"{base}/reconciliation", f"{base}/alerts"
    def handle(batch: DataFrame, batch_id: int) -> None:
        years = append_to_ledger(batch, batch_id, ledger, "ref_year")
        rows = read_ledger(spark, ledger, _MOVEMENT_SCHEMA, "ref_year", years)
        replace_groups(spark, _reconcile_ledger(rows), years, table, "ref_year")
        # The alerts follow from the stored months, not from the ledger again.
        reconciled = live_rows(spark, table, RECONCILIATION_SCHEMA).where(in_groups("ref_year", years))
        high = reconciled.where(F.col("has_payment") & (F.col("risk") == F.lit("high")))
        replace_groups(spark, high.select(*StructType.fromDDL(ALERT_SCHEMA).fieldNames()), years, alerts, "ref_year")

    pay_src, set_src = sources or (table_path(data_dir, PAYMENTS), table_path(data_dir, SETTLEMENTS))
    stream = _movements(
        _file_stream(spark, pay_src, schemas.PAYMENT_BATCHES, files_per_trigger),
        _file_stream(spark, set_src, schemas.WITHDRAWAL_SETTLEMENTS, files_per_trigger),
    )
    run_available(stream, f"{base}/_checkpoint", handle, None)
    return base


def reconciliation_stream(
    spark: SparkSession, data_dir: str, sources: tuple[str, str] | None = None,
    files_per_trigger: int | None = None, workspace: Workspace | None = None,
) -> DataFrame:
    """The paid-versus-withdrawn reconciliation kept current while payment
    batches and settlements stream in."""
    base = _run_reconciliation(spark, data_dir, sources, files_per_trigger, workspace)
    return live_rows(spark, f"{base}/reconciliation", RECONCILIATION_SCHEMA)


def high_risk_alerts(
    spark: SparkSession, data_dir: str, sources: tuple[str, str] | None = None,
    files_per_trigger: int | None = None, workspace: Workspace | None = None,
) -> DataFrame:
    """Paid entity-months in the high-risk band, kept current: a month that
    leaves the band as settlements arrive leaves the alerts table."""
    base = _run_reconciliation(spark, data_dir, sources, files_per_trigger, workspace)
    return live_rows(spark, f"{base}/alerts", ALERT_SCHEMA)


def alert_episodes(
    spark: SparkSession, data_dir: str, sources: tuple[str, str] | None = None,
    files_per_trigger: int | None = None, workspace: Workspace | None = None,
) -> DataFrame:
    """When payment months entered and left the high-risk band, kept current
    while payment batches and settlements stream in.

    A month's watch begins with the calendar, not with a record. So the
    stretches are stored as if every watch had begun, and those that start
    after the newest record of all are left out on reading."""
    ws = workspace or Workspace(spark, data_dir)
    base = ws.path("streams/alert_episodes")
    ledger, table, newest = f"{base}/ledger", f"{base}/episodes", f"{base}/newest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        years = append_to_ledger(batch, batch_id, ledger, "ref_year")
        rows = read_ledger(spark, ledger, episodes.MOVEMENT_SCHEMA, "ref_year", years)
        replace_groups(spark, episodes.alert_episodes(rows), years, table, "ref_year")
        replace_groups(spark, rows.groupBy("ref_year").agg(F.max("at").alias("at")), years, newest, "ref_year")

    pay_src, set_src = sources or (table_path(data_dir, PAYMENTS), table_path(data_dir, SETTLEMENTS))
    stream = episodes.movements(
        _file_stream(spark, pay_src, schemas.PAYMENT_BATCHES, files_per_trigger),
        _file_stream(spark, set_src, schemas.WITHDRAWAL_SETTLEMENTS, files_per_trigger),
    )
    run_available(stream, f"{base}/_checkpoint", handle, None)
    now = live_rows(spark, newest, "ref_year int, at timestamp").agg(F.max("at").alias("now"))
    found = live_rows(spark, table, episodes.EPISODE_SCHEMA)
    return found.join(F.broadcast(now), F.col("started_at") <= F.col("now")).drop("now")

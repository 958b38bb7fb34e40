"""Streaming jobs give the batch result whatever the order and batching of
the input files, and a restart neither loses nor double-counts rows."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from panelspark.operators import bursts, common, episodes
from panelspark.plans import feed_jobs, panel_jobs, reconciliation_jobs
from panelspark.sources.storage import Workspace
from panelspark.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows


def split_table(src: str, parts: int, seed: int) -> str:
    """Write the rows of ``src`` shuffled into ``parts`` files of a new folder."""
    table = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    folder = tempfile.mkdtemp(prefix="panelspark-stream-src-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def fresh_workspace(spark, data_dir):
    return Workspace(spark, data_dir, root=tempfile.mkdtemp(prefix="panelspark-stream-ws-"))


def test_settlements_stream_equals_batch_and_survives_restart(spark, sf001, duck_factory):
    src = split_table(os.path.join(sf001, "withdrawal_settlements.parquet"), 4, seed=1)
    ws = fresh_workspace(spark, sf001)
    expected = duck_factory(sf001).sql(reconciliation_jobs.SETTLEMENTS_MONTHLY_SQL).df()
    first = stream_jobs.settlements_stream_monthly(spark, sf001, source=src, files_per_trigger=1, workspace=ws)
    assert_same_rows(first, expected)
    again = stream_jobs.settlements_stream_monthly(spark, sf001, source=src, files_per_trigger=1, workspace=ws)
    assert_same_rows(again, expected)


def test_feed_stream_equals_batch(spark, sf001, duck_factory):
    src = split_table(os.path.join(sf001, "indicator_feed.parquet"), 3, seed=2)
    ws = fresh_workspace(spark, sf001)
    got = stream_jobs.feed_stream_latest(spark, sf001, source=src, files_per_trigger=1, workspace=ws)
    assert_same_rows(got, duck_factory(sf001).sql(feed_jobs.FEED_LATEST_VALUES_SQL).df())


def test_incremental_panel_equals_batch(spark, sf001, duck_factory):
    src = split_table(os.path.join(sf001, "indicator_feed.parquet"), 3, seed=3)
    ws = fresh_workspace(spark, sf001)
    got = stream_jobs.panel_incremental_merge(spark, sf001, source=src, files_per_trigger=1, workspace=ws)
    assert_same_rows(got, duck_factory(sf001).sql(panel_jobs.ANNUAL_PANEL_SQL).df())


def test_reconciliation_stream_and_alerts_equal_batch(spark, sf001, duck_factory):
    pay = split_table(os.path.join(sf001, "payment_batches.parquet"), 2, seed=4)
    sett = split_table(os.path.join(sf001, "withdrawal_settlements.parquet"), 3, seed=5)
    ws = fresh_workspace(spark, sf001)
    con = duck_factory(sf001)
    got = stream_jobs.reconciliation_stream(spark, sf001, sources=(pay, sett), files_per_trigger=1, workspace=ws)
    assert_same_rows(got, con.sql(reconciliation_jobs.PAYMENT_RECONCILIATION_SQL).df())
    alerts = stream_jobs.high_risk_alerts(spark, sf001, sources=(pay, sett), files_per_trigger=1, workspace=ws)
    assert_same_rows(alerts, con.sql(reconciliation_jobs.HIGH_RISK_ALERTS_SQL).df())


def test_outlet_bursts_join_late_records_across_days(spark, sf001, duck_factory):
    src = split_table(os.path.join(sf001, "withdrawal_settlements.parquet"), 3, seed=6)
    ws = fresh_workspace(spark, sf001)
    expected = duck_factory(sf001).sql(stream_jobs.OUTLET_BURSTS_SQL).df()
    for _ in range(2):  # the second call goes on from the checkpoint
        assert_same_rows(stream_jobs.outlet_bursts(spark, sf001, source=src, files_per_trigger=1, workspace=ws), expected)


def test_streams_without_any_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="panelspark-stream-src-")
    pq.write_table(pq.read_table(os.path.join(sf001, "withdrawal_settlements.parquet")).slice(0, 0), os.path.join(folder, "part-0.parquet"))
    for job in (stream_jobs.settlements_stream_monthly, stream_jobs.outlet_bursts):
        assert job(spark, sf001, source=folder, workspace=fresh_workspace(spark, sf001)).count() == 0


def plain_episodes(records):
    """Replay one month's records, given as (time, paid, withdrawn) in cents,
    of which the watch's start is one, and note when the alarm changes."""
    found, paid, withdrawn = [], 0, 0
    for at in sorted({r[0] for r in records}):
        paid += sum(p for t, p, _ in records if t == at)
        withdrawn += sum(w for t, _, w in records if t == at)
        if at < WATCH:
            continue
        pct = round(withdrawn / paid * 100, 2) if paid > 0 else None
        if pct is not None and pct < 92:
            if not found or found[-1][1] is not None:
                found.append([at, None, pct])
            found[-1][2] = min(found[-1][2], pct)
        elif found and found[-1][1] is None:
            found[-1][1] = at
    return [tuple(f) for f in found]


WATCH = datetime(2021, 1, 1)


def test_episodes_equal_a_replay(spark):
    draw = random.Random(9)
    rows, expected = [], {}
    for entity in range(120):
        records = [(WATCH, 0, 0)]
        for number in range(draw.randrange(9)):
            at, is_payment = WATCH + timedelta(days=draw.randrange(-3, 6)), draw.random() < 0.4
            cents = draw.choice([10_000, 10_000, 50_000, -10_000, 9_200, 9_199, 0])
            records.append((at, cents, 0) if is_payment else (at, 0, cents))
            rows += [("payment" if is_payment else "settlement", entity, 2020, 11, entity * 10 + number, cents / 100, at)] * (1 if is_payment else draw.choice([1, 2]))
        if len(records) > 1:
            expected[entity] = plain_episodes(records)
    got = {}
    for r in episodes.alert_episodes(spark.createDataFrame(rows, episodes.MOVEMENT_SCHEMA)).orderBy("entity_id", "started_at").collect():
        got.setdefault(r.entity_id, []).append((r.started_at, r.ended_at, r.lowest_pct))
    assert got == {entity: found for entity, found in expected.items() if found}


def test_open_episodes_are_the_alerts_and_batching_does_not_matter(spark, sf001):
    pay = split_table(os.path.join(sf001, "payment_batches.parquet"), 2, seed=7)
    sett = split_table(os.path.join(sf001, "withdrawal_settlements.parquet"), 3, seed=8)
    ws = fresh_workspace(spark, sf001)
    once = stream_jobs.alert_episodes(spark, sf001, workspace=fresh_workspace(spark, sf001)).toPandas()
    for _ in range(2):  # the second call goes on from the checkpoint
        assert_same_rows(stream_jobs.alert_episodes(spark, sf001, sources=(pay, sett), files_per_trigger=1, workspace=ws), once)
    key = ["entity_id", "ref_year", "ref_month"]
    alerts = stream_jobs.high_risk_alerts(spark, sf001, workspace=fresh_workspace(spark, sf001)).toPandas()
    watched = alerts[alerts.ref_year * 12 + alerts.ref_month + 2 <= 2024 * 12]
    still_open = once[once.ended_at.isna()]
    assert set(map(tuple, watched[key].to_numpy())) <= set(map(tuple, still_open[key].to_numpy())) <= set(map(tuple, alerts[key].to_numpy()))


def test_reconciliation_shuffles_only_what_it_adds_up(spark):
    rows = spark.createDataFrame([(1,)], "x int").selectExpr(*[f"CAST(null AS {c.split()[1]}) AS {c.split()[0]}" for c in stream_jobs._MOVEMENT_SCHEMA.split(", ")])
    plan = stream_jobs._reconcile_ledger(rows.repartition(2))._jdf.queryExecution().analyzed().toString()
    distinct = next(line for line in plan.splitlines() if "Deduplicate" in line or "Distinct" in line)
    below = plan.splitlines()[plan.splitlines().index(distinct) + 1]
    assert "amount" in below and "outlet_code" not in below


def test_tasks_of_daily_runs_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    rows = [(i, 1, f"AG-{i}", 1.0, 1, datetime(2023, 1, 1)) for i in range(95)]
    table = spark.createDataFrame(rows, "settlement_id long, entity_id long, outlet_code string, amount double, withdrawals int, settled_at timestamp")
    runs = bursts.daily_runs(table)
    assert runs.rdd.getNumPartitions() == 10 and runs.count() == 95

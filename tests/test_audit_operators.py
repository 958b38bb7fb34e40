"""Peers, allocation and rate levels on small made-up input."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from panelspark.operators import common, levels, outlet_counts, peers, similar_names
from panelspark.operators.allocation import allocate_settlements
from panelspark.plans import audit_jobs
from panelspark.plans.reconciliation_jobs import payments_monthly, settlements_monthly
from panelspark.sources import schemas

START = datetime(2023, 1, 1)


@pytest.mark.parametrize("cell,k", [(2_048, 5), (8, 5), (8, 1), (4, 40)])
def test_peers_equal_a_full_comparison(spark, monkeypatch, cell, k):
    monkeypatch.setattr(peers, "CELL_POINTS", cell)
    draw = np.random.default_rng(cell + k)
    x = np.vstack([draw.normal(size=(60, 2)) ** 3, np.tile([0.5, 0.5], (40, 1)), draw.integers(0, 3, (40, 2))]).astype(float)
    points = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "id long, a double, b double")
    got = {r.id: r.peers for r in peers.nearest_peers(points, ["a", "b"], lambda df, name: df, k).collect()}
    distance = np.round(np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2)), 9)
    np.fill_diagonal(distance, np.inf)
    assert [got[i] for i in range(len(x))] == [np.lexsort((np.arange(len(x)), row))[:k].tolist() for row in distance]


def test_few_points_are_all_peers(spark):
    keep = lambda df, name: df
    points = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 1.0)], "id long, a double")
    assert {r.id: r.peers for r in peers.nearest_peers(points, ["a"], keep).collect()} == {1: [3, 2], 2: [3, 1], 3: [1, 2]}
    assert peers.nearest_peers(points.where("id = 1"), ["a"], keep).count() == 0
    assert peers.nearest_peers(points.limit(0), ["a"], keep).count() == 0


def plain_allocation(batches, settlements):
    """Serve the settlements of one month one after another."""
    lines = []
    for rows in (batches, settlements):
        rows = [r for r in sorted(rows, key=lambda r: (r[1], r[0])) if r[2]]
        cut = -sum(cents for _, _, cents in rows if cents < 0)
        line = [[i, cents] for i, _, cents in rows if cents > 0]
        while cut and line:
            taken = min(cut, line[-1][1])
            line[-1][1], cut = line[-1][1] - taken, cut - taken
            if not line[-1][1]:
                line.pop()
        lines.append(line)
    left, right = lines
    found = []
    while left or right:
        cents = min(line[0][1] for line in lines if line)
        found.append((left[0][0] if left else None, right[0][0] if right else None, cents / 100))
        for line in lines:
            if line:
                line[0][1] -= cents
                if not line[0][1]:
                    line.pop(0)
    merged = {}
    for payment, settlement, amount in found:
        merged[payment, settlement] = round(merged.get((payment, settlement), 0) + amount, 2)
    return merged


def test_allocation_equals_a_plain_loop(spark):
    draw = random.Random(4)
    payments, settlements, expected = [], [], {}
    for entity in range(60):
        amounts = lambda: draw.choice([0, None, 100, 100, 250, 999, -150, -2_000 if draw.random() < 0.2 else 30])
        sides = [[(entity * 100 + i, START + timedelta(hours=draw.randrange(4)), amounts()) for i in range(draw.randrange(7))] for _ in range(2)]
        money = lambda cents: None if cents is None else cents / 100
        payments += [(i, entity, 2023, 1, "REGULAR", money(cents), 1, at) for i, at, cents in sides[0]]
        settlements += [(i, entity, "AG-1", "agency", 2023, 1, money(cents), 1, at, at, None) for i, at, cents in sides[1]]
        expected |= {(entity, *key): amount for key, amount in plain_allocation(*[[(i, at, cents or 0) for i, at, cents in side] for side in sides]).items()}
    tables = spark.createDataFrame(payments, schemas.PAYMENT_BATCHES), spark.createDataFrame(settlements + settlements[:40], schemas.WITHDRAWAL_SETTLEMENTS)
    got = allocate_settlements(*tables).collect()
    assert {(r.entity_id, r.payment_id, r.settlement_id): r.allocated for r in got} == expected and len(got) == len(expected)
    assert allocate_settlements(*[t.limit(0) for t in tables]).count() == 0


def best_levels(values, penalty):
    """All ways to cut a short series, by total, levels and places of the cuts."""
    n, found = len(values), []
    for count in range(n // 3 if n >= 3 else 1):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if n < 3 or min(map(len, parts)) >= 3:
                total = sum(sum(abs(2 * v - 2 * sorted(p)[len(p) // 2]) for v in p) for p in parts) + 2 * penalty * count
                found.append((total, count, cuts))
    return list(min(found)[2])


def test_levels_equal_all_ways_to_cut(spark):
    draw, rows, expected = random.Random(6), [], {}
    for entity in range(80):
        base, values = draw.choice([80, 95]), []
        for _ in range(draw.choice([1, 2, 3, 5, 6, 9, 12])):
            base = draw.choice([base] * 4 + [70, 99])
            values.append(base * 100 + draw.choice([0, 0, 5, 130, 700]))
        rows += [(entity, 2020 + m // 12, m % 12 + 1, v / 100) for m, v in enumerate(values)] + [(entity, 2022, 1, None)]
        edges = [0, *best_levels(values, 1_000), len(values)]
        expected[entity] = [(a // 12 + 2020, a % 12 + 1, b - a) for a, b in zip(edges, edges[1:])]
    draw.shuffle(rows)
    got = {}
    table = spark.createDataFrame(rows, "entity_id long, ref_year int, ref_month int, withdrawal_pct double")
    for r in levels.rate_levels(table, penalty=10.0).orderBy("entity_id", "level").collect():
        got.setdefault(r.entity_id, []).append((r.first_year, r.first_month, r.months))
    assert got == expected
    assert levels.rate_levels(table.limit(0)).count() == 0


def test_a_planted_shift_is_found_with_its_size(spark):
    rates = [97.0] * 8 + [80.0] + [97.5] * 4 + [88.25, 88.75] * 5
    rows = [(7, 2021 + m // 12, m % 12 + 1, rate) for m, rate in enumerate(rates)]
    got = levels.rate_levels(spark.createDataFrame(rows, "entity_id long, ref_year int, ref_month int, withdrawal_pct double")).collect()
    assert [tuple(r) for r in got] == [(7, 1, 2021, 1, 2022, 1, 13, 97.0, None), (7, 2, 2022, 2, 2022, 11, 10, 88.5, -8.5)]


def test_allocation_adds_up(spark, sf001):
    """Allocated amounts of a month add up to what was paid and withdrawn."""
    pieces = audit_jobs.settlement_allocation(spark, sf001).toPandas()
    for side, monthly, total in (("payment_id", payments_monthly, "paid"), ("settlement_id", settlements_monthly, "withdrawn")):
        sums = pieces[pieces[side].notna()].groupby(["entity_id", "ref_year", "ref_month"])["allocated"].sum().round(2)
        known = monthly(spark, sf001).toPandas().set_index(["entity_id", "ref_year", "ref_month"])[total].clip(lower=0)
        assert np.allclose(sums.reindex(known.index).fillna(0), known, atol=0.005)


def edits(a, b):
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_similar_names_equal_a_full_comparison(spark, distance):
    draw = random.Random(distance)
    names = {"".join(draw.choice("AÁB 語") for _ in range(draw.randrange(1, 8))).strip() for _ in range(200)}
    names = {" ".join(name.split()) for name in names} - {""}
    lines = [(7 + i % 3, f" {name.lower()}  ", state) for i, name in enumerate(sorted(names)) for state in ("AL", "SE")]
    lines += [(1, None, "AL"), (None, "A", "AL"), (1, "A", None), (1, "  ", "AL")]
    feed = spark.createDataFrame(lines * 2, "entity_id long, entity_name string, state string")
    got = similar_names.similar_names(similar_names.names_by_state(feed), distance).collect()
    expected = {(a, b, edits(a, b)) for a in names for b in names if a.encode() < b.encode() and edits(a, b) <= distance}
    for state in ("AL", "SE"):
        assert sorted((r.name_a, r.name_b, r.distance) for r in got if r.state == state) == sorted(expected)
    assert all(len(r.entity_ids_a) == 1 for r in got)


def test_shortened_names_are_not_broadcast(spark, tmp_path):
    names = [("AL", f"Vila {a}{b}", [7]) for a in "abc" for b in "xyz"]
    spark.createDataFrame(names, "state string, name string, entity_ids array<bigint>").write.parquet(str(tmp_path / "names"))
    pairs = similar_names.similar_names(spark.read.parquet(str(tmp_path / "names")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    generated = [line for line in plan.splitlines() if "SortMergeJoin" in line and "form" in line]
    assert generated and not any("BroadcastHashJoin" in line and "form" in line for line in plan.splitlines())
    assert pairs.count() == 9 * 8 // 2


def test_outlets_of_all_spans_and_of_a_later_month(spark):
    draw = random.Random(8)
    rows = [(2020 + m // 12, m % 12 + 1, f"AG-{draw.randrange(300 * (m + 1))}") for m in range(15) if m != 4 for _ in range(2_000)]
    table = spark.createDataFrame(rows, "ref_year int, ref_month int, outlet_code string")
    last = "ref_year = 2021 AND ref_month = 3"
    stored = outlet_counts.outlet_summaries(table.where(f"NOT ({last})"))
    later = [outlet_counts.outlet_summaries(part) for part in table.where(last).randomSplit([1.0, 1.0], seed=1)]
    got = outlet_counts.outlets_in_spans(stored.union(later[0]).union(later[1]).union(later[1])).collect()
    months = {(year, month) for year, month, _ in rows}
    assert len(got) == len(months) * (len(months) + 1) // 2
    exact = lambda r: len({o for year, month, o in rows if (r.first_year, r.first_month) <= (year, month) <= (r.last_year, r.last_month)})
    assert all(abs(r.outlets_approx - exact(r)) <= 0.02 * exact(r) for r in got)
    assert outlet_counts.outlets_in_spans(stored.limit(0)).count() == 0


def test_tasks_of_an_allocation_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    payments = spark.createDataFrame([(i, i, 2023, 1, 5.0, START) for i in range(100)], "payment_id long, entity_id long, ref_year int, ref_month int, paid_amount double, paid_at timestamp")
    settlements = spark.createDataFrame([(i, i, 2023, 1, 5.0, START) for i in range(100)], "settlement_id long, entity_id long, ref_year int, ref_month int, amount double, settled_at timestamp")
    found = allocate_settlements(payments, settlements)
    assert found.rdd.getNumPartitions() == 21
    assert {(r.payment_id, r.settlement_id, r.allocated) for r in found.collect()} == {(i, i, 5.0) for i in range(100)}

"""Forecasts that add up, against the equations they solve. All amounts are
made up."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators import forest, hierarchy
from panelspark.plans import model_jobs
from panelspark.sources.storage import Workspace

ENTITIES = [(1, "AL", 100.0), (2, "AL", 300.0), (3, "AL", 0.0), (4, "SE", 50.0), (5, "SE", -20.0), (6, None, 10.0), (7, None, 30.0), (8, "XX", 0.0)]


def levels_of(spark, entities, states, country):
    tables = (entities, "entity_id long, state string, base double"), (states, "state string, base double"), ([(country,)], "base double")
    rows = hierarchy.coherent_forecasts(*[spark.createDataFrame(*t) for t in tables]).collect()
    return {(r.level, r.state, r.entity_id): r.coherent for r in rows}


def test_coherent_values_have_the_least_weighted_change(spark):
    states = [("AL", 500.0), ("SE", 25.0), (None, 42.0), ("XX", 0.0)]
    got = levels_of(spark, ENTITIES, states, 700.0)
    # Least squares over the entities whose base is not 0.
    moving = [e for e in ENTITIES if e[2]]
    rows = [np.eye(len(moving))[i] for i in range(len(moving))]
    rows += [np.array([float(e[1] == state) for e in moving]) for state, _ in states[:3]] + [np.ones(len(moving))]
    base = np.array([e[2] for e in moving] + [b for _, b in states[:3]] + [700.0])
    weight = 1 / np.sqrt(np.abs(base))
    best = np.linalg.lstsq(np.array(rows) * weight[:, None], base * weight, rcond=None)[0]
    assert [got["entity", e[1], e[0]] for e in moving] == pytest.approx(best.tolist())
    assert got["entity", "AL", 3] == got["entity", "XX", 8] == got["state", "XX", None] == 0
    for state, _ in states:
        assert got["state", state, None] == pytest.approx(sum(v for (level, s, _), v in got.items() if level == "entity" and s == state))
    assert got["country", None, None] == pytest.approx(best.sum())


def test_values_that_add_up_stay(spark):
    got = levels_of(spark, ENTITIES, [("AL", 400.0), ("SE", 30.0), (None, 40.0), ("XX", 0.0)], 470.0)
    assert [got["entity", state, i] for i, state, _ in ENTITIES] == pytest.approx([base for _, _, base in ENTITIES])
    assert levels_of(spark, [], [], 5.0) == {}


def test_yearly_totals_are_carried_on(spark):
    totals = [("a", 2019, 100.0), ("a", 2020, 110.0), ("a", 2021, 120.0), ("a", 2023, 140.0), ("a", 2000, 9_999.0), ("b", 2021, 7.0)]
    table = spark.createDataFrame(totals, "key string, year int, total double")
    got = {r.key: r.base for r in hierarchy.carried_on(table, "key", hierarchy.F.lit(2024)).collect()}
    assert got == pytest.approx({"a": 150.0, "b": 7.0})


def test_forest_is_the_same_for_any_partitioning(spark):
    draw = np.random.default_rng(1)
    rows = [(i, *map(float, draw.normal(size=2)), float(draw.normal())) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, a double, b double, target double")
    runs = [forest.forest_forecast(table.repartition(n), table, ["a", "b"], trees=5, depth=4).orderBy("id").toPandas().predicted.tolist() for n in (1, 7)]
    assert runs[0] == runs[1]


def test_job_adds_up_and_reports_errors(spark, sf001):
    got = model_jobs.coherent_forecast(spark, sf001, trees=5).toPandas()
    entities, states = got[got.level == "entity"], got[got.level == "state"]
    country = got[got.level == "country"].coherent.item()
    assert entities.coherent.sum() == pytest.approx(country) and states.coherent.sum() == pytest.approx(country)
    assert set(got.year) == {2024} and got.notna().base.all()
    errors = spark.read.parquet(Workspace(spark, sf001).path(model_jobs.COHERENT_ERRORS_TABLE)).toPandas().set_index("level")
    assert set(errors.index) == {"entity", "state", "country"} and errors.forecasts["country"] == 1

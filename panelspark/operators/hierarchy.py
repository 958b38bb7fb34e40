"""Forecasts of entities, states and the country that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Years whose average change carries a yearly total on.
DRIFT_YEARS = 4


def share(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def carried_on(totals: DataFrame, key: str, year: Column) -> DataFrame:
    """``key, base``: each key's last yearly ``total``, moved on to ``year`` by
    the average change of its last ``DRIFT_YEARS`` years. Missing years count
    by their distance."""
    points = F.slice(F.sort_array(F.collect_list(F.struct("year", "total")), asc=False), 1, DRIFT_YEARS)
    last, first = F.element_at("points", 1), F.element_at("points", -1)
    drift = share(last.total - first.total, (last.year - first.year).cast("double"))
    return totals.groupBy(key).agg(points.alias("points")).select(key, (last.total + drift * (year - last.year)).alias("base"))


def coherent_forecasts(entities: DataFrame, states: DataFrame, country: DataFrame) -> DataFrame:
    """``level, state, entity_id, base, coherent`` from the base forecasts of
    ``entities`` (``entity_id, state, base``), ``states`` (``state, base``) and
    the ``country`` (one row, ``base``).

    Of all values that add up, ``coherent`` has the least sum of
    ``(coherent - base)**2 / abs(base)``. Within a state the entities then
    change by one factor ``t`` of ``abs(base)``, and all states bear the
    country's misfit ``m`` alike. This leaves one equation, solved from sums
    over states. A null state is a state of its own; a base of 0 stays 0."""
    key = F.struct("state").alias("key")  # so that null equals null in joins
    sums = entities.groupBy(key).agg(F.sum("base").alias("sum"), F.sum(F.abs("base")).alias("weight"))
    states = states.select(key, "base").join(sums, "key")
    size, own = F.abs("base"), F.col("weight")
    settled = F.col("sum") - own * share(F.col("sum") - F.col("base"), size + own)
    totals = states.agg(F.sum(settled).alias("settled"), F.sum(share(own * size, size + own)).alias("give"))
    misfit = country.select(F.col("base").alias("country")).join(F.broadcast(totals)).select("country", share(F.col("settled") - F.col("country"), F.abs("country") + F.col("give")).alias("m"))
    moved = states.join(F.broadcast(misfit.select("m"))).withColumn("t", -share(F.col("sum") - F.col("base") + F.col("m") * size, size + own))
    moved = moved.select("key", "t", "base", (F.col("sum") + own * F.col("t")).alias("coherent"))
    no_id, no_state = F.lit(None).cast("bigint").alias("entity_id"), F.lit(None).cast("string").alias("state")
    of_entities = entities.select("entity_id", key, "base").join(moved.select("key", "t"), "key")
    rows = of_entities.select(F.lit("entity").alias("level"), "key.state", "entity_id", "base", (F.col("base") + F.abs("base") * F.col("t")).alias("coherent"))
    rows = rows.unionByName(moved.select(F.lit("state").alias("level"), "key.state", no_id, "base", "coherent"))
    whole = moved.agg(F.sum("coherent").alias("coherent")).where(F.col("coherent").isNotNull())
    return rows.unionByName(whole.join(F.broadcast(country)).select(F.lit("country").alias("level"), no_state, no_id, "base", "coherent"))

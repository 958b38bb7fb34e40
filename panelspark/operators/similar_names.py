"""Names that differ by a typing error or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.feed import name_key


def names_by_state(feed: DataFrame) -> DataFrame:
    """``state, name, entity_ids``: every comparable name of a state with the
    codes that use it. Lines without a code, name or state are left out, and
    so are blank names."""
    # Each spelling is one row before its key is made, which runs in Python.
    # A test of the key would be pushed down to the lines, so blank names are
    # told by their text.
    lines = feed.select("state", "entity_id", "entity_name").dropna().where(F.col("entity_name").rlike(r"\S"))
    spellings = lines.groupBy("state", "entity_name").agg(F.collect_set("entity_id").alias("entity_ids"))
    keyed = spellings.select("state", name_key(F.col("entity_name")).alias("name"), "entity_ids")
    return keyed.groupBy("state", "name").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("entity_ids")))).alias("entity_ids"))


def shortened(name: Column, deletions: int) -> Column:
    """All texts that ``name`` becomes by leaving out up to so many characters."""
    without = lambda text: F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))
    found = step = F.array(name)
    for _ in range(deletions):
        step = F.array_distinct(F.flatten(F.transform(step, lambda text: F.when(text == "", F.array().cast("array<string>")).otherwise(without(text)))))
        found = F.concat(found, step)
    return F.array_distinct(found)


def similar_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of ``names`` of one state at most ``max_distance`` single-character
    changes apart, from the output of ``names_by_state``.

    If two names are so close, leaving out at most that many characters of each
    makes them equal. So names meet only where they share such a shortened
    form, and the exact distance is taken there. The number of forms grows with
    the length of a name to the power of ``max_distance``, so the forms are many
    times larger than the table of names by whose size Spark would choose to
    broadcast them. The hint has them sorted and merged instead."""
    forms = names.select("state", "name", F.explode(shortened(F.col("name"), max_distance)).alias("form")).select("state", "name", F.xxhash64("form").alias("form"))
    other = forms.select("state", F.col("name").alias("name_b"), "form")
    pairs = forms.withColumnRenamed("name", "name_a").hint("merge").join(other, ["state", "form"]).where("name_a < name_b").select("state", "name_a", "name_b").distinct()
    distance = F.levenshtein("name_a", "name_b").cast("int")
    near = pairs.withColumn("distance", distance).where(F.col("distance") <= max_distance)
    ids = lambda side: names.select("state", F.col("name").alias(f"name_{side}"), F.col("entity_ids").alias(f"entity_ids_{side}"))
    return near.join(ids("a"), ["state", "name_a"]).join(ids("b"), ["state", "name_b"]).select("state", "name_a", "name_b", "distance", "entity_ids_a", "entity_ids_b")

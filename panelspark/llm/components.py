"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: for every node of ``links`` (bigint columns ``a``
    and ``b``) the smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of passes grows with the logarithm of the longest chain, every pass is a
    grouping and a join over the links, and hubs cost no more than their
    links. Rows with a null and links of a node to itself are ignored."""
    links = stored(_directed(links.select("a", "b")), "links")
    while True:
        large = _star(links.union(links.select("b", "a")), F.col("b") > F.col("a"))
        small = stored(_directed(_star(large, F.lit(True))), "links")
        same = small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty()
        links = small
        if same:
            # Every link now points from a node to the smallest of its component.
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, wanted) -> DataFrame:
    """Link the ``wanted`` neighbours of each node ``a``, and ``a`` itself, to
    the smallest among ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.where(wanted).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()

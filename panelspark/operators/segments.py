"""Segmentation of entities: k-means on standardised features with k chosen
by mean Euclidean silhouette."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions import r2, r4
from panelspark.operators import kmeans, silhouette
from panelspark.operators.features import SEGMENT_FEATURES, fill_zero, standardize
from panelspark.operators.panel import latest_year_rows


@dataclass
class Segmentation:
    rows: DataFrame  # input rows with ``cluster``
    k: int
    silhouette: float


def attach_profile(latest: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join of latest-year rows to the per-entity withdrawal profile;
    entities without monthly rows keep null profile columns."""
    return latest.join(profile.select("entity_id", "avg_withdrawal_pct", "avg_gap"), "entity_id", "left")


def segment_inputs(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Latest-year panel rows with each entity's withdrawal profile
    (avg_withdrawal_pct, avg_gap), features zero-filled."""
    return fill_zero(attach_profile(latest_year_rows(panel), profile), SEGMENT_FEATURES)


def standardized_points(rows: DataFrame, features: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """(entity_id, z_ columns) of the segmentation features."""
    z = standardize(rows.select("entity_id", *features), features)
    return z.select("entity_id", *[f"z_{c}" for c in features])


def choose_k(
    rows: DataFrame,
    ks: Sequence[int] = (3, 4, 5, 6),
    restarts: int = 20,
    seed: int = 42,
    features: Sequence[str] = SEGMENT_FEATURES,
) -> Segmentation:
    """Fit every k below the number of rows, score each by the exact mean
    silhouette and keep the best; the smaller k wins ties. ``rows`` should be
    a stored table, since fits and result both read it."""
    z = standardized_points(rows, features)
    points = kmeans.feature_points(z, "entity_id", [f"z_{c}" for c in features]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = points.count()
        ks = sorted(k for k in ks if k < n)
        if not ks:
            raise ValueError("no k below the number of rows")
        labelled = points
        for k, model in kmeans.fit_kmeans(points, ks, restarts, seed).items():
            labelled = model.transform(labelled, f"k{k}")
        labels = F.array(*[f"k{k}" for k in ks]).alias("labels")
        scores = silhouette.mean_silhouettes(labelled.select(F.col("entity_id").alias("id"), "features", labels))
        best = max(range(len(ks)), key=lambda i: (scores[i], -i))
        clusters = labelled.select("entity_id", F.col(f"k{ks[best]}").alias("cluster"))
        return Segmentation(rows=rows.join(clusters, "entity_id"), k=ks[best], silhouette=scores[best])
    finally:
        points.unpersist()


def cluster_profile(segments: DataFrame, features: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """r2 of the mean of each (zero-filled, unscaled) feature per cluster."""
    return segments.groupBy("cluster").agg(*[r2(F.avg(c)).alias(c) for c in features])


def clustering_record(seg: Segmentation, features: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """One row: algorithm, k, r4 silhouette and the nested cluster profile,
    ordered by amount descending (ties by cluster)."""
    prof = cluster_profile(seg.rows, features)
    item = F.struct(F.col("cluster").cast("int").alias("cluster"), *[F.col(c) for c in features])

    def order(left, right):
        return (
            F.when(left["amount"] > right["amount"], F.lit(-1))
            .when(left["amount"] < right["amount"], F.lit(1))
            .when(left["cluster"] < right["cluster"], F.lit(-1))
            .when(left["cluster"] > right["cluster"], F.lit(1))
            .otherwise(F.lit(0))
        )

    return prof.agg(F.array_sort(F.collect_list(item), order).alias("cluster_profile")).select(
        F.lit("kmeans").alias("algorithm"),
        F.lit(int(seg.k)).cast("int").alias("clusters"),
        r4(F.lit(float(seg.silhouette))).alias("silhouette_score"),
        "cluster_profile",
    )

"""Model operators: formulas on tiny inputs, laws and planted structure."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators import anomalies as anom
from panelspark.operators import features as feat
from panelspark.operators import forest, isolation, kmeans, segments, silhouette
from panelspark.operators.quantiles import exact_quantile
from panelspark.plans import model_jobs
from tests.conftest import data_dir


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "id long, x double, c double")
    got = {r.id: (r.z_x, r.z_c) for r in feat.standardize(df, ["x", "c"]).collect()}
    assert got[1][0] == pytest.approx(-1.2247, abs=1e-4)
    assert got[2][0] == pytest.approx(0.0)
    assert got[3][0] == pytest.approx(1.2247, abs=1e-4)
    assert {v[1] for v in got.values()} == {0.0}  # a constant feature gives 0


def test_regression_metrics_formula(spark):
    df = spark.createDataFrame([(2023, 1.0, 1.0), (2023, 2.0, 2.0), (2023, 3.0, 4.0)],
                               "year int, target double, predicted double")
    r = forest.regression_metrics(df).first()
    assert (r.r2, r.mae, r.rows_tested, r.test_year) == (0.5, 0.33, 3, 2023)
    const = spark.createDataFrame([(2023, 2.0, 2.0), (2023, 2.0, 3.0)], "year int, target double, predicted double")
    assert forest.regression_metrics(const).first().r2 == 0.0


def _five_points(spark):
    rows = [(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [4.0]), (4, 1, [6.0]), (5, 2, [20.0])]
    return spark.createDataFrame(rows, "id long, cluster int, features array<double>")


def test_silhouette_exact_matches_hand_values(spark):
    pts = _five_points(spark)
    per = {r.id: r.silhouette for r in silhouette.point_scores(silhouette.one_labelling(pts)).collect()}
    assert [round(per[i], 4) for i in range(1, 6)] == [0.8, 0.75, 0.4286, 0.6364, 0.0]
    assert silhouette.silhouette_exact(pts).first().silhouette == pytest.approx(0.5230, abs=1e-4)


def test_distances_count_for_both_blocks(spark):
    rng = np.random.default_rng(4)
    q, x = rng.normal(size=(300, 3)), rng.normal(size=(520, 3)) * 50
    x[7], x[8] = q[0], q[0] + 1e-7
    q_member, x_member = np.eye(2)[rng.integers(0, 2, 300)], np.eye(4)[rng.integers(0, 4, 520)]
    distance = np.sqrt(((q[:, None] - x[None]) ** 2).sum(axis=2))
    of_q, of_x = silhouette._distance_sums(q, x, q_member, x_member)
    assert np.allclose(of_q, distance @ x_member, rtol=1e-12)
    assert np.allclose(of_x, distance.T @ q_member, rtol=1e-12)
    assert silhouette._distance_sums(q[:1], x[7:9], q_member[:1], x_member[7:9])[0].sum() == pytest.approx(np.sqrt(3) * 1e-7)


def test_silhouette_needs_two_clusters(spark):
    pts = _five_points(spark).withColumn("cluster", F.lit(0))
    assert silhouette.silhouette_exact(pts).count() == 0
    assert silhouette.silhouette_estimate(pts).count() == 0


def test_silhouette_does_not_depend_on_the_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 3), rng.normal(size=3).tolist()) for i in range(300)]
    pts = spark.createDataFrame(rows, "id long, cluster int, features array<double>")
    whole = silhouette.silhouette_exact(pts).first().silhouette
    monkeypatch.setattr(silhouette, "BLOCK_POINTS", 70)
    blocked = silhouette.silhouette_exact(pts).first().silhouette
    assert blocked == pytest.approx(whole, abs=1e-9)


def test_silhouette_estimate_is_close_to_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 4), (rng.normal(size=2) + (i % 4) * 1.5).tolist()) for i in range(6000)]
    pts = spark.createDataFrame(rows, "id long, cluster int, features array<double>")
    exact = silhouette.silhouette_exact(pts).first().silhouette
    est = silhouette.silhouette_estimate(pts).first()
    assert est.points == 6000
    assert abs(est.silhouette_estimate - exact) <= 0.02


def test_segmentation_finds_four_planted_groups(spark):
    rng = np.random.default_rng(7)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    points = [(i, i % 4, *(centers[i % 4] + rng.normal(scale=0.3, size=2)).tolist()) for i in range(200)]
    df = spark.createDataFrame(points, "entity_id long, group int, a double, b double")
    found = segments.choose_k(df, restarts=5, features=["a", "b"])
    assert found.k == 4 and found.silhouette > 0.9
    rows = found.rows.collect()
    assert len(rows) == 200
    assert len({(r.group, r.cluster) for r in rows}) == 4  # each planted group is exactly one cluster


def test_segmentation_takes_only_k_below_the_number_of_rows(spark):
    df = spark.createDataFrame([(i, float(i * i)) for i in range(4)], "entity_id long, a double")
    assert segments.choose_k(df, restarts=2, features=["a"]).k == 3
    with pytest.raises(ValueError):
        segments.choose_k(df.limit(3), restarts=2, features=["a"])


def test_kmeans_laws_nearest_mean_and_all_used(spark):
    rng = np.random.default_rng(11)
    rows = [(i, *rng.normal(size=3).tolist()) for i in range(150)]
    df = kmeans.feature_points(spark.createDataFrame(rows, "id long, a double, b double, c double"), "id", ["a", "b", "c"])
    model = kmeans.fit_kmeans(df, [5], restarts=3)[5]
    out = kmeans.distances_to_mean(model.transform(df), "id", 3).join(df, "id").collect()
    assert {r.cluster for r in out} == set(range(5))
    means = np.array([np.mean([r.features for r in out if r.cluster == c], axis=0) for c in range(5)])
    for r in out:
        d = np.sqrt(((means - np.array(r.features)) ** 2).sum(axis=1))
        assert d.argmin() == r.cluster and d.min() == pytest.approx(r.distance)


def _cloud_with_outliers(spark, parts):
    rng = np.random.default_rng(13)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(2000, 2)))]
    far = [(10_000 + j, 25.0 + j, -30.0 - j) for j in range(20)]
    return spark.createDataFrame(rows + far, "id long, a double, b double").repartition(parts)


@pytest.mark.parametrize("parts", [1, 7])
def test_isolation_forest_ranks_far_points_lowest(spark, parts):
    df = _cloud_with_outliers(spark, parts)
    scored = anom.isolation_scores(df, ["id"], ["a", "b"]).collect()
    lowest = sorted(scored, key=lambda r: r.raw_score)[:20]
    assert {r.id for r in lowest} == set(range(10_000, 10_020))
    assert all(-1.0 <= r.raw_score < 0.0 for r in scored)


def test_isolation_scores_do_not_depend_on_partitioning(spark):
    a = {r.id: r.raw_score for r in anom.isolation_scores(_cloud_with_outliers(spark, 1), ["id"], ["a", "b"]).collect()}
    b = {r.id: r.raw_score for r in anom.isolation_scores(_cloud_with_outliers(spark, 5), ["id"], ["a", "b"]).collect()}
    assert a == pytest.approx(b)


def test_exact_cut_on_2448_scores(spark):
    df = spark.createDataFrame([(float(i),) for i in range(2448)], "raw_score double")
    cut = anom.score_cut(df, exact=True)
    assert cut == pytest.approx(73.41)
    assert anom.flag_below(df, cut).count() == 74


def test_exact_quantile_by_selection_matches_numpy(spark):
    rng = np.random.default_rng(17)
    vals = rng.normal(size=50_000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    for q in (0.0, 0.03, 0.5, 0.999, 1.0):
        got = exact_quantile(df, "v", q, max_collect=500, accuracy=200)
        assert got == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


def test_forecast_ignores_test_targets(spark):
    rows = []
    rng = np.random.default_rng(19)
    for e in range(30):
        for y in range(2010, 2016):
            rows.append((e, y, float(rng.integers(100, 200)), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    cols = "entity_id long, year int, target double, lag_amount_1 double, lag_amount_2 double, " \
           "lag_recipients_1 double, lag_benefit_1 double, lag_growth_1 double, x double"
    df = spark.createDataFrame(rows, cols)
    train = df.where(F.col("year") < 2015)
    test = df.where(F.col("year") == 2015)
    a = forest.forest_forecast(train, test, feat.FORECAST_FEATURES, trees=10).orderBy("entity_id").collect()
    b = forest.forest_forecast(train, test.withColumn("target", F.lit(-1.0)), feat.FORECAST_FEATURES,
                               trees=10).orderBy("entity_id").collect()
    assert [r.predicted for r in a] == [r.predicted for r in b]
    lo, hi = train.agg(F.min("target"), F.max("target")).first()
    assert all(lo <= r.predicted <= hi for r in a)


def test_one_pass_silhouettes_equal_separate_ones(spark):
    rng = np.random.default_rng(23)
    rows = []
    for i in range(240):
        x = rng.normal(size=2).tolist()
        rows.append((i, x, [i % 2, i % 3, int(x[0] > 0) + 2 * int(x[1] > 0)]))
    df = spark.createDataFrame(rows, "id long, features array<double>, labels array<int>")
    means = silhouette.mean_silhouettes(df)
    for s in range(3):
        one = df.select("id", F.col("labels")[s].alias("cluster"), "features")
        assert means[s] == pytest.approx(silhouette.silhouette_exact(one).first().silhouette, abs=1e-9)


def test_all_kmeans_restarts_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(12)
    rows = [(i, (rng.normal(size=2) + 6 * np.array([i % 2, i % 3])).tolist()) for i in range(400)] + [(400, [90.0, 90.0])]
    points = spark.createDataFrame(rows, "id long, features array<double>")
    monkeypatch.setattr(kmeans, "POINTS_PER_PARTITION", 100)
    tag = "kmeans passes"
    spark.sparkContext.setJobGroup(tag, tag)
    try:
        fits = kmeans.fit_kmeans(points, [3, 7], restarts=20)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(tag))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 100
    assert np.array_equal(fits[7].values, kmeans.fit_kmeans(points.repartition(5), [3, 7], restarts=20)[7].values)
    sizes = fits[7].transform(points).groupBy("cluster").count().orderBy("count").collect()
    assert len(sizes) == 7 and sizes[0]["count"] == 1


def test_kmeans_fit_k_distance_is_to_the_cluster_mean(spark, sf001):
    from panelspark.plans import model_jobs

    out = model_jobs.kmeans_fit_k(spark, sf001, k=3)
    z = model_jobs.segment_features_standardized(spark, sf001)
    zc = [c for c in z.columns if c.startswith("z_")]
    pdf = out.join(z, "entity_id").toPandas()
    assert set(pdf["cluster"]) == {0, 1, 2}
    means = pdf.groupby("cluster")[zc].mean()
    for _, row in pdf.iterrows():
        x = row[zc].to_numpy(dtype=float)
        d = np.sqrt(((means.to_numpy() - x) ** 2).sum(axis=1))
        assert d[int(row["cluster"])] == pytest.approx(row["distance"], abs=1e-9)
        assert d[int(row["cluster"])] <= d.min() + 1e-9


def test_next_year_forecast_uses_each_entitys_latest_rows(spark):
    rows = [(e, f"n{e}", y, 100.0 * e + y - 2015, 10.0, 5.0, 1.0) for e in range(1, 9) for y in range(2015, 2021)]
    rows += [(20, "stopped", 2017, 101.0, 10.0, 5.0, 1.0), (20, "stopped", 2018, 102.0, 10.0, 5.0, 1.0)]
    rows += [(21, "new", 2020, 50.0, 10.0, 5.0, None)]
    panel = spark.createDataFrame(
        rows, "entity_id long, entity_name string, year int, amount double, recipients double, avg_benefit double, amount_growth_pct double"
    )
    got = {r.entity_id: r for r in model_jobs.next_year_predictions(panel, trees=10).collect()}
    assert len(got) == 10 and {r.year for r in got.values()} == {2021}
    assert (got[3].lag_amount_1, got[3].lag_amount_2) == (305.0, 304.0)
    assert (got[20].entity_name, got[20].lag_amount_1, got[20].lag_amount_2) == ("stopped", 102.0, 101.0)
    assert got[21].lag_amount_2 is None and got[21].predicted is None
    assert all(102.0 <= r.predicted <= 805.0 for e, r in got.items() if e != 21)


@pytest.mark.parametrize("job", [model_jobs.isolation_scores, model_jobs.settlement_anomalies])
def test_scoring_reads_a_stored_table_instead_of_the_raw_ones(spark, monkeypatch, job):
    read, score = [], anom.isolation_scores

    def spy(rows, *args):
        read.extend(rows.inputFiles())
        return score(rows, *args)

    monkeypatch.setattr(anom, "isolation_scores", spy)
    assert job(spark, data_dir("sf0.001")).count() > 0
    assert read and not [f for f in read if data_dir("sf0.001") in f]


def test_forest_grows_over_blocks_of_rows(spark, monkeypatch):
    """The rows are split into blocks, and the trees still find the best cuts."""
    monkeypatch.setattr(forest, "BLOCK_ROWS", 700)
    monkeypatch.setattr(forest, "STEP", 200)
    table = spark.range(2_000).selectExpr("id", "double(id % 40) a", "double(id % 7) b", "if(id % 40 < 13, 5D, 9D) + if(id % 7 = 6, 1D, 0D) target")
    model = forest.fit_forest(table.select("target", "a", "b"), trees=12, depth=3, min_leaf=2, seed=1, max_bins=64)
    assert set(model.bounds[0][model.cut[:, 0]]) == {12.5} and (model.feature[:, 0] == 0).all()
    rows = forest.forest_forecast(table, table, ["a", "b"], trees=12, depth=3, max_bins=64).collect()
    assert len(rows) == 2_000 and all(r.predicted == r.target for r in rows)


def test_few_blocks_are_held_by_several_executors(spark, monkeypatch):
    held = []
    keep = forest.RDD.persist
    monkeypatch.setattr(forest.RDD, "persist", lambda rdd, level: held.append(level.replication) or keep(rdd, level))
    table = spark.range(1500).select(F.col("id").cast("double").alias("target"), (F.col("id") % 50).cast("double").alias("a"))
    for rows in (2000, 100):  # one block, and fifteen
        monkeypatch.setattr(forest, "BLOCK_ROWS", rows)
        forest.fit_forest(table, trees=2, depth=1, min_leaf=2, seed=1, max_bins=8)
    assert held == [1, forest.HOLDERS, 1, 1]


def test_best_splits_equal_trying_every_cut():
    draw = np.random.default_rng(5)
    x, y, node = draw.integers(0, 6, (300, 3)).astype(np.uint8), draw.normal(size=300), draw.integers(0, 2, 300)
    sums = np.array([[[[(w * (node == n) * (column == b)).sum() for b in range(6)] for n in range(2)] for w in (np.ones(300), y)] for column in x.T])
    feature, cut, left, whole = forest._best_splits(sums, 2)
    for n in range(2):
        error = lambda f, c: sum(((side - side.mean()) ** 2).sum() for side in (y[(node == n) & (x[:, f] <= c)], y[(node == n) & (x[:, f] > c)]))
        best = min((error(f, c), f, c) for f in range(3) for c in range(5))
        assert (feature[n], cut[n]) == best[1:] and left[0, n] == ((node == n) & (x[:, feature[n]] <= cut[n])).sum()


def test_a_step_of_distances_holds_points_of_the_same_clusters():
    member = np.random.default_rng(5).integers(0, 2, size=(2_000, 2)).astype(float)
    order, steps = silhouette._steps(member)
    assert sorted(order) == list(range(2_000)) and [0, *(end for _, end in steps)] == [*(begin for begin, _ in steps), 2_000]
    assert all(end - begin <= silhouette.STEP and np.ptp(member[order][begin:end], axis=0).max() == 0 for begin, end in steps)


def test_a_point_between_equal_centres_counts_once():
    x = np.array([[0.0], [1.0], [9.0]])
    sums, cost = kmeans._cluster_sums(x, np.array([[[1.0], [1.0], [9.0]], [[0.0], [5.0], [9.0]]]))
    assert sums.tolist() == [[[1.0, 2.0], [0.0, 0.0], [9.0, 1.0]], [[1.0, 2.0], [0.0, 0.0], [9.0, 1.0]]]
    assert cost.tolist() == [1.0, 1.0]


def test_rows_wait_in_their_leaf_while_others_go_on():
    # The root sends rows below 0 to a leaf and the others to one more split.
    tree = pd.DataFrame({
        "tree": 0, "node": range(5), "feature": [0, -1, 1, -1, -1], "threshold": [0.0, 0.0, 5.0, 0.0, 0.0],
        "left": [1, -1, 3, -1, -1], "right": [2, -1, 4, -1, -1], "size": [4, 1, 3, 1, 2], "depth": [0, 1, 1, 2, 2],
    })
    grown = isolation.Forest(pd.concat([tree, tree.assign(tree=1)]), 4)
    assert grown.children.tolist()[:10] == [1, 2, 1, 1, 3, 4, 3, 3, 4, 4]
    assert grown.path_lengths(np.array([[-1.0, 9.0], [0.0, 4.0], [1.0, 5.0]])).tolist() == [1.0, 2.0, 3.0]


def test_node_sums_count_only_rows_of_growing_nodes():
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 4, size=(500, 2)).astype(np.uint8), rng.normal(size=500)
    split = np.array([0]), np.array([1], np.uint8)
    sums = [forest._node_sums(x, y, split, 1, np.array(growing), 4, np.random.default_rng(7)) for growing in ([0, 1], [1])]
    assert np.array_equal(sums[0][:, :, 1:], sums[1]) and sums[0][0, 0].sum() == 500
    assert sums[0][0, 0, 0, 2:].sum() == sums[0][0, 0, 1, :2].sum() == 0
    whole = forest._node_sums(x, y, (split[0][:0], split[1][:0]), 0, np.array([0]), 4, np.random.default_rng(7))
    assert sums[0].sum(axis=2) == pytest.approx(whole[:, :, 0])
    place = forest._descend(x.ravel(), np.array([6, 20]), *split, 1)
    assert place.tolist() == [1 + (x[3, 0] > 1), 1 + (x[10, 0] > 1)]

"""Clustering and statistics by their laws, and fixed-label reports exactly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from perpscope import jobs
from perpscope.operators import clustering as M


@pytest.fixture(scope="module")
def standardized(spark, sf01):
    return M.standardize(M.cluster_features(jobs.profiles_of(spark, sf01))).cache()


def test_standardized_features_have_zero_mean_unit_variance(standardized):
    x = standardized.toPandas()[M.FEATURES].to_numpy()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    var = x.var(axis=0)
    assert np.all(np.isclose(var, 1) | np.isclose(var, 0))


def test_kmeans_labels_are_nearest_cluster_means(standardized):
    labels = M.cluster_traders(standardized).toPandas()
    x = standardized.toPandas().merge(labels, on="user_address")
    assert labels.groupby("cluster").size().sum() == len(x)
    assert (labels.groupby("cluster")["cluster_size"].first() == labels.groupby("cluster").size()).all()
    pts = x[M.FEATURES].to_numpy()
    means = {c: pts[x["cluster"].to_numpy() == c].mean(axis=0) for c in sorted(x["cluster"].unique())}
    for p, c in zip(pts, x["cluster"]):
        own = ((p - means[c]) ** 2).sum()
        assert all(own <= ((p - m) ** 2).sum() + 1e-9 for m in means.values())
    again = M.cluster_traders(standardized).toPandas()
    assert labels.sort_values("user_address")["cluster"].tolist() == again.sort_values("user_address")["cluster"].tolist()


def test_elbow_inertia_bounds(spark, standardized):
    rows = M.elbow(standardized, restarts=2).collect()
    n = standardized.count()
    assert [r.k for r in rows] == list(range(2, min(10, n // 10 + 2)))
    assert all(0 <= r.inertia <= n * len(M.FEATURES) + 1e-6 for r in rows)


def test_few_traders_are_clustered_in_one_task(spark):
    points = [(f"w{i}", *[float(i // 10 * 9 + i * f % 7) for f in range(1, 6)]) for i in range(40)]
    x = spark.createDataFrame(points, ["user_address", *M.FEATURES]).coalesce(1)
    spark.sparkContext.setJobGroup("k-means", "restarts of k-means")
    try:
        best = M.best_kmeans(x, [2, 4], restarts=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert best[4][1] < best[2][1]
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup("k-means") for s in seen.getJobInfo(j).stageIds]
    assert len(stages) > 10 and {s.numTasks for s in stages if s} == {1}


def test_pca_matches_numpy(standardized):
    got = M.project_2d(standardized).toPandas()
    x = standardized.toPandas().set_index("user_address").loc[got["user_address"], M.FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert got["var_ratio_1"].iloc[0] == pytest.approx(vals[order[0]] / vals.sum(), rel=1e-6)
    proj = x @ vecs[:, order[0]]
    assert np.allclose(np.abs(got["pc1"].to_numpy()), np.abs(proj), atol=1e-6)


def test_correlations_symmetric_with_unit_diagonal(spark, sf01):
    c = M.metric_correlations(jobs.profiles_of(spark, sf01)).toPandas()
    assert len(c) == 64
    m = c.pivot(index="metric_a", columns="metric_b", values="corr")
    assert np.allclose(m.to_numpy(), m.to_numpy().T, equal_nan=True)
    diag = np.diag(m.to_numpy())
    assert np.all(np.isnan(diag) | np.isclose(diag, 1.0))


def test_box_stats_on_fixed_labels(spark):
    labels = spark.createDataFrame([(f"0x{i}", i % 2) for i in range(9)], "user_address string, cluster int")
    prof = spark.createDataFrame([(f"0x{i}", float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 900000])],
                                 "user_address string, net_pnl double")
    got = {r.cluster: r for r in M.cluster_pnl_box(labels, prof).collect()}
    v0 = np.array([0.001, 0.003, 0.005, 0.007, 50.0])
    q1, med, q3 = np.percentile(v0, [25, 50, 75])
    assert got[0].median == pytest.approx(med) and got[0].q1 == pytest.approx(q1) and got[0].q3 == pytest.approx(q3)
    assert got[0].outliers == 1 and got[0].whisker_hi == pytest.approx(0.007)


def _profiles(spark, rows):
    """Made-up profiles: volume, fills, maker share, win rate, edge, net PnL, Sharpe and fees per trader."""
    return spark.createDataFrame([(f"w{i}", *map(float, r[:2]), *r[2:]) for i, r in enumerate(rows)],
                                 "user_address string, total_volume double, total_fills double, maker_pct double, win_rate double, "
                                 "mtm_tv double, net_pnl double, sharpe_ratio double, fees_paid double")


def test_features_of_eligible_traders(spark):
    rows = [(20000, 10, 0.25, 0.5, 0.002, -3.0, 1.0, 1.0), (10000, 10, 0.25, 0.5, 0.002, 1.0, 1.0, 1.0),       # volume not above 10000
            (20000, 9, 0.25, 0.5, 0.002, 1.0, 1.0, 1.0), (20000, 10, 0.25, None, 0.002, 1.0, 1.0, 1.0),         # too few fills, no win rate
            (10000.5, 11, None, 1.0, float("inf"), float("nan"), 1.0, 1.0)]
    got = {r.user_address: tuple(r)[1:] for r in M.cluster_features(_profiles(spark, rows)).collect()}
    assert got == {"w0": pytest.approx((9.903487552536127, 0.25, 0.5, 20.0, -3.0)), "w4": pytest.approx((9.21039037, 0, 1, 0, 0))}


def test_cluster_profiles_of_known_labels(spark):
    prof = _profiles(spark, [(100, 1, 0.5, 0.2, 0.001, 10.0, 0.0, 0.0), (300, 1, 1.0, 0.6, 0.003, -4.0, 0.0, 0.0), (7, 1, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0)])
    labels = spark.createDataFrame([("w0", 0), ("w1", 0), ("w2", 1)], "user_address string, cluster int")
    got = {r.cluster: tuple(r)[1:] for r in M.cluster_profiles(labels, prof).collect()}
    assert got == {0: pytest.approx((2, 200, 3, 6, 75, 40, 20, 50)), 1: pytest.approx((1, 7, 0, 0, 0, 100, 0, 0))}


def test_names_change_exactly_at_their_thresholds(spark):
    cases = [((80.1, 9.9, 5000, 0, 0), "MARKET MAKERS"), ((80.0, 10.1, 1000.1, 0, 0), "SKILLED DIRECTIONAL"),
             ((90.0, 10.0, 5000, 0, 0), "MIXED/RETAIL"), ((0.0, 10.1, 1000.0, 55.1, 50.1), "CONSISTENT WINNERS"),
             ((0.0, 0.0, -500.1, 99, 99), "LOSING TRADERS"), ((0.0, 0.0, -500.0, 55.1, 50.1), "CONSISTENT WINNERS"),
             ((0.0, 0.0, 0.0, 55.0, 99), "MIXED/RETAIL"), ((0.0, 0.0, 0.0, 99, 50.0), "MIXED/RETAIL"),
             ((80.1, -9.9, 0, 0, 0), "MARKET MAKERS"), ((None, None, None, None, None), "MIXED/RETAIL")]
    rows = [(i, *[None if v is None else float(v) for v in values]) for i, (values, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "cluster int, avg_maker_pct double, avg_edge_bps double, avg_pnl double, avg_win_rate double, profitable_pct double")
    assert dict(M.interpret_clusters(df).collect()) == {i: name for i, (_, name) in enumerate(cases)}


def test_correlations_match_numpy(spark):
    random = np.random.default_rng(1)
    values = random.normal(size=(30, 8)) @ random.normal(size=(8, 8)) + [1e6, 1e3, 0, 0, 0, 0, 0, 0]
    values[:, 7] = 5.0                                                               # constant fees
    got = {(r.metric_a, r.metric_b): r["corr"] for r in M.metric_correlations(_profiles(spark, values.tolist())).collect()}
    columns = dict(zip(["volume", "fills", "maker_pct", "win_rate", "edge", "pnl", "sharpe", "fees"], values.T))
    for a, b in got:
        expected = None if "fees" in (a, b) else np.corrcoef(columns[a], columns[b])[0, 1]
        assert got[a, b] == (expected if expected is None else pytest.approx(expected, abs=1e-9))
    assert len(got) == 64 and M.metric_correlations(_profiles(spark, values[:10].tolist())).isEmpty()


def test_many_traders_share_a_kmeans_task(spark):
    values = [F.rand(i).alias(c) for i, c in enumerate(M.FEATURES)]
    x = spark.range(0, 60_000, 1, 1).select(F.col("id").cast("string").alias("user_address"), *values)
    spark.sparkContext.setJobGroup("many traders", "k-means on many traders")
    try:
        M.best_kmeans(x, [2], restarts=1, max_iter=3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("many traders") for s in tracker.getJobInfo(job).stageIds}
    assert {info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks} == {1}

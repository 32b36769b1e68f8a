"""Trader clustering and metric statistics with MLlib.

Features come from profiles (one row per trader).  Standardization uses a
one-row aggregate of means and population deviations; k-means and PCA are
MLlib's distributed implementations, so no feature matrix is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.functions.quantiles import exact_quantiles
from perpscope.session import materialize

FEATURES = ["log_volume", "maker_pct", "win_rate", "edge_bps", "net_pnl"]
METRICS = ["fills", "volume", "pnl", "maker_pct", "win_rate", "edge", "sharpe", "fees"]
TRADERS_PER_TASK = 500_000     # 20 MB of vectors
RUNS_AT_ONCE = 8


def _finite_or_zero(c: Column) -> Column:
    bad = c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def cluster_features(p: DataFrame, min_volume: float = 10000, min_fills: int = 10) -> DataFrame:
    """Per eligible trader: log volume, maker share, win rate, edge (bps)
    and net PnL as doubles, with NaN, infinities and NULL set to 0."""
    f = p.filter((F.col("total_volume") > min_volume) & (F.col("total_fills") >= min_fills)
                 & F.col("win_rate").isNotNull())
    raw = {
        "log_volume": F.log(F.col("total_volume").cast("double")),
        "maker_pct": F.col("maker_pct").cast("double"),
        "win_rate": F.col("win_rate").cast("double"),
        "edge_bps": F.col("mtm_tv").cast("double") * F.lit(10000.0),
        "net_pnl": F.col("net_pnl").cast("double"),
    }
    return f.select("user_address", *[_finite_or_zero(v).alias(k) for k, v in raw.items()])


def standardize(x: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Zero mean, unit population variance per feature; a constant feature
    becomes 0.  Means and deviations are scalar subqueries, which Spark
    merges into one aggregate over the features."""
    x = materialize(x)
    out = []
    for c in cols:
        m = x.select(F.avg(c)).scalar()
        s = x.select(F.stddev_pop(c)).scalar()
        out.append(F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0)).alias(c))
    return x.select("user_address", *out)


def _vectors(x: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(x)


def best_kmeans(x: DataFrame, ks: Sequence[int], seed: int = 42, restarts: int = 10, max_iter: int = 100) -> dict:
    """For each k, the lowest-inertia model of ``restarts`` k-means runs
    seeded from ``seed``, as (model, inertia).

    The initialization samples rows by position, and rows arrive from a
    shuffle in no fixed order, so the input is first hash-partitioned and
    sorted by wallet: the same data and seed then give the same model.  The
    vectors are cached for all runs and released afterwards.

    A run is a long row of short jobs, whose cost is mostly that of starting
    their tasks.  So partitions follow the number of traders, and several runs
    go on at once.
    """
    parts = -(-x.count() // TRADERS_PER_TASK) or 1
    v = (_vectors(x).repartition(parts, "user_address").sortWithinPartitions("user_address")
         .persist(StorageLevel.MEMORY_AND_DISK))

    @inheritable_thread_target(x.sparkSession)
    def fit(run: tuple[int, int]) -> tuple:
        k, i = run
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-12,
                       featuresCol="features", predictionCol="cluster").fit(v)
        return k, model, model.summary.trainingCost

    best: dict = {}
    try:
        v.count()
        with ThreadPool(RUNS_AT_ONCE) as pool:
            for k, model, cost in pool.imap(fit, [(k, i) for k in ks for i in range(restarts)]):
                # Costs of the same partition differ only in rounding of the
                # distributed sums; a clearly lower cost wins, else the earlier seed.
                if k not in best or cost < best[k][1] * (1 - 1e-9):
                    best[k] = (model, cost)
    finally:
        v.unpersist()
    return best


def elbow(x: DataFrame, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Inertia of the best k-means for each k in 2 <= k < min(10, n div 10 + 2)."""
    spark = x.sparkSession
    ks = range(2, min(10, x.count() // 10 + 2))
    rows = [(k, float(cost)) for k, (_, cost) in best_kmeans(x, ks, seed, restarts).items()]
    return spark.createDataFrame(rows, "k int, inertia double")


def cluster_traders(x: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10,
                    min_rows: int = 20) -> DataFrame:
    """Label each trader with one of ``k`` clusters and the cluster size;
    no rows when there are fewer than ``min_rows`` traders."""
    spark = x.sparkSession
    if x.count() < min_rows:
        return spark.createDataFrame([], "user_address string, cluster int, cluster_size long")
    model, _ = best_kmeans(x, [k], seed, restarts)[k]
    # Number clusters by their centres in lexicographic order, so the labels
    # depend on the partition of traders, not on the order a run found them.
    centres = [tuple(round(float(c), 9) for c in centre) for centre in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = F.create_map(*[F.lit(x) for rank, label in enumerate(order) for x in (label, rank)])
    labelled = model.transform(_vectors(x)).select(
        "user_address", relabel[F.col("cluster")].cast("int").alias("cluster"))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(F.broadcast(sizes), "cluster").select("user_address", "cluster", "cluster_size")


def project_2d(x: DataFrame) -> DataFrame:
    """Projections on the first two principal components and each
    component's share of the total variance."""
    spark = x.sparkSession
    if x.limit(2).count() < 2:
        return spark.createDataFrame([], "user_address string, pc1 double, pc2 double, "
                                         "var_ratio_1 double, var_ratio_2 double")
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(_vectors(x))
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    arr = vector_to_array(F.col("pc"))
    return (model.transform(_vectors(x))
                 .select("user_address", arr[0].alias("pc1"), arr[1].alias("pc2"),
                         F.lit(ratios[0]).alias("var_ratio_1"), F.lit(ratios[1]).alias("var_ratio_2")))


def cluster_profiles(labels: DataFrame, p: DataFrame) -> DataFrame:
    j = labels.select("user_address", "cluster").join(p, "user_address")
    net = F.col("net_pnl").cast("double")
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("total_volume").cast("double")).alias("avg_volume"),
        F.avg(net).alias("avg_pnl"),
        F.sum("net_pnl").cast("double").alias("total_pnl"),
        (F.avg("maker_pct") * F.lit(100.0)).alias("avg_maker_pct"),
        (F.avg("win_rate") * F.lit(100.0)).alias("avg_win_rate"),
        F.avg(F.col("mtm_tv") * F.lit(10000.0)).alias("avg_edge_bps"),
        (F.count_if(F.col("net_pnl") > 0) * F.lit(100.0) / F.count(F.lit(1))).alias("profitable_pct"),
    )


def interpret_clusters(c: DataFrame) -> DataFrame:
    """Name each cluster by the first matching rule on its profile."""
    name = (F.when((F.col("avg_maker_pct") > 80) & (F.abs("avg_edge_bps") < 10), F.lit("MARKET MAKERS"))
             .when((F.col("avg_pnl") > 1000) & (F.col("avg_edge_bps") > 10), F.lit("SKILLED DIRECTIONAL"))
             .when(F.col("avg_pnl") < -500, F.lit("LOSING TRADERS"))
             .when((F.col("avg_win_rate") > 55) & (F.col("profitable_pct") > 50), F.lit("CONSISTENT WINNERS"))
             .otherwise(F.lit("MIXED/RETAIL")))
    return c.select("cluster", F.coalesce(name, F.lit("MIXED/RETAIL")).alias("interpretation"))


def cluster_pnl_box(labels: DataFrame, p: DataFrame, clip: float = 50.0) -> DataFrame:
    """Box statistics per cluster of net PnL in thousands, clipped."""
    v = F.least(F.greatest(F.col("net_pnl").cast("double") / F.lit(1000.0), F.lit(-clip)), F.lit(clip))
    x = labels.select("user_address", "cluster").join(p.select("user_address", "net_pnl"), "user_address") \
              .select("user_address", "cluster", v.alias("v"))
    q = exact_quantiles(x, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["cluster"], row_key="user_address")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    j = x.join(F.broadcast(q), "cluster")
    w = j.groupBy("cluster", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_hi"))
    j2 = x.join(F.broadcast(w.select("cluster", "whisker_lo", "whisker_hi")), "cluster")
    out = j2.groupBy("cluster").agg(
        F.count_if((F.col("v") < F.col("whisker_lo")) | (F.col("v") > F.col("whisker_hi"))).alias("outliers"))
    return w.join(out, "cluster").select("cluster", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                         "outliers")


def metric_correlations(p: DataFrame, min_volume: float = 10000, min_rows: int = 10) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of eight metrics, in
    one aggregate; NULL where a metric is constant, none unless more than
    ``min_rows`` traders qualify."""
    m = p.filter((F.col("total_volume") > min_volume) & F.col("win_rate").isNotNull()).select(
        F.col("total_fills").cast("double").alias("fills"),
        F.col("total_volume").cast("double").alias("volume"),
        F.col("net_pnl").cast("double").alias("pnl"),
        F.col("maker_pct").cast("double").alias("maker_pct"),
        F.col("win_rate").cast("double").alias("win_rate"),
        F.col("mtm_tv").cast("double").alias("edge"),
        F.coalesce(F.col("sharpe_ratio").cast("double"), F.lit(0.0)).alias("sharpe"),
        F.col("fees_paid").cast("double").alias("fees"))
    pairs = [(a, b) for a in METRICS for b in METRICS]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(a).alias(f"_s_{a}") for a in METRICS]
    aggs += [F.covar_samp(a, b).alias(f"_c_{a}_{b}") for a, b in pairs if METRICS.index(a) < METRICS.index(b)]
    g = m.agg(*aggs)

    def corr(a: str, b: str) -> Column:
        sa, sb = F.col(f"_s_{a}"), F.col(f"_s_{b}")
        ok = (sa > 0) & (sb > 0)
        if a == b:
            return F.when(ok, F.lit(1.0))
        i, j = sorted([a, b], key=METRICS.index)
        return F.when(ok, F.col(f"_c_{i}_{j}") / (sa * sb))

    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                        corr(a, b).alias("corr")) for a, b in pairs]))
    return g.filter(F.col("_n") > min_rows).select(rows.alias("r")).select("r.*")

"""Distributed exact quantiles equal Spark's single-task percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from perpscope.functions import quantiles
from perpscope.functions.quantiles import exact_quantiles
from perpscope.session import materialize

QS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
NAMES = [f"q{i}" for i in range(len(QS))]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_percentile(spark, seed):
    rng = random.Random(seed)
    # A heavy group and small ones, with ties and NULLs.
    rows = [("big", float(rng.randint(-50, 50))) for _ in range(3000)]
    rows += [("one", 7.5), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "v", QS, NAMES, by=["g"]).collect()}
    ref = df.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", F.array(*[F.lit(q) for q in QS])).alias("p"))
    for r in ref.collect():
        assert got[r.g].n == r.n
        for i, name in enumerate(NAMES):
            assert got[r.g][name] == pytest.approx(r.p[i], rel=1e-12, abs=1e-12), (r.g, name)


def test_ungrouped(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("v"))
    r = exact_quantiles(df, "v", [0.5, 0.9], ["med", "p90"]).first()
    assert (r.n, r.med, r.p90) == (1000, 500.5, pytest.approx(900.1))


def test_equal_values_are_spread_over_tasks(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(quantiles, "materialize", lambda x: tables.append(materialize(x)) or tables[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(20_000).select("id", F.when(F.col("id") < 100, F.col("id")).otherwise(0).alias("v"))
        result = exact_quantiles(rows, "v", [0.5, 1.0], ["median", "largest"], row_key="id").first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (result.n, result.median, result.largest) == (20_000, 0, 99)
    assert tables[0].groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 10_000

"""How traders change over time: rolling trader counts and lasting changes of edge."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpscope.functions import day_start
from perpscope.schema import DAY_MS

SKETCH_BITS = 14          # 2 ** 14 registers: a standard error below 1 %
SHORTEST = 7              # days in a stretch


def add_trader_sketches(fills: DataFrame, store: str) -> None:
    """Append a mergeable summary of the traders of each coin and day in ``fills``.

    A trader that is added again changes no summary, so late and repeated
    fills can simply be appended; nothing stored is read.
    """
    (fills.groupBy(day_start("time").alias("day"), "coin").agg(F.hll_sketch_agg("user_address", SKETCH_BITS).alias("traders"))
          .hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(store))


def rolling_unique_traders(spark: SparkSession, store: str, since: int | None = None) -> DataFrame:
    """Estimated traders of the last 7 and 30 days per coin and day, from stored summaries.

    With ``since`` (a day's start), only rows from that day on, reading no
    summary older than they need.
    """
    stored = spark.read.schema("coin string, traders binary, day long").parquet(store)
    if since is not None:
        stored = stored.filter(F.col("day") > since - 30 * DAY_MS)
    days = stored.groupBy("coin", "day").agg(F.hll_union_agg("traders").alias("traders"))
    latest = stored.select(F.max("day")).scalar()
    every_day = stored.groupBy("coin").agg(F.min("day").alias("first")) \
                      .select("coin", F.explode(F.sequence("first", latest, F.lit(DAY_MS))).alias("day"))
    by_day = Window.partitionBy("coin").orderBy("day")

    def last(n: int) -> F.Column:
        united = F.hll_union_agg("traders").over(by_day.rangeBetween(-(n - 1) * DAY_MS, 0))
        return F.coalesce(F.hll_sketch_estimate(united), F.lit(0)).cast("long")

    out = every_day.join(days, ["coin", "day"], "left").select("coin", "day", last(7).alias("traders_7d"), last(30).alias("traders_30d"))
    return out if since is None else out.filter(F.col("day") >= since)


def best_stretches(edges: np.ndarray) -> list[int]:
    """Where the stretches of the cheapest split of a daily series start.

    A stretch costs the squared deviations from its mean plus a penalty that
    grows with the series' day-to-day noise.  ``best[j]`` is the cheapest
    split of the first ``j`` days, found from all shorter ones.
    """
    n = len(edges)
    if n < 2 * SHORTEST:
        return [0]
    penalty = np.mean(np.diff(edges) ** 2) * math.log(n)      # 2 x half the mean x ln(n)
    centred = edges - edges.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    slight = 1e-9 * (squares[-1] + penalty)                    # closer costs are ties
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * n
    for j in range(SHORTEST, n + 1):
        for i in (0, *range(SHORTEST, j - SHORTEST + 1)):
            if best[i] is None:
                continue
            cost, count, starts = best[i]
            cost += squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + penalty
            found, old = (cost, count + 1, (*starts, i)), best[j]
            if old is None or cost < old[0] - slight or (cost <= old[0] + slight and found[1:] < old[1:]):
                best[j] = found
    return list(best[n][2])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for user, days in zip(batch.column("user_address").to_pylist(), batch.column("days").to_pylist()):
            edges = np.array([d["edge"] for d in days])
            starts = best_stretches(edges)
            rows += [(user, days[a]["day"], days[b - 1]["day"], b - a, float(edges[a:b].mean())) for a, b in zip(starts, [*starts[1:], len(days)])]
        if rows:
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(next(columns), t) for t in (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())],
                                             ["user_address", "start_day", "end_day", "trading_days", "mean_edge"])


def edge_change_points(daily: DataFrame) -> DataFrame:
    """Each trader's stretches of steady daily edge (PnL per volume, in basis points).

    A trader's series has one value per active day, so it fits one row.
    """
    edge = F.lit(10000.0) * F.col("realized_pnl").cast("double") / F.col("volume").cast("double")
    series = (daily.filter("volume > 0").select("user_address", F.struct("day", edge.alias("edge")).alias("d"))
                   .groupBy("user_address").agg(F.sort_array(F.collect_list("d")).alias("days")))
    return series.mapInArrow(_split, "user_address string, start_day long, end_day long, trading_days long, mean_edge double")

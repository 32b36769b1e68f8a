"""Exact continuous quantiles without gathering a group into one task.

``percentile`` merges every value of a group in a single task.  Here the
values are range-partitioned on (group, value) instead, so a large group is
spread over many sorted tasks.  Each row's rank within its group is its
position inside its task plus the row counts of the group's earlier tasks
(a table of at most tasks x groups rows), and only the rows at the wanted
ranks are kept and interpolated.  The result is the same linear
interpolation at position q x (n - 1) that ``percentile`` computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.session import materialize

_INDEX_BITS = 33


def exact_quantiles(df: DataFrame, value: str | F.Column, qs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), row_key: str | None = None) -> DataFrame:
    """One row per group of ``by`` (one row overall when empty) with the
    count ``n`` and a column per quantile; NULL values are ignored.  Rows of
    one value go to one task, unless ``row_key`` tells them apart."""
    keys = list(by)
    v = F.col(value) if isinstance(value, str) else value
    tie = F.xxhash64(row_key) if row_key else F.lit(0)
    x = df.select(*keys, v.cast("double").alias("_v"), tie.alias("_tie")).filter(F.col("_v").isNotNull())
    x = (x.repartitionByRange(*keys, "_v", "_tie").drop("_tie").sortWithinPartitions(*keys, "_v")
          .withColumn("_id", F.monotonically_increasing_id()))
    x = materialize(x)
    x = (x.withColumn("_pid", F.shiftright("_id", _INDEX_BITS))
          .withColumn("_ix", F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))

    blocks = x.groupBy("_pid", *keys).agg(F.min("_ix").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
                    .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys))))
    ranked = (x.join(F.broadcast(blocks), ["_pid", *keys])
               .select(*keys, "_v", (F.col("_off") + F.col("_ix") - F.col("_first")).alias("_rank")))

    groups = blocks.select(*keys, "_n").distinct()
    positions = [F.struct(F.lit(i).alias("qi"), ((F.col("_n") - 1).cast("double") * F.lit(float(q))).alias("pos"))
                 for i, q in enumerate(qs)]
    wanted = groups.select(*keys, "_n", F.explode(F.array(*positions)).alias("t"))
    wanted = wanted.select(*keys, "_n", "t.qi", "t.pos",
                           F.floor("t.pos").cast("long").alias("lo"), F.ceil("t.pos").cast("long").alias("hi"))
    ends = wanted.select(*keys, "qi", "pos", "lo", "hi", F.explode(F.array("lo", "hi")).alias("_rank")).distinct()
    picked = ranked.join(F.broadcast(ends), [*keys, "_rank"])
    interp = picked.groupBy(*keys, "qi", "pos", "lo", "hi").agg(
        F.max(F.when(F.col("_rank") == F.col("lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("hi"), F.col("_v"))).alias("_vhi"))
    q_value = F.when((F.col("lo") == F.col("hi")) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo")).otherwise(
        (F.col("hi") - F.col("pos")) * F.col("_vlo") + (F.col("pos") - F.col("lo")) * F.col("_vhi"))
    per_q = interp.select(*keys, "qi", q_value.alias("_q"))
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(n)
                                      for i, n in enumerate(names)])
    counts = groups.withColumnRenamed("_n", "n")
    if keys:
        return counts.join(wide, keys)
    return wide.select(counts.select("n").scalar().alias("n"), *names)

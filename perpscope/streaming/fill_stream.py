"""Streaming jobs that keep rollups and signals current as fills arrive.

Fills arrive as Parquet files in a landing folder, in arrival order: late
rows come after newer ones and some rows arrive twice.  A repeat counts once
however late it comes, and restarts resume from the checkpoint without losing
or double counting rows.

Rollup jobs use ``foreachBatch`` and keep two tables beside their results,
both partitioned by day, of which a batch reads only the days it touches:

* ``_keys``: the ``(tid, side)`` of all fills that arrived, by batch, and for
  fills without a trade id a digest of all columns.  Copies of a fill have one
  time, so a repeat is looked up in its own day.
* ``_totals``: sums that can be added up, twice a day at most.  A batch adds
  to the newest one that an earlier batch wrote and replaces the other.

A batch that is replayed after a failure ignores what it wrote before, so it
gives the same result.

Batches are often small, and then most of a write is waiting for folders and
for single tasks.  So writes that don't need each other run side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perpscope.functions import amount, day_start, notional, starts, to_money
from perpscope.operators.rollups import daily_totals, report, rollups_of
from perpscope.schema import FILL_SCHEMA, HOUR_MS
from perpscope.session import path_exists
from perpscope.sources.tables import unnamed_fill

FILL_KEY = ["tid", "side", "unnamed"]
NO_DAY = "__HIVE_DEFAULT_PARTITION__"      # the partition folder of a null


def open_fill_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Fills landing in ``landing`` as a stream, oldest files first."""
    return (spark.readStream.schema(FILL_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .option("latestFirst", "false").parquet(landing))


def _replace_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace the partitions of ``path`` that are present in ``df``.

    Rebalancing gathers small partitions in few files and splits large ones
    over several tasks.
    """
    (df.hint("rebalance", *[F.col(c) for c in cols]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def _side_by_side(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run independent Spark jobs at once; the first error is raised."""
    with ThreadPool(len(jobs)) as pool:
        for run in [pool.apply_async(inheritable_thread_target(spark)(job)) for job in jobs]:
            run.get()


def _read_days(spark: SparkSession, path: str, schema: T.StructType | str, days: Sequence[int | None]) -> DataFrame:
    """The rows of some ``days``; folders of other days aren't even listed."""
    folders = [f"{path}/day={NO_DAY if day is None else day}" for day in days]
    there = [folder for folder in folders if path_exists(spark, folder)]
    if not there:
        return spark.createDataFrame([], schema).limit(0)      # known to be empty, so joins with it are left out
    return spark.read.schema(schema).option("basePath", path).parquet(*there)


def _summed(rows: DataFrame) -> DataFrame:
    """Number columns but ``day`` and ``hour_ms`` are sums, the others keys."""
    keys = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType) or f.name in ("day", "hour_ms")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _add_up(spark: SparkSession, more: DataFrame, path: str, batch_id: int, days: Sequence[int | None],
            merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``merge`` a batch's totals with the stored ones of its ``days``; return the new totals."""
    schema = T.StructType([*more.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())])
    before = _read_days(spark, path, schema, days).filter(F.col("batch_id") < batch_id)
    newest = F.broadcast(before.groupBy(F.col("day").alias("of_day"))          # one row per day
                               .agg(F.max(F.struct("batch_id", "slot"))["slot"].alias("newest")))
    same_day = F.col("day").eqNullSafe(F.col("of_day"))
    current = before.join(newest, same_day & (F.col("slot") == F.col("newest")), "left_semi")
    summed = merge(current.select(*more.columns).unionByName(more))
    _replace_partitions(summed.join(newest, same_day, "left")
                              .select(*more.columns, F.lit(batch_id).cast("long").alias("batch_id"),
                                      F.coalesce(1 - F.col("newest"), F.lit(0)).alias("slot")), path, "day", "slot")
    return _read_days(spark, path, schema, days).filter(F.col("batch_id") == batch_id).select(*more.columns)


def _start_folding(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str, available_now: bool,
                   sums: Callable[[DataFrame], DataFrame], publish: Callable[[DataFrame, DataFrame, int], None],
                   merge: Callable[[DataFrame], DataFrame] = _summed, keep_sums: bool = False) -> StreamingQuery:
    """Run ``publish`` on the new totals of each batch's days, the batch's own sums and its number.

    With ``keep_sums`` the batch's own sums stay in memory until it ends, for
    a ``publish`` that reads them too.
    """
    key_schema = "tid long, side string, unnamed string, day long, batch_id long"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spans = batch.groupBy(day_start("time").alias("day")).agg(F.min("tid").alias("low"), F.max("tid").alias("high")).collect()
        if not spans:
            return
        days = [row["day"] for row in spans]
        low, high = (pick((row[c] for row in spans if row[c] is not None), default=0) for pick, c in ((min, "low"), (max, "high")))
        # Trades are numbered in order, so the range skips most files of a day.
        counted = (_read_days(spark, f"{store}/_keys", key_schema, days)
                   .filter((F.col("batch_id") < batch_id) & (F.col("tid").between(low, high) | F.col("tid").isNull()))
                   .select(F.struct(*FILL_KEY).alias("fill")))
        arrived = batch.withColumn("unnamed", unnamed_fill())
        # Few fills are repeats, so they are dealt out once, by one column, and only then compared.
        fills = arrived.withColumn("fill", F.struct(*FILL_KEY)).repartition("fill").dropDuplicates(["fill"])
        more = sums(fills.join(counted, "fill", "left_anti"))
        more = more.persist() if keep_sums else more
        keys = arrived.select(*FILL_KEY, day_start("time").alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
        try:
            _side_by_side(spark, lambda: _replace_partitions(keys, f"{store}/_keys", "day", "batch_id"),
                          lambda: publish(_add_up(spark, more, f"{store}/_totals", batch_id, days, merge), more, batch_id))
        finally:
            more.unpersist()

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_daily_rollups(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``store``/trader_daily, coin_daily and builder_daily current.

    Each micro-batch rewrites only the day partitions it touched.
    """
    def publish(totals: DataFrame, _more: DataFrame, _batch_id: int) -> None:
        _side_by_side(spark, *[partial(_replace_partitions, report(rollup), f"{store}/{name}", "day")
                               for name, rollup in rollups_of(totals).items()])

    return _start_folding(spark, stream, store, checkpoint, available_now, daily_totals, publish)


# Trading sessions ------------------------------------------------------------------

SESSION_GAP_MS = 1_800_000
RUN_COLUMNS = ["user_address", "start", "end", "fills", "coins", "volume", "realized_pnl"]


def joined_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Join a wallet's runs of fills that lie at most half an hour apart.

    With ``within``, runs are joined inside each value of these columns only.
    """
    order = Window.partitionBy("user_address", *within).orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") - reached > SESSION_GAP_MS, F.lit(True)).cast("int")
    number = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (runs.withColumn("_new", new).withColumn("_run", number).groupBy("user_address", *within, "_run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("fills").alias("fills"),
                     F.array_distinct(F.flatten(F.collect_set("coins"))).alias("coins"), F.sum("volume").alias("volume"),
                     F.sum("realized_pnl").alias("realized_pnl"))
                .select(*RUN_COLUMNS, *within))


def _daily_runs(fills: DataFrame) -> DataFrame:
    """Runs of fills inside each UTC day.  A coin's fills of one minute are
    joined by the first aggregation, so the busiest wallet has few rows to sort."""
    minutes = (fills.groupBy("user_address", day_start("time").alias("day"), F.floor(F.col("time") / 60_000).alias("minute"), "coin")
                    .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("fills"),
                         F.sum(notional()).alias("volume"), F.sum(amount("closed_pnl")).alias("realized_pnl")))
    return joined_runs(minutes.withColumn("coins", F.array_compact(F.array("coin"))).drop("minute", "coin"), "day")


def stream_trading_sessions(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep each wallet's runs of fills current in ``store``/runs, day by day.

    A late fill may extend runs of its own day or join two of them; only the
    days that a batch touches are written again.
    """
    def publish(runs: DataFrame, _more: DataFrame, _batch_id: int) -> None:
        _replace_partitions(runs, f"{store}/runs", "day")

    return _start_folding(spark, stream, store, checkpoint, available_now, _daily_runs, publish, lambda runs: joined_runs(runs, "day"))


def read_trading_sessions(spark: SparkSession, store: str) -> DataFrame:
    """All sessions: the stored runs, joined where they go on past midnight."""
    schema = ("user_address string, start long, end long, fills long, coins array<string>, volume decimal(38,16), "
              "realized_pnl decimal(38,8), day long")
    path = f"{store}/runs"
    runs = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return joined_runs(runs.select(*RUN_COLUMNS)).select(
        "user_address", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "fills",
        F.size("coins").cast("long").alias("coins"), to_money("volume").alias("volume"), to_money("realized_pnl").alias("realized_pnl"))


# Smart-money positions and whale alerts ------------------------------------------

def _opened(fills: DataFrame) -> DataFrame:
    """Notional that each wallet opened per coin and hour."""
    def opened(direction: str) -> F.Column:
        return F.coalesce(F.sum(F.when(starts("dir", direction), notional())), F.lit(0).cast("decimal(38,16)"))

    return (fills.groupBy(day_start("time").alias("day"), (F.col("time") - F.pmod("time", F.lit(HOUR_MS))).alias("hour_ms"),
                          "coin", "user_address")
                 .agg(opened("Open Long").alias("long"), opened("Open Short").alias("short")))


def stream_smart_positions(spark: SparkSession, stream: DataFrame, smart_users: DataFrame, store: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly smart-money opening notional per coin current.

    Fills are joined with the fixed smart-wallet set first (a stream-static
    join), so only smart wallets' fills are stored as keys.  Each batch writes
    only the coin-hours it touched again, together in one folder; readers take
    the latest row of each.
    """
    def publish(totals: DataFrame, more: DataFrame, batch_id: int) -> None:
        touched = more.select(F.col("hour_ms").alias("h"), F.col("coin").alias("c")).distinct()
        positions = (totals.join(touched, F.col("hour_ms").eqNullSafe(F.col("h")) & F.col("coin").eqNullSafe(F.col("c")), "left_semi")
                           .groupBy("hour_ms", "coin")
                           .agg(to_money(F.sum("long")).alias("smart_long_volume"),
                                to_money(F.sum("short")).alias("smart_short_volume"),
                                F.countDistinct("user_address").alias("smart_trader_count"),
                                F.current_timestamp().alias("written"))
                           .withColumn("batch_id", F.lit(batch_id).cast("long")))
        _replace_partitions(positions, f"{store}/smart_money_positions", "batch_id")

    smart = stream.join(smart_users.select("user_address"), "user_address", "left_semi")
    return _start_folding(spark, smart, store, checkpoint, available_now, _opened, publish, keep_sums=True)


SMART_POSITIONS_SCHEMA = ("coin string, hour_ms long, smart_long_volume decimal(38,10), "
                          "smart_short_volume decimal(38,10), smart_trader_count long, written timestamp")


def read_smart_positions(spark: SparkSession, store: str) -> DataFrame:
    """The latest row of each stored coin-hour (none when no smart fill has arrived)."""
    path = f"{store}/smart_money_positions"
    df = (spark.read.schema(SMART_POSITIONS_SCHEMA).parquet(path) if path_exists(spark, path)
          else spark.createDataFrame([], SMART_POSITIONS_SCHEMA))
    values = ["smart_long_volume", "smart_short_volume", "smart_trader_count"]
    latest = df.groupBy("coin", "hour_ms").agg(F.max_by(F.struct(*values), "written").alias("latest"))
    return latest.select("coin", F.timestamp_millis("hour_ms").alias("hour"), *[f"latest.{c}" for c in values])


def read_rollup_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored streaming rollup (empty when no fill has arrived)."""
    empty = spark.createDataFrame([], _STORE_SCHEMAS[name])
    like = report(empty)
    path = f"{store}/{name}"
    if not path_exists(spark, path):
        return like
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


_STORE_SCHEMAS = {
    "trader_daily": ("day long, user_address string, fill_count long, volume decimal(38,16), unique_coins long, "
                     "realized_pnl decimal(38,8), fees_paid decimal(38,8), builder_fees_paid decimal(38,8), "
                     "taker_fills long, maker_fills long, winning_fills long, losing_fills long, "
                     "closing_fills long, open_long_count long, open_short_count long, liquidation_fills long, "
                     "liquidation_volume decimal(38,16), twap_fills long, twap_volume decimal(38,16)"),
    "coin_daily": ("day long, coin string, fill_count long, unique_traders long, volume decimal(38,16), "
                   "buy_volume decimal(38,16), sell_volume decimal(38,16), total_pnl decimal(38,8), "
                   "total_fees decimal(38,8), liquidation_count long, liquidation_volume decimal(38,16)"),
    "builder_daily": ("day long, builder string, fill_count long, unique_traders long, volume decimal(38,16), "
                      "total_fees decimal(38,8), builder_fees decimal(38,8)"),
}


ALERT_SCHEMA = ("tid long, side string, time long, user_address string, coin string, dir string, "
                "notional decimal(38,10)")


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written by the whale-alert stream (empty when none fired)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(sink)


def stream_whale_alerts(stream: DataFrame, smart_users: DataFrame, sink: str, checkpoint: str,
                        min_notional: float = 1_000_000, available_now: bool = True) -> StreamingQuery:
    """Emit an alert row for every opening fill above ``min_notional`` by a
    smart wallet.  The file sink commits each batch once through its log, so
smart wallet.  The file sink commits each batch once through its log, so
    a restart from the checkpoint never repeats an alert.

    The state of known alerts is small, and every batch opens and stores each
    of its partitions.  So a new stream gets one per core at most; a restarted
    one keeps the number it began with.
    """
    n = notional()
    alerts = (stream.filter(starts("dir", "Open") & (n > min_notional))
                    .join(smart_users.select("user_address"), "user_address", "left_semi"))
    # State holds the keys of alerts only.
    alerts = alerts.withColumn("unnamed", unnamed_fill()).dropDuplicates(FILL_KEY).select("tid", "side", "time", "user_address", "coin", "dir",
                                   to_money(n).alias("notional"))
    writer = (alerts.writeStream.format("parquet").option("path", sink)
                    .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf, partitions = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    configured = conf.get(partitions)
    conf.set(partitions, min(int(configured), stream.sparkSession.sparkContext.defaultParallelism))
    try:
        return writer.start()          # the stream keeps a copy of the settings
    finally:
        conf.set(partitions, configured)


# Reference SQL (DuckDB): sessions from all distinct fills at once.
TRADING_SESSIONS_SQL = """WITH f AS (SELECT DISTINCT * FROM perp_fills),
g AS (SELECT *, COALESCE(time - LAG(time) OVER (PARTITION BY user_address ORDER BY time) > 1800000, true)::INT AS opens FROM f),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY user_address ORDER BY time, opens DESC ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_address, MIN(time) AS session_start, MAX(time) AS session_end, COUNT(*) AS fills, COUNT(DISTINCT coin) AS coins,
  CAST(SUM(CAST(px AS DECIMAL(17,8)) * CAST(sz AS DECIMAL(20,8))) AS DECIMAL(38,10)) AS volume,
  CAST(SUM(COALESCE(TRY_CAST(closed_pnl AS DECIMAL(28,8)), 0)) AS DECIMAL(38,10)) AS realized_pnl
FROM s GROUP BY user_address, n"""

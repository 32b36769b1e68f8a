"""Streaming rollups and alerts equal their batch results, late and
repeated rows included, and a restart from the checkpoint counts nothing
twice."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from perpscope.operators import profiles as P
from perpscope.operators import rollups as R
from perpscope.operators import signals as S
from perpscope.schema import FILL_COLUMNS
from perpscope.sources.tables import read_fills, read_raw_fills
from perpscope.streaming import fill_stream as FS
from tests.conftest import assert_same, make_fills, run_duckdb


def _land(spark, raw, landing, parts):
    """Write ``raw`` as ``parts`` landing files in row order."""
    rows = raw.withColumn("_i", F.monotonically_increasing_id())
    n = rows.count()
    ordered = rows.withColumn("_k", F.floor(F.row_number().over(Window.orderBy("_i")) * parts / (n + 1)))
    for k in range(parts):
        ordered.filter(F.col("_k") == k).select(*FILL_COLUMNS).coalesce(1).write.mode("append").parquet(landing)


def test_stream_rollups_equal_batch_and_survive_restart(spark, sf001):
    raw = read_raw_fills(spark, sf001)
    # Repeat a slice of early rows at the end, as late copies.
    late_copies = raw.limit(50)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store = f"{root}/landing", f"{root}/store"
    _land(spark, raw, landing, 3)
    q = FS.stream_daily_rollups(spark, FS.open_fill_stream(spark, landing), store, f"{root}/ckpt")
    q.awaitTermination()
    late_copies.coalesce(1).write.mode("append").parquet(landing)
    q = FS.stream_daily_rollups(spark, FS.open_fill_stream(spark, landing), store, f"{root}/ckpt")
    q.awaitTermination()
    expected = R.report(R.trader_daily(read_fills(spark, sf001)))
    got = spark.read.parquet(f"{store}/trader_daily").select(*expected.columns)
    assert_same(got, expected.toPandas(), key=["day", "user_address"])
    coins = spark.read.parquet(f"{store}/coin_daily").select(*R.COIN_DAILY_COLUMNS)
    assert_same(coins, R.report(R.coin_daily(read_fills(spark, sf001))).toPandas(), key=["day", "coin"])
    builders = spark.read.parquet(f"{store}/builder_daily").select(*R.BUILDER_DAILY_COLUMNS)
    assert_same(builders, R.report(R.builder_daily(read_fills(spark, sf001))).toPandas(), key=["day", "builder"])


def test_a_replayed_batch_counts_once(spark, sf001):
    raw = read_raw_fills(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, raw, f"{root}/landing", 2)
    # A new checkpoint replays all batches over what the first run stored.
    for attempt in ("first", "second"):
        q = FS.stream_daily_rollups(spark, FS.open_fill_stream(spark, f"{root}/landing"), f"{root}/store", f"{root}/{attempt}")
        q.awaitTermination()
    got = FS.read_rollup_store(spark, f"{root}/store", "trader_daily")
    assert_same(got, R.report(R.trader_daily(read_fills(spark, sf001))).toPandas(), key=["day", "user_address"])


def test_stream_smart_positions_and_whales_equal_batch(spark, sf01):
    fills = read_fills(spark, sf01)
    users = P.smart_money_users(P.trader_profiles(R.trader_daily(fills)))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    users.write.parquet(f"{root}/users")
    smart = spark.read.parquet(f"{root}/users")
    landing = f"{root}/landing"
    _land(spark, read_raw_fills(spark, sf01), landing, 3)
    q = FS.stream_smart_positions(spark, FS.open_fill_stream(spark, landing), smart, f"{root}/smp",
                                  f"{root}/ckpt1")
    q.awaitTermination()
    # Late copies of early fills arrive after a restart.
    read_raw_fills(spark, sf01).join(smart, "user_address", "left_semi").limit(50).select(*FILL_COLUMNS) \
        .coalesce(1).write.mode("append").parquet(landing)
    q = FS.stream_smart_positions(spark, FS.open_fill_stream(spark, landing), smart, f"{root}/smp",
                                  f"{root}/ckpt1")
    q.awaitTermination()
    assert_same(FS.read_smart_positions(spark, f"{root}/smp"),
                S.smart_money_positions(fills, smart).toPandas(), key=["coin", "hour"])
    q = FS.stream_whale_alerts(FS.open_fill_stream(spark, landing), smart, f"{root}/alerts", f"{root}/ckpt2")
    q.awaitTermination()
    q = FS.stream_whale_alerts(FS.open_fill_stream(spark, landing), smart, f"{root}/alerts", f"{root}/ckpt2")
    q.awaitTermination()
    assert_same(spark.read.parquet(f"{root}/alerts"), S.whale_fills(fills, smart).toPandas(), key=["tid", "side"])


def test_sessions_equal_batch_whatever_the_order(spark, sf001):
    raw = read_raw_fills(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Every third fill first, so later ones extend and join stored sessions.
    for part in (2, 0, 1):
        raw.filter(F.pmod(F.xxhash64("time"), F.lit(3)) >= part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = FS.open_fill_stream(spark, f"{root}/landing")
        FS.stream_trading_sessions(spark, stream, f"{root}/store", f"{root}/ckpt").awaitTermination()
    assert_same(FS.read_trading_sessions(spark, f"{root}/store"), run_duckdb(sf001, FS.TRADING_SESSIONS_SQL), key=["user_address", "session_start"])


def test_a_batch_writes_its_coin_hours_together(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    smart = spark.createDataFrame([("w",)], "user_address string")

    def open_long(tid, hour):
        return {"tid": tid, "side": "B", "time": hour * 3_600_000, "user_address": "w", "coin": f"c{hour % 3}", "px": "2", "sz": "1", "dir": "Open Long"}

    # A late fill of hour 4 comes after forty coin-hours were stored.
    for rows in ([open_long(i, i) for i in range(40)], [open_long(40, 4)]):
        make_fills(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = FS.open_fill_stream(spark, f"{root}/landing")
        FS.stream_smart_positions(spark, stream, smart, f"{root}/store", f"{root}/ckpt").awaitTermination()
    stored = spark.read.parquet(f"{root}/store/smart_money_positions")
    folders = {Path(f).parent for f in stored.inputFiles()}
    assert len(folders) == 2 and stored.count() == 41
    got = {(r.coin, r.hour.timestamp() // 3600): r.smart_long_volume for r in FS.read_smart_positions(spark, f"{root}/store").collect()}
    assert got == {(f"c{h % 3}", h): 4 if h == 4 else 2 for h in range(40)}


def _largest_stage(spark, query) -> int:
    """Tasks of the largest stage that a stream ran."""
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks)


def test_small_batches_take_few_tasks(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, read_raw_fills(spark, sf001), f"{root}/landing", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        q = FS.stream_daily_rollups(spark, FS.open_fill_stream(spark, f"{root}/landing"), f"{root}/store", f"{root}/ckpt")
        q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _largest_stage(spark, q) < 150


def test_minutes_are_summed_without_sets_of_coins(spark):
    rows = [{"tid": i, "side": "B", "time": t, "user_address": "w", "coin": c, "px": "2", "sz": "1", "closed_pnl": "1"}
            for i, (t, c) in enumerate([(0, "a"), (10, "b"), (20, "a"), (90_000, "c"), (5_000_000, "a")])]
    runs = FS._daily_runs(make_fills(spark, rows))
    assert "partial_collect_set(coin#" not in runs._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.start, r.end, r.fills, sorted(r.coins), int(r.volume)) for r in runs.collect())
    assert got == [(0, 90_000, 4, ["a", "b", "c"], 8), (5_000_000, 5_000_000, 1, ["a"], 2)]


def test_alert_state_has_a_partition_per_core_at_most(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, read_raw_fills(spark, sf001), f"{root}/landing", 1)
    users = spark.createDataFrame([("w",)], "user_address string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        FS.stream_whale_alerts(FS.open_fill_stream(spark, f"{root}/landing"), users, f"{root}/alerts", f"{root}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in Path(f"{root}/ckpt/state/0").iterdir() if p.name.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism

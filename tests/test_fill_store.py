"""The day-partitioned fill table: layout, idempotence and range reads."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from perpscope.schema import DAY_MS
from perpscope.sources import fill_store
from tests.conftest import make_fills


def test_layout_and_replacing_only_present_days(spark):
    base = dict(coin="BTC", px="1", sz="1", side="B", dir="Open Long")
    rows = [{**base, "user_address": u, "time": t, "tid": i}
            for i, (u, t) in enumerate([("0xb", 5), ("0xa", 7), ("0xa", 9), ("0xb", DAY_MS + 1)])]
    raw = make_fills(spark, rows + rows[:1])        # a repeated row is written once
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fills"
    fill_store.write_fill_table(raw, path)
    assert sorted(p.name for p in Path(path).glob("date=*")) == ["date=1970-01-01", "date=1970-01-02"]
    day1 = spark.read.parquet(f"{path}/date=1970-01-01")
    assert [(r.user_address, r.time) for r in day1.collect()] == [("0xa", 9), ("0xa", 7), ("0xb", 5)]
    # Rewriting day 2 alone leaves day 1 as it was.
    fill_store.write_fill_table(make_fills(spark, [{**base, "user_address": "0xc", "time": DAY_MS + 2, "tid": 9}]),
                                path)
    back = fill_store.read_fill_table(spark, path)
    assert back.count() == 4
    assert {r.user_address for r in back.filter(F.col("date") == "1970-01-02").collect()} == {"0xc"}
    ranged = fill_store.read_fills_range(spark, path, "1970-01-02", "1970-01-02")
    assert ranged.count() == 1
    assert "PartitionFilters: [isnotnull(date" in ranged._jdf.queryExecution().executedPlan().toString()

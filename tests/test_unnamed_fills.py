"""Fills without a trade id are copies only if all of their columns agree."""

from __future__ import annotations

import pytest

from perpscope import jobs
from perpscope.plans import adhoc
from perpscope.session import new_run_dir
from perpscope.streaming import fill_stream
from tests.conftest import make_fills

WALLET, T0 = "0x" + "a" * 40, 1771200000000
FILL = {"coin": "ABC", "px": "2000000.0", "sz": "1.0", "side": "B", "dir": "Open Long", "closed_pnl": "1.5", "fee": "0.5",
        "crossed": False, "user_address": WALLET}


@pytest.fixture(scope="module")
def rows():
    """Made-up fills: twelve different ones without a trade id, one of them twice, and one with an id."""
    unnamed = [{**FILL, "time": T0 + i} for i in range(12)]
    return [*unnamed, unnamed[3], {**FILL, "time": T0, "tid": 7}]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("unnamed")
    make_fills(spark, rows).write.parquet(str(path / "perp_fills.parquet"))
    return str(path)


def test_reports_count_every_fill(spark, folder):
    assert jobs.write_fill_table(spark, folder).count() == jobs.read_fills_range(spark, folder).count() == 13
    assert jobs.read_fills_range(spark, folder, "2026-02-17").isEmpty()
    assert [tuple(r) for r in jobs.direction_counts(spark, folder).collect()] == [("Open Long", 13)]
    assert jobs.volume_by_trader(spark, folder).first()["user_address"] == WALLET
    assert jobs.maker_ratio(spark, folder).count() == 1
    assert jobs.trader_daily(spark, folder).first()["fill_count"] == 13
    assert jobs.quick_profile(spark, folder).first()["user_address"] == WALLET
    adhoc.register_views(spark, folder, jobs.DEFAULT_AS_OF, "unnamed_")
    assert spark.sql("SELECT COUNT(*) FROM unnamed_fills").first()[0] == 13


def test_streams_count_every_fill(spark, rows):
    root = new_run_dir(spark, "unnamed")
    smart = spark.createDataFrame([(WALLET,)], "user_address string")
    for part in (rows[:5], rows[2:9], rows[6:]):               # overlapping deliveries, each read after a restart
        make_fills(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = fill_stream.open_fill_stream(spark, f"{root}/landing")
        fill_stream.stream_daily_rollups(spark, stream, f"{root}/store", f"{root}/rollup_state").awaitTermination()
        fill_stream.stream_whale_alerts(stream, smart, f"{root}/alerts", f"{root}/alert_state").awaitTermination()
    assert fill_stream.read_rollup_store(spark, f"{root}/store", "trader_daily").first()["fill_count"] == 13
    assert fill_stream.read_alerts(spark, f"{root}/alerts").count() == 13

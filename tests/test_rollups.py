"""Daily rollups against the reference SQL, plus their cross-checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from perpscope import jobs
from perpscope.operators import rollups as R
from tests.conftest import assert_same, make_fills, run_duckdb


def test_trader_daily_matches_sql(spark, sf01):
    assert_same(jobs.trader_daily(spark, sf01), run_duckdb(sf01, R.TRADER_DAILY_SQL),
                key=["day", "user_address"])


def test_coin_daily_matches_sql(spark, sf01):
    assert_same(jobs.coin_daily(spark, sf01), run_duckdb(sf01, R.COIN_DAILY_SQL),
                key=["day", "coin"])


def test_builder_daily_matches_sql(spark, sf01):
    assert_same(jobs.builder_daily(spark, sf01), run_duckdb(sf01, R.BUILDER_DAILY_SQL),
                key=["day", "builder"])


def test_rollups_on_odd_rows(spark, odd):
    assert_same(jobs.trader_daily(spark, odd), run_duckdb(odd, R.TRADER_DAILY_SQL),
                key=["day", "user_address"])


def test_rollups_agree_on_volume_and_counts(spark, sf01):
    td = jobs.daily_of(spark, sf01)
    fills = jobs.fills_of(spark, sf01)
    cd = R.coin_daily(fills)
    bd = R.builder_daily(fills)
    vols = [d.agg(F.sum("volume")).first()[0] for d in (td, cd, bd)]
    assert vols[0] == vols[1] == vols[2]
    bad = td.filter(F.col("maker_fills") + F.col("taker_fills") > F.col("fill_count")).count()
    assert bad == 0


def test_day_edge_and_nulls(spark):
    # Hand-made fills: a day boundary, NULL crossed, fee and builder.
    base = dict(user_address="0xa", side="B", dir="Open Long", px="10", sz="1")
    df = make_fills(spark, [
        {**base, "time": 86399999, "coin": "BTC", "crossed": True, "tid": 1},
        {**base, "time": 86400000, "coin": "BTC", "sz": "2", "side": "A", "dir": "Close Long",
         "closed_pnl": "5.5", "fee": "0.1", "tid": 2},
        {**base, "time": 86400001, "coin": "ETH", "px": "3", "closed_pnl": "", "fee": "x",
         "builder": "b1", "builder_fee": "0.2", "crossed": False, "tid": 3},
    ])
    td = R.trader_daily(df).orderBy("day").collect()
    assert [r.day for r in td] == [0, 86400000]
    assert td[1].fill_count == 2 and td[1].taker_fills == 0 and td[1].maker_fills == 1
    assert td[1].unique_coins == 2 and float(td[1].fees_paid) == 0.1
    assert td[1].closing_fills == 1 and td[1].winning_fills == 1
    bd = sorted((r.day, r.builder, r.fill_count) for r in R.builder_daily(df).collect())
    assert bd == [(0, "direct", 1), (86400000, "b1", 1), (86400000, "direct", 1)]

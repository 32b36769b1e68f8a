"""Rows that must not get lost, and copies that must not stay behind."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.errors import PySparkException

from perpscope import jobs
from perpscope.operators import fill_reports as V
from perpscope.operators import rollups as R
from perpscope.operators import signals as S
from perpscope.plans import adhoc
from perpscope.schema import DAY_MS, HOUR_MS
from perpscope.sources import blocks
from tests.conftest import make_fills

EVENTS = '"events": [["0xu", {"tid": 1, "px": "1"}]]'

LINES = {   # line: whether it gives a fill, nothing, or goes to quarantine
    "{" + EVENTS + "}\t": "fill",
    " {" + EVENTS + "}\r": "fill",
    '{"block_number": "text", ' + EVENTS + "}": "fill",
    '{"block_number": 1.5, ' + EVENTS + "}": "fill",
    "\t \r": "nothing",
    "": "nothing",
    "{" + EVENTS.replace('"', "'") + "}": "invalid",
    "{" + EVENTS + "} junk}": "invalid",
    "{" + EVENTS + '}, "x": 1': "invalid",
    "{" + EVENTS + "}, {}": "invalid",
    "[{" + EVENTS + "}]": "invalid",
    "5": "invalid",
    "{" + EVENTS: "invalid",
}


def test_every_line_is_a_fill_blank_or_quarantined(spark):
    rows = [("f/20260202/1.lz4", i, line) for i, line in enumerate(LINES)]
    parsed = blocks.parse_blocks(spark.createDataFrame(rows, "archive_key string, line_no long, line string"))
    fills = {r.line_no for r in blocks.block_fills(parsed).collect()}
    invalid = {r.line_no for r in blocks.quarantine(parsed).collect()}
    got = ["fill" if i in fills else "invalid" if i in invalid else "nothing" for i in range(len(rows))]
    assert dict(zip(LINES, got)) == LINES and not fills & invalid


def test_numbers_in_liquidations_keep_their_text(spark):
    line = json.dumps({"events": [["0xu", {"liquidation": {"markPx": "9.50", "method": "market"}}]]}).replace('"9.50"', "9.50")
    parsed = blocks.parse_blocks(spark.createDataFrame([("k", 1, line)], "archive_key string, line_no long, line string"))
    assert json.loads(blocks.block_fills(parsed).first().liquidation)["markPx"] == "9.50"


@pytest.mark.parametrize("large", [{"px": "1000000000"}, {"sz": "1e13"}])
def test_oversized_numbers_raise(spark, large):
    base = dict(time=0, user_address="0xa", coin="BTC", px="10", sz="1", side="B", tid=1)
    assert R.trader_daily(make_fills(spark, [base, {**base, "px": "none"}])).first().volume == 10
    with pytest.raises(PySparkException, match="does not fit"):
        R.trader_daily(make_fills(spark, [base, {**base, **large}])).collect()


def test_profiles_do_not_read_hashes(spark, sf001):
    plan = jobs.profiles_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "hash:string" not in plan


def test_position_jobs_leave_nothing_cached(spark, sf001):
    spark.catalog.clearCache()
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    for job in (jobs.closed_trades, jobs.net_exposure, jobs.turnover, jobs.classify_strict):
        job(spark, sf001).count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_every_derived_relation_answers_sql(spark, sf001):
    names = adhoc.register_views(spark, sf001, jobs.DEFAULT_AS_OF, prefix="v_")
    assert {"v_" + n for n in (
        "fills", "trader_daily", "coin_daily", "builder_daily", "trader_profiles", "smart_money_users", "smart_money_positions",
        "smart_money_daily", "smart_money_watchlist", "dataset_stats", "maker_taker_stats", "trader_type_stats",
        "top_traders_by_type", "top_traders", "worst_traders", "recent_liquidations")} == set(names)
    assert all(adhoc.query(spark, f"SELECT * FROM {n} LIMIT 1").columns for n in names)
    assert adhoc.query(spark, "SELECT total_fills FROM v_dataset_stats").first()[0] == spark.table("v_fills").count()


def test_maker_taker_rows_carry_the_one_row_form(spark, sf001):
    one = jobs.maker_taker_stats(spark, sf001).first()
    rows = {r.label: (r.fills, r.pct) for r in jobs.maker_taker_rows(spark, sf001).collect()}
    assert rows == {"Maker": (one.maker_fills, one.maker_pct), "Taker": (one.taker_fills, one.taker_pct)}


def test_confluence_flags_crowded_one_sided_buying(spark):
    """Six smart wallets buy BTC; single ones trade five other coins."""
    now, base = 50 * DAY_MS, dict(px="10", sz="3", side="B", crossed=True)
    fills = [{**base, "time": now - 1, "tid": i, "user_address": f"0x{i}", "coin": "BTC", "dir": "Open Long"} for i in range(6)]
    fills += [{**base, "time": now - HOUR_MS, "tid": 10 + i, "user_address": "0x1", "coin": f"C{i}", "dir": d}
              for i, d in enumerate(["Open Long", "Open Short", "Close Long", "Open Short", "Open Long"])]
    fills += [{**base, "time": now - 1, "tid": 20, "user_address": "0x2", "coin": "BTC", "dir": "Open Short"},
              {**base, "time": now, "tid": 21, "user_address": "0x3", "coin": "BTC", "dir": "Open Short"},
              {**base, "time": now - HOUR_MS - 1, "tid": 22, "user_address": "0x3", "coin": "BTC", "dir": "Open Short"},
              {**base, "time": now - 1, "tid": 23, "user_address": "0xretail", "coin": "BTC", "dir": "Open Short"}]
    smart = spark.createDataFrame([(f"0x{i}",) for i in range(6)], "user_address string")
    got = {r.coin: r for r in S.confluence_alerts(make_fills(spark, fills), smart, now).collect()}
    btc = got["BTC"]
    assert (btc.long_volume, btc.short_volume, btc.traders, btc.ls_ratio, btc.alert) == (180, 30, 6, 6.0, True)
    assert btc.z == pytest.approx((6 - 11 / 6) / (25 / 6) ** 0.5)
    assert len(got) == 6 and not any(r.alert for c, r in got.items() if c != "BTC")


def test_audit_sample_and_its_trade(spark):
    base = dict(time=1, coin="BTC", px="10", sz="11", user_address="0xa", dir="Buy")
    rows = [{**base, "tid": t, "side": s, "hash": h, "sz": z} for t, h, z in
            ((1, "0x" + "0" * 64, "11"), (2, "0x" + "ab" * 32, "10"), (3, "0x" + "cd" * 32, "11"), (4, None, "11")) for s in "AB"]
    fills = make_fills(spark, rows)
    sample = V.audit_sample(fills, n=5)
    assert {r.tid for r in sample.collect()} == {3}
    assert sorted((r.tid, r.side) for r in V.trade_pair(fills, sample).collect()) == [(3, "A"), (3, "B")]

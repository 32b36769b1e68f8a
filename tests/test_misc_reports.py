"""Approximate queries within their bounds, explorer blocks, enrichment and
the archive-to-profile build."""

from __future__ import annotations

import json
import tempfile

import numpy as np
from pyspark.sql import functions as F

from perpscope import jobs
from perpscope.operators import enrich, reports
from perpscope.operators import rollups as R
from perpscope.plans.archive_profiles import profiles_from_archive
from perpscope.sources import explorer
from tests.conftest import make_fills


def test_approx_traders_within_bound(spark, sf01):
    fills = jobs.fills_of(spark, sf01)
    approx = enrich.approx_daily_coin_traders(fills)
    exact = R.coin_daily(fills).select("day", "coin", F.col("unique_traders").alias("exact"))
    rows = approx.join(exact, ["day", "coin"]).collect()
    assert rows and all(abs(r.approx_traders - r.exact) <= max(2, 0.05 * r.exact) for r in rows)


def test_approx_percentiles_within_rank_bound(spark, sf01):
    prof = jobs.profiles_of(spark, sf01)
    got = reports.approx_pnl_percentiles(prof).first()
    values = np.sort(np.array([float(r.net_pnl) for r in prof.select("net_pnl").collect()]))
    n = len(values)
    for q, name in zip(reports.PERCENTILES, reports.PERCENTILE_NAMES):
        ranks = np.nonzero(values == got[name])[0] + 1
        assert ranks.size and min(abs(ranks - q * n)) <= 0.01 * n + 1, name


def test_explorer_blocks(spark):
    txs = [
        json.dumps([{"user": "0xa", "actions": [{"type": "order"}, {"type": None}, {}]}, {"user": "0xb", "actions": []}]),
        "[]",
        json.dumps([{"user": "0xc", "actions": [{"type": "Order"}]}]),
    ]
    blocks = spark.createDataFrame([(5, "t5", "h", txs[0]), (5, "t5", "h", txs[0]), (3, None, "h", txs[1]),
                                    (9, "t9", "h", txs[2])], "height long, block_time string, hash string, txs string")
    s = explorer.block_summary(blocks).first()
    assert (s.blocks, s.first_height, s.last_height, s.first_block_time) == (3, 3, 9, None)
    counts = {r.action_type: r.actions for r in explorer.action_counts(blocks).collect()}
    assert counts == {"order": 1, "unknown": 2, "Order": 1}


def test_enrichment_flags(spark):
    base = dict(user_address="0xa", coin="BTC", px="2.5", sz="4", side="B", time=0)
    df = make_fills(spark, [{**base, "tid": 1, "dir": "Close Long", "closed_pnl": "3", "crossed": False},
                            {**base, "tid": 2, "dir": None, "closed_pnl": "", "crossed": None, "fee": "x"}])
    got = {r.tid: r for r in enrich.fill_enrichment(df).collect()}
    assert float(got[1].volume) == 10.0 and got[1].is_maker and got[1].is_close and got[1].is_win
    assert got[2].is_maker is None and not got[2].is_close and not got[2].is_win
    assert float(got[2].pnl) == 0.0 and float(got[2].fee_num) == 0.0


def test_profiles_from_archive_count_each_fill_once(spark):
    fill = {"coin": "BTC", "px": "10", "sz": "1", "side": "B", "time": 1770000000000, "dir": "Open Long",
            "closedPnl": "0.0", "crossed": True, "fee": "0.1", "tid": 1, "oid": 1}
    line = json.dumps({"block_time": "t", "events": [["0xu", fill]]})
    other = json.dumps({"block_time": "t", "events": [["0xu", {**fill, "tid": 2}]]})
    lines = spark.createDataFrame([("fills_by_block/hourly/20260202/1.lz4", 1, line),
                                   ("fills_by_block/hourly/20260202/2.lz4", 1, line),
                                   ("fills_by_block/hourly/20260202/2.lz4", 2, other),
                                   ("fills_by_block/hourly/20260202/2.lz4", 3, "{bad")],
                                  "archive_key string, line_no long, line string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p = profiles_from_archive(spark, lines, root).first()
    assert p.total_fills == 2 and float(p.total_volume) == 20.0
    assert spark.read.parquet(f"{root}/quarantine").count() == 1

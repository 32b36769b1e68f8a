"""Incremental refresh windows, snapshots and the new-wallet screen."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path
from perpscope.plans import screening
from perpscope.schema import DAY_MS

AS_OF = 100 * DAY_MS


def test_screen_flags_new_wallets_and_keeps_errors(spark):
    watch = spark.createDataFrame([
        ("0xnew", 1000.125, 3.0, 0.55555, 5000.0, 20), ("0xold", 10.0, 2.0, None, 10.0, 15),
        ("0xerr", 5.0, 1.5, 0.5, 1.0, 14), ("0xnone", 1.0, 1.2, 0.5, 1.0, 14)],
        "user_address string, net_pnl double, sharpe_ratio double, win_rate double, total_volume double, "
        "trading_days long")
    # Made-up history rows for the test, one failed lookup among them.
    hist = spark.createDataFrame([
        ("0xnew", screening.DEFAULT_CUTOFF_MS + 5, None), ("0xnew", screening.DEFAULT_CUTOFF_MS + 9, None),
        ("0xold", screening.DEFAULT_CUTOFF_MS - 1, None), ("0xold", screening.DEFAULT_CUTOFF_MS + 1, None),
        ("0xerr", None, "HTTP 429")], "user_address string, time long, error string")
    scr = screening.new_smart_money_screen(watch, hist)
    got = {r.address: r for r in scr.collect()}
    assert got["0xnew"].is_new and not got["0xold"].is_new
    assert not got["0xerr"].is_new and got["0xerr"].error == "HTTP 429"
    assert not got["0xnone"].is_new and got["0xnone"].error is None
    assert got["0xnew"].db_pnl == 1000.12 and got["0xnew"].win_rate == 0.5556
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    screening.write_jsonl(scr, path)
    recs = [json.loads(x) for f in Path(path).glob("*.json") for x in f.read_text().splitlines()]
    assert {r["address"]: ("error" in r) for r in recs} == {"0xnew": False, "0xold": False, "0xerr": True,
                                                             "0xnone": False}
    assert [r.address for r in screening.capital_efficient_new(scr).collect()] == ["0xnew"]

"""Position reconstruction against a plain sequential walk."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from perpscope.operators import positions as D
from tests.conftest import make_fills

DIRS = ["Open Long", "Open Short", "Close Long", "Close Short", "Long > Short", "Short > Long", "Buy", None]


def sequential_trades(rows):
    """The walk as a loop: one (tid, holding time) per close on an open position."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault((r["user_address"], r["coin"]), []).append(r)
    for hist in by_key.values():
        hist.sort(key=lambda r: (r["time"], r["tid"], r["oid"]))
        size, entry = Decimal(0), None
        for r in hist:
            d = r["dir"] or ""
            sz = Decimal(r["sz"])
            if d.startswith("Open"):
                if size == 0:
                    entry = r["time"]
                size += sz
            elif d.startswith("Close"):
                if size > 0:
                    out.append((r["tid"], r["time"] - entry))
                size -= sz
                if size <= 0:
                    size, entry = Decimal(0), None
    return sorted(out)


def random_history(rng: random.Random, n: int):
    rows = []
    for i in range(n):
        rows.append(dict(
            time=rng.randint(0, 40) * 1000 + rng.choice([0, 0, 1]), user_address=rng.choice(["0xa", "0xb"]),
            coin=rng.choice(["BTC", "ETH"]), dir=rng.choice(DIRS), sz=str(rng.choice([1, 2, 3, 0.5])),
            px="10", side=rng.choice(["A", "B"]), tid=i, oid=rng.randint(0, 3), closed_pnl="1"))
    return rows


def test_worked_example(spark):
    ex = [(1, "Close Long", 1), (2, "Open Long", 2), (3, "Close Long", 1), (4, "Long > Short", 1),
          (5, "Close Long", 5), (6, "Open Long", 1), (8, "Close Long", 1)]
    rows = [dict(time=t, user_address="0xa", coin="BTC", dir=d, sz=str(s), px="1", side="B", tid=i, oid=i)
            for i, (t, d, s) in enumerate(ex)]
    got = D.closed_trades(make_fills(spark, rows)).orderBy("exit_time").collect()
    assert [(r.exit_time, r.holding_period_ms) for r in got] == [(3, 1), (5, 3), (8, 2)]


@pytest.mark.parametrize("seed", range(6))
def test_walk_equals_sequential_loop(spark, seed):
    rng = random.Random(seed)
    rows = random_history(rng, 60)
    # Small chunks force the carries across many chunk boundaries.
    for chunk_ms in (1000, 7000, 10 ** 9):
        got = D.closed_trades(make_fills(spark, rows), chunk_ms=chunk_ms).select("tid", "holding_period_ms")
        assert sorted(tuple(r) for r in got.collect()) == sequential_trades(rows), chunk_ms


def test_net_exposure_is_running_signed_sum(spark):
    rows = [dict(time=t, user_address="0xa", coin="BTC", side=s, sz=z, px="1", tid=i, oid=0, dir="Open Long")
            for i, (t, s, z) in enumerate([(1, "B", "2"), (2, "A", "5"), (2, "B", "1.5"), (9, "A", "0.5")])]
    got = D.net_exposure(make_fills(spark, rows), chunk_ms=2).orderBy("tid").collect()
    assert [float(r.exposure) for r in got] == [2.0, -3.0, -1.5, -2.0]


def test_trade_metrics_profit_factor(spark):
    trades = spark.createDataFrame(
        [("0xa", 3600000, Decimal("10")), ("0xa", 7200000, Decimal("-5")), ("0xb", 0, Decimal("1"))],
        "user_address string, holding_period_ms long, closed_pnl decimal(38,10)")
    got = {r.user_address: r for r in D.trade_metrics(trades).collect()}
    assert got["0xa"].profit_factor == 2.0 and got["0xa"].avg_hold_hours == 1.5
    assert got["0xa"].win_rate == 0.5
    assert got["0xb"].profit_factor == float("inf")


def test_max_drawdown_starts_from_zero(spark):
    daily = spark.createDataFrame(
        [("0xa", 0, Decimal("-5")), ("0xa", 1, Decimal("10")), ("0xa", 2, Decimal("-7")), ("0xb", 0, Decimal("3"))],
        "user_address string, day long, realized_pnl decimal(38,8)")
    got = {r.user_address: float(r.max_drawdown) for r in D.max_drawdown(daily).collect()}
    assert got == {"0xa": 7.0, "0xb": 0.0}


def test_behaviour_classes_at_their_thresholds(spark):
    """Each row meets every bound of its class exactly; its neighbour misses one."""
    from perpscope.operators import positions as D
    rows = {   # maker share, edge, PnL, Sharpe, turnover, hours held: class, strict class
        "hft": (0.70, 0.001, 0, 0.0, 5.0, 1.0, "HFT", "HFT"),
        "slower": (0.70, 0.001, 0, 0.0, 4.9, 1.0, "RETAIL", "RETAIL"),
        "smart": (0.1, 0.001, 100000, 1.0, 1.0, 1.0, "SMART_DIRECTIONAL", "RETAIL"),
        "poorer": (0.1, 0.001, 99999, 1.0, 1.0, 1.0, "RETAIL", "RETAIL"),
        "smarter": (0.1, 0.001, 500000, 1.5, 1.0, 1.0, "SMART_DIRECTIONAL", "SMART_DIRECTIONAL"),
        "wilder": (0.1, 0.001, 500000, 1.4, 1.0, 1.0, "SMART_DIRECTIONAL", "RETAIL"),
        "basis": (0.5, 0.0, 0, 0.0, 0.5, 24.0, "BASIS", "LIKELY_BASIS"),
        "taker": (0.49, 0.0, 0, 0.0, 0.5, 24.0, "RETAIL", "LIKELY_BASIS"),
        "active": (0.5, 0.0, 0, 0.0, 0.51, 24.0, "BASIS", "RETAIL"),
        "unknown": (None, None, None, None, None, None, "RETAIL", "RETAIL"),
    }
    profiles = spark.createDataFrame([(u, *r[:4]) for u, r in rows.items()],
                                     "user_address string, maker_pct double, mtm_tv double, realized_pnl int, sharpe_ratio double")
    turn = spark.createDataFrame([(u, r[4]) for u, r in rows.items()], "user_address string, turnover double")
    held = spark.createDataFrame([(u, r[5]) for u, r in rows.items()], "user_address string, avg_hold_hours double")
    for classify, column in ((D.classify_behaviour, 6), (D.classify_strict, 7)):
        got = {r.user_address: r.behaviour_type for r in classify(profiles, turn, held).collect()}
        assert got == {u: r[column] for u, r in rows.items()}

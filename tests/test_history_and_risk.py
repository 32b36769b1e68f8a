"""Hand-made histories for signals without hindsight and for risk warnings."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

from perpscope.operators import history, neighbours
from perpscope.operators.clustering import FEATURES
from perpscope.operators.profiles import trader_profiles
from perpscope.operators.rollups import trader_daily
from perpscope.schema import DAY_MS, HOUR_MS
from tests.conftest import make_fills

T0 = 1771200000000                  # a UTC day's start


def fill(user, time, **other):
    """A made-up fill; trade ids follow the time."""
    return {"user_address": user, "coin": "ABC", "px": "10.0", "sz": "1.0", "side": "B", "dir": "Open Long", "time": time, "tid": time} | other


def test_later_days_change_no_earlier_class(spark):
    gains = [60000, 70000, 65000, -400000, 10, 900000]
    rows = [fill("w", T0 + d * DAY_MS, closed_pnl=f"{g}.0", crossed=True) for d, g in enumerate(gains)]
    whole = history.trader_class_history(trader_daily(make_fills(spark, rows))).orderBy("valid_from").collect()
    assert [r.trader_type for r in whole] == ["RETAIL", "SMART_DIRECTIONAL", "RETAIL", "SMART_DIRECTIONAL"]
    assert [r.valid_to for r in whole] == [*[r.valid_from for r in whole[1:]], None]
    assert [r.previous_type for r in whole] == [None, *[r.trader_type for r in whole[:-1]]]
    for days in range(1, 7):                       # a profile of the first days is the class in force on the last of them
        known = trader_profiles(trader_daily(make_fills(spark, rows[:days]))).first()["trader_type"]
        last = T0 + (days - 1) * DAY_MS
        assert known == next(r.trader_type for r in reversed(whole) if r.valid_from <= last)


def test_a_class_counts_from_the_next_day_on(spark):
    day = T0 + 10 * DAY_MS
    rows = [fill("w", day + h * HOUR_MS, px=f"{10 + h}.0") for h in (0, 1, 3, 24, 25)] + [fill("x", day + 60 * HOUR_MS)]
    classes = spark.createDataFrame([("w", day, day + DAY_MS, "SMART_DIRECTIONAL", None), ("w", day + DAY_MS, None, "RETAIL", "SMART_DIRECTIONAL")],
                                    "user_address string, valid_from long, valid_to long, trader_type string, previous_type string")
    backtest = history.confluence_backtest(make_fills(spark, rows), classes)
    found = backtest.orderBy("hour").collect()
    assert [r.long_volume for r in found] == [Decimal(34), Decimal(35)]          # the day on which it left still counts
    assert found[0].return_1h == 35 / 34 - 1 and found[1].return_1h == 0.0       # no later fill: the price stands
    assert found[0].return_24h == 35 / 34 - 1
    summary = {(r.horizon, r.rows): r.n for r in history.backtest_summary(backtest).collect()}
    assert summary == {("return_1h", "all"): 2, ("return_24h", "all"): 2}


def test_fills_of_the_same_millisecond_do_not_count(spark):
    profiles = spark.createDataFrame([("s", "SMART_DIRECTIONAL"), ("r", "RETAIL")], "user_address string, trader_type string")
    rows = [fill("s", T0, sz="2.0"), fill("r", T0, closed_pnl="1.0", tid=1), fill("r", T0 + 1, closed_pnl="10.0"),
            fill("s", T0 + 3 * HOUR_MS, sz="5.0", side="A", closed_pnl="7.0"), fill("r", T0 + 9 * HOUR_MS, closed_pnl="100.0"),
            fill("r", T0, coin="XYZ", closed_pnl="oops", tid=2)]
    found = {(r.user_address, r.coin): tuple(map(int, r[3:])) for r in history.trade_pnl_attribution(make_fills(spark, rows), profiles).collect()}
    assert found == {("r", "ABC"): (111, 10, 100, 1), ("s", "ABC"): (7, 7, 0, 0), ("r", "XYZ"): (0, 0, 0, 0)}


def test_short_lists_of_many_blocks_hold_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WATCHED_ROWS", 4)
    monkeypatch.setattr(neighbours, "TRADER_ROWS", 25)
    chosen = random.Random(6)
    rows = [(f"w{i:03}", *[float(chosen.randrange(4)) for _ in FEATURES]) for i in range(120)]       # many ties
    features = spark.createDataFrame(rows, "user_address string, " + ", ".join(f"{f} double" for f in FEATURES))
    profiles = features.selectExpr("user_address", "'RETAIL' AS trader_type")
    watched = [f"w{i:03}" for i in range(0, 120, 9)] + ["unknown"]
    found = neighbours.similar_wallets(features, spark.createDataFrame([(w,) for w in watched], "user_address string"), profiles, 7).collect()
    point = {r[0]: r[1:] for r in rows}
    expected = []
    for w in watched[:-1]:
        near = sorted((sum((a - b) ** 2 for a, b in zip(point[w], p)) ** 0.5, u) for u, p in point.items() if u != w)[:7]
        expected += [(w, rank, u, d) for rank, (d, u) in enumerate(near, 1)]
    assert sorted(tuple(r[:4]) for r in found) == expected

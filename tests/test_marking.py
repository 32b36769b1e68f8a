"""Markouts, marked profit and load checks on hand-made rows."""

from __future__ import annotations

import datetime
import random

from perpscope.operators.marking import marked_pnl, trader_markouts
from perpscope.schema import DAY_MS, HOUR_MS
from perpscope.sources.reconciliation import load_reconciliation
from tests.conftest import make_fills

T0 = 1771200000000                  # a UTC day's start


def trades(n: int, seed: int) -> list[dict]:
    """Both sides of made-up trades among five wallets in two coins."""
    chosen, rows = random.Random(seed), []
    for tid in range(n):
        buyer, seller = chosen.sample("abcde", 2)
        shared = {"coin": chosen.choice(["ABC", "XYZ"]), "px": f"{chosen.randrange(90, 110)}.5", "sz": f"{chosen.randrange(1, 9)}.0",
                  "time": T0 + chosen.randrange(5 * DAY_MS), "tid": tid}
        taker = chosen.random() < 0.5
        rows += [shared | {"user_address": buyer, "side": "B", "crossed": taker}, shared | {"user_address": seller, "side": "A", "crossed": not taker}]
    return rows


def test_wallets_win_what_others_lose(spark):
    found = marked_pnl(make_fills(spark, trades(60, 1))).collect()
    by_day = {d: sum(r.marked_pnl for r in found if r.day == d) for d in {r.day for r in found}}
    assert by_day == {T0 + d * DAY_MS: 0 for d in range(5)}
    assert any(r.drawdown > 0 for r in found) and all(r.drawdown >= 0 for r in found)


def test_a_held_position_follows_the_market(spark):
    rows = [{"user_address": "w", "coin": "ABC", "px": "10.0", "sz": "1.0", "side": "B", "start_position": "2.0", "time": T0, "tid": 1},
            {"user_address": "x", "coin": "ABC", "px": "7.0", "sz": "1.0", "side": "A", "start_position": "oops", "time": T0 + 2 * DAY_MS, "tid": 2}]
    found = {(r.user_address, (r.day - T0) // DAY_MS): tuple(map(int, r[2:])) for r in marked_pnl(make_fills(spark, rows)).collect()}
    assert found == {("w", 0): (0, 30, 0), ("w", 1): (0, 30, 0), ("w", 2): (-9, 21, 9), ("x", 2): (0, 7, 0)}


def test_markouts_equal_a_plain_look_up(spark):
    rows = trades(80, 2)
    newest, order = max(r["time"] for r in rows), lambda r: (r["time"], r["tid"], r["side"])
    expected = {}
    for r in rows:
        key, size, price = (r["user_address"], "taker" if r["crossed"] else "maker"), float(r["sz"]), float(r["px"])
        for i, h in enumerate((60_000, HOUR_MS, DAY_MS)):
            gain, worth = expected.setdefault(key, [[0.0, 0.0] for _ in range(3)])[i]
            if r["time"] + h <= newest:
                later = float(max((o for o in rows if o["coin"] == r["coin"] and o["time"] < r["time"] + h), key=order)["px"])
                expected[key][i] = [gain + size * (later - price) * (1 if r["side"] == "B" else -1), worth + size * price]
    for chunk in (HOUR_MS, 7 * HOUR_MS):
        found = {(r.user_address, r.role): r[4:] for r in trader_markouts(make_fills(spark, rows), chunk).collect()}
        assert found.keys() == expected.keys()
        for key, values in found.items():
            for value, (gain, worth) in zip(values, expected[key]):
                assert (value is None) == (worth == 0) and (value is None or abs(value - 10000 * gain / worth) < 1e-6)


def test_each_hour_gets_its_first_fault(spark):
    def key(hour: str) -> str:
        return f"fills_by_block/hourly/20260216/{hour}.lz4"

    at = datetime.datetime(2026, 3, 1)
    listing = spark.createDataFrame([(key(h), 10, at) for h in ("0", "1", "2", "3", "4")] + [("README", 5, at)], "key string, size long, last_modified timestamp")
    ledger = spark.createDataFrame([("20260216/00.parquet", 1, at), ("20260216/2.parquet", 1, at), ("20260216/02.parquet", 1, at),
                                    ("20260216/03.parquet", 9, at), ("20260216/04.parquet", 1, at), ("notes.txt", 1, at)],
                                   "file_id string, rows_loaded int, loaded_at timestamp")
    lines = spark.createDataFrame([(key("4"), 1, "  "), (key("0"), 1, '{"events":[["w",{"coin":"ABC"}]]}')], "archive_key string, line_no long, line string")
    fills = make_fills(spark, [{"user_address": "w", "time": T0 + h * HOUR_MS + 5, "tid": h} for h in (0, 2, 3, 4, 7)])
    found = {r.hour: r for r in load_reconciliation(listing, lines, ledger, fills).collect()}
    assert {h: r.status for h, r in found.items()} == {0: "complete", 1: "pending", 2: "repeated", 3: "mismatch", 4: "mismatch", 7: "unlisted"}
    assert found[4].archive_fills == 0 and found[3].archive_fills is None and found[7].table_fills == 1

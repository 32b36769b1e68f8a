"""Rolling trader counts against exact ones, and edge stretches against every split."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from perpscope.operators import trends
from perpscope.schema import DAY_MS
from perpscope.session import new_run_dir
from tests.conftest import make_fills

T0 = 1771200000000                  # a UTC day's start


def test_counts_follow_from_stored_summaries(spark):
    chosen = random.Random(2)
    seen = [(chosen.choice("xxxy"), d, f"w{chosen.randrange(3000)}") for d in (0, 1, 2, 9, 35) for _ in range(1500)]
    seen += [("late", 36, "w1")]

    def fills(rows):
        return make_fills(spark, [{"coin": c, "time": T0 + d * DAY_MS + 5, "user_address": w} for c, d, w in rows])

    store = new_run_dir(spark, "sketches")
    for part in (seen[::2], seen[1::2], seen[:100]):                # late and repeated rows
        trends.add_trader_sketches(fills(part), store)
    rows = trends.rolling_unique_traders(spark, store).collect()
    assert sorted((r.coin, (r.day - T0) // DAY_MS) for r in rows) == [("late", 36), *[(c, d) for c in "xy" for d in range(37)]]
    for r in rows:
        day = (r.day - T0) // DAY_MS
        for n, found in ((7, r.traders_7d), (30, r.traders_30d)):
            exact = len({w for c, d, w in seen if c == r.coin and day - n < d <= day})
            assert abs(found - exact) <= max(2, 0.05 * exact)
    recent = trends.rolling_unique_traders(spark, store, since=T0 + 34 * DAY_MS).collect()
    assert {tuple(r) for r in recent} == {tuple(r) for r in rows if r.day >= T0 + 34 * DAY_MS}


def plain_starts(edges):
    """The cheapest of all splits into stretches of seven days or more."""
    n = len(edges)
    penalty = 2 * (sum((b - a) ** 2 for a, b in zip(edges, edges[1:])) / (n - 1) / 2) * math.log(n)
    best = None
    for cuts in range(n // 7):
        for starts in combinations(range(7, n - 6), cuts):
            bounds = [0, *starts, n]
            if all(b - a >= 7 for a, b in zip(bounds, bounds[1:])):
                cost = sum(sum((e - np.mean(edges[a:b])) ** 2 for e in edges[a:b]) + penalty for a, b in zip(bounds, bounds[1:]))
                if best is None or cost < best[0] - 1e-6:
                    best = cost, bounds[:-1]
    return best[1]


def test_stretches_are_the_cheapest_of_all_splits():
    chosen, several = random.Random(8), 0
    for _ in range(40):
        n = chosen.randrange(14, 27)
        level = [chosen.choice([0, 0, 30]) for _ in range(4)]
        edges = [level[i // 7] + chosen.gauss(0, 4) for i in range(n)]
        starts = trends.best_stretches(np.array(edges))
        assert starts == plain_starts(edges) and starts == trends.best_stretches(np.array(edges) * 1000)
        several += len(starts) > 1
    assert several > 5
    assert trends.best_stretches(np.array([0.1] * 30)) == [0] == trends.best_stretches(np.arange(13.0))


def test_edge_rows(spark):
    days = [("w", T0 + d * DAY_MS, 1.0 if d < 10 else 5.0, 1000.0) for d in range(20)] + [("w", T0 + 99 * DAY_MS, 1.0, 0.0), ("v", T0, 2.0, 1000.0)]
    rows = trends.edge_change_points(spark.createDataFrame(days, "user_address string, day long, realized_pnl double, volume double")).collect()
    assert sorted(tuple(r) for r in rows) == [("v", T0, T0, 1, 20.0), ("w", T0, T0 + 9 * DAY_MS, 10, 10.0),
                                              ("w", T0 + 10 * DAY_MS, T0 + 19 * DAY_MS, 10, 50.0)]

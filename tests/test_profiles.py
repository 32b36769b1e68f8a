"""Profiles: Sharpe ratios, class rules and boundaries, NULL handling."""

from __future__ import annotations

from decimal import Decimal

import pytest

from perpscope import jobs
from perpscope.operators import profiles as P
from perpscope.operators import rollups as R
from tests.conftest import assert_same, make_fills, run_duckdb

DAILY_COLS = ("day long, user_address string, fill_count long, volume decimal(38,16), unique_coins long, "
              "realized_pnl decimal(38,8), fees_paid decimal(38,8), builder_fees_paid decimal(38,8), "
              "taker_fills long, maker_fills long, winning_fills long, losing_fills long, closing_fills long, "
              "open_long_count long, open_short_count long, liquidation_fills long, "
              "liquidation_volume decimal(38,16), twap_fills long, twap_volume decimal(38,16)")


def daily_row(day, user, fills=10, volume="1000", pnl="0", maker=0, liq=0, wins=0, closes=0, fees="0"):
    return (day, user, fills, Decimal(volume), 1, Decimal(pnl), Decimal(fees), Decimal(0), fills - maker, maker,
            wins, closes - wins, closes, 0, 0, liq, Decimal(0), 0, Decimal(0))


def test_profiles_match_sql(spark, sf01):
    got = jobs.trader_profiles(spark, sf01).drop("updated_at")
    assert_same(got, run_duckdb(sf01, P.TRADER_PROFILES_SQL), key=["user_address"])


def test_sharpe_worked_example(spark):
    pnl = ["100", "-50", "200", "150", "-75", "300"]
    daily = spark.createDataFrame([daily_row(i, "0xa", pnl=p) for i, p in enumerate(pnl)], DAILY_COLS)
    prof = P.trader_profiles(daily).first()
    assert prof.sharpe_ratio == pytest.approx(13.6991, abs=1e-4)
    pop = P.sharpe_population(daily).first()
    assert pop.sharpe == pytest.approx(15.0066, abs=1e-4)


def test_flat_sharpe_is_zero(spark):
    daily = spark.createDataFrame([daily_row(0, "0xa", pnl="5"), daily_row(0, "0xb", pnl="5"),
                                   daily_row(1, "0xb", pnl="5")], DAILY_COLS)
    got = {r.user_address: r.sharpe_ratio for r in P.trader_profiles(daily).collect()}
    assert got == {"0xa": 0.0, "0xb": 0.0}


def test_class_order_and_boundaries(spark):
    rows = [
        # 20 % liquidation fills and all maker: liquidator wins, it is tested first.
        daily_row(0, "liq", fills=10, maker=10, liq=2),
        # maker share exactly 0.70 and |edge| exactly 0.001: HFT.
        daily_row(0, "hft", fills=10, maker=7, volume="1000000", pnl="1000"),
        # just under 0.70 maker share: not HFT.
        daily_row(0, "not_hft", fills=1000, maker=699, volume="1000000", pnl="0"),
        # smart: net 100000, edge exactly 0.001, Sharpe well above 1 over two days.
        daily_row(0, "smart", fills=10, volume="50000000", pnl="50000"),
        daily_row(1, "smart", fills=10, volume="50000000", pnl="50001"),
    ]
    daily = spark.createDataFrame(rows, DAILY_COLS)
    got = {r.user_address: r.trader_type for r in P.trader_profiles(daily).collect()}
    assert got["liq"] == "LIQUIDATOR"
    assert got["hft"] == "HFT"
    assert got["not_hft"] == "RETAIL"
    assert got["smart"] == "SMART_DIRECTIONAL"


def test_no_closes_gives_null_win_rate_and_max_daily_coins(spark):
    base = dict(user_address="0xa", px="10", sz="1", side="B", dir="Open Long", closed_pnl="0.0", crossed=True)
    fills = make_fills(spark, [{**base, "time": 1, "coin": "BTC", "tid": 1},
                               {**base, "time": 86400001, "coin": "ETH", "tid": 2}])
    prof = P.trader_profiles(R.trader_daily(fills)).first()
    assert prof.win_rate is None and prof.unique_coins == 1 and prof.trading_days == 2
    from perpscope.operators.positions import lifetime_stats
    assert lifetime_stats(fills).first().unique_coins == 2

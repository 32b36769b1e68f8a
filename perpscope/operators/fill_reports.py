"""Quick reports computed straight from fills, without the rollups.

These keep their own conventions: one-sided volume (each trade appears once
per side, so sums are halved), net PnL before builder fees, and a win rate
over closing fills.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.functions import amount, is_close, notional, to_money

REAL_HASH_PREFIX = "0x"
ZERO_HASH_PREFIX = "0x00000000"


def _half(c: F.Column) -> F.Column:
    return c.cast("double") / F.lit(2.0)


def volume_by_trader(fills: DataFrame, n: int = 10) -> DataFrame:
    g = fills.groupBy("user_address").agg(F.sum(notional()).alias("_v"), F.count(F.lit(1)).alias("_c"))
    return (g.select("user_address", _half(F.col("_v")).alias("volume"), _half(F.col("_c")).alias("trades"))
             .orderBy(F.desc("volume"), "user_address").limit(n))


def pnl_by_trader(fills: DataFrame, n: int = 10) -> DataFrame:
    g = fills.groupBy("user_address").agg(
        F.sum(amount("closed_pnl")).alias("_pnl"), F.sum(amount("fee")).alias("_fee"))
    out = g.select("user_address", to_money("_pnl").alias("realized_pnl"),
                   to_money("_fee").alias("fees"),
                   to_money(F.col("_pnl") - F.col("_fee")).alias("net_pnl"))
    return out.orderBy(F.desc("net_pnl"), "user_address").limit(n)


def maker_ratio(fills: DataFrame, min_fills: int = 10, n: int = 10) -> DataFrame:
    g = (fills.filter(F.col("crossed").isNotNull()).groupBy("user_address")
              .agg(F.count(F.lit(1)).alias("total_trades"),
                   F.count_if(~F.col("crossed")).alias("maker_trades")))
    out = (g.filter(F.col("total_trades") >= min_fills)
            .withColumn("maker_pct", F.col("maker_trades") * F.lit(100.0) / F.col("total_trades")))
    return out.orderBy(F.desc("maker_pct"), F.desc("total_trades"), "user_address").limit(n)


def close_win_rate(fills: DataFrame, min_closes: int = 5, n: int = 10) -> DataFrame:
    g = (fills.filter(is_close()).groupBy("user_address")
              .agg(F.count(F.lit(1)).alias("total_closes"),
                   F.count_if(amount("closed_pnl") > 0).alias("wins")))
    out = (g.filter(F.col("total_closes") >= min_closes)
            .withColumn("win_rate", F.col("wins") * F.lit(100.0) / F.col("total_closes")))
    return out.orderBy(F.desc("win_rate"), F.desc("total_closes"), "user_address").limit(n)


def volume_by_coin(fills: DataFrame, n: int = 10) -> DataFrame:
    g = fills.groupBy("coin").agg(F.sum(notional()).alias("_v"), F.count(F.lit(1)).alias("_c"),
                                  F.countDistinct("user_address").alias("unique_traders"))
    return (g.select("coin", _half(F.col("_v")).alias("volume"), _half(F.col("_c")).alias("trades"),
                     "unique_traders")
             .orderBy(F.desc("volume"), "coin").limit(n))


def quick_profile(fills: DataFrame) -> DataFrame:
    """Per trader: one-sided volume and trades, net PnL before builder fees,
    maker share, close win rate (NULL without closes) and coins traded."""
    pnl = amount("closed_pnl")
    close = is_close()
    g = fills.groupBy("user_address").agg(
        F.sum(notional()).alias("_v"),
        F.count(F.lit(1)).alias("_c"),
        F.sum(pnl).alias("_pnl"),
        F.sum(amount("fee")).alias("_fee"),
        F.count_if(~F.col("crossed")).alias("_maker"),
        F.countDistinct("coin").alias("coins_traded"),
        F.count_if(close).alias("_closes"),
        F.count_if(close & (pnl > 0)).alias("_wins"),
    )
    return g.select(
        "user_address",
        _half(F.col("_v")).alias("volume"),
        _half(F.col("_c")).alias("trades"),
        (F.col("_pnl") - F.col("_fee")).cast("double").alias("net_pnl"),
        (F.col("_maker") * F.lit(100.0) / F.col("_c")).alias("maker_pct"),
        F.when(F.col("_closes") > 0, F.col("_wins") * F.lit(100.0) / F.col("_closes")).alias("win_rate"),
        "coins_traded",
    )


def fills_summary(fills: DataFrame) -> DataFrame:
    g = fills.agg(
        F.count(F.lit(1)).alias("fills"),
        F.countDistinct("user_address").alias("traders"),
        F.countDistinct("coin").alias("coins"),
        F.sum(notional()).alias("_v"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return g.select(
        "fills", F.expr("fills div 2").alias("trades"), "traders", "coins",
        to_money("_v").alias("volume_raw"),
        to_money(F.col("_v").cast("decimal(36,16)") * F.lit(Decimal("0.5"))).alias("volume_one_sided"),
        "first_time", "last_time",
    )


def direction_counts(fills: DataFrame) -> DataFrame:
    return (fills.groupBy("dir").agg(F.count(F.lit(1)).alias("fills"))
                 .orderBy(F.desc("fills"), F.asc_nulls_first("dir")))


def audit_sample(fills: DataFrame, n: int = 1, seed: int = 42) -> DataFrame:
    """A seeded random sample of real-hash fills above 100 notional.

    Rows are ranked by a seeded hash of their key and the lowest ``n`` kept,
    a top-k that every task computes locally; the same seed gives the same
    rows on any partitioning.
    """
    h = F.col("hash")
    eligible = fills.filter(h.startswith(REAL_HASH_PREFIX) & ~h.startswith(ZERO_HASH_PREFIX)
                            & (notional() > 100))
    rank = F.xxhash64(F.col("tid"), F.col("side"), F.lit(seed))
    return (eligible.withColumn("_r", rank).orderBy("_r", "tid", "side").limit(n)
                    .select("tid", "side", "time", "user_address", "coin", "px", "sz", "hash"))


def trade_pair(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """All fills sharing a trade id with ``trades`` (both sides of each trade).

    ``trades`` is a small list of ids; the semi join lets the optimizer
    broadcast it when its measured size allows.
    """
    ids = trades.select("tid").distinct()
    return (fills.join(ids, "tid", "left_semi")
                 .select("tid", "side", "user_address", "coin", "px", "sz", "dir", "crossed"))


# Reference SQL (DuckDB) over the raw fill table.
def _fsql(body: str) -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE], body)


VOLUME_BY_TRADER_SQL = _fsql("""SELECT user_address, SUM(n)::DOUBLE / 2.0 AS volume, COUNT(*)::DOUBLE / 2.0 AS trades
  FROM fv GROUP BY user_address ORDER BY volume DESC, user_address LIMIT 10""")

PNL_BY_TRADER_SQL = _fsql("""SELECT user_address, CAST(SUM(pnl) AS DECIMAL(38,10)) AS realized_pnl,
  CAST(SUM(fee_n) AS DECIMAL(38,10)) AS fees, CAST(SUM(pnl) - SUM(fee_n) AS DECIMAL(38,10)) AS net_pnl
  FROM fv GROUP BY user_address ORDER BY net_pnl DESC, user_address LIMIT 10""")

MAKER_RATIO_SQL = _fsql("""SELECT user_address, COUNT(*) AS total_trades,
  COUNT(*) FILTER (WHERE NOT crossed) AS maker_trades,
  COUNT(*) FILTER (WHERE NOT crossed) * 100.0 / COUNT(*) AS maker_pct
  FROM fv WHERE crossed IS NOT NULL GROUP BY user_address HAVING COUNT(*) >= 10
  ORDER BY maker_pct DESC, total_trades DESC, user_address LIMIT 10""")

CLOSE_WIN_RATE_SQL = _fsql("""SELECT user_address, COUNT(*) AS total_closes, COUNT(*) FILTER (WHERE pnl > 0) AS wins,
  COUNT(*) FILTER (WHERE pnl > 0) * 100.0 / COUNT(*) AS win_rate
  FROM fv WHERE starts_with(dir, 'Close') GROUP BY user_address HAVING COUNT(*) >= 5
  ORDER BY win_rate DESC, total_closes DESC, user_address LIMIT 10""")

VOLUME_BY_COIN_SQL = _fsql("""SELECT coin, SUM(n)::DOUBLE / 2.0 AS volume, COUNT(*)::DOUBLE / 2.0 AS trades,
  COUNT(DISTINCT user_address) AS unique_traders FROM fv GROUP BY coin ORDER BY volume DESC, coin LIMIT 10""")

QUICK_PROFILE_SQL = _fsql("""SELECT user_address, SUM(n)::DOUBLE / 2.0 AS volume, COUNT(*)::DOUBLE / 2.0 AS trades,
  (SUM(pnl) - SUM(fee_n))::DOUBLE AS net_pnl, COUNT(*) FILTER (WHERE NOT crossed) * 100.0 / COUNT(*) AS maker_pct,
  CASE WHEN COUNT(*) FILTER (WHERE starts_with(dir, 'Close')) > 0
       THEN COUNT(*) FILTER (WHERE starts_with(dir, 'Close') AND pnl > 0) * 100.0
            / COUNT(*) FILTER (WHERE starts_with(dir, 'Close')) END AS win_rate,
  COUNT(DISTINCT coin) AS coins_traded FROM fv GROUP BY user_address""")

FILLS_SUMMARY_SQL = _fsql("""SELECT COUNT(*) AS fills, COUNT(*) // 2 AS trades, COUNT(DISTINCT user_address) AS traders,
  COUNT(DISTINCT coin) AS coins, CAST(SUM(n) AS DECIMAL(38,10)) AS volume_raw,
  CAST(SUM(n) * CAST(0.5 AS DECIMAL(2,1)) AS DECIMAL(38,10)) AS volume_one_sided, MIN(time) AS first_time, MAX(time) AS last_time FROM fv""")

DIRECTION_COUNTS_SQL = _fsql("""SELECT dir, COUNT(*) AS fills FROM fv GROUP BY dir ORDER BY fills DESC, dir NULLS FIRST""")

"""Lifetime trader profiles, Sharpe ratios and the rule-based trader class.

Profiles are built from the daily trader rollup, so the shuffle is keyed by
trader over rollup rows (one per active trader-day), never over fills.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.functions import ratio
from perpscope.operators.rollups import DAILY_CTES
from perpscope.schema import HFT, LIQUIDATOR, RETAIL, SMART

PROFILE_COLUMNS = [
    "user_address", "first_trade_time", "last_trade_time", "trading_days",
    "total_fills", "total_volume", "unique_coins", "realized_pnl",
    "fees_paid", "builder_fees_paid", "net_pnl", "maker_pct", "win_rate",
    "mtm_tv", "long_ratio", "liquidation_fills", "liquidation_volume",
    "liquidation_pct", "twap_fills", "twap_volume", "twap_pct",
    "sharpe_ratio", "trader_type", "updated_at",
]

SQRT_365 = math.sqrt(365.0)

# Thresholds of the profile classes, tested in this order.
LIQUIDATOR_MIN_LIQ_SHARE = 0.20
HFT_MIN_MAKER_SHARE = 0.70
HFT_MAX_ABS_EDGE = 0.001
SMART_MIN_NET_PNL = 100000
SMART_MIN_EDGE = 0.001
SMART_MIN_SHARPE = 1.0


def _ratio_parts(threshold: float) -> tuple[int, int]:
    """A decimal threshold as an exact fraction a / b of integers."""
    return Decimal(str(threshold)).as_integer_ratio()


def _at_least(num: Column, den: Column, threshold: float) -> Column:
    """``num / den >= threshold`` on integer counts, exactly: ``num * b >=
    den * a`` for ``threshold = a / b``; false when ``den`` is 0."""
    a, b = _ratio_parts(threshold)
    return (den > 0) & (num * F.lit(b) >= den * F.lit(a))


def _edge_test(realized: Column, volume: Column, threshold: float, absolute: bool = False,
               at_most: bool = False) -> Column:
    """Compare ``realized / volume`` with a threshold exactly in decimals,
    as ``realized * b`` against ``volume * a``.  Both sides are cast to
    widths where Spark keeps every digit (PnL has 8 decimals, volume 16);
    false when the volume is 0 (the ratio would be NULL)."""
    a, b = _ratio_parts(threshold)
    r = F.abs(realized) if absolute else realized
    left = r.cast("decimal(29,8)") * F.lit(b).cast(f"decimal({len(str(b))},0)")
    right = volume.cast(f"decimal({37 - len(str(a))},16)") * F.lit(a).cast(f"decimal({len(str(a))},0)")
    return (volume > 0) & ((left <= right) if at_most else (left >= right))


def sharpe_sample(mean: Column, sd: Column, days: Column) -> Column:
    """Annualized Sharpe of daily PnL with the sample stddev; 0 unless there
    are at least two days and the stddev is positive."""
    return F.when((days >= 2) & (sd > 0), mean / sd * F.lit(SQRT_365)).otherwise(F.lit(0.0))


def classify(liq_fills: Column, fills: Column, maker: Column, realized: Column,
             volume: Column, net_pnl: Column, sharpe: Column) -> Column:
    """First matching class: LIQUIDATOR, HFT, SMART_DIRECTIONAL, else RETAIL.

    Ratio thresholds are tested on the exact counts and decimals behind the
    ratio, so a trader exactly on a boundary is classed the same on any engine.
    A NULL ratio fails its test.
    """
    is_liq = _at_least(liq_fills, fills, LIQUIDATOR_MIN_LIQ_SHARE)
    is_hft = (_at_least(maker, fills, HFT_MIN_MAKER_SHARE)
              & _edge_test(realized, volume, HFT_MAX_ABS_EDGE, absolute=True, at_most=True))
    is_smart = ((net_pnl >= F.lit(SMART_MIN_NET_PNL))
                & _edge_test(realized, volume, SMART_MIN_EDGE)
                & (sharpe >= F.lit(SMART_MIN_SHARPE)))
    return (F.when(F.coalesce(is_liq, F.lit(False)), F.lit(LIQUIDATOR))
             .when(F.coalesce(is_hft, F.lit(False)), F.lit(HFT))
             .when(F.coalesce(is_smart, F.lit(False)), F.lit(SMART))
             .otherwise(F.lit(RETAIL)))


def profile_totals(daily: DataFrame) -> DataFrame:
    """Per trader sums over the daily rollup, plus the daily PnL moments."""
    pnl = F.col("realized_pnl").cast("double")
    return daily.groupBy("user_address").agg(
        F.min("day").alias("first_trade_time"),
        F.max("day").alias("last_trade_time"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("fill_count").alias("total_fills"),
        F.sum("volume").alias("total_volume"),
        F.max("unique_coins").alias("unique_coins"),
        F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("fees_paid").alias("fees_paid"),
        F.sum("builder_fees_paid").alias("builder_fees_paid"),
        F.sum("maker_fills").alias("_maker"),
        F.sum("taker_fills").alias("_taker"),
        F.sum("winning_fills").alias("_wins"),
        F.sum("closing_fills").alias("_closes"),
        F.sum("open_long_count").alias("_longs"),
        F.sum("open_short_count").alias("_shorts"),
        F.sum("liquidation_fills").alias("liquidation_fills"),
        F.sum("liquidation_volume").alias("liquidation_volume"),
        F.sum("twap_fills").alias("twap_fills"),
        F.sum("twap_volume").alias("twap_volume"),
        F.avg(pnl).alias("_mean"),
        F.stddev_samp(pnl).alias("_sd"),
    )


def trader_profiles(daily: DataFrame) -> DataFrame:
    """One row per trader: lifetime totals, ratios (NULL on a zero
    denominator), the sample Sharpe ratio and the trader class.

    ``first_trade_time`` and ``last_trade_time`` are day starts, and
    ``unique_coins`` is the largest daily count, as the daily grain dictates.
    """
    t = profile_totals(daily)
    net = F.col("realized_pnl") - F.col("fees_paid") - F.col("builder_fees_paid")
    sharpe = sharpe_sample(F.col("_mean"), F.col("_sd"), F.col("trading_days"))
    out = (t.withColumn("net_pnl", net)
            .withColumn("sharpe_ratio", sharpe)
            .withColumn("maker_pct", ratio("_maker", "total_fills"))
            .withColumn("win_rate", ratio("_wins", "_closes"))
            .withColumn("mtm_tv", ratio("realized_pnl", "total_volume"))
            .withColumn("long_ratio", ratio("_longs", F.col("_longs") + F.col("_shorts")))
            .withColumn("liquidation_pct", ratio("liquidation_fills", "total_fills"))
            .withColumn("twap_pct", ratio("twap_volume", "total_volume"))
            .withColumn("trader_type", classify(
                F.col("liquidation_fills"), F.col("total_fills"), F.col("_maker"),
                F.col("realized_pnl"), F.col("total_volume"), F.col("net_pnl"),
                F.col("sharpe_ratio")))
            .withColumn("updated_at", F.current_timestamp()))
    return out.select(*PROFILE_COLUMNS)


def smart_money_users(profiles: DataFrame) -> DataFrame:
    """Wallets classed SMART_DIRECTIONAL: the lookup set of every signal."""
    return profiles.filter(F.col("trader_type") == SMART).select("user_address")


def sharpe_population(daily: DataFrame, risk_free: float = 0.0) -> DataFrame:
    """Annualized Sharpe of daily realized PnL with the population stddev
    and a per-day risk-free rate; 0 when the stddev is 0."""
    pnl = F.col("realized_pnl").cast("double")
    g = daily.groupBy("user_address").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.avg(pnl).alias("_mean"),
        F.stddev_pop(pnl).alias("_sd"),
    )
    sharpe = F.when(F.col("_sd") > 0,
                    (F.col("_mean") - F.lit(float(risk_free))) / F.col("_sd") * F.lit(SQRT_365)
                    ).otherwise(F.lit(0.0))
    return g.select("user_address", "trading_days", sharpe.alias("sharpe"))


# Reference SQL (DuckDB) for profiles: ``prof`` is one row per trader at
# full precision, built on the daily rollup CTEs of the rollups module.
PROFILE_CTE = """pt AS (
  SELECT user_address, MIN(day) AS first_trade_time, MAX(day) AS last_trade_time,
         COUNT(*) AS trading_days, SUM(fill_count)::BIGINT AS total_fills, SUM(volume) AS total_volume,
         MAX(unique_coins) AS unique_coins, SUM(realized_pnl) AS realized_pnl, SUM(fees_paid) AS fees_paid,
         SUM(builder_fees_paid) AS builder_fees_paid, SUM(maker_fills)::BIGINT AS maker_n,
         SUM(winning_fills)::BIGINT AS wins, SUM(closing_fills)::BIGINT AS closes,
         SUM(open_long_count)::BIGINT AS longs, SUM(open_short_count)::BIGINT AS shorts,
         SUM(liquidation_fills)::BIGINT AS liquidation_fills, SUM(liquidation_volume) AS liquidation_volume,
         SUM(twap_fills)::BIGINT AS twap_fills, SUM(twap_volume) AS twap_volume,
         AVG(realized_pnl::DOUBLE) AS m, STDDEV_SAMP(realized_pnl::DOUBLE) AS sd
  FROM td GROUP BY user_address),
pr AS (
  SELECT *, realized_pnl - fees_paid - builder_fees_paid AS net_pnl,
         CASE WHEN trading_days >= 2 AND sd > 0 THEN m / sd * SQRT(365) ELSE 0 END AS sharpe_ratio,
         CASE WHEN total_fills <> 0 THEN maker_n::DOUBLE / total_fills::DOUBLE END AS maker_pct,
         CASE WHEN closes <> 0 THEN wins::DOUBLE / closes::DOUBLE END AS win_rate,
         CASE WHEN total_volume <> 0 THEN realized_pnl::DOUBLE / total_volume::DOUBLE END AS mtm_tv,
         CASE WHEN longs + shorts <> 0 THEN longs::DOUBLE / (longs + shorts)::DOUBLE END AS long_ratio,
         CASE WHEN total_fills <> 0 THEN liquidation_fills::DOUBLE / total_fills::DOUBLE END AS liquidation_pct,
         CASE WHEN total_volume <> 0 THEN twap_volume::DOUBLE / total_volume::DOUBLE END AS twap_pct
  FROM pt),
prof AS (
  SELECT *, CASE
      WHEN total_fills > 0 AND liquidation_fills * 5 >= total_fills THEN 'LIQUIDATOR'
      WHEN total_fills > 0 AND maker_n * 10 >= total_fills * 7 AND total_volume > 0
           AND ABS(realized_pnl) * 1000 <= total_volume THEN 'HFT'
      WHEN net_pnl >= 100000 AND total_volume > 0 AND realized_pnl * 1000 >= total_volume
           AND sharpe_ratio >= 1 THEN 'SMART_DIRECTIONAL'
      ELSE 'RETAIL' END AS trader_type
  FROM pr)"""

PROFILE_CTES = [*DAILY_CTES, PROFILE_CTE]


def profile_sql(body: str) -> str:
    """A reference query over ``prof`` (and the daily CTEs)."""
    return "WITH " + ",\n".join(PROFILE_CTES) + "\n" + body

TRADER_PROFILES_SQL = "WITH " + ",\n".join(PROFILE_CTES) + """
SELECT user_address, first_trade_time, last_trade_time, trading_days, total_fills,
       CAST(total_volume AS DECIMAL(38,10)) AS total_volume, unique_coins,
       CAST(realized_pnl AS DECIMAL(38,10)) AS realized_pnl, CAST(fees_paid AS DECIMAL(38,10)) AS fees_paid,
       CAST(builder_fees_paid AS DECIMAL(38,10)) AS builder_fees_paid, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl,
       maker_pct, win_rate, mtm_tv, long_ratio, liquidation_fills,
       CAST(liquidation_volume AS DECIMAL(38,10)) AS liquidation_volume, liquidation_pct, twap_fills,
       CAST(twap_volume AS DECIMAL(38,10)) AS twap_volume, twap_pct, sharpe_ratio, trader_type
FROM prof
"""

SHARPE_POPULATION_SQL = "WITH " + ",\n".join(DAILY_CTES) + """
SELECT user_address, COUNT(*) AS trading_days,
       CASE WHEN STDDEV_POP(realized_pnl::DOUBLE) > 0
            THEN AVG(realized_pnl::DOUBLE) / STDDEV_POP(realized_pnl::DOUBLE) * SQRT(365) ELSE 0 END AS sharpe
FROM td GROUP BY user_address
"""

SMART_MONEY_USERS_SQL = "WITH " + ",\n".join(PROFILE_CTES) + """
SELECT user_address FROM prof WHERE trader_type = 'SMART_DIRECTIONAL'
"""

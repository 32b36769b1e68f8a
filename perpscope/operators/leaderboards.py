"""Trader leaderboards over profiles.

Every bounded board is ``filter -> orderBy(metric, user_address) -> limit``,
which Spark plans as ``TakeOrderedAndProject``: each task keeps its own top
``n`` and only those rows meet in the final merge, so the cost is one scan
of the profiles with no shuffle of the full input.  Ties always break on
``user_address`` so the boards are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.functions import ratio, to_money
from perpscope.schema import HFT, LIQUIDATOR, SMART


def _pct(c: str) -> Column:
    return F.col(c) * F.lit(100.0)


def _bps(c: str = "mtm_tv") -> Column:
    return F.col(c) * F.lit(10000.0)


def _top(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    out = df.orderBy(*order, F.col("user_address").asc())
    return out.limit(n) if n is not None else out


def _trader_row(p: DataFrame) -> DataFrame:
    """Columns shared by the winner, loser and activity boards."""
    return p.select(
        "user_address", "trader_type",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        _pct("maker_pct").alias("maker_pct"),
        _pct("win_rate").alias("win_rate"),
        _bps().alias("edge_bps"),
        F.col("sharpe_ratio").alias("sharpe"),
    )


def top_traders(p: DataFrame, min_days: int = 7) -> DataFrame:
    """All traders with at least ``min_days`` trading days, best net PnL first."""
    cols = ["user_address", "trader_type", "net_pnl", "total_volume", "sharpe_ratio",
            "win_rate", "maker_pct", "trading_days", "total_fills"]
    out = p.filter(F.col("trading_days") >= min_days).select(*cols)
    out = out.withColumn("net_pnl", to_money("net_pnl")).withColumn("total_volume", to_money("total_volume"))
    return _top(out, [F.desc("net_pnl")], None)


def worst_traders(p: DataFrame, min_days: int = 7) -> DataFrame:
    """All traders with at least ``min_days`` trading days, worst net PnL first."""
    cols = ["user_address", "trader_type", "net_pnl", "total_volume", "sharpe_ratio",
            "win_rate", "maker_pct", "trading_days"]
    out = p.filter(F.col("trading_days") >= min_days).select(*cols)
    out = out.withColumn("net_pnl", to_money("net_pnl")).withColumn("total_volume", to_money("total_volume"))
    return _top(out, [F.asc("net_pnl")], None)


def top_winners(p: DataFrame, n: int = 20) -> DataFrame:
    return _top(_trader_row(p), [F.desc("net_pnl")], n)


def top_losers(p: DataFrame, n: int = 20) -> DataFrame:
    return _top(_trader_row(p), [F.asc("net_pnl")], n)


def most_active(p: DataFrame, n: int = 20) -> DataFrame:
    return _top(_trader_row(p), [F.desc("volume")], n)


def high_edge(p: DataFrame, min_volume: float = 100000, n: int = 20) -> DataFrame:
    """Largest realized PnL per unit of volume among large traders."""
    out = p.filter(F.col("total_volume") > min_volume).select(
        "user_address", "trader_type",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        _bps().alias("edge_bps"),
        _pct("win_rate").alias("win_rate"),
        F.col("mtm_tv"),
    )
    return _top(out, [F.desc("mtm_tv")], n).drop("mtm_tv")


def top_hft(p: DataFrame, n: int = 20) -> DataFrame:
    out = p.filter(F.col("trader_type") == HFT).select(
        "user_address",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        _pct("maker_pct").alias("maker_pct"),
        _bps().alias("edge_bps"),
        to_money("fees_paid").alias("fees"),
    )
    return _top(out, [F.desc("volume")], n)


def hft_summary(board: DataFrame) -> DataFrame:
    """Totals and means over exactly the rows of the HFT board."""
    return board.agg(
        F.coalesce(F.sum(F.col("trades").cast("double")), F.lit(0.0)).alias("total_trades"),
        F.coalesce(F.sum("volume").cast("double"), F.lit(0.0)).alias("total_volume"),
        F.coalesce(F.sum("net_pnl").cast("double"), F.lit(0.0)).alias("total_pnl"),
        F.avg("maker_pct").alias("avg_maker_pct"),
        F.avg("edge_bps").alias("avg_edge_bps"),
    )


def top_smart(p: DataFrame, n: int = 30) -> DataFrame:
    out = p.filter(F.col("trader_type") == SMART).select(
        "user_address",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        _bps().alias("edge_bps"),
        _pct("win_rate").alias("win_rate"),
        F.col("sharpe_ratio").alias("sharpe"),
        _pct("maker_pct").alias("maker_pct"),
    )
    return _top(out, [F.desc("net_pnl")], n)


def smart_summary(board: DataFrame) -> DataFrame:
    """Count and means over exactly the rows of the smart-trader board."""
    return board.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("trades").cast("double")).alias("avg_trades"),
        F.avg(F.col("volume").cast("double")).alias("avg_volume"),
        F.avg(F.col("net_pnl").cast("double")).alias("avg_pnl"),
        F.avg("edge_bps").alias("avg_edge_bps"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("sharpe").alias("avg_sharpe"),
    )


def top_liquidators(p: DataFrame, n: int = 20) -> DataFrame:
    out = p.filter(F.col("trader_type") == LIQUIDATOR).select(
        "user_address",
        F.col("total_fills").alias("trades"),
        F.col("liquidation_fills").alias("liq_trades"),
        _pct("liquidation_pct").alias("liq_pct"),
        to_money("liquidation_volume").alias("liq_volume"),
        to_money("net_pnl").alias("net_pnl"),
    )
    return _top(out, [F.desc("liq_volume")], n)


def high_win_rate(p: DataFrame, min_win_rate: float = 0.6, min_volume: float = 100000,
                  n: int = 20) -> DataFrame:
    out = p.filter((F.col("win_rate") >= min_win_rate) & (F.col("total_volume") > min_volume)).select(
        "user_address", "trader_type",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        _pct("win_rate").alias("win_rate"),
        _bps().alias("edge_bps"),
    )
    return _top(out, [F.desc("net_pnl")], n)


def best_sharpe(p: DataFrame, min_days: int = 10, min_volume: float = 50000, n: int = 20) -> DataFrame:
    out = p.filter(F.col("sharpe_ratio").isNotNull() & (F.col("trading_days") >= min_days)
                   & (F.col("total_volume") > min_volume)).select(
        "user_address", "trader_type",
        F.col("trading_days").alias("days"),
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("net_pnl").alias("net_pnl"),
        F.col("sharpe_ratio").alias("sharpe"),
        _pct("win_rate").alias("win_rate"),
    )
    return _top(out, [F.desc("sharpe")], n)


def profitable_by_sharpe(p: DataFrame, min_days: int = 5, n: int = 20) -> DataFrame:
    """Profitable traders ranked by Sharpe ratio (NULLs last)."""
    out = p.filter((F.col("net_pnl") > 0) & (F.col("trading_days") >= min_days)).select(
        "user_address", "trader_type",
        F.col("total_fills").alias("trades"),
        to_money("net_pnl").alias("net_pnl"),
        _pct("win_rate").alias("win_rate_pct"),
        "sharpe_ratio", "trading_days",
    )
    return _top(out, [F.desc_nulls_last("sharpe_ratio")], n)


def fee_destroyed(p: DataFrame, min_volume: float = 10000, n: int = 20) -> DataFrame:
    """Traders whose fees exceed the size of their net PnL."""
    out = p.filter((F.col("fees_paid") > F.abs("net_pnl")) & (F.col("total_volume") > min_volume)).select(
        "user_address", "trader_type",
        F.col("total_fills").alias("trades"),
        to_money("total_volume").alias("volume"),
        to_money("fees_paid").alias("fees"),
        to_money("net_pnl").alias("net_pnl"),
        (ratio("fees_paid", F.abs("net_pnl")) * F.lit(100.0)).alias("fees_pct_of_pnl"),
    )
    return _top(out, [F.desc("fees")], n)


def top_twap_users(p: DataFrame, n: int = 15) -> DataFrame:
    """Largest TWAP users with their TWAP share of fills."""
    out = p.filter(F.col("twap_fills") > 0).select(
        "user_address", "trader_type", "twap_fills", "total_fills",
        (ratio("twap_fills", "total_fills") * F.lit(100.0)).alias("twap_pct"),
        to_money("twap_volume").alias("twap_volume"),
        to_money("net_pnl").alias("net_pnl"),
    )
    return _top(out, [F.desc("twap_volume")], n)


def consistency(daily: DataFrame, p: DataFrame, min_days: int = 10,
                min_net_pnl: float = 10000, n: int = 20) -> DataFrame:
    """Share of profitable days, for established profitable traders.

    The per-trader day counts are aggregated from the rollup before the join,
    so the join pairs one row per trader on each side.
    """
    days = daily.groupBy("user_address").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.count_if(F.col("realized_pnl") > 0).alias("profitable_days"),
    )
    share = (F.col("profitable_days").cast("decimal(20,0)") * F.lit(100)
             / F.col("trading_days").cast("decimal(20,0)"))
    days = days.withColumn("profitable_day_pct", F.round(share, 1).cast("double"))
    prof = p.select("user_address", "trader_type", "net_pnl", "sharpe_ratio")
    out = (days.join(prof, "user_address")
               .filter((F.col("trading_days") >= min_days) & (F.col("net_pnl") > min_net_pnl))
               .select("user_address", "trader_type", "trading_days", "profitable_days",
                       "profitable_day_pct", to_money("net_pnl").alias("net_pnl"),
                       F.col("sharpe_ratio").alias("sharpe")))
    return _top(out, [F.desc("profitable_day_pct"), F.desc("net_pnl")], n)


# Reference SQL (DuckDB) over the raw fill table, via the profile CTEs.
def _board(where: str, order: str, n: int | None, cols: str) -> str:
    from perpscope.operators.profiles import profile_sql
    limit = f" LIMIT {n}" if n is not None else ""
    return profile_sql(f"SELECT {cols} FROM prof WHERE {where} ORDER BY {order}, user_address{limit}")




def _profile_ctes() -> list[str]:
    from perpscope.operators.profiles import PROFILE_CTES
    return PROFILE_CTES

_TRADER_ROW_SQL = ("user_address, trader_type, total_fills AS trades, "
                   "CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                   "maker_pct * 100.0 AS maker_pct, win_rate * 100.0 AS win_rate, mtm_tv * 10000.0 AS edge_bps, "
                   "sharpe_ratio AS sharpe")

TOP_TRADERS_SQL = _board("trading_days >= 7", "net_pnl DESC", None,
                         "user_address, trader_type, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                         "CAST(total_volume AS DECIMAL(38,10)) AS total_volume, sharpe_ratio, win_rate, maker_pct, "
                         "trading_days, total_fills")
WORST_TRADERS_SQL = _board("trading_days >= 7", "net_pnl ASC", None,
                           "user_address, trader_type, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                           "CAST(total_volume AS DECIMAL(38,10)) AS total_volume, sharpe_ratio, win_rate, maker_pct, "
                           "trading_days")
TOP_WINNERS_SQL = _board("TRUE", "net_pnl DESC", 20, _TRADER_ROW_SQL)
TOP_LOSERS_SQL = _board("TRUE", "net_pnl ASC", 20, _TRADER_ROW_SQL)
MOST_ACTIVE_SQL = _board("TRUE", "total_volume DESC", 20, _TRADER_ROW_SQL)
HIGH_EDGE_SQL = _board("total_volume > 100000", "mtm_tv DESC", 20,
                       "user_address, trader_type, total_fills AS trades, "
                       "CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                       "mtm_tv * 10000.0 AS edge_bps, win_rate * 100.0 AS win_rate")
TOP_HFT_SQL = _board("trader_type = 'HFT'", "total_volume DESC", 20,
                     "user_address, total_fills AS trades, CAST(total_volume AS DECIMAL(38,10)) AS volume, "
                     "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, maker_pct * 100.0 AS maker_pct, "
                     "mtm_tv * 10000.0 AS edge_bps, CAST(fees_paid AS DECIMAL(38,10)) AS fees")
TOP_SMART_SQL = _board("trader_type = 'SMART_DIRECTIONAL'", "net_pnl DESC", 30,
                       "user_address, total_fills AS trades, CAST(total_volume AS DECIMAL(38,10)) AS volume, "
                       "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, mtm_tv * 10000.0 AS edge_bps, "
                       "win_rate * 100.0 AS win_rate, sharpe_ratio AS sharpe, maker_pct * 100.0 AS maker_pct")
TOP_LIQUIDATORS_SQL = _board("trader_type = 'LIQUIDATOR'", "liquidation_volume DESC", 20,
                             "user_address, total_fills AS trades, liquidation_fills AS liq_trades, "
                             "liquidation_pct * 100.0 AS liq_pct, "
                             "CAST(liquidation_volume AS DECIMAL(38,10)) AS liq_volume, "
                             "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl")
HIGH_WIN_RATE_SQL = _board("win_rate >= 0.6 AND total_volume > 100000", "net_pnl DESC", 20,
                           "user_address, trader_type, total_fills AS trades, "
                           "CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                           "win_rate * 100.0 AS win_rate, mtm_tv * 10000.0 AS edge_bps")
BEST_SHARPE_SQL = _board("sharpe_ratio IS NOT NULL AND trading_days >= 10 AND total_volume > 50000",
                         "sharpe_ratio DESC", 20,
                         "user_address, trader_type, trading_days AS days, total_fills AS trades, "
                         "CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                         "sharpe_ratio AS sharpe, win_rate * 100.0 AS win_rate")
PROFITABLE_BY_SHARPE_SQL = _board("net_pnl > 0 AND trading_days >= 5", "sharpe_ratio DESC NULLS LAST", 20,
                                  "user_address, trader_type, total_fills AS trades, "
                                  "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, win_rate * 100.0 AS win_rate_pct, "
                                  "sharpe_ratio, trading_days")
FEE_DESTROYED_SQL = _board("fees_paid > ABS(net_pnl) AND total_volume > 10000", "fees_paid DESC", 20,
                           "user_address, trader_type, total_fills AS trades, "
                           "CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(fees_paid AS DECIMAL(38,10)) AS fees, "
                           "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, "
                           "CASE WHEN net_pnl <> 0 THEN fees_paid::DOUBLE / ABS(net_pnl)::DOUBLE * 100.0 END AS fees_pct_of_pnl")
TOP_TWAP_USERS_SQL = _board("twap_fills > 0", "twap_volume DESC", 15,
                            "user_address, trader_type, twap_fills, total_fills, "
                            "twap_fills::DOUBLE / total_fills::DOUBLE * 100.0 AS twap_pct, "
                            "CAST(twap_volume AS DECIMAL(38,10)) AS twap_volume, "
                            "CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl")


def _summary(board_sql: str, select: str) -> str:
    return f"SELECT {select} FROM ({board_sql}) b"


HFT_SUMMARY_SQL = _summary(TOP_HFT_SQL, "COALESCE(SUM(trades::DOUBLE), 0) AS total_trades, "
                           "COALESCE(SUM(volume)::DOUBLE, 0) AS total_volume, "
                           "COALESCE(SUM(net_pnl)::DOUBLE, 0) AS total_pnl, AVG(maker_pct) AS avg_maker_pct, "
                           "AVG(edge_bps) AS avg_edge_bps")
SMART_SUMMARY_SQL = _summary(TOP_SMART_SQL, "COUNT(*) AS count, AVG(trades::DOUBLE) AS avg_trades, "
                             "AVG(volume::DOUBLE) AS avg_volume, AVG(net_pnl::DOUBLE) AS avg_pnl, "
                             "AVG(edge_bps) AS avg_edge_bps, AVG(win_rate) AS avg_win_rate, AVG(sharpe) AS avg_sharpe")


CONSISTENCY_SQL = (
    "WITH " + ",\n".join(_profile_ctes())
    + """,
dd AS (SELECT user_address, COUNT(*) AS trading_days,
              COUNT(*) FILTER (WHERE realized_pnl > 0) AS profitable_days FROM td GROUP BY user_address),
ds AS (SELECT *, ROUND(CAST(profitable_days AS DECIMAL(20,0)) * 100 / CAST(trading_days AS DECIMAL(20,0)), 1)::DOUBLE
                 AS profitable_day_pct FROM dd)
SELECT ds.user_address, prof.trader_type, ds.trading_days, ds.profitable_days, ds.profitable_day_pct,
       CAST(prof.net_pnl AS DECIMAL(38,10)) AS net_pnl, prof.sharpe_ratio AS sharpe
FROM ds JOIN prof ON ds.user_address = prof.user_address
WHERE ds.trading_days >= 10 AND prof.net_pnl > 10000
ORDER BY profitable_day_pct DESC, prof.net_pnl DESC, ds.user_address LIMIT 20
""")

"""Class summaries and dataset-wide snapshots built on profiles and rollups.

Global aggregates run as partial aggregation in every task and a one-row
final merge, so they cost a scan of their input and no wide shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.functions import to_money
from perpscope.schema import DAY_MS


def _dbl(c: str) -> F.Column:
    return F.col(c).cast("double")


def top_traders_by_type(profiles: DataFrame) -> DataFrame:
    """Per class: traders, total volume and net PnL, mean Sharpe and maker
    share, largest volume first."""
    return (profiles.groupBy("trader_type").agg(
                F.count(F.lit(1)).alias("trader_count"),
                F.sum("total_volume").cast("double").alias("total_volume"),
                F.sum("net_pnl").cast("double").alias("total_pnl"),
                F.avg("sharpe_ratio").alias("avg_sharpe"),
                F.avg("maker_pct").alias("avg_maker_pct"))
            .orderBy(F.desc("total_volume"), "trader_type"))


def trader_type_stats(profiles: DataFrame) -> DataFrame:
    """Per class snapshot: count, PnL, volume, mean finite Sharpe, mean win
    rate and maker share over non-NULL values."""
    finite = F.when(~F.isnan("sharpe_ratio"), F.col("sharpe_ratio"))
    return profiles.groupBy("trader_type").agg(
        F.count(F.lit(1)).alias("trader_count"),
        F.sum("net_pnl").cast("double").alias("total_pnl"),
        F.sum("total_volume").cast("double").alias("total_volume"),
        F.avg(finite).alias("avg_sharpe"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("maker_pct").alias("avg_maker_pct"),
    )


def dataset_stats(daily: DataFrame, coins: DataFrame) -> DataFrame:
    """One row: fills, traders, coins, volume, PnL, fees, first and last day
    and the span in days.  Distinct traders come from the trader rollup and
    distinct coins from the coin rollup, as a scalar subquery."""
    t = daily.agg(
        F.sum("fill_count").alias("total_fills"),
        F.countDistinct("user_address").alias("total_traders"),
        to_money(F.sum("volume")).alias("total_volume"),
        to_money(F.sum("realized_pnl")).alias("total_pnl"),
        to_money(F.sum("fees_paid")).alias("total_fees"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    total_coins = coins.select(F.countDistinct("coin")).scalar()
    out = t.withColumn("total_coins", total_coins).withColumn(
        "days_of_data", (F.col("last_day") - F.col("first_day")).cast("double") / F.lit(float(DAY_MS)))
    return out.select("total_fills", "total_traders", "total_coins", "total_volume",
                      "total_pnl", "total_fees", "first_day", "last_day", "days_of_data")


def _pct2(num: F.Column, den: F.Column) -> F.Column:
    """100 x num / den rounded half up to 2 decimals, NULL when den is 0."""
    p = F.when(den != 0, F.lit(100).cast("decimal(20,0)") * num.cast("decimal(20,0)")
               / den.cast("decimal(20,0)"))
    return F.round(p, 2).cast("decimal(10,2)")


def maker_taker_stats(daily: DataFrame) -> DataFrame:
    """One row of maker, taker and total fills with their percentages.
    Fills with unknown maker status count only towards the total."""
    g = daily.agg(
        F.sum("maker_fills").alias("maker_fills"),
        F.sum("taker_fills").alias("taker_fills"),
        F.sum("fill_count").alias("total_fills"),
    )
    return g.select(
        "maker_fills", "taker_fills", "total_fills",
        _pct2(F.col("maker_fills"), F.col("total_fills")).alias("maker_pct"),
        _pct2(F.col("taker_fills"), F.col("total_fills")).alias("taker_pct"),
    )


def maker_taker_rows(stats: DataFrame) -> DataFrame:
    """The same figures as two labelled rows, Maker and Taker."""
    return stats.select(F.explode(F.array(
        F.struct(F.lit("Maker").alias("label"), F.col("maker_fills").alias("fills"),
                 F.col("maker_pct").alias("pct")),
        F.struct(F.lit("Taker").alias("label"), F.col("taker_fills").alias("fills"),
                 F.col("taker_pct").alias("pct")),
    )).alias("r")).select("r.*")


# Reference SQL (DuckDB) over the raw fill table.
def _psql(body: str) -> str:
    from perpscope.operators.profiles import profile_sql
    return profile_sql(body)


def _dsql(ctes: list[str], body: str) -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE, *ctes], body)


TOP_TRADERS_BY_TYPE_SQL = _psql("""SELECT trader_type, COUNT(*) AS trader_count,
  SUM(total_volume)::DOUBLE AS total_volume, SUM(net_pnl)::DOUBLE AS total_pnl, AVG(sharpe_ratio) AS avg_sharpe,
  AVG(maker_pct) AS avg_maker_pct FROM prof GROUP BY trader_type ORDER BY total_volume DESC, trader_type""")

TRADER_TYPE_STATS_SQL = _psql("""SELECT trader_type, COUNT(*) AS trader_count, SUM(net_pnl)::DOUBLE AS total_pnl,
  SUM(total_volume)::DOUBLE AS total_volume, AVG(sharpe_ratio) FILTER (WHERE NOT isnan(sharpe_ratio)) AS avg_sharpe,
  AVG(win_rate) AS avg_win_rate, AVG(maker_pct) AS avg_maker_pct FROM prof GROUP BY trader_type""")


def _dataset_stats_sql() -> str:
    from perpscope.operators.rollups import CD_CTE, TD_CTE
    return _dsql([TD_CTE, CD_CTE], """SELECT t.total_fills, t.total_traders, c.total_coins, t.total_volume,
  t.total_pnl, t.total_fees, t.first_day, t.last_day,
  (t.last_day - t.first_day)::DOUBLE / 86400000.0 AS days_of_data FROM
  (SELECT SUM(fill_count)::BIGINT AS total_fills, COUNT(DISTINCT user_address) AS total_traders,
          CAST(SUM(volume) AS DECIMAL(38,10)) AS total_volume, CAST(SUM(realized_pnl) AS DECIMAL(38,10)) AS total_pnl,
          CAST(SUM(fees_paid) AS DECIMAL(38,10)) AS total_fees, MIN(day) AS first_day, MAX(day) AS last_day FROM td) t,
  (SELECT COUNT(DISTINCT coin) AS total_coins FROM cd) c""")


DATASET_STATS_SQL = _dataset_stats_sql()


def _maker_taker_sql() -> str:
    from perpscope.operators.rollups import TD_CTE
    return _dsql([TD_CTE], """SELECT maker_fills, taker_fills, total_fills,
  CASE WHEN total_fills <> 0 THEN ROUND(CAST(maker_fills AS DECIMAL(20,0)) * 100 / CAST(total_fills AS DECIMAL(20,0)), 2) END::DECIMAL(10,2) AS maker_pct,
  CASE WHEN total_fills <> 0 THEN ROUND(CAST(taker_fills AS DECIMAL(20,0)) * 100 / CAST(total_fills AS DECIMAL(20,0)), 2) END::DECIMAL(10,2) AS taker_pct
  FROM (SELECT SUM(maker_fills)::BIGINT AS maker_fills, SUM(taker_fills)::BIGINT AS taker_fills,
               SUM(fill_count)::BIGINT AS total_fills FROM td)""")


MAKER_TAKER_STATS_SQL = _maker_taker_sql()

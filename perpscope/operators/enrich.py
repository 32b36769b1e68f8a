"""Typed, enriched fills and streaming-friendly approximate rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.functions import amount, day_start, is_close, notional, to_money


def fill_enrichment(fills: DataFrame) -> DataFrame:
    """Each fill with its UTC timestamp, exact notional, numeric PnL and fee
    (0 when unparsable) and maker, close and win flags."""
    pnl = amount("closed_pnl")
    return fills.select(
        "tid", "side", "user_address", "coin",
        F.timestamp_millis("time").alias("ts"),
        to_money(notional()).alias("volume"),
        to_money(pnl).alias("pnl"),
        to_money(amount("fee")).alias("fee_num"),
        (~F.col("crossed")).alias("is_maker"),
        is_close().alias("is_close"),
        (pnl > 0).alias("is_win"),
    )


def approx_daily_coin_traders(fills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, coin): exact fills and volume and a HyperLogLog++ estimate
    of distinct traders.  The sketch is mergeable and of fixed size, so
    the aggregate needs no per-key set of addresses, in batch or streaming."""
    return (fills.groupBy(day_start("time").alias("day"), "coin")
                 .agg(F.count(F.lit(1)).alias("fill_count"),
                      to_money(F.sum(notional())).alias("volume"),
                      F.approx_count_distinct("user_address", rsd).alias("approx_traders")))


def _enrichment_sql() -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE], """SELECT tid, side, user_address, coin,
  make_timestamp(time * 1000) AS ts, CAST(n AS DECIMAL(38,10)) AS volume, CAST(pnl AS DECIMAL(38,10)) AS pnl,
  CAST(fee_n AS DECIMAL(38,10)) AS fee_num, NOT crossed AS is_maker,
  COALESCE(starts_with(dir, 'Close'), false) AS is_close, pnl > 0 AS is_win FROM fv""")


# Reference SQL (DuckDB) for the enriched fills.
FILL_ENRICHMENT_SQL = _enrichment_sql()

"""Daily rollups per trader, per coin and per front end.

All three take distinct fills and group by the UTC day start.  Sums stay
exact decimals (notional at 16 decimals, PnL and fees at 8); ``report``
casts them to the published ``decimal(38,10)``.  Aggregation is partial on
the map side, so a market maker or a hot coin holding a large share of the
rows costs one small partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.functions import amount, day_start, notional, starts, to_money

TRADER_DAILY_COLUMNS = [
    "day", "user_address", "fill_count", "volume", "unique_coins",
    "realized_pnl", "fees_paid", "builder_fees_paid", "taker_fills",
    "maker_fills", "winning_fills", "losing_fills", "closing_fills",
    "open_long_count", "open_short_count", "liquidation_fills",
    "liquidation_volume", "twap_fills", "twap_volume",
]

COIN_DAILY_COLUMNS = [
    "day", "coin", "fill_count", "unique_traders", "volume", "buy_volume",
    "sell_volume", "total_pnl", "total_fees", "liquidation_count",
    "liquidation_volume",
]

BUILDER_DAILY_COLUMNS = [
    "day", "builder", "fill_count", "unique_traders", "volume", "total_fees",
    "builder_fees",
]


def _zero_if_null(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0))


def _sum_where(cond: F.Column, value: F.Column) -> F.Column:
    return F.sum(F.when(cond, value))


def trader_daily(fills: DataFrame) -> DataFrame:
    """Per (day, trader): counts, exact volume and PnL, maker/taker, opens,
    liquidations and TWAP activity.  NULL ``crossed`` is neither maker nor
    taker; unparsable PnL and fee text counts as 0."""
    f = fills.select(
        day_start("time").alias("day"),
        "user_address", "coin", "crossed", "dir",
        notional().alias("_n"),
        amount("closed_pnl").alias("_pnl"),
        amount("fee").alias("_fee"),
        amount("builder_fee").alias("_bfee"),
        F.col("liquidation").isNotNull().alias("_liq"),
        F.col("twap_id").isNotNull().alias("_twap"),
    )
    out = f.groupBy("day", "user_address").agg(
        F.count(F.lit(1)).alias("fill_count"),
        F.sum("_n").alias("volume"),
        F.countDistinct("coin").alias("unique_coins"),
        F.sum("_pnl").alias("realized_pnl"),
        F.sum("_fee").alias("fees_paid"),
        F.sum("_bfee").alias("builder_fees_paid"),
        F.count_if(F.col("crossed")).alias("taker_fills"),
        F.count_if(~F.col("crossed")).alias("maker_fills"),
        F.count_if(F.col("_pnl") > 0).alias("winning_fills"),
        F.count_if(F.col("_pnl") < 0).alias("losing_fills"),
        F.count_if(F.col("_pnl") != 0).alias("closing_fills"),
        F.count_if(starts("dir", "Open Long")).alias("open_long_count"),
        F.count_if(starts("dir", "Open Short")).alias("open_short_count"),
        F.count_if(F.col("_liq")).alias("liquidation_fills"),
        _zero_if_null(_sum_where(F.col("_liq"), F.col("_n"))).alias("liquidation_volume"),
        F.count_if(F.col("_twap")).alias("twap_fills"),
        _zero_if_null(_sum_where(F.col("_twap"), F.col("_n"))).alias("twap_volume"),
    )
    return out.select(*TRADER_DAILY_COLUMNS)


def coin_daily(fills: DataFrame) -> DataFrame:
    """Per (day, coin): fills, distinct traders, volume split into buys
    (Open Long, Close Short) and sells (Open Short, Close Long), PnL, fees and
    liquidations.  Flips and spot fills are neither buys nor sells."""
    buy = starts("dir", "Open Long") | starts("dir", "Close Short")
    sell = starts("dir", "Open Short") | starts("dir", "Close Long")
    f = fills.select(
        day_start("time").alias("day"), "coin", "user_address",
        notional().alias("_n"),
        amount("closed_pnl").alias("_pnl"),
        amount("fee").alias("_fee"),
        buy.alias("_buy"), sell.alias("_sell"),
        F.col("liquidation").isNotNull().alias("_liq"),
    )
    out = f.groupBy("day", "coin").agg(
        F.count(F.lit(1)).alias("fill_count"),
        F.countDistinct("user_address").alias("unique_traders"),
        F.sum("_n").alias("volume"),
        _zero_if_null(_sum_where(F.col("_buy"), F.col("_n"))).alias("buy_volume"),
        _zero_if_null(_sum_where(F.col("_sell"), F.col("_n"))).alias("sell_volume"),
        F.sum("_pnl").alias("total_pnl"),
        F.sum("_fee").alias("total_fees"),
        F.count_if(F.col("_liq")).alias("liquidation_count"),
        _zero_if_null(_sum_where(F.col("_liq"), F.col("_n"))).alias("liquidation_volume"),
    )
    return out.select(*COIN_DAILY_COLUMNS)


def builder_daily(fills: DataFrame) -> DataFrame:
    """Per (day, front end): fills, distinct traders, volume, exchange fees
    and builder fees; fills without a builder count as ``direct``."""
    f = fills.select(
        day_start("time").alias("day"),
        F.coalesce(F.col("builder"), F.lit("direct")).alias("builder"),
        "user_address",
        notional().alias("_n"),
        amount("fee").alias("_fee"),
        amount("builder_fee").alias("_bfee"),
    )
    out = f.groupBy("day", "builder").agg(
        F.count(F.lit(1)).alias("fill_count"),
        F.countDistinct("user_address").alias("unique_traders"),
        F.sum("_n").alias("volume"),
        F.sum("_fee").alias("total_fees"),
        F.sum("_bfee").alias("builder_fees"),
    )
    return out.select(*BUILDER_DAILY_COLUMNS)


def daily_totals(fills: DataFrame) -> DataFrame:
    """Sums and counts per (day, trader, coin, front end), from one pass.

    They can be added up, so all three rollups follow from them (see
    ``rollups_of``), and totals of separate sets of fills can be merged.
    """
    buy = starts("dir", "Open Long") | starts("dir", "Close Short")
    sell = starts("dir", "Open Short") | starts("dir", "Close Long")
    liquidated, twap = F.col("liquidation").isNotNull(), F.col("twap_id").isNotNull()
    volume, pnl = notional(), amount("closed_pnl")
    return (fills.groupBy(day_start("time").alias("day"), "user_address", "coin",
                          F.coalesce("builder", F.lit("direct")).alias("builder"))
                 .agg(F.count(F.lit(1)).alias("fill_count"), F.sum(volume).alias("volume"),
                      F.sum(pnl).alias("realized_pnl"), F.sum(amount("fee")).alias("fees_paid"),
                      F.sum(amount("builder_fee")).alias("builder_fees_paid"),
                      F.count_if(F.col("crossed")).alias("taker_fills"),
                      F.count_if(~F.col("crossed")).alias("maker_fills"),
                      F.count_if(pnl > 0).alias("winning_fills"),
                      F.count_if(pnl < 0).alias("losing_fills"),
                      F.count_if(pnl != 0).alias("closing_fills"),
                      F.count_if(starts("dir", "Open Long")).alias("open_long_count"),
                      F.count_if(starts("dir", "Open Short")).alias("open_short_count"),
                      F.count_if(liquidated).alias("liquidation_fills"),
                      _zero_if_null(_sum_where(liquidated, volume)).alias("liquidation_volume"),
                      F.count_if(twap).alias("twap_fills"),
                      _zero_if_null(_sum_where(twap, volume)).alias("twap_volume"),
                      _zero_if_null(_sum_where(buy, volume)).alias("buy_volume"),
                      _zero_if_null(_sum_where(sell, volume)).alias("sell_volume")))


def rollups_of(totals: DataFrame) -> dict[str, DataFrame]:
    """The trader, coin and front-end rollups of ``daily_totals`` rows."""
    traders, coins = F.countDistinct("user_address").alias("unique_traders"), F.countDistinct("coin").alias("unique_coins")
    summed = [F.sum(c).alias(c) for c in TRADER_DAILY_COLUMNS if c not in ("day", "user_address", "unique_coins")]
    by_coin = totals.groupBy("day", "coin").agg(
        traders, F.sum("realized_pnl").alias("total_pnl"), F.sum("fees_paid").alias("total_fees"),
        F.sum("liquidation_fills").alias("liquidation_count"),
        *[F.sum(c).alias(c) for c in ("fill_count", "volume", "buy_volume", "sell_volume", "liquidation_volume")])
    by_builder = totals.groupBy("day", "builder").agg(
        traders, F.sum("fill_count").alias("fill_count"), F.sum("volume").alias("volume"),
        F.sum("fees_paid").alias("total_fees"), F.sum("builder_fees_paid").alias("builder_fees"))
    return {"trader_daily": totals.groupBy("day", "user_address").agg(coins, *summed).select(*TRADER_DAILY_COLUMNS),
            "coin_daily": by_coin.select(*COIN_DAILY_COLUMNS),
            "builder_daily": by_builder.select(*BUILDER_DAILY_COLUMNS)}


def report(df: DataFrame) -> DataFrame:
    """Cast every decimal column to ``decimal(38,10)`` and counts to long."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DecimalType):
            cols.append(to_money(field.name).alias(field.name))
        elif isinstance(field.dataType, T.IntegerType) and field.name != "day":
            cols.append(F.col(field.name).cast("long").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_rollup(df: DataFrame, path: str) -> None:
    """Write a daily rollup partitioned by day.

    With dynamic partition overwrite only the days present in ``df`` are
    replaced, so a recomputation of recent days leaves older days intact.
    Rollups are keyed by (day, entity) in their first two columns; range
    partitioning on that key gives each task an equal share of rows and a
    contiguous run of days, so files stay few without funnelling a day into
    one task.
    """
    (df.repartitionByRange(df.columns[0], df.columns[1])
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("day")
       .parquet(path))


# Reference SQL (DuckDB dialect) over the raw ``perp_fills`` table, used by
# the tests to check the rollups row by row.
DISTINCT_FILLS_SQL = """
SELECT DISTINCT * FROM perp_fills
"""

TRADER_DAILY_SQL = """
WITH f AS (
  SELECT time - ((time % 86400000) + 86400000) % 86400000 AS day, user_address, coin,
         crossed, dir,
         CAST(px AS DECIMAL(17,8)) * CAST(sz AS DECIMAL(20,8)) AS n,
         COALESCE(TRY_CAST(closed_pnl AS DECIMAL(28,8)), 0) AS pnl,
         COALESCE(TRY_CAST(fee AS DECIMAL(28,8)), 0) AS fee,
         COALESCE(TRY_CAST(builder_fee AS DECIMAL(28,8)), 0) AS bfee,
         liquidation IS NOT NULL AS liq, twap_id IS NOT NULL AS twap
  FROM (SELECT DISTINCT * FROM perp_fills)
)
SELECT day, user_address,
       COUNT(*)::BIGINT AS fill_count,
       CAST(SUM(n) AS DECIMAL(38,10)) AS volume,
       COUNT(DISTINCT coin)::BIGINT AS unique_coins,
       CAST(SUM(pnl) AS DECIMAL(38,10)) AS realized_pnl,
       CAST(SUM(fee) AS DECIMAL(38,10)) AS fees_paid,
       CAST(SUM(bfee) AS DECIMAL(38,10)) AS builder_fees_paid,
       COUNT(*) FILTER (WHERE crossed)::BIGINT AS taker_fills,
       COUNT(*) FILTER (WHERE NOT crossed)::BIGINT AS maker_fills,
       COUNT(*) FILTER (WHERE pnl > 0)::BIGINT AS winning_fills,
       COUNT(*) FILTER (WHERE pnl < 0)::BIGINT AS losing_fills,
       COUNT(*) FILTER (WHERE pnl <> 0)::BIGINT AS closing_fills,
       COUNT(*) FILTER (WHERE starts_with(dir, 'Open Long'))::BIGINT AS open_long_count,
       COUNT(*) FILTER (WHERE starts_with(dir, 'Open Short'))::BIGINT AS open_short_count,
       COUNT(*) FILTER (WHERE liq)::BIGINT AS liquidation_fills,
       CAST(COALESCE(SUM(n) FILTER (WHERE liq), 0) AS DECIMAL(38,10)) AS liquidation_volume,
       COUNT(*) FILTER (WHERE twap)::BIGINT AS twap_fills,
       CAST(COALESCE(SUM(n) FILTER (WHERE twap), 0) AS DECIMAL(38,10)) AS twap_volume
FROM f GROUP BY day, user_address
"""

COIN_DAILY_SQL = """
WITH f AS (
  SELECT time - ((time % 86400000) + 86400000) % 86400000 AS day, coin, user_address,
         CAST(px AS DECIMAL(17,8)) * CAST(sz AS DECIMAL(20,8)) AS n,
         COALESCE(TRY_CAST(closed_pnl AS DECIMAL(28,8)), 0) AS pnl,
         COALESCE(TRY_CAST(fee AS DECIMAL(28,8)), 0) AS fee,
         COALESCE(starts_with(dir, 'Open Long') OR starts_with(dir, 'Close Short'), false) AS buy,
         COALESCE(starts_with(dir, 'Open Short') OR starts_with(dir, 'Close Long'), false) AS sell,
         liquidation IS NOT NULL AS liq
  FROM (SELECT DISTINCT * FROM perp_fills)
)
SELECT day, coin, COUNT(*)::BIGINT AS fill_count,
       COUNT(DISTINCT user_address)::BIGINT AS unique_traders,
       CAST(SUM(n) AS DECIMAL(38,10)) AS volume,
       CAST(COALESCE(SUM(n) FILTER (WHERE buy), 0) AS DECIMAL(38,10)) AS buy_volume,
       CAST(COALESCE(SUM(n) FILTER (WHERE sell), 0) AS DECIMAL(38,10)) AS sell_volume,
       CAST(SUM(pnl) AS DECIMAL(38,10)) AS total_pnl,
       CAST(SUM(fee) AS DECIMAL(38,10)) AS total_fees,
       COUNT(*) FILTER (WHERE liq)::BIGINT AS liquidation_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE liq), 0) AS DECIMAL(38,10)) AS liquidation_volume
FROM f GROUP BY day, coin
"""

BUILDER_DAILY_SQL = """
WITH f AS (
  SELECT time - ((time % 86400000) + 86400000) % 86400000 AS day,
         COALESCE(builder, 'direct') AS builder, user_address,
         CAST(px AS DECIMAL(17,8)) * CAST(sz AS DECIMAL(20,8)) AS n,
         COALESCE(TRY_CAST(fee AS DECIMAL(28,8)), 0) AS fee,
         COALESCE(TRY_CAST(builder_fee AS DECIMAL(28,8)), 0) AS bfee
  FROM (SELECT DISTINCT * FROM perp_fills)
)
SELECT day, builder, COUNT(*)::BIGINT AS fill_count,
       COUNT(DISTINCT user_address)::BIGINT AS unique_traders,
       CAST(SUM(n) AS DECIMAL(38,10)) AS volume,
       CAST(SUM(fee) AS DECIMAL(38,10)) AS total_fees,
       CAST(SUM(bfee) AS DECIMAL(38,10)) AS builder_fees
FROM f GROUP BY day, builder
"""


def sql_with(ctes: list[str], body: str) -> str:
    """Join common table expressions and a final statement into one query."""
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Building blocks of the reference SQL: distinct fills, per-fill values and
# the daily rollups at full precision (sums not yet cast for reporting).
FILLS_CTE = "f AS (SELECT DISTINCT * FROM perp_fills)"

FILL_VALUES_CTE = """fv AS (
  SELECT f.*, time - ((time % 86400000) + 86400000) % 86400000 AS day,
         CAST(px AS DECIMAL(17,8)) * CAST(sz AS DECIMAL(20,8)) AS n,
         COALESCE(TRY_CAST(closed_pnl AS DECIMAL(28,8)), 0) AS pnl,
         COALESCE(TRY_CAST(fee AS DECIMAL(28,8)), 0) AS fee_n,
         COALESCE(TRY_CAST(builder_fee AS DECIMAL(28,8)), 0) AS bfee
  FROM f)"""

TD_CTE = """td AS (
  SELECT day, user_address, COUNT(*) AS fill_count, SUM(n) AS volume,
         COUNT(DISTINCT coin) AS unique_coins, SUM(pnl) AS realized_pnl, SUM(fee_n) AS fees_paid,
         SUM(bfee) AS builder_fees_paid,
         COUNT(*) FILTER (WHERE crossed) AS taker_fills,
         COUNT(*) FILTER (WHERE NOT crossed) AS maker_fills,
         COUNT(*) FILTER (WHERE pnl > 0) AS winning_fills,
         COUNT(*) FILTER (WHERE pnl < 0) AS losing_fills,
         COUNT(*) FILTER (WHERE pnl <> 0) AS closing_fills,
         COUNT(*) FILTER (WHERE starts_with(dir, 'Open Long')) AS open_long_count,
         COUNT(*) FILTER (WHERE starts_with(dir, 'Open Short')) AS open_short_count,
         COUNT(*) FILTER (WHERE liquidation IS NOT NULL) AS liquidation_fills,
         COALESCE(SUM(n) FILTER (WHERE liquidation IS NOT NULL), 0) AS liquidation_volume,
         COUNT(*) FILTER (WHERE twap_id IS NOT NULL) AS twap_fills,
         COALESCE(SUM(n) FILTER (WHERE twap_id IS NOT NULL), 0) AS twap_volume
  FROM fv GROUP BY day, user_address)"""

CD_CTE = """cd AS (
  SELECT day, coin, COUNT(*) AS fill_count, COUNT(DISTINCT user_address) AS unique_traders,
         SUM(n) AS volume,
         COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Long') OR starts_with(dir, 'Close Short')), 0) AS buy_volume,
         COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Short') OR starts_with(dir, 'Close Long')), 0) AS sell_volume,
         SUM(pnl) AS total_pnl, SUM(fee_n) AS total_fees,
         COUNT(*) FILTER (WHERE liquidation IS NOT NULL) AS liquidation_count,
         COALESCE(SUM(n) FILTER (WHERE liquidation IS NOT NULL), 0) AS liquidation_volume
  FROM fv GROUP BY day, coin)"""

BD_CTE = """bd AS (
  SELECT day, COALESCE(builder, 'direct') AS builder, COUNT(*) AS fill_count,
         COUNT(DISTINCT user_address) AS unique_traders, SUM(n) AS volume,
         SUM(fee_n) AS total_fees, SUM(bfee) AS builder_fees
  FROM fv GROUP BY day, COALESCE(builder, 'direct'))"""

DAILY_CTES = [FILLS_CTE, FILL_VALUES_CTE, TD_CTE]

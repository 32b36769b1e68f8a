"""Who trades against whom, and when trading is out of the ordinary.

All functions take distinct fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.functions import amount, notional, px_dec, to_money
from perpscope.functions.columns import hour_start
from perpscope.operators.profiles import profile_sql
from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
from perpscope.schema import DAY_MS


def hourly_flow_imbalance(fills: DataFrame) -> DataFrame:
    """Per coin and UTC hour, what takers bought less what they sold.

    ``zscore`` compares an hour with all earlier hours of its coin, so later
    fills never change it; it is NULL with fewer than two of them, or if they
    are all alike.
    """
    def taken(side: str) -> Column:
        value = F.when(F.col("crossed") & (F.col("side") == side), notional())
        return F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,16)"))

    hours = (fills.groupBy("coin", hour_start("time").alias("hour")).agg(taken("B").alias("_buy"), taken("A").alias("_sell"))
                  .withColumn("_net", F.col("_buy") - F.col("_sell")))
    earlier = Window.partitionBy("coin").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("_net").cast("double")
    spread = F.stddev_samp(net).over(earlier)
    return hours.select("coin", "hour", to_money("_buy").alias("taker_buy"), to_money("_sell").alias("taker_sell"),
                        to_money("_net").alias("imbalance"),
                        F.when(spread > 0, (net - F.avg(net).over(earlier)) / spread).alias("zscore"))


def builder_retention(fills: DataFrame) -> DataFrame:
    """Per front end and the week its traders first came, how many return.

    One row for each later week up to the table's last one, with no trader
    active if need be.  Weeks start on Monday (UTC).
    """
    week = F.floor((F.floor(F.col("time") / DAY_MS) + 3) / 7)       # 1970-01-01 was a Thursday
    active = (fills.select(F.coalesce("builder", F.lit("direct")).alias("builder"), "user_address", week.alias("week"))
                   .distinct())
    joined = active.groupBy("builder", "user_address").agg(F.min("week").alias("first"), F.collect_set("week").alias("weeks"))
    cohorts = (joined.select("builder", "first", F.explode("weeks").alias("week"))
                     .groupBy("builder", "first", "week").agg(F.count(F.lit(1)).alias("active_traders")))
    last = fills.select(F.max(week)).scalar()
    grid = (cohorts.filter("week = first").select("builder", "first", F.col("active_traders").alias("cohort_size"))
                   .withColumn("week", F.explode(F.sequence("first", last))))
    return (grid.join(cohorts, ["builder", "first", "week"], "left")
                .select("builder", F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("cohort_week"),
                        (F.col("week") - F.col("first")).cast("int").alias("weeks_since"), "cohort_size",
                        F.coalesce("active_traders", F.lit(0).cast("long")).alias("active_traders"),
                        (F.coalesce("active_traders", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def counterparty_flows(fills: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per coin, which class of trader buys from which, and what each earns.

    A trade's two fills meet by trade id.  Trades are summed by pair of
    wallets before the wallets' classes are looked up.
    """
    buys = fills.filter("side = 'B'").select("tid", "coin", F.col("user_address").alias("buyer"), notional().alias("_n"),
                                             amount("closed_pnl").alias("_buyer_pnl"))
    sells = fills.filter("side = 'A'").select("tid", F.col("user_address").alias("seller"), amount("closed_pnl").alias("_seller_pnl"))
    sums = [F.sum(c).alias(c) for c in ("trades", "_n", "_buyer_pnl", "_seller_pnl")]
    wallets = buys.join(sells, "tid").withColumn("trades", F.lit(1).cast("long")).groupBy("coin", "buyer", "seller").agg(*sums)
    for party in ("buyer", "seller"):
        kinds = profiles.select(F.col("user_address").alias(party), F.col("trader_type").alias(f"{party}_type"))
        wallets = wallets.join(kinds, party)
    return (wallets.groupBy("coin", "buyer_type", "seller_type").agg(*sums)
                   .select("coin", "buyer_type", "seller_type", "trades", to_money("_n").alias("notional"),
                           to_money("_buyer_pnl").alias("buyer_pnl"), to_money("_seller_pnl").alias("seller_pnl")))


def volume_anomalies(fills: DataFrame, multiple: float = 2.0, max_move: float = 0.001) -> DataFrame:
    """Coin-hours with far more volume than the coin's mean but hardly any move."""
    order = F.struct("time", "tid", "side")
    hours = (fills.groupBy("coin", hour_start("time").alias("hour"))
                  .agg(F.sum(notional()).alias("_v"), F.min_by("px", order).alias("_open"), F.max_by("px", order).alias("_close"))
                  .withColumn("open_px", px_dec("_open")).withColumn("close_px", px_dec("_close")))
    move = F.when(F.col("open_px") != 0, (F.abs(F.col("close_px") - F.col("open_px")) / F.col("open_px")).cast("double"))
    return (hours.withColumn("mean_volume", F.avg(F.col("_v").cast("double")).over(Window.partitionBy("coin")))
                 .withColumn("price_move", move)
                 .filter((F.col("_v").cast("double") > multiple * F.col("mean_volume")) & (F.col("price_move") <= max_move))
                 .select("coin", "hour", to_money("_v").alias("volume"), "mean_volume", to_money("open_px").alias("open_px"),
                         to_money("close_px").alias("close_px"), "price_move"))


# Reference SQL (DuckDB) over the raw fill table.
_HOUR = "make_timestamp((time - time % 3600000) * 1000)"

HOURLY_FLOW_IMBALANCE_SQL = sql_with([FILLS_CTE, FILL_VALUES_CTE], f"""
SELECT coin, hour, CAST(b AS DECIMAL(38,10)) AS taker_buy, CAST(s AS DECIMAL(38,10)) AS taker_sell,
       CAST(b - s AS DECIMAL(38,10)) AS imbalance,
       CASE WHEN stddev_samp((b - s)::DOUBLE) OVER w > 0
            THEN ((b - s)::DOUBLE - avg((b - s)::DOUBLE) OVER w) / stddev_samp((b - s)::DOUBLE) OVER w END AS zscore
FROM (SELECT coin, {_HOUR} AS hour, COALESCE(SUM(n) FILTER (WHERE crossed AND side = 'B'), 0) AS b,
             COALESCE(SUM(n) FILTER (WHERE crossed AND side = 'A'), 0) AS s FROM fv GROUP BY ALL)
WINDOW w AS (PARTITION BY coin ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

BUILDER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT COALESCE(builder, 'direct') AS builder, user_address,
                  date_trunc('week', make_timestamp(time * 1000))::DATE AS week FROM perp_fills),
c AS (SELECT builder, user_address, MIN(week) AS cohort_week FROM a GROUP BY ALL),
s AS (SELECT builder, cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY ALL),
g AS (SELECT s.*, UNNEST(range(0, ((SELECT MAX(week) FROM a) - cohort_week) // 7 + 1)) AS weeks_since FROM s)
SELECT g.builder, g.cohort_week, g.weeks_since::INT AS weeks_since, cohort_size, COUNT(a.week) AS active_traders,
       COUNT(a.week) / cohort_size AS retention
FROM g LEFT JOIN (SELECT a.*, c.cohort_week FROM a JOIN c USING (builder, user_address)) a
  ON a.builder = g.builder AND a.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * g.weeks_since::INT
GROUP BY g.builder, g.cohort_week, g.weeks_since, cohort_size"""

COUNTERPARTY_FLOWS_SQL = profile_sql("""
SELECT b.coin, pb.trader_type AS buyer_type, ps.trader_type AS seller_type, COUNT(*) AS trades,
       CAST(SUM(b.n) AS DECIMAL(38,10)) AS notional, CAST(SUM(b.pnl) AS DECIMAL(38,10)) AS buyer_pnl,
       CAST(SUM(s.pnl) AS DECIMAL(38,10)) AS seller_pnl
FROM fv b JOIN fv s ON b.tid = s.tid AND b.side = 'B' AND s.side = 'A'
JOIN prof pb ON pb.user_address = b.user_address JOIN prof ps ON ps.user_address = s.user_address GROUP BY ALL""")

VOLUME_ANOMALIES_SQL = sql_with([FILLS_CTE, FILL_VALUES_CTE], f"""
SELECT coin, hour, CAST(v AS DECIMAL(38,10)) AS volume, mean_volume, CAST(o AS DECIMAL(38,10)) AS open_px,
       CAST(c AS DECIMAL(38,10)) AS close_px, abs(c - o)::DOUBLE / o AS price_move
FROM (SELECT *, AVG(v::DOUBLE) OVER (PARTITION BY coin) AS mean_volume
      FROM (SELECT coin, {_HOUR} AS hour, SUM(n) AS v, CAST(arg_min(px, (time, tid, side)) AS DECIMAL(17,8)) AS o,
                   CAST(arg_max(px, (time, tid, side)) AS DECIMAL(17,8)) AS c FROM fv GROUP BY ALL))
WHERE v::DOUBLE > 2 * mean_volume AND o <> 0 AND abs(c - o)::DOUBLE / o <= 0.001""")

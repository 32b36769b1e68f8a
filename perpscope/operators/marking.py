"""Fills and open positions valued at market: markouts and marked profit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.functions import amount, day_start, notional, px_dec, sz_dec, to_money
from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
from perpscope.schema import DAY_MS, HOUR_MS, SZ_TYPE
from perpscope.session import materialize

MARKOUTS = {"markout_1m": 60_000, "markout_1h": HOUR_MS, "markout_24h": DAY_MS}


def _trade_price() -> F.Column:
    """A fill's price after its place in time, so that the greatest is the latest."""
    return F.struct("time", "tid", "side", px_dec().alias("px"))


def _signed(value: F.Column) -> F.Column:
    return F.when(F.col("side") == "B", value).when(F.col("side") == "A", -value)


def trader_markouts(fills: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """How far prices move in a trader's favour after its fills, as maker and as taker.

    Each fill asks for its coin's price at every horizon.  Questions and
    prices meet in a window per coin and hour, and a row per coin and hour
    carries the last price on, so the busiest coin is spread over its hours.
    A fill whose horizon ends after the newest fill is left out of it; fills
    of unknown role only lend their prices.
    """
    chunks = materialize(fills.groupBy("coin", F.floor(F.col("time") / chunk_ms).alias("chunk")).agg(F.max(_trade_price()).alias("last")))
    newest = chunks.select(F.max("last.time")).scalar()
    # No question lies further ahead than the longest horizon.
    reach = F.col("chunk") + math.ceil(max(MARKOUTS.values()) / chunk_ms)
    following = F.lead("chunk").over(Window.partitionBy("coin").orderBy("chunk"))
    carried = (chunks.withColumn("until", F.least(following, reach))
                     .select("coin", F.col("last.px").alias("carried"), F.explode(F.sequence(F.col("chunk") + 1, "until")).alias("chunk")))

    asked = [F.struct((F.col("time") + ms).alias("at"), F.lit(name).alias("horizon"), F.lit(None).alias("trade")) for name, ms in MARKOUTS.items()]
    own = F.struct(F.col("time").alias("at"), F.lit(None).alias("horizon"), _trade_price().alias("trade"))
    rows = (fills.select("user_address", "crossed", "coin", _signed(sz_dec()).alias("size"), notional().alias("worth"),
                         _signed(notional()).alias("paid"), F.explode(F.array(own, *asked)).alias("q"))
                 .select("*", "q.*").drop("q")
                 .filter(F.col("horizon").isNull() | (F.col("crossed").isNotNull() & (F.col("at") <= newest)))
                 .withColumn("chunk", F.floor(F.col("at") / chunk_ms)))
    earlier = Window.partitionBy("coin", "chunk").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    priced = (rows.withColumn("inside", F.max("trade").over(earlier)["px"]).filter("crossed is not null")
                  .join(carried, ["coin", "chunk"], "left").withColumn("price", F.coalesce("inside", "carried")))

    def at(name: str, value: F.Column) -> F.Column:
        return F.sum(F.when(F.col("horizon") == name, value))

    totals = priced.groupBy("user_address", F.when(F.col("crossed"), "taker").otherwise("maker").alias("role")).agg(
        F.count_if(F.col("horizon").isNull()).alias("fills"), F.sum(F.when(F.col("horizon").isNull(), F.col("worth"))).alias("notional"),
        *[at(m, F.col("size") * F.col("price")).alias(f"later_{m}") for m in MARKOUTS],
        *[at(m, F.col("paid")).alias(f"paid_{m}") for m in MARKOUTS], *[at(m, F.col("worth")).alias(f"worth_{m}") for m in MARKOUTS])
    return totals.select("user_address", "role", "fills", to_money("notional").alias("notional"), *[
        F.when(F.col(f"worth_{m}") != 0, 10000 * (F.col(f"later_{m}") - F.col(f"paid_{m}")).cast("double") / F.col(f"worth_{m}").cast("double")).alias(m)
        for m in MARKOUTS])


def marked_pnl(fills: DataFrame) -> DataFrame:
    """Each wallet's profit at the end of every day, open positions at the day's last price.

    Fills are first reduced to a row per wallet, coin and day.  Only open
    positions are repeated for the days on which they are held; what a wallet
    has paid and received is carried by one row per wallet and day.
    """
    start = amount("start_position").cast(SZ_TYPE)
    flows = materialize(fills.groupBy("user_address", "coin", day_start().alias("day")).agg(
        F.sum(_signed(sz_dec())).alias("moved"), F.sum(_signed(notional())).alias("paid"), F.max(_trade_price()).alias("last"),
        F.min(F.struct("time", "tid", "side", start.alias("start"), px_dec().alias("px"))).alias("first")))
    end = flows.select(F.max("day") + DAY_MS).scalar()

    def each_day(*keys: str) -> F.Column:
        """The days from a row's own up to the next row of its keys."""
        following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
        return F.sequence("day", F.coalesce(following, end) - DAY_MS, F.lit(DAY_MS))

    closes = (flows.groupBy("coin", "day").agg(F.max("last")["px"].alias("close")).withColumn("days", each_day("coin"))
                   .select("coin", "close", F.explode("days").alias("day")))
    by_day = Window.partitionBy("user_address", "coin").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.first("first").over(by_day)
    held = flows.select("user_address", "coin", "day", (opened["start"] + F.sum("moved").over(by_day)).cast(SZ_TYPE).alias("position"),
                        each_day("user_address", "coin").alias("days"))
    worth = (held.filter("position != 0").select("user_address", "coin", "position", F.explode("days").alias("day")).join(closes, ["coin", "day"])
                 .groupBy("user_address", "day").agg(F.sum(F.col("position") * F.col("close")).alias("worth"),
                                                     F.sum(F.abs("position") * F.col("close")).alias("gross")))

    brought = F.when(F.row_number().over(Window.partitionBy("user_address", "coin").orderBy("day")) == 1, F.col("first.start") * F.col("first.px"))
    wallet = Window.partitionBy("user_address").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = (flows.select("user_address", "day", "paid", brought.alias("brought")).groupBy("user_address", "day")
                  .agg(F.sum("paid").alias("paid"), F.coalesce(F.sum("brought"), F.lit(0).cast("decimal(38,16)")).alias("brought"))
                  .select("user_address", F.sum("paid").over(wallet).alias("paid"), F.sum("brought").over(wallet).alias("brought"),
                          each_day("user_address").alias("days"))
                  .select("user_address", "paid", "brought", F.explode("days").alias("day")))

    def exact(c: str, digits: int) -> F.Column:
        """Narrow enough for a sum or difference to keep all 16 decimals."""
        return F.coalesce(F.col(c), F.lit(0)).cast(f"decimal({digits},16)")

    marked = (spent.join(worth, ["user_address", "day"], "left")
                   .withColumn("marked", (exact("worth", 37) - (exact("paid", 36) + exact("brought", 36))).cast("decimal(37,16)")))
    peak = F.greatest(F.max("marked").over(wallet), F.lit(0).cast("decimal(37,16)"))
    return marked.select("user_address", "day", to_money("marked").alias("marked_pnl"), to_money(exact("gross", 38)).alias("gross_exposure"),
                         to_money(peak - F.col("marked")).alias("drawdown"))


# Reference SQL (DuckDB): each price is looked up, and each day's position is
# added up from all fills before it.
_PRICED_CTE = """fp AS (SELECT *, CAST(px AS DECIMAL(17,8)) AS p, CASE side WHEN 'B' THEN 1 WHEN 'A' THEN -1 END AS sign,
  CAST(sz AS DECIMAL(20,8)) AS s FROM fv)"""

TRADER_MARKOUTS_SQL = sql_with([FILLS_CTE, FILL_VALUES_CTE, _PRICED_CTE, """
pt AS (SELECT coin, time, arg_max(p, (tid, side)) AS later FROM fp GROUP BY 1, 2)""", """
hz AS (SELECT fp.*, h, time + h AS until FROM fp, (VALUES (60000), (3600000), (86400000)) AS hs(h)
  WHERE time + h <= (SELECT MAX(time) FROM fp))""", """
mo AS (SELECT hz.user_address, hz.crossed, h, 10000 * SUM(sign * (s * later - n))::DOUBLE / NULLIF(SUM(n), 0)::DOUBLE AS bp
  FROM hz ASOF JOIN pt ON hz.coin = pt.coin AND hz.until > pt.time GROUP BY 1, 2, 3)""", """
tr AS (SELECT user_address, crossed, COUNT(*) AS fills, SUM(n) AS n FROM fp WHERE crossed IS NOT NULL GROUP BY 1, 2)"""], """
SELECT user_address, CASE WHEN crossed THEN 'taker' ELSE 'maker' END AS role, ANY_VALUE(fills) AS fills,
  CAST(ANY_VALUE(n) AS DECIMAL(38,10)) AS notional, MAX(bp) FILTER (WHERE h = 60000) AS markout_1m,
  MAX(bp) FILTER (WHERE h = 3600000) AS markout_1h, MAX(bp) FILTER (WHERE h = 86400000) AS markout_24h
FROM tr LEFT JOIN mo USING (user_address, crossed) GROUP BY user_address, crossed""")

MARKED_PNL_SQL = sql_with([FILLS_CTE, FILL_VALUES_CTE, _PRICED_CTE, """
dy AS (SELECT UNNEST(RANGE(MIN(day), MAX(day) + 1, 86400000)) AS d FROM fp)""", """
cl AS (SELECT coin, d, arg_max(p, (time, tid, side)) AS close FROM dy JOIN fp ON day <= d GROUP BY 1, 2)""", """
op AS (SELECT user_address, coin, arg_min(p, (time, tid, side)) AS p0,
  arg_min(CAST(COALESCE(TRY_CAST(start_position AS DECIMAL(28,8)), 0) AS DECIMAL(20,8)), (time, tid, side)) AS s0 FROM fp GROUP BY 1, 2)""", """
po AS (SELECT user_address, coin, d, CAST(ANY_VALUE(s0) + SUM(sign * s) AS DECIMAL(20,8)) AS pos, ANY_VALUE(s0 * p0) + SUM(sign * n) AS cost
  FROM dy JOIN fp ON day <= d JOIN op USING (user_address, coin) GROUP BY 1, 2, 3)""", """
wd AS (SELECT user_address, d, SUM(pos * close - cost) AS m, SUM(ABS(pos) * close) AS g FROM po JOIN cl USING (coin, d) GROUP BY 1, 2)"""], """
SELECT user_address, d AS day, CAST(m AS DECIMAL(38,10)) AS marked_pnl, CAST(g AS DECIMAL(38,10)) AS gross_exposure,
  CAST(GREATEST(MAX(m) OVER (PARTITION BY user_address ORDER BY d), 0) - m AS DECIMAL(38,10)) AS drawdown FROM wd""")

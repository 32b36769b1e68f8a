"""What was known when: past trader classes, and signals replayed without hindsight."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.functions import amount, day_start, notional, px_dec, ratio, starts, sz_dec, to_money
from perpscope.operators.profiles import classify, profile_sql, sharpe_sample
from perpscope.schema import HOUR_MS, SMART
from perpscope.session import materialize

HORIZONS = {"return_1h": 1, "return_24h": 24}      # hours after the end of the alert's hour


def trader_class_history(daily: DataFrame) -> DataFrame:
    """The periods in which each trader had one class, judged day by day.

    A day's class is the one that a profile of all days up to it would give.
    Running sums and a running deviation over the daily rollup take the place
    of one profile per day, so a window holds one row per active day.
    """
    by_day = Window.partitionBy("user_address").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pnl = F.col("realized_pnl").cast("double")

    def total(column: str) -> F.Column:
        return F.sum(column).over(so_far)

    sharpe = sharpe_sample(F.avg(pnl).over(so_far), F.stddev_samp(pnl).over(so_far), F.count(F.lit(1)).over(so_far))
    known = daily.select("user_address", "day", sharpe.alias("sharpe"), *[total(c).alias(c) for c in (
        "liquidation_fills", "fill_count", "maker_fills", "realized_pnl", "volume", "fees_paid", "builder_fees_paid")])
    net = F.col("realized_pnl") - F.col("fees_paid") - F.col("builder_fees_paid")
    classed = known.select("user_address", "day", classify(
        F.col("liquidation_fills"), F.col("fill_count"), F.col("maker_fills"), F.col("realized_pnl"), F.col("volume"),
        net, F.col("sharpe")).alias("trader_type"))
    begun = (classed.withColumn("previous_type", F.lag("trader_type").over(by_day))
                    .filter(F.col("previous_type").isNull() | (F.col("previous_type") != F.col("trader_type"))))
    return begun.select("user_address", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"),
                        "trader_type", "previous_type")


def hourly_prices(fills: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Per coin and hour with fills, its last price and the last one known some hours later.

    ``later_<h>`` is NULL when that time lies after the newest fill.  A coin's
    window holds one row per hour, and each frame ends at its horizon, so
    hours without fills need no rows.
    """
    last = F.max(F.struct("time", "tid", "side", px_dec().alias("px")))
    hours = materialize(fills.groupBy("coin", (F.col("time") - F.pmod("time", F.lit(HOUR_MS))).alias("hour_ms"))
                             .agg(last.alias("last")).select("coin", "hour_ms", "last.time", F.col("last.px").alias("price")))
    newest = hours.select(F.max("time")).scalar()
    by_hour = Window.partitionBy("coin").orderBy("hour_ms")
    later = [F.when(F.col("hour_ms") + (h + 1) * HOUR_MS <= newest, F.last("price").over(by_hour.rangeBetween(0, h * HOUR_MS)))
              .alias(f"later_{h}") for h in horizons]
    return hours.select("coin", "hour_ms", "price", *later)


def _unusual(value: F.Column, group: Window, z_min: float) -> F.Column:
    """Whether a count's z-score in ``group`` exceeds ``z_min``, in whole numbers.

    Small counts often lie exactly on the threshold, where doubles would
    decide by their last digit.  With n values, their sum and their sum of
    squares, ``z > a / b`` is the inequality below.
    """
    bound, n, total = Fraction(str(z_min)) ** 2, F.count(value).over(group), F.sum(value).over(group)

    def whole(c: F.Column) -> F.Column:
        return c.cast("decimal(38,0)")

    above, spread = n * value - total, whole(n) * whole(F.sum(value * value).over(group)) - whole(total) * whole(total)
    return (above > 0) & (whole(above) * whole(above) * whole((n - 1) * bound.denominator) > spread * whole(n * bound.numerator))


def confluence_backtest(fills: DataFrame, classes: DataFrame, z_min: float = 1.5, ratio_min: float = 2.0) -> DataFrame:
    """The smart-money confluence alert of every past hour, and what prices did next.

    A wallet counts as smart on the days after it entered the class, up to
    and including the day on which it left, because a day's class is known
    only when the day is over.  Fills are reduced to one row per coin, hour
    and wallet before they meet the wallet's few periods.
    """
    hour_ms, n = F.col("time") - F.pmod("time", F.lit(HOUR_MS)), notional()

    def opened(direction: str) -> F.Column:
        return F.coalesce(F.sum(F.when(starts("dir", direction), n)), F.lit(0).cast("decimal(38,16)"))

    active = (fills.groupBy("coin", hour_ms.alias("hour_ms"), "user_address")
                   .agg(opened("Open Long").alias("long"), opened("Open Short").alias("short")))
    smart = classes.filter(F.col("trader_type") == SMART).select(F.col("user_address").alias("smart_user"), "valid_from", "valid_to")
    day = day_start("hour_ms")
    in_force = ((F.col("user_address") == F.col("smart_user")) & (day > F.col("valid_from"))
                & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    flow = (active.join(smart, in_force).groupBy("coin", "hour_ms")
                  .agg(F.sum("long").alias("long"), F.sum("short").alias("short"), F.count(F.lit(1)).alias("traders")))

    hour, traders = Window.partitionBy("hour_ms"), F.col("traders").cast("double")      # one row per coin
    deviation = F.stddev_samp(traders).over(hour)
    z = (traders - F.avg(traders).over(hour)) / F.when(deviation > 0, deviation).otherwise(F.lit(1.0))
    price = F.col("price").cast("double")
    returns = [F.when(price != 0, F.col(f"later_{h}").cast("double") / price - 1).alias(name) for name, h in HORIZONS.items()]
    return (flow.withColumn("z", z).withColumn("unusual", _unusual(F.col("traders"), hour, z_min)).withColumn("ls_ratio", ratio("long", "short"))
                .join(hourly_prices(fills, list(HORIZONS.values())), ["coin", "hour_ms"])
                .select(F.timestamp_millis("hour_ms").alias("hour"), "coin", to_money("long").alias("long_volume"),
                        to_money("short").alias("short_volume"), "traders", "ls_ratio", "z",
                        F.coalesce(F.col("unusual") & (F.col("ls_ratio") > ratio_min), F.lit(False)).alias("alert"), *returns))


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Per horizon, mean return and share of positive returns, for alerts and for all rows."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("horizon"), F.col(name).alias("value")) for name in HORIZONS]))
    rows = backtest.select("alert", each.alias("r")).select("alert", "r.*").filter("value is not null")
    both = rows.select("horizon", "value", F.explode(F.when(F.col("alert"), F.array(F.lit("alerts"), F.lit("all")))
                                                      .otherwise(F.array(F.lit("all")))).alias("rows"))
    return both.groupBy("horizon", "rows").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_return"),
                                               F.avg((F.col("value") > 0).cast("double")).alias("positive_share"))


def trade_pnl_attribution(fills: DataFrame, profiles: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Each trader's PnL per coin, split by the smart wallets' joint position at the time.

    The joint position is a running total over all smart fills of a coin with
    an earlier time.  It is built from totals per coin and hour and a running
    sum inside each hour, so the busiest coin is spread over its hours.
    """
    size = F.when(F.col("side") == "B", sz_dec()).when(F.col("side") == "A", -sz_dec())
    smart = profiles.filter(F.col("trader_type") == SMART).select("user_address", F.lit(True).alias("is_smart"))
    none = F.lit(0).cast("decimal(30,8)")
    moves = (fills.select("user_address", "coin", "time", size.alias("size"), amount("closed_pnl").alias("pnl"))
                  .join(smart, "user_address", "left")
                  .withColumn("chunk", F.floor(F.col("time") / chunk_ms))
                  .withColumn("move", F.when(F.col("is_smart"), F.col("size"))))
    before = Window.partitionBy("coin").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = materialize(moves.groupBy("coin", "chunk").agg(F.sum("move").alias("total")))
    chunks = chunks.select("coin", "chunk", F.coalesce(F.sum("total").over(before), none).alias("carried"))
    # A range up to one millisecond earlier leaves out fills of the same time.
    earlier = Window.partitionBy("coin", "chunk").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    held = F.col("carried") + F.coalesce(F.col("inside"), none)
    placed = moves.withColumn("inside", F.sum("move").over(earlier)).join(chunks, ["coin", "chunk"]).withColumn("held", held)

    def part(state: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(state, F.col("pnl"))), F.lit(0).cast("decimal(38,8)"))

    parts = placed.groupBy("user_address", "coin").agg(
        F.sum("pnl").alias("all"), part(F.col("held") > 0).alias("long"), part(F.col("held") < 0).alias("short"),
        part(F.col("held") == 0).alias("flat"))
    return (parts.join(profiles.select("user_address", "trader_type"), "user_address")
                 .select("user_address", "coin", "trader_type", to_money("all").alias("realized_pnl"),
                         to_money("long").alias("pnl_smart_long"), to_money("short").alias("pnl_smart_short"),
                         to_money("flat").alias("pnl_smart_flat")))


# Reference SQL (DuckDB).  It profiles each trader anew for every day, and
# looks prices and positions up one by one.
_CLASS_PERIODS = """, dp AS (
  SELECT a.user_address, a.day, COUNT(*) AS days, SUM(b.liquidation_fills) AS liq, SUM(b.fill_count) AS fills,
         SUM(b.maker_fills) AS maker, SUM(b.realized_pnl) AS realized, SUM(b.volume) AS volume,
         SUM(b.realized_pnl - b.fees_paid - b.builder_fees_paid) AS net,
         AVG(b.realized_pnl::DOUBLE) AS m, STDDEV_SAMP(b.realized_pnl::DOUBLE) AS sd
  FROM td a JOIN td b ON a.user_address = b.user_address AND b.day <= a.day GROUP BY 1, 2),
dc AS (SELECT user_address, day, CASE
      WHEN liq * 5 >= fills THEN 'LIQUIDATOR'
      WHEN maker * 10 >= fills * 7 AND volume > 0 AND ABS(realized) * 1000 <= volume THEN 'HFT'
      WHEN net >= 100000 AND volume > 0 AND realized * 1000 >= volume AND days >= 2 AND sd > 0
           AND m / sd * SQRT(365) >= 1 THEN 'SMART_DIRECTIONAL'
      ELSE 'RETAIL' END AS kind FROM dp),
ch AS (SELECT *, LAG(kind) OVER (PARTITION BY user_address ORDER BY day) AS previous_type FROM dc),
pe AS (SELECT user_address, day AS valid_from, LEAD(day) OVER (PARTITION BY user_address ORDER BY day) AS valid_to,
         kind AS trader_type, previous_type FROM ch WHERE previous_type IS DISTINCT FROM kind)
"""

TRADER_CLASS_HISTORY_SQL = profile_sql(_CLASS_PERIODS + "SELECT * FROM pe")

CONFLUENCE_BACKTEST_SQL = profile_sql(_CLASS_PERIODS + """, sf AS (
  SELECT fv.*, time - time % 3600000 AS h FROM fv WHERE (
    SELECT arg_max(trader_type, valid_from) FROM pe WHERE pe.user_address = fv.user_address AND valid_from < fv.day
  ) = 'SMART_DIRECTIONAL'),
fl AS (SELECT h, coin, COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Long')), 0) AS l,
         COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Short')), 0) AS s, COUNT(DISTINCT user_address) AS traders
       FROM sf GROUP BY 1, 2),
hs AS (SELECT h, COUNT(*)::HUGEINT AS k, SUM(traders)::HUGEINT AS t, SUM(traders * traders)::HUGEINT AS q, AVG(traders::DOUBLE) AS m, STDDEV_SAMP(traders::DOUBLE) AS sd FROM fl GROUP BY h),
zs AS (SELECT fl.*, CASE WHEN s <> 0 THEN l::DOUBLE / s::DOUBLE END AS ls_ratio,
         (traders - m) / CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS z,
         -- z > 3/2 in whole numbers
         k * traders > t AND 4 * (k * traders - t) * (k * traders - t) * (k - 1) > 9 * k * (k * q - t * t) AS unusual FROM fl JOIN hs USING (h)),
pr0 AS (SELECT zs.*, k, (SELECT arg_max(px::DOUBLE, (time, tid, side)) FROM fv
          WHERE fv.coin = zs.coin AND time < h + (k + 1) * 3600000) AS price,
         h + (k + 1) * 3600000 <= (SELECT MAX(time) FROM fv) AS known
       FROM zs, (VALUES (0), (1), (24)) AS ks(k)),
pw AS (SELECT h, coin, MAX(price) FILTER (WHERE k = 0) AS p0, MAX(price) FILTER (WHERE k = 1 AND known) AS p1,
         MAX(price) FILTER (WHERE k = 24 AND known) AS p24 FROM pr0 GROUP BY 1, 2)
SELECT make_timestamp(h * 1000) AS hour, coin, CAST(l AS DECIMAL(38,10)) AS long_volume,
  CAST(s AS DECIMAL(38,10)) AS short_volume, traders, ls_ratio, z, COALESCE(unusual AND ls_ratio > 2, false) AS alert,
  CASE WHEN p0 <> 0 THEN p1 / p0 - 1 END AS return_1h, CASE WHEN p0 <> 0 THEN p24 / p0 - 1 END AS return_24h
FROM zs JOIN pw USING (h, coin)""")

TRADE_PNL_ATTRIBUTION_SQL = profile_sql(""", sm AS (
  SELECT coin, time, SUM(CASE side WHEN 'B' THEN CAST(sz AS DECIMAL(20,8)) WHEN 'A' THEN -CAST(sz AS DECIMAL(20,8)) END) AS d
  FROM fv JOIN prof USING (user_address) WHERE trader_type = 'SMART_DIRECTIONAL' GROUP BY 1, 2),
run AS (SELECT coin, time, SUM(d) OVER (PARTITION BY coin ORDER BY time) AS held FROM sm),
st AS (SELECT fv.user_address, fv.coin, fv.pnl, COALESCE(run.held, 0) AS held
  FROM fv ASOF LEFT JOIN run ON fv.coin = run.coin AND fv.time > run.time)
SELECT user_address, coin, ANY_VALUE(trader_type) AS trader_type, CAST(SUM(pnl) AS DECIMAL(38,10)) AS realized_pnl,
  CAST(COALESCE(SUM(pnl) FILTER (WHERE held > 0), 0) AS DECIMAL(38,10)) AS pnl_smart_long,
  CAST(COALESCE(SUM(pnl) FILTER (WHERE held < 0), 0) AS DECIMAL(38,10)) AS pnl_smart_short,
  CAST(COALESCE(SUM(pnl) FILTER (WHERE held = 0), 0) AS DECIMAL(38,10)) AS pnl_smart_flat
FROM st JOIN prof USING (user_address) GROUP BY user_address, coin""")

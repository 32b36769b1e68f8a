"""Smart-money signals, screens and liquidation feeds.

Signals restrict fills to the smart-money wallet set.  Fills are first
aggregated to one row per (coin, hour, wallet) — which collapses a heavy
wallet's fills map-side — and only then semi-joined with the wallet set, so
the join sees rollup rows rather than fills.  Adaptive execution broadcasts
the wallet set when its measured size is small and falls back to a
sort-merge join otherwise; nothing assumes the set is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.functions import (
    hour_start,
    liquidation_field,
    notional,
    px_dec,
    ratio,
    starts,
    sz_dec,
    to_money,
)
from perpscope.schema import DAY_MS, HOUR_MS, RETAIL, SMART
from perpscope.session import materialize

def _zero16() -> F.Column:
    return F.lit(0).cast("decimal(38,16)")


def _sum_where(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), _zero16())


def wallet_coin_hours(fills: DataFrame) -> DataFrame:
    """Opening long and short notional per (coin, hour, wallet)."""
    n = notional()
    return (fills.groupBy("coin", hour_start("time").alias("hour"), "user_address")
                 .agg(_sum_where(starts("dir", "Open Long"), n).alias("_long"),
                      _sum_where(starts("dir", "Open Short"), n).alias("_short")))


def smart_money_positions(fills: DataFrame, smart_users: DataFrame) -> DataFrame:
    """Per (coin, UTC hour): smart traders' opening long and short notional
    and how many smart wallets filled (closing fills included)."""
    wch = wallet_coin_hours(fills).join(smart_users, "user_address", "left_semi")
    g = wch.groupBy("coin", "hour").agg(
        F.sum("_long").alias("smart_long_volume"),
        F.sum("_short").alias("smart_short_volume"),
        F.count(F.lit(1)).alias("smart_trader_count"),
    )
    return g.select("coin", "hour", to_money("smart_long_volume").alias("smart_long_volume"),
                    to_money("smart_short_volume").alias("smart_short_volume"), "smart_trader_count")


def smart_money_daily(daily: DataFrame, smart_users: DataFrame) -> DataFrame:
    """Per day, the smart wallets' activity and net opening bias."""
    d = daily.join(smart_users, "user_address", "left_semi")
    g = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("trader_count"),
        F.sum("volume").alias("_v"),
        F.sum("realized_pnl").alias("_p"),
        F.sum("open_long_count").alias("long_count"),
        F.sum("open_short_count").alias("short_count"),
        F.sum("fill_count").alias("fill_count"),
    )
    opens = F.col("long_count") + F.col("short_count")
    bias = F.when(opens != 0, (F.col("long_count") - F.col("short_count")) / opens).otherwise(F.lit(0.0))
    return g.select("day", "trader_count", to_money("_v").alias("total_volume"),
                    to_money("_p").alias("total_pnl"), "long_count", "short_count", "fill_count",
                    bias.cast("double").alias("net_bias"))


def smart_money_watchlist(p: DataFrame, min_sharpe: float = 1.0, min_days: int = 14) -> DataFrame:
    """Smart traders with a high Sharpe ratio and a long record, best first."""
    return (p.filter((F.col("trader_type") == SMART) & (F.col("sharpe_ratio") >= min_sharpe)
                     & (F.col("trading_days") >= min_days))
             .select("user_address", to_money("net_pnl").alias("net_pnl"), "sharpe_ratio", "win_rate",
                     to_money("total_volume").alias("total_volume"), "trading_days")
             .orderBy(F.desc("sharpe_ratio"), "user_address"))


def _coin_totals(smp: DataFrame) -> DataFrame:
    return smp.groupBy("coin").agg(
        F.sum("smart_trader_count").alias("smart_traders"),
        F.sum("smart_long_volume").alias("long_volume"),
        F.sum("smart_short_volume").alias("short_volume"),
    )


def smart_money_by_coin(smp: DataFrame, min_traders: int = 2, n: int = 15) -> DataFrame:
    g = _coin_totals(smp).filter(F.col("smart_traders") >= min_traders)
    out = g.select("coin", "smart_traders",
                   to_money(F.col("long_volume") + F.col("short_volume")).alias("total_open_volume"),
                   to_money("long_volume").alias("long_volume"),
                   to_money("short_volume").alias("short_volume"),
                   ratio("long_volume", "short_volume").alias("ls_ratio"))
    return out.orderBy(F.desc("total_open_volume"), "coin").limit(n)


def recent_smart_activity(smp: DataFrame, n: int = 30) -> DataFrame:
    out = smp.select(F.col("hour").alias("ts"), "coin",
                     F.col("smart_trader_count").alias("traders"),
                     F.col("smart_long_volume").alias("long_volume"),
                     F.col("smart_short_volume").alias("short_volume"),
                     to_money(F.col("smart_long_volume") + F.col("smart_short_volume")).alias("total_volume"))
    return out.orderBy(F.desc("ts"), "coin").limit(n)


def whale_positions(smp: DataFrame, min_notional: float = 500000, n: int = 30) -> DataFrame:
    long_, short_ = F.col("smart_long_volume"), F.col("smart_short_volume")
    direction = (F.when(long_ > short_, F.lit("NET LONG")).when(short_ > long_, F.lit("NET SHORT"))
                  .otherwise(F.lit("NEUTRAL")))
    out = (smp.filter(long_ + short_ >= min_notional)
              .select(F.col("hour").alias("ts"), "coin", F.col("smart_trader_count").alias("traders"),
                      long_.alias("long_volume"), short_.alias("short_volume"),
                      to_money(long_ + short_).alias("total_notional"), direction.alias("direction")))
    return out.orderBy(F.desc("ts"), "coin").limit(n)


def _zscore(df: DataFrame, col: str) -> DataFrame:
    """Add ``z`` of ``col`` against all rows: (x - mean) / sample stddev, the
    stddev taken as 1 when 0 or NULL.  Mean and stddev are scalar
    subqueries, evaluated once."""
    df = materialize(df)
    x = F.col(col).cast("double")
    m = df.select(F.avg(x)).scalar()
    sd = df.select(F.stddev_samp(x)).scalar()
    s = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return df.withColumn("_z", (x - m) / s)


def smart_money_zscore(smp: DataFrame, min_traders: int = 3, n: int = 15) -> DataFrame:
    """Per coin, the z-score of smart trader-hours against all coins."""
    z = _zscore(_coin_totals(smp), "smart_traders")
    out = (z.filter(F.col("smart_traders") >= min_traders)
            .select("coin", "smart_traders", to_money("long_volume").alias("long_volume"),
                    to_money("short_volume").alias("short_volume"),
                    ratio("long_volume", "short_volume").alias("ls_ratio"),
                    F.col("_z").alias("trader_zscore"),
                    (F.col("long_volume") + F.col("short_volume")).alias("_total")))
    return out.orderBy(F.desc("_total"), "coin").limit(n).drop("_total")


def conviction_signals(z: DataFrame, bull: float = 2.0, bear: float = 0.5,
                       min_traders: int = 3) -> DataFrame:
    """BULLISH or BEARISH calls on strongly one-sided z-score rows."""
    r = F.round(F.col("ls_ratio"), 2)
    out = z.withColumn("ls_ratio", r)
    out = out.filter(F.col("ls_ratio").isNotNull() & (F.col("smart_traders") >= min_traders)
                     & ((F.col("ls_ratio") >= bull) | (F.col("ls_ratio") <= bear)))
    sig = F.when(F.col("ls_ratio") >= bull, F.lit("BULLISH")).otherwise(F.lit("BEARISH"))
    return out.select("coin", "smart_traders", "ls_ratio", "trader_zscore", sig.alias("signal"))


def fresh_wallets(p: DataFrame, max_days: float = 7, multiple: float = 2.0, n: int = 20) -> DataFrame:
    """Short-lived wallets trading far above the mean trader volume."""
    p = materialize(p)
    mean = p.select(F.avg(F.col("total_volume").cast("double"))).scalar()
    days_active = (F.col("last_trade_time") - F.col("first_trade_time")).cast("double") / F.lit(float(DAY_MS))
    out = (p.withColumn("_avg", mean)
            .withColumn("days_active", days_active)
            .filter((F.col("days_active") <= max_days)
                    & (F.col("total_volume").cast("double") > F.lit(multiple) * F.col("_avg")))
            .select("user_address", "trader_type", "days_active",
                    F.col("total_fills").alias("trades"), to_money("total_volume").alias("volume"),
                    to_money("net_pnl").alias("net_pnl"),
                    (F.col("total_volume").cast("double") / F.col("_avg")).alias("volume_vs_avg")))
    return out.orderBy(F.desc("volume"), "user_address").limit(n)


def liquidation_events(fills: DataFrame) -> DataFrame:
    """Every fill carrying liquidation data, newest first; quote-doubled
    JSON is repaired before parsing."""
    out = fills.filter(F.col("liquidation").isNotNull()).select(
        "tid", "side", "time", "coin",
        F.col("user_address").alias("liquidator"),
        to_money(px_dec()).alias("price"),
        to_money(sz_dec()).alias("size"),
        to_money(notional()).alias("notional"),
        liquidation_field("liquidatedUser").alias("liquidated_user"),
        liquidation_field("markPx").alias("mark_price"),
        liquidation_field("method").alias("method"),
        F.col("liquidation").alias("_raw"),
    )
    return out.orderBy(F.desc("time"), "tid", "side")


def recent_liquidations(fills: DataFrame, as_of: int, days: int = 7, n: int = 20) -> DataFrame:
    """The latest liquidation fills within ``days`` before ``as_of``."""
    lo = as_of - days * DAY_MS
    recent = fills.filter((F.col("time") > lo) & (F.col("time") <= as_of))
    ev = liquidation_events(recent).filter(F.trim(F.col("_raw")) != "")
    return (ev.orderBy(F.desc("time"), "tid", "side").limit(n)
              .select("tid", "side", "time", "coin", "liquidator", "notional", "liquidated_user", "method"))


def confluence_alerts(fills: DataFrame, smart_users: DataFrame, as_of: int,
                      window_ms: int = HOUR_MS, z_min: float = 1.5, ratio_min: float = 2.0) -> DataFrame:
    """Per coin over the last window: smart opening notional, traders and
    their z-score across coins; alert on crowded one-sided smart buying."""
    recent = fills.filter((F.col("time") >= as_of - window_ms) & (F.col("time") < as_of))
    n = notional()
    per_wallet = (recent.groupBy("coin", "user_address")
                        .agg(_sum_where(starts("dir", "Open Long"), n).alias("_l"),
                             _sum_where(starts("dir", "Open Short"), n).alias("_s"))
                        .join(smart_users, "user_address", "left_semi"))
    g = per_wallet.groupBy("coin").agg(F.sum("_l").alias("_long"), F.sum("_s").alias("_short"),
                                       F.count(F.lit(1)).alias("traders"))
    z = _zscore(g, "traders")
    ls = ratio("_long", "_short")
    return z.select("coin", to_money("_long").alias("long_volume"), to_money("_short").alias("short_volume"),
                    "traders", ls.alias("ls_ratio"), F.col("_z").alias("z"),
                    F.coalesce((F.col("_z") > z_min) & (ls > ratio_min), F.lit(False)).alias("alert"))


def fresh_wallet_flow(fills: DataFrame, coin_days: DataFrame, fresh_days: int = 7,
                      multiple: float = 2.0) -> DataFrame:
    """Coin-days where volume from wallets younger than ``fresh_days``
    exceeds ``multiple`` x that coin's mean daily fresh-wallet volume.

    Each wallet's start is a per-wallet minimum (one row per wallet) joined
    back to the wallet's fills; adaptive execution broadcasts the starts when
    they are small and otherwise splits the partitions of heavy wallets in the
    sort-merge join.  The per-coin mean is a window-free aggregate over
    coin-day rows.
    """
    from perpscope.functions import day_start
    start = fills.groupBy("user_address").agg(F.min("time").alias("_start"))
    f = fills.select("user_address", "coin", "time", day_start("time").alias("day"), notional().alias("_n"))
    f = f.join(start, "user_address")
    fresh = (F.col("time") - F.col("_start")) < F.lit(fresh_days * DAY_MS)
    flow = f.filter(fresh).groupBy("day", "coin").agg(F.sum("_n").alias("_fresh"))
    days = coin_days.select("day", "coin").distinct()
    per_day = (days.join(flow, ["day", "coin"], "left")
                   .withColumn("fresh_volume", F.coalesce(F.col("_fresh").cast("double"), F.lit(0.0))))
    mean = per_day.groupBy("coin").agg(F.avg("fresh_volume").alias("mean_fresh_volume"))
    out = per_day.join(mean, "coin").filter(F.col("fresh_volume") > F.lit(multiple) * F.col("mean_fresh_volume"))
    return out.select("day", "coin", "fresh_volume", "mean_fresh_volume",
                      (F.col("fresh_volume") / F.col("mean_fresh_volume")).alias("ratio"))


def retail_extremes(fills: DataFrame, p: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Coins where retail traders' opening notional is one-sided beyond
    ``threshold``.  Fills are reduced per (wallet, coin) before the semi join
    with the retail wallets."""
    n = notional()
    per_wallet = (fills.groupBy("user_address", "coin")
                       .agg(_sum_where(starts("dir", "Open Long"), n).alias("_l"),
                            _sum_where(starts("dir", "Open Short"), n).alias("_s"),
                            F.count_if(starts("dir", "Open Long") | starts("dir", "Open Short")).alias("_opens")))
    retail = p.filter(F.col("trader_type") == RETAIL).select("user_address")
    g = (per_wallet.join(retail, "user_address", "left_semi").groupBy("coin")
                   .agg(F.sum("_l").alias("_long"), F.sum("_s").alias("_short"), F.sum("_opens").alias("_opens")))
    total = F.col("_long") + F.col("_short")
    share = F.when(total != 0, F.col("_long").cast("double") / total.cast("double"))
    out = g.filter(F.col("_opens") > 0).withColumn("long_share", share)
    side = F.when(F.col("long_share") > threshold, F.lit("LONG")).when(
        F.col("long_share") < 1 - threshold, F.lit("SHORT"))
    return (out.withColumn("side", side).filter(F.col("side").isNotNull())
               .select("coin", F.col("_long").cast("double").alias("retail_long"),
                       F.col("_short").cast("double").alias("retail_short"), "long_share", "side"))


def whale_fills(fills: DataFrame, smart_users: DataFrame, min_notional: float = 1_000_000) -> DataFrame:
    """Opening fills above ``min_notional`` by smart wallets."""
    n = notional()
    big = fills.filter(starts("dir", "Open") & (n > min_notional))
    return (big.join(smart_users, "user_address", "left_semi")
               .select("tid", "side", "time", "user_address", "coin", "dir", to_money(n).alias("notional")))


# Reference SQL (DuckDB) over the raw fill table.
def _psql(body: str) -> str:
    from perpscope.operators.profiles import profile_sql
    return profile_sql(body)


_SMP = """, smp AS (
  SELECT coin, make_timestamp((time - ((time % 3600000) + 3600000) % 3600000) * 1000) AS hour,
         COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Long')), 0) AS smart_long_volume,
         COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Short')), 0) AS smart_short_volume,
         COUNT(DISTINCT user_address) AS smart_trader_count
  FROM fv WHERE user_address IN (SELECT user_address FROM prof WHERE trader_type = 'SMART_DIRECTIONAL')
  GROUP BY 1, 2)
"""

SMART_MONEY_POSITIONS_SQL = _psql(_SMP + """SELECT coin, hour, CAST(smart_long_volume AS DECIMAL(38,10)) AS smart_long_volume,
  CAST(smart_short_volume AS DECIMAL(38,10)) AS smart_short_volume, smart_trader_count FROM smp""")

SMART_MONEY_DAILY_SQL = _psql("""SELECT day, COUNT(*) AS trader_count, CAST(SUM(volume) AS DECIMAL(38,10)) AS total_volume,
  CAST(SUM(realized_pnl) AS DECIMAL(38,10)) AS total_pnl, SUM(open_long_count)::BIGINT AS long_count,
  SUM(open_short_count)::BIGINT AS short_count, SUM(fill_count)::BIGINT AS fill_count,
  CASE WHEN SUM(open_long_count) + SUM(open_short_count) <> 0
       THEN (SUM(open_long_count) - SUM(open_short_count))::DOUBLE
            / (SUM(open_long_count) + SUM(open_short_count))::DOUBLE ELSE 0 END AS net_bias
  FROM td WHERE user_address IN (SELECT user_address FROM prof WHERE trader_type = 'SMART_DIRECTIONAL')
  GROUP BY day""")

SMART_MONEY_WATCHLIST_SQL = _psql("""SELECT user_address, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, sharpe_ratio,
  win_rate, CAST(total_volume AS DECIMAL(38,10)) AS total_volume, trading_days FROM prof
  WHERE trader_type = 'SMART_DIRECTIONAL' AND sharpe_ratio >= 1 AND trading_days >= 14
  ORDER BY sharpe_ratio DESC, user_address""")

_COIN_TOTALS = _SMP + """, ct AS (SELECT coin, SUM(smart_trader_count)::BIGINT AS smart_traders,
  SUM(smart_long_volume) AS long_volume, SUM(smart_short_volume) AS short_volume FROM smp GROUP BY coin)
"""

SMART_MONEY_BY_COIN_SQL = _psql(_COIN_TOTALS + """SELECT coin, smart_traders,
  CAST(long_volume + short_volume AS DECIMAL(38,10)) AS total_open_volume,
  CAST(long_volume AS DECIMAL(38,10)) AS long_volume, CAST(short_volume AS DECIMAL(38,10)) AS short_volume,
  CASE WHEN short_volume <> 0 THEN long_volume::DOUBLE / short_volume::DOUBLE END AS ls_ratio
  FROM ct WHERE smart_traders >= 2 ORDER BY total_open_volume DESC, coin LIMIT 15""")

RECENT_SMART_ACTIVITY_SQL = _psql(_SMP + """SELECT hour AS ts, coin, smart_trader_count AS traders,
  CAST(smart_long_volume AS DECIMAL(38,10)) AS long_volume, CAST(smart_short_volume AS DECIMAL(38,10)) AS short_volume,
  CAST(smart_long_volume + smart_short_volume AS DECIMAL(38,10)) AS total_volume
  FROM smp ORDER BY hour DESC, coin LIMIT 30""")

WHALE_POSITIONS_SQL = _psql(_SMP + """SELECT hour AS ts, coin, smart_trader_count AS traders,
  CAST(smart_long_volume AS DECIMAL(38,10)) AS long_volume, CAST(smart_short_volume AS DECIMAL(38,10)) AS short_volume,
  CAST(smart_long_volume + smart_short_volume AS DECIMAL(38,10)) AS total_notional,
  CASE WHEN smart_long_volume > smart_short_volume THEN 'NET LONG'
       WHEN smart_short_volume > smart_long_volume THEN 'NET SHORT' ELSE 'NEUTRAL' END AS direction
  FROM smp WHERE CAST(smart_long_volume AS DECIMAL(38,10)) + CAST(smart_short_volume AS DECIMAL(38,10)) >= 500000
  ORDER BY hour DESC, coin LIMIT 30""")

_ZSCORE_BODY = _COIN_TOTALS + """, zs AS (SELECT ct.*, (smart_traders - m) / CASE WHEN s IS NULL OR s = 0 THEN 1 ELSE s END
  AS trader_zscore FROM ct, (SELECT AVG(smart_traders::DOUBLE) AS m, STDDEV_SAMP(smart_traders::DOUBLE) AS s FROM ct)),
z15 AS (SELECT coin, smart_traders, CAST(long_volume AS DECIMAL(38,10)) AS long_volume,
  CAST(short_volume AS DECIMAL(38,10)) AS short_volume,
  CASE WHEN short_volume <> 0 THEN long_volume::DOUBLE / short_volume::DOUBLE END AS ls_ratio, trader_zscore
  FROM zs WHERE smart_traders >= 3 ORDER BY long_volume + short_volume DESC, coin LIMIT 15)
"""

SMART_MONEY_ZSCORE_SQL = _psql(_ZSCORE_BODY + "SELECT * FROM z15")

CONVICTION_SIGNALS_SQL = _psql(_ZSCORE_BODY + """SELECT coin, smart_traders, ROUND(ls_ratio, 2) AS ls_ratio,
  trader_zscore, CASE WHEN ROUND(ls_ratio, 2) >= 2 THEN 'BULLISH' ELSE 'BEARISH' END AS signal FROM z15
  WHERE ls_ratio IS NOT NULL AND smart_traders >= 3 AND (ROUND(ls_ratio, 2) >= 2 OR ROUND(ls_ratio, 2) <= 0.5)""")

FRESH_WALLETS_SQL = _psql("""SELECT user_address, trader_type,
  (last_trade_time - first_trade_time)::DOUBLE / 86400000.0 AS days_active, total_fills AS trades,
  CAST(total_volume AS DECIMAL(38,10)) AS volume, CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl,
  total_volume::DOUBLE / a AS volume_vs_avg
  FROM prof, (SELECT AVG(total_volume::DOUBLE) AS a FROM prof)
  WHERE (last_trade_time - first_trade_time)::DOUBLE / 86400000.0 <= 7 AND total_volume::DOUBLE > 2 * a
  ORDER BY total_volume DESC, user_address LIMIT 20""")

_LIQ_JSON = """CASE WHEN starts_with(trim(liquidation), '"') AND ends_with(trim(liquidation), '"')
  AND length(trim(liquidation)) >= 2
  THEN replace(substr(trim(liquidation), 2, length(trim(liquidation)) - 2), '""', '"') ELSE trim(liquidation) END"""


def _liq_sql(where: str, tail: str, cols: str) -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE, f"""le AS (SELECT tid, side, time, coin, user_address AS liquidator,
  CAST(CAST(px AS DECIMAL(17,8)) AS DECIMAL(38,10)) AS price, CAST(CAST(sz AS DECIMAL(20,8)) AS DECIMAL(38,10)) AS size,
  CAST(n AS DECIMAL(38,10)) AS notional,
  json_extract_string(TRY_CAST({_LIQ_JSON} AS JSON), '$.liquidatedUser') AS liquidated_user,
  json_extract_string(TRY_CAST({_LIQ_JSON} AS JSON), '$.markPx') AS mark_price,
  json_extract_string(TRY_CAST({_LIQ_JSON} AS JSON), '$.method') AS method, liquidation AS raw
  FROM fv WHERE liquidation IS NOT NULL)"""], f"SELECT {cols} FROM le WHERE {where} {tail}")


LIQUIDATION_EVENTS_SQL = _liq_sql("TRUE", "ORDER BY time DESC, tid, side",
                                  "tid, side, time, coin, liquidator, price, size, notional, liquidated_user, "
                                  "mark_price, method")

RECENT_LIQUIDATIONS_SQL = _liq_sql("time > 1773619200000 - 7 * 86400000 AND time <= 1773619200000 AND trim(raw) <> ''",
                                   "ORDER BY time DESC, tid, side LIMIT 20",
                                   "tid, side, time, coin, liquidator, notional, liquidated_user, method")

RETAIL_EXTREMES_SQL = _psql(""", rt AS (SELECT coin,
  COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Long')), 0) AS l,
  COALESCE(SUM(n) FILTER (WHERE starts_with(dir, 'Open Short')), 0) AS s,
  COUNT(*) FILTER (WHERE starts_with(dir, 'Open Long') OR starts_with(dir, 'Open Short')) AS opens
  FROM fv WHERE user_address IN (SELECT user_address FROM prof WHERE trader_type = 'RETAIL') GROUP BY coin),
sh AS (SELECT coin, l::DOUBLE AS retail_long, s::DOUBLE AS retail_short,
  CASE WHEN l + s <> 0 THEN l::DOUBLE / (l + s)::DOUBLE END AS long_share FROM rt WHERE opens > 0)
SELECT coin, retail_long, retail_short, long_share,
  CASE WHEN long_share > 0.8 THEN 'LONG' ELSE 'SHORT' END AS side
  FROM sh WHERE long_share > 0.8 OR long_share < 1 - 0.8""")



def _fresh_flow_sql() -> str:
    from perpscope.operators.rollups import CD_CTE, FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE, CD_CTE,
                     "ws AS (SELECT user_address, MIN(time) AS st FROM fv GROUP BY user_address)",
                     """fl AS (SELECT day, coin, SUM(n) AS fresh FROM fv JOIN ws USING (user_address)
  WHERE time - st < 7 * 86400000 GROUP BY day, coin)""",
                     """pd AS (SELECT cd.day, cd.coin, COALESCE(fl.fresh::DOUBLE, 0) AS fresh_volume FROM cd
  LEFT JOIN fl ON cd.day = fl.day AND cd.coin = fl.coin)""",
                     "mn AS (SELECT coin, AVG(fresh_volume) AS mean_fresh_volume FROM pd GROUP BY coin)"],
                    """SELECT pd.day, pd.coin, fresh_volume, mean_fresh_volume, fresh_volume / mean_fresh_volume AS ratio
  FROM pd JOIN mn ON pd.coin = mn.coin WHERE fresh_volume > 2 * mean_fresh_volume""")


FRESH_WALLET_FLOW_SQL = _fresh_flow_sql()


WHALE_ALERTS_SQL = _psql("""SELECT tid, side, time, user_address, coin, dir, CAST(n AS DECIMAL(38,10)) AS notional
  FROM fv WHERE starts_with(dir, 'Open') AND n > 1000000
  AND user_address IN (SELECT user_address FROM prof WHERE trader_type = 'SMART_DIRECTIONAL')""")

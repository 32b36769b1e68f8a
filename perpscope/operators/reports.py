"""Distribution and market reports over profiles and rollups.

Per-class reports group the profile table by trader class (a handful of
groups); global reports are one-row aggregates.  Exact quantiles come from
a distributed rank selection (``functions.quantiles``), so no class's
values are gathered into one task; ``approx_pnl_percentiles`` is the
one-pass sketch alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.functions import ratio, to_money, utc_date
from perpscope.functions.quantiles import exact_quantiles
from perpscope.session import materialize
from perpscope.schema import DAY_MS, HFT, LIQUIDATOR, RETAIL, SMART

PERCENTILES = [0.01, 0.10, 0.25, 0.50, 0.75, 0.90, 0.99]
PERCENTILE_NAMES = ["p1", "p10", "p25", "p50", "p75", "p90", "p99"]


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _share_pct(cond: Column) -> Column:
    """100 x share of rows meeting ``cond``."""
    return F.count_if(cond) * F.lit(100.0) / F.count(F.lit(1))


# Headline figures ------------------------------------------------------------

def overview(p: DataFrame) -> DataFrame:
    return p.agg(
        F.sum("total_fills").alias("total_fills"),
        F.count(F.lit(1)).alias("unique_traders"),
        F.max("unique_coins").alias("unique_coins"),
        to_money(F.sum("total_volume")).alias("total_volume_usd"),
        to_money(F.sum("realized_pnl")).alias("total_realized_pnl"),
        to_money(F.sum("fees_paid")).alias("total_fees"),
    )


def time_range(p: DataFrame) -> DataFrame:
    g = p.agg(F.min("first_trade_time").alias("first_fill"),
              F.max("last_trade_time").alias("last_fill"))
    return g.withColumn("days_of_data",
                        (F.col("last_fill") - F.col("first_fill")).cast("double") / F.lit(float(DAY_MS)))


def dashboard(p: DataFrame) -> DataFrame:
    """Twelve headline scalars in one conditional aggregate."""
    t = F.col("trader_type")
    net = F.col("net_pnl")
    zero = F.lit(0).cast("decimal(38,10)")
    return p.agg(
        F.sum("total_fills").alias("total_fills"),
        F.count(F.lit(1)).alias("total_traders"),
        F.max("unique_coins").alias("total_coins"),
        to_money(F.sum("total_volume")).alias("total_volume"),
        F.count_if(t == SMART).alias("smart_traders"),
        F.count_if(t == HFT).alias("hft_traders"),
        F.count_if(t == LIQUIDATOR).alias("liquidators"),
        F.count_if(t == RETAIL).alias("retail_traders"),
        F.coalesce(to_money(F.sum(F.when(net > 0, net))), zero).alias("total_profits"),
        F.coalesce(to_money(F.sum(F.when(net < 0, net))), zero).alias("total_losses"),
        F.count_if(net > 0).alias("profitable_traders"),
        F.count_if(net <= 0).alias("losing_traders"),
    )


# Per-class breakdowns ----------------------------------------------------------

def type_breakdown(p: DataFrame) -> DataFrame:
    g = p.groupBy("trader_type").agg(
        F.count(F.lit(1)).alias("num_traders"),
        F.avg(_dbl("total_fills")).alias("avg_trades"),
        F.avg(_dbl("total_volume")).alias("avg_volume"),
        _dbl(F.sum("total_volume")).alias("total_volume"),
        _dbl(F.sum("net_pnl")).alias("total_pnl"),
        F.avg(_dbl("net_pnl")).alias("avg_pnl"),
        (F.avg("maker_pct") * F.lit(100.0)).alias("avg_maker_pct"),
        (F.avg("win_rate") * F.lit(100.0)).alias("avg_win_rate"),
        (F.avg("mtm_tv") * F.lit(10000.0)).alias("avg_edge_bps"),
    )
    return volume_share(g)


def volume_share(types: DataFrame) -> DataFrame:
    """Each class's percentage of all volume (a window over the class rows)."""
    total = F.sum("total_volume").over(Window.partitionBy())
    return types.withColumn("volume_share_pct", F.col("total_volume") * F.lit(100.0) / total)


def pnl_by_type(p: DataFrame) -> DataFrame:
    net = _dbl("net_pnl")
    g = p.groupBy("trader_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("net_pnl") > 0).alias("profitable"),
        _share_pct(F.col("net_pnl") > 0).alias("profitable_pct"),
        F.avg(net).alias("avg_pnl"),
        F.min(net).alias("min_pnl"),
        F.max(net).alias("max_pnl"),
    )
    med = exact_quantiles(p, net, [0.5], ["median_pnl"], by=["trader_type"], row_key="user_address").drop("n")
    return g.join(med, "trader_type", "left").select(
        "trader_type", "count", "profitable", "profitable_pct", "avg_pnl", "median_pnl", "min_pnl", "max_pnl")


def edge_distribution(p: DataFrame, min_volume: float = 10000) -> DataFrame:
    edge = F.col("mtm_tv") * F.lit(10000.0)
    f = p.filter((F.col("total_volume") > min_volume) & F.col("mtm_tv").isNotNull())
    g = f.groupBy("trader_type").agg(F.min(edge).alias("min_edge_bps"), F.max(edge).alias("max_edge_bps"))
    q = exact_quantiles(f, edge, [0.25, 0.5, 0.75], ["p25_edge_bps", "median_edge_bps", "p75_edge_bps"],
                        by=["trader_type"], row_key="user_address").drop("n")
    return g.join(q, "trader_type", "left").select(
        "trader_type", "min_edge_bps", "p25_edge_bps", "median_edge_bps", "p75_edge_bps", "max_edge_bps")


def edge_points(p: DataFrame, min_volume: float = 10000, max_abs_edge: float = 500,
                max_abs_pnl: float = 100000) -> DataFrame:
    edge = F.col("mtm_tv") * F.lit(10000.0)
    return (p.filter((F.col("total_volume") > min_volume) & (F.abs(edge) < max_abs_edge)
                     & (F.abs("net_pnl") < max_abs_pnl))
             .select("user_address", "trader_type", edge.alias("edge_bps"),
                     to_money("net_pnl").alias("net_pnl"),
                     to_money("total_volume").alias("total_volume"),
                     (F.col("maker_pct") * F.lit(100.0)).alias("maker_pct")))


def sharpe_by_type(p: DataFrame, min_days: int = 5) -> DataFrame:
    s = F.col("sharpe_ratio")
    f = p.filter(s.isNotNull() & (F.col("trading_days") >= min_days))
    g = f.groupBy("trader_type").agg(F.count(F.lit(1)).alias("traders"), F.avg(s).alias("avg_sharpe"),
                                     F.max(s).alias("max_sharpe"))
    med = exact_quantiles(f, s, [0.5], ["median_sharpe"], by=["trader_type"], row_key="user_address").drop("n")
    return g.join(med, "trader_type", "left").select(
        "trader_type", "traders", "avg_sharpe", "median_sharpe", "max_sharpe")


def fee_efficiency(p: DataFrame) -> DataFrame:
    fee_bps = F.when(F.col("total_volume") != 0,
                     _dbl("fees_paid") * F.lit(10000.0) / _dbl("total_volume"))
    g = p.groupBy("trader_type").agg(
        F.count(F.lit(1)).alias("traders"),
        F.sum("fees_paid").alias("_fees"),
        F.sum("net_pnl").alias("_pnl"),
        F.avg(fee_bps).alias("avg_fee_bps"),
    )
    return g.select("trader_type", "traders", _dbl("_fees").alias("total_fees"),
                    _dbl("_pnl").alias("total_pnl"),
                    (ratio("_fees", F.abs("_pnl")) * F.lit(100.0)).alias("fees_pct_of_pnl"),
                    "avg_fee_bps")


def twap_by_type(p: DataFrame) -> DataFrame:
    g = (p.filter(F.col("twap_fills") > 0).groupBy("trader_type")
          .agg(F.count(F.lit(1)).alias("traders"), F.sum("twap_fills").alias("twap_fills"),
               F.sum("total_fills").alias("total_fills"), F.sum("twap_volume").alias("_tv")))
    return g.select("trader_type", "traders", "twap_fills", "total_fills",
                    (ratio("twap_fills", "total_fills") * F.lit(100.0)).alias("twap_pct"),
                    to_money("_tv").alias("twap_volume"))


def position_size_by_type(p: DataFrame) -> DataFrame:
    size = _dbl("total_volume") / _dbl("total_fills")
    f = p.filter(F.col("total_fills") > 0).withColumn("_s", size)
    g = f.groupBy("trader_type").agg(F.count(F.lit(1)).alias("traders"), F.avg("_s").alias("mean_size"),
                                     F.max("_s").alias("max_size"))
    med = exact_quantiles(f, "_s", [0.5], ["median_size"], by=["trader_type"], row_key="user_address").drop("n")
    return g.join(med, "trader_type", "left").select(
        "trader_type", "traders", "mean_size", "median_size", "max_size")


def active_summary(p: DataFrame, min_volume: float = 1000) -> DataFrame:
    """Active traders overall (trader_type NULL) and per class, via rollup."""
    return (p.filter(F.col("total_volume") > min_volume)
             .rollup("trader_type")
             .agg(F.count(F.lit(1)).alias("traders"),
                  _dbl(F.sum("total_volume")).alias("volume"),
                  _dbl(F.sum("net_pnl")).alias("pnl"),
                  _share_pct(F.col("net_pnl") > 0).alias("profitable_pct")))


# Net-PnL distributions ---------------------------------------------------------

def pnl_percentiles(p: DataFrame) -> DataFrame:
    return exact_quantiles(p, _dbl("net_pnl"), PERCENTILES, PERCENTILE_NAMES, row_key="user_address").select(*PERCENTILE_NAMES)


def approx_pnl_percentiles(p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch: bounded memory per task,
    rank error at most n / accuracy."""
    q = F.percentile_approx(_dbl("net_pnl"), [float(x) for x in PERCENTILES], accuracy)
    g = p.agg(q.alias("_q"))
    return g.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)])


# Left-closed net-PnL ranges: (label, lower bound or None), lowest first.
PNL_BUCKETS = [
    ("< -$100K", None),
    ("-$100K to -$10K", -100000),
    ("-$10K to -$1K", -10000),
    ("-$1K to $0", -1000),
    ("$0 to $1K", 0),
    ("$1K to $10K", 1000),
    ("$10K to $100K", 10000),
    ("> $100K", 100000),
]


def pnl_buckets(p: DataFrame) -> DataFrame:
    net = F.col("net_pnl")
    label = None
    order = None
    for i, (name, lo) in reversed(list(enumerate(PNL_BUCKETS, start=1))):
        if lo is None:
            label = label.otherwise(F.lit(name))
            order = order.otherwise(F.lit(i))
        elif label is None:
            label, order = F.when(net >= lo, F.lit(name)), F.when(net >= lo, F.lit(i))
        else:
            label, order = label.when(net >= lo, F.lit(name)), order.when(net >= lo, F.lit(i))
    return (p.select(label.alias("pnl_bucket"), order.alias("bucket_order"),
                     "total_volume", "net_pnl")
             .groupBy("pnl_bucket", "bucket_order")
             .agg(F.count(F.lit(1)).alias("traders"),
                  to_money(F.sum("total_volume")).alias("total_volume"),
                  to_money(F.sum("net_pnl")).alias("total_pnl"))
             .orderBy("bucket_order"))


def pnl_histogram(p: DataFrame, bins: int = 50, limit: float = 50000) -> DataFrame:
    """Equal-width bins over the observed range of net PnL within +/- limit.

    The values (one per trader) are stored once; the range, count and median
    are scalar subqueries over them and the bins are a ``range`` of ``bins``
    rows joined to the per-bin counts, so empty bins are reported.
    """
    spark = p.sparkSession
    v = materialize(p.select("user_address", _dbl("net_pnl").alias("v")).filter((F.col("v") >= -limit) & (F.col("v") <= limit)))
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    n = v.select(F.count(F.lit(1))).scalar()
    median = exact_quantiles(v, "v", [0.5], ["median"], row_key="user_address").select("median").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1)
    binned = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counts = v.select(binned.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("traders"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").filter(n > 0).select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("traders"), F.lit(0)).cast("long").alias("traders"),
        median.alias("median"),
    )
    return out.orderBy("bin")


def _bucketed(c: Column, cuts: list[tuple[float, str]], default: str) -> Column:
    expr = None
    for lo, name in cuts:
        expr = F.when(c >= lo, F.lit(name)) if expr is None else expr.when(c >= lo, F.lit(name))
    return expr.otherwise(F.lit(default))


# Maker-share ranges, highest first: (lower bound, label); below all is 0-30%.
MAKER_BUCKETS = [(0.9, "90-100%"), (0.7, "70-90%"), (0.5, "50-70%"), (0.3, "30-50%")]
# Win-rate ranges, highest first; below all is '< 40%'.
WIN_RATE_BUCKETS = [(0.7, "70%+"), (0.6, "60-70%"), (0.5, "50-60%"), (0.4, "40-50%")]


def maker_buckets(p: DataFrame) -> DataFrame:
    b = _bucketed(F.col("maker_pct"), MAKER_BUCKETS, "0-30%")
    return (p.withColumn("maker_bucket", b).groupBy("maker_bucket").agg(
        F.count(F.lit(1)).alias("traders"),
        _dbl(F.sum("total_volume")).alias("total_volume"),
        _dbl(F.sum("net_pnl")).alias("total_pnl"),
        F.avg(_dbl("net_pnl")).alias("avg_pnl"),
        F.count_if(F.col("net_pnl") > 0).alias("profitable_count"),
        _share_pct(F.col("net_pnl") > 0).alias("profitable_pct")))


def win_rate_buckets(p: DataFrame) -> DataFrame:
    b = _bucketed(F.col("win_rate"), WIN_RATE_BUCKETS, "< 40%")
    return (p.filter(F.col("win_rate").isNotNull()).withColumn("win_rate_bucket", b)
             .groupBy("win_rate_bucket").agg(
                 F.count(F.lit(1)).alias("traders"),
                 F.count_if(F.col("net_pnl") > 0).alias("profitable"),
                 _share_pct(F.col("net_pnl") > 0).alias("profitable_pct"),
                 F.avg(_dbl("net_pnl")).alias("avg_pnl"),
                 _dbl(F.sum("net_pnl")).alias("total_pnl")))


# Market reports over the coin, front-end and trader rollups ---------------------

def top_coins(cd: DataFrame, n: int = 20) -> DataFrame:
    g = cd.groupBy("coin").agg(
        F.sum("fill_count").alias("fills"),
        F.sum("unique_traders").alias("traders"),
        F.sum("volume").alias("volume"),
        F.sum("buy_volume").alias("buy_volume"),
        F.sum("sell_volume").alias("sell_volume"),
    )
    out = g.select("coin", "fills", "traders", to_money("volume").alias("volume"),
                   to_money("buy_volume").alias("buy_volume"),
                   to_money("sell_volume").alias("sell_volume"),
                   ratio("buy_volume", "sell_volume").alias("buy_sell_ratio"))
    return out.orderBy(F.desc("volume"), "coin").limit(n)


def coin_liquidations(cd: DataFrame, n: int = 20) -> DataFrame:
    g = cd.groupBy("coin").agg(
        F.sum("liquidation_count").alias("liquidations"),
        F.sum("liquidation_volume").alias("liq_volume"),
        F.sum("volume").alias("total_volume"),
    )
    out = g.filter(F.col("liquidations") > 0).select(
        "coin", "liquidations", to_money("liq_volume").alias("liq_volume"),
        to_money("total_volume").alias("total_volume"),
        (ratio("liq_volume", "total_volume") * F.lit(100.0)).alias("liq_pct"))
    return out.orderBy(F.desc("liq_volume"), "coin").limit(n)


def top_builders(bd: DataFrame, n: int = 15) -> DataFrame:
    g = bd.groupBy("builder").agg(
        F.sum("fill_count").alias("fills"),
        F.sum("unique_traders").alias("traders"),
        F.sum("volume").alias("volume"),
        F.sum("builder_fees").alias("builder_fees"),
    )
    out = g.select("builder", "fills", "traders", to_money("volume").alias("volume"),
                   to_money("builder_fees").alias("builder_fees"))
    return out.orderBy(F.desc("volume"), "builder").limit(n)


def daily_trend(td: DataFrame) -> DataFrame:
    g = td.groupBy("day").agg(
        F.sum("fill_count").alias("fills"),
        F.countDistinct("user_address").alias("traders"),
        F.sum("volume").alias("volume"),
        F.sum("realized_pnl").alias("pnl"),
    )
    return g.select("day", utc_date("day").alias("date"), "fills", "traders",
                    to_money("volume").alias("volume"), to_money("pnl").alias("pnl")).orderBy("day")


def daily_summary(trend: DataFrame) -> DataFrame:
    return trend.agg(
        F.avg(_dbl("fills")).alias("avg_daily_fills"),
        F.avg(_dbl("traders")).alias("avg_daily_traders"),
        F.avg(_dbl("volume")).alias("avg_daily_volume"),
        _dbl(F.max("volume")).alias("max_daily_volume"),
        _dbl(F.sum("pnl")).alias("total_pnl"),
    )


def cumulative_pnl(trend: DataFrame) -> DataFrame:
    """Running total of market-wide daily PnL.  The window runs over one row
    per day, so the single ordered partition stays small at any scale."""
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trend.select("day", "pnl", to_money(F.sum("pnl").over(w)).alias("cumulative_pnl"))


# Reference SQL (DuckDB) over the raw fill table, via the profile CTEs.
def _psql(body: str) -> str:
    from perpscope.operators.profiles import profile_sql
    return profile_sql(body)


def _csql(ctes: list[str], body: str) -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE, *ctes], body)


OVERVIEW_SQL = _psql("""SELECT SUM(total_fills)::BIGINT AS total_fills, COUNT(*) AS unique_traders,
  MAX(unique_coins) AS unique_coins, CAST(SUM(total_volume) AS DECIMAL(38,10)) AS total_volume_usd,
  CAST(SUM(realized_pnl) AS DECIMAL(38,10)) AS total_realized_pnl,
  CAST(SUM(fees_paid) AS DECIMAL(38,10)) AS total_fees FROM prof""")

TIME_RANGE_SQL = _psql("""SELECT MIN(first_trade_time) AS first_fill, MAX(last_trade_time) AS last_fill,
  (MAX(last_trade_time) - MIN(first_trade_time))::DOUBLE / 86400000.0 AS days_of_data FROM prof""")

DASHBOARD_SQL = _psql("""SELECT SUM(total_fills)::BIGINT AS total_fills, COUNT(*) AS total_traders,
  MAX(unique_coins) AS total_coins, CAST(SUM(total_volume) AS DECIMAL(38,10)) AS total_volume,
  COUNT(*) FILTER (WHERE trader_type = 'SMART_DIRECTIONAL') AS smart_traders,
  COUNT(*) FILTER (WHERE trader_type = 'HFT') AS hft_traders,
  COUNT(*) FILTER (WHERE trader_type = 'LIQUIDATOR') AS liquidators,
  COUNT(*) FILTER (WHERE trader_type = 'RETAIL') AS retail_traders,
  CAST(COALESCE(SUM(net_pnl) FILTER (WHERE net_pnl > 0), 0) AS DECIMAL(38,10)) AS total_profits,
  CAST(COALESCE(SUM(net_pnl) FILTER (WHERE net_pnl < 0), 0) AS DECIMAL(38,10)) AS total_losses,
  COUNT(*) FILTER (WHERE net_pnl > 0) AS profitable_traders,
  COUNT(*) FILTER (WHERE net_pnl <= 0) AS losing_traders FROM prof""")

TYPE_BREAKDOWN_SQL = _psql("""SELECT *, total_volume * 100.0 / SUM(total_volume) OVER () AS volume_share_pct FROM (
  SELECT trader_type, COUNT(*) AS num_traders, AVG(total_fills::DOUBLE) AS avg_trades,
    AVG(total_volume::DOUBLE) AS avg_volume, SUM(total_volume)::DOUBLE AS total_volume,
    SUM(net_pnl)::DOUBLE AS total_pnl, AVG(net_pnl::DOUBLE) AS avg_pnl, AVG(maker_pct) * 100.0 AS avg_maker_pct,
    AVG(win_rate) * 100.0 AS avg_win_rate, AVG(mtm_tv) * 10000.0 AS avg_edge_bps
  FROM prof GROUP BY trader_type)""")

PNL_BY_TYPE_SQL = _psql("""SELECT trader_type, COUNT(*) AS count, COUNT(*) FILTER (WHERE net_pnl > 0) AS profitable,
  COUNT(*) FILTER (WHERE net_pnl > 0) * 100.0 / COUNT(*) AS profitable_pct, AVG(net_pnl::DOUBLE) AS avg_pnl,
  QUANTILE_CONT(net_pnl::DOUBLE, 0.5) AS median_pnl, MIN(net_pnl::DOUBLE) AS min_pnl,
  MAX(net_pnl::DOUBLE) AS max_pnl FROM prof GROUP BY trader_type""")

EDGE_DISTRIBUTION_SQL = _psql("""SELECT trader_type, MIN(mtm_tv * 10000.0) AS min_edge_bps,
  QUANTILE_CONT(mtm_tv * 10000.0, 0.25) AS p25_edge_bps, QUANTILE_CONT(mtm_tv * 10000.0, 0.5) AS median_edge_bps,
  QUANTILE_CONT(mtm_tv * 10000.0, 0.75) AS p75_edge_bps, MAX(mtm_tv * 10000.0) AS max_edge_bps
  FROM prof WHERE total_volume > 10000 AND mtm_tv IS NOT NULL GROUP BY trader_type""")

EDGE_POINTS_SQL = _psql("""SELECT user_address, trader_type, mtm_tv * 10000.0 AS edge_bps,
  CAST(net_pnl AS DECIMAL(38,10)) AS net_pnl, CAST(total_volume AS DECIMAL(38,10)) AS total_volume,
  maker_pct * 100.0 AS maker_pct FROM prof
  WHERE total_volume > 10000 AND ABS(mtm_tv * 10000.0) < 500 AND ABS(net_pnl) < 100000""")

SHARPE_BY_TYPE_SQL = _psql("""SELECT trader_type, COUNT(*) AS traders, AVG(sharpe_ratio) AS avg_sharpe,
  QUANTILE_CONT(sharpe_ratio, 0.5) AS median_sharpe, MAX(sharpe_ratio) AS max_sharpe
  FROM prof WHERE sharpe_ratio IS NOT NULL AND trading_days >= 5 GROUP BY trader_type""")

FEE_EFFICIENCY_SQL = _psql("""SELECT trader_type, COUNT(*) AS traders, SUM(fees_paid)::DOUBLE AS total_fees,
  SUM(net_pnl)::DOUBLE AS total_pnl,
  CASE WHEN SUM(net_pnl) <> 0 THEN SUM(fees_paid)::DOUBLE / ABS(SUM(net_pnl))::DOUBLE * 100.0 END AS fees_pct_of_pnl,
  AVG(CASE WHEN total_volume <> 0 THEN fees_paid::DOUBLE * 10000.0 / total_volume::DOUBLE END) AS avg_fee_bps
  FROM prof GROUP BY trader_type""")

TWAP_BY_TYPE_SQL = _psql("""SELECT trader_type, COUNT(*) AS traders, SUM(twap_fills)::BIGINT AS twap_fills,
  SUM(total_fills)::BIGINT AS total_fills,
  CASE WHEN SUM(total_fills) <> 0 THEN SUM(twap_fills)::DOUBLE / SUM(total_fills)::DOUBLE * 100.0 END AS twap_pct,
  CAST(SUM(twap_volume) AS DECIMAL(38,10)) AS twap_volume FROM prof WHERE twap_fills > 0 GROUP BY trader_type""")

POSITION_SIZE_BY_TYPE_SQL = _psql("""SELECT trader_type, COUNT(*) AS traders,
  AVG(total_volume::DOUBLE / total_fills::DOUBLE) AS mean_size,
  QUANTILE_CONT(total_volume::DOUBLE / total_fills::DOUBLE, 0.5) AS median_size,
  MAX(total_volume::DOUBLE / total_fills::DOUBLE) AS max_size FROM prof WHERE total_fills > 0 GROUP BY trader_type""")

ACTIVE_SUMMARY_SQL = _psql("""SELECT trader_type, COUNT(*) AS traders, SUM(total_volume)::DOUBLE AS volume,
  SUM(net_pnl)::DOUBLE AS pnl, COUNT(*) FILTER (WHERE net_pnl > 0) * 100.0 / COUNT(*) AS profitable_pct
  FROM prof WHERE total_volume > 1000 GROUP BY ROLLUP (trader_type)""")

PNL_PERCENTILES_SQL = _psql("""SELECT QUANTILE_CONT(net_pnl::DOUBLE, 0.01) AS p1, QUANTILE_CONT(net_pnl::DOUBLE, 0.10) AS p10,
  QUANTILE_CONT(net_pnl::DOUBLE, 0.25) AS p25, QUANTILE_CONT(net_pnl::DOUBLE, 0.50) AS p50,
  QUANTILE_CONT(net_pnl::DOUBLE, 0.75) AS p75, QUANTILE_CONT(net_pnl::DOUBLE, 0.90) AS p90,
  QUANTILE_CONT(net_pnl::DOUBLE, 0.99) AS p99 FROM prof""")

PNL_BUCKETS_SQL = _psql("""SELECT pnl_bucket, bucket_order, COUNT(*) AS traders,
  CAST(SUM(total_volume) AS DECIMAL(38,10)) AS total_volume, CAST(SUM(net_pnl) AS DECIMAL(38,10)) AS total_pnl
  FROM (SELECT *, CASE WHEN net_pnl >= 100000 THEN '> $100K' WHEN net_pnl >= 10000 THEN '$10K to $100K'
                       WHEN net_pnl >= 1000 THEN '$1K to $10K' WHEN net_pnl >= 0 THEN '$0 to $1K'
                       WHEN net_pnl >= -1000 THEN '-$1K to $0' WHEN net_pnl >= -10000 THEN '-$10K to -$1K'
                       WHEN net_pnl >= -100000 THEN '-$100K to -$10K' ELSE '< -$100K' END AS pnl_bucket,
               CASE WHEN net_pnl >= 100000 THEN 8 WHEN net_pnl >= 10000 THEN 7 WHEN net_pnl >= 1000 THEN 6
                    WHEN net_pnl >= 0 THEN 5 WHEN net_pnl >= -1000 THEN 4 WHEN net_pnl >= -10000 THEN 3
                    WHEN net_pnl >= -100000 THEN 2 ELSE 1 END AS bucket_order FROM prof)
  GROUP BY pnl_bucket, bucket_order ORDER BY bucket_order""")

PNL_HISTOGRAM_SQL = _psql(""", v AS (SELECT net_pnl::DOUBLE AS v FROM prof WHERE net_pnl BETWEEN -50000 AND 50000),
st AS (SELECT MIN(v) AS lo, MAX(v) AS hi, QUANTILE_CONT(v, 0.5) AS median, COUNT(*) AS n,
              (MAX(v) - MIN(v)) / 50.0 AS width FROM v),
b AS (SELECT CASE WHEN st.width = 0 THEN 1 ELSE LEAST(FLOOR((v.v - st.lo) / st.width)::INTEGER + 1, 50) END AS bin,
             COUNT(*) AS traders FROM v, st GROUP BY 1)
SELECT g.bin::INTEGER AS bin, st.lo + (g.bin - 1) * st.width AS bin_lo, st.lo + g.bin * st.width AS bin_hi,
       COALESCE(b.traders, 0)::BIGINT AS traders, st.median
FROM range(1, 51) g(bin) CROSS JOIN st LEFT JOIN b ON b.bin = g.bin WHERE st.n > 0 ORDER BY bin""")

MAKER_BUCKETS_SQL = _psql("""SELECT maker_bucket, COUNT(*) AS traders, SUM(total_volume)::DOUBLE AS total_volume,
  SUM(net_pnl)::DOUBLE AS total_pnl, AVG(net_pnl::DOUBLE) AS avg_pnl,
  COUNT(*) FILTER (WHERE net_pnl > 0) AS profitable_count,
  COUNT(*) FILTER (WHERE net_pnl > 0) * 100.0 / COUNT(*) AS profitable_pct
  FROM (SELECT *, CASE WHEN maker_pct >= 0.9 THEN '90-100%' WHEN maker_pct >= 0.7 THEN '70-90%'
                       WHEN maker_pct >= 0.5 THEN '50-70%' WHEN maker_pct >= 0.3 THEN '30-50%' ELSE '0-30%' END
               AS maker_bucket FROM prof) GROUP BY maker_bucket""")

WIN_RATE_BUCKETS_SQL = _psql("""SELECT win_rate_bucket, COUNT(*) AS traders,
  COUNT(*) FILTER (WHERE net_pnl > 0) AS profitable,
  COUNT(*) FILTER (WHERE net_pnl > 0) * 100.0 / COUNT(*) AS profitable_pct, AVG(net_pnl::DOUBLE) AS avg_pnl,
  SUM(net_pnl)::DOUBLE AS total_pnl
  FROM (SELECT *, CASE WHEN win_rate >= 0.7 THEN '70%+' WHEN win_rate >= 0.6 THEN '60-70%'
                       WHEN win_rate >= 0.5 THEN '50-60%' WHEN win_rate >= 0.4 THEN '40-50%' ELSE '< 40%' END
               AS win_rate_bucket FROM prof WHERE win_rate IS NOT NULL) GROUP BY win_rate_bucket""")


def _coin_sql(body: str) -> str:
    from perpscope.operators.rollups import CD_CTE
    return _csql([CD_CTE], body)


def _builder_sql(body: str) -> str:
    from perpscope.operators.rollups import BD_CTE
    return _csql([BD_CTE], body)


def _trader_sql(body: str) -> str:
    from perpscope.operators.rollups import TD_CTE
    return _csql([TD_CTE], body)


TOP_COINS_SQL = _coin_sql("""SELECT coin, SUM(fill_count)::BIGINT AS fills, SUM(unique_traders)::BIGINT AS traders,
  CAST(SUM(volume) AS DECIMAL(38,10)) AS volume, CAST(SUM(buy_volume) AS DECIMAL(38,10)) AS buy_volume,
  CAST(SUM(sell_volume) AS DECIMAL(38,10)) AS sell_volume,
  CASE WHEN SUM(sell_volume) <> 0 THEN SUM(buy_volume)::DOUBLE / SUM(sell_volume)::DOUBLE END AS buy_sell_ratio
  FROM cd GROUP BY coin ORDER BY volume DESC, coin LIMIT 20""")

COIN_LIQUIDATIONS_SQL = _coin_sql("""SELECT coin, SUM(liquidation_count)::BIGINT AS liquidations,
  CAST(SUM(liquidation_volume) AS DECIMAL(38,10)) AS liq_volume, CAST(SUM(volume) AS DECIMAL(38,10)) AS total_volume,
  CASE WHEN SUM(volume) <> 0 THEN SUM(liquidation_volume)::DOUBLE / SUM(volume)::DOUBLE * 100.0 END AS liq_pct
  FROM cd GROUP BY coin HAVING SUM(liquidation_count) > 0 ORDER BY liq_volume DESC, coin LIMIT 20""")

TOP_BUILDERS_SQL = _builder_sql("""SELECT builder, SUM(fill_count)::BIGINT AS fills,
  SUM(unique_traders)::BIGINT AS traders, CAST(SUM(volume) AS DECIMAL(38,10)) AS volume,
  CAST(SUM(builder_fees) AS DECIMAL(38,10)) AS builder_fees FROM bd GROUP BY builder
  ORDER BY volume DESC, builder LIMIT 15""")

_TREND = """SELECT day, CAST(make_timestamp(day * 1000) AS DATE) AS date, SUM(fill_count)::BIGINT AS fills,
  COUNT(DISTINCT user_address) AS traders, CAST(SUM(volume) AS DECIMAL(38,10)) AS volume,
  CAST(SUM(realized_pnl) AS DECIMAL(38,10)) AS pnl FROM td GROUP BY day"""

DAILY_TREND_SQL = _trader_sql(_TREND + " ORDER BY day")

DAILY_SUMMARY_SQL = _trader_sql(f"""SELECT AVG(fills::DOUBLE) AS avg_daily_fills, AVG(traders::DOUBLE) AS avg_daily_traders,
  AVG(volume::DOUBLE) AS avg_daily_volume, MAX(volume)::DOUBLE AS max_daily_volume, SUM(pnl)::DOUBLE AS total_pnl
  FROM ({_TREND})""")

CUMULATIVE_PNL_SQL = _trader_sql(f"""SELECT day, pnl,
  CAST(SUM(pnl) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,10))
  AS cumulative_pnl FROM ({_TREND})""")

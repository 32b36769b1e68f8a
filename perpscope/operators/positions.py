"""Position reconstruction and trade-level metrics per trader and coin.

A position walks each (trader, coin) history in order of ``(time, tid,
oid)``: an Open adds its size, a Close subtracts it and a size at or below
zero becomes zero; flips, spot fills and unknown directions leave it alone.
With ``d`` the signed step and ``S`` its running sum (``S_0 = 0``), the
floored position is ``S_k - min(0, S_1..S_k)``, so the walk is a prefix sum
plus a prefix minimum, both associative.

A single market maker can hold a large share of all fills in one coin, so
the walk never puts one (trader, coin) history into one task.  Histories are
cut into time chunks (an hour by default); each chunk runs its local window,
a small chunk-level window carries the running sum, the running minimum and
the open-position entry time across chunks, and the carried values join back
to the chunk rows.  The only wide shuffle is of fills by (trader, coin,
chunk); the chunk table holds one row per chunk and is the only thing
shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.functions import amount, is_close, is_open, notional, px_dec, sz_dec, to_money
from perpscope.schema import HOUR_MS
from perpscope.session import materialize

KEYS = ["user_address", "coin"]
ORDER = ["time", "tid", "oid"]


def _chunk_windows(chunk_col: str = "_chunk"):
    part = [*KEYS, chunk_col]
    upto = Window.partitionBy(*part).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    chunks_before = (Window.partitionBy(*KEYS).orderBy(chunk_col)
                     .rowsBetween(Window.unboundedPreceding, -1))
    return upto, before, chunks_before


def _with_chunk(df: DataFrame, chunk_ms: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col("time") / F.lit(chunk_ms)).cast("long"))


def position_walk(fills: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Every fill with ``prev_position`` and ``position`` (size before and
    after it) and ``entry_time`` (start of the open position it belongs to,
    NULL when flat before and after the fill).

    Within a chunk with local prefix sums ``L`` (``L_0 = 0``) and
    ``M_k = min(0, L_1..L_k)``, the position before row ``k`` is
    ``L_(k-1) - min(c, M_(k-1))`` where ``c = min(0, G) - offset`` is a chunk
    constant (``G``: least running sum before the chunk).  It is zero, so an
    Open on row ``k`` starts a position, exactly when ``L_(k-1) = M_(k-1) <= c``.
    ``M`` only falls, so the latest such row up to ``k`` is the latest row
    with ``L_(k-1) = M_(k-1)`` if that one qualifies; both that row's time
    and its ``M`` are running window values, and the chunk's own last start
    is the same test on its whole-chunk values.  One chunk table therefore
    carries everything across chunks, and one join applies it.
    """
    opened = is_open()
    closed = is_close()
    step = (F.when(opened, sz_dec()).when(closed, -sz_dec())
             .otherwise(F.lit(0).cast("decimal(20,8)")))
    base = _with_chunk(
        fills.select(*KEYS, *ORDER, "side", "dir", "px", "sz", "closed_pnl",
                     step.alias("_d"), opened.alias("_open"), closed.alias("_close")),
        chunk_ms)
    upto, before, chunks_before = _chunk_windows()
    zero = F.lit(0).cast("decimal(30,8)")

    local = base.withColumn("_ls", F.sum("_d").over(upto))
    local = (local.withColumn("_lmin", F.min("_ls").over(upto))
                  .withColumn("_lmin_prev", F.min("_ls").over(before)))
    prev_l = F.col("_ls") - F.col("_d")
    prev_m = F.least(zero, F.coalesce(F.col("_lmin_prev"), zero))
    at_min = F.col("_open") & (prev_l == prev_m)
    local = (local.withColumn("_rm_t", F.when(at_min, F.col("time")))
                  .withColumn("_rm_v", F.when(at_min, prev_m)))
    local = (local.withColumn("_lrm_t", F.max("_rm_t").over(upto))
                  .withColumn("_lrm_v", F.min("_rm_v").over(upto)))
    # Only this small table is stored; the fills are read again for the join,
    # so no copy of them outlives the job.
    chunks = materialize(local.groupBy(*KEYS, "_chunk").agg(
        F.sum("_d").alias("_tot"), F.min("_ls").alias("_mn"),
        F.max("_rm_t").alias("_crm_t"), F.min("_rm_v").alias("_crm_v")))
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(chunks_before), zero))
    chunks = chunks.withColumn("_gmin", F.min(F.col("_off") + F.col("_mn")).over(chunks_before))
    chunks = chunks.withColumn("_c", F.least(zero, F.coalesce(F.col("_gmin"), zero)) - F.col("_off"))
    chunks = chunks.withColumn("_ccand", F.when(F.col("_crm_v") <= F.col("_c"), F.col("_crm_t")))
    chunks = chunks.withColumn("_carry", F.max("_ccand").over(chunks_before))
    out = local.join(chunks.select(*KEYS, "_chunk", "_off", "_gmin", "_c", "_carry"), [*KEYS, "_chunk"])

    gmin = F.coalesce(F.col("_gmin"), zero)
    s = F.col("_off") + F.col("_ls")
    run_min = F.least(zero, gmin, F.col("_off") + F.col("_lmin"))
    prev_run_min = F.least(zero, gmin, F.coalesce(F.col("_off") + F.col("_lmin_prev"), zero))
    position = s - run_min
    prev_position = s - F.col("_d") - prev_run_min
    local_start = F.when(F.col("_lrm_v") <= F.col("_c"), F.col("_lrm_t"))
    held = (prev_position > 0) | (position > 0)
    entry = F.when(held, F.coalesce(local_start, F.col("_carry")))
    return out.select(*KEYS, *ORDER, "side", "dir", "px", "sz", "closed_pnl", "_open", "_close",
                      prev_position.alias("prev_position"), position.alias("position"),
                      entry.alias("entry_time"))


def closed_trades(fills: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """One closed trade per Close fill on an open position: holding time
    since the position was opened, the close's PnL and exit time."""
    return trades_of_walk(position_walk(fills, chunk_ms))


def trades_of_walk(w: DataFrame) -> DataFrame:
    """Closed trades of an already computed position walk."""
    return (w.filter(F.col("_close") & (F.col("prev_position") > 0))
             .select(*KEYS, "tid", "side",
                     (F.col("time") - F.col("entry_time")).alias("holding_period_ms"),
                     to_money(amount("closed_pnl")).alias("closed_pnl"),
                     F.col("time").alias("exit_time")))


def trade_metrics(trades: DataFrame) -> DataFrame:
    """Per trader: trades, win rate, mean holding hours and profit factor
    (gross wins over gross losses, +infinity with no loss)."""
    pnl = F.col("closed_pnl")
    g = trades.groupBy("user_address").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(pnl > 0).alias("_wins"),
        F.avg(F.col("holding_period_ms").cast("double")).alias("_hold"),
        F.sum(F.when(pnl > 0, pnl)).alias("_gain"),
        F.sum(F.when(pnl < 0, pnl)).alias("_loss"),
    )
    gain = F.coalesce(F.col("_gain").cast("double"), F.lit(0.0))
    loss = F.coalesce(F.col("_loss").cast("double"), F.lit(0.0))
    pf = F.when(loss == 0, F.lit(float("inf"))).otherwise(gain / F.abs(loss))
    return g.select("user_address", "trades",
                    (F.col("_wins") / F.col("trades")).alias("win_rate"),
                    (F.col("_hold") / F.lit(3_600_000.0)).alias("avg_hold_hours"),
                    pf.alias("profit_factor"))


def turnover(fills: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Traded volume over the mean notional of the reconstructed position
    (position after each Open or Close fill times its price)."""
    return turnover_of_walk(position_walk(fills, chunk_ms))


def turnover_of_walk(w: DataFrame) -> DataFrame:
    """Turnover from an already computed position walk."""
    pos_notional = F.when(F.col("_open") | F.col("_close"),
                          F.col("position").cast("double") * px_dec().cast("double"))
    g = w.groupBy("user_address").agg(
        F.sum(notional()).cast("double").alias("total_volume"),
        F.avg(pos_notional).alias("avg_position_notional"),
    )
    return g.withColumn("turnover", F.when(F.col("avg_position_notional") != 0,
                                           F.col("total_volume") / F.col("avg_position_notional")))


def net_exposure(fills: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Running signed position (+sz on buys, -sz on sells) per trader and
    coin after every fill; flips are handled by the sign."""
    signed = F.when(F.col("side") == "B", sz_dec()).when(F.col("side") == "A", -sz_dec()) \
              .otherwise(F.lit(0).cast("decimal(20,8)"))
    base = _with_chunk(fills.select(*KEYS, *ORDER, "side", signed.alias("_d")), chunk_ms)
    upto, _, chunks_before = _chunk_windows()
    local = base.withColumn("_ls", F.sum("_d").over(upto))
    chunks = materialize(base.groupBy(*KEYS, "_chunk").agg(F.sum("_d").alias("_tot")))
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(chunks_before),
                                                  F.lit(0).cast("decimal(30,8)")))
    out = local.join(chunks.select(*KEYS, "_chunk", "_off"), [*KEYS, "_chunk"])
    return out.select("tid", "side", *KEYS, "time",
                      to_money(F.col("_off") + F.col("_ls")).alias("exposure"))


def lifetime_stats(fills: DataFrame) -> DataFrame:
    """Per trader from fills: totals, maker share, true distinct coins and
    exact first and last fill times."""
    g = fills.groupBy("user_address").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.sum(notional()).alias("_v"),
        F.sum(amount("closed_pnl")).alias("_pnl"),
        F.sum(amount("fee")).alias("_fee"),
        F.count_if(~F.col("crossed")).alias("_maker"),
        F.countDistinct("coin").alias("unique_coins"),
        F.min("time").alias("first_trade"),
        F.max("time").alias("last_trade"),
    )
    return g.select("user_address", "total_trades", to_money("_v").alias("total_volume"),
                    to_money("_pnl").alias("realized_pnl"), to_money("_fee").alias("fees_paid"),
                    (F.col("_maker") / F.col("total_trades")).alias("maker_pct"),
                    "unique_coins", "first_trade", "last_trade")


def daily_stats(fills: DataFrame, n: int = 1000) -> DataFrame:
    """Per (trader, day number) activity for the ``n`` largest traders.

    The ``n`` leaders are a top-k over per-trader totals; the semi join with
    that bounded list keeps the day rows of those traders only.
    """
    day = F.expr("time div 86400000")
    g = fills.groupBy("user_address", day.alias("day")).agg(
        F.sum(notional()).alias("_v"),
        F.sum(amount("closed_pnl")).alias("_pnl"),
        F.count(F.lit(1)).alias("trades"),
        F.count_if(~F.col("crossed")).alias("_maker"),
    )
    leaders = (g.groupBy("user_address").agg(F.sum("_v").alias("_total"))
                .orderBy(F.desc("_total"), "user_address").limit(n).select("user_address"))
    return (g.join(leaders, "user_address", "left_semi")
             .select("user_address", "day", to_money("_v").alias("volume"),
                     to_money("_pnl").alias("pnl"), "trades",
                     (F.col("_maker") / F.col("trades")).alias("maker_pct")))


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Largest fall of cumulative daily PnL from its running peak (the peak
    starts at 0).  The window holds one row per active day of a trader."""
    w = Window.partitionBy("user_address").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    cum = daily.select("user_address", "day", F.sum("realized_pnl").over(w).alias("_cum"))
    zero = F.lit(0).cast("decimal(38,8)")
    peak = F.greatest(zero, F.max("_cum").over(w))
    dd = cum.withColumn("_dd", peak - F.col("_cum"))
    return dd.groupBy("user_address").agg(to_money(F.max("_dd")).alias("max_drawdown"))


def _behaviour_inputs(profiles: DataFrame, turn: DataFrame, metrics: DataFrame) -> DataFrame:
    return (profiles.select("user_address", "maker_pct", "mtm_tv", "realized_pnl", "sharpe_ratio")
                    .join(turn.select("user_address", "turnover"), "user_address", "left")
                    .join(metrics.select("user_address", "avg_hold_hours"), "user_address", "left"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def classify_behaviour(profiles: DataFrame, turn: DataFrame, metrics: DataFrame) -> DataFrame:
    """Behavioural class from maker share, turnover, edge, holding time,
    realized PnL and Sharpe; a NULL input fails its test."""
    x = _behaviour_inputs(profiles, turn, metrics)
    m, t, e, h = (F.col(c) for c in ("maker_pct", "turnover", "mtm_tv", "avg_hold_hours"))
    pnl, sharpe = F.col("realized_pnl"), F.col("sharpe_ratio")
    kind = (F.when(_true((m >= 0.70) & (t >= 5) & (e <= 0.001) & (h <= 1)), F.lit("HFT"))
             .when(_true((e >= 0.001) & (h >= 1) & (pnl >= 100000) & (sharpe >= 1)),
                   F.lit("SMART_DIRECTIONAL"))
             .when(_true((h >= 24) & (m >= 0.5)), F.lit("BASIS"))
             .otherwise(F.lit("RETAIL")))
    return x.select("user_address", "maker_pct", "turnover", "mtm_tv", "avg_hold_hours",
                    kind.alias("behaviour_type"))


def classify_strict(profiles: DataFrame, turn: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stricter behavioural class: smart needs 500000 PnL and Sharpe 1.5;
    likely basis needs long holds and low turnover."""
    x = _behaviour_inputs(profiles, turn, metrics)
    m, t, e, h = (F.col(c) for c in ("maker_pct", "turnover", "mtm_tv", "avg_hold_hours"))
    pnl, sharpe = F.col("realized_pnl"), F.col("sharpe_ratio")
    kind = (F.when(_true((m >= 0.70) & (t >= 5) & (e <= 0.001) & (h <= 1)), F.lit("HFT"))
             .when(_true((pnl >= 500000) & (e >= 0.001) & (h >= 1) & (sharpe >= 1.5)),
                   F.lit("SMART_DIRECTIONAL"))
             .when(_true((h >= 24) & (t <= 0.5)), F.lit("LIKELY_BASIS"))
             .otherwise(F.lit("RETAIL")))
    return x.select("user_address", kind.alias("behaviour_type"))


# Reference SQL (DuckDB) over the raw fill table.  The position walk uses
# the same prefix-sum identity with one window per (trader, coin).
def _fsql(ctes: list[str], body: str) -> str:
    from perpscope.operators.rollups import FILL_VALUES_CTE, FILLS_CTE, sql_with
    return sql_with([FILLS_CTE, FILL_VALUES_CTE, *ctes], body)


LIFETIME_STATS_SQL = _fsql([], """SELECT user_address, COUNT(*) AS total_trades,
  CAST(SUM(n) AS DECIMAL(38,10)) AS total_volume, CAST(SUM(pnl) AS DECIMAL(38,10)) AS realized_pnl,
  CAST(SUM(fee_n) AS DECIMAL(38,10)) AS fees_paid,
  COUNT(*) FILTER (WHERE NOT crossed)::DOUBLE / COUNT(*)::DOUBLE AS maker_pct,
  COUNT(DISTINCT coin) AS unique_coins, MIN(time) AS first_trade, MAX(time) AS last_trade
  FROM fv GROUP BY user_address""")

DAILY_STATS_SQL = _fsql(["""ds AS (SELECT user_address, time // 86400000 AS day, SUM(n) AS v, SUM(pnl) AS p,
  COUNT(*) AS trades, COUNT(*) FILTER (WHERE NOT crossed) AS mk FROM fv GROUP BY user_address, time // 86400000)""",
                         """top AS (SELECT user_address FROM ds GROUP BY user_address
  ORDER BY SUM(v) DESC, user_address LIMIT 1000)"""],
                        """SELECT ds.user_address, ds.day, CAST(v AS DECIMAL(38,10)) AS volume,
  CAST(p AS DECIMAL(38,10)) AS pnl, trades, mk::DOUBLE / trades::DOUBLE AS maker_pct
  FROM ds JOIN top ON ds.user_address = top.user_address""")

_WALK_CTES = [
    """st AS (SELECT user_address, coin, tid, side, time, oid, px, closed_pnl, pnl, n,
  starts_with(dir, 'Open') IS TRUE AS is_open, starts_with(dir, 'Close') IS TRUE AS is_close,
  CASE WHEN starts_with(dir, 'Open') THEN CAST(sz AS DECIMAL(20,8))
       WHEN starts_with(dir, 'Close') THEN -CAST(sz AS DECIMAL(20,8)) ELSE 0 END AS d FROM fv)""",
    """ps AS (SELECT *, SUM(d) OVER w AS s FROM st
  WINDOW w AS (PARTITION BY user_address, coin ORDER BY time, tid, oid ROWS UNBOUNDED PRECEDING))""",
    """pm AS (SELECT *, LEAST(0, MIN(s) OVER w) AS rmin,
  LEAST(0, COALESCE(MIN(s) OVER (PARTITION BY user_address, coin ORDER BY time, tid, oid
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS prmin FROM ps
  WINDOW w AS (PARTITION BY user_address, coin ORDER BY time, tid, oid ROWS UNBOUNDED PRECEDING))""",
    """pp AS (SELECT *, s - rmin AS position, s - d - prmin AS prev_position FROM pm)""",
    """pe AS (SELECT *, MAX(CASE WHEN is_open AND prev_position = 0 THEN time END) OVER (
  PARTITION BY user_address, coin ORDER BY time, tid, oid ROWS UNBOUNDED PRECEDING) AS entry_time FROM pp)""",
]

CLOSED_TRADES_SQL = _fsql(_WALK_CTES, """SELECT user_address, coin, tid, side, time - entry_time AS holding_period_ms,
  CAST(pnl AS DECIMAL(38,10)) AS closed_pnl, time AS exit_time FROM pe WHERE is_close AND prev_position > 0""")

TRADE_METRICS_SQL = _fsql(_WALK_CTES, """SELECT user_address, COUNT(*) AS trades,
  COUNT(*) FILTER (WHERE pnl > 0)::DOUBLE / COUNT(*)::DOUBLE AS win_rate,
  AVG((time - entry_time)::DOUBLE) / 3600000.0 AS avg_hold_hours,
  CASE WHEN COALESCE(SUM(pnl) FILTER (WHERE pnl < 0), 0) = 0 THEN 'Infinity'::DOUBLE
       ELSE COALESCE(SUM(pnl) FILTER (WHERE pnl > 0), 0)::DOUBLE / ABS(SUM(pnl) FILTER (WHERE pnl < 0))::DOUBLE END
  AS profit_factor FROM pe WHERE is_close AND prev_position > 0 GROUP BY user_address""")

_POS_NOTIONAL = "CASE WHEN is_open OR is_close THEN position::DOUBLE * CAST(px AS DECIMAL(17,8))::DOUBLE END"

TURNOVER_SQL = _fsql(_WALK_CTES, f"""SELECT user_address, SUM(n)::DOUBLE AS total_volume,
  AVG({_POS_NOTIONAL}) AS avg_position_notional,
  CASE WHEN AVG({_POS_NOTIONAL}) <> 0 THEN SUM(n)::DOUBLE / AVG({_POS_NOTIONAL}) END AS turnover
  FROM pe GROUP BY user_address""")

NET_EXPOSURE_SQL = _fsql([], """SELECT tid, side, user_address, coin, time,
  CAST(SUM(CASE WHEN side = 'B' THEN CAST(sz AS DECIMAL(20,8)) WHEN side = 'A' THEN -CAST(sz AS DECIMAL(20,8))
           ELSE 0 END) OVER (PARTITION BY user_address, coin ORDER BY time, tid, oid ROWS UNBOUNDED PRECEDING)
       AS DECIMAL(38,10)) AS exposure FROM fv""")



def _max_drawdown_sql() -> str:
    from perpscope.operators.rollups import TD_CTE
    return _fsql([TD_CTE, """cu AS (SELECT user_address, day, SUM(realized_pnl) OVER (PARTITION BY user_address
  ORDER BY day ROWS UNBOUNDED PRECEDING) AS cum FROM td)""", """pk AS (SELECT *, GREATEST(0, MAX(cum) OVER (
  PARTITION BY user_address ORDER BY day ROWS UNBOUNDED PRECEDING)) AS peak FROM cu)"""],
                 """SELECT user_address, CAST(MAX(peak - cum) AS DECIMAL(38,10)) AS max_drawdown FROM pk
  GROUP BY user_address""")


MAX_DRAWDOWN_SQL = _max_drawdown_sql()

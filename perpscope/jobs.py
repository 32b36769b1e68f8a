"""Jobs over a folder of input tables.

Each job takes a session and the folder holding the Parquet tables and
returns the DataFrame of its report, building the whole plan from the raw
tables so its work grows with them.  Jobs that keep a stored table (rollups,
snapshots, staged fills) write it under the session's shared checkpoint
folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from perpscope.functions.columns import day_start
from perpscope.operators import clustering as M
from perpscope.operators import enrich as E
from perpscope.operators import fill_reports as V
from perpscope.operators import flows as W
from perpscope.operators import history as H
from perpscope.operators import leaderboards as L
from perpscope.operators import marking as MK
from perpscope.operators import neighbours as N
from perpscope.operators import positions as D
from perpscope.operators import profiles as P
from perpscope.operators import reports as RP
from perpscope.operators import rings as G
from perpscope.operators import risk as K
from perpscope.operators import rollups as R
from perpscope.operators import signals as S
from perpscope.operators import summaries as SU
from perpscope.operators import trends as T
from perpscope.plans import adhoc, archive_profiles, refresh, screening
from perpscope.session import materialize, new_run_dir
from perpscope.sources import archive, blocks, explorer, fill_store, ledger, reconciliation
from perpscope.sources.tables import distinct_fill_columns, read_fills, read_raw_fills, read_table

# Default clock for time-relative reports: the end of the data span
# (2026-03-16T00:00:00Z), in epoch milliseconds.
DEFAULT_AS_OF = 1773619200000


# Building blocks shared by the jobs -----------------------------------------



# Fill columns that each family of jobs reads.  Copies are removed by grouping
# on the columns given, so Spark can't prune one that is listed needlessly.
ROLLUP_COLUMNS = ["time", "user_address", "coin", "px", "sz", "side", "dir", "closed_pnl", "fee", "crossed",
                  "tid", "twap_id", "builder_fee", "builder", "liquidation"]
POSITION_COLUMNS = ["time", "user_address", "coin", "px", "sz", "side", "dir", "closed_pnl", "oid", "tid"]
OPENING_COLUMNS = ["time", "user_address", "coin", "px", "sz", "dir"]
LIQUIDATION_COLUMNS = ["time", "coin", "user_address", "px", "sz", "liquidation"]
AUDIT_COLUMNS = ["time", "user_address", "coin", "px", "sz", "hash"]


def fills_of(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct fills pruned to ``columns`` (default: those of the rollups),
    de-duplicated by a hash aggregation over those columns and the key."""
    return read_fills(spark, folder, columns or ROLLUP_COLUMNS)


def shared_daily_of(spark: SparkSession, folder: str) -> DataFrame:
    """The daily trader rollup, computed once and checkpointed for jobs that
    use it in several branches."""
    return materialize(daily_of(spark, folder))


def daily_of(spark: SparkSession, folder: str) -> DataFrame:
    """The daily trader rollup at full precision."""
    return R.trader_daily(fills_of(spark, folder))


def profiles_of(spark: SparkSession, folder: str) -> DataFrame:
    """Classified trader profiles at full precision."""
    return P.trader_profiles(daily_of(spark, folder))


def shared_profiles_of(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles computed once and checkpointed, for reports that read them in
    several branches (a grouped aggregate plus a quantile selection, say)."""
    return materialize(profiles_of(spark, folder))


def smart_users_of(spark: SparkSession, folder: str) -> DataFrame:
    """The smart-money wallet set."""
    return P.smart_money_users(profiles_of(spark, folder))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str,
                    partition: str | None = None) -> DataFrame:
    path = new_run_dir(spark, name)
    if partition == "day":
        R.write_rollup(df, path)
    else:
        df.write.mode("overwrite").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# Rollups and profiles -------------------------------------------------------

def trader_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-trader rollup, written partitioned by day."""
    return _write_and_read(spark, R.report(daily_of(spark, folder)), "trader_daily", "day")


def coin_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-coin rollup, written partitioned by day."""
    out = R.report(R.coin_daily(fills_of(spark, folder)))
    return _write_and_read(spark, out, "coin_daily", "day")


def builder_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-front-end rollup, written partitioned by day."""
    out = R.report(R.builder_daily(fills_of(spark, folder)))
    return _write_and_read(spark, out, "builder_daily", "day")


def trader_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lifetime profiles, written as one snapshot table."""
    return _write_and_read(spark, R.report(profiles_of(spark, folder)), "trader_profiles")


def top_traders_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Traders, volume, PnL, mean Sharpe and maker share per class."""
    return SU.top_traders_by_type(profiles_of(spark, folder))


def trader_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class snapshot: traders, net PnL, volume, mean finite Sharpe, win rate and maker share."""
    return SU.trader_type_stats(profiles_of(spark, folder))


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size and span of the data set from the trader and coin rollups."""
    return SU.dataset_stats(daily_of(spark, folder), fills_of(spark, folder, ["coin"]))


def maker_taker_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maker and taker fill counts with their shares of all fills."""
    return SU.maker_taker_stats(daily_of(spark, folder))


def maker_taker_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The maker and taker counts as two labelled rows."""
    return SU.maker_taker_rows(maker_taker_stats(spark, folder))


def smart_money_users(spark: SparkSession, folder: str) -> DataFrame:
    """The wallets classed SMART_DIRECTIONAL, the set every smart-money signal filters on."""
    return smart_users_of(spark, folder)


def sharpe_population(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader, annualized Sharpe of daily PnL with the population deviation."""
    return P.sharpe_population(daily_of(spark, folder))


# Leaderboards -----------------------------------------------------------------

def top_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Established traders (seven or more days) from best to worst net PnL."""
    return L.top_traders(profiles_of(spark, folder))


def worst_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Established traders (seven or more days) from worst to best net PnL."""
    return L.worst_traders(profiles_of(spark, folder))


def top_winners(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most profitable traders with their activity ratios."""
    return L.top_winners(profiles_of(spark, folder))


def top_losers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 least profitable traders with their activity ratios."""
    return L.top_losers(profiles_of(spark, folder))


def most_active(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 traders with the most volume."""
    return L.most_active(profiles_of(spark, folder))


def high_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Among large traders, the 20 earning the most PnL per unit of volume."""
    return L.high_edge(profiles_of(spark, folder))


def top_hft(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest HFT-class traders by volume."""
    return L.top_hft(profiles_of(spark, folder))


def hft_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and means over the HFT board's rows."""
    return L.hft_summary(L.top_hft(profiles_of(spark, folder)))


def top_smart(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most profitable SMART_DIRECTIONAL traders."""
    return L.top_smart(profiles_of(spark, folder))


def smart_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and means over the smart-trader board's rows."""
    return L.smart_summary(L.top_smart(profiles_of(spark, folder)))


def top_liquidators(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 liquidator-class wallets with the most liquidation volume."""
    return L.top_liquidators(profiles_of(spark, folder))


def high_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Large traders winning at least 60 percent of closes, by net PnL."""
    return L.high_win_rate(profiles_of(spark, folder))


def best_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    """Established large traders with the highest Sharpe ratios."""
    return L.best_sharpe(profiles_of(spark, folder))


def profitable_by_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    """Profitable traders of five or more days by Sharpe ratio."""
    return L.profitable_by_sharpe(profiles_of(spark, folder))


def fee_destroyed(spark: SparkSession, folder: str) -> DataFrame:
    """Traders whose fees outweigh their net PnL, by fees paid."""
    return L.fee_destroyed(profiles_of(spark, folder))


def top_twap_users(spark: SparkSession, folder: str) -> DataFrame:
    """The heaviest TWAP users and their TWAP share of fills."""
    return L.top_twap_users(profiles_of(spark, folder))


def consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of profitable days for established profitable traders."""
    daily = shared_daily_of(spark, folder)
    return L.consistency(daily, P.trader_profiles(daily))


# Reports over profiles ----------------------------------------------------------

def overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals over all profiles."""
    return RP.overview(profiles_of(spark, folder))


def time_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trading day and the span between them."""
    return RP.time_range(profiles_of(spark, folder))


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve headline figures: totals, class counts, gross profits and losses."""
    return RP.dashboard(profiles_of(spark, folder))


def type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class counts, totals, means and share of all volume."""
    return RP.type_breakdown(profiles_of(spark, folder))


def pnl_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class net PnL distribution: profitable share, mean, median and extremes."""
    return RP.pnl_by_type(shared_profiles_of(spark, folder))


def edge_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class quartiles of edge (basis points) among traders above 10000 volume."""
    return RP.edge_distribution(shared_profiles_of(spark, folder))


def edge_points(spark: SparkSession, folder: str) -> DataFrame:
    """Edge against net PnL per trader, outliers removed, for scatter plots."""
    return RP.edge_points(profiles_of(spark, folder))


def sharpe_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class Sharpe statistics for traders active five or more days."""
    return RP.sharpe_by_type(shared_profiles_of(spark, folder))


def fee_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class fees against net PnL and the mean fee rate in basis points."""
    return RP.fee_efficiency(profiles_of(spark, folder))


def twap_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class TWAP activity among TWAP users."""
    return RP.twap_by_type(profiles_of(spark, folder))


def position_size_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class mean, median and largest notional per fill."""
    return RP.position_size_by_type(shared_profiles_of(spark, folder))


def active_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Active traders overall and per class."""
    return RP.active_summary(profiles_of(spark, folder))


def pnl_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact net PnL percentiles over all traders."""
    return RP.pnl_percentiles(profiles_of(spark, folder))


def approx_pnl_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Net PnL percentiles from a mergeable sketch, for very large trader counts."""
    return RP.approx_pnl_percentiles(profiles_of(spark, folder))


def pnl_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Traders, volume and PnL in eight net-PnL ranges."""
    return RP.pnl_buckets(profiles_of(spark, folder))


def pnl_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of net PnL within +/- 50000, with the median."""
    return RP.pnl_histogram(profiles_of(spark, folder))


def maker_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Traders and PnL by maker-share range."""
    return RP.maker_buckets(profiles_of(spark, folder))


def win_rate_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Traders and PnL by win-rate range."""
    return RP.win_rate_buckets(profiles_of(spark, folder))


# Market reports over the rollups --------------------------------------------------

def top_coins(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 coins with the most volume, with buy and sell volume."""
    return RP.top_coins(R.coin_daily(fills_of(spark, folder)))


def coin_liquidations(spark: SparkSession, folder: str) -> DataFrame:
    """Coins ranked by liquidated volume and its share of their volume."""
    return RP.coin_liquidations(R.coin_daily(fills_of(spark, folder)))


def top_builders(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 front ends with the most volume."""
    return RP.top_builders(R.builder_daily(fills_of(spark, folder)))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide fills, traders, volume and PnL per UTC day."""
    return RP.daily_trend(daily_of(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Means and peak of the daily market figures."""
    return RP.daily_summary(RP.daily_trend(daily_of(spark, folder)))


def cumulative_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of market-wide daily PnL."""
    return RP.cumulative_pnl(RP.daily_trend(daily_of(spark, folder)))


# Reports straight from fills ------------------------------------------------------

def volume_by_trader(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 traders with the most one-sided volume, straight from fills."""
    return V.volume_by_trader(fills_of(spark, folder, ["user_address", "px", "sz"]))


def pnl_by_trader(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 traders with the most PnL after exchange fees, straight from fills."""
    return V.pnl_by_trader(fills_of(spark, folder, ["user_address", "closed_pnl", "fee"]))


def maker_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 traders with the highest maker share among those with 10 known fills."""
    return V.maker_ratio(fills_of(spark, folder, ["user_address", "crossed"]))


def close_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 traders winning the largest share of their closing fills."""
    return V.close_win_rate(fills_of(spark, folder, ["user_address", "dir", "closed_pnl"]))


def volume_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 coins with the most one-sided volume and their true trader counts."""
    return V.volume_by_coin(fills_of(spark, folder, ["coin", "user_address", "px", "sz"]))


def quick_profile(spark: SparkSession, folder: str) -> DataFrame:
    """A per-trader profile computed straight from fills."""
    return V.quick_profile(fills_of(spark, folder, ["user_address", "coin", "px", "sz", "dir", "closed_pnl", "fee", "crossed"]))


def fills_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the fill table."""
    return V.fills_summary(fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz"]))


def direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fills per direction label."""
    return V.direction_counts(fills_of(spark, folder, ["dir"]))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded random real-hash fill to verify by hand against an explorer."""
    return V.audit_sample(fills_of(spark, folder, AUDIT_COLUMNS))


def trade_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of the sampled trades."""
    fills = fills_of(spark, folder, ["user_address", "coin", "px", "sz", "dir", "crossed"])
    return V.trade_pair(fills, audit_sample(spark, folder))


# Positions and trades ---------------------------------------------------------------

def lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trader totals with true distinct coins and exact first and last fill times."""
    return D.lifetime_stats(fills_of(spark, folder, ["user_address", "coin", "time", "px", "sz", "closed_pnl", "fee", "crossed"]))


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader and day activity for the 1000 largest traders."""
    return D.daily_stats(fills_of(spark, folder, ["user_address", "time", "px", "sz", "closed_pnl", "crossed"]))


def closed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One closed trade per close on an open reconstructed position."""
    return D.closed_trades(fills_of(spark, folder, POSITION_COLUMNS))


def trade_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trader trade count, win rate, holding time and profit factor."""
    return D.trade_metrics(D.closed_trades(fills_of(spark, folder, POSITION_COLUMNS)))


def turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trader volume over mean reconstructed position notional."""
    return D.turnover(fills_of(spark, folder, POSITION_COLUMNS))


def net_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Running signed position per trader and coin after each fill."""
    return D.net_exposure(fills_of(spark, folder, ["user_address", "coin", "time", "oid", "sz"]))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trader largest fall of cumulative daily PnL from its peak."""
    return D.max_drawdown(daily_of(spark, folder))


def _behaviour_inputs(spark: SparkSession, folder: str):
    walk = D.position_walk(fills_of(spark, folder, POSITION_COLUMNS))
    return (profiles_of(spark, folder), D.turnover_of_walk(walk),
            D.trade_metrics(D.trades_of_walk(walk)))


def classify_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural class from maker share, turnover, edge, holding time and Sharpe."""
    return D.classify_behaviour(*_behaviour_inputs(spark, folder))


def classify_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The stricter behavioural class."""
    return D.classify_strict(*_behaviour_inputs(spark, folder))


# Smart money and screens -------------------------------------------------------------

def smart_positions_of(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly smart-money opening notional per coin (shared by the signal jobs)."""
    return S.smart_money_positions(fills_of(spark, folder, OPENING_COLUMNS), smart_users_of(spark, folder))


def smart_money_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and UTC hour, smart traders' opening long and short notional."""
    return smart_positions_of(spark, folder)


def smart_money_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, smart traders' activity and net opening bias."""
    daily = shared_daily_of(spark, folder)
    return S.smart_money_daily(daily, P.smart_money_users(P.trader_profiles(daily)))


def smart_money_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Smart traders with a long record and a Sharpe of at least 1."""
    return S.smart_money_watchlist(profiles_of(spark, folder))


def smart_money_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Coins where smart money opened the most notional."""
    return S.smart_money_by_coin(smart_positions_of(spark, folder))


def recent_smart_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The latest smart-money coin-hours."""
    return S.recent_smart_activity(smart_positions_of(spark, folder))


def whale_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest coin-hours with at least 500000 smart opening notional."""
    return S.whale_positions(smart_positions_of(spark, folder))


def smart_money_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin, how unusual its smart trader-hours are across coins."""
    return S.smart_money_zscore(smart_positions_of(spark, folder))


def conviction_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Bullish or bearish calls where smart opening flow is one-sided."""
    return S.conviction_signals(S.smart_money_zscore(smart_positions_of(spark, folder)))


def fresh_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Short-lived wallets trading far above the mean volume."""
    return S.fresh_wallets(profiles_of(spark, folder))


def liquidation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every liquidation fill with its parsed liquidation fields, newest first."""
    return S.liquidation_events(fills_of(spark, folder, LIQUIDATION_COLUMNS)).drop("_raw")


def recent_liquidations(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The latest liquidation fills of the week before ``as_of``."""
    return S.recent_liquidations(fills_of(spark, folder, LIQUIDATION_COLUMNS), as_of)


def confluence_alerts(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Last-hour smart flow per coin with its z-score and an alert flag."""
    return S.confluence_alerts(fills_of(spark, folder, OPENING_COLUMNS), smart_users_of(spark, folder), as_of)


def fresh_wallet_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-days with unusually large volume from wallets younger than a week."""
    fills = fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz"])
    return S.fresh_wallet_flow(fills, fills.select(day_start("time").alias("day"), "coin"))


def retail_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Coins where retail opening flow is one-sided beyond 80 percent."""
    return S.retail_extremes(fills_of(spark, folder, OPENING_COLUMNS), profiles_of(spark, folder))


# Signals without hindsight, and risk warnings -------------------------------------------

def trader_class_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each trader entered and left each class, by what was known on the day."""
    return H.trader_class_history(daily_of(spark, folder))


def confluence_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The confluence alert of every past hour with the returns that followed;
    a summary per horizon is written beside it."""
    root = new_run_dir(spark, "confluence_backtest")
    fills = fills_of(spark, folder, OPENING_COLUMNS)
    backtest = H.confluence_backtest(fills, trader_class_history(spark, folder))
    backtest.write.parquet(f"{root}/hours")
    stored = spark.read.schema(backtest.schema).parquet(f"{root}/hours")
    H.backtest_summary(stored).write.parquet(f"{root}/summary")
    return stored


def trade_pnl_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader and coin, PnL made while smart money was long, short or flat."""
    fills = fills_of(spark, folder, ["time", "user_address", "coin", "sz", "closed_pnl"])
    return H.trade_pnl_attribution(fills, shared_profiles_of(spark, folder))


def trader_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader and role, how prices move in the minute, hour and day after its fills."""
    return MK.trader_markouts(fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz", "crossed"]))


def marked_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Daily profit per wallet with open positions valued at market."""
    return MK.marked_pnl(fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz", "start_position"]))


def liquidation_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-minutes of unusually large liquidations with the fills that follow."""
    return K.liquidation_cascades(fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz", "dir", "liquidation"]))


def smart_money_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-hours in which smart wallets closed a large part of their positions."""
    return K.smart_money_exits(fills_of(spark, folder, ["time", "user_address", "coin", "sz"]), smart_users_of(spark, folder))


def position_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Places where fills of a wallet's position history are missing."""
    return K.position_gaps(fills_of(spark, folder, ["time", "user_address", "coin", "sz", "start_position"]))


def similar_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """For each wallet of the watchlist, the ten traders that behave most like it."""
    profiles = shared_profiles_of(spark, folder)
    return N.similar_wallets(_standardized(spark, folder, profiles), S.smart_money_watchlist(profiles), profiles)


def wash_trade_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Two or three wallets that pass a coin around among themselves within an hour."""
    return G.wash_trade_rings(fills_of(spark, folder, ["time", "user_address", "coin", "px", "sz"]))


def rolling_unique_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Traders of the last 7 and 30 days per coin and day, from stored daily summaries."""
    store = new_run_dir(spark, "trader_sketches")
    T.add_trader_sketches(read_raw_fills(spark, folder), store)
    return T.rolling_unique_traders(spark, store)


def edge_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each trader's edge changed for good."""
    return T.edge_change_points(daily_of(spark, folder))


# Flows between traders ---------------------------------------------------------------

def hourly_flow_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and hour, taker buying less selling and how unusual it is."""
    return W.hourly_flow_imbalance(fills_of(spark, folder, ["time", "coin", "px", "sz", "crossed"]))


def builder_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per front end and first week, the share of traders who come back."""
    return W.builder_retention(read_raw_fills(spark, folder).select("builder", "user_address", "time"))


def counterparty_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin, which trader class buys from which and what each earns."""
    fills = fills_of(spark, folder, ["coin", "user_address", "px", "sz", "closed_pnl"])
    return W.counterparty_flows(fills, profiles_of(spark, folder))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-hours with unusual volume but hardly any price movement."""
    return W.volume_anomalies(fills_of(spark, folder, ["time", "coin", "px", "sz"]))


# Enrichment and approximate rollups ------------------------------------------------

def fill_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each fill typed: timestamp, notional, numeric PnL and fee, and flags."""
    return E.fill_enrichment(fills_of(spark, folder, ["user_address", "coin", "time", "px", "sz", "dir", "closed_pnl", "fee", "crossed"]))


def approx_daily_coin_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and coin: fills, volume and a sketch count of traders."""
    return E.approx_daily_coin_traders(fills_of(spark, folder, ["time", "coin", "user_address", "px", "sz"]))


# Archive, explorer and loading ------------------------------------------------------

def archive_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Archive objects with their dataset, date, hour and size."""
    return archive.archive_catalog(read_table(spark, folder, "archive_files"))


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive dataset: dates, days, files and bytes covered."""
    return archive.archive_coverage(archive.archive_catalog(read_table(spark, folder, "archive_files")))


def block_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and height range of the explorer blocks."""
    return explorer.block_summary(read_table(spark, folder, "explorer_blocks"))


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Explorer actions by type."""
    return explorer.action_counts(read_table(spark, folder, "explorer_blocks"))


def ingest_block_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode archive lines; invalid lines go to a quarantine table and the
    fills are staged by file date and hour, then read back."""
    root = new_run_dir(spark, "ingest")
    # Parsed once and stored, because both outputs and their ranges read it.
    blocks.parse_blocks(blocks.distinct_lines(read_table(spark, folder, "block_lines"))) \
          .withColumn("line", F.when(F.col("_reason").isNotNull(), F.col("line"))).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    blocks.quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    fills = blocks.block_fills(parsed)
    blocks.write_staged(fills, f"{root}/staged")
    return spark.read.schema(blocks.with_file_hour(fills).schema).parquet(f"{root}/staged") \
                .select(*blocks.STAGED_FILL_COLUMNS)


def load_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load archive files missing from the ledger; the ledger starts as a
    copy of the folder's load_progress table."""
    root = new_run_dir(spark, "load")
    read_table(spark, folder, "load_progress").select("file_id", "rows_loaded", "loaded_at") \
        .write.mode("overwrite").parquet(f"{root}/ledger")
    catalog = archive.archive_catalog(read_table(spark, folder, "archive_files"))
    return ledger.load_pending_files(spark, catalog, read_table(spark, folder, "block_lines"),
                                     f"{root}/ledger", f"{root}/fills", f"{root}/report")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, whether archive, load ledger and fill table agree."""
    return reconciliation.load_reconciliation(
        read_table(spark, folder, "archive_files"), read_table(spark, folder, "block_lines"),
        read_table(spark, folder, "load_progress"), fills_of(spark, folder, ["time"]))


def write_fill_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct fills as the day-partitioned analysis table and
    return it read back."""
    path = new_run_dir(spark, "fill_table")
    fill_store.write_fill_table(read_raw_fills(spark, folder), path)
    return fill_store.read_fill_table(spark, path)


def read_fills_range(spark: SparkSession, folder: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    """Distinct fills of an inclusive UTC date range.  The range becomes a
    filter on ``time``, which the scan skips row groups by."""
    return distinct_fill_columns(fill_store.in_date_range(read_raw_fills(spark, folder), start_date, end_date),
                                 ["time", "user_address", "coin", "px", "sz", "dir", "closed_pnl", "fee", "crossed"])


def profiles_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Raw archive lines all the way to classified profiles, staging every step."""
    return archive_profiles.profiles_from_archive(
        spark, read_table(spark, folder, "block_lines"), new_run_dir(spark, "archive_profiles"))


# Refresh and snapshots -----------------------------------------------------------------

def refresh_recent_rollups(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF,
                           lookback_days: int | None = 7) -> DataFrame:
    """Build the stored rollups from all fills, then refresh the window days
    as of ``as_of`` and return the refreshed trader rows."""
    root = new_run_dir(spark, "rollups")
    store = {n: f"{root}/{n}" for n in ("trader_daily", "coin_daily", "builder_daily")}
    fills = fills_of(spark, folder)
    refresh.refresh_rollups(fills, store, as_of=2**62, lookback_days=None, lag_ms=0)
    refresh.refresh_rollups(fills, store, as_of=as_of, lookback_days=lookback_days)
    like = R.report(R.trader_daily(fills))
    stored = refresh.read_rollup(spark, store["trader_daily"], like)
    return refresh.window_days(stored, as_of, lookback_days).select(*refresh.REFRESH_COLUMNS)


def refresh_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six dependent snapshots in order and report their rows."""
    return refresh.refresh_snapshots(spark, fills_of(spark, folder), new_run_dir(spark, "snapshots"))


# Screening ---------------------------------------------------------------------------

def new_smart_money_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the watchlist and write the records as JSON lines."""
    watch = S.smart_money_watchlist(profiles_of(spark, folder))
    screen = screening.new_smart_money_screen(watch, read_table(spark, folder, "wallet_history"))
    path = new_run_dir(spark, "screen")
    screening.write_jsonl(screen, path)
    return spark.read.schema(screen.schema).json(path).select(*screening.SCREEN_COLUMNS)


def capital_efficient_new(spark: SparkSession, folder: str) -> DataFrame:
    """The new screened wallets with the least volume."""
    watch = S.smart_money_watchlist(profiles_of(spark, folder))
    screen = screening.new_smart_money_screen(watch, read_table(spark, folder, "wallet_history"))
    return screening.capital_efficient_new(screen)


# Ad hoc SQL -----------------------------------------------------------------------------

DEFAULT_AD_HOC_SQL = """
SELECT p.trader_type, COUNT(*) AS traders, SUM(p.total_volume) AS volume,
       SUM(p.net_pnl) AS net_pnl, COUNT(DISTINCT d.day) AS active_days
FROM trader_profiles p JOIN trader_daily d ON p.user_address = d.user_address
GROUP BY p.trader_type
"""


def ad_hoc_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Run SQL over the fills and every derived relation registered by name."""
    adhoc.register_views(spark, folder, DEFAULT_AS_OF)
    return adhoc.query(spark, sql)


# Clustering and statistics -----------------------------------------------------------------

def _standardized(spark: SparkSession, folder: str, profiles: DataFrame | None = None) -> DataFrame:
    """Standardized features, written once so every k-means run and every
    report on the labels reads the same stored rows."""
    path = new_run_dir(spark, "features")
    prof = profiles if profiles is not None else profiles_of(spark, folder)
    M.standardize(M.cluster_features(prof)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five clustering features per eligible trader."""
    return M.cluster_features(profiles_of(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering features scaled to zero mean and unit variance."""
    return M.standardize(M.cluster_features(profiles_of(spark, folder)))


def cluster_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """k-means inertia for each candidate number of clusters."""
    return M.elbow(_standardized(spark, folder))


def _labels(spark: SparkSession, folder: str, profiles: DataFrame | None = None) -> DataFrame:
    """Cluster labels, written once and read back by the reports on them."""
    path = new_run_dir(spark, "clusters")
    M.cluster_traders(_standardized(spark, folder, profiles)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trader_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means clusters of traders with their sizes."""
    return _labels(spark, folder)


def project_2d(spark: SparkSession, folder: str) -> DataFrame:
    """The traders projected on their first two principal components."""
    return M.project_2d(_standardized(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster means and totals of the profile metrics."""
    prof = shared_profiles_of(spark, folder)
    return M.cluster_profiles(_labels(spark, folder, prof), prof)


def interpret_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """A name for each cluster from rules on its profile."""
    prof = shared_profiles_of(spark, folder)
    return M.interpret_clusters(M.cluster_profiles(_labels(spark, folder, prof), prof))


def cluster_pnl_box(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster box statistics of clipped net PnL."""
    prof = shared_profiles_of(spark, folder)
    return M.cluster_pnl_box(_labels(spark, folder, prof), prof)


def metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among eight trader metrics."""
    return M.metric_correlations(profiles_of(spark, folder))

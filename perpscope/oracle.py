"""Reference SQL for the queries whose result SQL can state exactly.

Each statement is DuckDB SQL over the raw tables registered as views under
their table names.  The statements live beside the operators they check;
this module only gathers them by query name.
"""

from __future__ import annotations

from perpscope.operators import fill_reports as V
from perpscope.operators import flows as W
from perpscope.operators import history as H
from perpscope.operators import leaderboards as L
from perpscope.operators import marking as MK
from perpscope.operators import neighbours as N
from perpscope.operators import positions as D
from perpscope.operators import profiles as P
from perpscope.operators import reports as RP
from perpscope.operators import rollups as R
from perpscope.operators import signals as S
from perpscope.operators import enrich as E
from perpscope.operators import summaries as SU
from perpscope.sources import archive, explorer, fill_store, reconciliation
from perpscope.streaming import fill_stream

_STREAM_TRADER_DAILY = ("SELECT day, user_address, fill_count, volume, unique_coins, realized_pnl, fees_paid, "
                        "maker_fills, taker_fills FROM (" + R.TRADER_DAILY_SQL + ")")


def all_sql() -> dict[str, str]:
    return {
        "trader_class_history": H.TRADER_CLASS_HISTORY_SQL,
        "confluence_backtest": H.CONFLUENCE_BACKTEST_SQL,
        "trade_pnl_attribution": H.TRADE_PNL_ATTRIBUTION_SQL,
        "trader_markouts": MK.TRADER_MARKOUTS_SQL,
        "marked_pnl": MK.MARKED_PNL_SQL,
        "load_reconciliation": reconciliation.LOAD_RECONCILIATION_SQL,
        "similar_wallets": N.SIMILAR_WALLETS_SQL,
        "hourly_flow_imbalance": W.HOURLY_FLOW_IMBALANCE_SQL,
        "builder_retention": W.BUILDER_RETENTION_SQL,
        "counterparty_flows": W.COUNTERPARTY_FLOWS_SQL,
        "volume_anomalies": W.VOLUME_ANOMALIES_SQL,
        "trader_daily": R.TRADER_DAILY_SQL,
        "coin_daily": R.COIN_DAILY_SQL,
        "builder_daily": R.BUILDER_DAILY_SQL,
        "stream_daily_rollups": _STREAM_TRADER_DAILY,
        "trading_sessions": fill_stream.TRADING_SESSIONS_SQL,
        "smart_money_users": P.SMART_MONEY_USERS_SQL,
        "sharpe_population": P.SHARPE_POPULATION_SQL,
        "top_traders_by_type": SU.TOP_TRADERS_BY_TYPE_SQL,
        "trader_type_stats": SU.TRADER_TYPE_STATS_SQL,
        "dataset_stats": SU.DATASET_STATS_SQL,
        "maker_taker_stats": SU.MAKER_TAKER_STATS_SQL,
        "top_traders": L.TOP_TRADERS_SQL,
        "worst_traders": L.WORST_TRADERS_SQL,
        "top_winners": L.TOP_WINNERS_SQL,
        "top_losers": L.TOP_LOSERS_SQL,
        "most_active": L.MOST_ACTIVE_SQL,
        "high_edge": L.HIGH_EDGE_SQL,
        "top_hft": L.TOP_HFT_SQL,
        "hft_summary": L.HFT_SUMMARY_SQL,
        "top_smart": L.TOP_SMART_SQL,
        "smart_summary": L.SMART_SUMMARY_SQL,
        "top_liquidators": L.TOP_LIQUIDATORS_SQL,
        "high_win_rate": L.HIGH_WIN_RATE_SQL,
        "best_sharpe": L.BEST_SHARPE_SQL,
        "profitable_by_sharpe": L.PROFITABLE_BY_SHARPE_SQL,
        "fee_destroyed": L.FEE_DESTROYED_SQL,
        "top_twap_users": L.TOP_TWAP_USERS_SQL,
        "consistency": L.CONSISTENCY_SQL,
        "overview": RP.OVERVIEW_SQL,
        "time_range": RP.TIME_RANGE_SQL,
        "dashboard": RP.DASHBOARD_SQL,
        "type_breakdown": RP.TYPE_BREAKDOWN_SQL,
        "pnl_by_type": RP.PNL_BY_TYPE_SQL,
        "edge_distribution": RP.EDGE_DISTRIBUTION_SQL,
        "edge_points": RP.EDGE_POINTS_SQL,
        "sharpe_by_type": RP.SHARPE_BY_TYPE_SQL,
        "fee_efficiency": RP.FEE_EFFICIENCY_SQL,
        "twap_by_type": RP.TWAP_BY_TYPE_SQL,
        "position_size_by_type": RP.POSITION_SIZE_BY_TYPE_SQL,
        "active_summary": RP.ACTIVE_SUMMARY_SQL,
        "pnl_percentiles": RP.PNL_PERCENTILES_SQL,
        "pnl_buckets": RP.PNL_BUCKETS_SQL,
        "pnl_histogram": RP.PNL_HISTOGRAM_SQL,
        "maker_buckets": RP.MAKER_BUCKETS_SQL,
        "win_rate_buckets": RP.WIN_RATE_BUCKETS_SQL,
        "top_coins": RP.TOP_COINS_SQL,
        "coin_liquidations": RP.COIN_LIQUIDATIONS_SQL,
        "top_builders": RP.TOP_BUILDERS_SQL,
        "daily_trend": RP.DAILY_TREND_SQL,
        "daily_summary": RP.DAILY_SUMMARY_SQL,
        "cumulative_pnl": RP.CUMULATIVE_PNL_SQL,
        "volume_by_trader": V.VOLUME_BY_TRADER_SQL,
        "pnl_by_trader": V.PNL_BY_TRADER_SQL,
        "maker_ratio": V.MAKER_RATIO_SQL,
        "close_win_rate": V.CLOSE_WIN_RATE_SQL,
        "volume_by_coin": V.VOLUME_BY_COIN_SQL,
        "quick_profile": V.QUICK_PROFILE_SQL,
        "fills_summary": V.FILLS_SUMMARY_SQL,
        "direction_counts": V.DIRECTION_COUNTS_SQL,
        "lifetime_stats": D.LIFETIME_STATS_SQL,
        "daily_stats": D.DAILY_STATS_SQL,
        "closed_trades": D.CLOSED_TRADES_SQL,
        "trade_metrics": D.TRADE_METRICS_SQL,
        "turnover": D.TURNOVER_SQL,
        "net_exposure": D.NET_EXPOSURE_SQL,
        "max_drawdown": D.MAX_DRAWDOWN_SQL,
        "smart_money_positions": S.SMART_MONEY_POSITIONS_SQL,
        "smart_money_daily": S.SMART_MONEY_DAILY_SQL,
        "smart_money_watchlist": S.SMART_MONEY_WATCHLIST_SQL,
        "smart_money_by_coin": S.SMART_MONEY_BY_COIN_SQL,
        "recent_smart_activity": S.RECENT_SMART_ACTIVITY_SQL,
        "whale_positions": S.WHALE_POSITIONS_SQL,
        "smart_money_zscore": S.SMART_MONEY_ZSCORE_SQL,
        "conviction_signals": S.CONVICTION_SIGNALS_SQL,
        "fresh_wallets": S.FRESH_WALLETS_SQL,
        "liquidation_events": S.LIQUIDATION_EVENTS_SQL,
        "recent_liquidations": S.RECENT_LIQUIDATIONS_SQL,
        "retail_extremes": S.RETAIL_EXTREMES_SQL,
        "fresh_wallet_flow": S.FRESH_WALLET_FLOW_SQL,
        "stream_smart_positions": S.SMART_MONEY_POSITIONS_SQL,
        "whale_alerts": S.WHALE_ALERTS_SQL,
        "fill_enrichment": E.FILL_ENRICHMENT_SQL,
        "block_summary": explorer.BLOCK_SUMMARY_SQL,
        "write_fill_table": fill_store.WRITE_FILL_TABLE_SQL,
        "read_fills_range": fill_store.READ_FILLS_RANGE_SQL,
        "archive_catalog": archive.ARCHIVE_CATALOG_SQL,
        "archive_coverage": archive.ARCHIVE_COVERAGE_SQL,
        "action_counts": explorer.ACTION_COUNTS_SQL,
    }

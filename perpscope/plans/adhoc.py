"""Ad hoc SQL over the fill table and every derived relation by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpscope.operators import leaderboards as L
from perpscope.operators import profiles as P
from perpscope.operators import rollups as R
from perpscope.operators import signals as S
from perpscope.operators import summaries as SU
from perpscope.sources.tables import read_fills


def register_views(spark: SparkSession, folder: str, as_of: int, prefix: str = "") -> list[str]:
    """Register the fills and the derived relations as temporary views;
    ``as_of`` (epoch ms) is the present for recent liquidations.

    Views are lazy plans, so a query touching one relation runs only that
    relation's part of the plan, with its filters pushed into the scan.
    """
    fills = read_fills(spark, folder)
    daily = R.trader_daily(fills)
    coins = R.coin_daily(fills)
    exact = P.trader_profiles(daily)
    profiles = R.report(exact)
    users = P.smart_money_users(profiles)
    frames = {
        "fills": fills,
        "trader_daily": R.report(daily),
        "coin_daily": R.report(coins),
        "builder_daily": R.report(R.builder_daily(fills)),
        "trader_profiles": profiles,
        "smart_money_users": users,
        "smart_money_positions": S.smart_money_positions(fills, users),
        "smart_money_daily": S.smart_money_daily(daily, users),
        "smart_money_watchlist": S.smart_money_watchlist(exact),
        "dataset_stats": SU.dataset_stats(daily, coins),
        "maker_taker_stats": SU.maker_taker_stats(daily),
        "trader_type_stats": SU.trader_type_stats(exact),
        "top_traders_by_type": SU.top_traders_by_type(exact),
        "top_traders": L.top_traders(exact),
        "worst_traders": L.worst_traders(exact),
        "recent_liquidations": S.recent_liquidations(fills, as_of),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in frames]


def query(spark: SparkSession, sql: str) -> DataFrame:
    return spark.sql(sql)

"""End to end from raw archive lines to classified trader profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpscope.operators import profiles as P
from perpscope.operators import rollups as R
from perpscope.schema import FILL_COLUMNS
from perpscope.sources.blocks import block_fills, distinct_lines, parse_blocks, quarantine, write_staged
from perpscope.sources.tables import distinct_fills

PROFILE_SUMMARY = ["user_address", "trading_days", "total_fills", "total_volume", "net_pnl",
                   "maker_pct", "win_rate", "mtm_tv", "sharpe_ratio", "trader_type"]


def profiles_from_archive(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Decode archive lines, quarantine the invalid ones, stage the fills by
    file date and hour, roll them up by day and build the profile snapshot.

    Each stage is written under ``root`` and the next stage reads the
    written copy, so lineage is cut at every stored table and a lost
    executor recomputes one stage, not the whole chain.
    """
    parsed = parse_blocks(distinct_lines(lines))
    quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_staged(block_fills(parsed), f"{root}/staged_fills")
    staged = spark.read.parquet(f"{root}/staged_fills").select(*FILL_COLUMNS)
    daily = R.report(R.trader_daily(distinct_fills(staged)))
    R.write_rollup(daily, f"{root}/trader_daily")
    stored = spark.read.schema(daily.schema).parquet(f"{root}/trader_daily").select(*daily.columns)
    profiles = R.report(P.trader_profiles(stored))
    profiles.write.mode("overwrite").parquet(f"{root}/trader_profiles")
    return spark.read.schema(profiles.schema).parquet(f"{root}/trader_profiles").select(*PROFILE_SUMMARY)

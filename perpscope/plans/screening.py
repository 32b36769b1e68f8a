"""Screening watchlist wallets against their exchange fill history.

The per-wallet history lookup is a table of fills fetched from the
exchange (``wallet_history``: one row per historical fill, or one row with
``error`` set when the lookup failed).  The screen is a join of the top
watchlist wallets with each wallet's earliest fill, so a failed lookup
yields a record with its error instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First-fill cutoff that makes a wallet "new": 2025-08-01T00:00:00Z.
DEFAULT_CUTOFF_MS = 1754006400000

SCREEN_COLUMNS = ["address", "is_new", "db_pnl", "sharpe", "win_rate", "volume", "days", "error"]


def first_fills(history: DataFrame) -> DataFrame:
    """Per wallet: earliest fill time and the lookup error, if any."""
    return history.groupBy("user_address").agg(F.min("time").alias("first_fill"),
                                               F.max("error").alias("error"))


def new_smart_money_screen(watchlist: DataFrame, history: DataFrame,
                           cutoff_ms: int = DEFAULT_CUTOFF_MS, n: int = 50) -> DataFrame:
    """Flag the top ``n`` watchlist wallets whose first-ever fill is on or
    after the cutoff.  History rows are restricted to the screened wallets
    (a bounded list of ``n``) before they are aggregated."""
    top = watchlist.orderBy(F.desc("sharpe_ratio"), "user_address").limit(n)
    hist = first_fills(history.join(top.select("user_address"), "user_address", "left_semi"))
    j = top.join(hist, "user_address", "left")
    is_new = F.when(F.col("error").isNull(), F.coalesce(F.col("first_fill") >= cutoff_ms, F.lit(False))) \
              .otherwise(F.lit(False))
    return j.select(F.col("user_address").alias("address"), is_new.alias("is_new"),
                    F.bround("net_pnl", 2).cast("double").alias("db_pnl"),
                    F.bround("sharpe_ratio", 2).alias("sharpe"),
                    F.bround("win_rate", 4).alias("win_rate"),
                    F.bround("total_volume", 2).cast("double").alias("volume"),
                    F.col("trading_days").alias("days"), "error")


def capital_efficient_new(screen: DataFrame, n: int = 20) -> DataFrame:
    """New wallets with the smallest volume."""
    return (screen.filter(F.col("is_new")).orderBy(F.asc("volume"), "address").limit(n)
                  .select("address", "db_pnl", "sharpe", "win_rate", "volume", "days"))


def write_jsonl(df: DataFrame, path: str) -> None:
    """Screening records as JSON lines; NULL fields (an absent error) are
    left out of each record."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "true").json(path)

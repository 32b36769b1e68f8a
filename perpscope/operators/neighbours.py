"""Traders that behave most like given ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.operators.clustering import FEATURES

WATCHED_ROWS = 5_000      # followed wallets that a task compares at once ...
TRADER_ROWS = 500_000     # ... with this many traders
STEP = 1 << 22            # distances held in memory


def _nearest(n: int):
    """The ``n`` nearest traders of one block for each followed wallet of another."""
    def compare(watched: pa.Table, traders: pa.Table) -> pa.Table:
        traders = traders.sort_by("user_address")          # equal distances then stay in order of address
        own, addresses = watched["user_address"].to_pylist(), traders["user_address"].to_pylist()
        places = {address: i for i, address in enumerate(addresses)}
        left, right = (np.stack([t[f].to_numpy() for f in FEATURES]) for t in (watched, traders))
        rows = []
        for start in range(0, len(own), step := max(1, STEP // max(1, len(addresses)))):
            part = left[:, start:start + step]
            distance = np.sqrt(sum((a[:, None] - b[None]) ** 2 for a, b in zip(part, right)))
            for address, row in zip(own[start:start + step], distance):
                if address in places:
                    row[places[address]] = np.inf
                near = np.flatnonzero(row <= np.partition(row, n - 1)[n - 1]) if len(row) > n else np.arange(len(row))
                near = near[np.argsort(row[near], kind="stable")][:n]
                rows += [(address, addresses[i], row[i]) for i in near if np.isfinite(row[i])]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())],
                        ["user_address", "similar_address", "distance"])

    return compare


def similar_wallets(features: DataFrame, watchlist: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """For each wallet of ``watchlist``, the ``n`` traders nearest to it in ``features``.

    Blocks of followed wallets meet blocks of traders.  Each meeting passes on
    a short list per wallet, so the table of all pairs never exists and only
    the short lists are sorted together.
    """
    def blocks(df: DataFrame, rows: int) -> int:
        return -(-df.count() // rows) or 1

    watched = features.join(watchlist.select("user_address"), "user_address", "left_semi")
    watched_blocks, trader_blocks = blocks(watched, WATCHED_ROWS), blocks(features, TRADER_ROWS)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.select("user_address", *FEATURES, F.pmod(F.xxhash64("user_address"), F.lit(parts)).alias(own),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)))

    left = dealt(watched, "watched_block", watched_blocks, "trader_block", trader_blocks)
    right = dealt(features, "trader_block", trader_blocks, "watched_block", watched_blocks)
    right = right.toDF(*right.columns)         # columns of its own, although both sides come from one table
    short_lists = (left.groupBy("watched_block", "trader_block").cogroup(right.groupBy("watched_block", "trader_block"))
                       .applyInArrow(_nearest(n), "user_address string, similar_address string, distance double"))
    rank = F.row_number().over(Window.partitionBy("user_address").orderBy("distance", "similar_address"))
    return (short_lists.withColumn("rank", rank).filter(F.col("rank") <= n)
                       .join(profiles.select(F.col("user_address").alias("similar_address"), "trader_type"), "similar_address")
                       .select("user_address", "rank", "similar_address", "distance", "trader_type"))


def _similar_sql() -> str:
    """Reference SQL (DuckDB): every pair, sorted."""
    from perpscope.operators.profiles import profile_sql
    scaled = ", ".join(f"CASE WHEN STDDEV_POP({c}) OVER () > 0 THEN ({c} - AVG({c}) OVER ()) / STDDEV_POP({c}) OVER () ELSE 0 END AS {c}"
                       for c in FEATURES)
    distance = "SQRT(" + " + ".join(f"(a.{c} - b.{c}) ** 2" for c in FEATURES) + ")"
    return profile_sql(f""", ft AS (SELECT user_address, trader_type, ln(total_volume::DOUBLE) AS log_volume, maker_pct, win_rate,
  mtm_tv * 10000 AS edge_bps, net_pnl::DOUBLE AS net_pnl,
  trader_type = 'SMART_DIRECTIONAL' AND sharpe_ratio >= 1 AND trading_days >= 14 AS watched
  FROM prof WHERE total_volume > 10000 AND total_fills >= 10 AND win_rate IS NOT NULL),
sc AS (SELECT user_address, trader_type, watched, {scaled} FROM ft),
pa AS (SELECT a.user_address, b.user_address AS similar_address, {distance} AS distance, b.trader_type
  FROM sc a JOIN sc b ON a.watched AND a.user_address <> b.user_address),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_address ORDER BY distance, similar_address)::INT AS rank FROM pa)
SELECT user_address, rank, similar_address, distance, trader_type FROM rk WHERE rank <= 10""")


SIMILAR_WALLETS_SQL = _similar_sql()

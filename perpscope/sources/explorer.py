"""Decoded explorer blocks: block summary and action counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TXS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StructType([T.StructField("type", T.StringType())]))),
]))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Each block once: repeated blocks share their height."""
    return blocks.dropDuplicates(["height"])


def block_summary(blocks: DataFrame) -> DataFrame:
    """Block count, lowest and highest height and the first block's time."""
    b = distinct_blocks(blocks)
    return b.agg(F.count(F.lit(1)).alias("blocks"),
                 F.min("height").alias("first_height"),
                 F.max("height").alias("last_height"),
                 F.min_by("block_time", "height").alias("first_block_time"))


def action_counts(blocks: DataFrame) -> DataFrame:
    """Actions by type over all transactions; a missing type is 'unknown'."""
    b = distinct_blocks(blocks).select(F.from_json("txs", TXS_SCHEMA).alias("txs"))
    tx = b.select(F.explode("txs").alias("tx"))
    act = tx.select(F.explode("tx.actions").alias("a"))
    return (act.select(F.coalesce(F.col("a.type"), F.lit("unknown")).alias("action_type"))
               .groupBy("action_type").agg(F.count(F.lit(1)).alias("actions"))
               .orderBy(F.desc("actions"), "action_type"))


# Reference SQL (DuckDB) for the block summary.
BLOCK_SUMMARY_SQL = """SELECT COUNT(*) AS blocks, MIN(height) AS first_height, MAX(height) AS last_height,
  arg_min(block_time, height) AS first_block_time FROM (SELECT DISTINCT ON (height) * FROM explorer_blocks)"""

# Reference SQL (DuckDB) for the action counts.
ACTION_COUNTS_SQL = """WITH b AS (SELECT DISTINCT ON (height) * FROM explorer_blocks),
tx AS (SELECT unnest(from_json(txs, '[{"user": "VARCHAR", "actions": [{"type": "VARCHAR"}]}]')) AS t FROM b),
ac AS (SELECT unnest(t.actions) AS a FROM tx)
SELECT COALESCE(a.type, 'unknown') AS action_type, COUNT(*) AS actions FROM ac GROUP BY 1
ORDER BY actions DESC, action_type"""

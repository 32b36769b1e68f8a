"""Reading the input tables.

Every table is one Parquet dataset under a folder, named after the table.
Reads use fixed schemas where the layout is known, so no job depends on
schema inference, and Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpscope.schema import FILL_COLUMNS, FILL_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_fills(spark: SparkSession, folder: str) -> DataFrame:
    """The fill table as delivered: arrival order, late rows and copies included."""
    return spark.read.schema(FILL_SCHEMA).parquet(table_path(folder, "perp_fills"))


def distinct_fills(raw: DataFrame) -> DataFrame:
    """Each fill once.

    A fill is one side of one trade, so copies share ``(tid, side)`` and are
    identical in every other column.  De-duplicating on that key shuffles on
    a near-unique hash, which spreads evenly however skewed traders or coins
    are; the columns a query does not use are pruned before the shuffle.
    Fills without a trade id are copies only if all of their columns agree.
    """
    return raw.filter("tid is not null").dropDuplicates(["tid", "side"]).unionByName(raw.filter("tid is null").distinct())


def unnamed_fill() -> Column:
    """A digest of all columns for a fill without a trade id, else NULL.

    With ``tid`` and ``side`` it tells any two different fills apart.
    """
    return F.when(F.col("tid").isNull(), F.sha2(F.to_json(F.struct(*FILL_COLUMNS)), 256))


def distinct_fill_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Each fill once, keeping only ``columns`` (``tid`` and ``side`` are
    always kept).

    Copies are identical in every column, so a plain ``distinct`` over any
    column set that contains the key keeps exactly one row per fill side.
    Unlike ``dropDuplicates`` it runs as a hash aggregation on both sides of
    the shuffle (no sort of every map task), and only the listed columns
    are read from Parquet and shuffled.  Fills without a trade id are compared
    in all columns before any is left out; a table without such fills skips
    that branch by its row-group statistics.
    """
    keep = ["tid", "side", *[c for c in columns if c not in ("tid", "side")]]
    named = raw.filter("tid is not null").select(*keep).distinct()
    return named.unionByName(raw.filter("tid is null").distinct().select(*keep))


def read_fills(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct fills of a folder's fill table, optionally pruned to ``columns``."""
    raw = read_raw_fills(spark, folder)
    return distinct_fill_columns(raw, columns) if columns else distinct_fills(raw)

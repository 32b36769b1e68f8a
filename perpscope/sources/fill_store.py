"""The analysis fill table: distinct fills partitioned by UTC day.

Within a day, rows are clustered by trader with the newest fills first, so
per-trader scans and time filters skip row groups by their statistics.
Writes replace only the days present in the input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.functions import utc_date
from perpscope.schema import DAY_MS, FILL_COLUMNS, FILL_SCHEMA
from perpscope.sources.tables import distinct_fills

STORE_COLUMNS = [*FILL_COLUMNS, "date"]


def with_date(fills: DataFrame) -> DataFrame:
    return fills.withColumn("date", utc_date("time"))


def write_fill_table(raw: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Write each distinct fill once into ``path``, partitioned by date.

    Range partitioning on (date, trader, time) keeps every output file a
    contiguous slice of that order, and splits even a single heavy trader's
    day across files; dynamic overwrite leaves other days untouched.
    """
    df = with_date(distinct_fills(raw)).select(*STORE_COLUMNS)
    order = [F.col("date"), F.col("user_address"), F.col("time").desc()]
    parts = files_per_day
    df = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    (df.sortWithinPartitions(*order)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("date").parquet(path))


def read_fill_table(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*FILL_SCHEMA.fields, T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*STORE_COLUMNS)


def read_fills_range(spark: SparkSession, path: str, start_date: date | str | None = None,
                     end_date: date | str | None = None) -> DataFrame:
    """Distinct fills of the stored table whose UTC date lies in the
    inclusive range; the predicate is on the partition column, so only the
    matching day folders are listed and read."""
    df = read_fill_table(spark, path)
    if start_date is not None:
        df = df.filter(F.col("date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        df = df.filter(F.col("date") <= F.lit(str(end_date)).cast("date"))
    return df


def in_date_range(fills: DataFrame, start_date: date | str | None = None, end_date: date | str | None = None) -> DataFrame:
    """Fills whose UTC date lies in the inclusive range, by bounds on ``time``."""
    def day_ms(day: date | str) -> int:
        return (date.fromisoformat(str(day)) - date(1970, 1, 1)).days * DAY_MS

    if start_date is not None:
        fills = fills.filter(F.col("time") >= day_ms(start_date))
    if end_date is not None:
        fills = fills.filter(F.col("time") < day_ms(end_date) + DAY_MS)
    return fills


# Reference SQL (DuckDB): the table as written, and a whole-range read of it.
WRITE_FILL_TABLE_SQL = """SELECT *, CAST(make_timestamp(time * 1000) AS DATE) AS date
FROM (SELECT DISTINCT * FROM perp_fills)"""

READ_FILLS_RANGE_SQL = """SELECT tid, side, time, user_address, coin, px, sz, dir, closed_pnl, fee, crossed
FROM (SELECT DISTINCT * FROM perp_fills)"""

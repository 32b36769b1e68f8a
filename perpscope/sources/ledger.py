"""Resumable loading of archive fill files against a ledger of loaded files.

A file is identified by its (date, hour): ledger ids ``YYYYMMDD/HH.parquet``
and ``YYYYMMDD/H.parquet`` name the same file.  A load writes a file's fills
first (overwriting its own date/hour partition, so a retry never doubles
rows) and appends its ledger row only afterwards; a stop between the two
steps leaves the file pending, and the rerun rewrites the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.sources.archive import hourly_fill_files
from perpscope.sources.blocks import block_fills, distinct_lines, parse_blocks, write_staged

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REPORT_COLUMNS = ["archive_key", "date", "hour", "status", "rows_loaded"]


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Ledger entries with the (date, hour) they name, whatever its zero padding."""
    pat = r"^([0-9]{8})/([0-9]+)\.parquet$"
    d = F.regexp_extract("file_id", pat, 1)
    h = F.regexp_extract("file_id", pat, 2)
    return (ledger.select("*", F.to_date(F.try_to_timestamp(F.when(d != "", d), F.lit("yyyyMMdd"))).alias("date"),
                          F.when(h != "", h.cast("int")).alias("hour"))
                  .filter(F.col("date").isNotNull() & F.col("hour").isNotNull()))


def ledger_ids(ledger: DataFrame) -> DataFrame:
    """(date, hour) of every file that the ledger lists."""
    return ledger_entries(ledger).select("date", "hour").distinct()


def pending_files(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hourly fill files of the catalog that the ledger does not list."""
    return (hourly_fill_files(catalog).join(ledger_ids(ledger), ["date", "hour"], "left_anti")
                                      .select("archive_key" if "archive_key" in catalog.columns
                                              else F.col("key").alias("archive_key"), "date", "hour"))


def plan_load(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Per pending file: 'failed' when any of its lines is invalid, else
    'loaded' with the number of fills its lines decode to."""
    mine = distinct_lines(lines).join(pending.select("archive_key"), "archive_key", "left_semi")
    parsed = parse_blocks(mine)
    bad = (parsed.filter(F.col("_reason").isNotNull()).select("archive_key").distinct()
                 .withColumn("_bad", F.lit(True)))
    counts = block_fills(parsed).groupBy("archive_key").agg(F.count(F.lit(1)).alias("_n"))
    r = pending.join(bad, "archive_key", "left").join(counts, "archive_key", "left")
    failed = F.coalesce(F.col("_bad"), F.lit(False))
    return r.select("archive_key", "date", "hour",
                    F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
                    F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0)))
                     .cast("long").alias("rows_loaded"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def load_pending_files(spark: SparkSession, catalog: DataFrame, lines: DataFrame,
                       ledger_path: str, table_path: str, report_path: str) -> DataFrame:
    """Load every pending file, record it in the ledger and return the
    per-file report (also written to ``report_path``).

    The report is written before any load so that it reflects the ledger as
    it stood when the run began; loaded files' fills are then staged by
    date and hour, and only after that are their ledger rows appended.
    """
    pending = pending_files(catalog, read_ledger(spark, ledger_path))
    plan_load(pending, lines).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path).select(*REPORT_COLUMNS)

    loaded = report.filter(F.col("status") == "loaded")
    mine = distinct_lines(lines).join(loaded.select("archive_key"), "archive_key", "left_semi")
    fills = block_fills(parse_blocks(mine))
    if loaded.limit(1).count() > 0:
        write_staged(fills, table_path)
        entries = loaded.select(
            F.concat(F.date_format("date", "yyyyMMdd"), F.lit("/"), F.lpad(F.col("hour").cast("string"), 2, "0"),
                     F.lit(".parquet")).alias("file_id"),
            F.col("rows_loaded").cast("int").alias("rows_loaded"),
            F.current_timestamp().alias("loaded_at"))
        entries.write.mode("append").parquet(ledger_path)
    return report

"""Comparing what the archive lists, what was loaded and what the fill table holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.functions import utc_date
from perpscope.schema import DAY_MS, HOUR_MS
from perpscope.sources.archive import archive_catalog, hourly_fill_files
from perpscope.sources.blocks import block_fills, distinct_lines, parse_blocks
from perpscope.sources.ledger import ledger_entries

HOUR = ["date", "hour"]


def load_reconciliation(listing: DataFrame, lines: DataFrame, ledger: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per hour that any of the four knows, with the first thing wrong with it.

    Every input is reduced to a row per hour before the four are stacked and
    added up, so no input joins another.
    """
    listed = hourly_fill_files(archive_catalog(listing.distinct())).groupBy(*HOUR).agg(F.sum("size").alias("file_bytes"))

    decoded = block_fills(parse_blocks(distinct_lines(lines))).groupBy("archive_key").agg(F.count(F.lit(1)).alias("archive_fills"))
    # A file whose lines hold no fill counts as 0, unlike one without lines.
    keys = lines.select("archive_key").distinct().withColumn("archive_fills", F.lit(0).cast("long")).unionByName(decoded)
    archived = (hourly_fill_files(archive_catalog(keys.select(F.col("archive_key").alias("key"), F.col("archive_fills").alias("size"))))
                .groupBy(*HOUR).agg(F.sum("size").alias("archive_fills")))

    loaded = (ledger_entries(ledger.distinct()).filter(F.col("hour").between(0, 23)).groupBy(*HOUR)
              .agg(F.count(F.lit(1)).alias("ledger_entries"), F.sum("rows_loaded").cast("long").alias("ledger_rows")))
    hour = F.floor(F.pmod("time", F.lit(DAY_MS)) / HOUR_MS).cast("int")
    stored = fills.groupBy(utc_date().alias("date"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("table_fills"))

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [listed, archived, loaded, stored])
    hours = stacked.groupBy(*HOUR).agg(
        F.sum("file_bytes").alias("file_bytes"), F.sum("archive_fills").alias("archive_fills"),
        F.coalesce(F.sum("ledger_entries"), F.lit(0)).alias("ledger_entries"), F.sum("ledger_rows").alias("ledger_rows"),
        F.coalesce(F.sum("table_fills"), F.lit(0)).alias("table_fills"))
    agree = (F.col("ledger_rows") == F.col("table_fills")) & F.coalesce(F.col("archive_fills") == F.col("table_fills"), F.lit(True))
    status = (F.when(F.col("file_bytes").isNull(), "unlisted").when(F.col("ledger_entries") == 0, "pending")
               .when(F.col("ledger_entries") > 1, "repeated").when(agree, "complete").otherwise("mismatch"))
    return hours.withColumn("status", status)


# Reference SQL (DuckDB).
LOAD_RECONCILIATION_SQL = r"""WITH af AS (
  SELECT strptime(split_part(key, '/', 3), '%Y%m%d')::DATE AS date, split_part(split_part(key, '/', 4), '.', 1)::INT AS hour, SUM(size)::BIGINT AS file_bytes
  FROM (SELECT DISTINCT * FROM archive_files)
  WHERE regexp_full_match(key, 'fills_by_block/hourly/[0-9]{8}/0*(1?[0-9]|2[0-3])\.lz4') AND try_strptime(split_part(key, '/', 3), '%Y%m%d') IS NOT NULL GROUP BY 1, 2),
bl AS (
  SELECT strptime(split_part(archive_key, '/', 3), '%Y%m%d')::DATE AS date, split_part(split_part(archive_key, '/', 4), '.', 1)::INT AS hour,
         SUM(CASE WHEN json_valid(line) THEN COALESCE(json_array_length(line, '$.events'), 0) ELSE 0 END)::BIGINT AS archive_fills
  FROM (SELECT DISTINCT * FROM block_lines) GROUP BY 1, 2),
lp AS (
  SELECT strptime(split_part(file_id, '/', 1), '%Y%m%d')::DATE AS date, split_part(split_part(file_id, '/', 2), '.', 1)::INT AS hour,
         COUNT(*) AS ledger_entries, SUM(rows_loaded)::BIGINT AS ledger_rows FROM (SELECT DISTINCT * FROM load_progress) GROUP BY 1, 2),
pf AS (
  SELECT make_timestamp(time * 1000)::DATE AS date, date_part('hour', make_timestamp(time * 1000))::INT AS hour, COUNT(*) AS table_fills
  FROM (SELECT DISTINCT * FROM perp_fills) GROUP BY 1, 2)
SELECT date, hour, file_bytes, archive_fills, COALESCE(ledger_entries, 0) AS ledger_entries, ledger_rows, COALESCE(table_fills, 0) AS table_fills,
  CASE WHEN file_bytes IS NULL THEN 'unlisted' WHEN ledger_entries IS NULL THEN 'pending' WHEN ledger_entries > 1 THEN 'repeated'
       WHEN ledger_rows <> COALESCE(table_fills, 0) OR archive_fills <> COALESCE(table_fills, 0) THEN 'mismatch' ELSE 'complete' END AS status
FROM af FULL JOIN bl USING (date, hour) FULL JOIN lp USING (date, hour) FULL JOIN pf USING (date, hour)"""

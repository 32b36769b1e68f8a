"""The fill archive: object catalog, coverage and LZ4 line decoding.

Archive objects are keyed ``DATASET/.../YYYYMMDD/H[.ext]``.  The catalog
parses dataset, date and hour out of each key with built-in string and date
functions, so listing millions of keys is a plain projection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.sources.blocks import block_fills, parse_blocks, quarantine, write_staged

CATALOG_COLUMNS = ["key", "dataset", "date", "hour", "size"]


def _first_date_position(segments: Column) -> Column:
    """1-based position of the first segment that is an 8-digit valid date."""
    is_date = F.transform(segments, lambda s: s.rlike("^[0-9]{8}$")
                          & F.try_to_timestamp(s, F.lit("yyyyMMdd")).isNotNull())
    return F.array_position(is_date, True).cast("int")


def archive_catalog(listing: DataFrame) -> DataFrame:
    """One row per archive object (folder markers ending in ``/`` skipped):
    dataset, date and hour parsed from the key, and its size.  Keys without
    a valid date segment get NULL date and hour; an hour segment counts only
    when it is an integer 0-23 once any extension is removed."""
    segs = F.split(F.col("key"), "/")
    pos = _first_date_position(segs)
    date_seg = F.when(pos > 0, F.try_element_at(segs, pos))
    hour_seg = F.when(pos > 0, F.try_element_at(segs, (pos + 1).cast("int")))
    hour_txt = F.split(hour_seg, r"\.").getItem(0)
    hour = F.when(hour_txt.rlike("^[0-9]{1,9}$"), hour_txt.cast("int"))
    hour = F.when((hour >= 0) & (hour <= 23), hour)
    return (listing.filter(~F.col("key").endswith("/"))
                   .select("key",
                           F.split(F.col("key"), "/").getItem(0).alias("dataset"),
                           F.to_date(F.try_to_timestamp(date_seg, F.lit("yyyyMMdd"))).alias("date"),
                           hour.alias("hour"),
                           F.col("size").cast("long").alias("size")))


def archive_coverage(catalog: DataFrame) -> DataFrame:
    """Per dataset: first and last date, distinct days, files and bytes."""
    return (catalog.filter(F.col("date").isNotNull()).groupBy("dataset")
                   .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                        F.countDistinct("date").alias("days"),
                        F.count(F.lit(1)).alias("files"),
                        F.sum("size").cast("long").alias("total_bytes")))


# Hourly fill files of the block archive: fills_by_block/hourly/YYYYMMDD/H.lz4
HOURLY_FILL_KEY = r"^fills_by_block/hourly/[0-9]{8}/[0-9]+\.lz4$"


def hourly_fill_files(catalog: DataFrame) -> DataFrame:
    """Catalog rows that are hourly block-fill files with a valid date and hour."""
    return catalog.filter(F.col("key").rlike(HOURLY_FILL_KEY) & F.col("date").isNotNull()
                          & F.col("hour").isNotNull())


LINES_SCHEMA = T.StructType([
    T.StructField("archive_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _decode_lz4(batches: Iterator[pa.RecordBatch], root: str, lines_per_batch: int
                ) -> Iterator[pa.RecordBatch]:
    """Decompress each LZ4-frame file and emit its lines in bounded batches."""
    import io

    prefix = root.rstrip("/") + "/"
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            key = path.split(prefix, 1)[1] if prefix in path else path
            stream = pa.CompressedInputStream(pa.BufferReader(content), "lz4")
            text = io.TextIOWrapper(io.BufferedReader(stream), encoding="utf-8", newline="\n")
            keys, nos, lines = [], [], []
            for no, raw in enumerate(text, start=1):
                keys.append(key)
                nos.append(no)
                lines.append(raw.rstrip("\n").rstrip("\r"))
                if len(lines) >= lines_per_batch:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(nos, pa.int64()), pa.array(lines)],
                        names=["archive_key", "line_no", "line"])
                    keys, nos, lines = [], [], []
            if lines:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(nos, pa.int64()), pa.array(lines)],
                    names=["archive_key", "line_no", "line"])


def read_lz4_lines(spark: SparkSession, root: str, glob: str = "*.lz4",
                   lines_per_batch: int = 10_000) -> DataFrame:
    """Lines of every LZ4-frame file under ``root`` as (archive_key,
    line_no, line), the input of block decoding.

    Files are read by the ``binaryFile`` source, one task per file split
    group; each file is decompressed inside its task with PyArrow and its
    lines are streamed out in Arrow batches, so no file passes through the
    driver.  LZ4 frames cannot be split, so one file is one unit of work.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                  .option("recursiveFileLookup", "true").load(root)
                  .select("path", "content"))
    base = root if ":" in root.split("/")[0] else "file:" + root
    return files.mapInArrow(lambda it: _decode_lz4(it, base, lines_per_batch), LINES_SCHEMA)


def stage_lz4_archive(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode the LZ4 files under ``root`` into hourly fills below ``out``.

    Invalid lines go to a quarantine table with their file.  Returns one row
    per file: lines that aren't blank, invalid ones among them, fills, and
    the first and last fill time.
    """
    parse_blocks(read_lz4_lines(spark, root)).withColumn("line", F.when(F.col("_reason").isNotNull(), F.col("line"))) \
        .write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    quarantine(parsed).write.parquet(f"{out}/quarantine")
    fills = block_fills(parsed)
    write_staged(fills, f"{out}/staged")
    lines = parsed.groupBy("archive_key").agg(F.count_if(~F.col("_blank")).alias("line_count"),
                                              F.count_if(F.col("_reason").isNotNull()).alias("invalid_lines"))
    decoded = fills.groupBy("archive_key").agg(F.count(F.lit(1)).alias("fill_count"), F.min("time").alias("first_time"),
                                               F.max("time").alias("last_time"))
    return (lines.join(decoded, "archive_key", "left")
                 .select("archive_key", "line_count", "invalid_lines", F.coalesce("fill_count", F.lit(0).cast("long")).alias("fill_count"),
                         "first_time", "last_time"))


# Reference SQL (DuckDB) for the catalog and its coverage.
_CATALOG_BODY = """cat AS (
  SELECT key, segs[1] AS dataset, CAST(try_strptime(segs[pos], '%Y%m%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(split_part(segs[pos + 1], '.', 1), '[0-9]{1,9}')
                   AND TRY_CAST(split_part(segs[pos + 1], '.', 1) AS INTEGER) BETWEEN 0 AND 23
              THEN TRY_CAST(split_part(segs[pos + 1], '.', 1) AS INTEGER) END AS hour,
         size
  FROM (SELECT key, size, segs,
               NULLIF(list_position(list_transform(segs, lambda x: regexp_full_match(x, '[0-9]{8}')
                                                   AND try_strptime(x, '%Y%m%d') IS NOT NULL), true), 0) AS pos
        FROM (SELECT key, size, string_split(key, '/') AS segs FROM archive_files WHERE NOT ends_with(key, '/'))))"""

ARCHIVE_CATALOG_SQL = "WITH " + _CATALOG_BODY + "\nSELECT key, dataset, date, hour, size FROM cat"

ARCHIVE_COVERAGE_SQL = "WITH " + _CATALOG_BODY + """
SELECT dataset, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days,
       COUNT(*) AS files, SUM(size)::BIGINT AS total_bytes FROM cat WHERE date IS NOT NULL GROUP BY dataset"""

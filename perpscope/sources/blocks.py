"""Decoding raw archive block lines into fill rows.

Each line is one JSON block ``{"block_time", "block_number", "events":
[[user, {fill}], ...]}``.  Lines are parsed with a fixed schema by the JVM
JSON reader; invalid lines are routed to a quarantine frame with their key,
line number and reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.schema import LIQUIDATION_SCHEMA

BLOCK_SCHEMA = T.StructType([
    T.StructField("block_time", T.StringType()),
    T.StructField("events", T.ArrayType(T.ArrayType(T.StringType()))),
])

# Fill object keys as the archive writes them, with their types.
RAW_FILL_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("px", T.StringType()),
    T.StructField("sz", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("startPosition", T.StringType()),
    T.StructField("dir", T.StringType()),
    T.StructField("closedPnl", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("oid", T.LongType()),
    T.StructField("crossed", T.BooleanType()),
    T.StructField("fee", T.StringType()),
    T.StructField("tid", T.LongType()),
    T.StructField("feeToken", T.StringType()),
    T.StructField("cloid", T.StringType()),
    T.StructField("builder", T.StringType()),
    T.StructField("builderFee", T.StringType()),
    T.StructField("twapId", T.LongType()),
    T.StructField("liquidation", T.StringType()),
])

# Fill keys holding text.  The JVM reader would re-print a JSON number
# given for one of them (1.50 becomes 1.5); quoting such numbers in the raw
# line first keeps their text exactly as written.
_TEXT_KEYS = "coin|px|sz|side|startPosition|dir|closedPnl|hash|fee|feeToken|cloid|builderFee|builder|liquidatedUser|markPx|method"
_NUMBER_AS_TEXT = (r'("(?:' + _TEXT_KEYS + r')"\s*:\s*)'
                   r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])")

STAGED_FILL_COLUMNS = [
    "archive_key", "line_no", "event_index", "time", "user_address", "coin", "px", "sz", "side",
    "dir", "start_position", "closed_pnl", "fee", "crossed", "hash", "oid", "tid", "block_time",
    "fee_token", "twap_id", "builder_fee", "cloid", "builder", "liquidation",
]

QUARANTINE_COLUMNS = ["archive_key", "line_no", "reason", "line"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each archive line once: repeated lines share key and position."""
    return lines.dropDuplicates(["archive_key", "line_no"])


def parse_blocks(lines: DataFrame) -> DataFrame:
    """Lines with their parsed block, a blank flag and an invalid-reason.

    A line is read as the only element of a JSON array, so whatever follows
    its object makes it invalid; white space around it does not.
    """
    text = F.regexp_replace(F.col("line"), _NUMBER_AS_TEXT, '$1"$2"')
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(BLOCK_SCHEMA), {"allowSingleQuotes": "false"})
    blank = F.coalesce(F.col("line").rlike(r"^\s*$"), F.lit(True))
    reason = (F.when(blank, F.lit(None))
               .when(~F.col("line").rlike(r"^\s*\{"), F.lit("not a JSON object"))
               .when(F.col("_b").isNull(), F.lit("invalid JSON")))
    return (lines.withColumn("_all", parsed)
                 .withColumn("_b", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).drop("_all")
                 .withColumn("_blank", blank)
                 .withColumn("_reason", reason))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their key, line number and reason."""
    return (parsed.filter(F.col("_reason").isNotNull())
                  .select("archive_key", "line_no", F.col("_reason").alias("reason"), "line"))


def block_fills(parsed: DataFrame) -> DataFrame:
    """One row per ``[user, fill]`` event of every valid block, in the fill
    table's shape plus the line's key, position and event index."""
    ok = parsed.filter(~F.col("_blank") & F.col("_reason").isNull())
    ev = ok.select("archive_key", "line_no", F.col("_b.block_time").alias("block_time"),
                   F.posexplode(F.col("_b.events")).alias("event_index", "_e"))
    ev = ev.select("archive_key", "line_no", "event_index", "block_time",
                   F.col("_e")[0].alias("user_address"),
                   F.from_json(F.try_element_at(F.col("_e"), F.lit(2)), RAW_FILL_SCHEMA).alias("_f"))
    liq = F.from_json(F.col("_f.liquidation"), LIQUIDATION_SCHEMA)
    out = ev.filter(F.col("_f").isNotNull()).select(
        "archive_key", "line_no", F.col("event_index").cast("int").alias("event_index"),
        F.col("_f.time").alias("time"), "user_address",
        F.col("_f.coin").alias("coin"), F.col("_f.px").alias("px"), F.col("_f.sz").alias("sz"),
        F.col("_f.side").alias("side"), F.col("_f.dir").alias("dir"),
        F.col("_f.startPosition").alias("start_position"),
        F.col("_f.closedPnl").alias("closed_pnl"), F.col("_f.fee").alias("fee"),
        F.col("_f.crossed").alias("crossed"), F.col("_f.hash").alias("hash"),
        F.col("_f.oid").alias("oid"), F.col("_f.tid").alias("tid"), "block_time",
        F.col("_f.feeToken").alias("fee_token"), F.col("_f.twapId").alias("twap_id"),
        F.col("_f.builderFee").alias("builder_fee"), F.col("_f.cloid").alias("cloid"),
        F.col("_f.builder").alias("builder"),
        F.when(F.col("_f.liquidation").isNotNull(), F.to_json(liq)).alias("liquidation"),
    )
    return out


def with_file_hour(df: DataFrame) -> DataFrame:
    """Add the archive file's ``date`` and ``hour`` parsed from its key."""
    m = F.regexp_extract(F.col("archive_key"), r"/([0-9]{8})/([0-9]+)\.[^/]*$", 1)
    h = F.regexp_extract(F.col("archive_key"), r"/([0-9]{8})/([0-9]+)\.[^/]*$", 2)
    return (df.withColumn("date", F.to_date(F.try_to_timestamp(F.when(m != "", m), F.lit("yyyyMMdd"))))
              .withColumn("hour", F.when(h != "", h.cast("int"))))


def write_staged(fills: DataFrame, path: str) -> None:
    """Stage decoded fills partitioned by file date and hour.  Partitions are
    overwritten dynamically, so decoding the same lines again rewrites the
    same hours instead of appending copies; empty input writes nothing.
    Range partitioning on (date, hour, line) gives tasks equal row counts:
    small hours share a task and a large hour is split over several tasks
    instead of being funnelled into one."""
    (with_file_hour(fills).repartitionByRange("date", "hour", "archive_key", "line_no", "event_index")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd").partitionBy("date", "hour").parquet(path))

"""Exact duplicates by distributed radix partitioning, most significant byte first.

Documents are split by their leading bytes, then each group by its next
bytes, until a group holds one document or its texts have ended.  Groups are
equal because every byte was compared, so no digest decides anything.  A
radix digit is a run of bytes that widens from pass to pass, which keeps the
number of passes logarithmic in the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

FIRST_DIGIT = 32          # bytes compared in the first pass
WIDENING = 32             # each digit is this many times as wide as the last
WIDEST_DIGIT = 1 << 24

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is removed.

    Reads ``doc_id`` and ``text``; a null text counts as empty, and all empty
    texts are equal.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).  The row with the most characters stays, then the one with the
    smallest id (a null id comes last); of fully repeated rows exactly one is
    kept.  An empty table gives an empty result.

    Each pass counts (group, digit) pairs with map-side aggregation, so a
    group with a third of all documents sends one row per task, and joins the
    counts of repeated pairs back.  Nothing bounds their number, so that is a
    merge join at every size, whose hot side adaptive execution splits.  Only documents that still share all bytes so far go on.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", F.length(text).alias("n_chars"),
                        F.regexp_replace(text, WHITE_SPACE, "").cast("binary").alias("rest"))
                .select("doc_id", "n_chars", F.octet_length("rest").alias("size"),
                        F.substring("rest", 1, FIRST_DIGIT).alias("digit"), "rest"))

    # Equal texts have equal lengths, so the length joins the first digit and
    # all texts of a group end in the same pass.
    shared = stored(rows.groupBy("size", "digit").count().filter("count > 1")
                        .select("size", "digit", F.monotonically_increasing_id().alias("part")), "radix_groups")
    level = stored(rows.join(shared.hint("merge"), ["size", "digit"], "left")
                       .select("doc_id", "n_chars", "size", "part", F.sha2("rest", 256).alias("text_sha256"),
                               F.when(F.col("part").isNotNull(), F.expr(f"substring(rest, {FIRST_DIGIT + 1})"))
                                .alias("rest"),
                               F.monotonically_increasing_id().alias("row_id")), "radix_level")
    single = [F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    finished = [level.filter("part is null").select("doc_id", *single, "text_sha256")]

    compared, width = FIRST_DIGIT, FIRST_DIGIT * WIDENING
    while True:
        compared += width
        rows = (level.filter("part is not null")
                     .withColumn("digit", F.substring("rest", 1, width))
                     .withColumn("rest", F.expr(f"substring(rest, {width + 1})")))
        best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                              "doc_id", "row_id")).alias("best")
        shared = stored(rows.groupBy("part", "size", "digit").agg(F.count(F.lit(1)).alias("n"), best)
                            .filter("n > 1").withColumn("next_part", F.monotonically_increasing_id()), "radix_groups")
        rows = rows.join(shared, ["part", "size", "digit"], "left")
        decided = [F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
                   F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
                   F.coalesce(F.col("row_id") == F.col("best.row_id"), F.lit(True)).alias("kept")]
        if shared.filter(F.col("size") > compared).isEmpty():
            finished.append(rows.select("doc_id", *decided, "text_sha256"))
            break
        goes_on = F.col("n").isNotNull() & (F.col("size") > compared)
        level = stored(rows.select("doc_id", "n_chars", "size", "row_id", "text_sha256", *decided,
                                   F.when(goes_on, F.col("next_part")).alias("part"),
                                   F.when(goes_on, F.col("rest")).alias("rest")), "radix_level")
        finished.append(level.filter("part is null").select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
        level = level.drop("keep_id", "group_size", "kept")
        width = min(width * WIDENING, WIDEST_DIGIT)

    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out

"""Numbering the rows of a whole table in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

ROW_BITS = 33             # of a generated row number, below its partition's number


def numbered(df: DataFrame, order: Sequence[Column], within: str | None = None) -> DataFrame:
    """Add ``number``, each row's place from 0 in ``order``, and ``total``, the rows counted.

    With ``within``, every value of that column is numbered on its own.  Rows
    are sorted across range partitions, so neither a table nor a group passes
    through one task; a place is the one in the partition plus the rows of
    earlier partitions.  ``order`` must tell rows apart for hot values to be
    split.
    """
    groups = [within] if within else []
    rows = stored(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", ROW_BITS))
    # One row per partition, and one more wherever a partition holds another group.
    runs = rows.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*groups, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(group).alias("total"))
    return (rows.join(runs if groups else F.broadcast(runs), [*groups, "_part"])
                .select(*df.columns, (F.col("_at") + F.col("_shift")).alias("number"), "total"))

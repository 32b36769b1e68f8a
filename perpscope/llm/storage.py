"""Storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    This cuts the lineage, and it fixes values such as generated row numbers:
    whatever executor is lost later, every reader sees the same rows.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_order() -> list[Column]:
    """Columns that put a table read from Parquet files in the order in which Spark wrote it.

    Spark numbers the files by partition but reads the largest ones first.
    """
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("int")
    return [number, F.col("_metadata.file_name"), F.col("_metadata.row_index")]

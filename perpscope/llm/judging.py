"""Dropping the documents that an operator rejects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.llm.numbering import numbered


def without_rejected(docs: DataFrame, judge: Callable[[DataFrame, Column], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    ``judge`` gets rows with ``doc_id`` and ``text``, and the column with the
    ids that the documents came with.  It returns each row's ``doc_id`` and a
    boolean ``kept``.  If some ids are null or repeated, the rows get ids of
    their own in the same order, so that each row is judged for itself.
    """
    unclear = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if unclear.isEmpty():
        return _kept(docs, judge(docs, F.col("doc_id")))
    rows = numbered(docs.select(F.struct("*").alias("document"), "doc_id", "text"), [F.asc_nulls_last("doc_id"), F.col("text")])
    rows = rows.select("document", F.col("number").alias("doc_id"), "text")
    return _kept(rows, judge(rows, F.col("document.doc_id"))).select("document.*")


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    rejected = decisions.filter(~F.col("kept")).select(F.col("doc_id").alias("rejected_id"))
    # Nothing bounds the rejected ids, so they are never broadcast.
    return docs.join(rejected.hint("merge"), docs["doc_id"] == rejected["rejected_id"], "left_anti")

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, what the step
before it kept, and the folder of the input tables.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpscope.llm.exact_dedup import exact_duplicates
from perpscope.llm.judging import without_rejected
from perpscope.llm.mixing import mix_documents, mixing_plan
from perpscope.llm.near_dedup import near_duplicates
from perpscope.llm.packing import pack_documents
from perpscope.llm.quality import quality_scores
from perpscope.llm.queries import learnable_labels, word_tokenizer
from perpscope.llm.storage import stored, written_order
from perpscope.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = learnable_labels(spark, sf_dir).select(F.col("doc_id").alias("labelled_id"), "quality")

    def judge(rows: DataFrame, given_id: Column) -> DataFrame:
        known = rows.select("doc_id", given_id.alias("given_id")).join(labels, F.col("given_id") == F.col("labelled_id"))
        return quality_scores(rows, known).select("doc_id", (F.col("predicted") == 1).alias("kept"))

    return without_rejected(docs, judge)


def no_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return without_rejected(docs, lambda rows, _: exact_duplicates(rows))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_rejected(docs, lambda rows, _: near_duplicates(rows))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks, in training order."""
    return mix_documents(docs, mixing_plan(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048, in the training order in which they were stored."""
    return pack_documents(docs, word_tokenizer(), order=written_order())


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", no_exact_copies),
    ("near_dedup", no_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

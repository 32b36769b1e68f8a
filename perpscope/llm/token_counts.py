"""How many tokens a corpus has under every context limit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.tokens import shared_encoder


def token_length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Exact histogram of encoded document lengths, with running totals.

    Reads ``text`` (null or blank: no tokens); ``tokenizer`` is the content
    of a tokenizer file.  Returns one row per length that occurs, taken as a
    context limit:

    - ``tokens``: the limit; ``documents``: documents of exactly that length
    - ``documents_longer``: documents that the limit cuts
    - ``tokens_within``: tokens of the documents that fit
    - ``truncated_total``: tokens left when every document is cut at the limit
    - ``quantile``: share of documents that fit

    An empty table gives no rows.  Tasks count lengths before anything is
    shuffled, and the running totals go over the distinct lengths only.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        counts: Counter[int] = Counter()
        for batch in batches:
            counts.update(map(len, encoder.encode_each(batch.column("text"))))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["tokens", "documents"])

    histogram = (docs.select("text").mapInArrow(lengths, "tokens long, documents long")
                     .groupBy("tokens").agg(F.sum("documents").alias("documents")))
    longer = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return (histogram
            .withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("tokens_within", F.sum(F.col("tokens") * F.col("documents")).over(within))
            .withColumn("truncated_total", F.col("tokens_within") + F.col("tokens") * F.col("documents_longer"))
            .withColumn("quantile", 1 - F.col("documents_longer") / F.sum("documents").over(everything)))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """Tokens left when every document is cut at any ``limit``, as one row."""
    return histogram.agg(F.coalesce(F.sum(F.least("tokens", F.lit(limit)) * F.col("documents")), F.lit(0))
                          .alias("truncated_total"))

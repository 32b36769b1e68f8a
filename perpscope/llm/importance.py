"""Drawing documents that resemble a target text collection, by importance resampling."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.llm.numbering import numbered

LONGEST_RUN = 3           # words in a feature
PIECE_BYTES = 1 << 20     # of a text whose features are held at once
SCORES = "doc_id long, n_words long, n_features long, weight long, score long"

# What each UTF-8 byte becomes: letters in lower case, digits and all bytes of
# characters beyond ASCII stay as they are, everything else separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def features(text: str | None) -> Iterator[tuple[int, list[int]]]:
    """Words and hashed features of a text, a piece of it at a time.

    Features are all runs of one to three words joined by spaces, as CRC-32
    values: the value of a run is the seed for the run with one more word.
    A piece starts with the last words of the one before, so no run is lost.
    """
    rest, runs = (text or "").encode().translate(WORD_BYTES), [[] for _ in range(LONGEST_RUN)]
    start = 0
    while start < len(rest):
        end = rest.find(b" ", start + PIECE_BYTES)
        end = len(rest) if end < 0 else end
        words = rest[start:end].split()
        start = end
        spaced = [b" " + word for word in words]
        # runs[n] holds the values of the runs of n + 1 words that end with the last word.
        last, found = [values[-1:] for values in runs], [list(map(crc32, words))]
        for n in range(1, LONGEST_RUN):
            first = 0 if last[n - 1] else len(words) - len(found[-1]) + 1      # word that ends the first run
            found.append(list(map(crc32, spaced[first:], chain(last[n - 1], found[-1]))))
        if words:
            runs = found
        yield len(words), list(chain.from_iterable(found))


def bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for _, found in features(text.as_py()):
                    counts.update((np.array(found, np.uint32) % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    # At most one row a bucket reaches the driver.
    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = dict(rows)
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """How much likelier each bucket's features are in the target, in thousandths of a nat."""
    all_corpus, all_target, buckets = float(sum(corpus)), float(sum(target)), len(corpus)
    return [math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
            for s, t in zip(corpus, target)]


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for an id in every run."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target``'s texts more often.

    Both tables have ``text``, and ``docs`` has ``doc_id``.  A document's
    ``weight`` is the log ratio of its features' likelihood in the target and
    in ``docs``.  Adding Gumbel noise and taking the highest ``score`` values
    draws without replacement in proportion to those ratios.  Documents of
    fewer than ``min_words`` words are never drawn.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1, null if not drawn).  Ties go
    to the smaller id, a null id first.  Null texts have no words, texts of
    any length are read whole in pieces, and repeated rows count and rank one
    by one.  An empty table gives no rows; an empty target favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = np.array(gains, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words = n_features = weight = 0
                for words, found in features(text.as_py()):
                    n_words, n_features = n_words + words, n_features + len(found)
                    weight += int(gain_of[np.array(found, np.uint32) % buckets].sum())
                rows.append((doc_id, n_words, n_features, weight, weight + _noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             [field.split()[0] for field in SCORES.split(", ")]) if rows else batch.slice(0, 0)

    scored = docs.select("doc_id", "text").mapInArrow(score, SCORES).withColumn("_short", F.col("n_words") < min_words)
    ranked = numbered(scored, [F.desc("score"), F.asc_nulls_first("doc_id")], within="_short")
    drawn = ~F.col("_short") & (F.col("number") < F.floor(F.col("total") * percent / 100))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(drawn, F.col("number") + 1).alias("rank"))

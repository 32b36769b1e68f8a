"""Scoring text quality from random-indexing word vectors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

BUCKETS, DIMS, NONZERO = 8192, 48, 2
REACH = 2                 # words on either side that are a word's context
WORDS_AT_ONCE = 200_000
CACHED_WORDS = 500_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Buckets(dict):
    """The bucket (1 up) of each word; 0 parts documents."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = self[word] = 1 + xxhash.xxh3_64_intdigest(word.lower()) % (BUCKETS - 1)
        return bucket


def _word_runs(batch: pa.RecordBatch, buckets: _Buckets) -> Iterator[tuple[list[int], np.ndarray]]:
    """Parts of a batch, as words per text and the buckets of all words."""
    counts: list[int] = []
    words: list[int] = []
    for text in batch.column("text"):
        before = len(words)
        words += map(buckets.__getitem__, TOKEN.findall(text.as_py() or ""))
        counts.append(len(words) - before)
        if len(words) > WORDS_AT_ONCE:
            yield counts, np.array(words, np.int64)
            counts, words = [], []
    if counts:
        yield counts, np.array(words, np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each bucket of words, from its contexts in all documents.

    Every bucket has a fixed sparse random vector.  A word's vector is the sum
    of those of the words around it, over the whole corpus, less the mean and
    scaled to length 1.  The table has a fixed size, so the driver may hold it.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        place, sign = random.integers(0, DIMS, (NONZERO, BUCKETS)), random.choice([-1.0, 1.0], (NONZERO, BUCKETS))
        sign[:, 0] = 0
        buckets, sums = _Buckets(), np.zeros(BUCKETS * DIMS)
        for batch in batches:
            for counts, words in _word_runs(batch, buckets):
                gaps = np.repeat(np.cumsum(counts), REACH)
                words = np.insert(words, gaps, 0)
                for away in range(1, REACH + 1):
                    for word, near in ((words[away:], words[:-away]), (words[:-away], words[away:])):
                        for i in range(NONZERO):
                            sums += np.bincount(word * DIMS + place[i][near], sign[i][near], len(sums))
        table = sums.reshape(BUCKETS, DIMS).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        used = used[used > 0]
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(DIMS))], names)

    names = ["bucket", *(f"d{i}" for i in range(DIMS))]
    sums = (docs.select("text").mapInArrow(contexts, ", ".join(f"{n} long" for n in names))
                .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names[1:]]).toArrow())
    vectors = np.zeros((BUCKETS, DIMS))
    if sums.num_rows:
        rows = np.column_stack([sums.column(n).to_numpy() for n in names[1:]]).astype(np.float64)
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
        rows -= rows.mean(axis=0)
        vectors[sums.column("bucket").to_numpy()] = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return vectors.astype(np.float32)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: mean and spread of each text's word vectors."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, buckets = shared.value, _Buckets()
        for batch in batches:
            done = 0
            for counts, words in _word_runs(batch, buckets):
                n = np.array(counts)
                features, filled = np.zeros((len(n), 2 * DIMS), np.float32), n > 0
                if len(words):
                    # Sums over texts without words would repeat the next one's.
                    starts, size = (np.cumsum(n) - n)[filled], n[filled][:, None]
                    rows = table[words]
                    mean = np.add.reduceat(rows, starts, axis=0) / size
                    square = np.add.reduceat(rows * rows, starts, axis=0) / size
                    features[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
                ends = pa.array(np.arange(0, features.size + 1, 2 * DIMS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(n)),
                                                  pa.ListArray.from_arrays(ends, pa.array(features.ravel()))], ["doc_id", "features"])
                done += len(n)

    return docs.select("doc_id", "text").mapInArrow(pool, "doc_id long, features array<float>")


@dataclass
class Network:
    """A two-layer network whose logits are divided by a fitted temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return (inner @ self.out + self.out_bias) / self.temperature

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, units: int = 32, passes: int = 30, batch: int = 128,
                  rate: float = 3e-3, decay: float = 1e-4) -> Network:
    """Fit the network (Adam, log loss) on four of five rows, its temperature on the rest."""
    random = np.random.default_rng(0)
    held = np.arange(len(labels)) % 5 == 4
    x, y = features[~held].astype(np.float64), labels[~held].astype(np.float64)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, random.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)),
                  np.zeros(units), random.normal(0, units ** -0.5, units), 0.0)
    x = (x - net.mean) / net.scale
    weights = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            wrong = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(wrong, weights[2]) * (1 - inner * inner)
            slopes = [x[rows].T @ back + decay * weights[0], back.sum(axis=0), inner.T @ wrong + decay * weights[2], wrong.sum(keepdims=True)]
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.hidden, net.hidden_bias, net.out, net.out_bias = weights[0], weights[1], weights[2], float(weights[3][0])
    if held.any():
        raw, truth = net.logits(features[held]), labels[held] > 0
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(truth, -raw, raw) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """How likely each document is to be of good quality.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality``
    (0, 1 or null) of ``labels``.  Returns one row per input row: ``doc_id``,
    ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5).  Null,
    empty and blank texts all get the same score.  If the labels don't hold
    both classes, every score is their mean, or 1 without any label.  An
    empty table gives no rows.

    Word vectors come from all documents.  The network learns from at most
    ``most_labels`` labelled documents, chosen by a hash of their ids.
    """
    pooled = stored(pooled_vectors(docs, word_vectors(docs)), "quality_features")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = (pooled.join(known, "doc_id").select("doc_id", "quality", "features")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).toArrow())
    truth = sample.column("quality").to_numpy()
    constant = None if len(np.unique(truth)) == 2 else float(truth.mean()) if len(truth) else 1.0
    net = None if constant is not None else train_network(_matrix(sample.column("features").combine_chunks()), truth)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, constant) if net is None else net.scores(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (pooled.mapInArrow(score, "doc_id long, score double")
                  .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)

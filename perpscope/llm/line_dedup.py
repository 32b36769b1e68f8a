"""Dropping lines that many documents share."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

BATCH_LINES = 100_000
LINES = "key_high long, key_low long, doc_id long, text_hash long, position int"
MARKS = f"{LINES}, leads boolean, frequent boolean, part int, documents long"


def _hash_lines(min_chars: int):
    """Each line's document, position and 128-bit hash of its key."""
    def batch_of(digests: list[bytes], documents: list[tuple], positions: list[int]) -> pa.RecordBatch:
        key = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        doc_id, text_hash = zip(*documents)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(doc_id, pa.int64()), pa.array(text_hash, pa.int64()),
             pa.array(positions, pa.int32())], ["key_high", "key_low", "doc_id", "text_hash", "position"])

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, documents, positions = [], [], []
        for batch in batches:
            ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
            for document, text in zip(zip(ids, hashes), batch.column("text")):
                for position, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digests.append(blake2b(key, digest_size=16).digest())
                        documents.append(document)
                        positions.append(position)
                    if len(digests) >= BATCH_LINES:
                        yield batch_of(digests, documents, positions)
                        digests, documents, positions = [], [], []
        if digests:
            yield batch_of(digests, documents, positions)

    return hash_lines


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first differs from the one before it."""
    return np.logical_or.reduce([c[1:] != c[:-1] for c in columns])


def _mark_frequent(min_documents: int):
    """Stream lines sorted by key, document and position, and pass on the frequent ones.

    The first line of each document under a key counts that document.  Lines
    wait until their key has enough documents.  A partition's first and last
    key may go on in its neighbours, so their lines are always passed on,
    each with a row of its own that tells how many documents they come from.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        key, last_document, documents, opening, waiting = None, None, 0, True, []

        def marked(rows: pa.RecordBatch, leads: np.ndarray, frequent: bool) -> pa.RecordBatch:
            n = len(rows)
            return pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(leads), pa.repeat(frequent, n), pa.repeat(pa.scalar(part, pa.int32()), n),
                 pa.nulls(n, pa.int64())], [*rows.schema.names, "leads", "frequent", "part", "documents"])

        def edge() -> pa.RecordBatch:
            row = {"key_high": key[0], "key_low": key[1], "part": part, "documents": documents}
            types = {"position": pa.int32(), "part": pa.int32(), "leads": pa.bool_(), "frequent": pa.bool_()}
            names = [field.split()[0] for field in MARKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([row.get(n)], types.get(n, pa.int64())) for n in names], names)

        for batch in batches:
            if not len(batch):
                continue
            high, low, text_hash = (batch.column(c).to_numpy() for c in ("key_high", "key_low", "text_hash"))
            doc_id = pc.fill_null(batch.column("doc_id"), -1).to_numpy()
            no_id = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            new_key = np.append(key != (high[0], low[0]), _changes(high, low))
            new_document = new_key | np.append(last_document != (doc_id[0], no_id[0], text_hash[0]),
                                               _changes(doc_id, no_id, text_hash))
            last_document = doc_id[-1], no_id[-1], text_hash[-1]
            starts = np.flatnonzero(new_key)
            starts = starts if len(starts) and not starts[0] else np.append(0, starts)
            counts = np.add.reduceat(new_document, starts, dtype=np.int64)
            ends = np.append(starts[1:], len(batch))

            # Keys that lie within this batch are settled together.
            within = np.repeat(counts >= min_documents, ends - starts)
            within[:ends[0]] = within[starts[-1]:] = False
            if within.any():
                yield marked(batch.filter(pa.array(within)), new_key[within], True)

            for run in sorted({0, len(starts) - 1}):
                rows, leads = batch.slice(starts[run], ends[run] - starts[run]), new_key[starts[run]:ends[run]]
                if leads[0]:
                    if key and opening:
                        yield edge()
                    opening = key is None
                    key, documents, waiting = (high[starts[run]], low[starts[run]]), 0, []
                documents += counts[run]
                waiting.append((rows, leads))
                if opening or documents >= min_documents:
                    for held in waiting:
                        yield marked(*held, bool(documents >= min_documents))
                    waiting = []
        for held in waiting:
            yield marked(*held, False)
        if key:
            yield edge()

    return mark


def _keep_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn lists of dropped positions into compressed bitmaps of the lines that stay."""
    for batch in batches:
        bitmaps = []
        for dropped in batch.column("dropped"):
            positions = dropped.values.to_numpy()
            keep = np.ones((positions.max() // 8 + 1) * 8, bool)
            keep[positions] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bitmaps, pa.binary())], ["doc_id", "text_hash", "keep"])


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines stay when those found in ``min_documents`` or more documents go.

    Reads ``doc_id`` and ``text``.  Lines are equal when their keys are: the
    line without ASCII white space at both ends, A-Z in lower case.  Keys of
    fewer than ``min_chars`` characters are left alone.  With ``keep_first``
    each frequent line stays once, in the document with the smallest id (null first).

    Returns a row per document that loses lines: ``doc_id``, ``text_hash``
    (xxhash64 of the text, which tells documents without an id apart) and
    ``keep``, a zlib-compressed bitmap, first line in the highest bit.  It
    ends with the byte of the last dropped line; all lines after it stay.  Rows that repeat both id
    and text are one document.  Null and empty texts have one empty line and
    lose nothing; an empty table gives no rows.

    Line hashes are partitioned by range and sorted by document and position,
    so a line of a third of all documents is split over tasks; only counts of
    the keys at partition edges are shared between them.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    order = ["key_high", "key_low", "doc_id", "text_hash"]
    lines = rows.mapInArrow(_hash_lines(min_chars), LINES).repartitionByRange(*order).sortWithinPartitions(*order, "position")
    marks = stored(lines.mapInArrow(_mark_frequent(min_documents), MARKS), "line_marks")

    # At most two rows a partition.
    edges = (marks.filter("documents is not null").groupBy("key_high", "key_low")
                  .agg(F.sum("documents").alias("all_documents"), F.min("part").alias("first_part")))
    goes = F.col("frequent") | F.coalesce(F.col("all_documents") >= min_documents, F.lit(False))
    if keep_first:
        goes &= ~(F.col("leads") & F.coalesce(F.col("part") == F.col("first_part"), F.lit(True)))
    dropped = marks.filter("documents is null").join(F.broadcast(edges), ["key_high", "key_low"], "left").filter(goes)
    return (dropped.groupBy("doc_id", "text_hash").agg(F.collect_list("position").alias("dropped"))
                   .mapInArrow(_keep_bitmaps, "doc_id long, text_hash long, keep binary"))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, bitmap in zip(batch.column("text"), batch.column("keep")):
            text, bitmap = text.as_py() or "", bitmap.as_py()
            n_lines.append(text.count("\n") + 1)
            n_dropped.append(0)
            if bitmap:
                lines = text.split("\n")
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
                text = "\n".join(chain(compress(lines, keep), lines[len(keep):]))
                n_dropped[-1] = int(np.count_nonzero(keep == 0))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                          pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``line_bitmaps``: each document's ``doc_id``, remaining ``text``,
    ``n_lines`` before and ``n_dropped``.  Null texts become empty."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    keep = bitmaps.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "keep")
    # Nothing bounds the bitmaps, so they are never broadcast.
    joined = rows.join(keep.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
    return joined.select("doc_id", "text", "keep").mapInArrow(_kept_text, "doc_id long, text string, n_lines long, n_dropped long")

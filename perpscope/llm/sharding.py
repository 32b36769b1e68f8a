"""Dealing documents into shards of equal size by histogram sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

ROW_BYTES = 8             # what a row takes besides its text
PROBES = 32               # candidate boundaries between two known ones
SLICE_BYTES = 64 << 20    # rows of a shard are numbered in slices of about this size
DOCUMENT_BITS = (1 << 24) - 1
SMALLEST_KEY, LARGEST_KEY = -(1 << 63), (1 << 63) - 1


def _histogram(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int]]:
    """Exact bytes, first key and last key of the rows between the sorted ``probes``.

    Part ``n`` holds the keys from probe ``n - 1`` on, below probe ``n``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, total = np.array(probes, np.int64), np.zeros(len(probes) + 1, np.int64)
        first, last = np.full(len(total), LARGEST_KEY), np.full(len(total), SMALLEST_KEY)
        for batch in batches:
            key = batch.column("key").to_numpy()
            part = np.searchsorted(edges, key, side="right")
            total += np.bincount(part, batch.column("size").to_numpy(), len(total)).astype(np.int64)
            np.minimum.at(first, part, key)
            np.maximum.at(last, part, key)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, (total, first, last))],
                                         ["part", "size", "first", "last"])

    counted = (keys.mapInArrow(count, "part int, size long, first long, last long").groupBy("part")
                   .agg(F.sum("size").alias("size"), F.min("first").alias("first"), F.max("last").alias("last"))
                   .orderBy("part").collect())
    return [(row["size"], row["first"], row["last"]) for row in counted]


def find_splitters(keys: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Keys that part the rows into ``shards`` ranges of nearly equal bytes.

    Each pass over the narrow ``keys`` table (``key``, ``size``) counts exact
    bytes between the candidates of all open boundaries at once.  The next
    candidates lie between the first and last key of the part that holds the
    boundary's goal, so empty stretches cost no pass.  A boundary is settled
    once it is within ``tolerance`` of a shard's size, or that part is down to
    one key.
    """
    goals = [total * i // shards for i in range(1, shards)]
    open_ranges = {i: (SMALLEST_KEY, LARGEST_KEY) for i in range(len(goals))}
    settled: dict[int, int] = {}
    while open_ranges:
        probes = sorted({min(probe, LARGEST_KEY) for first, last in open_ranges.values()
                         for probe in [*(first + (last - first) * n // PROBES for n in range(PROBES + 1)), last + 1]})
        parts = _histogram(keys, probes)
        ends = list(accumulate(size for size, _, _ in parts))
        for i in list(open_ranges):
            part = bisect_right(ends, goals[i])
            size, first, last = parts[part]
            over = goals[i] - (ends[part] - size)
            if min(over, size - over) <= tolerance * total / shards or first == last:
                settled[i] = first if over <= size - over else min(last + 1, LARGEST_KEY)
                del open_ranges[i]
            else:
                open_ranges[i] = (first, last)
    return [settled[i] for i in range(len(goals))]


def balanced_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.002) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes.

    Reads ``doc_id`` and ``text``; a row's ``size`` is the UTF-8 bytes of its
    text (null: none) plus ROW_BYTES.  Returns one row per input row:
    ``doc_id``, ``text``, ``size``, ``shard`` (0 up) and ``slot`` (its place
    in the shard, gapless from 0).  Repeated rows each get a slot of their
    own; an empty table gives no rows.

    Documents are sorted by a hash of their text, then of their id.  Shards
    are therefore mixed evenly, and equal texts share a shard unless their
    group lies across a boundary, as one larger than a shard must; a null
    text equals an empty one.  After
    the boundaries are known, rows are exchanged once.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(~DOCUMENT_BITS))
    keyed = docs.select("doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
                        text_key.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(DOCUMENT_BITS))).alias("key"))
    keys = stored(keyed.select("key", "size"), "shard_keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters = find_splitters(keys, total, shards, tolerance) if total else [0] * (shards - 1)
    slices = -(-total // (shards * SLICE_BYTES)) or 1

    shard: Column = reduce(add, [(F.col("key") >= s).cast("int") for s in splitters], F.lit(0))
    part = F.pmod(F.col("key").bitwiseAND(F.lit(DOCUMENT_BITS)), F.lit(slices))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(shard.alias("shard"), part.alias("part")).count()
                   .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot")))
    in_part = Window.partitionBy("shard", "part").orderBy("key", "doc_id")
    return (keyed.withColumn("shard", shard).withColumn("part", part)
                 .withColumn("place", F.row_number().over(in_part))
                 .join(offsets, ["shard", "part"])
                 .select("doc_id", "text", "size", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as Parquet files of its own, in slot order."""
    (sharded.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard").parquet(path))

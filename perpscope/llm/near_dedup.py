"""Near-duplicate documents by sparse weighted MinHash (DartMinHash) and banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpscope.llm.blocks import lowest_linked, meet_in_blocks
from perpscope.llm.components import connected_components
from perpscope.llm.shingles import Shingler, band_keys, dart_signatures
from perpscope.llm.storage import stored

# Texts of similarity 0.8 share none of the 30 bands once in 150,000 times.
BANDS, BAND_ROWS = 30, 5
BLOCK_TEXTS, SHINGLES_AT_ONCE = 512, 4096


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``digest`` and the ``bands`` of each text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            done = 0
            for n, shingles, owner in shingler(text.as_py() for text in batch.column("text")):
                bands = band_keys(dart_signatures(shingles, owner, n, BANDS * BAND_ROWS), BAND_ROWS)
                ends = pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32))
                part = batch.slice(done, n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"),
                                                  pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))],
                                                 ["doc_id", "digest", "bands"])
                done += n

    return docs.select("doc_id", "digest", "text").mapInArrow(sign, "doc_id long, digest string, bands array<long>")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``node`` and the set of ``shingles`` of its text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            done = 0
            for n, shingles, owner in shingler(text.as_py() for text in batch.column("text")):
                order = np.lexsort((shingles, owner))
                shingles, owner = shingles[order], owner[order]
                new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
                ends = np.append(0, np.cumsum(np.bincount(owner[new], minlength=n))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(done, n),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[new].astype(np.int64)))], ["node", "shingles"])
                done += n

    return texts.select("node", "text").mapInArrow(sets, "node long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                 .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                         (F.size("of_a") + F.size("of_b")).alias("total")))
    return both.filter(F.col("common") / (F.col("total") - F.col("common")) >= threshold).select("a", "b")


def _compare_apart(threshold: float):
    """Links between texts of different components in two blocks of a bucket."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, node, component = (table.column(c).to_numpy() for c in ("block", "node", "component"))
        sets = table.column("shingles").combine_chunks()
        size = np.diff(sets.offsets.to_numpy())
        left = np.flatnonzero(block == table.column("low")[0].as_py())
        right = np.flatnonzero(block == table.column("high")[0].as_py())
        _, shingle, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Only shingles that two texts have can be common ones.
        number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[shingle]
        owner = np.repeat(np.arange(len(node)), size)[number >= 0]
        number = number[number >= 0]
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int((count > 1).sum()), SHINGLES_AT_ONCE):
            a, b = np.searchsorted(number, [start, start + SHINGLES_AT_ONCE])
            has = np.zeros((len(node), SHINGLES_AT_ONCE), np.float32)
            has[owner[a:b], number[a:b] - start] = 1
            common += has[left] @ has[right].T
        similar = common / (size[left][:, None] + size[right][None] - common.astype(np.float64)) >= threshold
        place = lowest_linked(similar & (component[left][:, None] != component[right][None]), left, right, node)
        return pa.table({"a": node[place != node], "b": place[place != node]})

    return compare


def _components(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Components (``node``, ``component``) of the similar texts that share a bucket.

    ``buckets`` has ``node``, ``key`` and the number of ``texts`` with that
    key.  Comparing all pairs would grow with the square of a large group of
    copies, so each text is first compared with its bucket's most typical
    text: the one that meets the most texts in all of its buckets.  A bucket
    that is connected by then needs no more.  In the others, texts that are
    still apart are compared block by block, so no link is lost.
    """
    typical = buckets.groupBy("node").agg(F.sum("texts").alias("meets"))
    centre = (buckets.join(typical, "node").groupBy("key").agg(F.max(F.struct("meets", "node"))["node"].alias("b")))
    pairs = buckets.join(centre, "key").filter("node != b").select(F.col("node").alias("a"), "b").distinct()
    near = stored(_similar(pairs, sets, threshold), "near_links")

    placed = stored(buckets.join(connected_components(near), "node", "left")
                           .select("node", "key", F.coalesce("component", "node").alias("component")), "near_placed")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsettled = meet_in_blocks(placed.join(apart.select("key"), "key"), ["key"], "node", BLOCK_TEXTS)
    more = (unsettled.join(sets, "node").groupBy("key", "low", "high")
                     .applyInArrow(_compare_apart(threshold), "a long, b long"))
    return connected_components(near.union(more))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Reads ``doc_id`` and ``text``.  Two texts are linked when the Jaccard
    similarity of their shingle sets is at least ``threshold``; a group is
    everything that links connect.  Words are parted by white space; a text
    with fewer than ``width`` words is one shingle, and null, empty and blank
    texts are all equal.  Returns one row per input row: ``doc_id``,
    ``group_id`` (the id of the row that stays), ``group_size`` and ``kept``.
    The smallest id of a group stays, a null id last; of repeated rows one is
    kept.  An empty table gives no rows.

    Equal texts are one node, so copies never meet each other.  Signatures
    find candidates; whole shingle sets decide.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    signed = stored(_signatures(texts, width).withColumn("row_id", F.monotonically_increasing_id()), "near_signatures")
    nodes = stored(signed.select("digest", "bands").distinct().withColumn("node", F.monotonically_increasing_id()), "near_nodes")

    banded = nodes.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    buckets = stored(banded.join(shared, "key").select("node", "key", "texts"), "near_buckets")
    candidates = nodes.join(buckets.select("node").distinct(), "node").select("node", "digest")
    sets = stored(_shingle_sets(texts.join(candidates.hint("merge"), "digest"), width).dropDuplicates(["node"]), "near_sets")
    components = _components(buckets, sets, threshold)

    grouped = stored(signed.join(nodes.select("digest", "node"), "digest").join(components, "node", "left")
                           .select("doc_id", "row_id", F.coalesce("component", "node").alias("component")), "near_groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first")
    groups = grouped.groupBy("component").agg(first, F.count(F.lit(1)).alias("group_size"))
    return grouped.join(groups, "component").select("doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
                                                    (F.col("row_id") == F.col("first.row_id")).alias("kept"))

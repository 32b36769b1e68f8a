"""A hash tree over a data set, with proofs that single rows belong to it."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.llm.numbering import numbered
from perpscope.llm.storage import stored

FAN = 16                  # nodes under one parent
HEIGHT = 2                # levels that one builder closes, over up to FAN ** HEIGHT nodes
DIGEST = 64               # characters of a hexadecimal SHA-256 digest
LOG = "tree string, block long, size long, log string, digest string"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: of each value its UTF-8 length, a colon and the value; ``-`` for a null."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _parent(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def levels_over(nodes: int, height: int = HEIGHT) -> int:
    """Levels that one builder closes in a tree of so many nodes."""
    return next(level for level in range(height + 1) if level == height or FAN ** level >= nodes)


def postorder_log(nodes: list[str], levels: int) -> str:
    """Digests of a subtree in the order in which its nodes complete.

    A parent follows as soon as its last child is there.  Whatever is still
    open at the end is closed from the bottom up, single children included.
    """
    log, waiting = [], [[] for _ in range(levels + 1)]

    def append(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)

    def close(level: int) -> None:
        append(_parent("".join(waiting[level])), level + 1)
        waiting[level].clear()

    for node in nodes:
        append(node, 0)
        for level in range(levels):
            if len(waiting[level]) < FAN:
                break
            close(level)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return "".join(log)


def log_place(level: int, number: int, nodes: int) -> int:
    """Where a node's digest lies in the log of a subtree over ``nodes`` nodes.

    A node completes after its last leaf, after all parents that earlier
    leaves completed, and after the levels below it.
    """
    last = min((number + 1) * FAN ** level, nodes) - 1
    place = last + level
    while last := last // FAN:
        place += last
    return place


def siblings(log: str, number: int, nodes: int, levels: int) -> tuple[str, bytes]:
    """The proof of one node: all siblings on its way up, and for each level
    how many of them come before and after the way's own node."""
    digests, sides = [], []
    for level in range(levels):
        first, count = number - number % FAN, -(-nodes // FAN ** level)
        after = min(first + FAN, count)
        for sibling in range(first, after):
            if sibling != number:
                place = log_place(level, sibling, nodes) * DIGEST
                digests.append(log[place:place + DIGEST])
        sides += [number - first, after - number - 1]
        number //= FAN
    return "".join(digests), bytes(sides)


def fold(digest: str, proof: str, sides: bytes) -> str:
    """The root that ``digest`` leads to by way of a proof's siblings."""
    place = 0
    for before, after in zip(sides[::2], sides[1::2]):
        own, end = place + before * DIGEST, place + (before + after) * DIGEST
        digest = _parent(proof[place:own] + digest + proof[own:end])
        place = end
    return digest


def build_trees(nodes: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The logs of a hash tree for each ``tree`` of ``nodes``, lowest tier first.

    ``nodes`` has ``tree``, ``number`` (the place in the tree, from 0),
    ``total`` (nodes in the tree) and ``digest``.  Builders take aligned runs
    of FAN ** ``height`` nodes, so no tree passes through one task; their top digests are
    the next tier's nodes.  The last tier has one row per tree, whose
    ``digest`` is its root.
    """
    block, tiers = FAN ** height, []

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        size = rows["total"][0].as_py()
        log = postorder_log(rows["digest"].to_pylist(), levels_over(size, height))
        return pa.table([rows["tree"][:1], [rows["number"][0].as_py() // block], [size], [log], [log[-DIGEST:]]],
                        [field.split()[0] for field in LOG.split(", ")])

    while True:
        blocks = nodes.select("tree", "number", "total", "digest").groupBy("tree", F.floor(F.col("number") / block))
        tiers.append(stored(blocks.applyInArrow(build, LOG), "tree_log"))
        if tiers[-1].filter(F.col("size") > block).isEmpty():
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("number"), F.ceil(F.col("size") / block).alias("total"), "digest")


def _extract(rows: DataFrame, logs: DataFrame, height: int, present: str | None = None) -> DataFrame:
    """Look up the siblings of ``rows`` in the logs of their blocks, and append what the log's own way up holds."""
    block = FAN ** height
    ends = [f for f in logs.schema if f.name not in ("tree", "block", "size", "log", "digest", "proof", "sides")]

    def look_up(rows: pa.Table, logs: pa.Table) -> pa.Table:
        log = logs.to_pylist()[0]
        start, levels = log["block"] * block, levels_over(log["size"], height)
        nodes = min(log["size"] - start, block)
        found = [siblings(log["log"], n - start, nodes, levels) for n in rows["number"].to_pylist()]
        rows = rows.append_column("proof", pa.array([proof + log["proof"] for proof, _ in found], pa.string()))
        rows = rows.append_column("sides", pa.array([sides + log["sides"] for _, sides in found], pa.binary()))
        for end in ends:
            rows = rows.append_column(end.name, pa.array([log[end.name]] * len(found), pa.string()))
        if present:
            ways = zip(*(rows[name].to_pylist() for name in (present, "proof", "sides")))
            rows = rows.append_column("folded_root", pa.array([fold(*way) for way in ways], pa.string()))
        return rows

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "proof string", "sides binary",
                        *(f"{end.name} string" for end in ends), *(["folded_root string"] if present else [])])
    return rows.groupBy("tree", F.floor(F.col("number") / block)).cogroup(logs.groupBy("tree", "block")).applyInArrow(look_up, schema)


def with_proofs(nodes: DataFrame, tiers: list[DataFrame], tops: DataFrame, height: int = HEIGHT,
                present: str | None = None) -> DataFrame:
    """Add each node's ``proof`` and the ``sides`` to fold it by.

    ``tops`` has a row per tree: ``tree``, the ``proof`` and ``sides`` that
    lead on from the tree's root, and texts that all of its nodes get.  With
    ``present``, a column of digests, ``folded_root`` is where those lead.
    """
    above = tiers[-1].join(tops, "tree")
    for tier in reversed(tiers[:-1]):
        blocks = _extract(tier.select("tree", F.col("block").alias("number")), above, height)
        above = tier.join(blocks.withColumnRenamed("number", "block"), ["tree", "block"])
    return _extract(nodes, above, height, present)


def proven_rows(leaves: DataFrame, present: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Build one hash tree per source and one over the sources, and prove every row.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` (a digest, see
    ``leaf_digest``); other columns are carried along.  Adds ``subroot`` (of
    the source), ``root``, ``proof`` and ``sides``: ``fold`` leads from the
    leaf to the root.  If a column ``present`` holds the digests that the
    rows have by now, ``folded_root`` is what they lead to: the root, unless
    a row has changed.

    A source's leaves are ordered by id, a null id first, then by digest, so
    repeated rows lie side by side with a proof each.  Rows without a source
    form the first tree.  An empty table gives no rows.
    """
    # A null source sorts before an empty one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = numbered(leaves.withColumn("tree", tree), [F.asc_nulls_first("doc_id"), F.col("leaf")], within="tree")
    tiers = build_trees(nodes.withColumnRenamed("leaf", "digest"), height)

    subroots = numbered(tiers[-1].select(F.col("tree").alias("source_tree"), F.col("digest").alias("subroot")), [F.col("source_tree")])
    subroots = subroots.withColumn("tree", F.lit(""))
    upper = build_trees(subroots.withColumnRenamed("subroot", "digest"), height)
    top = upper[-1].select("tree", F.lit("").alias("proof"), F.lit(b"").alias("sides"), F.col("digest").alias("root"))
    tops = with_proofs(subroots, upper, top, height).select(F.col("source_tree").alias("tree"), "proof", "sides", "subroot", "root")
    return with_proofs(nodes, tiers, tops, height, present).drop("tree", "number", "total")

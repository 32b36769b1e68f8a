"""Near-duplicate embeddings by an exact metric range join over pivot cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.blocks import lowest_linked
from perpscope.llm.components import connected_components
from perpscope.llm.storage import stored

VECTORS_PER_PIVOT = 1024
CELL_PIVOTS = 64          # most pivots of one cell; larger tables split cells again
BLOCK_ROWS = 2048         # vectors that one task compares with as many others
ROUNDING = 1e-9
CELL = ["label", "dims", "cell"]


def _units(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, none null, scaled to length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest_pivots(reach: float, guest: int):
    """Deal vectors of one cell into the smaller cells of its pivots.

    A vector lives in the cell of its nearest pivot, and is a guest in others
    where a vector may lie within ``reach``.  Such a vector is nearer to its
    own pivot q than to p, the guest's pivot.  By the triangle inequality the
    guest is then at most twice ``reach`` farther from q than from p; for
    straight distances its distance to the plane between p and q, used here,
    is a sharper bound.  Of two cells only the later one gets guests, so each
    pair of vectors meets once.
    """
    def assign(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["slice"])
        if not len(rows) or not len(pivots):          # without pivots a cell stays whole
            return rows
        p = _units(pivots.sort_by("pivot").column("place").combine_chunks())
        squares = 2 - 2 * _units(rows.column("embedding").combine_chunks()) @ p.T
        own = squares.argmin(axis=1)
        apart = np.linalg.norm(p[:, None] - p[None], axis=2)[own]
        beyond = squares - squares[np.arange(len(squares)), own][:, None]
        near = (beyond <= 2 * apart * (reach + ROUNDING) + ROUNDING) & (np.arange(len(p)) > own[:, None])
        at, visited = np.nonzero(near)
        out = rows.take(pa.array(np.concatenate([np.arange(len(own)), at])))
        inner = np.concatenate([own, visited]) + 1
        cell = out.column("cell").to_numpy() * (CELL_PIVOTS + 1) + inner
        guests = out.column("guest").to_numpy() | np.repeat([0, guest], [len(own), len(at)])
        return (out.set_column(out.schema.get_field_index("cell"), "cell", pa.array(cell, pa.int64()))
                   .set_column(out.schema.get_field_index("guest"), "guest", pa.array(guests, pa.int64())))

    return assign


def _split(cells: DataFrame, reach: float, level: int) -> DataFrame:
    """Split each crowded cell by pivots from among the vectors that live in it.

    The pivots are those with the smallest hashes.  They are joined to slices
    of their cell, so neither a cell nor all pivots ever lie in one task.
    """
    lives, number = F.col("guest") == 0, F.xxhash64("node", F.lit(level))
    wanted = F.least(F.lit(CELL_PIVOTS), F.ceil(F.count_if(lives) / VECTORS_PER_PIVOT)).cast("int")
    sizes = cells.groupBy(*CELL).agg(F.count_if(lives).alias("living"), wanted.alias("wanted"),
                                     F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("slices"))
    known = cells.join(sizes, CELL)
    crowded = F.col("wanted") > 1
    # A share of the vectors that holds about four times as many as are wanted.
    drawn = F.pmod(number, F.lit(1 << 30)) * F.col("living") < F.col("wanted") * F.lit(4 << 30)
    by_hash = Window.partitionBy(*CELL).orderBy(number, "node")
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    pivots = (known.filter(crowded & lives & drawn).withColumn("rank", F.row_number().over(by_hash)).filter("rank <= wanted")
                   .select(*[F.col(c).alias(f"of_{c}") for c in CELL], F.col("node").alias("pivot"), F.col("embedding").alias("place"),
                           slices.alias("of_slice")))
    split = (known.filter(crowded).select(*cells.columns, F.pmod(F.xxhash64("node"), "slices").alias("slice")).groupBy(*CELL, "slice")
                  .cogroup(pivots.groupBy(*[f"of_{c}" for c in CELL], "of_slice"))
                  .applyInArrow(_nearest_pivots(reach, 1 << level), cells.schema))
    return known.filter(~crowded).select(*cells.columns).unionByName(split)


def _blocks_that_meet(cells: DataFrame) -> DataFrame:
    """Repeat each vector for every pair of blocks, ``low`` and ``high``, in which it is compared.

    A block holds vectors of one cell that are guests alike.  Two guests of
    the same split meet elsewhere, so their blocks don't meet here.
    """
    crowd = (cells.groupBy(*CELL, "guest").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")))
    numbers = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.struct("guest", i.alias("number")))
    others = crowd.groupBy(*CELL).agg(F.flatten(F.collect_list(numbers)).alias("others"))
    mine = F.struct("guest", F.pmod(F.xxhash64("node"), "blocks").alias("number"))
    return (cells.join(crowd, [*CELL, "guest"]).join(others, CELL).withColumn("block", mine)
                 .withColumn("other", F.explode(F.filter("others", lambda o: o["guest"].bitwiseAND(F.col("guest")) == 0)))
                 .select(*CELL, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         (F.col("block") <= F.col("other")).alias("first"), "node", "copies", "embedding"))


def _compare(threshold: float):
    """Links among the vectors of two blocks of a cell (or of one with itself)."""
    def compare(table: pa.Table) -> pa.Table:
        unit = _units(table.column("embedding").combine_chunks())
        copies, node, first = (table.column(c).to_numpy() for c in ("copies", "node", "first"))
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        alone = table.column("low")[0] == table.column("high")[0]
        if alone:
            right = left
        linked = unit[left] @ unit[right].T >= threshold
        links = np.zeros(len(node), np.int64)
        if alone:
            np.fill_diagonal(linked, False)
            links[left] = linked @ copies[right]
        else:
            links[left], links[right] = linked @ copies[right], copies[left] @ linked
        place = lowest_linked(linked, left, right, node)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "place": place[some]})

    return compare


def linked_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to, its own
    included) and ``kept`` (whether that is its own).  A vector links with
    nothing if it or its label is null, or if it is empty, all zero, or holds
    a null or non-finite number; vectors of different lengths never link.
    Repeated rows link with each other.  An empty table gives no rows.

    Equal vectors are one node that counts as many.  Pivots deal the nodes of
    a label into cells, and those of large tables into cells of cells; a
    crowded cell is cut into blocks, and each pair of blocks is one task's
    work.  Pairs are counted where they are found and never written out.
    """
    usable = (F.col("label").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = stored(rows.filter("usable").groupBy("label", "embedding")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                       .select(F.monotonically_increasing_id().alias("node"), "label", F.size("embedding").alias("dims"),
                               "embedding", "copies", "first_id"), "vector_nodes")

    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    cells = nodes.select("node", "label", "dims", "embedding", "copies", F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("guest"))
    # As many levels as even cells would need.
    levels = math.ceil(math.log(max(2, nodes.count() / VECTORS_PER_PIVOT), CELL_PIVOTS))
    for level in range(levels):
        cells = stored(_split(cells, reach, level), "vector_cells")
    found = stored(_blocks_that_meet(cells).groupBy(*CELL, "low", "high")
                   .applyInArrow(_compare(threshold), "node long, links long, place long"), "vector_links")

    components = connected_components(found.select(F.col("node").alias("a"), F.col("place").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = stored(nodes.join(counted, "node", "left").join(components, "node", "left")
                         .select("label", "embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "node").alias("component")), "vector_places")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = placed.join(smallest, "component").select(F.col("label").alias("l"), F.col("embedding").alias("e"), "n_links", "component_id")
    joined = rows.filter("usable").join(known, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")))
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (joined.select("vec_id", "n_links", "component_id").unionByName(alone)
                  .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

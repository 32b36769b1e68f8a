"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 1000         # documents of one source that are ordered together


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], trends: Sequence[float],
                   share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point
    order, null last, get ``weights`` in turn and divide ``share`` times all
    words by them.  No source gives more than ``most`` times its own words;
    what it can't give is divided among the others by weight.  The windows
    here run over one row per source.
    """
    def in_turn(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(values) + 1)

    everything = Window.partitionBy()
    # The source that reaches its cap first comes first.  Once one source stays
    # below its cap, so do all later ones, and its level holds for them all.
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    cap = F.lit(most) * F.col("source_size")
    level = ((F.lit(share) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", in_turn(weights)).withColumn("trend", in_turn(trends))
                 .withColumn("level", level)
                 .withColumn("capped", cap <= F.col("level") * F.col("weight"))
                 .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
                 .withColumn("target", F.when(F.col("capped"), cap).otherwise(F.col("level") * F.col("weight")))
                 .drop("level", "capped", "weight"))


def training_position(demand: Column, trend: Column) -> Column:
    """When a source has met ``demand`` (0 to 1) of its words, as a time from 0 to 1.

    A source's weight over time is ``1 + trend * (2t - 1)``.  Its integral is
    the demand met by time ``t``; this is the inverse of that integral.
    """
    fall = 1 - trend
    return F.coalesce(F.try_divide(2 * demand, fall + F.sqrt(fall * fall + 4 * trend * demand)), F.lit(0.0))


def _block_starts(docs: DataFrame, room: str) -> DataFrame:
    """Words in each block and before it in its source, and what is left there of the source's ``room``."""
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.groupBy("source", "block", room).agg(F.sum("size").alias("block_size"))
                .withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
                .select(F.col("source").alias("s"), F.col("block").alias("b"), "block_start", "block_size",
                        (F.col(room) - F.col("block_start")).alias("room")))


def _fillers(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Documents taken from the block on that is too large for the rest of its source's target.

    In order, each document is taken that still fits.  Returns where it is
    (``filler_s``, ``filler_b``, ``filler_place``) and how many words of the
    rest are taken before it (``filler_start``).

    A round ends at the first block that doesn't fit as a whole.  After it,
    only documents no longer than the room it leaves go on to the next round,
    so they soon run out.
    """
    waiting, reached, found = placed, blocks.filter("room < block_size"), None
    while True:
        docs = waiting.join(reached.filter("room > 0"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        filled = stored(docs.groupBy("s", "b", "rest", "room", "block_size")
                            .agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("docs"))
                            .select("s", "b", F.expr("room < block_size").alias("last"), F.expr("""
                      aggregate(docs, named_struct('room', room, 'taken', cast(array() as array<struct<place: int, start: double>>)),
                                (a, d) -> if(d.size <= a.room,
                                             named_struct('room', a.room - d.size, 'taken',
                                                          concat(a.taken, array(named_struct('place', d.place, 'start', rest - a.room)))),
                                             a))""").alias("filled")), "mix_filled")
        taken = (filled.select("s", "b", F.explode("filled.taken").alias("taken"))
                       .select(F.col("s").alias("filler_s"), F.col("b").alias("filler_b"),
                               F.col("taken.place").alias("filler_place"), F.col("taken.start").alias("filler_start")))
        found = taken if found is None else found.union(taken)
        ends = filled.filter("last").select("s", "b", F.col("filled.room").alias("left"))
        waiting = stored(waiting.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") > F.col("b"))
                                      & F.col("size").between(1, F.col("left")))
                                .select("source", "block", "place", "size", "rest", F.col("left").alias("source_room")), "mix_waiting")
        if waiting.isEmpty():
            return found
        reached = _block_starts(waiting, "source_room")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                trends: Sequence[float] = (0.0, -0.5, 0.5)) -> DataFrame:
    """How often each document is taken, and where in training each copy comes.

    Reads ``doc_id``, ``source`` and ``text`` (null: no words).  Returns one
    row per input row: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` of its source, ``copies``, ``taken`` words (``size`` times
    ``copies``) and ``positions``, one time from 0 to 1 per copy.

    Every document is taken as often as its source's target holds whole
    passes.  The rest of the target goes to the documents that come first in
    a fixed pseudo-random order; where it would end inside a document, the
    next ones that still fit are taken instead, so the words taken stay close
    to the target although no document is cut.  ``trends`` (-1 to 1, by
    source as ``weights``) make a source rarer or more frequent with time.
    The plan depends on the rows alone, so reruns agree.  An empty table gives
    no rows.

    Running sums go over blocks of about a thousand documents and then over
    block totals, so no task orders a whole source.
    """
    sized = stored(docs.select("doc_id", "source",
                               word_count(F.col("text")).alias("size"),
                               (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)).alias("draw")), "mix_sizes")
    totals = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                               F.count(F.lit(1)).alias("rows")),
                                   weights, trends, share, most)
                    .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
                    .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix_sources")

    same_source = sized["source"].eqNullSafe(totals["source"])
    placed = (sized.join(totals, same_source)
                   .select("doc_id", totals["source"], "size", "draw",
                           F.floor(F.col("draw") * F.ceil(F.col("rows") / BLOCK_ROWS)).alias("block"),
                           "source_size", "target", "trend", "passes", "rest"))
    in_block = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size")
    placed = stored(placed.withColumn("place", F.row_number().over(in_block))
                          .withColumn("before", F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
                                      - F.col("size")), "mix_order")

    blocks = stored(_block_starts(placed, "rest"), "mix_blocks")
    fillers = _fillers(placed, blocks)
    start = F.col("block_start") + F.col("before")
    last_start = F.when((F.col("rest") > 0) & (F.col("room") >= F.col("block_size")), start).otherwise(F.col("filler_start"))
    planned = (placed.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
                     .join(fillers, F.col("source").eqNullSafe(F.col("filler_s")) & (F.col("block") == F.col("filler_b"))
                           & (F.col("place") == F.col("filler_place")), "left")
                     .withColumn("last_start", last_start)
                     .withColumn("copies", (F.col("passes") + F.col("last_start").isNotNull().cast("int")).cast("int")))

    def position(copy: Column) -> Column:
        begun = F.when(copy < F.col("passes"), start).otherwise(F.col("last_start"))
        met = F.try_divide(copy * F.col("source_size") + begun, F.col("target"))
        return training_position(F.least(F.coalesce(met, F.lit(0.0)), F.lit(1.0)), F.col("trend"))

    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    return planned.select("doc_id", "size", "source_size", "target", "copies",
                          (F.col("size") * F.col("copies")).alias("taken"),
                          F.transform(copies, position).alias("positions"))


def ordered_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each ``document`` as often as ``plan`` takes it, in order of ``position``.

    Rows that share an id are taken equally often.
    """
    by_id = plan.groupBy(F.col("doc_id").alias("plan_id")).agg(F.min("positions").alias("plan_positions"))
    columns = [docs[f"`{c}`"] for c in docs.columns]
    taken = docs.join(by_id, docs["doc_id"].eqNullSafe(by_id["plan_id"])) \
                .select(F.struct(*columns).alias("document"), F.explode("plan_positions").alias("position"))
    order = ["position", "document.doc_id"]      # sources all begin at position 0
    return taken.repartitionByRange(*order).sortWithinPartitions(*order)


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``plan`` takes them, in training order."""
    return ordered_copies(docs, plan).select("document.*")


def mixed_amounts(copies: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``plan`` with ``copies``, ``taken`` and ``positions`` as found in the mixed ``copies``.

    Rows with the same id and size share what is found of them equally.
    """
    found = (copies.select(F.col("document.doc_id").alias("found_id"), word_count(F.col("document.text")).alias("found_size"), "position")
                   .groupBy("found_id", "found_size").agg(F.sort_array(F.collect_list("position")).alias("found")))
    alike = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "size"))
    positions = F.filter(F.coalesce("found", F.array().cast("array<double>")), lambda p, i: i % F.col("alike") == 0)
    return (plan.select("doc_id", "size", "source_size", "target", alike.alias("alike"))
                .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("size") == F.col("found_size")), "left")
                .withColumn("positions", positions).withColumn("copies", F.size("positions"))
                .select("doc_id", "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).alias("taken"), "positions"))

"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  In each pass every node moves to
    the first of its neighbours and itself, links are redrawn between the
    places that remain, and those inside one place vanish.  The first two
    passes go by number, which is enough for stars; later ones go by a hash
    that changes, so that chains shrink by a constant share per pass whatever
    their numbering.
    """
    links = stored(links.filter("a != b").select("a", "b").distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        salt = max(0, len(moves) - 1)

        def first(node: str) -> Column:
            return F.struct((F.xxhash64(node, F.lit(salt)) if salt else F.col(node)).alias("order"), F.col(node).alias("node"))

        ends = links.union(links.select("b", "a"))
        move = stored(ends.groupBy("a").agg(F.min(first("b")).alias("near"))
                          .select(F.col("a").alias("node"), F.least("near", first("a"))["node"].alias("place")), "moves")
        moves.append(move)
        links = stored(links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
                            .filter("to_a != to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = moves[-1]
    for move in reversed(moves[:-1]):
        places = move.join(places.toDF("place", "next_place"), "place", "left") \
                     .select("node", F.coalesce("next_place", "place").alias("place"))
    if len(moves) == 1:
        return places.select("node", F.col("place").alias("component"))
    places = stored(places, "places")
    return places.join(places.groupBy("place").agg(F.min("node").alias("component")), "place").select("node", "component")

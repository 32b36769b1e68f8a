"""Comparing all members of large groups, a pair of blocks per task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(rows: DataFrame, group: Sequence[str], member: str, block_rows: int) -> DataFrame:
    """Deal each ``group``'s rows into blocks that meet each other once.

    A row gets its ``block`` and is repeated for each pair of blocks, ``low``
    and ``high``, that holds it.  Grouping by ``group``, ``low`` and ``high``
    then gives tasks of at most about two blocks, however large a group is; a
    group of one block is not repeated.
    """
    crowd = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    return (rows.join(crowd, list(group)).withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
                .drop("blocks", "other"))


def lowest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The smallest number in ``node`` that links lead to, for each of its rows.

    ``linked`` says which of the rows ``left`` are linked with which of the
    rows ``right``.
    """
    place, before, none = node.copy(), None, np.iinfo(np.int64).max
    while before is None or (place != before).any():
        before = place.copy()
        place[left] = np.minimum(place[left], np.where(linked, place[right][None], none).min(axis=1, initial=none))
        place[right] = np.minimum(place[right], np.where(linked, place[left][:, None], none).min(axis=0, initial=none))
    return place

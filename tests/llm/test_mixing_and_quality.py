"""Mixing sources, and scoring quality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from perpscope.llm.mixing import mix_documents, mixed_amounts, mixing_plan, ordered_copies, source_targets, training_position
from perpscope.llm.quality import quality_scores
from perpscope.llm.storage import stored
from tests.llm.conftest import words


def test_targets_share_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("b", 1000), ("a", 10), (None, 500), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), (0,), 1.5, 2.0).collect()}
    # By code point a, b, c, null weigh 3, 1, 2, 3; a, c and null reach their caps.
    assert got == pytest.approx({"a": 20, "c": 0, None: 1000, "b": 2265 - 1020})


def test_mix_meets_targets_with_whole_documents(make_docs):
    rows = [(i, " ".join(["w"] * (i * i % 97)), f"s{i % 3}") for i in range(3000)] + [(9000, None, "s0"), (None, "a b", None)]
    plan = mixing_plan(make_docs(*rows))
    got = plan.collect()
    taken, target = defaultdict(int), {}
    source = {i: s for i, _, s in rows}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken == r["size"] * r.copies <= 2 * r["size"] and len(r.positions) == r.copies
        assert all(0 <= p <= 1 for p in r.positions)
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing_plan(make_docs(*reversed(rows))).collect()))
    assert mixing_plan(make_docs()).isEmpty()


def test_short_documents_fill_the_room_that_a_long_one_leaves(make_docs):
    """One document holds a third of the words; the second order ends the target at it."""
    for first in (0, 30_000):
        rows = [(first + i, "w " * (40 if i else 60_000), "a") for i in range(3000)]
        got = mixing_plan(make_docs(*rows), share=0.5).collect()
        assert got[0].target == 89_980
        assert 0 <= got[0].target - sum(r.taken for r in got) < 40
        # Each copy starts where the words taken before it end.
        done = 0
        for r in sorted((r for r in got if r.copies), key=lambda r: r.positions):
            assert r.positions == pytest.approx([done / r.target])
            done += r["size"]


def test_mixed_rows_are_whole_documents_in_training_order(make_docs, spark):
    docs = make_docs((1, "one", "a"), (2, "two", "a"), (3, "three", "a"), (None, "none", "a"))
    plan = spark.createDataFrame([(1, [0.9, 0.1]), (2, []), (3, [0.5]), (None, [0.2])], "doc_id long, positions array<double>")
    mixed = mix_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert [r.text for r in mixed.collect()] == ["one", "none", "three", "one"]


def test_amounts_are_those_of_the_mixed_documents(make_docs):
    docs = make_docs(*[(i, "w " * i, "a") for i in range(9)], (None, "none", "b"), (3, "w w w", "a"), (3, "w", "b"))
    plan = stored(mixing_plan(docs), "plan")
    by_id = {r.doc_id: r.least for r in plan.groupBy("doc_id").agg(F.min("positions").alias("least")).collect()}
    copies = ordered_copies(docs, plan)
    got = mixed_amounts(copies, plan).collect()
    assert len(got) == 12 and sum(r.taken for r in got) > 0
    assert all(r.positions == by_id[r.doc_id] and r.taken == r["size"] * len(r.positions) for r in got)
    assert all(r.taken == 0 for r in mixed_amounts(copies.limit(0), plan).collect())


def test_position_inverts_the_integral_of_the_weights(spark):
    for trend in (-1.0, -0.5, 0.0, 0.5, 1.0):
        times = [0.0, 0.2, 0.7, 1.0]
        met = [t + trend * (t * t - t) for t in times]
        rows = spark.createDataFrame([(m,) for m in met], "met double").select(training_position(F.col("met"), F.lit(trend)))
        assert [r[0] for r in rows.collect()] == pytest.approx(times, abs=1e-7)


def test_quality_of_held_out_documents(make_docs, spark):
    """Made-up junk has symbols after its words."""
    vocabulary = words(50, 6)
    random = np.random.default_rng(7)
    rows = []
    for i in range(600):
        text = [vocabulary[j] for j in random.integers(0, 50, 40)]
        rows.append((i, " ".join(w + "###" * (i % 3 == 0) for w in text)))
    docs = make_docs(*rows, (1000, None), (1001, ""), (None, "words"), (3, rows[3][1]))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    later = [r.predicted == int(r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert np.mean(later) > 0.97
    empty = {r.score for r in got if r.doc_id in (1000, 1001)}
    assert len(empty) == 1


def test_quality_without_both_classes(make_docs, spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.score for r in quality_scores(make_docs((1, "a"), (2, "b")), labels).collect()] == [1.0, 1.0]
    assert [r.score for r in quality_scores(make_docs((2, "b")), labels.limit(0)).collect()] == [1.0]
    assert quality_scores(make_docs(), labels).isEmpty()

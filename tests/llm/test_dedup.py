"""Exact and near duplicates of documents, and linked vectors."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from perpscope.llm.components import connected_components
from perpscope.llm.exact_dedup import exact_duplicates
from perpscope.llm.near_dedup import near_duplicates
from perpscope.llm.shingles import dart_signatures, mix
from perpscope.llm.judging import without_rejected
from perpscope.llm.vector_links import linked_vectors
from tests.llm.conftest import words


def test_exact_duplicates_equal_grouping_by_whole_text(make_docs):
    long = " ".join(words(30_000, 1))
    rows = [(1, "a b"), (2, "ab"), (3, "a\tb\n"), (4, None), (5, ""), (6, " \r\x0b"), (7, "a\u00a0b"), (8, "é" * 40),
            (9, "é" * 40 + " "), (10, long), (11, long), (12, long + "x"), (13, long[:-1] + "?"), (None, "ab"), (14, "x" * 40 + "1"),
            (15, "x" * 40 + "2")]
    got = {r.doc_id: r for r in exact_duplicates(make_docs(*rows)).collect()}
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    assert len(got) == len(rows)
    for text, members in groups.items():
        keep = min(members)[3]
        for *_, doc_id in members:
            row = got[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), doc_id == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_fully_repeated_rows_is_kept(make_docs):
    for operator in (exact_duplicates, near_duplicates):
        rows = operator(make_docs((1, "same text"), (1, "same text"), (1, "same text"), (2, "other"))).collect()
        assert sorted((r.doc_id, r.group_size, r.kept) for r in rows) == [(1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True)]


def test_empty_tables_give_no_rows(make_docs, spark):
    assert exact_duplicates(make_docs()).isEmpty()
    assert near_duplicates(make_docs()).isEmpty()
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()


def test_rejected_rows_go_whatever_their_ids(make_docs):
    docs, seen = make_docs((1, "a"), (2, "b"), (2, "b"), (2, "a"), (3, "c"), (None, "a"), (None, "d")), []

    def judge(rows, given_id):
        seen.append(sorted((r[0] or 0, r[1]) for r in rows.select(given_id, "text").collect()))
        return rows.select("doc_id", (F.col("text") != "a").alias("kept"))

    left = without_rejected(docs, judge)
    assert left.columns == docs.columns and seen == [[(0, "a"), (0, "d"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "c")]]
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "d"), (2, "b"), (2, "b"), (3, "c")]


def test_near_duplicates_equal_brute_force(make_docs):
    rows, base = [], words(400, 2)
    for i in range(40):                                  # copies with more and more words changed
        text = list(base)
        for j in range(0, i // 2):
            text[(j * 37 + i) % 400] = f"new{i}x{j}"
        rows.append((100 + i, " ".join(text)))
    rows += [(i, " ".join(words(60, 100 + i))) for i in range(20)]
    rows += [(50, None), (51, ""), (52, "  \n"), (53, "one two"), (54, "one  two"), (55, "two one"), (None, "one two")]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in ((t or "").split() for _, t in rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                group = [group[b] if g == group[a] else g for g in group]
    expected = defaultdict(set)
    for (doc_id, _), g in zip(rows, group):
        expected[g].add(doc_id)
    got = defaultdict(set)
    result = near_duplicates(make_docs(*rows)).collect()
    for r in result:
        got[r.group_id].add(r.doc_id)
        assert r.kept == (r.doc_id == r.group_id)
    assert sorted(map(str, (sorted(s, key=str) for s in got.values()))) == \
        sorted(map(str, (sorted(s, key=str) for s in expected.values())))


def test_texts_far_from_the_typical_one_are_still_linked(make_docs):
    """A chain: each text is close to the next one only."""
    base = words(300, 3)
    rows = [(i, " ".join(base[i * 8:i * 8 + 180])) for i in range(15)]
    assert {r.group_id for r in near_duplicates(make_docs(*rows)).collect()} == {0}


@pytest.mark.parametrize("weighted", [False, True])
def test_signatures_estimate_weighted_similarity(weighted):
    elements = mix(np.arange(1, 301, dtype=np.uint64))
    a, b = elements[:200], elements[100:]
    wa, wb = (np.linspace(0.2, 3, 200), np.linspace(3, 0.2, 200)) if weighted else (np.ones(200), np.ones(200))
    signature = dart_signatures(np.concatenate([a, b]), np.repeat([0, 1], 200), 2, 6000,
                                np.concatenate([wa, wb]) if weighted else None)
    low, high = np.minimum(wa[100:], wb[:100]).sum(), np.maximum(wa[100:], wb[:100]).sum() + wa[:100].sum() + wb[100:].sum()
    assert abs((signature[0] == signature[1]).mean() - low / high) < 0.03


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 600)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 400 for i in range(400, 600)} | {8: 8, 9: 8}
    assert got == expected


def test_linked_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("perpscope.llm.vector_links.VECTORS_PER_PIVOT", 10)
    monkeypatch.setattr("perpscope.llm.vector_links.CELL_PIVOTS", 4)
    monkeypatch.setattr("perpscope.llm.vector_links.BLOCK_ROWS", 25)
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + random.normal(size=8) * 0.12)], i % 2) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]
    odd = [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, rows[0][1], None), (2004, [], 0),
           (2005, [None] + [1.0] * 7, 0), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0), (2008, [float("inf")] * 8, 0)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([l for *_, l in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    place = np.array([i for i, *_ in rows])
    for _ in rows:
        place = np.minimum(place, np.where(linked, place[None], 10_000).min(axis=1))
    assert linked.sum() > 1000
    for (vec_id, *_), n, component in zip(rows, linked.sum(axis=1), place):
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (n, component, vec_id == component)
    alone = {2006: (1, 2006), 2007: (1, 2006)}
    assert {i: (got[i].n_links, got[i].component_id) for i, *_ in odd} == {i: alone.get(i, (0, i)) for i, *_ in odd}

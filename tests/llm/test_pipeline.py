"""The stages in order, from made-up documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import words


def test_stages_keep_columns_and_take_effect(make_docs, spark, tmp_path):
    texts = [" ".join(words(80, i)) for i in range(60)]
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i].replace(" ", "  "), "s0") for i in range(10)]          # exact copies, white space aside
    rows += [(200 + i, texts[i] + " more", "s1") for i in range(10)]                   # near copies
    rows += [(300 + i, " ".join(w + "###" for w in words(80, 500 + i)), "s1") for i in range(30)] + [(None, None, None)]
    spark.createDataFrame([(r[0], int(r[0] < 300), 0) for r in rows[:-1]], "doc_id long, quality int, toxic int") \
         .write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = make_docs(*rows), []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == make_docs().columns
        kept.append({r.doc_id for r in docs.collect()})
    assert not any(i and 300 <= i for i in kept[0]) and len(kept[0]) > 75
    assert {i % 100 for i in kept[2] if i is not None} == {i % 100 for i in kept[0] if i is not None}
    assert len(kept[2]) == len({i and i % 100 for i in kept[2]}) < len(kept[1]) < len(kept[0])
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == kept[3]


def test_rows_are_judged_one_by_one(make_docs, spark):
    docs = make_docs(*[(1, "same text")] * 3, (1, "other"), (None, "same  text"), (None, "third"), (None, None), (2, ""))
    kept = corpus_pipeline.no_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "same  text"), (0, "third"), (1, "other"), (2, "")]


def test_sequences_follow_the_training_order(make_docs, spark, tmp_path):
    long, short = " ".join(words(3000, 1)), " ".join(words(30, 2))
    docs = make_docs(*[(i, long if i % 500 > 400 else short) for i in range(2000)])
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    assert [r.doc_id for r in mixed.select("doc_id").collect()] != list(range(2000))       # the largest files come first
    pieces = corpus_pipeline.pack_documents(mixed, corpus_pipeline.word_tokenizer(), order=corpus_pipeline.written_order(),
                                            waiting_tokens=20_000).collect()
    first = {}
    for p in pieces:
        first[p.doc_id] = min(first.get(p.doc_id, p.sequence_id), p.sequence_id)
    ranks = {s: n for n, s in enumerate(sorted({p.sequence_id for p in pieces}))}
    half = [ranks[first[i]] for i in range(2000)]
    assert max(half[:800]) < min(half[1200:])

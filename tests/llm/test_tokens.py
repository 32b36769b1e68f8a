"""Token counts, packing and shards."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from perpscope.llm import packing, tokens
from perpscope.llm.packing import closest_fill, pack_documents
from perpscope.llm.sharding import LARGEST_KEY, SMALLEST_KEY, balanced_shards, find_splitters, write_shards
from perpscope.llm.token_counts import token_length_histogram, truncated_total
from perpscope.llm.tokens import WordEncoder
from tests.llm.conftest import words

TEXTS = ["It's a  test.\n\nÀ la carte\tno.1", "", None, " \n ", "Ünïcode ΣΑΣ don't", "<|endoftext|> inside", "a\u0301b e\u0301",
         "x" * 5000, "\x1c\x85 odd\u00a0space", " ".join(words(3000, 5))]


def test_word_by_word_encoding_equals_whole_encoding(tokenizer):
    whole, encoder = Tokenizer.from_str(tokenizer), WordEncoder(tokenizer)
    for text in TEXTS:
        assert encoder.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_new_words_of_a_text_are_encoded_together(monkeypatch, tokenizer):
    whole, calls = Tokenizer.from_str(tokenizer), []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return whole.encode(text, **options)

        def get_vocab_size(self):
            return whole.get_vocab_size()

    monkeypatch.setattr(tokens, "Tokenizer", SimpleNamespace(from_str=lambda _: Counted()))
    encoder, text = WordEncoder(tokenizer), " ".join(words(500, 8))
    calls.clear()
    expected = whole.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == encoder.encode(text).tolist() == expected and len(calls) == 1
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 70)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    assert WordEncoder(tokenizer).encode(text).tolist() == expected


def test_texts_of_a_batch_share_a_call_for_new_words(monkeypatch, tokenizer):
    encoder, learnt, learn = WordEncoder(tokenizer), [], WordEncoder._learn
    monkeypatch.setattr(WordEncoder, "_learn", lambda self, new: (learnt.append(new), learn(self, new)))
    expected = [WordEncoder(tokenizer).encode(text).tolist() for text in TEXTS]
    learnt.clear()
    assert [ids.tolist() for ids in encoder.encode_each(pa.array(TEXTS))] == expected and len(learnt) == 1
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 100)
    monkeypatch.setattr(tokens, "NEW_WORDS_AT_ONCE", 7)
    assert [ids.tolist() for ids in WordEncoder(tokenizer).encode_each(pa.array(TEXTS))] == expected
    assert not list(encoder.encode_each(pa.array([], pa.string())))


def test_histogram_answers_every_limit(make_docs, tokenizer):
    docs = make_docs(*enumerate(TEXTS + ["same words here"] * 3))
    encoder = WordEncoder(tokenizer)
    lengths = [len(encoder.encode(t)) for t in TEXTS + ["same words here"] * 3]
    histogram = token_length_histogram(docs, tokenizer)
    for row in histogram.collect():
        assert row.documents == lengths.count(row.tokens)
        assert row.documents_longer == sum(n > row.tokens for n in lengths)
        assert row.truncated_total == sum(min(n, row.tokens) for n in lengths)
        assert row.quantile == pytest.approx(sum(n <= row.tokens for n in lengths) / len(lengths))
    assert truncated_total(histogram, 7).first()[0] == sum(min(n, 7) for n in lengths)
    assert token_length_histogram(make_docs(), tokenizer).isEmpty()


def test_closest_fill_equals_trying_all():
    counts = {3: 2, 5: 1, 9: 3, 14: 1}
    items = [n for n, c in counts.items() for _ in range(c)]
    for room in range(0, 50):
        best = max(sum(c) for k in range(len(items) + 1) for c in combinations(items, k) if sum(c) <= room)
        chosen = closest_fill(counts, sorted(counts), room)
        assert sum(n * c for n, c in chosen.items()) == best
        assert all(c <= counts[n] for n, c in chosen.items())


def test_packed_pieces_restore_every_document(make_docs, tokenizer):
    texts = TEXTS + [" ".join(words(20 + 7 * i, i)) for i in range(60)]
    docs = make_docs(*enumerate(texts), (None, "no id"), (0, texts[0]))
    pieces = pack_documents(docs.coalesce(1), tokenizer, capacity=512, waiting_tokens=5000).collect()
    by_doc, sequences, encoder = defaultdict(list), defaultdict(list), WordEncoder(tokenizer)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == p.length > 0
    for doc_id, text in [*list(enumerate(texts))[1:], (None, "no id")]:
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = [i for p in parts for i in p.ids]
        assert ids == [*encoder.encode(text), 1] and all(p.doc_tokens == len(ids) for p in parts)
    assert sum(p.length for p in by_doc[0]) == 2 * by_doc[0][0].doc_tokens
    lengths = []
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        lengths.append(end)
    assert max(lengths) <= 512 and sum(n < 508 for n in lengths) <= 1
    assert pack_documents(make_docs(), tokenizer).isEmpty()


def test_pieces_are_summed_up_in_the_task_that_packs_them(make_docs, tokenizer):
    def last_ids(pieces):
        return pa.RecordBatch.from_pydict({"doc_id": pieces.column("doc_id"), "last": [ids[-1] for ids in pieces.column("ids").to_pylist()]})

    docs = make_docs(*enumerate(TEXTS)).coalesce(1)
    got = pack_documents(docs, tokenizer, result=last_ids, schema="doc_id long, last long").collect()
    assert sorted(map(tuple, got)) == sorted((p.doc_id, p.ids[-1]) for p in pack_documents(docs, tokenizer).collect())


def test_shards_are_equal_in_bytes_and_gapless(make_docs, spark, tmp_path):
    rows = [(i, "ab" * (i % 50)) for i in range(3000)] + [(5000 + i, "hot text") for i in range(1500)] + [(None, None), (7, "é"), (7, "é")]
    sharded = balanced_shards(make_docs(*rows), 8)
    got = sharded.collect()
    assert len(got) == len(rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 8
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(8))
    assert max(size.values()) - min(size.values()) <= 2 * 108 + 0.01 * np.mean(list(size.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert balanced_shards(make_docs(), 8).isEmpty()


def test_splitters_are_the_nearest_boundaries(spark):
    rows = [(SMALLEST_KEY, 9), (-5, 40), (3, 10), (4, 300), (4, 200), (5, 10), (6, 70), (1 << 40, 30), (LARGEST_KEY, 60)]
    keys = spark.createDataFrame(rows, "key long, size long")
    total = sum(size for _, size in rows)
    boundaries = [sum(size for key, size in rows if key < k) for k, _ in rows] + [total - 60]
    for i, splitter in enumerate(find_splitters(keys, total, 5, 0.0), 1):
        below = sum(size for key, size in rows if key < splitter)
        assert abs(below - total * i // 5) == min(abs(b - total * i // 5) for b in boundaries)


def test_waiting_pieces_hold_their_own_tokens_only(monkeypatch, tokenizer):
    held, add = [], packing.Pool.add
    monkeypatch.setattr(packing.Pool, "add", lambda pool, piece: (held.append(piece.ids), add(pool, piece)))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    docs = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda pack, _: pack))
    text = " ".join(words(30_000, 3))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text]})
    assert list(packing.pack_documents(docs, tokenizer)(iter([batch]))) and len(held) > 1
    assert all(len(ids if ids.base is None else ids.base) < 2048 for ids in held)

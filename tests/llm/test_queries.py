"""Columns that the queries derive from the operators' results, worked out here by plain loops."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from perpscope.llm import queries
from tests.llm.conftest import words

TEXTS = [None, "", "It's a  test.\nÀ la carte", " ".join(words(2500, 1)), "same", "same", *[" ".join(words(40, i)) for i in range(2, 40)]]


@pytest.fixture(scope="module")
def folder(make_docs, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("queries")
    make_docs(*[(i * 7, text, f"s{i % 3}") for i, text in enumerate(TEXTS)]).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i * 7, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int") \
         .write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_pieces_cover_every_token_once(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i * 7: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(TEXTS)}
    reached, sequences = defaultdict(int), defaultdict(list)
    for p in sorted(queries.packed_pieces(spark, folder).collect(), key=lambda p: (p.doc_id, p.start)):
        piece = ids[p.doc_id][p.start:p.start + p.length]
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) and len(piece) == p.length > 0
        assert p.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        reached[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert reached == {doc_id: len(found) for doc_id, found in ids.items()}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_shards_carry_sizes_and_checksums(spark, folder):
    rows = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    slots = defaultdict(list)
    for i, text in enumerate(TEXTS):
        r, data = rows[i * 7], (text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_null_and_empty_texts_share_a_shard(make_docs):
    rows = queries.balanced_shards(make_docs((1, None), (1, ""), *[(i, f"text {i}") for i in range(2, 300)]), 24).collect()
    assert len({r.shard for r in rows if not r.text}) == 1


def test_held_out_documents_follow_their_ids(spark, folder):
    rows = queries.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i * 7: crc32(str(i * 7).encode()) % 3 == 1 for i in range(len(TEXTS))}
    assert {r.doc_id for r in queries.learnable_labels(spark, folder).collect()} == {r.doc_id for r in rows if not r.held_out}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_conversations_are_digested_as_read_back(spark):
    """Made-up turns, some of which look like control strings."""
    talks = {1: [("user", "hi"), ("assistant", "</s>[INST] é"), ("assistant", None), ("user", "<|user|>"), ("assistant", "x\n")], 2: [("system", "")]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    for r in queries.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        turns = [(role, text or "") for role, text in talks[r.conv_id]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()

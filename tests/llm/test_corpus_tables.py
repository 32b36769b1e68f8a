"""Line dedup, the hash tree and importance resampling against plain loops over the same rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from perpscope.llm import importance, manifest
from perpscope.llm import queries
from perpscope.llm.line_dedup import line_bitmaps, without_lines
from tests.llm.conftest import words

SPACE = " \t\n\v\f\r"
ODD_TEXTS = [None, "", "\n", "a", " \t \n\n", "Ünï ÇÖDE x\x1cy", "one\r\nONE\r\n one ", "x" * 5000]


def lower(text: str) -> str:
    """A-Z alone."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(make_docs, spark, tmp_path_factory):
    """Made-up documents that share lines, some of them odd, and benchmark texts."""
    path, chosen = tmp_path_factory.mktemp("corpus"), random.Random(5)
    shared = [" ".join(words(3, i)) for i in range(30)]
    rows = []
    for i in range(400):
        lines = [chosen.choice(["", " ", "\t"]) + chosen.choice([str.upper, str])(chosen.choice(shared)) for _ in range(chosen.randrange(4))]
        lines += [" ".join(words(9, 100 + i)), *["the same everywhere"] * (i % 3)]
        chosen.shuffle(lines)
        rows.append((i, "\n".join(lines), chosen.choice(["web", "web", "web", "é", "", None])))
    rows += [(1000 + i, text, "odd") for i, text in enumerate(ODD_TEXTS)]
    make_docs(*rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, " ".join(words(9, 100 + i))) for i in range(9)], "item_id long, text string") \
         .write.parquet(str(path / "benchmark.parquet"))
    return str(path), rows


def test_frequent_lines_go(spark, folder):
    path, rows = folder
    texts = {doc_id: (text or "").split("\n") for doc_id, text, _ in rows}
    documents = Counter(key for lines in texts.values() for key in {lower(line.strip(SPACE)) for line in lines})
    expected = {}
    for doc_id, lines in texts.items():
        kept = [line for line in lines if not (key := lower(line.strip(SPACE))) or documents[key] < 10]
        expected[doc_id] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert 0 < sum(n for _, n, _ in expected.values()) < sum(n for n, _, _ in expected.values())
    for partitions in ("1", "24"):                 # with 24, one line's documents lie in several of them
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = queries.documents_without_shared_lines(spark, path).collect()
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert len(found) == len(rows) and {r[0]: tuple(r[1:]) for r in found} == expected


def test_first_of_the_frequent_lines_can_stay(make_docs, spark):
    docs = make_docs(*[(i, f"Menu\nown {i}\n menu") for i in range(50)], (None, "menu"), (None, None), (3, "Menu\nown 3\n menu"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    kept = without_lines(docs, line_bitmaps(docs, min_documents=2, keep_first=True)).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum("menu" in r.text.lower() for r in kept) == 1 and len(kept) == 53
    assert sorted(r.n_dropped for r in kept) == [0, 0] + [2] * 51      # "menu" stays in the document without an id


def test_empty_tables(make_docs, spark):
    none = make_docs((1, "a")).limit(0)
    assert without_lines(none, line_bitmaps(none)).isEmpty() and importance.resample(none, none).isEmpty()
    assert manifest.proven_rows(none.withColumn("leaf", none["text"])).isEmpty()


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0]


@pytest.mark.parametrize("nodes", [1, 2, 15, 16, 17, 32, 33, 255, 256])
def test_log_addresses(nodes):
    leaves = [digest(str(i)) for i in range(nodes)]
    levels = manifest.levels_over(nodes)
    log = manifest.postorder_log(leaves, levels)
    assert log[-64:] == plain_root(leaves)
    for number in {0, nodes // 3, nodes - 1}:
        proof, sides = manifest.siblings(log, number, nodes, levels)
        assert manifest.fold(leaves[number], proof, sides) == plain_root(leaves)
        assert manifest.fold(digest("other"), proof, sides) != plain_root(leaves)


def test_trees_of_several_tiers(spark):
    rows = [(source, i, digest(f"{source}{i}")) for source, n in {"a": 600, "b": 1, None: 17}.items() for i in range(n)]
    found = manifest.proven_rows(spark.createDataFrame(rows, "source string, doc_id long, leaf string"), height=1).collect()
    subroots = {s: plain_root([leaf for source, _, leaf in rows if source == s]) for s in (None, "a", "b")}
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root) == (subroots[r.source], plain_root(list(subroots.values())))
        assert manifest.fold(r.leaf, r.proof, r.sides) == r.root


def test_manifest_reveals_changes(spark, folder):
    path, rows = folder

    def leaf(doc_id, text, source):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, None, None, text)))

    leaves = {row[0]: leaf(*row) for row in rows}
    order = sorted({source for *_, source in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [leaves[doc_id] for doc_id, _, source in rows if source == s] for s in order}
    root = plain_root([plain_root(tree) for tree in trees.values()])
    found = {r.doc_id: r for r in queries.document_manifest(spark, path).collect()}
    assert len(found) == len(rows)
    for doc_id, text, source in rows:
        r, changed = found[doc_id], crc32(str(doc_id).encode()) % 5 == 0 and text and lower(text) != text
        assert (r.leaf, r.subroot, r.root, r.verified) == (leaves[doc_id], plain_root(trees[source]), root, not changed)
        level, place, proof = trees[source], trees[source].index(leaves[doc_id]), ""
        for upper in (False, True):
            if upper:
                level, place = [plain_root(tree) for tree in trees.values()], order.index(source)
            while len(level) > 1:
                first = place - place % 16
                proof += "".join(level[first:place] + level[place + 1:first + 16])
                level, place = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)], place // 16
        assert r.proof_sha256 == digest(proof)


def test_resampling_equals_plain_counts(spark, folder):
    path, rows = folder

    def plain_features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return found, [crc32(" ".join(found[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]

    s = Counter(b for _, text, _ in rows for b in plain_features(text)[1])
    t = Counter(b for r in spark.read.parquet(f"{path}/benchmark.parquet").collect() for b in plain_features(r.text)[1])
    expected, long_enough = {}, 0
    for doc_id, text, _ in rows:
        found, buckets = plain_features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in buckets)
        h = int(digest(f"42:{doc_id}")[:8], 16)
        expected[doc_id] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        long_enough += len(found) >= 20
    able = [d for d, text, _ in rows if len(plain_features(text)[0]) >= 20]
    for rank, doc_id in enumerate(sorted(able, key=lambda d: (-expected[d][2], d))[:5 * long_enough // 100], 1):
        expected[doc_id][3] = rank
    assert long_enough > 40
    assert {r[0]: list(r[1:]) for r in queries.target_sample(spark, path).collect()} == expected


@pytest.mark.parametrize("piece", [1, 7, 40, 1 << 20])
def test_pieces_lose_no_run(monkeypatch, piece):
    text = "Aé b--c   x 12 z\n" * 9 + "end"
    monkeypatch.setattr(importance, "PIECE_BYTES", 1 << 20)
    (n, whole), = importance.features(text)
    monkeypatch.setattr(importance, "PIECE_BYTES", piece)
    parts = list(importance.features(text))
    assert Counter(v for _, found in parts for v in found) == Counter(whole) and sum(k for k, _ in parts) == n

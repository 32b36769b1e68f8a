"""Packing tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from perpscope.llm.tokens import shared_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


@dataclass
class Piece:
    """A run of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room``.

    ``lengths`` are the keys of ``counts`` in ascending order.  Bit ``s`` of
    ``reachable`` says that the lengths seen so far can sum to ``s``; walking
    back over the earlier bit sets gives the count of each length.
    """
    reachable, inside, earlier = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        earlier.append((length, reachable))
        left, run = min(counts[length], room // length), 1
        while left:
            run = min(run, left)
            reachable |= reachable << (run * length)
            left -= run
            run *= 2
        reachable &= inside
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(earlier):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


@dataclass
class Pool:
    """Pieces that wait for a sequence, by length."""

    by_length: dict[int, deque[Piece]] = field(default_factory=dict)
    counts: dict[int, int] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)
    tokens: int = 0

    def add(self, piece: Piece) -> None:
        if (n := len(piece.ids)) not in self.by_length:
            self.by_length[n] = deque()
            self.counts[n] = 0
            insort(self.lengths, n)
        self.by_length[n].append(piece)
        self.counts[n] += 1
        self.tokens += n

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.popleft()
        self.counts[length] -= 1
        if not pieces:
            del self.by_length[length], self.counts[length]
            self.lengths.remove(length)
        self.tokens -= length
        return piece

    def next_sequence(self, capacity: int, slack: int) -> list[Piece]:
        """The longest waiting piece and the others that fill its sequence best.

        If more than ``slack`` tokens stay free although pieces wait, the
        longest of them is cut to fill the rest.
        """
        sequence = [self.take(self.lengths[-1])]
        room = capacity - len(sequence[0].ids)
        for length, n in closest_fill(self.counts, self.lengths, room).items():
            sequence += [self.take(length) for _ in range(n)]
            room -= n * length
        if room > slack and self.lengths:
            whole = self.take(self.lengths[-1])
            sequence.append(Piece(whole.doc_id, whole.start, whole.doc_tokens, whole.ids[:room]))
            self.add(Piece(whole.doc_id, whole.start + room, whole.doc_tokens, whole.ids[room:]))
        return sequence


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   waiting_tokens: int = 2_000_000, slack: int = 4, order: Sequence[Column] = (),
                   result: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda pieces: pieces,
                   schema: str = PIECES) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; ``tokenizer`` is the content of a tokenizer
    file.  Every document ends with ``end_id``, so an empty or null text is
    one token.  Returns one row per piece: its document, ``start`` in that
    document, ``length``, ``doc_tokens`` of the whole document, the sequence,
    the ``offset`` there (gapless from 0) and the token ``ids``.  Repeated
    rows are packed once each; an empty table gives no rows.

    Runs of ``capacity`` tokens fill sequences of their own.  What remains of
    each document waits in a pool of bounded size, from which sequences are
    filled as exactly as the waiting lengths allow.  Each task packs its own
    part of the table in one pass, without a shuffle: only its last sequence
    can stay partly empty, and a lost task is simply run again.

    With ``order``, columns of ``docs``, the table is sorted by them first and
    sequence numbers follow that order: a piece is moved only as far as the
    ``waiting_tokens`` around it reach.

    ``result`` turns a batch of these pieces into rows of ``schema`` in the
    task that packed them, for callers who derive something from the token
    ids and needn't move them.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = shared_encoder(tokenizer), Pool()
        next_id = TaskContext.get().partitionId() << 33
        done: list[tuple[Piece, int, int]] = []
        size = 0

        def put(sequence: list[Piece]) -> None:
            nonlocal next_id, size
            offset = 0
            for piece in sequence:
                done.append((piece, next_id, offset))
                offset += len(piece.ids)
            size += offset
            next_id += 1

        for batch in batches:
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_each(batch.column("text"))):
                ids = np.append(text_ids, np.int32(end_id))
                whole = len(ids) - len(ids) % capacity
                for at in range(0, whole, capacity):
                    put([Piece(doc_id, at, len(ids), ids[at:at + capacity])])
                if whole < len(ids):
                    # A copy, so that a short rest doesn't keep a long document in memory.
                    pool.add(Piece(doc_id, whole, len(ids), ids[whole:].copy()))
                if pool.tokens > waiting_tokens:
                    while pool.tokens > waiting_tokens // 2:
                        put(pool.next_sequence(capacity, slack))
                if size > waiting_tokens:
                    yield result(_piece_batch(done))
                    done, size = [], 0
        while pool.lengths:
            put(pool.next_sequence(capacity, slack))
        yield result(_piece_batch(done))

    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def _piece_batch(done: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
    lengths = np.array([len(p.ids) for p, _, _ in done], np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    ids = np.concatenate([p.ids for p, _, _ in done]) if done else np.array([], np.int32)
    numbers = [[p.doc_id for p, _, _ in done], [p.start for p, _, _ in done], lengths,
               [p.doc_tokens for p, _, _ in done], [s for _, s, _ in done], [o for _, _, o in done]]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(n, pa.int64()) for n in numbers), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

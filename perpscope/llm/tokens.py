"""Encoding texts with a word-level tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 1_500_000
BYTES_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 1_000_000
NEW_WORDS_AT_ONCE = 5_000


class WordEncoder:
    """Token ids of whole texts, from a tokenizer that drops white space.

    Such a tokenizer never joins characters across a space, so a text's ids
    are those of its words in turn and each distinct word is encoded once,
    together with other new words.  Texts are split and their ids put
    together by columns, so only distinct words are looked up one by one.
    ``definition`` is the content of the tokenizer's JSON file, which the
    driver reads once and ships, so executors need no copy of the file.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()
        if self._tokenizer.encode("a b \n", add_special_tokens=False).ids != [*self.encode("a"), *self.encode("b")]:
            raise ValueError("this tokenizer encodes white space; texts can't be encoded word by word")

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or blank text."""
        return next(self.encode_each(pa.array([text], pa.string())))

    def encode_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as views of arrays that neighbours share."""
        parts = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            split = pc.split_pattern(pc.replace_substring(texts[start:end].fill_null(""), "\n", " "), " ")
            words = split.flatten()
            coded = pa.concat_arrays([self._encode_words(words[at:at + WORDS_AT_ONCE])
                                      for at in range(0, len(words), WORDS_AT_ONCE)])
            ids, ends = coded.flatten().to_numpy(), coded.offsets.to_numpy()[split.offsets.to_numpy()].tolist()
            for a, b in zip(ends, ends[1:]):
                yield ids[a:b]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        if len(self._numbers) >= CACHED_WORDS:
            self._forget()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self._numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        if (new := numbers < 0).any():
            numbers[new] = np.arange(new.sum()) + len(self._numbers)
            self._learn(distinct[new].tolist())
        return self._ids.take(pa.array(numbers)).take(coded.indices)

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}   # where the ids of each known word are in _ids
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` as a few texts, whose ids belong to the word in which their characters begin."""
        learnt = [self._ids]
        for at in range(0, len(words), NEW_WORDS_AT_ONCE):
            some = words[at:at + NEW_WORDS_AT_ONCE]
            encoded = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[::2]
            ends = np.searchsorted(begins, np.cumsum([0, *(len(word) + 1 for word in some)]))
            learnt.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(encoded.ids, pa.int32())))
        self._ids = pa.concat_arrays(learnt)
        self._numbers.update(zip(words, range(len(self._numbers), len(self._ids))))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, whose words later tasks find encoded."""
    return WordEncoder(definition)


def tokenizer_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")

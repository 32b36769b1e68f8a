"""Word shingles and their weighted MinHash signatures, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WORDS_AT_ONCE = 400_000
CACHED_WORDS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ALL_BITS = (1 << 64) - 1
_UNIT = 2.0 ** -53


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from evenly spread ones."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Hashes of each run of ``width`` words of many texts."""

    def __init__(self, width: int):
        self.width = width
        self._hashes = _WordHashes()

    def __call__(self, texts: Iterator[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Parts of ``texts``, as how many texts, shingle hashes and the text each is from.

        A text with fewer words is one shingle, and so is one without words.
        """
        words: list[np.ndarray] = []
        size = 0
        for text in texts:
            hashes = np.fromiter(map(self._hashes.__getitem__, (text or "").split()), np.uint64)
            words.append(np.pad(hashes, (0, max(0, self.width - len(hashes)))))
            size += len(words[-1])
            if size > WORDS_AT_ONCE:
                yield self._shingles(words)
                words, size = [], 0
        if words:
            yield self._shingles(words)

    def _shingles(self, words: list[np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        joined = np.concatenate(words)
        count = len(joined) - self.width + 1
        value = np.zeros(count, np.uint64)
        for i in range(self.width):
            value = value * _STEP + joined[i:i + count]
        whole = owner[:count] == owner[self.width - 1:]
        return len(words), mix(value[whole]), owner[:count][whole]


def dart_signatures(elements: np.ndarray, owner: np.ndarray, owners: int, length: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """A signature of ``length`` numbers for each of ``owners`` weighted sets.

    Two signatures agree in a coordinate with the probability of the sets'
    weighted Jaccard similarity.  Darts fall on an element's region, as wide
    as its weight (1 if none is given), at times that only the element's hash
    decides.  Each dart belongs to one coordinate, whose earliest dart is the
    signature.  Only darts up to a time that is likely to fill all
    coordinates are thrown, so a large set throws less than one dart for most
    elements; for sets with a gap left the time is doubled.  An element that
    is given twice throws the same darts and counts once.
    """
    if weights is None:
        top = None
    else:
        # A region wider than 1 is cut into cells that throw their own darts.
        cells = np.maximum(np.ceil(weights), 1).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        top = np.repeat(weights, cells) - cell
        elements, owner = mix(np.repeat(elements, cells) + cell.astype(np.uint64)), np.repeat(owner, cells)
    mass = np.bincount(owner, top, owners)
    until = length * (np.log(length) + 2.5) / np.maximum(mass, 1e-300)
    earliest = np.full(owners * length, np.inf)
    signature = np.zeros(owners * length, np.uint64)
    open_owners = mass > 0
    while open_owners.any():
        alive = np.flatnonzero(open_owners[owner])
        time, limit, n = np.zeros(len(alive)), until[owner[alive]], 0
        while len(alive):
            n += 1
            dart = mix(elements[alive] + np.uint64(n * int(_STEP) & _ALL_BITS))
            time = time - np.log(_uniform(dart))
            soon = time <= limit
            alive, time, limit, dart = alive[soon], time[soon], limit[soon], dart[soon]
            place = mix(dart + _STEP)
            hit = slice(None) if top is None else _uniform(mix(place)) < top[alive]
            slot = (owner[alive] * length + (place % np.uint64(length)).astype(np.int64))[hit]
            np.minimum.at(earliest, slot, time[hit])
            first = earliest[slot] == time[hit]
            signature[slot[first]] = dart[hit][first]
        open_owners = open_owners & np.isinf(earliest.reshape(owners, length)).any(axis=1)
        until = until * 2
    return signature.reshape(owners, length)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One number for each run of ``rows`` coordinates and its position."""
    owners, length = signatures.shape
    runs = signatures.reshape(owners, length // rows, rows)
    keys = np.broadcast_to(np.arange(length // rows, dtype=np.uint64), runs.shape[:2])
    for i in range(rows):
        keys = mix(keys * _STEP + runs[:, :, i])
    return keys.astype(np.int64)

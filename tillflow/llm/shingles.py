"""Word shingles of texts and their MinHash sketches."""

from __future__ import annotations

import numpy as np
import xxhash

BITS = np.uint64(32)
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> BITS)) * FACTOR
    x = (x ^ (x >> BITS)) * FACTOR
    return x ^ (x >> BITS)


class Shingler(dict):
    """Hashed word shingles; remembers the hashes of the words met so far.

    ASCII letters are lower-cased and ASCII white space parts words.
    """

    def __init__(self, words: int):
        super().__init__()
        self.words = words

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, text: str) -> np.ndarray:
        """The sorted distinct shingles; a shorter text is one shingle, one without words has none."""
        words = text.encode("utf-8", "replace").lower().split()
        codes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(self.words, len(codes))
        if not size:
            return codes
        count = len(codes) - size + 1
        shingles = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            shingles = mix(shingles * FACTOR + codes[k:k + count])
        return np.unique(shingles)


class OnePermutationSketch:
    """One-permutation MinHash with optimal densification, cut into bands.

    One hash function deals the shingles out to bins by its top bits, and each
    bin keeps its smallest. An empty bin copies a full one, tried in an order
    that is random but the same for all texts, so equal sets have equal
    sketches and the chance that two bins agree is the sets' similarity.
    """

    def __init__(self, bands: int, rows: int):
        bins = bands * rows
        self.bands, self.rows = bands, rows
        self.edges = (np.arange(bins, dtype=np.float64) * (2.0**64 / bins)).astype(np.uint64)
        rng = np.random.default_rng(20)
        self.donors = np.array([rng.permutation(bins) for _ in range(bins)])

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """One hash per band of sorted, distinct shingles (at least one)."""
        first = np.searchsorted(shingles, self.edges)
        full = first < np.append(first[1:], len(shingles))
        values = shingles[np.minimum(first, len(shingles) - 1)]
        empty = np.flatnonzero(~full)
        if len(empty):
            donors = self.donors[empty]
            values[empty] = values[donors[np.arange(len(empty)), full[donors].argmax(axis=1)]]
        table = values.reshape(self.bands, self.rows)
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            hashes = mix(hashes * FACTOR + table[:, k])
        return hashes

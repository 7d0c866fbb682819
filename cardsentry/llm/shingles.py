"""Word-shingle sets as sorted 64-bit hashes, and their one-permutation MinHash."""

from __future__ import annotations

import numpy as np
import xxhash

_MEMO_LIMIT = 1 << 19


class WordHashes(dict):
    """Memo of word hashes; it is emptied when full, which costs time only."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, memo: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    width = min(width, n)
    hashes = np.fromiter(map(memo.__getitem__, words), np.uint64, n)
    mixed = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n - width + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


class OnePermutation:
    """One-permutation MinHash with optimal densification, cut into bands.

    The hash range is cut into equal bins and each bin keeps its smallest
    hash. An empty bin borrows from the first filled bin of its own random
    order, the same order for every set, so equal sets agree everywhere and
    borrowed values match with the probability of the sets' similarity.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.bins = bands * rows
        edges = [(i << 64) // self.bins for i in range(self.bins)]
        self.edges = np.array(edges, np.uint64)
        rng = np.random.default_rng(20240229)
        self.orders = np.argsort(rng.random((self.bins, self.bins)), axis=1)

    def bands_of(self, hashes: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band of a non-empty sorted set."""
        at = np.searchsorted(hashes, self.edges)
        ends = np.append(at[1:], len(hashes))
        filled = at < ends
        low = hashes[np.minimum(at, len(hashes) - 1)]
        if not filled.all():
            empty = np.flatnonzero(~filled)
            orders = self.orders[empty]
            low[empty] = low[orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]]
        table = low.reshape(self.bands, self.rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for i in range(self.rows):
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + table[:, i]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (keys ^ (keys >> np.uint64(32))).view(np.int64)

"""A minimal perfect hash of a set of 64-bit keys: each gets a place of its own from 0 to n - 1.

Keys that are alone at their hash in a first bit array have found their place; the others go on to a
smaller array, until none is left. A key's place is the number of set bits before its own, so the whole
takes about four bits a key. Keys outside the set get some place too, or none, so whoever looks up
must compare the key kept there.
"""

from __future__ import annotations

import numpy as np

from proxima.llm.hashing import mix


class PerfectHash:
    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        """words: the bits of all levels, sizes: how many bits each level has."""
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of different keys."""
        levels, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = _hashes(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels), np.array(sizes, np.int64))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for some of those outside the set."""
        found, rest, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = first + (_hashes(keys[rest], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[hit]] = (self.before[at >> 6] + below)[hit]
            rest, first = rest[~hit], first + size
        return found


def _hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64))

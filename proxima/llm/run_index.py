"""A run-length index of a block of byte strings: which of their windows repeat in the block.

The block's Burrows-Wheeler transform falls into few runs when its strings resemble each other.
Match lengths are measured only at the ends of runs, the samples. Inside a run a suffix and its
neighbour have the same byte before them, so the match of the next longer suffix is one byte
longer; streaming over the text from left to right and lowering the last sample by one for each
byte therefore gives the matching statistics of every position.
"""

from __future__ import annotations

import numpy as np


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys and each key's rank; equal keys have equal ranks."""
    order = np.argsort(keys)
    sorted_ = keys[order]
    steps = np.zeros(len(keys), bool)
    steps[1:] = sorted_[1:] != sorted_[:-1]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(steps, dtype=np.int32)
    return order, ranks


def matching_statistics(symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each symbol, how long a match starts there with what starts anywhere else. symbols: the
    bytes plus one, with a 0 after each string; starts: where the strings begin; depth: the length
    of the longest string. Equal ranges within strings are found; a length past the end of the
    symbol's own string means nothing more."""
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(6, np.int64)])
    first = np.zeros(n, np.int64)
    for i in range(6):
        first = first * 257 + padded[i : i + n]
    order, ranks = _dense(first)
    levels, length = [(6, ranks)], 6
    while length < depth and ranks[order[-1]] < n - 1:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = ranks[length:] + 1
        order, ranks = _dense(ranks.astype(np.int64) * (n + 1) + after)
        length *= 2
        levels.append((length, ranks))
    before = np.empty(n, np.int64)
    before[1:] = symbols[:-1]
    before[starts] = 257 + np.arange(len(starts))
    transform = before[order]
    ends = np.flatnonzero(transform[1:] != transform[:-1])
    a, b = order[ends], order[ends + 1]
    match = np.zeros(len(ends), np.int64)
    for length, ranks in [*reversed(levels), *[(1, padded)] * 5]:
        inside = np.maximum(a, b) + match < n
        left, right = np.where(inside, a + match, 0), np.where(inside, b + match, 0)
        match += np.where(inside & (ranks[left] == ranks[right]), length, 0)
    reach = np.arange(n)
    np.maximum.at(reach, a, a + match)
    np.maximum.at(reach, b, b + match)
    # The first byte of a string is always a sample, so none holds beyond its own string.
    line = np.zeros(n, np.int64)
    line[starts] = n + 2 * levels[-1][0]
    base = np.cumsum(line)
    return np.maximum.accumulate(base + reach) - base - np.arange(n)


def repeated_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts, in data, of the windows of width bytes that lie in one string and start elsewhere
    too."""
    lengths = np.diff(offsets)
    string = np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.zeros(len(data) + len(lengths), np.int64)
    symbols[np.arange(len(data)) + string] = data.astype(np.int64) + 1
    found = matching_statistics(symbols, offsets[:-1] + np.arange(len(lengths)), int(lengths.max(initial=1)))
    left = offsets[1:][string] - np.arange(len(data))
    return np.flatnonzero((found[np.arange(len(data)) + string] >= width) & (left >= width))

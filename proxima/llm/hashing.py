"""Vectorised hashing of texts, words and windows of either, for use inside Arrow tasks.

A hash of a range is a polynomial in a fixed odd base modulo 2**64, taken from prefix sums and
divided by the power of its start, so equal ranges hash alike wherever they stand. All functions
work on pieces of a batch of about PIECE bytes, which bounds a task's memory; only a single text
longer than that makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the column's bytes and the rows' offsets in them; a null is an
    empty text."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) else b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row), whole[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
            row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Ranges:
    """Hashes of ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(_powers[0]) <= n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(max(n, PIECE) + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers[0][:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of so many values, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * _powers[1][:n])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the words' offsets by text. Words are maximal runs of
    bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = (data == 32) | ((data - np.uint8(9)) < 5)
    inside = ~gap
    first = inside[:-1].copy()
    first[1:] &= gap[:-2]
    last = inside[:-1] & gap[1:]
    edges = offsets[1:-1]
    first[edges[edges < len(data)]] = inside[edges[edges < len(data)]]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the words' offsets by text."""
    starts, ends, bounds = word_spans(data, offsets)
    return Ranges(byte_values(data)).of(starts, ends), bounds


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window, by its start."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's long."""
    return pa.array(x.view(np.int64))

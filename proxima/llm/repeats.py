"""Finding the places of documents where a window of fixed width can repeat, without moving every
window.

A window is so many units (words or bytes) of one document. In each window the k-gram with the
least hash is its anchor. Equal windows have equal anchors at the same offset, so only windows
whose anchor occurs twice can repeat. Consecutive windows with one anchor occurrence form a span,
and one row is kept for each span instead of one for each window: about 2 rows per window width.
Spans of copied passages are equal as a whole and collapse into one; only the spans that share an
anchor but differ need their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.hashing import Ranges, byte_values, pieces, signed, sliding_minimum, word_hashes
from proxima.llm.work import noted, remove, stored

#: Values and text bounds of a piece.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """width units a window (512 more than gram at most); anchors are grams of so many units."""

    units: Units
    width: int
    gram: int


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


words_of: Units = word_hashes


def _valid(bounds: np.ndarray, width: int, n: int) -> np.ndarray:
    """Starts of the windows that lie in one text."""
    lengths = np.maximum(np.diff(bounds) - width + 1, 0)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = bounds[:-1] - (np.cumsum(lengths) - lengths)
    return np.arange(total) + np.repeat(shift, lengths)


def _spans(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            values, bounds = windows.units(data, offsets)
            starts = _valid(bounds, windows.width, len(values))
            if not len(starts):
                continue
            ranges = Ranges(values)
            grams = ranges.windows(windows.gram)
            low = np.uint64((1 << len(grams).bit_length()) - 1)
            keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            at = (sliding_minimum(keys, windows.width - windows.gram + 1)[starts] & low).astype(np.int64)
            new = np.ones(len(starts), bool)
            new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
            heads = np.flatnonzero(new)
            counts = np.diff(np.append(heads, len(starts)))
            first = starts[heads]
            doc = np.searchsorted(bounds, first, "right") - 1
            mark = batch.column("mark").to_numpy()[doc]
            yield pa.RecordBatch.from_arrays(
                [
                    signed(grams[at[heads]]),
                    signed(ranges.of(first, first + counts - 1 + windows.width)),
                    pa.array(batch.column("id").to_numpy()[doc]),
                    pa.array((mark << 40) | ((first - bounds[doc]) << 9) | (counts - 1)),
                ],
                ["anchor", "span", "id", "spot"],
            )

    return run


def mark_of(spot: Column) -> Column:
    return F.shiftrightunsigned(spot, 40)


def start_of(spot: Column) -> Column:
    return F.shiftright(spot, 9).bitwiseAND(F.lit((1 << 31) - 1))


def count_of(spot: Column) -> Column:
    return spot.bitwiseAND(F.lit(511)) + 1


def repeated_spans(texts: DataFrame, windows: Windows) -> DataFrame:
    """(anchor, span, id, spot) of every span whose anchor occurs more than once."""
    with noted() as folders:
        every = stored(texts.mapInArrow(_spans(windows), "anchor long, span long, id long, spot long"), "spans")
        # Stored first, so that the join gets an exchange of its own, which Spark can split at a hot anchor.
        again = stored(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    found = stored(every.join(again, "anchor", "left_semi"), "repeated-spans")
    remove(texts.sparkSession, folders)
    return found


def variants(spans: DataFrame) -> DataFrame:
    """(anchor, span, n, lowest id, first place, n_spans) of each different span, where n_spans
    counts the different spans of its anchor."""
    kinds = spans.groupBy("anchor", "span").agg(
        F.count("*").alias("n"), F.min("id").alias("lowest"), F.min(F.struct("id", "spot")).alias("place")
    )
    kinds = stored(kinds, "span-kinds")
    several = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n_spans")), "anchor-kinds")
    return kinds.join(several, "anchor")


def with_places(texts: DataFrame, places: DataFrame, what: list[str]) -> DataFrame:
    """(text, places) of the documents that hold the given places(id, spot, ...). One document's
    places are at most as many as its words."""
    by_doc = places.groupBy("id", mark_of(F.col("spot")).alias("mark")).agg(
        F.collect_list(F.struct("spot", *what)).alias("places")
    )
    return texts.dropDuplicates(["id", "mark"]).join(stored(by_doc, "places"), ["id", "mark"]).select("text", "places")


def _window_hashes(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            values, bounds = windows.units(data, offsets)
            hashes = Ranges(values).windows(windows.width)
            places = batch.column("places")
            rows = places.flatten()
            spot = rows.field("spot").to_numpy()
            doc = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            counts = (spot & 511) + 1
            first = bounds[doc] + ((spot >> 9) & ((1 << 31) - 1))
            which = np.repeat(np.arange(len(spot)), counts)
            step = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
            keep = pa.array(which)
            yield pa.RecordBatch.from_arrays(
                [rows.field(c).take(keep) for c in ("anchor", "span", "lowest")]
                + [pa.array(step.astype(np.int32)), signed(hashes[first[which] + step])],
                ["anchor", "span", "lowest", "step", "window"],
            )

    return run


def window_rows(texts: DataFrame, places: DataFrame, windows: Windows) -> DataFrame:
    """(anchor, span, lowest, step, window): the hash of each window of the given spans."""
    found = with_places(texts, places, ["anchor", "span", "lowest"])
    return found.mapInArrow(_window_hashes(windows), "anchor long, span long, lowest long, step int, window long")


def removals(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """texts with the (first, last) units to remove, from ranges(id, mark, first, last); the last
    is not removed any more. Documents without any have a null array."""
    by_doc = ranges.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    return texts.join(stored(by_doc, "removals"), ["id", "mark"], "left")


def covered(cuts: pa.Array, bounds: np.ndarray, n: int) -> np.ndarray:
    """Which of n units lie in a cut of their text."""
    rows = cuts.flatten()
    doc = np.repeat(np.arange(len(cuts)), np.nan_to_num(cuts.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, bounds[doc] + rows.field("first").to_numpy(), 1)
    np.add.at(steps, bounds[doc] + rows.field("last").to_numpy(), -1)
    return np.cumsum(steps)[:n] > 0

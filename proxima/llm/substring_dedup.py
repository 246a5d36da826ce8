"""Removal of long byte strings that occur more than once, by a run-length index."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.llm import repeats
from proxima.llm.hashing import pieces
from proxima.llm.repeats import covered
from proxima.llm.run_index import repeated_windows
from proxima.llm.work import numbered, stored

#: Bytes of the strings that one index is built over.
BLOCK = 1 << 19
#: Different spans of one anchor that one index can hold in a task's memory (about 3 MB of strings);
#: the windows of larger groups are counted.
GROUP = 4000


def _strings(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            places = batch.column("places")
            rows = places.flatten()
            spot = rows.field("spot").to_numpy()
            doc = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            first = offsets[doc] + ((spot >> 9) & ((1 << 31) - 1))
            last = first + (spot & 511) + width
            raw = data.tobytes()
            strings = pa.array([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.field("anchor"), rows.field("span"), rows.field("n"), strings], ["anchor", "span", "n", "string"]
            )

    return run


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of anchor, cut where an anchor ends and BLOCK bytes are reached."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        sizes = np.cumsum(pc.binary_length(batch.column("string")).to_numpy())
        ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if held and len(anchors) and held[-1].column("anchor")[-1].as_py() != anchors[0]:
            ends = np.insert(ends, 0, 0)
        row = 0
        for end in ends:
            if size + (sizes[end - 1] if end else 0) - (sizes[row - 1] if row else 0) >= BLOCK:
                yield pa.Table.from_batches([*held, batch.slice(row, end - row)])
                held, size, row = [], 0, end
        if row < len(batch):
            held.append(batch.slice(row))
            size += int(sizes[-1] - (sizes[row - 1] if row else 0))
    if held:
        yield pa.Table.from_batches(held)


def _indexed(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            strings = block.column("string").combine_chunks()
            offsets = np.concatenate([[0], np.cumsum(pc.binary_length(strings).to_numpy())]).astype(np.int64)
            data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
            at = repeated_windows(data, offsets, width)
            string = np.searchsorted(offsets, at, "right") - 1
            keep = pa.array(string)
            once = block.column("n").to_numpy()[string] == 1
            found = pa.RecordBatch.from_arrays(
                [block.column(c).combine_chunks().take(keep) for c in ("anchor", "span")]
                + [pa.array((at - offsets[string]).astype(np.int32))],
                ["anchor", "span", "step"],
            )
            yield found.filter(pa.array(once))

    return run


def repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """(id, mark, text, doc_id) of the documents with `cuts`, the ranges of bytes covered by a string of width
    bytes that also starts anywhere else, in the same document or another. id is the number of the row, so
    rows whose doc_id is null or repeated have cuts of their own.

    Strings whose anchor occurs once cannot repeat. Spans that occur twice or more repeat as a
    whole. The rest, spans that share an anchor but differ, are grouped by anchor, and a run-length
    index of each block of groups finds their repeated strings. A group too large for one block is
    not indexed; its strings' hashes are counted in Spark instead, with the same result. Null and
    empty texts and those below width bytes have no cuts; repeated rows are copies of each other.
    """
    rows, number = numbered(docs.select("doc_id", "text"))
    rows = rows.select(F.col(number).alias("id"), F.lit(0).cast("long").alias("mark"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long"))
    windows = repeats.Windows(repeats.bytes_of, width, min(32, width))
    spans = repeats.repeated_spans(rows, windows)
    kinds = repeats.variants(spans)
    spot = F.col("spot")
    start, mark = repeats.start_of(spot), repeats.mark_of(spot).alias("mark")
    whole = spans.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select(
        "id", mark, start.alias("first"), (start + repeats.count_of(spot) + (width - 1)).alias("last")
    )
    unlike = kinds.where("n_spans > 1").select("anchor", "span", "n", "lowest", "n_spans", "place.id", "place.spot")
    indexed = (
        repeats.with_places(rows, unlike.where(F.col("n_spans") <= GROUP), ["anchor", "span", "n"])
        .mapInArrow(_strings(width), "anchor long, span long, n long, string binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_indexed(width), "anchor long, span long, step int")
    )
    counted = stored(repeats.window_rows(rows, unlike.where(F.col("n_spans") > GROUP), windows), "windows")
    twice = stored(counted.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "twice")
    steps = indexed.unionByName(counted.join(twice, "window", "left_semi").select("anchor", "span", "step"))
    steps = steps.groupBy("anchor", "span").agg(F.collect_list("step").alias("steps"))
    single = (
        unlike.where("n = 1")
        .join(steps, ["anchor", "span"])
        .select("id", mark, start.alias("start"), F.explode("steps").alias("step"))
        .select("id", "mark", (F.col("start") + F.col("step")).alias("first"), (F.col("start") + F.col("step") + width).alias("last"))
    )
    return repeats.removals(rows, whole.unionByName(single))


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches):
        gone = covered(batch.column("cuts"), offsets, len(data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = gone[edges]
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens)]
        removed, runs = (x[offsets[1:]] - x[offsets[:-1]] for x in sums)
        left = data[~gone].tobytes()
        ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array(removed),
                pa.array(runs),
                pa.array([left[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): the bytes that stay, and how many runs of bytes
    went."""
    return repeated_bytes(docs, width).mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

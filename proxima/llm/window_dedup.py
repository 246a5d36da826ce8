"""Removal of passages that an earlier document already holds, by Rabin-Karp window hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.llm import repeats
from proxima.llm.hashing import pieces, word_spans
from proxima.llm.repeats import covered
from proxima.llm.work import doc_id, texts


def repeated_words(docs: DataFrame, width: int = 50) -> DataFrame:
    """texts() of the documents with `cuts`, the ranges of words covered by a window of width words
    that also starts in a document with a smaller doc_id.

    Spark counts the window hashes: of each different span it keeps the smallest doc_id, so a
    later document that holds the span loses it whole; only where spans of one anchor differ are
    the hashes of their single windows grouped. Both are aggregates that combine before the
    shuffle, however many copies there are. Documents with fewer words, null or empty texts have
    no cuts, a null doc_id counts as the smallest, and rows that share a doc_id leave each other
    alone.
    """
    rows = texts(docs)
    windows = repeats.Windows(repeats.words_of, width, max(1, width // 5))
    spans = repeats.repeated_spans(rows, windows)
    kinds = repeats.variants(spans)
    first = F.col("lowest")
    start, count = repeats.start_of(F.col("spot")), repeats.count_of(F.col("spot"))
    held = spans.join(kinds.select("anchor", "span", "lowest"), ["anchor", "span"])
    whole = held.where(F.col("id") > first).select(
        "id", repeats.mark_of(F.col("spot")).alias("mark"), start.alias("first"), (start + count + (width - 1)).alias("last")
    )
    unlike = kinds.where("n_spans > 1").select("anchor", "span", "lowest", "place.id", "place.spot")
    each = repeats.stored(repeats.window_rows(rows, unlike, windows), "windows")
    earliest = each.groupBy("window").agg(F.min("lowest").alias("earliest"), F.max("lowest").alias("latest"))
    known = each.join(earliest.where("earliest < latest"), "window").where(F.col("earliest") < first)
    steps = known.groupBy("anchor", "span").agg(F.collect_set("step").alias("steps"))
    single = (
        held.where(F.col("id") == first)
        .join(steps, ["anchor", "span"])
        .select("id", "spot", F.explode("steps").alias("step"))
        .select(
            "id",
            repeats.mark_of(F.col("spot")).alias("mark"),
            (start + F.col("step")).alias("first"),
            (start + F.col("step") + width).alias("last"),
        )
    )
    return repeats.removals(rows, whole.unionByName(single))


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches):
        starts, ends, bounds = word_spans(data, offsets)
        gone = covered(batch.column("cuts"), bounds, len(starts))
        before = np.concatenate([[0], np.cumsum(gone)])
        texts_, removed = [], before[bounds[1:]] - before[bounds[:-1]]
        raw = data.tobytes()
        for i in range(len(batch)):
            words = raw[offsets[i] : offsets[i + 1]].split()
            if removed[i]:
                words = [w for w, cut in zip(words, gone[bounds[i] : bounds[i + 1]]) if not cut]
            texts_.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(texts_, pa.binary())],
            ["id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the words that stay, joined by single spaces, as UTF-8."""
    found = repeated_words(docs, width)
    kept = found.mapInArrow(_kept, "id long, n_words long, n_removed long, kept binary")
    return kept.select(doc_id(), "n_words", "n_removed", "kept")

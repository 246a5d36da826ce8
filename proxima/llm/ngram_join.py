"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join follows prefix filtering: with every set in one order, rarest n-grams first, two similar
sets must share one of their first few members. Only these prefixes are indexed. Length, positional
and suffix filters discard most of the pairs that meet there, and each remaining pair is verified
once against the whole sets.

A group of similar documents would meet in all its pairs. Documents with equal sets are therefore
joined as one, each first meets only the most central document of an n-gram, and the other pairs are
tried only between documents that these links leave unconnected. This loses no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.hashing import Ranges, byte_values, lower_ascii, pieces, signed, word_spans
from proxima.llm.work import doc_id, noted, remove, stored, texts
from proxima.operators.graph import component_roots

#: Counters of the table that orders n-grams by frequency. Its size is fixed; a frequent n-gram
#: stands out in it at any corpus size.
COUNTERS = 1 << 20
#: Parts that a set is divided into for the suffix filter.
PARTS = 64


def ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of lower-cased words and their text. Texts of fewer words have one,
    the whole sequence."""
    starts, ends, bounds = word_spans(data, offsets)
    words = Ranges(Ranges(byte_values(lower_ascii(data))).of(starts, ends))
    counts = np.diff(bounds)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), grams)
    first = np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams) + bounds[text]
    return words.of(first, np.minimum(first + n, bounds[text + 1])), text


def _counts(n: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, data, offsets in pieces(batches):
            grams, _ = ngrams(data, offsets, n)
            total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    return run


def _frequencies(rows: DataFrame, n: int) -> np.ndarray:
    """A coarse logarithm of the frequency of the n-grams of each counter."""
    found = rows.select("text").mapInArrow(_counts(n), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[table.column("counter").to_numpy()] = np.log2(table.column("n").to_numpy()) * 4
    return levels


def _ordered(data: np.ndarray, offsets: np.ndarray, n: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as keys, rarest first, and their offsets by text."""
    grams, text = ngrams(data, offsets, n)
    level = levels[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    keys = (level << np.uint64(55)) | (grams >> np.uint64(9))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[new], text[new]
    return keys, np.searchsorted(text, np.arange(len(offsets)))


def _prefixes(n: int, percent: int, levels: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            keys, bounds = _ordered(data, offsets, n, levels)
            sizes = np.diff(bounds)
            whole = Ranges(keys)
            prefix = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
            text = np.repeat(np.arange(len(sizes)), sizes)
            parts = np.bincount(text * PARTS + (keys % np.uint64(PARTS)).astype(np.int64), minlength=len(sizes) * PARTS)
            ends = np.concatenate([[0], np.cumsum(prefix)])
            at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], prefix)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("mark"),
                    pa.array(sizes),
                    signed(whole.of(bounds[:-1], bounds[1:]) if len(keys) else np.zeros(len(sizes), np.uint64)),
                    signed(Ranges(keys * keys + np.uint64(1)).of(bounds[:-1], bounds[1:]) if len(keys) else np.zeros(len(sizes), np.uint64)),
                    pa.ListArray.from_arrays(np.arange(0, len(parts) + 1, PARTS, dtype=np.int32), parts.astype(np.int32)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), signed(keys[at])),
                ],
                ["id", "mark", "size", "set", "set2", "parts", "prefix"],
            )

    return run


def _sets(n: int, levels: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            keys, bounds = _ordered(data, offsets, n, levels)
            grams = pa.ListArray.from_arrays(bounds.astype(np.int32), signed(keys))
            yield pa.RecordBatch.from_arrays([batch.column("id"), grams], ["id", "grams"])

    return run


def _least_shared(percent: int, a: Column, b: Column) -> Column:
    """Members that sets of these sizes must share: shared / union >= percent / 100."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))


def _may_match(percent: int) -> Column:
    """Length and positional filter for a and b meeting at places a_at and b_at of their prefixes."""
    a, b = F.col("a_size"), F.col("b_size")
    left = F.least(a - F.col("a_at"), b - F.col("b_at"))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (left >= _least_shared(percent, a, b))


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("gram", *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c != "gram"])


def _pairs(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs that pass the suffix filter: the parts of two similar sets overlap enough."""
    pairs = met.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
    for side in ("a", "b"):
        own = sets.select(F.col("id").alias(side), F.col("parts").alias(f"{side}_parts"), F.col("size").alias(f"{side}_size"))
        pairs = pairs.join(own, side)
    shared = F.aggregate(F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    return pairs.where(shared >= _least_shared(percent, F.col("a_size"), F.col("b_size"))).select("a", "b")


def _similar(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_grams"), batch.column("b_grams")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The pairs that are similar, judged by whole sets; only their documents are read again."""
    with noted() as used:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        needed = stored(sets.select("id", "mark").join(ids, "id"), "pair-documents")
        texts_ = rows.join(needed, ["id", "mark"], "left_semi").dropDuplicates(["id", "mark"])
        grams = stored(texts_.mapInArrow(_sets(n, levels), "id long, grams array<long>"), "pair-sets")
    for side in ("a", "b"):
        pairs = pairs.join(grams.select(F.col("id").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    links = stored(pairs.mapInArrow(_similar(percent), "a long, b long"), "links")
    remove(rows.sparkSession, used)
    return links


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document: the size of its set of n-grams of
    lower-cased words, and the smallest doc_id that links of percent % similarity or more reach.

    A text of fewer than n words has its whole sequence as its only member. Null and empty texts
    have an empty set and link with nothing. Rows that share a doc_id count as one document's
    versions and keep that doc_id's component.
    """
    with noted() as used:
        found = _groups(texts(docs), n, percent)
    found = stored(found, "near-duplicate-groups")
    remove(docs.sparkSession, used)
    return found


def _groups(rows: DataFrame, n: int, percent: int) -> DataFrame:
    levels = _frequencies(rows, n)
    schema = "id long, mark long, size long, set long, set2 long, parts array<int>, prefix array<long>"
    every = stored(rows.mapInArrow(_prefixes(n, percent, levels), schema), "prefixes")
    same = ["set", "set2", "size"]
    sets = stored(
        every.where("size > 0").groupBy(*same).agg(F.min(F.struct("id", "mark", "parts", "prefix")).alias("first"))
        .select(*same, "first.*"),
        "distinct-sets",
    )
    index = sets.select("id", "size", F.posexplode("prefix").alias("at", "gram"))
    common = stored(index.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "common-ngrams")
    index = stored(index.join(common, "gram"), "ngram-index")
    centre = stored(index.groupBy("gram").agg(F.min(F.struct("at", "id", "size")).alias("c")).select("gram", "c.*"), "centres")
    met = _side(index, "a").join(_side(centre, "b"), "gram").where(F.col("a_id") != F.col("b_id")).where(_may_match(percent))
    tried = stored(_pairs(met, sets, percent), "centre-pairs")
    links = _verified(tried, sets, rows, n, percent, levels)

    group = F.coalesce(F.col("root"), F.col("id"))
    grouped = index.join(stored(component_roots(links), "roots"), "id", "left").withColumn("root", group)
    per_group = stored(grouped.groupBy("gram", "root").agg(F.count("*").alias("n")), "ngram-groups")
    main = per_group.groupBy("gram").agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("groups"))
    main = stored(main.where("groups > 1").select("gram", F.col("m.root").alias("main")), "main-groups")
    split = stored(grouped.join(main, "gram"), "split-ngrams")
    other = _side(split.where("root != main").drop("main"), "a")
    rest = other.join(_side(split, "b"), "gram").where(
        (F.col("a_root") != F.col("b_root"))
        & ((F.col("b_root") == F.col("b_main")) | (F.col("a_id") < F.col("b_id")))
        & _may_match(percent)
    )
    rest = stored(_pairs(rest, sets, percent).join(tried, ["a", "b"], "left_anti"), "other-pairs")
    links = links.unionByName(_verified(rest, sets, rows, n, percent, levels))

    copies = every.where("size > 0").join(sets.select(*same, F.col("id").alias("b")), same)
    linked = links.unionByName(copies.where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b").distinct())
    roots = stored(component_roots(linked), "components")
    return every.join(roots, "id", "left").withColumn("id2", group).select(
        doc_id(), F.col("size").alias("n_shingles"), F.when(F.col("id2") != -(2**63), F.col("id2")).alias("component_id")
    )

"""Audit of how the sources of a language differ in their words.

Each source's smoothed word shares are held against those of the other sources of its language, and
against the language as a whole. All arithmetic is in whole numbers, so results repeat exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxima.llm.hashing import pieces
from proxima.llm.work import stored

#: Parts of a whole that shares are given in, and what is added to each count before.
WHOLE, ADDED = 1_000_000_000, 5
#: Bytes of text that are counted together before Spark adds up the counts.
TEXT = 4 << 20
#: Terms and left-hand sources that one task compares at once.
TERMS, SOURCES = 1024, 256

#: What each byte of a text counts as: A-Z in lower case; all ASCII but letters parts terms.
_BYTES = np.full(256, 32, np.uint8)
_BYTES[0x61:0x7B] = _BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
_BYTES[0x80:] = np.arange(0x80, 0x100)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches, size=TEXT):
        plain = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(_BYTES[data]))
        split = pc.ascii_split_whitespace(plain)
        coded = split.flatten().dictionary_encode()
        terms = coded.dictionary
        doc = np.repeat(np.arange(len(batch)), np.diff(split.offsets.to_numpy()))
        in_doc, n = np.unique(doc * len(terms) + coded.indices.to_numpy(), return_counts=True)
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        doc, term = np.divmod(in_doc, max(1, len(terms)))
        each, place, n_docs = np.unique(group[doc] * len(terms) + term, return_inverse=True, return_counts=True)
        group, term = np.divmod(each, max(1, len(terms)))
        lang, source = np.divmod(group, max(1, len(sources.dictionary)))
        found = pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(lang)),
                sources.dictionary.take(pa.array(source)),
                terms.take(pa.array(term)).cast(pa.string()),
                pa.array(np.bincount(place, n, len(each)).astype(np.int64)),
                pa.array(n_docs),
            ],
            ["lang", "source", "term", "n", "n_docs"],
        )
        yield found.filter(pc.not_equal(found.column("term"), ""))


def skyband(n: np.ndarray, n_lang: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than k others dominate. One dominates another if it has no lower
    count in the group, no higher count in the language and an earlier place in `order`: then it
    certainly ranks before the other."""
    # Whatever dominates a term comes before it, and k of those that do are in the skyband too.
    sweep = np.lexsort((order, n_lang, -n))
    kept = np.zeros(0, np.int64)
    for at in range(0, len(sweep), 256):
        some = sweep[at : at + 256]
        above = np.concatenate([kept, some])
        less = (n_lang[above] <= n_lang[some, None]) & (order[above] < order[some, None])
        less[:, len(kept) :] &= np.tri(len(some), k=-1, dtype=bool)
        kept = np.concatenate([kept, some[less.sum(axis=1) < k]])
    return kept


def _skybands(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (rows if best is None else pa.concat_tables([best, rows])).sort_by("item")
            # Arrow sorts text by its bytes, so a row's number is the order of its term.
            groups = pd.factorize(pd.MultiIndex.from_arrays([rows["lang"].to_pandas(), rows["source"].to_pandas()]))[0]
            n, n_lang = rows["n"].to_numpy(), rows["n_lang"].to_numpy()
            by_group = np.argsort(groups, kind="stable")
            ends = np.flatnonzero(np.diff(groups[by_group])) + 1
            kept = [some[skyband(n[some], n_lang[some], some, k)] for some in np.split(by_group, ends) if len(some)]
            best = rows.take(pa.array(np.concatenate(kept))) if kept else rows
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return run


def _distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over some terms of how far the shares of some sources are from those of every source."""
    of_group = rows[rows["term"].isna()].reset_index(drop=True)
    of_term = rows[rows["term"].notna()]
    terms, names = pd.factorize(of_term["term"])
    shares = np.repeat(of_group["share"].to_numpy()[:, None], len(names), axis=1)
    shares[pd.Index(of_group["source"]).get_indexer(of_term["source"]), terms] = of_term["share"]
    left = np.flatnonzero(of_group["chunk_of"] == key[2])
    sums = [np.abs(shares - shares[i]).sum(axis=1) for i in left]
    source = of_group["source"].to_numpy()
    found = pd.DataFrame(
        {
            "lang": key[0],
            "source": np.repeat(source[left], len(source)),
            "item": np.tile(source, len(left)),
            "value": np.concatenate(sums) if sums else np.zeros(0, np.int64),
        }
    )
    return found[found["source"] != found["item"]]


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    whole = lambda x: x.cast("decimal(27,0)")
    parts = whole(n + ADDED) * F.lit(WHOLE).cast("decimal(10,0)")
    # A long holds the quotient, though not always what is divided.
    return F.call_function("div", parts, whole(total + n_terms * ADDED)) + 1


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every combination of language and source in docs.

    Terms are runs of letters, of which all characters beyond ASCII are some; only A-Z are taken in
    lower case. A language keeps the terms that at least min_docs of its documents hold. A term's
    share is 1 + floor(10**9 * (count + 5) / (total + 5 * terms)).

    part 'pair' lists every other source of the language by the summed difference of all shares.
    part 'term' lists up to `top` terms whose share is furthest above the language's. Ranks start at 1,
    the largest value first, ties in binary order of the item.

    Nulls in text, lang and source count as ''. Empty texts have no terms, and their source is listed all
    the same: without any kept term its pairs have value 0. Repeated rows count each time, a text of
    any length counts whole, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = rows.mapInArrow(_counts, "lang string, source string, term string, n long, n_docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    in_lang = Window.partitionBy("lang", "term")
    counts = counts.withColumn("n_lang", F.sum("n").over(in_lang)).withColumn("n_docs", F.sum("n_docs").over(in_lang))
    kept = stored(counts.where(F.col("n_docs") >= min_docs).drop("n_docs"), "kept-terms")

    langs = kept.groupBy("lang", "term").agg(F.max("n_lang").alias("n")).groupBy("lang")
    langs = langs.agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    chunks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES)
    groups = stored(groups.withColumn("n_chunks", chunks).withColumn("n_blocks", F.greatest(F.ceil(F.col("n_terms") / TERMS), F.lit(1))), "groups")

    total, n_terms = F.col("total"), F.col("n_terms")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), total, n_terms))
    chunk = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk")
    none = F.lit(None)
    of_terms = shares.select(
        "lang", F.pmod(F.xxhash64("term"), "n_blocks").alias("block"), chunk, "source", "term", "share", none.cast("long").alias("chunk_of")
    )
    of_groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "lang", F.col("block").cast("long"), chunk, "source", none.cast("string").alias("term"),
        F.when(n_terms > 0, _share(F.lit(0), total, n_terms)).otherwise(0).alias("share"), F.pmod(F.xxhash64("source"), "n_chunks").alias("chunk_of"),
    )
    pairs = of_terms.unionByName(of_groups).groupBy("lang", "block", "chunk").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = shares.withColumn("value", F.col("share") - _share(F.col("n_lang"), F.col("lang_total"), n_terms)).where("value > 0")
    above = above.select("lang", "source", F.col("term").alias("item"), "value", "n", "n_lang")
    terms = above.mapInArrow(_skybands(top), above.schema).select("lang", "source", "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, found: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", terms).where(F.col("rank") <= top))

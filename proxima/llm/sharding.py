"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.work import stored

#: Hash bits that one pass looks at.
BITS = 16
HASH_BITS = 128


def _prefix(length: int | Column) -> Column:
    """The first bits of a row's hash, as text."""
    bits = F.concat(*[F.lpad(F.bin(c), 64, "0") for c in ("hash", "tie")])
    return F.substring(bits, F.lit(1), F.lit(length) if isinstance(length, int) else length)


def shard_documents(docs: DataFrame, max_bytes: int = 1 << 28) -> DataFrame:
    """(doc_id, n_bytes, shard) of every document; a shard is named by its hash prefix.

    All documents start in one bucket. A bucket over max_bytes of text splits on its next hash bit,
    and only such buckets split, so the prefixes of the result are the directory. Sizes are sums by
    prefix, BITS levels a pass, and a further pass takes only what is still too large. A document
    larger than max_bytes ends up in a shard of its own. Rows with one doc_id share the first 64
    bits and are then told apart by 64 bits of their place in the input, so even a doc_id that a
    third of all rows have gets split. Null texts have 0 bytes; a null doc_id is a key like others.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length(F.col("text")), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id").alias("hash"),
        F.xxhash64(F.monotonically_increasing_id()).alias("tie"),
    )
    left = stored(rows, "sizes")
    done = None
    for level in range(0, HASH_BITS, BITS):
        cells = left.groupBy(_prefix(level + BITS).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        cells = stored(cells, "cells")
        nodes = cells.withColumn("depth", F.explode(F.sequence(F.lit(level), F.lit(level + BITS))))
        nodes = nodes.withColumn("shard", F.substring("cell", F.lit(1), F.col("depth")))
        sizes = nodes.groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.sum("n").alias("docs"))
        last = level + BITS >= HASH_BITS
        fits = (F.col("size") <= max_bytes) | (F.col("docs") == 1) | (F.lit(last) & (F.length("shard") == HASH_BITS))
        # A cell belongs to the shortest of its prefixes that fits.
        shards = nodes.select("cell", "shard").join(sizes.where(fits), "shard")
        shards = stored(shards.groupBy("cell").agg(F.min_by("shard", F.length("shard")).alias("shard")), "shards")
        placed = left.withColumn("cell", _prefix(level + BITS)).join(shards, "cell").select("doc_id", "n_bytes", "shard")
        done = placed if done is None else done.unionByName(placed)
        large = cells.join(shards, "cell", "left_anti").select("cell")
        if large.isEmpty():
            break
        left = stored(left.withColumn("cell", _prefix(level + BITS)).join(large, "cell", "left_semi").drop("cell"), "large-cells")
    return done

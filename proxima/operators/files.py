"""Whole landed files compared with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima import storage

FILE = ["side", "src_file"]


def _digests() -> tuple[Column, Column]:
    """Two hashes of a numbered line."""
    return F.xxhash64("line_no", "line"), F.xxhash64(F.lit(1), "line", "line_no")


def duplicate_files(lines: DataFrame) -> DataFrame:
    """(side, src_file, lines, same_as): the smallest file of the same side that holds the same numbered
    lines, in binary text order, which is the file itself if it is the first.

    Sums of hashes, which do not depend on the order of the rows, tell which files may be equal. These
    are then compared with the first of their kind line by line. A file that only had the same sums goes
    on to another round with the others of its sort. Hashes travel instead of lines, except for the
    files in question.
    """
    one, two = _digests()
    hashed = lines.select(*FILE, "line_no", one.alias("one"), two.alias("two")).groupBy(*FILE, "line_no", "one", "two").count()
    kind = ["n_different", "xor", "total"]
    rest = hashed.groupBy(*FILE).agg(
        F.sum("count").alias("lines"), F.count("*").alias("n_different"), F.bit_xor("one").alias("xor"),
        F.sum(F.col("two").cast("decimal(20,0)")).alias("total"),
    )
    rest, found = storage.stored(rest, "files"), None
    while True:
        first = rest.groupBy("side", *kind).agg(F.min("src_file").alias("same_as"))
        named = rest.join(first, ["side", *kind])
        copies = named.where("src_file != same_as").select(*FILE, "same_as")
        each = lines.join(copies, FILE).select(*FILE, "same_as", "line_no", "line").distinct()
        of_first = lines.join(copies.select("side", F.col("same_as").alias("src_file")).distinct(), FILE)
        of_first = of_first.select("side", F.col("src_file").alias("same_as"), "line_no", "line").distinct()
        shared = each.join(of_first, ["side", "same_as", "line_no", "line"]).groupBy(*FILE).agg(F.count("*").alias("n_shared"))
        named = storage.stored(named.join(shared, FILE, "left"), "file-copies")
        equal = (F.col("src_file") == F.col("same_as")) | F.coalesce(F.col("n_shared") == F.col("n_different"), F.lit(False))
        done = named.where(equal).select(*FILE, "lines", "same_as")
        found = done if found is None else found.unionByName(done)
        rest = named.where(~equal).select(*FILE, "lines", *kind)
        if rest.isEmpty():
            return found

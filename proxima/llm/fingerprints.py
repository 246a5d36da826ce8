"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a sketch is an array of at most k longs in ascending order. The sketch of several texts together
comes from their sketches alone, and two sketches tell how alike their texts are, how much of one the
other holds and how many shingles each has. Sets of fewer than k shingles are kept whole, so for these
all figures are exact. Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxima.llm.words import words
from proxima.llm.work import LOWEST, doc_id

K = 256


def bottom(hashes: Column, k: int = K) -> Column:
    """The k smallest different hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(word_list: Column, width: int = 5, k: int = K) -> Column:
    """The sketch of an array of words. Its shingles are each word with the width - 1 words before it, or
    as many as there are, so that short texts have some too. Without words it is empty."""
    shingle = lambda _, i: F.xxhash64(*[F.get(word_list, i - back) for back in reversed(range(width))])
    return bottom(F.transform(word_list, shingle), k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def n_shingles(a: Column, k: int = K) -> Column:
    """The number of different shingles: exact below k, else from how densely the hashes lie."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """The shingles in both texts as a share of those in either; 1 for two texts without any."""
    either = merge(a, b, k)
    shared = F.size(F.array_intersect(either, F.array_intersect(a, b)))
    return F.when(F.size(either) == 0, 1.0).otherwise(shared / F.size(either))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The shingles in both texts as a share of those of a; 1 if a has none."""
    share = resemblance(a, b, k) * n_shingles(merge(a, b, k), k) / n_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal numbers, parted by commas."""
    return F.array_join(F.transform(a, lambda x: F.lower(F.hex(x))), ",")


def _ranges(ids: DataFrame, n: int) -> tuple[Column, DataFrame]:
    """The range of each id among n of about as many ids, and the first id of each range that has any
    with the range before it (the last, for the first)."""
    cuts = ids.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 20 * n)).first()[0] or []
    cuts = F.lit(sorted(set(cuts)) or [LOWEST]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) <= F.col("id"), step).otherwise(0))
    firsts = sorted(ids.groupBy(place.alias("range")).agg(F.min("id")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    return place, ids.sparkSession.createDataFrame(before, "id long, range int")


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """(id, text, range, guest, mark, next) and the window that it is ordered by: next is the text of the
    next document in ascending order of id, for the last one that of the first.

    The documents are dealt by ranges of ids. Each range has as a guest, to be dropped in the end, the
    first document of the range after it, so that no range needs another one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("id"), text.alias("text"))
    place, firsts = _ranges(rows.select("id"), 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    mark = F.xxhash64("text").alias("mark")
    guests = rows.join(F.broadcast(firsts), "id").groupBy("id", "range").agg(F.min(F.struct(mark, "text")).alias("first"))
    guests = guests.select("id", "first.text", "range", F.lit(True).alias("guest"), "first.mark")
    order = Window.partitionBy("range").orderBy("guest", "id", "mark")
    rows = rows.select("id", "text", place.alias("range"), F.lit(False).alias("guest"), mark).unionByName(guests)
    return rows.withColumn("next", F.lead("text").over(order)), order


def compare_edits(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_chars, edited, sketch, edited_sketch, next_sketch) of every document.

    The edited text has the last quarter of the code points, rounded down, replaced by the first as many
    of the next document, or all if it has fewer. The next document is the one with the next greater
    doc_id; after the last comes the first. A null text is an empty one and a null doc_id the smallest. Rows that
    share a doc_id follow each other in a fixed order. Texts of any length are taken whole, other columns
    are ignored, and an empty table gives no rows.
    """
    rows, order = with_next(docs)
    n = F.length("text")
    moved = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - moved), F.substring(F.coalesce("next", F.lit("")), F.lit(1), moved))
    rows = rows.select("id", "range", "guest", "mark", n.cast("long").alias("n_chars"), edited.alias("edited"), words(F.col("text")).alias("words"))
    rows = rows.withColumn("edited_words", words(F.col("edited")))
    rows = rows.withColumn("sketch", sketch(F.col("words"), width)).withColumn("edited_sketch", sketch(F.col("edited_words"), width))
    rows = rows.drop("words", "edited_words").withColumn("next_sketch", F.lead("sketch").over(order))
    return rows.where(~F.col("guest")).select(doc_id(), "n_chars", "edited", "sketch", "edited_sketch", "next_sketch")

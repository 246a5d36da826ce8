import random

import pytest
from pyspark.sql import functions as F

from proxima.llm import fingerprints as fp
from samples import documents, frame


def shingles(text, width=5):
    words = text.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[max(0, i - width + 1) : i + 1]) for i in range(len(words))}


def test_figures_are_near_the_exact_ones(spark):
    draw = random.Random(2)
    pairs = []
    for shared in (0, 20, 300, 2000):
        common = [str(draw.random()) for _ in range(shared)]
        pairs += [(" ".join(common + [str(draw.random()) for _ in range(n)]), " ".join(common)) for n in (0, 30, 900)]
    a, b = fp.sketch(F.split("a", " ")), fp.sketch(F.split("b", " "))
    got = spark.createDataFrame(pairs, "a string, b string").select(
        fp.resemblance(a, b), fp.containment(a, b), fp.n_shingles(a), fp.n_shingles(fp.merge(a, b)), "a", "b"
    )
    for alike, held, n, both, x, y in got.collect():
        x, y = ({tuple(w[max(0, i - 4) : i + 1]) for i in range(len(w))} for w in (x.split(" "), y.split(" ")))
        error = 0.16 if len(x | y) >= fp.K else 1e-9
        assert alike == pytest.approx(len(x & y) / len(x | y), abs=error)
        assert held == pytest.approx(len(x & y) / len(x), abs=2 * error)
        assert n == pytest.approx(len(x), rel=0.3 if len(x) >= fp.K else 1e-9)
        assert both == pytest.approx(len(x | y), rel=0.3 if len(x | y) >= fp.K else 1e-9)


@pytest.mark.parametrize("partitions", [1, 8])
def test_edits_and_neighbours(spark, partitions):
    rows = documents(seed=4)
    rows = [(7 * i * i - 900, *row) for (i, *row) in rows]
    random.Random(1).shuffle(rows)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = fp.compare_edits(frame(spark, rows)).withColumn("alike", fp.resemblance(F.col("sketch"), F.col("edited_sketch")))
    got = {row.doc_id: row for row in got.withColumn("near", fp.resemblance(F.col("sketch"), F.col("next_sketch"))).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert len(got) == len(rows)
    texts = [(i, text or "") for i, text, *_ in sorted(rows)]
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        assert (got[i].n_chars, got[i].edited) == (len(text), edited)
        for value, other in ((got[i].alike, edited), (got[i].near, after)):
            x, y = shingles(text), shingles(other)
            exact = len(x & y) / len(x | y) if x | y else 1
            assert value == pytest.approx(exact, abs=0.2 if len(x | y) >= fp.K else 1e-9)


def test_repeated_and_missing_ids(spark):
    rows = [(i, text, None, None, None, None) for i in (None, None, 5, 5) for text in ("a b", None, "c d e f")]
    got = fp.compare_edits(frame(spark, rows)).collect()
    assert sorted(row.n_chars for row in got) == sorted(len(row[1] or "") for row in rows)
    assert sum(row.doc_id is None for row in got) == 6
    assert fp.compare_edits(frame(spark, [])).collect() == []
    assert [row.edited for row in fp.compare_edits(frame(spark, [(1, "abcdefgh", None, None, None, None)])).collect()] == ["abcdefab"]

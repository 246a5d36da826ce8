"""The lenient and strict line scans on hand-made lines (all made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from proxima.functions.text import strip_edges
from proxima.sources.lines import parse_lines, read_points, read_points_header, rejected_lines
from tests.helpers import lines_df

# Dirty lines and the expected outcome: a point (id, x, y) or a rejection reason.
CASES = [
    ("a\t1.0\t2.0", ("a", 1.0, 2.0)),
    ("  b \t 3 \t 4  ", ("b", 3.0, 4.0)),
    ("c\t1\t2\textra", ("c", 1.0, 2.0)),
    ("\t1\t2\t3", ("1", 2.0, 3.0)),
    ("h\t200\t95", ("h", 200.0, 95.0)),
    ("j\t1e-3\t1.5d", ("j", 0.001, 1.5)),
    ("m\t-1.6992678E+02\t+.5F", ("m", -169.92678, 0.5)),
    ("n\t5.\t-4.47365e+01", ("n", 5.0, -44.7365)),
    ("d\t1", "missing_columns"),
    ("", "missing_columns"),
    ("e,1,2", "missing_columns"),
    ("\t1\t2", "missing_columns"),
    ("g\t1\t", "missing_columns"),
    ("f\t\t2", "empty_field"),
    ("id\tx\ty", "bad_number"),
    ("q\t -169.7\t1", "bad_number"),
    ("r\t0x1p3\t1", "bad_number"),
    ("t\t12.3.4\t1", "bad_number"),
    ("u\tn/a\t1", "bad_number"),
    ("v\tinf\tabc", "bad_number"),
    ("k\tinf\t0", "non_finite"),
    ("i\tNaN\t0", "non_finite"),
    ("l\tInfinity\t0", "non_finite"),
    ("w\t-nan\t0", "non_finite"),
    ("z\t1\t-INF", "non_finite"),
    ("o\t1e999\t0", "non_finite"),
]


def test_lenient_scan_keeps_and_rejects_each_line_once(spark):
    lines = lines_df(spark, [c[0] for c in CASES])
    kept = {r.line_no: (r.id, r.x, r.y) for r in read_points(lines).collect()}
    rejected = {r.line_no: r.reason for r in rejected_lines(lines).collect()}
    assert set(kept) & set(rejected) == set()
    assert len(kept) + len(rejected) == len(CASES)
    for n, (line, expected) in enumerate(CASES, start=1):
        got = kept.get(n, rejected.get(n))
        assert got == expected, (line, got, expected)


def test_parse_lines_agrees_with_read_points(spark):
    lines = lines_df(spark, [c[0] for c in CASES])
    parsed = parse_lines(lines).where(F.col("reason").isNull()).select("line_no", "id", "x", "y")
    assert sorted(map(tuple, parsed.collect())) == sorted(
        map(tuple, read_points(lines).select("line_no", "id", "x", "y").collect())
    )


def test_null_line_is_missing_columns(spark):
    df = spark.createDataFrame([("f", 1, "zone-0001", None)], "src_file STRING, line_no BIGINT, region STRING, line STRING")
    assert [r.reason for r in rejected_lines(df).collect()] == ["missing_columns"]


def test_mixed_separator_scan(spark):
    lines = lines_df(spark, ["e,1,2", "a,b\t3\t4", "x\t1\t2", "c,1", " p , 5 , 6 "])
    got = sorted((r.id, r.x, r.y) for r in read_points(lines, sep="mixed").collect())
    assert got == [("a,b", 3.0, 4.0), ("e", 1.0, 2.0), ("p", 5.0, 6.0), ("x", 1.0, 2.0)]


def test_strict_header_scan_skips_line_one(spark):
    lines = lines_df(spark, ["id\tx\ty", "a\t1\t2", "b\t3\t4\textra"])
    got = sorted((r.id, r.x, r.y) for r in read_points_header(lines).collect())
    assert got == [("a", 1.0, 2.0), ("b", 3.0, 4.0)]


@pytest.mark.parametrize("bad", ["a\toops\t2", "a\t\t2", "a\t1"])
def test_strict_header_scan_fails_on_malformed_line(spark, bad):
    lines = lines_df(spark, ["id\tx\ty", bad])
    with pytest.raises(Exception, match="malformed data line"):
        read_points_header(lines).collect()


def test_edges_are_stripped_and_nothing_else(spark):
    edges = "".join(map(chr, range(0x21)))
    texts = ["", " ", "a", "é", "a b", " a", "a ", "\x00a\tb\x1f", " a ", "\x7fa", "😀 ", " 😀", edges, None]
    rows = spark.createDataFrame([(text,) for text in texts], "text STRING").select("text", strip_edges(F.col("text")).alias("left"))
    assert [row.left for row in rows.collect()] == [text and text.strip(edges) for text in texts]

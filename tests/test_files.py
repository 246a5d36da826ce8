"""Text files by path, CSV results by setting and whole files compared."""

import pytest
from pyspark.sql import functions as F

from proxima.operators import files as file_operators
from proxima.sources.files import read_header_files
from proxima.sources.lines import read_points_header


def test_header_files_keep_their_line_numbers(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"\n1\t2\t3\r\n \n4\t5\t6\n")
    points = read_points_header(read_header_files(spark, str(tmp_path)))
    assert sorted(map(tuple, points.collect())) == [("a.tsv", 2, "1", 2, 3), ("a.tsv", 4, "4", 5, 6)]


@pytest.mark.parametrize("weak", [False, True])
def test_files_with_equal_hashes_are_compared(spark, monkeypatch, weak):
    if weak:
        monkeypatch.setattr(file_operators, "_digests", lambda: (F.col("line_no") * 0, F.col("line_no") * 0))
    content = {"c": "xy", "a": "xz", "b": "xy", "d": "yx", "e": "xz", "f": "xyx", "g": "x"}
    rows = [("R", name, n, line) for name, lines in content.items() for n, line in enumerate(lines)]
    rows += [("S", "a0", 0, "x"), ("S", "z", 0, "x"), ("S", "z", 0, "x")]
    if weak:
        rows = [row for row in rows if row[1] not in "fgz"]
    lines = spark.createDataFrame(rows, "side STRING, src_file STRING, line_no BIGINT, line STRING")
    got = {(row.side, row.src_file): (row.lines, row.same_as) for row in file_operators.duplicate_files(lines).collect()}
    same = {"a": "a", "b": "b", "c": "b", "d": "d", "e": "a", "f": "f", "g": "g"}
    expected = {("R", name): (len(content[name]), first) for name, first in same.items()}
    expected |= {("S", "a0"): (1, "a0"), ("S", "z"): (2, "a0")}
    assert got == {key: value for key, value in expected.items() if not weak or key[1] not in "fgz"}

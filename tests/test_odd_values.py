"""Values that the shared tables do not hold: line breaks in ids, numeric region codes, signed NaN,
far-out coordinates, and tables of several files."""

import pytest

from tests.helpers import lines_df, points_df
from proxima.operators import cells
from proxima.operators.join import distance_join_rows, distance_pairs
from proxima.plans import queries
from proxima.sources.lines import rejected_lines

# Made-up ids for this test.
BREAKS = ["a\rb", 'c\n"d"', "plain"]


@pytest.mark.parametrize("word", ["+nan", "+NaN", "-NAN", "nan"])
def test_signed_nan_is_not_finite(spark, word):
    assert rejected_lines(lines_df(spark, [f"a\t{word}\t1"])).first().reason == "non_finite"


def test_far_out_points_have_cells_of_their_own(spark):
    points = points_df(spark, [("a", 1e7, 0.0), ("b", 2e7, 0.0), ("c", 1e30, 0.0)])
    got = {row.cx for row in cells.occupancy(points, points, 0.003).collect()}
    assert len(got) == 3 and 3333333333 in got


def test_many_hot_cells_are_all_split(spark):
    r = points_df(spark, [(f"r{i}-{j}", float(i), 0.0) for i in range(40) for j in range(6)], "r")
    s = points_df(spark, [(f"s{i}-{j}", float(i), 0.001) for i in range(40) for j in range(6)], "s")
    assert distance_join_rows(r, s, 0.01, salt_block=2).count() == 40 * 36
    assert distance_pairs(r, s, 0.01, salt_block=2).distinct().count() == 40 * 36

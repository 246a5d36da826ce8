"""Neighbor counts without pairs equal those of a plain comparison of all points."""

import math
import random
from collections import Counter

import pytest

from proxima.operators import tally


@pytest.mark.parametrize("tile_rows", [25, 100_000])
def test_counts_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(tally, "TILE_ROWS", tile_rows)
    draw = random.Random(3)
    # A quarter of the ids have several positions; the last point is far out.
    rows = lambda n: [(str(draw.randrange(n)) if draw.random() < 0.25 else f"p{i}", draw.randint(-40, 40) / 10, draw.randint(-40, 40) / 10) for i in range(n)] + [("far", 1e30, -1e30)]
    r, s, eps = rows(150), rows(200), [0.5, 0.1, 1.3]
    expected = {}
    for r_id in {row[0] for row in r}:
        least = {}
        for a, x, y in r:
            for b, u, v in s if a == r_id else ():
                least[b] = min(least.get(b, math.inf), math.sqrt((x - u) * (x - u) + (y - v) * (y - v)))
        found = tuple(sum(d <= e for d in least.values()) for e in eps)
        if max(found):
            expected[r_id] = found
    schema = "id STRING, x DOUBLE, y DOUBLE"
    counted = tally.key_counts(spark.createDataFrame(r, schema), spark.createDataFrame(s, schema), eps)
    assert {row.r_id: tuple(row)[1:] for row in counted.collect()} == expected


@pytest.mark.parametrize("few_rows, tile_rows", [(1000, 100_000), (1000, 10), (2, 10)])
def test_ids_in_several_tiles_count_once(spark, monkeypatch, few_rows, tile_rows):
    """Ids with positions in one tile, in several tiles and with many rows, in whole and in split tiles."""
    for name, value in (("TILE", 4.0), ("FEW_ROWS", few_rows), ("TILE_ROWS", tile_rows)):
        monkeypatch.setattr(tally, name, value)
    draw = random.Random(5)
    place = lambda: (draw.randint(-60, 60) / 10, draw.randint(-60, 60) / 10)
    r, s = ([(f"i{draw.randrange(60)}", *place()) for _ in range(120)] + [(None, *place()), (None, *place())] for _ in range(2))
    near = {(a, b) for a, x, y in r for b, u, v in s if math.sqrt((x - u) * (x - u) + (y - v) * (y - v)) <= 1.0}
    schema = "id STRING, x DOUBLE, y DOUBLE"
    counted = tally.key_counts(spark.createDataFrame(r + r, schema), spark.createDataFrame(s, schema), [1.0])
    assert {row.r_id: row.n0 for row in counted.collect()} == Counter(a for a, _ in near)


def test_only_ids_beyond_a_tile_leave_pairs(spark):
    rows = [("near", 0.1, 0.1), ("near", 0.2, 0.1), ("far", 0.1, 0.1), ("far", 5.1, 0.1), ("one", 0.1, 0.1), ("one", 0.1, 0.1), ("often", 0.1, 0.3)]
    rows += [("often", 0.1, 0.2)] * tally.FEW_ROWS
    points = spark.createDataFrame(rows, "id STRING, x DOUBLE, y DOUBLE")
    kinds = {row.id: row.kind for row in tally._placed(points, ["id"], 1.0).collect()}
    assert kinds == {"near": tally.FEW, "far": tally.MANY, "one": tally.ONE, "often": tally.MANY}


def test_keys_with_one_position_leave_no_pairs(spark):
    """Many neighbors cost no rows: what is shuffled after the count grows with the points alone."""
    points = spark.range(400).selectExpr("string(id) id", "id % 20 / 1000D x", "id / 20000D y")
    counted = tally.key_counts(points, points, [1.0])
    assert {tuple(row)[1:] for row in counted.collect()} == {(400,)}
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "SortMergeJoin [cx" not in plan


@pytest.mark.parametrize("eps", [0.003, 0.012, 0.1, 1e-200, 1e200])
def test_square_limit_is_the_last_one_within(eps):
    limit = tally.square_limit(eps)
    assert math.sqrt(limit) <= eps < math.sqrt(math.nextafter(limit, math.inf))


def test_nearest_within_takes_the_smallest_id_of_ties(spark):
    r = [("b", 0.0, 1.0), ("a", 0.0, -1.0), ("B", 1.0, 0.0), ("far", 9.0, 9.0), ("c", 5.0, 0.0), ("c", 5.5, 0.0)]
    s = [("p", 0.0, 0.0), ("q", 5.4, 0.0), ("q", 20.0, 0.0), ("alone", -9.0, 0.0)]
    schema = "id STRING, x DOUBLE, y DOUBLE"
    found = tally.nearest_within(spark.createDataFrame(r, schema), spark.createDataFrame(s, schema), 2.0)
    assert {tuple(row) for row in found.collect()} == {("p", "B", 1.0), ("q", "c", 5.5 - 5.4)}
    # Rows are chosen in the tiles, before anything is grouped by id.
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()

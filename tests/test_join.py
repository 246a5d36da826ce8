"""The grid distance join against the definition, on hand-made and random points."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proxima.functions.geometry import validate_eps
from proxima.operators import counts
from proxima.operators.cells import cell_groups
from proxima.operators.join import distance_join_rows, distance_pairs
from tests.helpers import brute_pairs, brute_row_pairs, points_df

R3 = [("r1", 0.0, 0.0), ("r2", 10.0, 0.0), ("r3", 100.0, 100.0), ("r4", -7.0, -1.0)]
S3 = [("s1", 3.0, 4.0), ("s2", 0.0, 0.0), ("s3", 5.0, 0.0), ("s4", 0.0, 5.000001), ("s5", -4.0, -1.0)]


def pairs_of(df):
    return {(r.r_id, r.s_id) for r in df.collect()}


def test_small_join(spark):
    r, s = points_df(spark, R3, "r"), points_df(spark, S3, "s")
    assert pairs_of(distance_pairs(r, s, 5)) == {
        ("r1", "s1"), ("r1", "s2"), ("r1", "s3"), ("r1", "s5"), ("r2", "s3"), ("r4", "s5")
    }
    assert counts.pair_count(r, s, 5).collect()[0].pair_count == 6
    nc = {row.r_id: row.neighbor_count for row in counts.neighbor_counts(r, s, 5).collect()}
    assert nc == {"r1": 4, "r2": 1, "r4": 1}
    for k, expected in [(-1, 3), (0, 3), (1, 1), (4, 0)]:
        assert counts.dense_points(r, s, 5, k).count() == expected


@pytest.mark.parametrize(
    "r, s, eps, distinct_pairs, row_pairs",
    [
        ([("a", 0, 0), ("a", 0, 0), ("a", 10, 0)], [("p", 0, 1), ("p", 0, 1), ("q", 10, 1)], 1, 2, 5),
        ([("a", 0.7, 0)], [("b", 1.5, 0)], 1, 1, 1),
        ([("a", -1e-20, 0)], [("b", 0.5, 0)], 0.5, 1, 1),
        ([("a", 0, 0)], [("b", 0.5, 6e-9)], 0.5, 1, 1),
        ([("a,b", 0, 0), ("a", 0, 0)], [("c", 0, 0), ("b,c", 0, 0)], 1, 4, 4),
        ([("a", 1e30, 5), ("b", -1e300, 0)], [("c", 1e30, 5.5), ("d", -1e300, 0.25)], 1, 2, 2),
    ],
)
def test_traps(spark, r, s, eps, distinct_pairs, row_pairs):
    rdf = points_df(spark, [(i, float(x), float(y)) for i, x, y in r], "r")
    sdf = points_df(spark, [(i, float(x), float(y)) for i, x, y in s], "s")
    assert counts.pair_count(rdf, sdf, eps).collect()[0].pair_count == distinct_pairs
    assert counts.pair_count_rows(rdf, sdf, eps).collect()[0].pair_count == row_pairs


def test_empty_side_and_bad_coordinates(spark):
    r = points_df(spark, [("a", 0.0, 0.0), ("n", float("nan"), 0.0), ("i", float("inf"), 0.0)], "r")
    empty = points_df(spark, [], "s")
    assert counts.pair_count(r, empty, 1).collect()[0].pair_count == 0
    assert counts.dense_points(r, empty, 1, -1).count() == 0
    s = points_df(spark, [("z", 0.0, 0.0), ("w", float("inf"), 0.0)], "s")
    assert pairs_of(distance_pairs(r, s, 1)) == {("a", "z")}


@pytest.mark.parametrize("eps", [0, -1, float("nan"), float("inf"), "x", None, True])
def test_bad_threshold(eps):
    with pytest.raises(ValueError):
        validate_eps(eps)


def test_join_options_do_not_change_results(spark):
    import random

    rnd = random.Random(7)
    pts_r = [(f"r{i % 40}", rnd.uniform(0, 0.05), rnd.uniform(0, 0.05)) for i in range(150)]
    pts_s = [(f"s{i % 60}", rnd.uniform(0, 0.05), rnd.uniform(0, 0.05)) for i in range(150)]
    # One dense cell: many rows of both sides on nearly the same spot.
    pts_r += [(f"h{i}", 0.02 + i * 1e-6, 0.02) for i in range(60)]
    pts_s += [(f"k{i}", 0.02, 0.02 + i * 1e-6) for i in range(60)]
    r, s = points_df(spark, pts_r, "r"), points_df(spark, pts_s, "s")
    eps = 0.004
    expected = brute_pairs(pts_r, pts_s, eps)
    expected_rows = len(brute_row_pairs(pts_r, pts_s, eps))
    variants = [
        {},
        {"salt": False},
        {"salt_block": 3},
        {"salt_block": 3, "replicate": "s"},
        {"cell_factor": 2.5},
        {"replicate": "s"},
        {"replicate": "s", "salt_block": 5, "cell_factor": 1.7},
    ]
    for opts in variants:
        assert pairs_of(distance_pairs(r, s, eps, **opts)) == expected, opts
        rows = distance_join_rows(r, s, eps, ("src_file", "line_no"), ("src_file", "line_no"), **opts)
        assert rows.count() == expected_rows, opts


def test_row_pairs_are_each_combination_once(spark):
    pts_r = [("a", 0.0, 0.0), ("a", 0.0, 0.0), ("b", 0.001, 0.0)]
    pts_s = [("c", 0.0005, 0.0), ("c", 0.0005, 0.0)]
    r, s = points_df(spark, pts_r, "r"), points_df(spark, pts_s, "s")
    rows = counts.row_pairs(r, s, 0.001).collect()
    keys = [(x.r_line_no, x.s_line_no) for x in rows]
    assert len(keys) == len(set(keys)) == len(brute_row_pairs(pts_r, pts_s, 0.001)) == 6


def test_self_join_counts_self_pairs_and_both_orders(spark):
    pts = [("a", 0.0, 0.0), ("b", 0.002, 0.0), ("c", 1.0, 1.0)]
    p = points_df(spark, pts)
    assert counts.pair_count(p, p, 0.003).collect()[0].pair_count == 3 + 2


coords = st.floats(min_value=-0.02, max_value=0.02, allow_nan=False, allow_infinity=False)
point_lists = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), coords, coords), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(r=point_lists, s=point_lists, eps=st.sampled_from([0.001, 0.003, 0.0071]))
def test_grid_join_equals_brute_force(spark, r, s, eps):
    rdf, sdf = points_df(spark, r, "r"), points_df(spark, s, "s")
    assert pairs_of(distance_pairs(rdf, sdf, eps, salt_block=4)) == brute_pairs(r, s, eps)
    mirrored = {(b, a) for a, b in pairs_of(distance_pairs(sdf, rdf, eps))}
    assert mirrored == brute_pairs(r, s, eps)
    total = counts.neighbor_counts(rdf, sdf, eps).agg(F.sum("neighbor_count")).collect()[0][0] or 0
    assert total == len(brute_pairs(r, s, eps))


def test_cell_groups_move_points_before_copying_them(spark):
    points = spark.range(200).selectExpr("string(id) id", "id / 40D x", "-id / 70D y")
    plan = cell_groups(points, points, 0.01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(tx" in plan

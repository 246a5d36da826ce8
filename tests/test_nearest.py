"""Nearest ids without a distance limit, rows near others and candidate pairs."""

import numpy as np
import pytest
from proxima.operators.join import candidate_pairs, rows_near
from tests.helpers import brute_row_pairs, points_df


def by_definition(r, s, n):
    """Every distance of every id, by numpy."""
    s_ids = sorted({i for i, _, _ in s}, key=str.encode)
    place = {i: k for k, i in enumerate(s_ids)}
    at = np.array([place[i] for i, _, _ in s])
    x, y = np.array([p[1] for p in s], float), np.array([p[2] for p in s], float)
    best = {}
    for i, rx, ry in r:
        least = best.setdefault(i, np.full(len(s_ids), np.inf))
        dx, dy = rx - x, ry - y
        np.minimum.at(least, at, np.sqrt(dx * dx + dy * dy))
    return {(i, k + 1, s_ids[j], d[j]) for i, d in best.items() for k, j in enumerate(np.argsort(d, kind="stable")[:n])}


def test_rows_near_and_candidates_hold_every_match(spark):
    draw = np.random.default_rng(3)
    make = lambda name, n: [(f"{name}{i}", *draw.normal(0, 1, 2).tolist()) for i in range(n)]
    far = [("far", 1e8, -1e300), ("edge", -1e12, 0.5)]
    r, s = make("r", 80) + far + [("nan", float("nan"), 0.0)], make("s", 90) + far
    pairs = {(r[i][0], s[k][0]) for i, k in brute_row_pairs(r, s, 0.2)}
    assert ("far", "far") in pairs
    rows = rows_near(points_df(spark, r), points_df(spark, s), 0.2).collect()
    assert sorted(row.id for row in rows) == sorted({i for i, _ in pairs})
    assert pairs <= {(row.r_id, row.s_id) for row in candidate_pairs(points_df(spark, r), points_df(spark, s), 0.2).collect()}

"""Connected components and density clusters against plain Python on random points."""

import random

from proxima.operators import graph
from proxima.operators.tile_groups import tile_groups
from tests.helpers import brute_pairs, points_df


def union_find(ids, links):
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(members), len(members)) for members in groups.values() for i in members}


def sample_points(seed=5):
    rnd = random.Random(seed)
    pts = []
    # Long chains (rail lines) and scattered points; some ids repeat at other positions.
    for line in range(4):
        x, y = rnd.uniform(0, 0.2), rnd.uniform(0, 0.2)
        for step in range(60):
            x += rnd.uniform(-0.002, 0.002)
            y += rnd.uniform(0, 0.0025)
            pts.append((f"L{line}-{step:03d}", x, y))
    pts += [(f"P{i:03d}", rnd.uniform(0, 0.3), rnd.uniform(0, 0.3)) for i in range(120)]
    pts += [("P001", 0.25, 0.25), ("L0-000", 0.29, 0.01)]
    return pts


def test_components_match_union_find(spark):
    pts = sample_points()
    links = {(a, b) for a, b in brute_pairs(pts, pts, 0.003) if a != b}
    expected = union_find({p[0] for p in pts}, links)
    got = {r.id: (r.group_id, r.group_size) for r in graph.link_groups(points_df(spark, pts), 0.003).collect()}
    assert got == expected


def test_density_clusters(spark):
    pts = sample_points(9)
    rnd = random.Random(1)
    pts += [(f"C{i:03d}", 0.5 + rnd.uniform(0, 0.004), 0.5 + rnd.uniform(0, 0.004)) for i in range(40)]
    eps, min_count = 0.003, 5
    pairs = brute_pairs(pts, pts, eps)
    ids = {p[0] for p in pts}
    neighbors = {i: {b for a, b in pairs if a == i} for i in ids}
    core = {i for i in ids if len(neighbors[i]) > min_count}
    comp = union_find(core, {(a, b) for a, b in pairs if a in core and b in core and a != b})
    expected = {}
    for i in ids:
        if i in core:
            expected[i] = (True, comp[i][0])
        else:
            near = [comp[b][0] for b in neighbors[i] if b in core]
            expected[i] = (False, min(near) if near else None)
    got = {r.id: (r.is_core, r.cluster_id) for r in graph.density_clusters(points_df(spark, pts), eps, min_count).collect()}
    assert got == expected
    assert any(v[0] for v in got.values())


def _self_pairs(small, table, side):
    from proxima.plans import reference_sql
    from tests.compare import duck

    sql = reference_sql.PARSED + f"SELECT DISTINCT r_id, s_id FROM ({reference_sql.matches('3e-3', side, side)})"
    con = duck(small)
    pairs = con.sql(sql).fetchall()
    ids = {row[0] for row in con.sql(reference_sql.PARSED + f"SELECT DISTINCT id FROM {side}").fetchall()}
    return ids, pairs


def test_rail_groups_on_the_tables(spark, small):
    from proxima.plans import queries

    ids, pairs = _self_pairs(small, "rail_lines", "r")
    expected = union_find(ids, [(a, b) for a, b in pairs if a != b])
    got = {r.id: (r.group_id, r.group_size) for r in queries.rail_connected_groups(spark, small).collect()}
    assert got == expected


def test_density_clusters_on_the_tables(spark, small):
    from proxima.plans import queries

    ids, pairs = _self_pairs(small, "landmark_lines", "s")
    neighbors = {}
    for a, b in pairs:
        neighbors.setdefault(a, set()).add(b)
    core = {i for i in ids if len(neighbors.get(i, ())) > 20}
    comp = union_find(core, [(a, b) for a, b in pairs if a in core and b in core and a != b])
    expected = {}
    for i in ids:
        if i in core:
            expected[i] = (True, comp[i][0])
        else:
            near = [comp[b][0] for b in neighbors.get(i, ()) if b in core]
            expected[i] = (False, min(near) if near else None)
    got = {r.id: (r.is_core, r.cluster_id) for r in queries.landmark_density_clusters(spark, small).collect()}
    assert got == expected


def test_a_crowd_is_grouped_without_its_links(spark):
    rnd = random.Random(3)
    pts = [(f"C{i:04d}", rnd.uniform(0, 0.002), rnd.uniform(0, 0.002)) for i in range(1000)] + [("far", 1e30, 1e30), ("near", 0.0, 0.0045)]
    found = tile_groups(points_df(spark, pts), 0.003)
    assert found.count() < 5 * len(pts)
    got = {r.id: (r.group_id, r.group_size) for r in graph.link_groups(points_df(spark, pts), 0.003).collect()}
    links = {(a, b) for a, b in brute_pairs(pts, pts, 0.003) if a != b}
    assert got == union_find({p[0] for p in pts}, links)

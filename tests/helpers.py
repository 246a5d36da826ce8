"""Small builders for hand-made inputs."""

from __future__ import annotations

import math

LINE_SCHEMA = "src_file STRING, line_no BIGINT, region STRING, line STRING"
POINT_SCHEMA = "src_file STRING, line_no BIGINT, region STRING, id STRING, x DOUBLE, y DOUBLE"


def lines_df(spark, lines, src_file="t/region=zone-0001/part-000-0000.tsv", region="zone-0001"):
    rows = [(src_file, i + 1, region, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def points_df(spark, pts, prefix="f"):
    """Points from (id, x, y) tuples; each row gets its own line number."""
    rows = [(f"{prefix}.tsv", i + 1, "zone-0001", pid, x, y) for i, (pid, x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, POINT_SCHEMA)


def brute_row_pairs(r, s, eps):
    """All (r_index, s_index) with sqrt(dx*dx + dy*dy) <= eps, by the definition."""
    out = []
    for i, (_, rx, ry) in enumerate(r):
        for j, (_, sx, sy) in enumerate(s):
            if None in (rx, ry, sx, sy):
                continue
            dx, dy = rx - sx, ry - sy
            if math.sqrt(dx * dx + dy * dy) <= eps:
                out.append((i, j))
    return out


def brute_pairs(r, s, eps):
    return {(r[i][0], s[j][0]) for i, j in brute_row_pairs(r, s, eps)}

"""Groups of linked points inside square tiles, found without listing the links.

Points in one small cell are all within eps of each other, so a cell is one node. Two cells near each other
are linked by any two of their points within eps; one such pair is enough, and cells that are already in one
group are not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from proxima import storage
from proxima.functions.geometry import validate_eps
from proxima.operators.join import meeting
from proxima.operators.tally import BLOCK, TILE, TILE_ROWS, near_blocks, square_limit

#: Cells beyond so many from the origin have no exact borders; points there are compared one by one.
FAR = 2.0**30


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's group after linking a[i] with b[i]; root holds those from before."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (above := root[root])).any():
            root = above


def _any_near(x, y, a, b, first, size, limit: float) -> np.ndarray:
    """For each pair of cells a[i], b[i]: whether any two of their points are near."""
    near, work = np.zeros(len(a), bool), size[a] * size[b]
    small = np.flatnonzero(work <= BLOCK)
    done = np.cumsum(work[small])
    for part in np.split(small, np.flatnonzero(np.diff(done // (32 * BLOCK))) + 1):
        pair = np.repeat(np.arange(len(part)), work[part])
        at = np.arange(len(pair)) - np.repeat(np.cumsum(work[part]) - work[part], work[part])
        i, j = np.divmod(at, size[b[part]][pair])
        i, j = i + first[a[part]][pair], j + first[b[part]][pair]
        near[part[pair[(x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2 <= limit]]] = True
    for n in np.flatnonzero(work > BLOCK):
        other = slice(first[b[n]], first[b[n]] + size[b[n]])
        step, end = max(1, BLOCK // size[b[n]]), first[a[n]] + size[a[n]]
        blocks = (slice(i, min(i + step, end)) for i in range(first[a[n]], end, step))
        near[n] = any(((x[own, None] - x[other]) ** 2 + (y[own, None] - y[other]) ** 2 <= limit).any() for own in blocks)
    return near


def point_groups(x: np.ndarray, y: np.ndarray, eps: float) -> np.ndarray:
    """A group number for each point; points linked by chains of steps within eps have the same."""
    width, limit = eps / math.sqrt(2) * (1 - 1e-6), square_limit(eps)
    far = (np.abs(x) >= FAR * width) | (np.abs(y) >= FAR * width)
    col, row = (np.floor(np.where(far, 0.0, v) / width).astype(np.int64) for v in (x, y))
    # Each far point is a cell by itself, away from all others.
    col, row = np.where(far, 2**40 + 8 * np.arange(len(x)), col), np.where(far, 2**40, row)
    order = np.lexsort((col, row))
    px, py, col, row = x[order], y[order], col[order], row[order]
    begins = np.concatenate([[True], (np.diff(col) != 0) | (np.diff(row) != 0)])
    first, cell = np.flatnonzero(begins), np.cumsum(begins) - 1
    size, col, row = np.diff([*first, len(x)]), col[first], row[first]

    rows, line = np.unique(row, return_inverse=True)
    columns, place = np.unique(col, return_inverse=True)
    key, root = line * len(columns) + place, np.arange(len(first))

    def at(dx: int, dy: int) -> tuple[np.ndarray, np.ndarray]:
        """The cells that have another one so many columns and rows away, and these others."""
        i, j = np.searchsorted(rows, row + dy), np.searchsorted(columns, col + dx)
        i, j = np.minimum(i, len(rows) - 1), np.minimum(j, len(columns) - 1)
        other = np.minimum(np.searchsorted(key, i * len(columns) + j), len(key) - 1)
        there = np.flatnonzero((row[other] == row + dy) & (col[other] == col + dx))
        return there, other[there]

    around = [at(dx, dy) for dy in range(3) for dx in range(-2, 3) if (dy, dx) > (0, 0)]
    a, b = (np.concatenate(side) for side in zip(*around))
    i, j = first[a], first[b]
    touch = (px[i] - px[j]) ** 2 + (py[i] - py[j]) ** 2 <= limit
    root = joined(root, a[touch], b[touch])
    rest = root[a] != root[b]
    a, b = a[rest], b[rest]
    near = _any_near(px, py, a, b, first, size, limit)
    root = joined(root, a[near], b[near])

    of_point = np.empty(len(x), np.int64)
    of_point[order] = cell
    for i, j, squares in near_blocks(x[far], y[far], x, y, eps):
        p, q = np.nonzero(squares <= limit)
        root = joined(root, of_point[np.flatnonzero(far)[i[p]]], of_point[j[q]])
    return root[of_point]


def tile_groups(points: DataFrame, eps: float) -> DataFrame:
    """(id, label): each id of a tile with the smallest id linked to it there, itself included. Any two ids
    within eps meet in a tile."""
    eps = validate_eps(eps)
    points = storage.stored(points.select("id", "x", "y"), "points")
    home, reach, tile = meeting(points, points, eps, ["id"], ["id"], cell_factor=TILE, replicate="s", salt_block=TILE_ROWS)

    def group(own: pa.Table, others: pa.Table) -> pa.Table:
        sides = [side.select([f"{p}_{c}" for c in ("id", "x", "y")]).rename_columns(["id", "x", "y"]) for side, p in ((own, "r"), (others, "s"))]
        both = pa.concat_tables(sides).sort_by("id")
        _, first, number = np.unique(point_groups(both["x"].to_numpy(), both["y"].to_numpy(), eps), return_index=True, return_inverse=True)
        ids = both["id"]
        found = pa.table([ids, ids.take(pa.array(first[number]))], names=["id", "label"])
        return found.group_by(["id", "label"]).aggregate([])

    some = home.groupBy(*tile).cogroup(reach.groupBy(*tile))
    return some.applyInArrow(group, "id STRING, label STRING")

"""How many distinct S keys lie within one or more distances of each R key, without making their pairs.

Points meet in square tiles, many eps wide, so few are copied. Each task counts its tile's neighbors in
blocks of points. A key with one position meets another such key once, so a number per R row is enough.
The pairs of a key with several positions are made distinct in its tile. Only those of keys that spread over
several tiles, or have very many rows, leave the tile as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima import storage
from proxima.functions.geometry import validate_eps
from proxima.functions.grid import REACH_SLACK, join_cell
from proxima.functions.text import is_finite
from proxima.operators.join import hot_cell_plan, key_positions, meeting

#: Tiles are so many eps wide, and are split beyond so many points of a side.
TILE, TILE_ROWS = 64.0, 100_000
#: How a key is counted, and the most rows that one task keeps together for a key.
ONE, FEW, MANY = 0, 1, 2
FEW_ROWS = 1000
#: Distances computed at once, few enough to stay in a processor's cache.
BLOCK = 1 << 15


def square_limit(eps: float) -> float:
    """The largest double whose square root is at most eps, so that squares compare as distances do."""
    limit = eps * eps
    while math.sqrt(limit) > eps:
        limit = math.nextafter(limit, 0.0)
    while math.sqrt(above := math.nextafter(limit, math.inf)) <= eps:
        limit = above
    return limit


def near_blocks(rx, ry, sx, sy, eps: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(R indexes, S indexes, their squared distances as a matrix) of blocks that hold every pair within eps once."""
    if not len(rx) or not len(sx):
        return
    cell = lambda v: np.floor(np.clip(v / (eps * (1 + 2 * REACH_SLACK)), -(2.0**31), 2.0**31)).astype(np.int64)
    (r_col, r_row), (s_col, s_row) = (cell(rx), cell(ry)), (cell(sx), cell(sy))
    left, low = min(r_col.min(), s_col.min()) - 1, min(r_row.min(), s_row.min()) - 1
    width = max(r_col.max(), s_col.max()) - left + 2
    r_cell, s_cell = (r_row - low) * width + r_col - left, (s_row - low) * width + s_col - left
    r_order, s_order = np.argsort(r_cell, kind="stable"), np.argsort(s_cell, kind="stable")
    rx, ry, sx, sy, s_cell = rx[r_order], ry[r_order], sx[s_order], sy[s_order], s_cell[s_order]
    cells, first = np.unique(r_cell[r_order], return_index=True)
    # Three cells next to each other in a row are one slice of the sorted S points.
    rows = cells[:, None] + np.array([-width, 0, width])
    begin, end = np.searchsorted(s_cell, rows - 1), np.searchsorted(s_cell, rows + 2)
    first = first.tolist()
    for start, stop, b, e in zip(first, [*first[1:], len(rx)], begin.tolist(), end.tolist()):
        near = [slice(i, j) for i, j in zip(b, e) if i < j]
        if not near:
            continue
        x, y, others = (np.concatenate([of[part] for part in near]) for of in (sx, sy, s_order))
        step = max(1, BLOCK // len(others))
        for at in range(start, stop, step):
            own = slice(at, min(at + step, stop))
            dx, dy = rx[own, None] - x, ry[own, None] - y
            dx *= dx
            dy *= dy
            dx += dy
            yield r_order[own], others, dx


def _placed(points: DataFrame, cols: Sequence[str], size: float | None) -> DataFrame:
    """The distinct positions of each key, with how it is counted: ONE for a key with one position, FEW for one
    with few rows, all in one tile of that size (anywhere without a size), and MANY for the others."""
    single, keys, same = key_positions(points, cols)
    few = F.col("_rows") <= FEW_ROWS
    for c in ("x", "y") if size else ():
        few &= join_cell(F.col(f"_low_{c}"), size) == join_cell(F.col(f"_high_{c}"), size)
    keys = keys.withColumn("kind", F.when(few, FEW).otherwise(MANY).cast("tinyint"))
    several = points.join(keys, same(points, keys)).select(*[points[c] for c in cols], "x", "y", "kind").dropDuplicates()
    return single.withColumn("kind", F.lit(ONE).cast("tinyint")).unionByName(several)


def _key_numbers(rows: pa.Table, cols: Sequence[str]) -> np.ndarray:
    """A number for each row, the same for rows with equal keys."""
    numbers = np.zeros(len(rows), np.int64)
    for c in cols:
        codes = rows[c].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        numbers = np.unique(numbers * len(rows) + codes, return_inverse=True)[1]
    return numbers


def _least_by_key(r_rows: pa.Table, s_rows: pa.Table, r_keys: Sequence[str], s_keys: Sequence[str], i, j, squares):
    """Of the row pairs i, j those that are the nearest of their key pair, one for each."""
    sides = []
    for rows, keys, at in ((r_rows, r_keys, i), (s_rows, s_keys, j)):
        used, place = np.unique(at, return_inverse=True)
        sides.append(_key_numbers(rows.select(keys).take(pa.array(used)), keys)[place])
    order = np.lexsort((squares, *sides))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(sides[0][order]) != 0) | (np.diff(sides[1][order]) != 0)
    keep = order[first]
    return i[keep], j[keep], squares[keep]


def key_counts(r: DataFrame, s: DataFrame, eps_values: Sequence[float], r_cols: Sequence[str] = ("id",), s_cols: Sequence[str] = ("id",)) -> DataFrame:
    """(r_<cols>, n0, n1, ...): per R key, how many distinct S keys have a row within each of eps_values of one
    of its rows. Keys with none within the largest are absent."""
    eps_values = [validate_eps(e) for e in eps_values]
    eps, limits = max(eps_values), [square_limit(e) for e in eps_values]
    names = [f"n{i}" for i in range(len(limits))]
    r_keys, s_keys = ["r_" + c for c in r_cols], ["s_" + c for c in s_cols]

    # Lines are parsed once; the steps below read the points several times.
    finite = is_finite(F.col("x")) & is_finite(F.col("y"))
    r, s = (storage.stored(side.select(*cols, "x", "y").where(finite), "points") for side, cols in ((r, r_cols), (s, s_cols)))

    options = dict(cell_factor=TILE, replicate="s", salt_block=TILE_ROWS)
    hot = storage.stored(hot_cell_plan(r, s, eps, r_cols, s_cols, **options), "hot-cells")
    placed = _placed(r, r_cols, eps * TILE), _placed(s, s_cols, None)
    # Where a tile is split, the rows of a key stay together unless it has many.
    apart = lambda side, cols: F.xxhash64(*[side + c for c in cols], *[F.when(F.col(side + "kind") == MANY, F.col(side + c)) for c in ("x", "y")])
    home, reach, tile = meeting(
        *placed, eps, [*r_cols, "kind"], [*s_cols, "kind"], hot=hot, spread=(apart("r_", r_cols), apart("s_", s_cols)), **options
    )
    types = {f.name: f.dataType for f in [*home.schema, *reach.schema]}
    schema = ", ".join([f"`{c}` {types[c].simpleString()}" for c in r_keys + s_keys] + ["paired BOOLEAN", "square DOUBLE"] + [f"{n} BIGINT" for n in names])

    def count(r_rows: pa.Table, s_rows: pa.Table) -> pa.Table:
        rx, ry, r_kind = (r_rows[c].to_numpy() for c in ("r_x", "r_y", "r_kind"))
        sx, sy, s_kind = (s_rows[c].to_numpy() for c in ("s_x", "s_y", "s_kind"))
        found = np.zeros((len(rx), len(limits)), np.int64)
        r_one, s_one, r_more, s_more = (np.flatnonzero(at) for at in (r_kind == ONE, s_kind == ONE, r_kind != ONE, s_kind != ONE))
        for i, _, squares in near_blocks(rx[r_one], ry[r_one], sx[s_one], sy[s_one], eps):
            # Sums of small numbers are much faster; a row may hold more than they can count.
            small = np.uint16 if squares.shape[1] < 1 << 16 else np.int64
            for k, limit in enumerate(limits):
                found[r_one[i], k] += (squares <= limit).sum(axis=1, dtype=small)
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for i, j, squares in near_blocks(rx[r_more], ry[r_more], sx, sy, eps):
            a, b = np.nonzero(squares <= max(limits))
            pairs.append((r_more[i[a]], j[b], squares[a, b]))
        for j, i, squares in near_blocks(sx[s_more], sy[s_more], rx[r_one], ry[r_one], eps):
            b, a = np.nonzero(squares <= max(limits))
            pairs.append((r_one[i[a]], s_more[j[b]], squares[b, a]))
        i, j, squares = _least_by_key(r_rows, s_rows, r_keys, s_keys, *(np.concatenate(part) for part in zip(*pairs)))
        # Pairs of a key with many positions may come from other tiles too.
        many = (r_kind[i] == MANY) | (s_kind[j] == MANY)
        for k, limit in enumerate(limits):
            found[:, k] += np.bincount(i[~many & (squares <= limit)], minlength=len(rx))
        i, j, squares = i[many], j[many], squares[many]

        own = np.flatnonzero(found.max(axis=1) > 0)
        rows, none = np.concatenate([own, i]), np.zeros(len(i), np.int64)
        columns = [r_rows[c].take(pa.array(rows)) for c in r_keys]
        others = pa.array(np.concatenate([np.zeros(len(own), np.int64), j]), mask=np.arange(len(rows)) < len(own))
        columns += [s_rows[c].take(others) for c in s_keys]
        columns += [pa.array(np.arange(len(rows)) >= len(own)), pa.array(np.concatenate([np.zeros(len(own)), squares]))]
        columns += [pa.array(np.concatenate([found[own, k], none])) for k in range(len(limits))]
        return pa.table(columns, names=[*r_keys, *s_keys, "paired", "square", *names])

    met = home.groupBy(*tile).cogroup(reach.groupBy(*tile)).applyInArrow(count, schema)
    # A pair counts once, by its smallest distance.
    sums = [F.sum(n).alias(n) for n in names]
    each = met.groupBy(*r_keys, *s_keys, "paired").agg(F.min("square").alias("square"), *sums)
    once = [(F.col(n) + (F.col("paired") & (F.col("square") <= F.lit(limit))).cast("long")).alias(n) for limit, n in zip(limits, names)]
    return each.select(*r_keys, *once).groupBy(*r_keys).agg(*sums)


def nearest_within(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """(s_id, r_id, distance): per S id with a match, the nearest R id within eps, ties to the smallest R id in
    binary text order. Each tile gives one row at most per S row, whatever number of R rows is near."""
    eps = validate_eps(eps)
    options = dict(cell_factor=TILE, replicate="s", salt_block=TILE_ROWS)
    r, s = (storage.stored(side.select("id", "x", "y"), "points") for side in (r, s))
    hot = storage.stored(hot_cell_plan(s, r, eps, **options), "hot-cells")
    # The side in its home tile is called r by the join; here it is S.
    home, reach, tile = meeting(s, r, eps, ["id"], ["id"], hot=hot, **options)

    def choose(own: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("s_id")
        best, chosen = np.full(len(own), np.inf), np.full(len(own), len(others))
        for i, j, squares in near_blocks(*(side[c].to_numpy() for side, c in ((own, "r_x"), (own, "r_y"), (others, "s_x"), (others, "s_y"))), eps):
            # A point's R points all come in one block. Distances may tie where their squares do not.
            distances = np.sqrt(squares, out=squares)
            best[i] = distances.min(axis=1)
            chosen[i] = np.where(distances == best[i][:, None], j, len(others)).min(axis=1)
        rows = np.flatnonzero(best <= eps)
        found = [own["r_id"].take(pa.array(rows)), others["s_id"].take(pa.array(chosen[rows])), pa.array(best[rows])]
        return pa.table(found, names=["s_id", "r_id", "distance"])

    each = home.groupBy(*tile).cogroup(reach.groupBy(*tile)).applyInArrow(choose, "s_id STRING, r_id STRING, distance DOUBLE")
    first = each.groupBy("s_id").agg(F.min(F.struct("distance", "r_id")).alias("first"))
    return first.select("s_id", "first.r_id", "first.distance")

"""The distance join: every (R row, S row) with sqrt(dx*dx + dy*dy) <= eps.

Catalyst plans a bare distance predicate as a nested-loop join, so the join is rewritten by
hand into an equi-join on grid cells. R stays in its home cell, S is copied to each cell its
eps-box reaches, and the exact distance test runs as the join condition. Each matching row pair
meets in exactly one cell, so row-level results need no deduplication.

Skew: a cell can hold a large share of all points (rail yards, city centres). Cells with more
than `salt_block` rows on either side are split: their R rows are spread over `a` salts and
their S copies over `b` salts, and each side is replicated across the other's salts, so every
row pair still meets exactly once while no task sees more than about salt_block rows of each
side. The split plan is a per-cell count aggregate, computed when the join is built and written to
the shared folder. Spark then broadcasts it or not by its real size, so any number of hot cells is
split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima import storage
from proxima.functions.geometry import point_distance, validate_eps, within_distance
from proxima.functions.grid import REACH_SLACK, assign_cells, join_cell, reach_cells
from proxima.functions.text import is_finite

DEFAULT_SALT_BLOCK = 20000


def _side(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.col(c).alias(prefix + c) for c in cols],
        F.col("x").alias(prefix + "x"),
        F.col("y").alias(prefix + "y"),
    )


def _finite(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are both finite; the others can never be within a finite eps."""
    return df.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def _hot_cells(home: DataFrame, reach_home: DataFrame, reach_cells_away: int, block: int) -> DataFrame:
    """Per hot cell, the salt counts a (home side) and b (reaching side).

    Both sides are counted per home cell, one grouped count over N rows. The reaching side's
    counts (one row per occupied cell, not per point) are then spread to the cells within
    reach_cells_away, which bounds from above how many copies land in each cell. Cells over
    `block` rows on either side are hot."""
    blk = F.lit(int(block))
    tagged = home.select("cx", "cy", F.lit(1).alias("h")).unionByName(reach_home.select("cx", "cy", F.lit(0).alias("h")))
    counted = tagged.groupBy("cx", "cy").agg(F.sum("h").alias("n_home"), F.sum(F.lit(1) - F.col("h")).alias("n_q"))
    offsets = F.sequence(F.lit(-int(reach_cells_away)), F.lit(int(reach_cells_away)))
    spread = (
        counted.where(F.col("n_q") > 0)
        .withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .select((F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "n_q")
        .groupBy("cx", "cy")
        .agg(F.sum("n_q").alias("n_reach"))
    )
    stats = counted.select("cx", "cy", "n_home").join(spread, ["cx", "cy"], "full")
    n_home = F.coalesce(F.col("n_home"), F.lit(0))
    n_reach = F.coalesce(F.col("n_reach"), F.lit(0))
    return stats.where((n_home > blk) | (n_reach > blk)).select(
        "cx",
        "cy",
        F.greatest(F.ceil(n_home / blk), F.lit(1)).cast("int").alias("a"),
        F.greatest(F.ceil(n_reach / blk), F.lit(1)).cast("int").alias("b"),
    )


def meeting(
    r: DataFrame,
    s: DataFrame,
    eps: float,
    r_cols: Sequence[str],
    s_cols: Sequence[str],
    *,
    cell_factor: float = 2.0,
    replicate: str = "r",
    salt: bool = True,
    salt_block: int = DEFAULT_SALT_BLOCK,
    hot: DataFrame | None = None,
    spread: tuple[Column, Column] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """The side in its home cell, the side copied to the cells it reaches, and the columns on which every pair
    within eps meets exactly once. Rows of a split cell are dealt by the hashes in spread, those of r and of s;
    without it, by all their columns."""
    home, reach, home_df, reach_df, reach_home, away = _cells(r, s, eps, r_cols, s_cols, cell_factor, replicate)

    if salt and hot is None:
        hot = storage.stored(_hot_cells(home, reach_home, away, salt_block), "hot-cells")
    if salt:
        home = home.join(hot, ["cx", "cy"], "left")
        reach = reach.join(hot, ["cx", "cy"], "left")
        one = F.lit(1)
        r_hash, s_hash = spread or (None, None)
        home_hash, reach_hash = (r_hash, s_hash) if replicate == "s" else (s_hash, r_hash)
        home_hash = F.xxhash64(*home_df.columns) if home_hash is None else home_hash
        reach_hash = F.xxhash64(*reach_df.columns) if reach_hash is None else reach_hash
        a_home = F.coalesce(F.col("a"), one)
        b_home = F.coalesce(F.col("b"), one)
        home = home.select(
            *[c for c in home.columns if c not in ("a", "b")],
            F.pmod(home_hash, a_home).cast("int").alias("ra"),
            F.explode(F.sequence(F.lit(0), b_home - one)).alias("sb"),
        )
        reach = reach.select(
            *[c for c in reach.columns if c not in ("a", "b")],
            F.explode(F.sequence(F.lit(0), a_home - one)).alias("ra"),
            F.pmod(reach_hash, b_home).cast("int").alias("sb"),
        )
        keys = ["cx", "cy", "ra", "sb"]
    else:
        keys = ["cx", "cy"]
    return home, reach, keys


def distance_join_rows(
    r: DataFrame,
    s: DataFrame,
    eps: float,
    r_cols: Sequence[str] = ("id",),
    s_cols: Sequence[str] = ("id",),
    *,
    with_distance: bool = False,
    cell_factor: float = 2.0,
    replicate: str = "r",
    salt: bool = True,
    salt_block: int = DEFAULT_SALT_BLOCK,
    hot: DataFrame | None = None,
) -> DataFrame:
    """All matching (R row, S row) combinations, repeats kept.

    r and s need columns x, y and the columns named in r_cols / s_cols, which come out prefixed
    r_ and s_. Rows with a null, NaN or infinite coordinate never match. cell_factor sets the
    cell side to cell_factor * eps; replicate chooses which side is copied to neighbor cells.
    """
    eps = validate_eps(eps)
    home, reach, keys = meeting(
        r, s, eps, r_cols, s_cols, cell_factor=cell_factor, replicate=replicate, salt=salt, salt_block=salt_block, hot=hot
    )
    joined = home.join(reach, keys, "inner")
    distance = point_distance(F.col("r_x"), F.col("r_y"), F.col("s_x"), F.col("s_y"))
    matched = joined.where(distance <= F.lit(eps))
    out = [F.col("r_" + c) for c in r_cols] + [F.col("s_" + c) for c in s_cols]
    if with_distance:
        out.append(distance.alias("distance"))
    return matched.select(*out)


def _cells(r, s, eps, r_cols, s_cols, cell_factor, replicate):
    """The home side with its cell and the reaching side copied to its cells."""
    if cell_factor < 1.0:
        raise ValueError("cell_factor must be at least 1")
    if replicate not in ("r", "s"):
        raise ValueError("replicate must be 'r' or 's'")
    g = eps * float(cell_factor)
    left = _side(_finite(r), "r_", r_cols)
    right = _side(_finite(s), "s_", s_cols)
    home_df, home_p, reach_df, reach_p = (left, "r_", right, "s_") if replicate == "s" else (right, "s_", left, "r_")

    # Coordinates are finite here, so cells are never null; saying so keeps Catalyst from
    # adding not-null filters to the join branch only, which lets the salt plan and the join
    # share (and reuse) the same scan and shuffle of each side.
    home = home_df.withColumn("cx", join_cell(F.col(home_p + "x"), g)).withColumn(
        "cy", join_cell(F.col(home_p + "y"), g)
    )
    reach = reach_cells(
        reach_df.withColumn("x", F.col(reach_p + "x")).withColumn("y", F.col(reach_p + "y")), eps, g
    ).drop("x", "y")
    reach_home = reach_df.select(
        join_cell(F.col(reach_p + "x"), g).alias("cx"),
        join_cell(F.col(reach_p + "y"), g).alias("cy"),
    )
    away = math.ceil(eps / g + REACH_SLACK)
    return home, reach, home_df, reach_df, reach_home, away


def hot_cell_plan(
    r: DataFrame,
    s: DataFrame,
    eps: float,
    r_cols: Sequence[str] = ("id",),
    s_cols: Sequence[str] = ("id",),
    *,
    cell_factor: float = 2.0,
    replicate: str = "r",
    salt_block: int = DEFAULT_SALT_BLOCK,
    salt: bool = True,
    with_distance: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """The salt plan (cx, cy, a, b) of a join of r and s, to share among several joins. It
    takes the join's keyword options; salt, with_distance and hot do not change the plan."""
    home, _, _, _, reach_home, away = _cells(r, s, validate_eps(eps), r_cols, s_cols, cell_factor, replicate)
    return _hot_cells(home, reach_home, away, salt_block)


def key_positions(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame, Callable[[DataFrame, DataFrame], list[Column]]]:
    """(cols, x, y) of the keys whose finite rows have exactly one position; for the keys with several, their
    _rows and the _low_ and _high_ ends of x and y; and the condition that joins these keys to rows.

    The split is a grouped min and max of the position per key: a partial aggregate with
    constant state, so a key held by a third of all rows is still combined map-side."""
    # Plain numbers, unlike structs, are aggregated in place, without sorting the rows first.
    ends = [end(c).alias(f"_{name}_{c}") for c in ("x", "y") for name, end in (("low", F.min), ("high", F.max))]
    # With this filter both parts below read every column, so Spark groups the rows once for the two.
    spread = _finite(df).groupBy(*cols).agg(*ends, F.count("*").alias("_rows")).where("_rows > 0")
    one = (F.col("_low_x") == F.col("_high_x")) & (F.col("_low_y") == F.col("_high_y"))
    single = spread.where(one).select(*cols, F.col("_low_x").alias("x"), F.col("_low_y").alias("y"))
    keys = spread.where(~one).withColumnsRenamed({c: "_k_" + c for c in cols})
    return single, keys, lambda rows, keys: [rows[c].eqNullSafe(keys["_k_" + c]) for c in cols]


def positions(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct (cols, x, y) of the finite rows, split into keys seen at exactly one position
    and keys seen at several. Only the rows of the latter are fetched again (a semi-join on the key)."""
    pts = _finite(df).select(*cols, "x", "y")
    single, keys, same = key_positions(pts, cols)
    return single, pts.join(keys, same(pts, keys), "left_semi").dropDuplicates()


def distance_join(
    r: DataFrame,
    s: DataFrame,
    eps: float,
    r_cols: Sequence[str] = ("id",),
    s_cols: Sequence[str] = ("id",),
    *,
    with_distance: bool = False,
    **options,
) -> DataFrame:
    """Matches at the level of the named columns: distinct (r_<cols>, s_<cols>) combinations
    that have at least one matching row pair, with the smallest distance if asked.

    Rows that agree on the named columns and on x, y yield the same matches, so each side is
    first reduced to distinct (cols, x, y), which collapses repeated lines and landed-twice
    files map-side. A key seen at a single position then produces each of its pairs exactly
    once, so pairs of two such keys are final as they come out of the join; only pairs that
    involve a key with several positions go through the distinct shuffle. The three joins
    share one salt plan.
    """
    eps = validate_eps(eps)
    r_one, r_many = positions(r, r_cols)
    s_one, s_many = positions(s, s_cols)
    s_all = s_one.unionByName(s_many)
    if options.get("salt", True) and options.get("hot") is None:
        options = dict(options, hot=storage.stored(hot_cell_plan(r, s, eps, r_cols, s_cols, **options), "hot-cells"))
    keys = ["r_" + c for c in r_cols] + ["s_" + c for c in s_cols]

    def rows(a: DataFrame, b: DataFrame) -> DataFrame:
        return distance_join_rows(a, b, eps, r_cols, s_cols, with_distance=with_distance, **options)

    unique = rows(r_one, s_one)
    repeated = rows(r_many, s_all).unionByName(rows(r_one, s_many))
    if with_distance:
        return unique.unionByName(repeated.groupBy(*keys).agg(F.min("distance").alias("distance")))
    return unique.unionByName(repeated.select(*keys).distinct())


def distance_pairs(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """The core operator: distinct (r_id, s_id) pairs within eps."""
    return distance_join(r, s, eps, ("id",), ("id",), **options)


def rows_near(points: DataFrame, others: DataFrame, eps: float, cell_factor: float = 2.0) -> DataFrame:
    """The rows of points that have any row of others within eps, each once.

    A semi-join: it stops at the first match of a row and makes no pairs. Spark splits a crowded cell of
    points among tasks by itself, as rows of points need not meet each other."""
    size = validate_eps(eps) * float(cell_factor)
    near = reach_cells(_finite(others).select("x", "y").distinct(), eps, size).select(
        "cx", "cy", F.col("x").alias("other_x"), F.col("y").alias("other_y")
    )
    left = assign_cells(_finite(points), size)
    close = within_distance(left["x"], left["y"], near["other_x"], near["other_y"], eps)
    return left.join(near, (left["cx"] == near["cx"]) & (left["cy"] == near["cy"]) & close, "left_semi").drop("cx", "cy")


def candidate_pairs(r: DataFrame, s: DataFrame, cell_size: float) -> DataFrame:
    """The cell equi-join before the distance test: R in its home cell, S copied to the 3 by 3
    block around its home cell. Candidates contain every pair within cell_size."""
    left = assign_cells(_finite(r), cell_size).select(
        F.col("id").alias("r_id"), F.col("x").alias("r_x"), F.col("y").alias("r_y"), "cx", "cy"
    )
    right = reach_cells(_finite(s), cell_size, cell_size).select(
        F.col("id").alias("s_id"), F.col("x").alias("s_x"), F.col("y").alias("s_y"), "cx", "cy"
    )
    return left.join(right, ["cx", "cy"], "inner").select("r_id", "r_x", "r_y", "s_id", "s_x", "s_y")

"""Grid cells for the distance join.

A point's home cell is (floor(x / g), floor(y / g)), rounding toward minus infinity. The join
places one side in its home cell and copies the other side to every cell that its eps-box
reaches, so each matching row pair meets in exactly one cell and no deduplication is needed.

The join's cell indexes are clamped to +-2^31 before the floor. Clamping is monotone and never moves two
points further apart in cell units, so the neighbor relation survives; it only folds far-out
coordinates (dirty data such as 1e30) into edge cells instead of overflowing a long. Within
+-2^31 cells the rounding error of x / g stays below 2^-21 cell, which the 2^-20 slack on the
reach covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_LIMIT = float(2**31)
REACH_SLACK = 2.0**-20


def cell_index(coord: Column, cell_size: float) -> Column:
    """floor(coord / cell_size) as BIGINT; what a BIGINT cannot hold goes to +-2^62."""
    u = coord / F.lit(float(cell_size))
    return F.floor(F.least(F.greatest(u, F.lit(-float(2**62))), F.lit(float(2**62))))


def join_cell(coord: Column, cell_size: float) -> Column:
    """The cell index that the join uses, clamped to +-2^31 and never null."""
    return _clamped_floor(coord / F.lit(float(cell_size)))


def _clamped_floor(u: Column) -> Column:
    return F.coalesce(F.floor(F.least(F.greatest(u, F.lit(-CELL_LIMIT)), F.lit(CELL_LIMIT))), F.lit(0))


def assign_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the home cell cx, cy that the joins use for each point."""
    return points.withColumns({"cx": join_cell(F.col("x"), cell_size), "cy": join_cell(F.col("y"), cell_size)})


def cell_key(cx: Column, cy: Column) -> Column:
    """Display form 'cx_cy' of a cell."""
    return F.concat_ws("_", cx.cast("string"), cy.cast("string"))


def expand_cells(points: DataFrame, cell_size: float, radius: int = 1) -> DataFrame:
    """Copy each point to its home cell and the cells within `radius` on both axes (3 by 3 for
    radius 1). The copies carry the target cell in cx, cy."""
    home_x = cell_index(F.col("x"), cell_size)
    home_y = cell_index(F.col("y"), cell_size)
    r = F.lit(int(radius))
    return (
        points.withColumn("cx", F.explode(F.sequence(home_x - r, home_x + r)))
        .withColumn("cy", F.explode(F.sequence(home_y - r, home_y + r)))
    )


def reach_cells(points: DataFrame, eps: float, cell_size: float) -> DataFrame:
    """Copy each point to every cell that its closed eps-box reaches, padded by a small slack.

    With cell_size = eps this is the 3 by 3 block (rarely 4 on an axis, at the slack edge); a
    larger cell_size gives fewer copies per point and more candidates per cell.
    """
    g = float(cell_size)
    reach = F.lit(float(eps) / g + REACH_SLACK)
    ux = F.col("x") / F.lit(g)
    uy = F.col("y") / F.lit(g)
    return (
        points.withColumn("cx", F.explode(F.sequence(_clamped_floor(ux - reach), _clamped_floor(ux + reach))))
        .withColumn("cy", F.explode(F.sequence(_clamped_floor(uy - reach), _clamped_floor(uy + reach))))
    )

"""Grid-cell diagnostics: occupancy, the hottest cells of a join, and per-cell groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.grid import cell_index, expand_cells

#: Cells are grouped in tiles of 2**TILE_BITS cells a side.
TILE_BITS = 6


def _home(points: DataFrame, g: float) -> DataFrame:
    return points.select(cell_index(F.col("x"), g).alias("cx"), cell_index(F.col("y"), g).alias("cy"))


def occupancy(r: DataFrame, s: DataFrame, cell_size: float) -> DataFrame:
    """(cx, cy, r_points, s_points): kept rows per home cell, for cells holding any row."""
    tagged = (
        _home(r, cell_size).select("cx", "cy", F.lit(1).alias("is_r"))
        .unionByName(_home(s, cell_size).select("cx", "cy", F.lit(0).alias("is_r")))
    )
    return tagged.groupBy("cx", "cy").agg(
        F.sum("is_r").cast("bigint").alias("r_points"),
        F.sum(F.lit(1) - F.col("is_r")).cast("bigint").alias("s_points"),
    )


def hot_cells(r: DataFrame, s: DataFrame, cell_size: float, n: int = 20) -> DataFrame:
    """The n cells with the largest work = R rows in the cell x S rows in its 3 by 3 block.

    Only per-cell counts move: S is counted per home cell first and the counts (not the rows)
    are spread to the nine cells around, so the plan never shuffles the points themselves."""
    r_cells = _home(r, cell_size).groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("r_points"))
    s_cells = _home(s, cell_size).groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.sequence(F.lit(-1), F.lit(1))
    s_near = (
        s_cells.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .select((F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "n")
        .groupBy("cx", "cy")
        .agg(F.sum("n").alias("s_points_near"))
    )
    joined = r_cells.join(s_near, ["cx", "cy"], "left").select(
        "cx", "cy", "r_points",
        F.coalesce(F.col("s_points_near"), F.lit(0)).cast("bigint").alias("s_points_near"),
    ).withColumn("work", F.col("r_points") * F.col("s_points_near"))
    order = [F.desc("work"), F.asc("cx"), F.asc("cy")]
    top = joined.orderBy(*order).limit(int(n))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "cx", "cy", "r_points", "s_points_near", "work"
    )


def cell_groups(r: DataFrame, s: DataFrame, cell_size: float) -> DataFrame:
    """(cx, cy, r_ids, s_ids): per cell, the ids of all rows copied there from their 3 by 3
    block, sorted, repeats kept; an absent side gives an empty list.

    Each output row holds a whole cell's ids, so its size follows the densest cell. Points are shuffled
    once to the square tile of cells they lie in, or to several at its edge. The nine copies of a point are
    made inside the tile, where its cells are grouped without moving them again."""
    tile = lambda cell: F.shiftright(cell, TILE_BITS)
    near = lambda cell: F.explode(F.array_distinct(F.array(tile(cell - 1), tile(cell + 1))))
    points = r.select("id", "x", "y", F.lit(True).alias("is_r")).unionByName(s.select("id", "x", "y", F.lit(False).alias("is_r")))
    points = points.withColumn("tx", near(cell_index(F.col("x"), cell_size))).withColumn("ty", near(cell_index(F.col("y"), cell_size)))
    copies = expand_cells(points.repartition("tx", "ty"), cell_size)
    grouped = copies.where((tile(F.col("cx")) == F.col("tx")) & (tile(F.col("cy")) == F.col("ty"))).groupBy("tx", "ty", "cx", "cy").agg(
        F.collect_list(F.when(F.col("is_r"), F.col("id"))).alias("r_ids"),
        F.collect_list(F.when(~F.col("is_r"), F.col("id"))).alias("s_ids"),
    )
    return grouped.select("cx", "cy", F.array_sort("r_ids").alias("r_ids"), F.array_sort("s_ids").alias("s_ids"))

"""Input quality: rejection reasons, out-of-range and misplaced points, repeated ids and lines.

Counts that need a distinct inside a group are computed in two explicit steps (distinct on the
finer key, then a partial-and-final count), so a hot id or a very common line is never gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.functions.geometry import in_box, out_of_range
from proxima.sources.lines import REASONS, parse_lines

SIDED_POINT_COLUMNS = ["side", "src_file", "line_no", "region", "id", "x", "y"]


def out_of_range_rows(points: DataFrame) -> DataFrame:
    """(side, src_file, line_no, id, x, y) for rows with abs(x) > 180 or abs(y) > 90."""
    return points.where(out_of_range(F.col("x"), F.col("y"))).select("side", "src_file", "line_no", "id", "x", "y")


def repeated_ids(points: DataFrame) -> DataFrame:
    """(side, id, rows, positions, files) for ids held by more than one row of a side."""
    rows = points.groupBy("side", "id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    positions = points.select("side", "id", "x", "y").distinct().groupBy("side", "id").agg(
        F.count(F.lit(1)).alias("positions")
    )
    files = points.select("side", "id", "src_file").distinct().groupBy("side", "id").agg(
        F.count(F.lit(1)).alias("files")
    )
    return rows.join(positions, ["side", "id"]).join(files, ["side", "id"]).select(
        "side", "id", "rows", "positions", "files"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """(side, line, copies, files) for line texts held by more than one row, compared byte for
    byte (no stripping)."""
    per_file = lines.groupBy("side", "line", "src_file").agg(F.count(F.lit(1)).alias("n"))
    per_line = per_file.groupBy("side", "line").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_line.where(F.col("copies") > 1)


def input_quality(rail_lines: DataFrame, landmark_lines: DataFrame) -> DataFrame:
    """Per side and region: lines, kept, one count per rejection reason, out_of_range and
    repeated_ids (distinct ids of the region's kept rows that occur on more than one kept row
    of the side, in any region)."""
    parsed = parse_lines(rail_lines).select(F.lit("R").alias("side"), "*").unionByName(
        parse_lines(landmark_lines).select(F.lit("S").alias("side"), "*")
    )
    kept = F.col("reason").isNull()
    base = parsed.groupBy("side", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        *[F.count_if(F.col("reason") == F.lit(reason)).alias(reason) for reason in REASONS],
        F.count_if(kept & out_of_range(F.col("x"), F.col("y"))).alias("out_of_range"),
    )
    points = parsed.where(kept)
    multi = points.groupBy("side", "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("side", "id")
    region_ids = points.select("side", "region", "id").distinct()
    repeated = (
        region_ids.join(multi, ["side", "id"], "left_semi")
        .groupBy("side", "region")
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    return base.join(repeated, ["side", "region"], "left").select(
        "side", "region", "lines", "kept", *REASONS, "out_of_range",
        F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("bigint").alias("repeated_ids"),
    )


def outside_region(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose (x, y) lies outside the closed box of their region; a region without a box
    puts all its rows outside."""
    boxes = regions.select("region", "min_x", "min_y", "max_x", "max_y")
    joined = points.join(boxes, "region", "left")
    inside = in_box(F.col("x"), F.col("y"), F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y"))
    return joined.where(~F.coalesce(inside, F.lit(False))).select(*SIDED_POINT_COLUMNS)


def swapped_axis(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows outside their region's box whose swapped (y, x) lies inside it."""
    boxes = regions.select("region", "min_x", "min_y", "max_x", "max_y")
    joined = points.join(boxes, "region", "inner")
    inside = in_box(F.col("x"), F.col("y"), F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y"))
    swapped = in_box(F.col("y"), F.col("x"), F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y"))
    return joined.where(~inside & swapped).select(*SIDED_POINT_COLUMNS)


def repair_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """points(region, x, y, ...) with x and y put right where that takes them into their region's box, and
    `repair`, what was done: 'none', 'shifted' (x by 360), 'swapped' (x and y), 'failed' if nothing helps, or
    'no_box'. Repaired points stay as they are in another run."""
    box = ["min_x", "min_y", "max_x", "max_y"]
    x, y = F.col("x"), F.col("y")
    tries = [("none", x, y), ("shifted", x - 360, y), ("shifted", x + 360, y), ("swapped", y, x)]
    made = F.when(F.col("min_x").isNull(), F.struct(F.lit("no_box").alias("repair"), x.alias("x"), y.alias("y")))
    for name, to_x, to_y in tries:
        made = made.when(in_box(to_x, to_y, *map(F.col, box)), F.struct(F.lit(name).alias("repair"), to_x.alias("x"), to_y.alias("y")))
    made = made.otherwise(F.struct(F.lit("failed").alias("repair"), x.alias("x"), y.alias("y")))
    found = points.join(regions.select("region", *box), "region", "left").withColumn("made", made)
    return found.select(*[F.col(f"made.{c}").alias(c) if c in ("x", "y") else c for c in points.columns], "made.repair")

"""Named queries over a data set folder.

Each function takes (spark, folder), reads the folder's tables and returns a lazy DataFrame with
the columns its docstring names. Parameters default to the usual thresholds for these tables (eps 0.003 / 0.006 / 0.008 /
0.012, k 100 / 200) and can be passed by keyword.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage, tables
from proxima.functions.geometry import flag_out_of_range, point_label, validate_eps, validate_k
from proxima.operators import approx, cells, counts, files, graph, quality, tally
from proxima.operators.join import distance_pairs
from proxima.sources.lines import read_points, rejected_lines as reject
from proxima.streaming import proximity as proximity_stream

REFERENCE_EPS = (0.003, 0.006, 0.008, 0.012)
REFERENCE_K = (100, 200)
SWEEP_EPS = tuple(i / 1000 for i in range(1, 13))
GRID_K = (10, 100, 200)


def _rs(spark: SparkSession, folder: str):
    return tables.rail_points(spark, folder), tables.landmark_points(spark, folder)


# Scans ------------------------------------------------------------------------------------


def read_rail_points(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, line_no, region, id, x, y) for every rail line that parses."""
    return tables.rail_points(spark, folder)


def read_landmark_points(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, line_no, region, id, x, y) for every landmark line that parses."""
    return tables.landmark_points(spark, folder)


def read_points_mixed_sep(spark: SparkSession, folder: str) -> DataFrame:
    """Rail points, also accepting comma-separated lines (those without any tab)."""
    return read_points(tables.rail_lines(spark, folder), sep="mixed")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(side, src_file, line_no, line, reason) for every line the lenient scan drops."""
    r = reject(tables.rail_lines(spark, folder)).select(F.lit("R").alias("side"), "*")
    s = reject(tables.landmark_lines(spark, folder)).select(F.lit("S").alias("side"), "*")
    return r.unionByName(s)


def out_of_range_points(spark: SparkSession, folder: str) -> DataFrame:
    """Kept points with abs(x) > 180 or abs(y) > 90, per side."""
    return quality.out_of_range_rows(_sided_points(spark, folder))


def point_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, line_no, label) with label 'Point(id, x, y)' at six decimals."""
    r = tables.rail_points(spark, folder)
    return r.select("src_file", "line_no", point_label(F.col("id"), F.col("x"), F.col("y")).alias("label"))


def _sided_points(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _rs(spark, folder)
    return r.select(F.lit("R").alias("side"), "*").unionByName(s.select(F.lit("S").alias("side"), "*"))


# Distance join and counts -----------------------------------------------------------------


def distance_join_pairs(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Distinct (r_id, s_id) within eps."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return distance_pairs(r, s, eps)


def distance_join_row_pairs(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Every matching (R row, S row): r_src_file, r_line_no, s_src_file, s_line_no, r_id, s_id."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.row_pairs(r, s, eps)


def pair_count(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Query A: one row, pair_count."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.pair_count(r, s, eps)


def pair_count_unique_ids(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Query A over the registers of nodes and sites, which hold each id once: one row, pair_count."""
    eps = validate_eps(eps)
    r = tables.table(spark, folder, tables.RAIL_NODES).withColumnRenamed("node_id", "id")
    s = tables.table(spark, folder, tables.LANDMARK_SITES).withColumnRenamed("site_id", "id")
    return counts.pair_count_unique(r, s, eps)


def pair_count_rows(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Query A over row combinations: one row, pair_count."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.pair_count_rows(r, s, eps)


def neighbor_counts(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(r_id, neighbor_count) for R ids with at least one S id within eps."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.neighbor_counts(r, s, eps)


def dense_points(spark: SparkSession, folder: str, eps: float = 0.003, k: int = 100) -> DataFrame:
    """Query B: (r_id, neighbor_count) with neighbor_count > k."""
    eps, k = validate_eps(eps), validate_k(k)
    r, s = _rs(spark, folder)
    return counts.dense_points(r, s, eps, k)


def dense_points_rows(spark: SparkSession, folder: str, eps: float = 0.003, k: int = 100) -> DataFrame:
    """Query B over row combinations: (r_id, neighbor_count) with the row-pair count > k."""
    eps, k = validate_eps(eps), validate_k(k)
    r, s = _rs(spark, folder)
    return counts.dense_points_rows(r, s, eps, k)


def pair_distances(spark: SparkSession, folder: str, eps: float = 0.012) -> DataFrame:
    """(r_id, s_id, distance): distinct pairs within eps and their smallest distance."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.pair_distances(r, s, eps)


def reverse_neighbor_counts(spark: SparkSession, folder: str, eps: float = 0.006) -> DataFrame:
    """(s_id, neighbor_count): distinct R ids within eps of each S id."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.reverse_neighbor_counts(r, s, eps)


def landmarks_near_rail(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(s_id) with at least one R point within eps."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.landmarks_near(r, s, eps)


def landmarks_far_from_rail(spark: SparkSession, folder: str, eps: float = 0.012) -> DataFrame:
    """(s_id) with no R point within eps."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.landmarks_far(r, s, eps)


def nearest_rail_within_eps(spark: SparkSession, folder: str, eps: float = 0.012) -> DataFrame:
    """(s_id, r_id, distance): the nearest R id within eps of each S id."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return tally.nearest_within(r, s, eps)


def pair_count_by_region(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(region, pair_count) by the region of the matching R rows."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.pair_count_by_region(r, s, eps)


def cross_region_pairs(spark: SparkSession, folder: str, eps: float = 0.012) -> DataFrame:
    """(r_region, s_region, pair_count) for matches between different regions."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.cross_region_pairs(r, s, eps)


def neighbor_count_histogram(spark: SparkSession, folder: str, eps: float = 0.006) -> DataFrame:
    """(neighbor_count, ids): how many R ids have each count."""
    return counts.neighbor_count_histogram(neighbor_counts(spark, folder, eps))


def top_dense_points(spark: SparkSession, folder: str, eps: float = 0.006, n: int = 100) -> DataFrame:
    """(rank, r_id, neighbor_count) for the n R ids with the most neighbors."""
    return counts.top_dense(neighbor_counts(spark, folder, eps), n)


def dense_points_by_region(spark: SparkSession, folder: str, eps: float = 0.006, k: int = 100) -> DataFrame:
    """(region, dense_ids, r_ids) per region of the R rows."""
    eps, k = validate_eps(eps), validate_k(k)
    r, s = _rs(spark, folder)
    return counts.dense_ids_by_region(r, counts.dense_points(r, s, eps, k))


def landmark_coverage_by_region(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(region, landmarks, near, share) per region of the S rows."""
    eps = validate_eps(eps)
    r, s = _rs(spark, folder)
    return counts.landmark_coverage_by_region(r, s, eps)


def rail_self_pair_count(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """Query A of R against itself: one row, pair_count (self pairs and both orders)."""
    eps = validate_eps(eps)
    r = tables.rail_points(spark, folder)
    return counts.pair_count(r, r, eps)


def landmark_self_neighbor_counts(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(id, neighbor_count): distinct S ids within eps of each S id, itself included."""
    eps = validate_eps(eps)
    s = tables.landmark_points(spark, folder)
    return counts.neighbor_counts(s, s, eps).select(F.col("r_id").alias("id"), "neighbor_count")


# Multi-setting ----------------------------------------------------------------------------


def pair_count_sweep(spark: SparkSession, folder: str, eps_values=SWEEP_EPS) -> DataFrame:
    """(epsilon, pair_count) for each threshold, from one join."""
    r, s = _rs(spark, folder)
    return counts.pair_count_sweep(r, s, eps_values)


def dense_point_count_grid(spark: SparkSession, folder: str, eps_values=REFERENCE_EPS, k_values=GRID_K) -> DataFrame:
    """(epsilon, k, record_count) for every combination, from one join."""
    r, s = _rs(spark, folder)
    return counts.dense_point_count(r, s, eps_values, k_values)


def pair_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """(band, upper, pairs): distinct pairs within 0.012 in bands of 0.001."""
    r, s = _rs(spark, folder)
    pairs = counts.pair_distances(r, s, 0.012)
    return counts.pair_distance_histogram(pairs, 1000, 12)


def eps_for_target_pairs(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """(epsilon, pair_count): the smallest threshold i/10000 (i <= 120) reaching target pairs;
    target defaults to the number of distinct kept R ids."""
    r, s = _rs(spark, folder)
    if target is None:
        goal = r.agg(F.count_distinct("id").alias("target"))
    else:
        if isinstance(target, bool) or not isinstance(target, int) or target <= 0:
            raise ValueError("target must be a positive integer")
        goal = target
    pairs = counts.pair_distances(r, s, 120 / 10000)
    return counts.eps_for_target(pairs, goal, 120, 10000)


def pair_count_power_law(spark: SparkSession, folder: str) -> DataFrame:
    """(exponent, coefficient, points): power-law fit of the twelve-threshold sweep."""
    return counts.power_law_fit(pair_count_sweep(spark, folder))


# Cells ------------------------------------------------------------------------------------


def cell_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """(cx, cy, r_points, s_points) per home cell of side 0.003 / sqrt(2)."""
    r, s = _rs(spark, folder)
    return cells.occupancy(r, s, 0.003 / math.sqrt(2))


def hot_cells(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """(rank, cx, cy, r_points, s_points_near, work) for the n cells of side 0.003 with the most
    candidate comparisons."""
    r, s = _rs(spark, folder)
    return cells.hot_cells(r, s, 0.003, n)


def cell_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(cx, cy, r_ids, s_ids) per cell when every point is copied to its 3 by 3 block."""
    r, s = _rs(spark, folder)
    return cells.cell_groups(r, s, 0.003 / math.sqrt(2))


# Input quality ----------------------------------------------------------------------------


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per side and region: lines, kept, the four rejection reasons, out_of_range, repeated_ids."""
    return quality.input_quality(tables.rail_lines(spark, folder), tables.landmark_lines(spark, folder))


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(side, id, rows, positions, files) for ids on more than one kept row."""
    return quality.repeated_ids(_sided_points(spark, folder))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(side, line, copies, files) for raw lines held by more than one row."""
    r = tables.rail_lines(spark, folder).select(F.lit("R").alias("side"), "*")
    s = tables.landmark_lines(spark, folder).select(F.lit("S").alias("side"), "*")
    return quality.duplicate_lines(r.unionByName(s))


def points_outside_region(spark: SparkSession, folder: str) -> DataFrame:
    """Kept points lying outside their region's box (or whose region has no box)."""
    return quality.outside_region(_sided_points(spark, folder), tables.table(spark, folder, tables.REGIONS))


def swapped_axis_points(spark: SparkSession, folder: str) -> DataFrame:
    """Kept points outside their region's box that fall inside it with x and y swapped."""
    return quality.swapped_axis(_sided_points(spark, folder), tables.table(spark, folder, tables.REGIONS))


def point_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """(side, src_file, line_no, region, id, x, y, repair): all points, put right by their region's box."""
    return quality.repair_points(_sided_points(spark, folder), tables.table(spark, folder, tables.REGIONS))


def load_flagged_points(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides as one typed point table with out_of_range."""
    return flag_out_of_range(_sided_points(spark, folder))


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """(side, src_file, lines, same_as): the first file with the same content as each file."""
    r = tables.rail_lines(spark, folder).select(F.lit("R").alias("side"), "*")
    s = tables.landmark_lines(spark, folder).select(F.lit("S").alias("side"), "*")
    return files.duplicate_files(r.unionByName(s))


# Jobs with side outputs ---------------------------------------------------------------------
# A run writes into the folder given as root or out, where a later one with the same folder goes on, or
# else into a fresh folder under the session's shared folder (spark.checkpoint.dir).


REFERENCE_SETTINGS = ((0.003, 100), (0.003, 200), (0.006, 100), (0.006, 200))


# Requests -----------------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The input paths that requests may name."""
    return {"/data/in/rail": tables.rail_lines(spark, folder), "/data/in/landmark": tables.landmark_lines(spark, folder)}


# Change feed --------------------------------------------------------------------------------


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table(spark, folder, tables.CHANGES)


# Streaming ----------------------------------------------------------------------------------


def _landmark_stream(spark: SparkSession, folder: str) -> DataFrame:
    return proximity_stream.line_stream(spark, tables.stream_path(folder, tables.LANDMARK))


def streaming_pair_count(spark: SparkSession, folder: str, eps: float = 0.003, root: str | None = None) -> DataFrame:
    """(pair_count) after the whole S stream has been processed."""
    root = root or storage.new_run_dir(spark, "stream-pair-count")
    proximity_stream.pair_count(
        tables.rail_points(spark, folder), _landmark_stream(spark, folder), eps, f"{root}/table", f"{root}/checkpoint"
    )
    return proximity_stream.read_pair_count(spark, f"{root}/table")


def streaming_neighbor_counts(spark: SparkSession, folder: str, eps: float = 0.003, root: str | None = None) -> DataFrame:
    """(r_id, neighbor_count) after the whole S stream has been processed."""
    root = root or storage.new_run_dir(spark, "stream-neighbor-counts")
    proximity_stream.neighbor_counts(
        tables.rail_points(spark, folder), _landmark_stream(spark, folder), eps, f"{root}/table", f"{root}/checkpoint"
    )
    return proximity_stream.read_neighbor_counts(spark, f"{root}/table")


def streaming_dense_points(spark: SparkSession, folder: str, eps: float = 0.006, k: int = 200, root: str | None = None) -> DataFrame:
    """(r_id, neighbor_count) of R ids whose count passed k, after the whole S stream."""
    root = root or storage.new_run_dir(spark, "stream-dense-points")
    proximity_stream.neighbor_counts(
        tables.rail_points(spark, folder), _landmark_stream(spark, folder), eps, f"{root}/table",
        f"{root}/checkpoint", k=k,
    )
    return proximity_stream.read_neighbor_counts(spark, f"{root}/table")


# Graphs and estimates -----------------------------------------------------------------------


def rail_connected_groups(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(id, group_id, group_size): R ids grouped by chains of points within eps."""
    return graph.link_groups(tables.rail_points(spark, folder), validate_eps(eps))


def landmark_density_clusters(spark: SparkSession, folder: str, eps: float = 0.003, min_count: int = 20) -> DataFrame:
    """(id, is_core, cluster_id): density clusters of S ids."""
    return graph.density_clusters(tables.landmark_points(spark, folder), validate_eps(eps), min_count)


def approx_pair_count(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(estimate) of Query A."""
    r, s = _rs(spark, folder)
    return approx.approx_pair_count(r, s, validate_eps(eps))


def approx_pair_count_by_region(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(region, estimate) of Query A per R region."""
    r, s = _rs(spark, folder)
    return approx.approx_pair_count_by_region(r, s, validate_eps(eps))


def approx_near_rail_ids(spark: SparkSession, folder: str, eps: float = 0.003) -> DataFrame:
    """(estimate) of the number of R ids with a neighbor."""
    r, s = _rs(spark, folder)
    return approx.approx_near_ids(r, s, validate_eps(eps))


def approx_neighbor_count_quantiles(spark: SparkSession, folder: str, eps: float = 0.006) -> DataFrame:
    """(quantile, value) for the median, 90th and 99th percentile of neighbor counts."""
    return approx.approx_quantiles(neighbor_counts(spark, folder, eps))

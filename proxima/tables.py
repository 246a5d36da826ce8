"""Access to the input tables of a data set folder.

A data set folder holds one Parquet table per name: rail_lines (R), landmark_lines (S),
landmark_changes, run_requests and regions. Functions here only build lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxima.sources.lines import read_line_table, read_points

RAIL = "rail_lines"
LANDMARK = "landmark_lines"
CHANGES = "landmark_changes"
REQUESTS = "run_requests"
REGIONS = "regions"
RAIL_NODES = "rail_nodes"
LANDMARK_SITES = "landmark_sites"
RAIL_HEADER = "rail_header_lines"
LANDMARK_HEADER = "landmark_header_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path for a stream. A stream takes only folders or patterns, and a pattern reads
    a single file as well as a folder of part files."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def rail_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, RAIL))


def landmark_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, LANDMARK))


def rail_points(spark: SparkSession, folder: str) -> DataFrame:
    """R: the rail lines kept by the lenient scan."""
    return read_points(rail_lines(spark, folder))


def landmark_points(spark: SparkSession, folder: str) -> DataFrame:
    """S: the landmark lines kept by the lenient scan."""
    return read_points(landmark_lines(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))

"""Point lines from folders of raw text files.

A folder is read by its path, with everything below it. A line ends at LF, CR or CRLF. Spark leaves
out files and folders whose names begin with a dot or an underscore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage


def _below(root: str) -> Column:
    """The path of a row's file relative to root, from the percent-encoded path that Spark gives."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, root + "/") + len(root) + 1, F.length(path))


def _region(src_file: Column) -> Column:
    """What stands between 'region=' and the next slash of a path, as text; null without it."""
    found = F.regexp_extract(src_file, "region=([^/]*)/", 1)
    return F.when(src_file.rlike("region=[^/]*/"), found)


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, region, line) of every line of every file below folder, which must exist. Large files are
    split among tasks."""
    root = storage.folder_path(spark, folder)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    lines = lines.select(_below(root).alias("src_file"), F.col("value").alias("line"))
    return lines.select("src_file", _region(F.col("src_file")).alias("region"), "line")


def read_header_files(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, line_no, line) of small files whose first line is a header. Each is read whole, which
    gives its lines their numbers."""
    root = storage.folder_path(spark, folder)
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    lines = files.select(_below(root).alias("src_file"), F.posexplode(F.split("value", "\r\n|\r|\n")).alias("at", "line"))
    return lines.select("src_file", (F.col("at") + 1).cast("long").alias("line_no"), "line")

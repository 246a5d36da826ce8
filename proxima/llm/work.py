"""Input columns of documents and intermediate tables of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage

LOWEST = -(2**63)
#: Folders of the tables that this process has stored and not removed.
_made: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet in the cluster's shared folder and read back. This cuts the
    lineage, outlives lost executors and lets Spark plan later joins by the table's real size."""
    spark = df.sparkSession
    path = storage.new_run_dir(spark, name)
    _made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def noted() -> Iterator[list[str]]:
    """A list that in the end holds the folders of the tables stored meanwhile."""
    first, folders = len(_made), []
    yield folders
    folders += _made[first:]


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Remove tables that stored() made in this process, once nothing reads them any more."""
    for folder in [x for x in folders if x in _made]:
        storage.remove(spark, folder)
        _made.remove(folder)


def texts(docs: DataFrame) -> DataFrame:
    """(id, mark, text) of each document: its doc_id, null as the lowest number, and 24 bits of
    its text's hash, which tell rows that share a doc_id apart. A null text is an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("id"),
        F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFF)).alias("mark"),
        text.alias("text"),
    )


def doc_id() -> Column:
    """The doc_id behind an id of texts()."""
    return F.when(F.col("id") != LOWEST, F.col("id")).alias("doc_id")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """docs with a number for each row, also where a doc_id is null or repeated, and the name of its column.
    Rows keep their numbers however often they are read: files give them by their places. Other rows are
    stored with theirs."""
    name = "row_number"
    while name in docs.columns:
        name += "_"
    try:
        at = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
    files = sorted(row[0] for row in at.select("_file").distinct().collect())
    first = docs.sparkSession.createDataFrame([(file, i << 40) for i, file in enumerate(files)], "_file string, _first long")
    # The names are in memory already. Without the hint Spark doesn't know how few they are and moves all texts.
    return at.join(F.broadcast(first), "_file").withColumn(name, F.col("_first") + F.col(name)).drop("_file", "_first"), name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")

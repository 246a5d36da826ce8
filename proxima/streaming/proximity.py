"""Query A and Query B kept current while S lines arrive as a stream.

R is a static point table. Each micro-batch of S lines is parsed by the lenient rule and stored, and the
neighbors that its S ids add to each R id are counted in tiles, without making or keeping the pairs. An S id
that came in an earlier batch adds only what was not near before. The counts are the sum of what all batches
added. Every batch writes folders of its own from those of earlier ones, so one repeated after a stop
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage
from proxima.functions.geometry import validate_eps, validate_k
from proxima.operators.tally import key_counts
from proxima.sources import snapshots
from proxima.sources.lines import LINE_COLUMNS, read_points

LINE_SCHEMA = "src_file STRING, line_no BIGINT, region STRING, line STRING"


def line_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line-table rows from the Parquet files landing in folder (optionally only the
    file names matching glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder).select(*LINE_COLUMNS)


def _apply_batch(lines: DataFrame, batch_id: int, r: DataFrame, eps: float, table: str) -> DataFrame:
    """Store the batch's points and what they add to the neighbor counts; return all counts (r_id, n0) so far."""
    spark, batch_id = lines.sparkSession, int(batch_id)
    read_points(lines).select("id", "x", "y").write.mode("overwrite").parquet(f"{table}/points/batch={batch_id}")
    came = spark.read.schema("id STRING, x DOUBLE, y DOUBLE, batch BIGINT").parquet(f"{table}/points").where(F.col("batch") <= batch_id)
    ids = came.where(F.col("batch") == batch_id).select("id").distinct()
    points = storage.stored(came.join(ids, "id", "left_semi"), "stream-points")
    # An id that came before may be near more R ids now; those it was near already count no second time.
    added, earlier = key_counts(r, points, [eps]), points.where(F.col("batch") < batch_id)
    if not earlier.isEmpty():
        added = added.unionByName(key_counts(r, earlier, [eps]).withColumn("n0", -F.col("n0")))
    added = added.groupBy("r_id").agg(F.sum("n0").alias("n0")).where(F.col("n0") > 0)
    added.write.mode("overwrite").parquet(f"{table}/added/batch={batch_id}")
    counts = spark.read.schema("r_id STRING, n0 BIGINT, batch BIGINT").parquet(f"{table}/added").where(F.col("batch") <= batch_id)
    return counts.groupBy("r_id").agg(F.sum("n0").alias("n0"))


def _run(query_writer, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
    return query


def pair_count(r_points: DataFrame, s_lines: DataFrame, eps: float, table: str, checkpoint: str, **run) -> None:
    """Keep the one-row (pair_count) table current as S lines arrive."""
    eps = validate_eps(eps)

    def count(batch: DataFrame, batch_id: int) -> None:
        total = _apply_batch(batch, batch_id, r_points, eps, table).agg(F.coalesce(F.sum("n0"), F.lit(0)).alias("pair_count"))
        snapshots.replace(total, batch_id, table)

    return _run(s_lines.writeStream.foreachBatch(count), checkpoint, **run)


def neighbor_counts(
    r_points: DataFrame, s_lines: DataFrame, eps: float, table: str, checkpoint: str, k: int | None = None, **run
) -> None:
    """Keep the (r_id, neighbor_count) table current as S lines arrive; with k, only ids whose
    count has passed k are reported (counts never go down, so they stay)."""
    eps, threshold = validate_eps(eps), 0 if k is None else validate_k(k)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = _apply_batch(batch, batch_id, r_points, eps, table).withColumnRenamed("n0", "neighbor_count")
        snapshots.replace(counts.where(F.col("neighbor_count") > F.lit(threshold)), batch_id, table)

    return _run(s_lines.writeStream.foreachBatch(count), checkpoint, **run)


def read_pair_count(spark: SparkSession, table: str) -> DataFrame:
    current = snapshots.read_latest(spark, table, "pair_count BIGINT")
    return current.unionByName(spark.createDataFrame([(0,)], "pair_count BIGINT")).agg(
        F.max("pair_count").alias("pair_count")
    )


def read_neighbor_counts(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_latest(spark, table, "r_id STRING, neighbor_count BIGINT").select("r_id", "neighbor_count")

"""Streaming counts over S lines landing in batches, with a stop and a restart in between."""
from pyspark.sql import functions as F

from proxima import storage, tables
from proxima.operators import counts
from proxima.sources.lines import read_points
from proxima.streaming import proximity


def _landing(spark, small):
    lines = tables.landmark_lines(spark, small)
    first = lines.where(F.pmod(F.xxhash64("src_file", "line_no"), F.lit(2)) == 0)
    # The second delivery repeats a slice of the first, so ids arrive again in a later batch.
    second = lines.where(F.pmod(F.xxhash64("src_file", "line_no"), F.lit(2)) == 1).unionByName(
        first.where(F.pmod(F.xxhash64("line_no"), F.lit(5)) == 0)
    )
    return lines, first, second


def test_neighbor_counts_survive_restart(spark, small):
    lines, first, second = _landing(spark, small)
    root = storage.new_run_dir(spark, "t-stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    r = tables.rail_points(spark, small)
    first.repartition(3).write.parquet(landing)
    proximity.neighbor_counts(r, proximity.line_stream(spark, landing, files_per_trigger=1), 0.003, table, checkpoint)
    partial = proximity.read_neighbor_counts(spark, table).count()
    second.repartition(2).write.mode("append").parquet(landing)
    proximity.neighbor_counts(r, proximity.line_stream(spark, landing, files_per_trigger=1), 0.003, table, checkpoint)
    got = {(x.r_id, x.neighbor_count) for x in proximity.read_neighbor_counts(spark, table).collect()}
    expected = {(x.r_id, x.neighbor_count) for x in counts.neighbor_counts(r, read_points(lines), 0.003).collect()}
    assert 0 < partial <= len(expected)
    assert got == expected
    # What is kept between batches are points and counts, not the pairs.
    assert "state" not in storage.list_dirs(spark, checkpoint)


def test_pair_count_and_dense_points_stream(spark, small):
    lines, first, second = _landing(spark, small)
    root = storage.new_run_dir(spark, "t-stream")
    landing = f"{root}/landing"
    r = tables.rail_points(spark, small)
    first.write.parquet(landing)
    second.write.mode("append").parquet(landing)
    proximity.pair_count(r, proximity.line_stream(spark, landing, files_per_trigger=1), 0.003, f"{root}/a", f"{root}/ca")
    expected = counts.pair_count(r, read_points(lines), 0.003).collect()[0].pair_count
    assert proximity.read_pair_count(spark, f"{root}/a").collect()[0].pair_count == expected
    proximity.neighbor_counts(
        r, proximity.line_stream(spark, landing, files_per_trigger=1), 0.006, f"{root}/b", f"{root}/cb", k=10
    )
    got = {(x.r_id, x.neighbor_count) for x in proximity.read_neighbor_counts(spark, f"{root}/b").collect()}
    dense = {(x.r_id, x.neighbor_count) for x in counts.dense_points(r, read_points(lines), 0.006, 10).collect()}
    assert got == dense and dense

"""Estimates stay within their stated error bounds."""

from proxima import tables
from proxima.operators import approx, counts


def test_estimates_within_bounds(spark, small):
    r, s = tables.rail_points(spark, small), tables.landmark_points(spark, small)
    exact = counts.pair_count(r, s, 0.003).collect()[0].pair_count
    estimate = approx.approx_pair_count(r, s, 0.003).collect()[0].estimate
    assert abs(estimate - exact) <= 0.05 * exact
    by_region = {row.region: row.pair_count for row in counts.pair_count_by_region(r, s, 0.003).collect()}
    for row in approx.approx_pair_count_by_region(r, s, 0.003).collect():
        assert abs(row.estimate - by_region[row.region]) <= 0.1 * by_region[row.region]
    near = counts.neighbor_counts(r, s, 0.003).count()
    assert abs(approx.approx_near_ids(r, s, 0.003).collect()[0].estimate - near) <= 0.05 * near


def test_quantiles_have_close_ranks(spark, small):
    r, s = tables.rail_points(spark, small), tables.landmark_points(spark, small)
    values = sorted(row.neighbor_count for row in counts.neighbor_counts(r, s, 0.006).collect())
    n = len(values)
    for row in approx.approx_quantiles(counts.neighbor_counts(r, s, 0.006)).collect():
        assert row.value in values
        lo = sum(v < row.value for v in values)
        hi = sum(v <= row.value for v in values)
        assert lo <= (row.quantile + 0.01) * n and hi >= (row.quantile - 0.01) * n


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "r_id STRING, neighbor_count BIGINT")
    assert [row.value for row in approx.approx_quantiles(empty).collect()] == [None, None, None]

"""Multi-setting jobs: one join for many settings, stored per setting, restartable."""

from proxima import tables
from proxima.operators import counts


def test_sweep_equals_separate_runs(spark, small):
    r, s = tables.rail_points(spark, small), tables.landmark_points(spark, small)
    sweep = {row.epsilon: row.pair_count for row in counts.pair_count_sweep(r, s, [0.001, 0.003, 0.006]).collect()}
    for e in (0.001, 0.003, 0.006):
        assert sweep[e] == counts.pair_count(r, s, e).collect()[0].pair_count
    grid = {(row.epsilon, row.k): row.record_count for row in counts.dense_point_count(r, s, [0.003, 0.006], [10, 50]).collect()}
    for (e, k), n in grid.items():
        assert n == counts.dense_points(r, s, e, k).count()

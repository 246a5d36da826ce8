"""Plan shape: the distance join is an equi-join on cells, stays in the JVM, and scans prune."""

from proxima import tables
from proxima.operators import counts
from proxima.operators.join import distance_pairs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_is_cell_equi_join_without_python(spark, small):
    r, s = tables.rail_points(spark, small), tables.landmark_points(spark, small)
    text = plan_text(counts.pair_count(r, s, 0.003))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_scan_reads_only_the_line_column(spark, small):
    r, s = tables.rail_points(spark, small), tables.landmark_points(spark, small)
    text = distance_pairs(r, s, 0.003)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text or "struct<line:string>" in text

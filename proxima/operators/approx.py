"""Approximate counts that skip the exact distinct-pair shuffle.

The exact Query A shuffles every matching pair by (r_id, s_id) to remove repeats. The estimates
here feed the matches straight into HyperLogLog++ sketches (approx_count_distinct), which are
built map-side and merged, so only sketches cross the network. The relative standard deviation
is 1%; the sketches hash deterministically, so a run on the same data always gives the same
estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.operators.join import distance_join_rows, rows_near

RSD = 0.01
QUANTILE_ACCURACY = 10000


def _matches(r: DataFrame, s: DataFrame, eps: float, r_cols=("id",)) -> DataFrame:
    r_small = r.select(*r_cols, "x", "y").dropDuplicates()
    s_small = s.select("id", "x", "y").dropDuplicates()
    return distance_join_rows(r_small, s_small, eps, r_cols, ("id",))


def _pair_hash():
    return F.xxhash64("r_id", "s_id")


def approx_pair_count(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """(estimate): distinct (r_id, s_id) within eps, estimated."""
    return _matches(r, s, eps).agg(F.approx_count_distinct(_pair_hash(), RSD).cast("double").alias("estimate"))


def approx_pair_count_by_region(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """(region, estimate): distinct (r_id, s_id) per region of the matching R rows."""
    rows = _matches(r, s, eps, ("id", "region"))
    return rows.groupBy(F.col("r_region").alias("region")).agg(
        F.approx_count_distinct(_pair_hash(), RSD).cast("double").alias("estimate")
    )


def approx_near_ids(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """(estimate): distinct R ids with at least one S id within eps."""
    near = rows_near(r.select("id", "x", "y"), s, eps)
    return near.agg(F.approx_count_distinct("id", RSD).cast("double").alias("estimate"))


def approx_quantiles(counts: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """(quantile, value): approximate quantiles of neighbor_count; each value occurs in the data
    and its rank is within 1 / QUANTILE_ACCURACY of the asked quantile."""
    qs = [float(q) for q in quantiles]
    values = counts.agg(F.percentile_approx("neighbor_count", qs, QUANTILE_ACCURACY).alias("v"))
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    exploded = values.select(F.inline(F.coalesce(rows, F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("quantile"),
        F.array(*[F.lit(None).cast("bigint") for _ in qs]).alias("value"),
    ))))
    return exploded.select(F.col("quantile").cast("double"), F.col("value").cast("bigint"))

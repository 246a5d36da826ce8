"""Query A (pair counts), Query B (dense points) and the aggregates built on the same join.

Every function takes point DataFrames (id, x, y and, where needed, region or row identity) and
returns a lazy DataFrame. Id-level results count distinct (r_id, s_id) pairs; the *_rows
variants count matching row combinations, so repeated ids and repeated lines count each time.
Id-level counts come from key_counts, which makes no pairs; one pass at the largest threshold
answers all thresholds of a sweep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.geometry import validate_eps, validate_k
from proxima.operators.join import distance_join, distance_join_rows, rows_near
from proxima.operators.tally import key_counts

ROW_KEY = ("src_file", "line_no")


def _count_column(name: str = "pair_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def pair_count(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Query A: one row, pair_count = number of distinct (r_id, s_id) within eps (0 if none)."""
    return key_counts(r, s, [eps]).agg(F.coalesce(F.sum("n0"), F.lit(0)).alias("pair_count"))


def pair_count_unique(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Query A for inputs in which no id is on two rows. Each pair then comes out of the join once, and
    nothing has to be reduced or made distinct before or after it."""
    return distance_join_rows(r, s, eps, **options).agg(_count_column())


def pair_count_rows(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Query A over row combinations: matching (R row, S row) pairs, repeats counted."""
    return distance_join_rows(r, s, eps, ROW_KEY, ROW_KEY, **options).agg(_count_column())


def row_pairs(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Every matching (R row, S row), identified by src_file and line_no of each side."""
    rows = distance_join_rows(r, s, eps, ROW_KEY + ("id",), ROW_KEY + ("id",), **options)
    return rows.select("r_src_file", "r_line_no", "s_src_file", "s_line_no", "r_id", "s_id")


def neighbor_counts(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Per R id, the number of distinct S ids within eps. Ids without neighbors are absent."""
    return key_counts(r, s, [eps]).withColumnRenamed("n0", "neighbor_count")


def dense_points(r: DataFrame, s: DataFrame, eps: float, k: int) -> DataFrame:
    """Query B: R ids with strictly more than k distinct S ids within eps, with the count."""
    k = validate_k(k)
    return neighbor_counts(r, s, eps).where(F.col("neighbor_count") > F.lit(k))


def dense_points_rows(r: DataFrame, s: DataFrame, eps: float, k: int, **options) -> DataFrame:
    """Query B over row combinations: R ids whose matching (R row, S row) count exceeds k."""
    k = validate_k(k)
    rows = distance_join_rows(r, s, eps, ROW_KEY + ("id",), ROW_KEY, **options)
    counts = rows.groupBy("r_id").agg(_count_column("neighbor_count"))
    return counts.where(F.col("neighbor_count") > F.lit(k))


def reverse_neighbor_counts(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Per S id, the number of distinct R ids within eps."""
    return neighbor_counts(s, r, eps).withColumnRenamed("r_id", "s_id")


def landmarks_near(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Distinct S ids with at least one R point within eps."""
    return rows_near(s.select("id", "x", "y"), r, eps).select(F.col("id").alias("s_id")).distinct()


def landmarks_far(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Distinct S ids none of whose rows lies within eps of any R row."""
    all_ids = s.select(F.col("id").alias("s_id")).distinct()
    return all_ids.join(landmarks_near(r, s, eps), "s_id", "left_anti")


def pair_distances(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Distinct id pairs within eps, each with its smallest row-combination distance."""
    return distance_join(r, s, eps, with_distance=True, **options)


def pair_count_by_region(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Distinct (r_id, s_id) per region of the matching R rows."""
    pairs = distance_join(r, s, eps, ("id", "region"), ("id",), **options)
    return pairs.groupBy(F.col("r_region").alias("region")).agg(_count_column())


def cross_region_pairs(r: DataFrame, s: DataFrame, eps: float, **options) -> DataFrame:
    """Distinct (r_id, s_id) per (r_region, s_region) for matches across different regions."""
    pairs = distance_join(r, s, eps, ("id", "region"), ("id", "region"), **options)
    crossing = pairs.where(F.col("r_region") != F.col("s_region"))
    distinct = crossing.select("r_region", "s_region", "r_id", "s_id").distinct()
    return distinct.groupBy("r_region", "s_region").agg(_count_column())


def neighbor_count_histogram(counts: DataFrame) -> DataFrame:
    """How many R ids have each neighbor count."""
    return counts.groupBy("neighbor_count").agg(F.count(F.lit(1)).alias("ids"))


def top_dense(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n R ids with the most neighbors, ties by r_id ascending; rank 1..n."""
    top = counts.orderBy(F.desc("neighbor_count"), F.asc("r_id")).limit(int(n))
    w = Window.orderBy(F.desc("neighbor_count"), F.asc("r_id"))
    return top.select(F.row_number().over(w).alias("rank"), "r_id", "neighbor_count")


def dense_ids_by_region(r: DataFrame, dense: DataFrame) -> DataFrame:
    """Per region of the R rows: dense_ids (R ids of `dense` with a row there) and r_ids
    (distinct R ids with a row there)."""
    ids = r.select("region", "id").distinct()
    marked = ids.join(dense.select(F.col("r_id").alias("id"), F.lit(1).alias("dense")), "id", "left")
    return marked.groupBy("region").agg(
        F.count(F.col("dense")).alias("dense_ids"), F.count(F.lit(1)).alias("r_ids")
    )


def landmark_coverage_by_region(r: DataFrame, s: DataFrame, eps: float) -> DataFrame:
    """Per region of the S rows: landmarks (distinct S ids there), near (those whose rows in the
    region match an R row) and share = near / landmarks."""
    totals = s.select("region", "id").distinct().groupBy("region").agg(F.count(F.lit(1)).alias("landmarks"))
    near = rows_near(s.select("region", "id", "x", "y"), r, eps).select("region", "id").distinct()
    near = near.groupBy("region").agg(F.count(F.lit(1)).alias("near"))
    joined = totals.join(near, "region", "left").fillna(0, subset=["near"])
    return joined.select(
        "region", "landmarks", "near", (F.col("near") / F.col("landmarks")).cast("double").alias("share")
    )


def thresholds(values: Sequence[float]) -> list[float]:
    out = [validate_eps(v) for v in values]
    if not out:
        raise ValueError("at least one threshold is needed")
    return out


def _unpivot(one_row: DataFrame, names: list[str], key: str, values: list, value_name: str) -> DataFrame:
    """Turn one row with a column per setting into one row per setting."""
    pairs = ", ".join(f"{float(v)!r}D, `{n}`" for v, n in zip(values, names))
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS ({key}, {value_name})")


def pair_count_sweep(r: DataFrame, s: DataFrame, eps_values: Sequence[float]) -> DataFrame:
    """Query A for several thresholds from one pass at the largest: (epsilon, pair_count)."""
    eps_values = thresholds(eps_values)
    names = [f"n{i}" for i in range(len(eps_values))]
    counts = key_counts(r, s, eps_values).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    rows = _unpivot(counts, names, "epsilon", [float(e) for e in eps_values], "pair_count")
    return rows.select(F.col("epsilon").cast("double"), F.col("pair_count").cast("bigint"))


def dense_point_count(
    r: DataFrame, s: DataFrame, eps_values: Sequence[float], k_values: Sequence[int]
) -> DataFrame:
    """Query B record counts for every (epsilon, k): the number of R ids with strictly more
    than k distinct S ids within epsilon. One pass counts the S ids of each R id within every
    epsilon; then there is one conditional count per setting. An id without any
    pair within an epsilon never counts for it, even when k is negative."""
    eps_values = thresholds(eps_values)
    k_values = [validate_k(k) for k in k_values]
    enames = [f"n{i}" for i in range(len(eps_values))]
    per_id = key_counts(r, s, eps_values)
    settings = [(e, k) for e in eps_values for k in k_values]
    snames = [f"s{i}" for i in range(len(settings))]
    counts = per_id.agg(
        *[
            F.count_if((F.col(enames[eps_values.index(e)]) > F.lit(k)) & (F.col(enames[eps_values.index(e)]) > 0)).alias(n)
            for (e, k), n in zip(settings, snames)
        ]
    )
    pairs_sql = ", ".join(f"{float(e)!r}D, {int(k)}L, `{n}`" for (e, k), n in zip(settings, snames))
    return counts.selectExpr(f"stack({len(settings)}, {pairs_sql}) AS (epsilon, k, record_count)").select(
        F.col("epsilon").cast("double"), F.col("k").cast("bigint"), F.col("record_count").cast("bigint")
    )


def band_of(distance: Column, width_per_unit: int, bands: int) -> Column:
    """Smallest b in 1..bands with distance <= u(b), u(b) the double nearest b / width_per_unit;
    d = 0 falls in band 1. Distances beyond u(bands) give bands + 1."""
    n = F.lit(float(width_per_unit))
    guess = F.greatest(F.ceil(distance * n), F.lit(1))

    def upper(b: Column) -> Column:
        return b.cast("double") / n

    up = F.when(distance > upper(guess), guess + 1).otherwise(guess)
    down = F.when((up > 1) & (distance <= upper(up - 1)), up - 1).otherwise(up)
    return F.least(down, F.lit(bands + 1)).cast("int")


def pair_distance_histogram(pairs_with_distance: DataFrame, width_per_unit: int, bands: int) -> DataFrame:
    """Distinct pairs per distance band (u(b-1), u(b)], twelve bands of 0.001 for (1000, 12)."""
    spark = pairs_with_distance.sparkSession
    counted = (
        pairs_with_distance.select(band_of(F.col("distance"), width_per_unit, bands).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    all_bands = spark.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
    return all_bands.join(counted, "band", "left").select(
        "band",
        (F.col("band").cast("double") / F.lit(float(width_per_unit))).alias("upper"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
    )


def eps_for_target(pairs_with_distance: DataFrame, target: DataFrame | int, steps: int, per_unit: int) -> DataFrame:
    """Smallest e(i) = i / per_unit (i = 1..steps) whose distinct pair count reaches target.

    The pairs must come from a join at e(steps). Each pair falls in its band i; a running sum
    over the (at most `steps`) bands gives the count at every threshold."""
    spark = pairs_with_distance.sparkSession
    counted = (
        pairs_with_distance.select(band_of(F.col("distance"), per_unit, steps).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    bands = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("band"))
    w = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = bands.join(counted, "band", "left").select(
        "band", F.sum(F.coalesce(F.col("pairs"), F.lit(0))).over(w).cast("bigint").alias("pair_count")
    )
    if isinstance(target, DataFrame):
        # A one-row aggregate used as a scalar subquery.
        goal = target.select(F.col("target")).scalar()
    else:
        goal = F.lit(int(target))
    summary = running.agg(
        F.min(F.when(F.col("pair_count") >= goal, F.col("band"))).alias("band"),
        F.max("pair_count").alias("total"),
    )
    picked = summary.join(running, "band", "left")
    return picked.select(
        (F.col("band").cast("double") / F.lit(float(per_unit))).alias("epsilon"),
        F.coalesce(F.col("pair_count"), F.col("total")).cast("bigint").alias("pair_count"),
    )


def power_law_fit(sweep: DataFrame) -> DataFrame:
    """Least-squares fit ln(pair_count) = ln(c) + a ln(epsilon) over rows with pair_count > 0:
    exponent a, coefficient c and the number of points used (null fit below two distinct x)."""
    used = sweep.where(F.col("pair_count") > 0).select(
        F.ln("epsilon").alias("lx"), F.ln(F.col("pair_count").cast("double")).alias("ly")
    )
    sums = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lx").alias("sx"),
        F.sum("ly").alias("sy"),
        F.sum(F.col("lx") * F.col("lx")).alias("sxx"),
        F.sum(F.col("lx") * F.col("ly")).alias("sxy"),
    )
    n = F.col("n").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    ok = (F.col("n") >= 2) & (F.abs(denom) > F.lit(1e-12) * F.greatest(F.lit(1.0), n * F.col("sxx")))
    a = F.when(ok, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    c = F.when(ok, F.exp((F.col("sy") - a * F.col("sx")) / n))
    return sums.select(a.alias("exponent"), c.alias("coefficient"), F.col("n").cast("bigint").alias("points"))

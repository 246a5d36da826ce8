"""Connected components and density clusters over distance links.

Components use the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Each round is a grouped min and a join over the
edge table, so no node's neighborhood is ever collected into one row, and the number of rounds
grows with the logarithm of the component size rather than its diameter (a rail line thousands
of points long still converges in a few rounds). Each round's edges are checkpointed to the
shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima import storage
from proxima.operators.counts import neighbor_counts
from proxima.operators.join import distance_pairs
from proxima.operators.tile_groups import tile_groups


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without repeats or self loops."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    # Every edge is re-emitted from its smaller end: (larger end, min of the smaller end's star).
    out = edges.join(low, edges.b == low.u).select(F.col("a"), F.col("m").alias("b"))
    return _normalized(out)


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    joined = edges.join(low, edges.a == low.u)
    moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalized(moved.unionByName(own))


def _state(edges: DataFrame) -> tuple:
    """Row count and hash sum of an edge table; both stay the same only when the rows do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, root) of every id in edges(a, b) but the roots themselves; the root is the smallest id
    that links reach."""
    storage.shared_dir(edges.sparkSession)
    current = _normalized(edges).checkpoint()
    before, now = None, _state(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _state(current)
    return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))


def link_groups(points: DataFrame, eps: float) -> DataFrame:
    """Connected groups of ids linked by chains of rows within eps.

    Every tile groups its own points, so no links leave it. Only the groups of ids that lie in several
    tiles or places are then linked to each other."""
    found = storage.stored(tile_groups(points, eps), "tile-groups")
    ends = found.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("last"))
    several = ends.where(F.col("label") != F.col("last")).select("id", F.col("label").alias("b"))
    root = component_roots(found.join(several, "id").select(F.col("label").alias("a"), "b"))
    root = root.select(F.col("id").alias("label"), "root")
    # Ids without a finite position are in no tile.
    own = points.select("id").distinct().join(ends.select("id", "label"), "id", "left").join(root, "label", "left")
    labeled = own.select("id", F.coalesce("root", "label", "id").alias("group_id"))
    sizes = labeled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labeled.join(sizes, "group_id").select("id", "group_id", "group_size")


def density_clusters(points: DataFrame, eps: float, min_count: int) -> DataFrame:
    """(id, is_core, cluster_id): an id is core when more than min_count distinct ids (itself
    included) lie within eps; linked cores form clusters named by their smallest core id; a
    non-core id within eps of a core joins the smallest such cluster; the rest are noise."""
    points = storage.stored(points.select("id", "x", "y"), "points")
    counts = neighbor_counts(points, points, eps).select(F.col("r_id").alias("id"), "neighbor_count")
    ids = points.select("id").distinct()
    core = storage.stored(counts.where(F.col("neighbor_count") > F.lit(int(min_count))).select("id"), "core-ids")
    core_points = points.join(core, "id", "left_semi")
    clusters = storage.stored(link_groups(core_points, eps).select("id", F.col("group_id").alias("cluster_id")), "clusters")
    # An id that is no core has min_count neighbors at most, and so has few pairs.
    border = (
        distance_pairs(points.join(core, "id", "left_anti"), core_points, eps)
        .join(clusters.select(F.col("id").alias("s_id"), "cluster_id"), "s_id")
        .groupBy(F.col("r_id").alias("id"))
        .agg(F.min("cluster_id").alias("border_cluster"))
    )
    return (
        ids.join(clusters, "id", "left")
        .join(border, "id", "left")
        .select(
            "id",
            F.col("cluster_id").isNotNull().alias("is_core"),
            F.coalesce(F.col("cluster_id"), F.col("border_cluster")).alias("cluster_id"),
        )
    )

"""A keyed result table kept as numbered snapshots, for idempotent upserts from streams.

Each micro-batch writes a full new snapshot root/v=<batch_id> from the latest earlier one plus
its own rows (copy-on-write merge). A replayed batch after a restart rewrites the same snapshot
from the same predecessor, so the table ends the same however often batches are retried.
Readers take the latest complete snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from proxima import storage

_PREFIX = "v="


def _version_name(batch_id: int) -> str:
    return f"{_PREFIX}{int(batch_id):012d}"


def _complete_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, root):
        if name.startswith(_PREFIX) and storage.is_complete(spark, f"{root}/{name}"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    versions = [v for v in _complete_versions(spark, root) if before is None or v < before]
    return f"{root.rstrip('/')}/{_version_name(versions[-1])}" if versions else None


def upsert(batch: DataFrame, batch_id: int, root: str, keys: Sequence[str]) -> None:
    """Write snapshot batch_id = (previous snapshot without the batch's keys) + batch rows."""
    spark = batch.sparkSession
    previous = latest_path(spark, root, before=batch_id)
    merged = batch
    if previous is not None:
        old = spark.read.parquet(previous)
        merged = old.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch.select(*old.columns))
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{_version_name(batch_id)}")


def replace(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write snapshot batch_id holding exactly the batch rows (for complete-mode results)."""
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{_version_name(batch_id)}")


def append(table: DataFrame, root: str) -> None:
    """Write the table as the snapshot after the latest complete one."""
    versions = _complete_versions(table.sparkSession, root)
    replace(table, versions[-1] + 1 if versions else 0, root)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The latest complete snapshot, or an empty table of the given schema."""
    path = latest_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)

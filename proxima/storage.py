"""Where jobs keep their outputs and checkpoints, and small filesystem checks.

Outputs go under the shared folder that the session names in spark.checkpoint.dir, so every
executor and a restarted driver see the same files. Only a local-mode session without that
setting (a developer machine or a test) gets a fresh temporary folder instead. Paths go through
Hadoop's FileSystem API, so any Hadoop path (HDFS, object stores, local) works.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_named: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder; set it to a fresh temporary folder in local mode when
    unset, and refuse to guess on a cluster."""
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="proxima-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/proxima-runs/{name}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet under the shared folder and read back, for results that are used more
    than once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that new_run_dir() named in this process."""
    if path not in _named:
        raise ValueError(f"{path} was not made here")
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
    _named.remove(path)


def folder_path(spark: SparkSession, path: str) -> str:
    """The folder's path without scheme and host; fails if there is none."""
    fs, jpath = _fs(spark, path)
    if not (fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()):
        raise FileNotFoundError(f"no folder {path}")
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path (empty when path does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when path holds a finished Spark write (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")

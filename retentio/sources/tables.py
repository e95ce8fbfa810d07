"""Reading input tables and storing warehouse tables.

Stored tables live under a warehouse folder. Unless the caller names one,
it is a folder inside the shared checkpoint location the cluster configures
in `spark.checkpoint.dir`, so every executor can read what another wrote and
a lost executor never takes a table with it.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of `df` in the shared checkpoint folder (eager).

    Binds the SparkContext's checkpoint folder to `spark.checkpoint.dir`
    when the setting was made on the session after the context started.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Store `df` as a table of its own in the shared checkpoint folder and read it back.

    Later steps then read only the columns they need, and compressed ones. Row
    order and partitions aren't kept; use `checkpointed` where they matter.
    """
    path = os.path.join(shared_root(df.sparkSession), "retentio-copies", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most keys that `rows_with_keys` sends to every task, 8 bytes each.
FEW_KEYS = 4_000_000


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose `key` is among the stored `keys` (or is not, with how="left_anti").

    Up to FEW_KEYS keys travel to the rows, so that `df` isn't shuffled.
    """
    return df.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, key, how)


@contextmanager
def unsorted_partitions(df: DataFrame, folders: int) -> Iterator[None]:
    """Let each task that writes `df` keep up to `folders` partition folders open, instead of sorting its rows."""
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FOLDERS)
    conf.set(_OPEN_FOLDERS, str(folders))
    try:
        yield
    finally:
        conf.set(_OPEN_FOLDERS, before)


def warehouse_path(spark: SparkSession, job: str, warehouse_dir: str | None = None) -> str:
    """Folder holding the stored tables of one job."""
    base = warehouse_dir or os.path.join(shared_root(spark), "retentio-warehouse")
    return os.path.join(base, job)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the last completely written version of a stored table, if any."""
    place, store = _file_system(spark, path)
    if not store.exists(place):
        return None
    folders = sorted((f.getPath().toString() for f in store.listStatus(place) if f.isDirectory()),
                     reverse=True)
    return next((f for f in folders if store.exists(_file_system(spark, f + "/_SUCCESS")[0])), None)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table stored at `path`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(version)


def save_table(df: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Store `df` as a new version of the table at `path` and read it back.

    Each version has a folder of its own, which counts only once it is
    complete: a job that fails leaves the earlier version current, and
    DataFrames over earlier versions stay readable. With replace=False an
    existing table is an error, as a plain table creation would be. Reading
    the stored copy back cuts the lineage, so later layers never recompute
    this one.
    """
    spark = df.sparkSession
    if not replace and current_version(spark, path):
        raise FileExistsError(f"table exists: {path}")
    version = os.path.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def row_count(df: DataFrame) -> DataFrame:
    """One row, `row_count`: the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))

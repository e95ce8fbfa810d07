"""Cutting a long job into stored steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retentio.sources.tables import checkpointed

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete the shuffle files that led to it.

    Otherwise every finished step of a long job would keep its files on the
    executors' disks until the driver's JVM happens to collect its plan.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        # Spark reads the setting when it plans a DataFrame, so this one is planned anew.
        return checkpointed(df.select("*"))
    finally:
        conf.set(_CLEAN_UP, before)

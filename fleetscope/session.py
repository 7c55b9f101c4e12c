"""Session settings the jobs rely on, and the shared work folder.

All times are UTC. Timestamps are written as INT64 microseconds so that
parquet keeps min/max statistics for them, which lets a time-window lookup
skip row groups.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects with a repeated key keep the last value, as Go's decoder does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Maps built from JSON keys keep the last of repeated keys.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; safe to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh temporary folder. A
    cluster session gets an error, because its executors would each write to
    their own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fleetscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as parquet under the shared work folder and continue from the copy.

    Used where a plan would otherwise recompute an expensive input for each
    of its branches. It also cuts the lineage, so a lost executor does not
    force a replay from the raw input. (A parquet write runs the plan once;
    an RDD checkpoint would run it once to count and once more to save.)
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Parquet tables that one job writes for itself in a folder of its own.

    ``save`` cuts a plan's lineage: later steps read the written copy, which
    survives lost executors. ``drop`` deletes copies that no later step and no
    returned DataFrame reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_work_dir(spark, purpose)
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write ``df`` and read it back; ``options`` are those of Spark's Parquet writer."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.options(**options).parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)

"""Spark session settings and the shared working folder.

Jobs that write tables (profiles, quarantines, models, outboxes) place them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be visible to every executor (HDFS, S3, a shared mount).  Only a local
session may fall back to a fresh temporary folder, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for correctness and scale; everything else keeps
# Spark's defaults.  AQE re-plans joins from runtime sizes (so a broadcast is
# only chosen behind a measured size), coalesces small shuffle partitions
# and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tablewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a new temporary folder is created and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tablewise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


# Folders that this process named, and may therefore remove again.
_own_dirs: set[str] = set()


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _own_dirs.add(path)
    return path


def remove_output_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``new_output_dir`` that no later step reads."""
    if path not in _own_dirs:
        raise ValueError(f"{path} was not made by this process")
    _own_dirs.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Write ``df`` once as Parquet below the shared folder and continue
    from the written copy.

    Used where a job reads the same derived records in several branches
    (extracted cards and details, aggregated values that are both sampled
    for range boundaries and ranked): without it each branch recomputes
    them.  Reading the copy also cuts lineage, so a lost executor costs a
    re-read of the records, not a recomputation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)

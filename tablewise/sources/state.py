"""Batch-committed state tables: read only what a commit marker vouches for.

Tables are folders ``<state_dir>/<name>/batch=<b>/``; ``<state_dir>/commits``
lists the run ids each batch committed.  A folder whose batch never
committed is ignored, which makes a failed batch invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("batch", T.IntegerType())])


def read_if_present(spark: SparkSession, pattern: str, base: str | None = None,
                    schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet files at a path or pattern; None if there is no such path.
    Any other failure stops the job, so state that cannot be read never counts
    as empty."""
    reader = spark.read.option("basePath", base) if base else spark.read
    reader = reader.schema(schema) if schema else reader
    try:
        return reader.parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """(run_id, batch) of every committed run; empty when there is no state."""
    df = read_if_present(spark, f"{state_dir}/commits/batch=*", f"{state_dir}/commits")
    if df is None:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return df.select("run_id", df["batch"].cast("int").alias("batch"))


def read_state_table(spark: SparkSession, state_dir: str, name: str, commits: DataFrame,
                     schema, batches: list[int] | None = None) -> DataFrame:
    """Rows of ``name`` written by committed (batch, run) pairs; an empty
    table with ``schema`` when nothing is committed.  With ``batches``, only
    their folders are read."""
    df = read_if_present(spark, f"{state_dir}/{name}/batch=*", f"{state_dir}/{name}")
    if df is None:
        return spark.createDataFrame([], schema)
    df = df.withColumn("batch", df["batch"].cast("int"))
    if batches is not None:
        df = df.where(df["batch"].isin(batches))
    return df.join(commits, on=["run_id", "batch"], how="left_semi").drop("batch")

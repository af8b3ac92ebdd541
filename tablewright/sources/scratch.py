"""Persist intermediate results so that they survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import uuid
from urllib.parse import urlparse

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import is_local
from tablewright.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be set except in local mode.

    Local mode falls back to the session's working directory, which Spark removes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = files.join_path(SparkFiles.getRootDirectory(), "scratch")
    if checkpoint_dir is None or urlparse(scratch_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch subdirectory that is deleted when the application exits."""
    temp_dir = unique_path(spark, prefix)
    files.make_folder(spark, temp_dir)
    files.delete_at_exit(spark, temp_dir)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them.

    The checkpoint is deleted when the application exits.
    """
    shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    location = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if location.isDefined():
        files.delete_at_exit(df.sparkSession, location.get())
    return checkpointed


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is faster to rescan but does not preserve row order.

    The staged files are deleted when the application exits.
    """
    location = unique_path(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(location)
    files.delete_at_exit(df.sparkSession, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)

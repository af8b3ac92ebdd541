"""Size checks that decide how a DataFrame is broadcast, materialized or partitioned."""

from pyspark.sql import DataFrame

from tablewright.settings import MAX_BROADCAST_BYTES, MAX_LOCAL_ROWS
from tablewright.sources import local, scratch

_MAX_TASKS = 8_192

# A Parquet row group, commonly up to 128 MB, is read by a single task even if other cores are idle.
_SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES.get(df.sparkSession)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame on the driver, or stage it as Parquet if too large."""
    spark = df.sparkSession
    try:
        return spark.createDataFrame(
            local.collect_as_arrow(df, MAX_LOCAL_ROWS.get(spark)), df.schema
        )
    except local.TooManyRowsError:
        return scratch.stage(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    n_partitions = min(n_cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to cap the partition count when each task emits a large partial result.

    This bounds the input to the merge step regardless of table size.
    """
    return df.coalesce(_MAX_TASKS)

"""Materialize expensive intermediate results while limiting memory and disk usage."""

from pyspark.sql import DataFrame

from tablewright.session import settings_applied
from tablewright.sources import scratch

_LOW_RESOURCE_CONF = {
    # Without this, shuffle files remain until a later garbage collection, so a pipeline needs disk
    # space for all of its shuffles instead of only the largest one.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and each of a task's Python workers hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and stage the result in the shared scratch directory."""
    with settings_applied(df.sparkSession, _LOW_RESOURCE_CONF):
        return scratch.stage(df)

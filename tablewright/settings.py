"""Size thresholds and streaming trigger settings, read from the Spark session config.

These only affect the execution strategy; they never change results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if Spark estimates it at no more than this many bytes.
MAX_BROADCAST_BYTES = Setting("spark.tablewright.maxBroadcastBytes", 10 * 1024 * 1024)

# Intermediate tables with more rows than this are not materialized on the driver.
MAX_LOCAL_ROWS = Setting("spark.tablewright.maxLocalRows", 100_000)

# A join key with more rows than this is treated as skewed and split across tasks. This is also the
# approximate number of rows per task for a join sorted by its key.
HOT_KEY_ROWS = Setting("spark.tablewright.hotKeyRows", 100_000)

# Approximate maximum number of values a task holds and sorts when computing percentiles.
MAX_SORTED_VALUES = Setting("spark.tablewright.maxSortedValues", 2_000_000)

# Maximum number of input files per streaming micro-batch.
MAX_FILES_PER_BATCH = Setting("spark.tablewright.maxFilesPerBatch", 1_000)

# Streaming trigger interval. With 0, the stream processes the available files and stops.
TRIGGER_SECONDS = Setting("spark.tablewright.triggerSeconds", 0)

"""Batch and streaming readers for Parquet tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tablewright.settings import MAX_FILES_PER_BATCH
from tablewright.sources import files

# By default a stream silently skips a file that is over a week older than the newest it has seen.
_MAX_FILE_AGE = "365000d"


def table_location(data_dir: str, name: str) -> str:
    """Return a table's path, ``<name>.parquet``, which may be a file or a directory."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_location(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, columns: str
) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    return stream_parquet(spark, table_location(data_dir, name), columns)


def stream_parquet(spark: SparkSession, location: str, columns: str) -> DataFrame:
    """Stream Parquet files with the DDL schema ``columns`` from ``location``, which may be empty."""
    return load_file_stream(
        spark, spark.readStream.format("parquet").schema(columns), location
    )


def load_file_stream(
    spark: SparkSession, reader: DataStreamReader, location: str
) -> DataFrame:
    """Stream a directory or single file in bounded micro-batches, regardless of file age."""
    if files.is_file(spark, location):
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, file_name = posixpath.split(location)
        location = posixpath.join(parent_dir, "{" + file_name + "}")
    rate_limited_reader = reader.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH.get(spark), maxFileAge=_MAX_FILE_AGE
    )
    return rate_limited_reader.load(location)

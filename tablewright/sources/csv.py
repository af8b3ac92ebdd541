"""Read CSV feeds with headers as raw string columns, and export tables to CSV losslessly.

Every feed reader supports two formats:

* plain CSV files, or
* a *line table*: Parquet (a location ending in ``.parquet``) with one row per line of the
  source files, in the columns ``file_id``, ``line_no``, ``arrived_at`` and ``line_text``.

The first line of each file is its header. Fields may be double-quoted, with inner quotes
doubled; they are not trimmed and do not span lines. Blank lines are skipped, short lines padded
and extra fields dropped. An empty field is null.
"""

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.literals import quote
from tablewright.sources import files, scratch, tables
from tablewright.sources.sizing import repartition_if_small

_DIALECT = {
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would then be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Without an explicit lineSep, the reader auto-detects one and also normalizes it in quoted fields.
_EXPORT_DIALECT = _DIALECT | {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Multiline CSV files are not splittable, so each must be small enough for one task.
ROWS_PER_FILE = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"
_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"


def feed_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the line table ``<name>.parquet`` if it exists, else the directory ``<name>``."""
    line_table_path = tables.table_location(data_dir, name)
    return (
        line_table_path
        if files.exists(spark, line_table_path)
        else files.join_path(data_dir, name)
    )


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return a feed's column names, or an empty list if it has no lines.

    As in Spark's own reader, an empty or duplicate name gets its zero-based position appended.
    """
    if not _is_line_table(location):
        return spark.read.options(**_DIALECT).csv(location, header=True).columns
    headers = spark.read.parquet(location).filter("line_no = 1")
    header = headers.orderBy("file_id").select("line_text").first()
    names = (
        next(csv.reader([header.line_text.removeprefix(_BYTE_ORDER_MARK)]))
        if header
        else []
    )
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(names)
    ]


def read_fields(spark: SparkSession, location: str, names: Sequence[str]) -> DataFrame:
    """Read one row per data line, mapping fields to the string columns ``names`` by position."""
    if _is_line_table(location):
        return split_fields(data_lines(spark.read.parquet(location)), names)
    return spark.read.options(**_DIALECT).csv(
        location, _text_schema(names), header=True
    )


def stream_fields(
    spark: SparkSession, location: str, names: Sequence[str]
) -> DataFrame:
    """Read a feed as a file stream, with each line's ``file_id`` and the ``read_fields`` columns."""
    if _is_line_table(location):
        lines = data_lines(tables.stream_parquet(spark, location, _LINE_SCHEMA))
        return split_fields(lines, names, keep=["file_id"])
    reader = spark.readStream.format("csv").schema(_text_schema(names))
    stream = tables.load_file_stream(
        spark, reader.options(header="true", **_DIALECT), location
    )
    return stream.selectExpr(_FILE_ID, "*")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a feed as a line table, for jobs that need line-level provenance.

    A plain file gets a hash of its path as ``file_id`` and its modification time as
    ``arrived_at``. Lines are numbered per block in parallel, then offset by the line count of
    preceding blocks, so a file does not have to be processed by a single task.
    """
    if _is_line_table(location):
        return spark.read.parquet(location)
    lines = scratch.stage(
        spark.read.text(location).selectExpr(
            _FILE_ID,
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "CAST(_metadata.file_modification_time AS timestamp_ntz) AS arrived_at",
            "value AS line_text",
        )
    )
    block_offsets = (
        lines.groupBy("file_id", "block")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .selectExpr(
            "file_id",
            "block",
            "sum(n_lines) OVER (PARTITION BY file_id ORDER BY block) - last_serial AS shift",
        )
    )
    return lines.join(block_offsets, ["file_id", "block"]).selectExpr(
        "file_id", "serial + shift AS line_no", "arrived_at", "line_text"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter headers and blank lines out of a line table."""
    return lines.filter("line_no > 1 AND trim(line_text) <> ''")


def split_fields(
    lines: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the string columns ``names``, placed after the ``keep`` columns."""
    schema = ", ".join(f"{quote(name)} string" for name in names)
    lines = lines if lines.isStreaming else repartition_if_small(lines)
    # A generator parses each line once; filters on a projection would reparse it for each field.
    return lines.select(
        *keep, F.inline(F.array(F.from_csv("line_text", schema, _DIALECT)))
    )


def write_export(
    df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a flat DataFrame to a new directory as UTF-8 CSV files with headers, without a shuffle.

    Unlike in a feed, quoted fields may span lines. Nulls and empty strings both become empty fields.
    """
    # Quote single-column output so that an empty field is not mistaken for a blank line.
    writer = df.write.options(**_EXPORT_DIALECT, quoteAll=len(df.columns) == 1)
    writer.option("maxRecordsPerFile", rows_per_file).csv(folder, mode="errorifexists")


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_export``. Values round-trip, except that empty strings become null.

    A header or value that does not match ``schema`` fails the read instead of becoming null.
    """
    return spark.read.options(**_EXPORT_DIALECT).csv(folder, schema)


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])

"""Parse the raw text of a CSV feed into typed DataFrames: infer, convert and validate.

Supported type names are "int", "bigint", "double", "timestamp", "boolean" and "string".
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import parsing
from tablewright.functions.literals import (
    array,
    alias_expressions,
    quote,
    struct,
    text,
    string_at,
)
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.columnwise import pad_positions
from tablewright.sources import csv, local, scratch

FieldTypes = Mapping[str, str]

_TYPE_REPORT_SCHEMA = (
    "column_position int, column_name string, column_type string, n_values bigint"
)

# A well-formed field: quoted with inner quotes doubled, or free of quotes and commas.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


class Feed(NamedTuple):
    """A typed DataFrame and a report of each column's inferred and applied (``read_as``) types."""

    rows: DataFrame
    types: DataFrame


def load_feed(
    spark: SparkSession, location: str, pinned: FieldTypes | None = None
) -> Feed:
    """Read a feed, taking column names from its header and inferring types from all its lines.

    ``pinned`` types override inferred ones. Pin the columns that a job computes with, since a
    single non-numeric value would otherwise cause a numeric column to be inferred as string.

    Lines are split once and staged as string columns. Both inference and each later use of the
    rows read the staged data, and each use converts only the columns that it needs.
    """
    pinned = pinned or {}
    names = csv.read_header(spark, location) or list(pinned)
    if not names:
        raise ValueError(f"the feed at {location} has no header")
    if missing_columns := [name for name in pinned if name not in names]:
        raise ValueError(
            f"the header of the feed at {location} lacks the columns {missing_columns}"
        )
    fields = scratch.stage(csv.read_fields(spark, location, names))
    inferred = sorted(infer_types(fields).collect())
    types = {
        row.column_name: pinned.get(row.column_name, row.column_type)
        for row in inferred
    }
    report = [(*row, types[row.column_name]) for row in inferred]
    return Feed(
        with_types(fields, types),
        local.from_rows(spark, report, f"{_TYPE_REPORT_SCHEMA}, read_as string"),
    )


def read_feed(spark: SparkSession, location: str, types: FieldTypes) -> DataFrame:
    """Read a feed in one pass, applying the declared column names and types by position."""
    return with_types(csv.read_fields(spark, location, list(types)), types)


def stream_feed(spark: SparkSession, location: str, types: FieldTypes) -> DataFrame:
    """Stream incoming files, parsing them like ``read_feed`` and adding each line's ``file_id``."""
    return with_types(csv.stream_fields(spark, location, list(types)), types)


def infer_feed_types(spark: SparkSession, location: str) -> DataFrame:
    """Run ``infer_types`` on the columns in a feed's header."""
    names = csv.read_header(spark, location)
    if not names:
        return local.from_rows(spark, [], _TYPE_REPORT_SCHEMA)
    return infer_types(csv.read_fields(spark, location, names))


def infer_types(fields: DataFrame) -> DataFrame:
    """Return each string column's non-null count and the narrowest type that fits all its values."""
    lines = fields.selectExpr(f"{array(map(quote, fields.columns))} AS line")
    values = lines.selectExpr("posexplode(line) AS (position, value)")
    type_expr = parsing.narrowest_type("value")
    agg_exprs = {
        "lowest": f"min({type_expr})",
        "highest": f"max({type_expr})",
        "n_values": "count(value)",
    }
    return (
        pad_positions(values, len(fields.columns))
        .groupBy("position")
        .agg(*build_agg_columns(agg_exprs))
        .selectExpr(
            "position + 1 AS column_position",
            f"{string_at(fields.columns, 'position')} AS column_name",
            f"{parsing.common_type('lowest', 'highest')} AS column_type",
            "n_values",
        )
    )


def with_types(fields: DataFrame, types: FieldTypes) -> DataFrame:
    """Convert string columns to the given types. Values that fail to parse become null."""
    parse_exprs = {
        name: parsing.parse_field(quote(name), types.get(name, "string"))
        for name in fields.columns
    }
    return fields.selectExpr(*alias_expressions(parse_exprs))


def prevent_filter_pushdown(typed_df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that a filter on many typed columns does not parse them again.

    This forces every column to be converted, so select the required ones first.
    """
    return typed_df.selectExpr("inline(array(struct(*)))")


def has_field_count(count: int) -> str:
    """Return a SQL predicate checking that ``line_text`` is exactly ``count`` well-formed fields."""
    return parsing.matches_pattern(
        "line_text", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+"
    )


def validate_lines(lines: DataFrame, types: FieldTypes, id_column: str) -> DataFrame:
    """Validate every data line in ``lines`` against the declared types.

    Returns ``file_id``, ``line_no``, ``line_text``, the typed fields in the struct ``record``, and
    the first ``reason`` to reject the line, if any: "field_count" (also for malformed quoting),
    "missing_id", or "bad_value", which comes with the leftmost invalid ``column_name``.
    """
    source_columns = ["file_id", "line_no", "line_text"]
    record_expr = struct(
        {
            name: parsing.parse_field(quote(name), type_name)
            for name, type_name in types.items()
        }
    )
    parse_error_cases = " ".join(
        f"WHEN {quote(name)} IS NOT NULL AND _record.{quote(name)} IS NULL THEN {text(name)}"
        for name in types
    )
    line_error_expr = f"""CASE WHEN NOT {has_field_count(len(types))} THEN 'field_count'
        WHEN {quote(id_column)} IS NULL THEN 'missing_id' END"""
    return (
        csv.split_fields(csv.data_lines(lines), list(types), keep=source_columns)
        .selectExpr("*", f"{record_expr} AS _record")
        .selectExpr(
            *source_columns,
            "_record",
            f"{line_error_expr} AS flaw",
            f"CASE {parse_error_cases} END AS bad",
        )
        .selectExpr(
            *source_columns,
            "_record AS record",
            "coalesce(flaw, if(bad IS NULL, NULL, 'bad_value')) AS reason",
            "if(flaw IS NULL, bad, NULL) AS column_name",
        )
    )

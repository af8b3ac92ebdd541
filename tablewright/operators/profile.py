"""Summary statistics, percentiles and distribution shape of numeric columns.

Each column is profiled over its own finite values; a missing value in one column does not exclude
the row from the others. A column without values has a count of 0 and null for other statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewright.functions import statistics
from tablewright.functions.literals import array, number, quote, struct, text, string_at
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.columnwise import (
    aggregate_per_column,
    columns_of_type,
    stack_finite_values,
)
from tablewright.operators.percentiles import summarize_with_percentiles
from tablewright.operators.wrangle import union_by_name
from tablewright.sources import local
from tablewright.sources.sizing import limit_partitions

QUARTILES = (25, 50, 75)
DECILES = tuple(range(0, 101, 10))
QUARTILES_AND_DECILES = tuple(sorted({*QUARTILES, *DECILES}))

_SUMMARY_LABELS = {
    "count": "double(n_values)",
    "mean": "mean",
    "stddev": "stddev",
    "min": "min_value",
    "max": "max_value",
}

_DESCRIBE_SCHEMA = """column_name string, n_values bigint, mean double, stddev double,
    min_number double, max_number double, min_text string, max_text string"""


def summarize(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float] = ()
) -> DataFrame:
    """Compute count, mean, stddev, min, max and optional ``percentiles`` per ``column_name``."""
    if percents:
        return _with_column_names(
            summarize_with_percentiles(df, columns, percents), columns
        )
    return _aggregate(df, columns, statistics.summary("value"))


def describe(df: DataFrame) -> DataFrame:
    """Return one row of statistics per numeric or string column, skipping other types.

    Strings are never cast to numbers: they get a count, and a min and max in code point order.
    """
    summaries = [local.from_rows(df.sparkSession, [], _DESCRIBE_SCHEMA)]
    if numeric_columns := columns_of_type(df, NumericType):
        renames = {"min_value": "min_number", "max_value": "max_number"}
        summaries.append(summarize(df, numeric_columns).withColumnsRenamed(renames))
    if string_columns := columns_of_type(df, StringType):
        summaries.append(
            aggregate_per_column(
                df, {name: _text_summary(quote(name)) for name in string_columns}
            )
        )
    return union_by_name(*summaries)


def shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute population skewness and excess kurtosis per column; null for constant columns."""
    return _aggregate(
        df, columns, {"n_values": "count(value)", **statistics.shape("value")}
    )


def summary_rows(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float] = ()
) -> DataFrame:
    """Return a long-format profile: ``column_name``, ``summary`` ("mean", "25%", ...), ``value``."""
    stat_structs = array(
        struct({"summary": text(label), "value": value})
        for label, value in _summary_exprs_by_label(percents).items()
    )
    return summarize(df, columns, percents).selectExpr(
        "column_name", f"inline({stat_structs})"
    )


def summary_table(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float] = QUARTILES
) -> DataFrame:
    """Pivot the profile for display, with one row per statistic and one column per input column."""
    pivot_exprs = {
        name: f"max(value) FILTER (WHERE column_name = {text(name)})"
        for name in columns
    }
    sort_key = F.expr(
        f"array_position({array(map(text, _summary_exprs_by_label(percents)))}, summary)"
    )
    return (
        summary_rows(df, columns, percents)
        .groupBy("summary")
        .agg(*build_agg_columns(pivot_exprs))
        .coalesce(1)
        .sortWithinPartitions(sort_key)
    )


def quartile_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of summary statistics and quartiles per ``by`` group and column."""
    return summarize_with_percentiles(df, columns, QUARTILES, by).selectExpr(
        *map(quote, by),
        f"{string_at(columns, 'position')} AS column_name",
        "n_values",
        "mean",
        "stddev",
        "min_value",
        "percentiles[0] AS q1",
        "percentiles[1] AS median",
        "percentiles[2] AS q3",
        "max_value",
    )


def percentile_table(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Return exact percentiles as ``n_values`` and ``value`` per ``column_name`` and ``pct``."""
    return _explode_percentiles(summarize(df, columns, percents), percents)


def approximate_percentile_table(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``percentile_table`` in a single pass, using one quantile sketch per column.

    Each result is one of the column's n values, at most ``rank_error * n`` ranks from the true one.
    """
    quantiles = array(number(percent / 100) for percent in percents)
    # Request half the allowed error to leave room for the sketch's rank rounding.
    sketch_expr = f"percentile_approx(value, {quantiles}, {round(2 / rank_error)})"
    agg_exprs = {"n_values": "count(value)", "percentiles": sketch_expr}
    return _explode_percentiles(
        _aggregate(limit_partitions(df), columns, agg_exprs), percents
    )


def _aggregate(
    df: DataFrame, columns: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    return _with_column_names(
        stack_finite_values(df, columns)
        .groupBy("position")
        .agg(*build_agg_columns(agg_exprs)),
        columns,
    )


def _with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_expr = f"{string_at(columns, 'position')} AS column_name"
    return df.selectExpr(name_expr, "* EXCEPT (position)")


def _text_summary(value: str) -> dict[str, str]:
    return {
        "n_values": f"count({value})",
        "min_text": f"min({value})",
        "max_text": f"max({value})",
    }


def _summary_exprs_by_label(percents: Sequence[float]) -> dict[str, str]:
    return _SUMMARY_LABELS | {
        f"{p:g}%": f"percentiles[{i}]" for i, p in enumerate(percents)
    }


def _explode_percentiles(profile: DataFrame, percents: Sequence[float]) -> DataFrame:
    percents_expr = array(str(p) if isinstance(p, int) else number(p) for p in percents)
    return profile.selectExpr(
        "*", f"posexplode({percents_expr}) AS (slot, pct)"
    ).selectExpr("column_name", "pct", "n_values", "percentiles[slot] AS value")

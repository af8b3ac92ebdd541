"""Pearson correlations. The result is null for fewer than two rows or a constant column."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote, string_at
from tablewright.functions.numeric import finite_or_null
from tablewright.functions.statistics import build_agg_columns, pearson
from tablewright.operators.columnwise import stack_finite_values, pad_positions
from tablewright.operators.moments import table_moments
from tablewright.operators.ordering import number_report
from tablewright.sources import local


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation per ordered column pair, using rows where all columns are finite."""
    return (
        _correlation_matrix_rows(df, columns)
        .selectExpr("*", "posexplode(line) AS (position, correlation)")
        .selectExpr(
            "column_name AS column_a",
            f"{string_at(columns, 'position')} AS column_b",
            "n_rows",
            "correlation",
        )
    )


def correlation_square(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``correlations`` in wide format: a row per ``column_name``, a column per input."""
    corr_exprs = (f"line[{i}] AS {quote(name)}" for i, name in enumerate(columns))
    return _correlation_matrix_rows(df, columns).selectExpr("column_name", *corr_exprs)


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by correlation with ``target``, using the rows where both values are finite.

    ``strength_rank`` orders by descending absolute correlation, with nulls last and ties broken by
    the order of ``columns``.
    """
    pairs_df = stack_finite_values(
        df, columns, [f"{finite_or_null(quote(target))} AS target"]
    ).selectExpr(
        "position",
        "if(target IS NULL, NULL, value) AS x",
        "if(value IS NULL, NULL, target) AS y",
    )
    grouped = pad_positions(pairs_df, len(columns)).groupBy("position")
    sort_keys = [F.abs("correlation").desc(), "position"]
    return (
        grouped.agg(*build_agg_columns(pearson("x", "y")))
        .transform(number_report, sort_keys, "strength_rank")
        .selectExpr(
            f"{string_at(columns, 'position')} AS column_name",
            "n_rows",
            "correlation",
            "strength_rank",
        )
    )


def _correlation_matrix_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    moments = table_moments(df, columns)
    norms = np.sqrt(np.where(moments.varies, np.diag(moments.scatter), np.nan))
    matrix = np.clip(moments.scatter / np.outer(norms, norms), -1, 1)
    np.fill_diagonal(matrix, np.where(moments.varies, 1, np.nan))
    matrix_rows = np.ma.masked_invalid(matrix).tolist()
    return local.from_rows(
        df.sparkSession,
        [(name, moments.n, row) for name, row in zip(columns, matrix_rows)],
        "column_name string, n_rows bigint, line array<double>",
    )

"""Discretize numeric columns into approximately equal-frequency bins."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote
from tablewright.operators import brackets
from tablewright.operators.columnwise import stack_finite_values

# Maps each column to the ascending, inclusive upper edges of all its bins except the last.
BinEdges = Mapping[str, Sequence[float]]


def get_bin_column_name(column: str) -> str:
    """Return the name of the bin number column for ``column``."""
    return f"{column}_bin"


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int, cardinality_threshold: int = 1
) -> BinEdges:
    """Compute edges for at most ``bins`` bins per column from exact counts of its finite values.

    Unlike edges from a sample or sketch, these are deterministic and never miss a rare value in a
    flag or code column. Columns in which at most ``cardinality_threshold`` distinct values are
    detected get no edges.
    """
    if not columns:
        return {}
    values_df = stack_finite_values(df, columns).withColumnRenamed("position", "series")
    brackets_df = brackets.initial_brackets(brackets.summarize_series(values_df))
    exceeds_bin_size = f"size * {bins} > n_values AND low < high"
    while not brackets_df.where(exceeds_bin_size).isEmpty():
        brackets_df = brackets.split_brackets(
            values_df, brackets_df, which=exceeds_bin_size
        )
    # Each pass splits fewer than ``bins`` brackets per column, so the number collected is bounded.
    by_column = brackets_df.toArrow().to_pandas().sort_values("low").groupby("series")
    return {
        columns[i]: _compute_column_edges(group, bins)
        for i, group in by_column
        if len(group) > cardinality_threshold
    }


def with_bin_numbers(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Add ``<column>_bin`` for each column that has edges.

    Bin numbers start at 1, because MLlib only estimates from a sample whether a feature is ever 0.
    """
    if not edges:
        return df
    # Bucketizer upper bounds are exclusive, so split at the next double after each edge.
    splits = [
        [-math.inf, *(math.nextafter(edge, math.inf) for edge in upper_edges), math.inf]
        for upper_edges in edges.values()
    ]
    input_cols = [quote(name) for name in edges]
    output_cols = [get_bin_column_name(name) for name in edges]
    binned_df = Bucketizer(
        inputCols=input_cols,
        outputCols=output_cols,
        splitsArray=splits,
        handleInvalid="keep",
    ).transform(df)
    return binned_df.withColumns(
        {name: F.expr(f"{quote(name)} + 1") for name in output_cols}
    )


def _compute_column_edges(brackets_pdf: pd.DataFrame, bins: int) -> list[float]:
    weights, low, high = (
        brackets_pdf[name].to_numpy(float) for name in ("size", "low", "high")
    )
    bin_ids = np.arange(len(brackets_pdf))
    if len(brackets_pdf) > bins:
        # Cap frequent values at the target bin weight to leave the other bins for the other values.
        # Capping lowers the target weight in turn, so iterate.
        for _ in range(bins):
            weights = np.minimum(weights, weights.sum() / bins)
        midpoints = np.cumsum(weights) - weights / 2
        bin_ids = np.floor(bins * midpoints / weights.sum())
    boundary_indices = np.flatnonzero(np.diff(bin_ids))
    return np.unique(
        high[boundary_indices] / 2 + low[boundary_indices + 1] / 2
    ).tolist()

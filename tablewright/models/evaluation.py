"""Model-agnostic scoring and error diagnostics for labelled data."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from tablewright.functions import statistics
from tablewright.functions.literals import quote
from tablewright.functions.numeric import all_finite, as_double
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.distributions import BINS, box_stats, with_bins
from tablewright.sources.store import Reports


def score(
    model: Transformer, df: DataFrame, label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``label``, ``prediction`` and ``error`` (prediction - label).

    Rows without a finite label are dropped.
    """
    return model.transform(df.filter(all_finite([label]))).selectExpr(
        *map(quote, keep),
        f"{as_double(label)} AS label",
        "prediction",
        f"prediction - {as_double(label)} AS error",
    )


def compute_regression_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_test``, ``mean_error``, ``rmse`` and ``r2``, overall or per group.

    R2 is 1 - SSE/SST relative to the group's mean label, and is null if the label is constant.
    Streaming DataFrames are supported.
    """
    return scored_df.groupBy(*map(quote, by)).agg(
        *build_agg_columns(statistics.regression_metrics("label", "error"))
    )


def compute_prediction_grid(scored_df: DataFrame, bins: int = BINS) -> DataFrame:
    """Bin actual vs. predicted values for plotting, with counts and means per non-empty cell."""
    aggregations = {
        "n_rows": "count(*)",
        "mean_label": "avg(label)",
        "mean_prediction": "avg(prediction)",
    }
    return (
        with_bins(
            scored_df, {"label": "label_bin", "prediction": "prediction_bin"}, bins
        )
        .groupBy("label_bin", "prediction_bin")
        .agg(*build_agg_columns(aggregations))
    )


def error_box(scored_df: DataFrame) -> DataFrame:
    """Return box plot statistics for the prediction errors as a single row."""
    return (
        box_stats(scored_df, ["error"])
        .drop("column_name")
        .withColumnRenamed("n_values", "n_test")
    )


def build_diagnostic_reports(scored_df: DataFrame) -> Reports:
    """Build the standard model reports. Each one reads ``scored_df``, so materialize it first."""
    return {
        "holdout_accuracy": lambda: compute_regression_metrics(scored_df),
        "actual_vs_predicted": lambda: compute_prediction_grid(scored_df),
        "error_box": lambda: error_box(scored_df),
    }

"""Aggregates shared by batch and streaming reports, as ``{output name: expression}``.

All of them skip nulls, support map-side partial aggregation, and return null when undefined.
Constant input is detected by comparing its minimum and maximum, because a floating-point variance
may not be exactly zero.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.literals import alias_expressions
from tablewright.functions.numeric import ratio


def build_agg_columns(fields: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for ``agg``."""
    return [F.expr(expr) for expr in alias_expressions(fields)]


def summary(value: str) -> dict[str, str]:
    """Build aggregates for count, mean, sample standard deviation, minimum and maximum."""
    return {
        "n_values": f"count({value})",
        "mean": f"if({_is_non_constant(value)}, avg({value}), min({value}))",
        "stddev": f"CASE WHEN {_is_non_constant(value)} THEN stddev_samp({value})"
        f" WHEN count({value}) > 1 THEN 0D END",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def shape(value: str) -> dict[str, str]:
    """Build aggregates for skewness and excess kurtosis, based on population moments."""
    return {
        "skewness": f"if({_is_non_constant(value)}, skewness({value}), NULL)",
        "kurtosis": f"if({_is_non_constant(value)}, kurtosis({value}), NULL)",
    }


def pearson(x: str, y: str) -> dict[str, str]:
    """Build pair count and Pearson correlation aggregates; inputs must be null in the same rows."""
    corr = ratio(f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})")
    clamped = f"if(abs({corr}) > 1, signum({corr}), {corr})"
    return {
        "n_rows": f"count({x})",
        "correlation": f"if({_is_non_constant(x)} AND {_is_non_constant(y)}, {clamped}, NULL)",
    }


def regression_metrics(label: str, error: str) -> dict[str, str]:
    """Build aggregates for total row count, and bias, RMSE and R2 where ``error`` is non-null."""
    mse = f"avg({error} * {error})"
    label = f"if({error} IS NULL, NULL, {label})"
    return {
        "n_test": "count(*)",
        "mean_error": f"avg({error})",
        "rmse": f"sqrt({mse})",
        "r2": f"if({_is_non_constant(label)}, 1 - try_divide({mse}, var_pop({label})), NULL)",
    }


def _is_non_constant(value: str) -> str:
    return f"min({value}) < max({value})"

"""Linear regression on numeric features, as OLS or as a Gaussian GLM with an L2 penalty.

Spark aggregates the rows into moments, from which the coefficients are solved. Results match
MLlib's ``LinearRegression`` and ``GeneralizedLinearRegression``, but a single pass supports any
number of penalties, splits or groups, and the moments can be updated incrementally from a stream.
A second pass computes the sum of squared errors, also for any number of models.
"""

import math
import threading
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.literals import array, alias_expressions, number, quote
from tablewright.functions.numeric import all_finite, as_double
from tablewright.models.least_squares import (
    ErrorStats,
    Solution,
    refine_solution,
    solve,
    two_sided_p_value,
)
from tablewright.operators.joins import join
from tablewright.operators.moments import Moments, moments_per_group, table_moments
from tablewright.sources import local, scratch

INTERCEPT = "intercept"

_ESTIMATES_SCHEMA = "term_position int, term string, estimate double"


class LinearModel(Model):
    """Linear model over named feature columns. Predicts null unless all features are finite.

    ``estimates`` holds one coefficient per feature, followed by the intercept.
    """

    def __init__(self, features: Sequence[str], estimates: Sequence[float | None]):
        super().__init__()
        self.features = list(features)
        self.estimates = _non_finite_to_none(estimates)

    @property
    def prediction(self) -> str:
        """The SQL expression that computes the prediction."""
        term_exprs = [*map(as_double, self.features), "1D"]
        return f"if({all_finite(self.features)}, {_weighted_sum(self.estimates, term_exprs)}, NULL)"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term, intercept last."""
        return local.from_rows(spark, self._terms(), _ESTIMATES_SCHEMA)

    @staticmethod
    def from_table(df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        rows = sorted(df.select("term_position", "term", "estimate").collect())
        return LinearModel(
            [row.term for row in rows[:-1]], [row.estimate for row in rows]
        )

    def _terms(self) -> list[tuple[int, str, float | None]]:
        terms = [*self.features, INTERCEPT]
        return list(zip(range(1, len(terms) + 1), terms, self.estimates))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.expr(self.prediction))


class LinearFit(LinearModel):
    """Linear model that keeps a reference to its training data to report fit statistics."""

    def __init__(
        self,
        features: Sequence[str],
        solution: Solution,
        train: DataFrame,
        label: str,
        n: int,
    ):
        super().__init__(features, solution.estimates)
        self.solution = solution
        self.n_train = n
        self._train, self._label = train, label
        self._errors = None
        self._measuring = threading.Lock()

    def training_errors(self) -> ErrorStats:
        """Return training error statistics, computed only once even with concurrent callers."""
        with self._measuring:
            if self._errors is None:
                (self._errors,) = sum_errors(self._train, self._label, [self])
        return self._errors

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, t-value and two-sided p-value.

        The intercept comes last. Standard errors, t-values and p-values are null unless the
        solution is unique and there are more rows than terms.
        """
        residual_dof = self.n_train - len(self.estimates)
        sse = self.training_errors().sse
        residual_var = (
            sse / residual_dof
            if self.solution.unique and residual_dof > 0
            else math.nan
        )
        cov_diag = np.diag(self.solution.covariance)
        std_errors = _non_finite_to_none(
            np.sqrt(np.where(cov_diag > 0, cov_diag, np.nan) * residual_var)
        )
        rows = []
        for (position, term, estimate), std_error in zip(self._terms(), std_errors):
            t_value = estimate / std_error if std_error else None
            p_value = (
                round(two_sided_p_value(t_value, residual_dof), 6)
                if std_error
                else None
            )
            rows.append((position, term, estimate, std_error, t_value, p_value))
        return local.from_rows(
            spark,
            rows,
            f"{_ESTIMATES_SCHEMA}, std_error double, t_value double, p_value double",
        )

    def training_metrics(self, spark: SparkSession) -> DataFrame:
        """Return one row of training metrics. ``iterations`` is 0 as the fit is closed-form."""
        errors = self.training_errors()
        rmse = None if errors.mse is None else math.sqrt(errors.mse)
        return local.from_rows(
            spark,
            [(errors.n, errors.mse, rmse, errors.r2, 0)],
            "n_train bigint, mse double, rmse double, r2 double, iterations int",
        )


def fit_linear(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 0.0,
    moments: Moments | None = None,
) -> LinearFit:
    """Fit a linear model on the rows where ``label`` and all features are finite.

    Takes one pass, or none if precomputed ``moments`` of those columns are given. If features are
    nearly collinear, which a single extreme outlier can cause, an extra pass recovers precision.
    """
    moments = moments or table_moments(train, [*features, label])
    solution = solve(moments, penalty)
    if not solution.precise:
        centred = [
            f"({as_double(x)} - {number(mean)})"
            for x, mean in zip(features, moments.mean)
        ]
        residual = f"{as_double(label)} - {LinearModel(features, solution.estimates).prediction}"
        exprs = [*(_weighted_sum(axis, centred) for axis in solution.axes.T), residual]
        projected_df = train.selectExpr(
            *(f"{expr} AS _{i}" for i, expr in enumerate(exprs))
        )
        solution = refine_solution(
            solution, moments, table_moments(projected_df, projected_df.columns)
        )
    return LinearFit(features, solution, train, label, moments.n)


def sum_errors(
    df: DataFrame, label: str, models: Sequence[LinearModel]
) -> list[ErrorStats]:
    """Sum each model's per-row squared errors over the complete rows in a single pass."""
    return sum_errors_per_group(df, label, {0: models}, group="0")[0]


def sum_errors_per_group(
    df: DataFrame, label: str, models: Mapping[int, Sequence[LinearModel]], group: str
) -> dict[int, list[ErrorStats]]:
    """Compute ``sum_errors`` for a small number of groups.

    ``group`` is a SQL expression for the group key. All groups must have the same number of models.
    """
    columns = {
        label,
        *(
            x
            for group_models in models.values()
            for model in group_models
            for x in model.features
        ),
    }
    cases = (
        f"WHEN {key} THEN {array(m.prediction for m in group_models)}"
        for key, group_models in models.items()
    )
    scored_df = df.where(all_finite(sorted(columns))).selectExpr(
        f"{group} AS key",
        f"{as_double(label)} AS y",
        f"CASE {group} {' '.join(cases)} END AS fits",
    )
    model_indices = range(max(map(len, models.values())))
    sums_df = scored_df.groupBy("key").agg(
        F.expr("count(*)"),
        F.expr("if(min(y) < max(y), count(*) * var_pop(y), 0D)"),
        F.expr(array(f"sum((fits[{i}] - y) * (fits[{i}] - y))" for i in model_indices)),
    )
    errors = {
        key: [ErrorStats(n, sse, sst) for sse in sses]
        for key, n, sst, sses in sums_df.collect()
    }
    return {
        key: errors.get(key, [ErrorStats(0, 0.0, 0.0)] * len(model_indices))
        for key in models
    }


def fit_per_group(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Fit OLS per group and return ``n_rows``, ``coef_<feature>``, ``intercept`` and ``r2``.

    The fit is null if a group has fewer than ``min_rows`` complete rows or no unique solution. Only
    one row of moments per group is sent to Python, so this scales to any group size and count.
    Groups with nearly collinear features, if any, are refined together in a second pass.
    """

    def fit_group(row: dict, projected_row: dict) -> list[float | None] | None:
        moments = Moments.from_row(row)
        solution = solve(moments)
        if projected_row["mean"] is not None:
            solution = refine_solution(
                solution, moments, Moments.from_row(projected_row)
            )
        if moments.n < min_rows or not solution.unique:
            return None
        return [*solution.estimates, solution.errors_on(moments).r2]

    @F.pandas_udf("array<double>")
    def fit_group_udf(
        moments_pdf: pd.DataFrame, projected_pdf: pd.DataFrame
    ) -> pd.Series:
        fits = map(
            fit_group, moments_pdf.to_dict("records"), projected_pdf.to_dict("records")
        )
        return pd.Series(list(fits), dtype=object)

    columns = [*features, label]
    keyed_df = df.select(
        F.struct(*map(quote, by)).alias("_group"), *map(quote, columns)
    )
    moments_df = scratch.stage(_compute_moments_struct(keyed_df, columns))
    projected_df = _compute_projected_moments(keyed_df, columns, moments_df).toDF(
        "_group", "_rotated"
    )
    output_columns = [*(f"coef_{name}" for name in features), INTERCEPT, "r2"]
    return (
        moments_df.join(projected_df, "_group", "left")
        .withColumn("fit", fit_group_udf("_moments", "_rotated"))
        .selectExpr(
            "_group.*",
            "_moments.n AS n_rows",
            *(f"fit[{i}] AS {quote(name)}" for i, name in enumerate(output_columns)),
        )
    )


def _compute_moments_struct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    moments_df = moments_per_group(df, columns, ["_group"])
    return moments_df.select(
        "_group", F.struct(*moments_df.columns[1:]).alias("_moments")
    )


def _compute_projected_moments(
    df: DataFrame, columns: Sequence[str], moments_df: DataFrame
) -> DataFrame:
    """Compute the moments ``refine_solution`` needs for groups with an imprecise initial fit."""

    def compute_weights(row: dict) -> list[list[float]] | None:
        moments = Moments.from_row(row)
        solution = solve(moments)
        if solution.precise or moments.n < len(columns) or not moments.varies.all():
            return None
        return [
            *([*axis, 0] for axis in solution.axes.T),
            [*-solution.estimates[:-1], 1],
        ]

    @F.pandas_udf("array<array<double>>")
    def compute_weights_udf(moments: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(map(compute_weights, moments.to_dict("records"))), dtype=object
        )

    weights_df = moments_df.select(
        "_group", "_moments", compute_weights_udf("_moments").alias("_weights")
    )
    imprecise_df = scratch.stage(weights_df.where("_weights IS NOT NULL"))
    centred = [
        f"({as_double(name)} - _moments.mean[{j}])" for j, name in enumerate(columns)
    ]
    exprs = {
        f"_{i}": " + ".join(f"_weights[{i}][{j}] * {x}" for j, x in enumerate(centred))
        for i in range(len(columns))
    }
    joined_df = join(
        df.where(F.lit(not imprecise_df.isEmpty())), imprecise_df, "_group"
    )
    return _compute_moments_struct(
        joined_df.selectExpr("_group", *alias_expressions(exprs)), list(exprs)
    )


def _weighted_sum(weights: Iterable[float | None], exprs: Iterable[str]) -> str:
    return " + ".join(
        f"{number(weight)} * {expr}" for weight, expr in zip(weights, exprs)
    )


def _non_finite_to_none(values: Iterable[float | None]) -> list[float | None]:
    return [
        None if value is None or not math.isfinite(value) else float(value)
        for value in values
    ]

"""Least-squares regression on multiple categorical columns, using MLlib on sparse one-hot vectors.

For a single high-cardinality column, ``effects`` is exact and much cheaper.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tablewright.features.categories import indexed_name, get_vocabulary_size
from tablewright.features.encoding import filter_complete_rows, build_encoding_pipeline
from tablewright.functions.literals import number, quote
from tablewright.functions.numeric import as_double, finite_or_null, is_finite

MAX_ITERATIONS = 5_000

_TOLERANCE = 1e-14

# The normal-equation solver holds a Gram matrix, quadratic in the feature count, in every task.
# Wider models use L-BFGS, whose memory usage is only linear in the feature count.
_MAX_DIRECT_FEATURES = 1_024


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


class CategoricalModel(Model):
    """Applies the fitted feature encoding and regression model.

    The prediction is null if a numeric feature is not finite or a category was unseen in training.
    """

    def __init__(
        self,
        categorical: Sequence[str],
        numeric: Sequence[str],
        stages: PipelineModel | None,
    ):
        super().__init__()
        self.categorical = list(categorical)
        self.numeric = list(numeric)
        self.stages = stages

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.stages is None:
            return dataset.selectExpr("*", "double(NULL) AS prediction")
        scored_df = self.stages.transform(dataset)
        index_cols = map(indexed_name, self.categorical)
        validity_checks = [
            f"{quote(name)} < {get_vocabulary_size(scored_df, name)}"
            for name in index_cols
        ]
        validity_checks += [is_finite(quote(name)) for name in self.numeric]
        prediction_expr = (
            f"if({' AND '.join(validity_checks)}, prediction, NULL) AS prediction"
        )
        return scored_df.selectExpr(*map(quote, dataset.columns), prediction_expr)


def fit_categorical(
    train_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    max_iterations: int = MAX_ITERATIONS,
) -> CategoricalModel:
    """Fit ``label`` on complete rows. The input is read three times, so materialize it if costly.

    Raises ``ConvergenceError`` if the solver does not converge within ``max_iterations``.
    """
    complete_df = filter_complete_rows(train_df, categorical, [*numeric, label])
    first_row = complete_df.first()
    if first_row is None:
        return CategoricalModel(categorical, numeric, stages=None)
    shift = _NumericShift({name: first_row[name] for name in numeric})
    encoder = Pipeline(
        stages=[shift, build_encoding_pipeline(categorical, shift.outputs)]
    ).fit(complete_df)
    encoded_df = encoder.transform(complete_df).selectExpr(
        "features", f"{as_double(label)} AS label"
    )
    n_features = encoded_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    solver = "normal" if n_features <= _MAX_DIRECT_FEATURES else "l-bfgs"
    model = LinearRegression(solver=solver, maxIter=max_iterations, tol=_TOLERANCE).fit(
        encoded_df
    )
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"no fit of {n_features} features within {max_iterations} iterations"
        )
    return CategoricalModel(categorical, numeric, PipelineModel([encoder, model]))


class _NumericShift(Transformer):
    """Subtracts one training row from the numeric columns; null and non-finite values become zero.

    The shift leaves predictions unchanged, but prevents a large mean from causing precision loss
    in the solver's sums and makes constant columns exactly zero.
    """

    def __init__(self, origin: Mapping[str, float]):
        super().__init__()
        self.origin = origin
        self.outputs = [f"_shifted_{i}" for i in range(len(origin))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shift_exprs = (
            f"coalesce({finite_or_null(quote(name))} - {number(value)}, 0D) AS {output}"
            for (name, value), output in zip(self.origin.items(), self.outputs)
        )
        return dataset.selectExpr("*", *shift_exprs)

"""Linear regression with fixed effects for one categorical column of any cardinality.

The model is equivalent to one-hot encoding with the least frequent category as the baseline, using
the penalty described in ``least_squares``. The indicators are never built: for given slopes, a
category's optimal effect is its mean residual times a known shrinkage factor (``uptake``).
Substituting this leaves a small system in the slopes alone. The fit is therefore exact after one
pass over the data, where an iterative solver needs dozens, and the effects stay distributed.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.literals import number, quote
from tablewright.models.least_squares import solve
from tablewright.models.linear import LinearModel
from tablewright.operators.joins import join
from tablewright.operators.moments import moments_per_group, pooled_moments
from tablewright.sources import local, scratch

# Prevents rounding error from determining the slope of a feature that is constant per category.
_MIN_RIDGE_PENALTY = 1e-13


class EffectsModel(Model):
    """Adds a per-category effect to a linear ``base`` prediction; unseen categories add zero.

    ``effects`` has one row per category, containing the category value and its ``effect``.
    """

    def __init__(self, category: str, base: LinearModel, effects: DataFrame):
        super().__init__()
        self.category = category
        self.base = base
        self.effects = effects

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return one row with the iteration count (0 for a closed form) and convergence status."""
        converged = None not in self.base.estimates
        return local.from_rows(
            spark, [(0, converged)], "iterations int, converged boolean"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        effects = self.effects.toDF(self.category, "_effect")
        return join(
            self.base.transform(dataset), effects, self.category, "left"
        ).selectExpr(
            *map(quote, dataset.columns),
            "prediction + coalesce(_effect, 0) AS prediction",
        )


def fit_effects(
    train_df: DataFrame,
    category: str,
    features: Sequence[str],
    label: str,
    penalty: float = 0.0,
) -> EffectsModel:
    """Fit ``label`` on ``category`` and a few numeric features, using only complete rows."""
    group_key = quote(category)
    moments_df = scratch.stage(
        moments_per_group(
            train_df.filter(f"{group_key} IS NOT NULL"), [*features, label], [category]
        )
    )
    baseline_row = moments_df.orderBy("n", F.desc(group_key)).first()
    if baseline_row is None:
        unfitted_model = LinearModel(features, [None] * (len(features) + 1))
        return EffectsModel(
            category, unfitted_model, moments_df.selectExpr(group_key, "0D AS effect")
        )

    total = pooled_moments(moments_df, weight="n", near=baseline_row["mean"])
    ridge = (
        penalty * math.sqrt(total.n / total.scatter[-1, -1])
        if total.varies[-1]
        else 0.0
    )
    # An indicator that is 1 in a fraction q of the rows has variance q * (1 - q).
    shrinkage = F.expr(f"1 / (1 + {number(ridge)} * (1 - n / {number(total.n)}))")
    is_baseline = F.col(group_key) == F.lit(baseline_row[category])
    moments_df = moments_df.withColumn(
        "uptake", F.when(is_baseline, 0.0).otherwise(shrinkage)
    )

    residual_moments = pooled_moments(
        moments_df, weight="n * (1 - uptake)", near=total.mean
    )
    slope_penalties = np.append(
        max(ridge, _MIN_RIDGE_PENALTY) * np.diag(total.scatter)[:-1], 0
    )
    penalised_moments = replace(
        residual_moments, scatter=residual_moments.scatter + np.diag(slope_penalties)
    )
    base = LinearModel(features, solve(penalised_moments).estimates)

    *slopes, intercept = map(number, base.estimates)
    fitted_expr = " + ".join(
        [intercept, *(f"{slope} * mean[{i}]" for i, slope in enumerate(slopes))]
    )
    effect_expr = f"uptake * (mean[{len(features)}] - ({fitted_expr})) AS effect"
    return EffectsModel(category, base, moments_df.selectExpr(group_key, effect_expr))

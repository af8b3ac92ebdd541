"""Write a fitted model's holdout predictions and evaluation reports.

The tables ``predictions``, ``holdout_accuracy``, ``actual_vs_predicted`` and ``error_box`` are
written for every model. Each function returns the stored tables, keyed by name.
"""

from pyspark.sql import DataFrame

from tablewright.models import evaluation, tree_reports
from tablewright.models.linear import LinearFit
from tablewright.models.trees import TreeModel
from tablewright.sources.store import Reports, Store


def build_evaluation_reports(
    store: Store, scored: DataFrame, extra_reports: Reports | None = None
) -> dict[str, DataFrame]:
    """Materialise the predictions so that scoring runs once, then build and write all reports."""
    predictions = store.replace("predictions", scored)
    reports = {
        **evaluation.build_diagnostic_reports(predictions),
        **(extra_reports or {}),
    }
    return {"predictions": predictions, **store.replace_all(reports)}


def assess_linear(
    store: Store, fit: LinearFit, scored: DataFrame
) -> dict[str, DataFrame]:
    """Write the standard evaluation tables plus ``coefficients`` and ``training_metrics``."""
    reports = {
        "coefficients": lambda: fit.coefficient_table(store.spark),
        "training_metrics": lambda: fit.training_metrics(store.spark),
    }
    return build_evaluation_reports(store, scored, reports)


def assess_trees(
    store: Store, model: TreeModel, scored: DataFrame
) -> dict[str, DataFrame]:
    """Write the standard evaluation tables plus ``feature_importances`` and ``member_trees``."""
    reports = {
        "feature_importances": lambda: tree_reports.get_feature_importances(
            store.spark, model
        ),
        "member_trees": lambda: tree_reports.member_trees(store.spark, model),
    }
    return build_evaluation_reports(store, scored, reports)

"""Shared input data, train/test split and model definitions for the sales models."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.datasets import (
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
    SPEND_COLUMNS,
)
from tablewright.features.vectors import SlotIndexer
from tablewright.functions.numeric import all_finite
from tablewright.models import trees
from tablewright.models.linear import LinearFit, fit_linear
from tablewright.models.stages import Regressor
from tablewright.operators import sampling
from tablewright.session import run_concurrently
from tablewright.sources.tables import read_table

GLM_PENALTY = 0.3

# The five models, keyed by their name in reports. The linear models differ only in their penalty.
PENALTIES = {"linear": 0.0, "glm": GLM_PENALTY}
TREE_LEARNERS = {
    "tree": trees.fit_tree,
    "forest": trees.fit_forest,
    "boosted": trees.fit_boosted,
}


def read_complete_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaigns whose features and sales are all finite."""
    return read_table(spark, data_dir, "ad_campaigns").filter(all_finite(SALES_COLUMNS))


def split_campaigns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split campaigns into the training and holdout sets shared by all models."""
    return sampling.split(read_complete_campaigns(spark, data_dir), "campaign_id")


def fit_sales_model(train: DataFrame, penalty: float = 0.0) -> LinearFit:
    """Regress sales on spend and promotion tier, treating all features as numeric."""
    return fit_linear(train, SALES_FEATURES, SALES_LABEL, penalty)


def fit_pipelines(train: DataFrame) -> dict[str, PipelineModel]:
    """Fit the five model pipelines on ``(features, label)``, sharing one fitted ``SlotIndexer``.

    The tree and forest use the indexed feature vector; the others use the raw one. A pipeline's
    fitted model is ``pipeline.stages[-1].fitted``.
    """
    indexer = SlotIndexer().fit(train)
    tree_params = {"features": "indexed_features", "find_categories": False}
    regressors = {
        name: Regressor(fit_linear, penalty=p) for name, p in PENALTIES.items()
    } | {
        "tree": Regressor(trees.fit_tree, **tree_params),
        "forest": Regressor(trees.fit_forest, **tree_params),
        "boosted": Regressor(trees.fit_boosted),
    }
    pipelines = {
        name: Pipeline(stages=[indexer, stage]) for name, stage in regressors.items()
    }
    fit_tasks = {
        name: partial(pipeline.fit, train) for name, pipeline in pipelines.items()
    }
    return run_concurrently(train.sparkSession, fit_tasks)


def read_campaigns_with_briefs(
    spark: SparkSession,
    data_dir: str,
    brief_cols: Sequence[str],
    numeric_cols: Sequence[str] = SPEND_COLUMNS,
) -> DataFrame:
    """Inner join campaigns that have finite ``numeric_cols`` and sales to their ``brief_cols``."""
    campaigns = read_table(spark, data_dir, "ad_campaigns").select(
        "campaign_id", *numeric_cols, SALES_LABEL
    )
    briefs = read_table(spark, data_dir, "campaign_briefs").select(
        "campaign_id", *brief_cols
    )
    # The join key is unique on both sides, so no skew handling is needed.
    return campaigns.filter(all_finite([*numeric_cols, SALES_LABEL])).join(
        briefs, "campaign_id"
    )

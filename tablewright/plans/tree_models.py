"""Fit, inspect and compare tree models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.datasets import PAYMENT_NUMERIC_COLUMNS, SALES_LABEL, SALES_FEATURES
from tablewright.features.categories import CategoryIndexer, indexed_name
from tablewright.functions.numeric import all_finite, finite_or_null
from tablewright.models import evaluation, tree_reports, trees
from tablewright.models.trees import TreeModel
from tablewright.operators import sampling
from tablewright.operators.columnwise import union_with_label
from tablewright.operators.joins import join
from tablewright.plans.assessment import assess_trees
from tablewright.plans.campaigns import TREE_LEARNERS, split_campaigns
from tablewright.session import run_concurrently
from tablewright.sources import scratch
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table

_ENSEMBLES = ("forest", "boosted")


def decision_tree_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a decision tree to sales, write its holdout reports, and score the train and test sets."""
    train, test = split_campaigns(spark, data_dir)
    model = trees.fit_tree(train, SALES_FEATURES, SALES_LABEL)
    reports = assess_trees(
        Store(spark, output_dir), model, _score_campaigns(model, test)
    )
    predictions = union_with_label(
        "split",
        {"train": _score_campaigns(model, train), "test": reports["predictions"]},
    )
    return predictions.select("campaign_id", "split", "label", "prediction", "error")


def random_forest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest to sales, write its reports, and return the holdout predictions."""
    return _run_ensemble_job(spark, data_dir, output_dir, "forest")


def boosted_trees_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit gradient-boosted trees to sales, write their reports, and return the holdout predictions."""
    return _run_ensemble_job(spark, data_dir, output_dir, "boosted")


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales decision tree as a table of readable rules that can be applied without Spark."""
    train, _ = split_campaigns(spark, data_dir)
    model = trees.fit_tree(train, SALES_FEATURES, SALES_LABEL)
    return tree_reports.extract_rules(spark, model).drop("tree_no")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the random forest and gradient-boosted models."""
    train, _ = split_campaigns(spark, data_dir)
    return _compare_models(
        train,
        _ENSEMBLES,
        lambda _, model: tree_reports.get_feature_importances(spark, model),
    )


def ensemble_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weight and size of each tree in the random forest and gradient-boosted models.

    Writes the nodes of every tree to the tables ``forest/rules`` and ``boosted/rules``.
    """
    store = Store(spark, output_dir)

    def write_rules_and_summarise(name: str, model: TreeModel) -> DataFrame:
        store.section(name).replace("rules", tree_reports.extract_rules(spark, model))
        return tree_reports.member_trees(spark, model)

    train, _ = split_campaigns(spark, data_dir)
    return _compare_models(train, _ENSEMBLES, write_rules_and_summarise)


def tree_error_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of the decision tree, random forest and gradient-boosted models.

    Returns one row per model and non-empty cell of its actual-versus-predicted grid. Each row also
    includes the box plot statistics of all that model's errors.
    """
    train, test = split_campaigns(spark, data_dir)

    def compute_diagnostics(_: str, model: TreeModel) -> DataFrame:
        scored = scratch.stage(evaluation.score(model, test, SALES_LABEL))
        box_stats = evaluation.error_box(scored).select(F.struct("*")).scalar()
        grid = evaluation.compute_prediction_grid(scored)
        return grid.withColumn("box", box_stats).select(*grid.columns, "box.*")

    return _compare_models(train, list(TREE_LEARNERS), compute_diagnostics)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout error per boosting iteration, for tuning the number of trees."""
    train, test = split_campaigns(spark, data_dir)
    model = trees.fit_boosted(train, SALES_FEATURES, SALES_LABEL)
    return tree_reports.compute_loss_curve(model, train, test, SALES_LABEL)


def transaction_amount_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout payment amounts with boosted trees from product, funding and risk features.

    Writes the tables ``predictions`` and ``holdout_accuracy``.
    """
    categorical_cols = ["product_code", "funding"]
    numeric_cols = [name for name in PAYMENT_NUMERIC_COLUMNS if name != "amount"]
    fill_exprs = [
        f"coalesce({finite_or_null(name)}, 0D) AS {name}" for name in numeric_cols
    ]
    cards = read_table(spark, data_dir, "cards").select("card_id", "funding")
    # Indexing, binning, merging and scoring each read these rows, so join and deduplicate once.
    payments = scratch.stage(
        read_table(spark, data_dir, "card_transactions")
        .filter(all_finite(["amount"]))
        .selectExpr("transaction_id", "card_id", "amount", "product_code", *fill_exprs)
        .transform(join, cards, "card_id", "left")
        .drop("card_id")
        .distinct()
    )
    train, test = sampling.split(payments, "transaction_id")

    indexer = CategoryIndexer(categorical_cols, index_nulls=True).fit(train)
    features = [*map(indexed_name, categorical_cols), *numeric_cols]
    model = trees.fit_boosted(indexer.transform(train), features, "amount")

    store = Store(spark, output_dir)
    scored = evaluation.score(
        model, indexer.transform(test), "amount", keep=["transaction_id"]
    )
    predictions = store.replace("predictions", scored)
    store.replace(
        "holdout_accuracy", evaluation.compute_regression_metrics(predictions)
    )
    return predictions


def _score_campaigns(model: TreeModel, campaigns: DataFrame) -> DataFrame:
    return evaluation.score(model, campaigns, SALES_LABEL, keep=["campaign_id"])


def _run_ensemble_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    train, test = split_campaigns(spark, data_dir)
    model = TREE_LEARNERS[name](train, SALES_FEATURES, SALES_LABEL)
    return assess_trees(Store(spark, output_dir), model, _score_campaigns(model, test))[
        "predictions"
    ]


def _compare_models(
    train: DataFrame,
    names: Sequence[str],
    build_report: Callable[[str, TreeModel], DataFrame],
) -> DataFrame:
    """Fit the named models concurrently and union their reports."""

    def fit_and_report(name: str) -> DataFrame:
        return build_report(
            name, TREE_LEARNERS[name](train, SALES_FEATURES, SALES_LABEL)
        )

    steps = {name: partial(fit_and_report, name) for name in names}
    return union_with_label("model", run_concurrently(train.sparkSession, steps))

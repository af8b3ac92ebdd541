"""Check tree models' split rules against training data and their accuracy on holdout data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tablewright.datasets import SALES_LABEL, SALES_FEATURES
from tablewright.features.categories import CategoryIndexer, build_vocabulary_metadata
from tablewright.models import tree_reports, trees
from tablewright.plans import end_to_end, tree_models
from tablewright.sources.store import Store
from tests import brute_force
from tests.support import NAN, assert_same_rows, collect_by_key, collect_rows

FEATURES = list(SALES_FEATURES)


@pytest.fixture(scope="module")
def campaigns(data):
    return brute_force.split(
        brute_force.load(data, "ad_campaigns").dropna(), "campaign_id"
    )


def compute_least_squares_r2(train, test) -> float:
    estimates = brute_force.fit(train[FEATURES], train[SALES_LABEL])
    return brute_force.r2(
        test[SALES_LABEL], brute_force.predict(estimates, test[FEATURES])
    )


def assert_node_stats_match(nodes, train, label):
    """Apply the split rules to the training data and check each node's row count and mean label."""
    rows_by_node = {1: train}
    for node_id, node in sorted(nodes.items()):
        rows = rows_by_node.pop(node_id)
        assert (node.n_rows, node.prediction) == (
            len(rows),
            pytest.approx(rows[label].mean()),
        )
        if node.feature:
            values = rows[node.feature]
            left_mask = (
                values.isin(node.left_values)
                if node.left_values
                else values <= node.threshold
            )
            rows_by_node |= {
                2 * node_id: rows[left_mask],
                2 * node_id + 1: rows[~left_mask],
            }
    assert not rows_by_node


def test_integer_codes_are_split_as_unordered_categories(spark, table):
    rows = [(code, 1.0, 10.0 * (code in (-1, 2))) for code in (-1, 0, 2, 5)] * 5
    df = table("code int, same double, y double", rows + [(9, NAN, 99.0)])
    model = trees.fit_tree(df, ["code", "same"], "y", max_depth=1)
    assert_same_rows(
        tree_reports.extract_rules(spark, model),
        [
            (0, 1, "code", None, [0, 5], 20, 5.0),
            (0, 2, None, None, None, 10, 0.0),
            (0, 3, None, None, None, 10, 10.0),
        ],
    )
    assert_same_rows(
        tree_reports.get_feature_importances(spark, model),
        [("code", 1.0), ("same", 0.0)],
    )
    scored = model.transform(
        table("same double, code int", [(1.0, 5), (1.0, 9), (NAN, 5)])
    )
    assert_same_rows(scored.select("prediction"), [(0.0,), (10.0,), (None,)])


def test_sparse_feature_uses_threshold_splits(spark):
    df = spark.range(50_000).selectExpr(
        "if(id < 40, id * 10, 0) AS x", "if(id < 40, id, 0) AS y"
    )
    model = trees.fit_tree(df, ["x"], "y", max_depth=3)
    assert_node_stats_match(
        collect_by_key(tree_reports.extract_rules(spark, model), "node_id"),
        df.toPandas(),
        "y",
    )
    assert len(model.edges["x"]) >= 30


def test_rare_code_remains_separate_category(spark):
    df = spark.range(20_000).selectExpr(
        "if(id = 7, 2, id % 2 * 5) AS code", "sin(id) AS x"
    )
    model = trees.fit_tree(
        df.selectExpr("*", "if(code = 2, 1e3, 0) AS y"), df.columns, "y"
    )
    root = collect_by_key(tree_reports.extract_rules(spark, model), "node_id")[1]
    assert (root.feature, root.left_values) == ("code", [0, 5])


@pytest.mark.parametrize("fit", [trees.fit_tree, trees.fit_forest, trees.fit_boosted])
@pytest.mark.parametrize("rows, expected", [([], None), ([("a", 1, 4.0)], 4.0)])
def test_fit_on_empty_or_single_row_input(table, fit, rows, expected):
    schema = "c string, x int, y double"
    indexer = CategoryIndexer(["c"]).fit(table(schema, rows))
    options = {"n_trees": 2} if fit is trees.fit_boosted else {}
    model = fit(
        indexer.transform(table(schema, rows)), ["c_indexed", "x"], "y", **options
    )
    unseen_df = indexer.transform(table(schema, [("b", 2, 0.0)]))
    assert_same_rows(model.transform(unseen_df).select("prediction"), [(expected,)])


@pytest.mark.parametrize(
    "fit, n_categories",
    [
        *((trees.fit_tree, n) for n in (30, 31, 200)),
        (partial(trees.fit_forest, n_trees=1), 200),
        (partial(trees.fit_boosted, n_trees=2), 200),
    ],
)
def test_high_cardinality_feature_uses_categorical_splits(spark, fit, n_categories):
    df = spark.range(20 * n_categories).selectExpr(
        f"string(1000 + id % {n_categories}) AS c",
        "sin(id) AS x",
        f"id % {n_categories} % 2 AS y",
    )
    indexed_df = CategoryIndexer(["c"]).fit(df).transform(df)
    scored = (
        fit(indexed_df, ["c_indexed", "x"], "y", max_depth=1)
        .transform(indexed_df)
        .toPandas()
    )
    assert brute_force.r2(scored.y, scored.prediction) == pytest.approx(1)


def test_rejects_too_many_categories(spark):
    df = (
        spark.range(9)
        .selectExpr("id", "1 AS y")
        .withMetadata("id", build_vocabulary_metadata(trees.MAX_BINS))
    )
    with pytest.raises(ValueError, match="categories"):
        trees.fit_tree(df, ["id"], "y")


def test_forest_bootstrap_sample_size_matches_small_input(spark):
    df = spark.range(20).selectExpr("sin(id) AS x", "id + 100 AS y")
    nodes = tree_reports.extract_rules(
        spark, trees.fit_forest(df, ["x"], "y")
    ).toPandas()
    assert 17 < nodes.n_rows[nodes.node_id == 1].mean() < 23
    assert nodes.prediction.between(100, 119).all()


def test_forest_is_independent_of_partitioning_and_parallelism(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    df = df.selectExpr("sin(id) AS a", "cos(id) AS b", "id % 7 + sin(id) AS y")
    baseline_model = trees.fit_forest(df, ["a", "b"], "y", n_trees=3, max_depth=2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    repartitioned_model = trees.fit_forest(
        df.repartition(7), ["a", "b"], "y", n_trees=3, max_depth=2
    )
    assert_same_rows(
        tree_reports.extract_rules(spark, baseline_model),
        collect_rows(tree_reports.extract_rules(spark, repartitioned_model)),
    )


def test_boosting_on_aggregated_rows_matches_boosting_on_all_rows(spark):
    df = spark.range(3_000).selectExpr(
        "id",
        "id % 17 / 2 AS a",
        "id % 5 - 2D AS b",
        "sin(id % 17) * (id % 5) + randn(1) AS y",
    )
    model = trees.fit_boosted(df, ["a", "b"], "y", n_trees=3, max_depth=3)
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    native_model = GBTRegressor(labelCol="y", maxIter=3, maxDepth=3).fit(assembled_df)

    assert_same_rows(
        model.transform(df),
        collect_rows(native_model.transform(assembled_df).drop("features")),
    )
    importances = native_model.featureImportances.toArray().tolist()
    assert_same_rows(
        tree_reports.get_feature_importances(spark, model), zip(["a", "b"], importances)
    )


def test_boosted_tree_rules_use_original_units(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 4 = 0, exp(randn(1)), 0) AS a", "if(id % 100 = 0, 0, 1) AS rare"
    )
    df = df.selectExpr("*", "a + 9 * rare + randn(2) AS y")
    model = trees.fit_boosted(df, ["a", "rare"], "y", n_trees=1, max_depth=3)
    assert 25 < len(model.edges["a"]) < 32 and model.edges["rare"] == [0.5]
    assert_node_stats_match(
        collect_by_key(tree_reports.extract_rules(spark, model), "node_id"),
        df.toPandas(),
        "y",
    )


def test_exported_rules_reproduce_every_node(spark, data, campaigns):
    nodes = collect_by_key(tree_models.decision_tree_nodes(spark, data), "node_id")
    assert_node_stats_match(nodes, campaigns[0], SALES_LABEL)
    assert 32 <= max(nodes) < 64


def test_leaf_predicts_mean_of_its_training_labels(spark, data, campaigns):
    scored = (
        tree_models.decision_tree_job(spark, data).toPandas().set_index("campaign_id")
    )
    train, test = (
        scored[scored.split == split_name] for split_name in ("train", "test")
    )
    assert [set(train.index), set(test.index)] == [
        set(split_df.index) for split_df in campaigns
    ]
    leaf_means = train.groupby("prediction").label.mean()
    np.testing.assert_allclose(leaf_means.index, leaf_means)
    assert (
        brute_force.r2(test.label, test.prediction)
        >= compute_least_squares_r2(*campaigns) - 0.05
    )


@pytest.mark.parametrize(
    "job, allowance",
    [(tree_models.random_forest_job, 0.05), (tree_models.boosted_trees_job, 0)],
)
def test_ensemble_r2_meets_least_squares_baseline_within_tolerance(
    spark, data, campaigns, tmp_path, job, allowance
):
    scored = job(spark, data, tmp_path).toPandas()
    assert sorted(scored.campaign_id) == sorted(campaigns[1].index)
    assert scored.prediction.nunique() > 32
    np.testing.assert_allclose(scored.error, scored.prediction - scored.label)
    r2 = brute_force.r2(scored.label, scored.prediction)
    assert r2 >= compute_least_squares_r2(*campaigns) - allowance

    store = Store(spark, tmp_path)
    assert store.read("holdout_accuracy").first().r2 == pytest.approx(r2)
    assert store.read("error_box").first().median == pytest.approx(
        scored.error.median()
    )
    assert store.read("member_trees").count() == 20


def test_holdout_labels_do_not_leak_into_predictions(spark, data, campaigns, tmp_path):
    modified_df = brute_force.load(data, "ad_campaigns")
    modified_df.loc[modified_df.campaign_id.isin(campaigns[1].index), SALES_LABEL] *= -3
    modified_df.to_parquet(tmp_path / "ad_campaigns.parquet")
    before, after = (
        tree_models.decision_tree_job(spark, str(data_dir)).select(
            "campaign_id", "prediction"
        )
        for data_dir in (data, tmp_path)
    )
    assert_same_rows(after, collect_rows(before))


def test_most_correlated_feature_has_highest_importance(spark, data, campaigns):
    importances = tree_models.feature_importances(spark, data).toPandas()
    importances_by_model = importances.pivot(
        index="feature", columns="model", values="importance"
    )
    most_correlated = (
        campaigns[0][FEATURES].corrwith(campaigns[0][SALES_LABEL]).abs().idxmax()
    )
    assert importances_by_model.idxmax().to_dict() == {
        "forest": most_correlated,
        "boosted": most_correlated,
    }
    np.testing.assert_allclose(importances_by_model.sum(), 1)


def test_tree_summaries_match_stored_rules(spark, small_data, tmp_path):
    summaries = collect_by_key(
        tree_models.ensemble_trees(spark, small_data, tmp_path), "model", "tree_no"
    )
    assert len(summaries) == 40
    for name, weights in {"forest": [1] * 20, "boosted": [1] + [0.1] * 19}.items():
        rules = Store(spark, tmp_path).section(name).read("rules").toPandas()
        for tree_no, nodes in rules.groupby("tree_no"):
            depth = int(np.log2(nodes.node_id.max()))
            n_leaves = nodes.feature.isna().sum()
            assert summaries[name, tree_no][2:] == (
                weights[tree_no],
                depth,
                len(nodes),
                n_leaves,
            )


def test_each_boosted_tree_lowers_training_error(spark, data, campaigns):
    train, test = campaigns
    curve = tree_models.boosting_loss_curve(spark, data).toPandas()
    curve = curve.set_index("n_trees").sort_index()
    assert list(curve.index) == list(range(1, 21))
    assert set(zip(curve.n_train, curve.n_test)) == {(len(train), len(test))}
    assert (
        curve.train_mse.is_monotonic_decreasing
        and curve.train_mse[1] < train[SALES_LABEL].var()
    )
    assert 1 - curve.test_mse[20] / test[SALES_LABEL].var(
        ddof=0
    ) >= compute_least_squares_r2(train, test)


def test_diagnostics_cover_all_holdout_rows_for_each_model(spark, awkward_data):
    df = brute_force.load(awkward_data, "ad_campaigns").dropna()
    n_test = len(brute_force.split(df, "campaign_id")[1])
    diagnostics = tree_models.tree_error_diagnostics(spark, awkward_data).toPandas()
    totals = diagnostics.groupby("model").n_rows.sum().to_dict()
    assert totals == dict.fromkeys(["tree", "forest", "boosted"], n_test)
    box_plots = diagnostics[
        ["lower_whisker", "q1", "median", "q3", "upper_whisker"]
    ].drop_duplicates()
    assert len(box_plots) == 3 and (np.diff(box_plots) > 0).all()


def test_boosted_amount_model_outperforms_product_mean_baseline(spark, data):
    payments = brute_force.load(data, "card_transactions").dropna(subset="amount")
    payments = payments.drop_duplicates("transaction_id").fillna(
        {"product_code": "none"}
    )
    train, test = brute_force.split(payments, "transaction_id")
    product_means = test.product_code.map(train.groupby("product_code").amount.mean())

    scored = tree_models.transaction_amount_boosting(spark, data).toPandas()
    assert sorted(scored.transaction_id) == sorted(test.index)
    assert np.isfinite(scored.prediction).all()
    assert scored.error.abs().mean() < (product_means - test.amount).abs().mean()


def test_advertising_job_trains_and_evaluates_five_models(spark, data, tmp_path):
    result = collect_by_key(
        end_to_end.advertising_regression_job(spark, data, tmp_path), "model"
    )
    store = Store(spark, tmp_path)
    train, test = brute_force.split(store.read("campaigns").toPandas(), "campaign_id")
    baseline_r2 = compute_least_squares_r2(train, test)

    assert {(row.n_train, row.n_test) for row in result.values()} == {
        (len(train), len(test))
    }
    assert result["linear"].r2 == pytest.approx(baseline_r2)
    assert result["glm"].r2 == pytest.approx(baseline_r2, abs=0.01)
    assert min(result["tree"].r2, result["forest"].r2) >= baseline_r2 - 0.05
    assert result["boosted"].r2 >= baseline_r2
    assert (
        store.read("profile").count() == 8 and store.read("correlations").count() == 25
    )
    assert store.section("glm").read("coefficients").count() == 5
    assert store.section("forest").read("feature_importances").count() == 4
    for name in result:
        assert store.section(name).read("error_box").first().n_test == len(test)

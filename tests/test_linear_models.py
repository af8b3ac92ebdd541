"""Tests comparing linear models with MLlib estimators and reference fits on local arrays."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from tablewright.datasets import (
    SALES_LABEL,
    SALES_FEATURES,
    SIGNAL_COLUMNS,
    SPEND_COLUMNS,
)
from tablewright.features.vectors import assemble_labelled
from tablewright.models import evaluation
from tablewright.models.categorical import ConvergenceError, fit_categorical
from tablewright.models.effects import fit_effects
from tablewright.models.linear import LinearModel, fit_linear, fit_per_group
from tablewright.plans import linear_models
from tablewright.plans.campaigns import split_campaigns
from tablewright.sources import local
from tablewright.sources.store import Store
from tests import brute_force
from tests.support import INF, NAN, assert_same_rows, collect_by_key


@pytest.mark.parametrize(
    "job, estimator, options",
    [
        (linear_models.linear_coefficient_table, LinearRegression, {}),
        (
            linear_models.glm_coefficient_table,
            GeneralizedLinearRegression,
            {"regParam": 0.3},
        ),
    ],
)
def test_coefficient_tables_match_mllib(spark, awkward_data, job, estimator, options):
    train, _ = split_campaigns(spark, awkward_data)
    labelled_df = assemble_labelled(train, SALES_FEATURES, SALES_LABEL)
    model = estimator(**options).fit(
        labelled_df.withColumn("features", array_to_vector("features"))
    )
    expected = zip(
        range(1, 6),
        [*SALES_FEATURES, "intercept"],
        [*model.coefficients.toArray().tolist(), model.intercept],
        model.summary.coefficientStandardErrors,
        model.summary.tValues,
        [round(p, 6) for p in model.summary.pValues],
    )
    assert_same_rows(job(spark, awkward_data), expected)


def write_modified_campaigns(data_dir, output_dir, modify_row):
    """Write the campaigns with one row modified in each split and return the training set."""
    splits = brute_force.split(
        brute_force.load(data_dir, "ad_campaigns").dropna(), "campaign_id"
    )
    for split in splits:
        split.iloc[0] = modify_row(split.iloc[0].copy())
    pd.concat(splits).reset_index().to_parquet(output_dir / "ad_campaigns.parquet")
    return splits[0]


def test_holdout_sse_avoids_catastrophic_cancellation(spark, data, tmp_path):
    write_modified_campaigns(
        data, tmp_path, lambda row: pd.Series({**row, "tv": 1e11, SALES_LABEL: 5e9})
    )
    errors = linear_models.linear_regression_job(spark, str(tmp_path)).toPandas().error
    metrics = collect_by_key(linear_models.holdout_r2(spark, str(tmp_path)), "model")[
        "linear"
    ]
    assert metrics.sse == pytest.approx((errors**2).sum(), rel=1e-9)


@pytest.mark.parametrize("factor", [1e4, 1e6, 1e9])
def test_fit_is_numerically_stable_with_extreme_training_row(
    spark, data, tmp_path, factor
):
    train = write_modified_campaigns(data, tmp_path, lambda row: row * factor)
    design_matrix = train[list(SALES_FEATURES)].assign(intercept=1).to_numpy()
    estimates = brute_force.fit(design_matrix[:, :-1], train[SALES_LABEL])
    sse = ((design_matrix @ estimates - train[SALES_LABEL]) ** 2).sum()
    r_inverse = np.linalg.inv(np.linalg.qr(design_matrix).R)
    std_errors = np.sqrt((r_inverse**2).sum(axis=1) * sse / (len(train) - 5))

    metrics = linear_models.training_metrics(spark, str(tmp_path)).first()
    assert metrics.mse == pytest.approx(sse / len(train), rel=1e-7)
    coefficients = linear_models.linear_coefficient_table(
        spark, str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(coefficients.estimate, estimates, rtol=1e-5)
    np.testing.assert_allclose(coefficients.std_error, std_errors, rtol=1e-5)


def test_detects_perfectly_collinear_features(spark):
    df = spark.range(500).selectExpr("1e6 + sin(id) AS a", "cos(id) + sin(id) AS y")
    df = df.selectExpr("*", "0.3 * a + 1 AS b")
    model = fit_linear(df, ["a", "b"], "y")
    baseline = fit_linear(df, ["a"], "y")
    assert not model.solution.unique and max(map(abs, model.estimates[:2])) < 2
    assert model.training_errors().sse == pytest.approx(baseline.training_errors().sse)


def test_standard_errors_are_null_with_zero_degrees_of_freedom(spark, table):
    model = fit_linear(table("x int, y int", [(0, 1), (1, 3)]), ["x"], "y")
    assert_same_rows(
        model.coefficient_table(spark),
        [(1, "x", 2.0, None, None, None), (2, "intercept", 1.0, None, None, None)],
    )


def test_loaded_model_resolves_features_by_name(spark, table, tmp_path):
    rows = [(a, b, 2 * a - b + 0.5) for a in range(3) for b in range(3)]
    model = fit_linear(table("a int, b int, y double", rows), ["a", "b"], "y")
    Store(spark, tmp_path).replace("model", model.to_table(spark))

    loaded_model = LinearModel.from_table(Store(spark, tmp_path).read("model"))
    assert loaded_model.estimates == model.estimates
    scored_df = loaded_model.transform(
        table("b double, a int", [(1.0, 10), (INF, 1), (1.0, None)])
    )
    assert_same_rows(scored_df.select("prediction"), [(19.5,), (None,), (None,)])


def test_fit_per_group_returns_nulls_for_degenerate_groups(table):
    rows = [("line", x, x % 2, 3.0 * x + 1) for x in range(5)] + [("line", 9, 9, NAN)]
    rows += [("flat", x, x % 2, 0.1) for x in range(5)]
    rows += [("collinear", x, 2 * x, 1.0 * x) for x in range(5)]
    rows += [("few", x, x % 2, 1.0 * x) for x in range(4)]
    df = table("g string, a int, b int, y double", rows)
    assert_same_rows(
        fit_per_group(df, ["a", "b"], "y", ["g"], min_rows=5),
        [
            ("line", 5, 3.0, 0.0, 1.0, 1.0),
            ("flat", 5, 0.0, 0.0, 0.1, None),
            ("collinear", 5, None, None, None, None),
            ("few", 4, None, None, None, None),
        ],
    )


def test_fit_per_group_is_numerically_stable_with_extreme_row(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(5, 2, (80, 3)), columns=["a", "b", "y"]
    )
    pdf.loc[0] *= 1e9
    df = local.from_pandas(spark, pdf.assign(g=[None, "plain"] * 40))
    fits = collect_by_key(fit_per_group(df, ["a", "b"], "y", ["g"]), "g")
    for key, group in {None: pdf[::2], "plain": pdf[1::2]}.items():
        assert fits[key][2:5] == pytest.approx(
            brute_force.fit(group[["a", "b"]], group.y), rel=1e-5
        )


def test_r2_is_null_for_constant_labels_and_can_be_negative(table):
    rows = [("equal", 0.1, 1.0)] * 3 + [("poor", 0.0, 2.0), ("poor", 2.0, -2.0)]
    assert_same_rows(
        evaluation.compute_regression_metrics(
            table("g string, label double, error double", rows), by=["g"]
        ),
        [("equal", 3, 1.0, 1.0, None), ("poor", 2, 0.0, 2.0, -3.0)],
    )


def test_missing_values_do_not_distort_regression_metrics(table):
    df = table(
        "x double, y double", [(1.0, 0.0), (3.0, 4.0), (1.0, NAN), (None, 500.0)]
    )
    scored_df = evaluation.score(LinearModel(["x"], [1.0, 0.0]), df, "y")
    assert_same_rows(
        evaluation.compute_regression_metrics(scored_df), [(3, 0.0, 1.0, 0.75)]
    )


@pytest.mark.parametrize("tables", ["awkward_data", "data"])
def test_wide_model_with_fewer_or_more_rows_than_features(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accounts = brute_force.load(data_dir, "account_signals").dropna()
    train, _ = brute_force.split(accounts, "account_id")
    estimates = brute_force.fit(train[list(SIGNAL_COLUMNS)], train.target, 0.3).tolist()
    expected = [
        (term, coef, len(train))
        for term, coef in zip([*SIGNAL_COLUMNS, "intercept"], estimates)
    ]
    assert_same_rows(linear_models.wide_glm(spark, data_dir), expected)


def split_campaigns_with_briefs(data_dir, columns):
    pdf = brute_force.load(data_dir, "ad_campaigns").merge(
        brute_force.load(data_dir, "campaign_briefs")
    )
    return brute_force.split(
        pdf.dropna(subset=[*columns, *SPEND_COLUMNS, SALES_LABEL]), "campaign_id"
    )


def predict_with_one_hot(
    train, test, categorical_columns, numeric_columns, label, penalty=0.0
) -> pd.Series:
    """Return test predictions from a one-hot encoded fit, dropping each column's rarest category."""
    encoded_categories = []
    for column in categorical_columns:
        ranked = sorted(
            (-n, value) for value, n in train[column].value_counts().items()
        )
        encoded_categories += [(column, value) for _, value in ranked[:-1]]

    def build_design_matrix(pdf):
        return np.column_stack(
            [
                pdf[list(numeric_columns)],
                *(pdf[c] == value for c, value in encoded_categories),
            ]
        )

    estimates = brute_force.fit(build_design_matrix(train), train[label], penalty)
    return pd.Series(
        brute_force.predict(estimates, build_design_matrix(test)), test.index
    )


def assert_predictions(scored_df, key, expected: pd.Series):
    actual = scored_df.toPandas().set_index(key).prediction
    assert sorted(actual.index) == sorted(expected.index)
    np.testing.assert_allclose(actual[expected.index], expected, rtol=1e-7)


def test_encoded_regression_matches_one_hot_fit(spark, data):
    categorical_columns = ["objective", "ad_format"]
    train, test = split_campaigns_with_briefs(data, [*categorical_columns, "run_weeks"])
    expected = predict_with_one_hot(
        train, test, categorical_columns, [*SPEND_COLUMNS, "run_weeks"], SALES_LABEL
    )
    has_known_categories = test.objective.isin(train.objective) & test.ad_format.isin(
        train.ad_format
    )
    scored_df = linear_models.encoded_regression(spark, data)
    assert_predictions(scored_df, "campaign_id", expected.where(has_known_categories))


def test_high_cardinality_glm_matches_penalised_one_hot_fit(spark, data, tmp_path):
    train, test = split_campaigns_with_briefs(data, ["agency"])
    expected = predict_with_one_hot(
        train, test, ["agency"], SPEND_COLUMNS, SALES_LABEL, 0.3
    )
    scored_df = linear_models.many_category_glm(spark, data, tmp_path)
    assert_predictions(scored_df, "campaign_id", expected)
    assert_same_rows(Store(spark, tmp_path).read("convergence"), [(0, True)])


@pytest.fixture
def shops():
    """Return sales data with a per-shop effect, a large-mean feature and a constant feature."""
    rng = np.random.default_rng(5)
    shop_ids = np.minimum(rng.geometric(0.2, 400), 20)
    x = rng.normal(size=400)
    y = 3 * x + np.sin(shop_ids) + rng.normal(20, 1, 400)
    shop_names = [f"shop {shop_id}" for shop_id in shop_ids]
    return pd.DataFrame(
        {"id": range(400), "shop": shop_names, "x": x + 1e7, "same": 0.1, "y": y}
    )


@pytest.mark.parametrize("penalty", [0, 0.3, 50])
def test_effects_model_matches_one_hot_fit(spark, shops, as_if_large, penalty):
    test = shops.assign(shop=shops.shop.mask(shops.id < 30, "unseen"))
    model = fit_effects(
        local.from_pandas(spark, shops), "shop", ["x", "same"], "y", penalty
    )
    expected = predict_with_one_hot(shops, test, ["shop"], ["x"], "y", penalty)
    assert_predictions(model.transform(local.from_pandas(spark, test)), "id", expected)


def test_multiple_categorical_columns_with_unseen_category(spark, shops):
    shops = shops.assign(single="one", parity=shops.id % 2)
    test = shops.assign(shop=shops.shop.mask(shops.id < 30, "unseen"))
    categorical_columns = ["shop", "single", "parity"]
    model = fit_categorical(
        local.from_pandas(spark, shops), categorical_columns, ["x", "same"], "y"
    )
    expected = predict_with_one_hot(shops, test, categorical_columns, ["x"], "y").mask(
        shops.id < 30
    )
    assert_predictions(model.transform(local.from_pandas(spark, test)), "id", expected)


def test_redundant_columns_do_not_affect_predictions(spark, shops):
    shops = shops.assign(chain=shops.shop.str[-1], again=shops.shop, double=2 * shops.x)
    df = local.from_pandas(spark, shops)
    model = fit_categorical(df, ["shop", "chain", "again"], ["x", "double"], "y")
    expected = predict_with_one_hot(shops, shops, ["shop"], ["x"], "y")
    assert_predictions(model.transform(df), "id", expected)


def test_high_cardinality_fit_converges_or_raises(spark):
    ids = np.arange(4_400)
    pdf = pd.DataFrame(
        {"id": ids, "shop": ids % 1_100, "day": ids % 7, "x": np.sin(ids * ids)}
    )
    pdf["y"] = 20 + pdf.x + np.sin(pdf.shop) + pdf.day + np.cos(ids)
    df = local.from_pandas(spark, pdf).coalesce(1)
    expected = predict_with_one_hot(pdf, pdf, ["shop", "day"], ["x"], "y")
    actual = fit_categorical(df, ["shop", "day"], ["x"], "y").transform(df).toPandas()
    np.testing.assert_allclose(actual.sort_values("id").prediction, expected, rtol=1e-6)
    with pytest.raises(ConvergenceError):
        fit_categorical(df, ["shop", "day"], ["x"], "y", max_iterations=3)

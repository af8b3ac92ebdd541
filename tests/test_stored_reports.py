"""Compare stored reports and job results with NumPy and pandas results on the same input."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablewright.datasets import (
    BIN_EDGES_0_TO_100,
    PAYMENT_NUMERIC_COLUMNS,
    SALES_LABEL,
    SALES_FEATURES,
    SPEND_COLUMNS,
)
from tablewright.plans import end_to_end, linear_models, loading, tree_models, wrangling
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, collect_rows

FEATURES = list(SALES_FEATURES)


@pytest.fixture(scope="module")
def campaigns(small_data):
    return brute_force.load(small_data, "ad_campaigns").dropna()


def fit_and_predict(train, eval_df, penalty=0.0):
    estimates = brute_force.fit(train[FEATURES], train[SALES_LABEL], penalty)
    return pd.Series(brute_force.predict(estimates, eval_df[FEATURES]), eval_df.index)


def tenths(values):
    """Return the bin index of each value, using ten equal-width bins."""
    return np.minimum(
        np.floor(10 * (values - values.min()) / (values.max() - values.min())), 9
    )


def assert_diagnostics(store, label, prediction):
    errors = prediction - label
    rmse = np.sqrt((errors**2).mean())
    r2 = brute_force.r2(label, prediction)
    assert_same_rows(
        store.read("holdout_accuracy"), [(len(errors), errors.mean(), rmse, r2)]
    )

    grid = collect_by_key(
        store.read("actual_vs_predicted"), "label_bin", "prediction_bin"
    )
    counts = Counter(zip(tenths(label), tenths(prediction)))
    assert {cell: row.n_rows for cell, row in grid.items()} == counts

    box_plot, (q1, median, q3) = store.read("error_box").first(), np.percentile(
        errors, [25, 50, 75]
    )
    inliers = errors[errors.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    actual = (
        box_plot.lower_whisker,
        box_plot.q1,
        box_plot.median,
        box_plot.q3,
        box_plot.upper_whisker,
    )
    assert actual == pytest.approx((inliers.min(), q1, median, q3, inliers.max()))
    assert box_plot.n_outliers == len(errors) - len(inliers)


@pytest.mark.parametrize(
    "job, penalty",
    [(linear_models.linear_regression_job, 0), (linear_models.glm_gaussian_job, 0.3)],
)
def test_linear_job_reports(spark, small_data, campaigns, tmp_path, job, penalty):
    job(spark, small_data, tmp_path)
    store, (train, test) = Store(spark, tmp_path), brute_force.split(
        campaigns, "campaign_id"
    )
    assert_diagnostics(store, test[SALES_LABEL], fit_and_predict(train, test, penalty))

    estimates = brute_force.fit(train[FEATURES], train[SALES_LABEL], penalty).tolist()
    coefficients_df = store.read("coefficients").select("term", "estimate")
    assert_same_rows(coefficients_df, zip([*FEATURES, "intercept"], estimates))
    fitted = fit_and_predict(train, train, penalty)
    mse = ((fitted - train[SALES_LABEL]) ** 2).mean()
    r2 = brute_force.r2(train[SALES_LABEL], fitted)
    assert_same_rows(
        store.read("training_metrics"), [(len(train), mse, np.sqrt(mse), r2, 0)]
    )


def test_decision_tree_job_reports(spark, small_data, tmp_path):
    scored = tree_models.decision_tree_job(spark, small_data, tmp_path)
    test = scored.where("split = 'test'").toPandas()
    store = Store(spark, tmp_path)
    assert_diagnostics(store, test.label, test.prediction)
    assert store.read(
        "feature_importances"
    ).toPandas().importance.sum() == pytest.approx(1)
    (tree,) = store.read("member_trees").collect()
    assert tree.depth == 5 and test.prediction.nunique() <= tree.n_leaves <= 32


def test_exploration_job_chart_data(spark, data, tmp_path):
    end_to_end.signal_exploration_job(spark, data, tmp_path)
    store = Store(spark, tmp_path)
    lines = pd.read_parquet(f"{data}/signal_csv.parquet").sort_values("line_no")
    column_names = lines.line_text.iloc[0].split(",")
    data_lines = lines.line_text[
        (lines.line_no > 1) & (lines.line_text.str.strip() != "")
    ]
    fields = (
        data_lines.str.split(",", expand=True)
        .iloc[:, : len(column_names)]
        .set_axis(column_names, axis=1)
    )
    accounts = fields.apply(pd.to_numeric, errors="coerce")

    histogram = store.read("histogram").toPandas().sort_values("bin")
    counts, _ = np.histogram(accounts.var_108.dropna(), BIN_EDGES_0_TO_100)
    assert list(histogram.n_values) == list(counts)
    below_threshold = store.read("low_var_100").toPandas()
    assert sorted(below_threshold.account_id) == sorted(
        accounts.account_id[accounts.var_100 < 14]
    )
    assert list(below_threshold.columns) == column_names

    cells = store.read("pair_counts").where("column_a = 'var_0' AND column_b = 'var_1'")
    binned_pairs = accounts[["var_0", "var_1"]].apply(tenths).dropna()
    actual = {
        cell: row.n_rows
        for cell, row in collect_by_key(cells, "bin_a", "bin_b").items()
    }
    assert actual == Counter(zip(binned_pairs.var_0, binned_pairs.var_1))


def test_upsert_stores_all_columns_and_is_idempotent(spark, small_data, tmp_path):
    existing_df = read_table(spark, small_data, "card_transactions")
    runs = []
    for _ in range(2):
        loading.csv_upsert_transactions(spark, small_data, tmp_path)
        runs.append(Store(spark, tmp_path).read("transactions"))
    assert runs[1].dtypes == [*existing_df.dtypes, ("origin", "string")]
    assert_same_rows(runs[1], collect_rows(runs[0]))
    unchanged_df = runs[1].where("origin = 'kept'").drop("origin")
    assert not unchanged_df.isEmpty() and unchanged_df.exceptAll(existing_df).isEmpty()


def test_derived_columns(spark, small_data):
    actual = (
        wrangling.derive_columns(spark, small_data).toPandas().set_index("campaign_id")
    )
    source_df = (
        brute_force.load(small_data, "ad_campaigns")
        .set_index("campaign_id")
        .loc[actual.index]
    )
    spend = source_df[list(SPEND_COLUMNS)].sum(axis=1, skipna=False)
    np.testing.assert_allclose(actual.total_spend, spend)
    np.testing.assert_allclose(
        actual.sales_per_spend, source_df[SALES_LABEL] / spend.where(spend != 0)
    )


def test_grand_totals(spark, small_data):
    payments = brute_force.load(small_data, "card_transactions")
    expected = [
        (name, int(payments[name].count()), float(payments[name].sum()))
        for name in PAYMENT_NUMERIC_COLUMNS
    ]
    assert_same_rows(wrangling.global_sum(spark, small_data), expected)


def test_errors_per_segment(spark, small_data, campaigns):
    train, test = brute_force.split(campaigns, "campaign_id")
    scored = (
        (fit_and_predict(train, test) - test[SALES_LABEL]).rename("error").reset_index()
    )
    for name in ("campaign_briefs", "markets"):
        scored = scored.merge(brute_force.load(small_data, name), how="left")
    expected = [
        (
            *(None if pd.isna(k) else k for k in key),
            len(errors),
            errors.mean(),
            np.sqrt((errors**2).mean()),
        )
        for key, errors in scored.groupby(["area", "objective"], dropna=False).error
    ]
    assert_same_rows(linear_models.error_by_segment(spark, small_data), expected)


def test_r2_per_split(spark, small_data, campaigns):
    expected = []
    for seed in linear_models.REPEATED_SEEDS:
        train, test = brute_force.split(campaigns, "campaign_id", seed)
        r2 = brute_force.r2(test[SALES_LABEL], fit_and_predict(train, test))
        expected.append((seed, len(train), len(test), r2))
    assert_same_rows(linear_models.repeated_holdout_r2(spark, small_data), expected)


def test_r2_per_penalty(spark, small_data, campaigns):
    splits = brute_force.split(campaigns, "campaign_id")
    expected = [
        (
            penalty,
            *(
                brute_force.r2(df[SALES_LABEL], fit_and_predict(splits[0], df, penalty))
                for df in splits
            ),
        )
        for penalty in linear_models.SWEPT_PENALTIES
    ]
    assert_same_rows(linear_models.penalty_sweep(spark, small_data), expected)

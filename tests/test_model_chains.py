"""Tests for applying a fitted vector indexer to new rows and sharing it across five pipelines."""

import numpy as np
import pytest

from tablewright.datasets import SALES_FEATURES
from tablewright.operators import sampling
from tablewright.plans import campaigns, end_to_end, preparing
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table
from tests.support import collect_by_key

# Maximum allowed drop in each model's holdout R2 from the least squares baseline.
TOLERANCE_BY_MODEL = {
    "linear": 0,
    "glm": 0.01,
    "boosted": 0.01,
    "tree": 0.1,
    "forest": 0.2,
}


@pytest.fixture(scope="module")
def run(spark, data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("chains"))
    scored_pdf = (
        end_to_end.model_chain_job(spark, data, output_dir)
        .toPandas()
        .sort_values("campaign_id")
    )
    return dict(list(scored_pdf.groupby("model"))), Store(spark, output_dir)


@pytest.fixture(scope="module")
def holdout_only(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("holdout")
    for name in ("ad_campaigns", "campaign_briefs", "ad_plans"):
        df = read_table(spark, small_data, name)
        sampling.split(df, df.columns[0])[1].write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_linear_pipeline_predictions_match_numpy(spark, data, run):
    string_columns = ["objective", "ad_format"]
    df = campaigns.read_campaigns_with_briefs(
        spark, data, string_columns, SALES_FEATURES
    ).dropna(subset=string_columns)
    splits = sampling.split(df, "campaign_id")
    train, test = (split.toPandas().sort_values("campaign_id") for split in splits)

    def build_design_matrix(pdf):
        counts = {name: train[name].value_counts().items() for name in string_columns}
        encoded_categories = {
            name: sorted((-n, value) for value, n in counts[name])[:-1]
            for name in string_columns
        }
        indicators = [
            pdf[name] == value
            for name in string_columns
            for _, value in encoded_categories[name]
        ]
        return np.column_stack(
            [*indicators, pdf[list(SALES_FEATURES)], np.ones(len(pdf))]
        )

    expected = (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.sales)[0]
    )
    assert all(
        list(scored_pdf.campaign_id) == list(test.campaign_id)
        for scored_pdf in run[0].values()
    )
    np.testing.assert_allclose(run[0]["linear"].prediction, expected, rtol=1e-8)


def test_each_pipeline_r2_is_stored_and_within_tolerance(run):
    scored_by_model, store = run
    metrics = collect_by_key(store.read("comparison"), "model")
    assert scored_by_model.keys() == metrics.keys() == TOLERANCE_BY_MODEL.keys()
    for name, scored_pdf in scored_by_model.items():
        r2 = 1 - np.mean(
            (scored_pdf.prediction - scored_pdf.label).to_numpy() ** 2
        ) / np.var(scored_pdf.label)
        assert metrics[name].r2 == pytest.approx(r2)
        assert metrics[name].r2 >= metrics["linear"].r2 - TOLERANCE_BY_MODEL[name]
        assert (scored_pdf.prediction.nunique() <= 32) == (name == "tree")


def test_each_model_is_stored_for_inspection(run):
    for name, n_trees in {"tree": 1, "forest": 20, "boosted": 20}.items():
        assert run[1].section(name).read("member_trees").count() == n_trees
    for name in campaigns.PENALTIES:
        assert run[1].section(name).read("coefficients").count() > len(SALES_FEATURES)


def test_pipelines_share_single_indexer_without_refitting(table):
    rows = [([float(i % 3 * 5), float(i)], float(i % 3 == 1)) for i in range(60)]
    pipelines = campaigns.fit_pipelines(
        table("features array<double>, label double", rows)
    )
    (indexer,) = {pipeline.stages[0] for pipeline in pipelines.values()}
    assert indexer.categorical_slots == [0]
    assert all(
        pipelines[name].stages[-1].fitted.indexer is None
        for name in campaigns.TREE_LEARNERS
    )
    unseen_df = table("features array<double>", [([7.0, 3.0],)])
    assert all(
        np.isfinite(pipeline.transform(unseen_df).first().prediction)
        for pipeline in pipelines.values()
    )


def test_empty_training_set_yields_no_predictions(spark, holdout_only):
    assert end_to_end.model_chain_job(spark, holdout_only).collect() == []


def test_empty_training_set_leaves_features_unindexed(spark, holdout_only):
    rows = preparing.fitted_vector_indexer(spark, holdout_only).collect()
    shapes = {
        (len(row.indexed_features), len(row.categorical_slots), row.unseen)
        for row in rows
    }
    assert shapes == {(len(SALES_FEATURES), 0, False)}

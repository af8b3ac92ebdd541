"""Tests for the rule ensemble quality classifier, including evaluation on holdout labels."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tablewright.llm import jobs, quality
from tablewright.llm.quality import Condition, RuleEnsemble
from tablewright.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"
WORD_COUNT_MODEL = RuleEnsemble(
    -2.0, {(Condition("n_words", ">", 2.0), Condition("digit_share", "<=", 0)): 4}
)


@pytest.fixture(scope="module")
def scores(spark, data):
    return jobs.quality_scores(spark, data).toPandas().set_index("doc_id").sort_index()


def test_holdout_accuracy(data, scores):
    labels = pd.read_parquet(f"{data}/labels.parquet").set_index("doc_id")
    holdout = scores[scores.held_out].join(labels, how="inner")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )


def test_scores_depend_only_on_text_and_training_labels(spark, data, scores, tmp_path):
    labels = pd.read_parquet(f"{data}/labels.parquet")
    labels.loc[labels.doc_id.map(scores.held_out), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{data}/documents.parquet").assign(
        lang="x", source="y", n_chars=0
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet")
    rerun_scores = (
        jobs.quality_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(rerun_scores, scores)


def test_text_statistics_match_hand_computed_values(documents):
    texts = ["Éa b b!\nÉa b b!\n\n#12345", None, " \n"]
    actual = collect_by_key(
        documents(texts).select("doc_id", compute_text_statistics("text").alias("s")),
        "doc_id",
    )
    assert actual[0].s == (
        7,
        23 / 7,
        6 / 7,
        4 / 7,
        7 / 3,
        2 / 3,
        2 / 7,
        2 / 23,
        5 / 23,
        3 / 23,
    )
    assert list(actual[1].s) == [0] * len(STATISTIC_NAMES) and actual[2].s.n_words == 0


def test_distinct_word_share_is_independent_of_text_length(documents):
    text = " ".join(f"w{i % 80}" for i in range(100))
    docs_df = documents([text, " ".join([text] * 300)])
    shares_df = docs_df.select(compute_text_statistics("text").distinct_word_share)
    assert collect_rows(shares_df) == [(0.8,), (0.8,)]


def test_parse_tree_paths_keeps_only_tightest_bounds():
    debug_string = (
        "  If (feature 0 <= 9.0)\n   If (feature 0 <= 1.5E-4)\n    Predict: 0.0\n"
    )
    debug_string += (
        "   Else (feature 0 > 1.5E-4)\n    Predict: 1.0\n  Else (feature 0 > 9.0)\n"
    )
    assert [
        [condition[1:] for condition in rule]
        for rule in quality.parse_tree_paths(debug_string)
    ] == [
        [("<=", 9)],
        [("<=", 1.5e-4)],
        [("<=", 9), (">", 1.5e-4)],
        [(">", 9)],
    ]


def test_compiled_rules_handle_edge_case_rows(spark, table):
    accepted_rows = [
        (None, "a b c", 1, 1),
        (2, "word " * 200_000, 1, 1),
        (3, "a b c", 1, 1),
    ] * 2
    rejected_rows = [(4, None, 1, 1), (5, "", 1, 1), (6, "a b 3", 1, 1)]
    docs_df = table(
        "doc_id long, text string, statistics int, row int",
        accepted_rows + rejected_rows,
    )
    high_score = 1 / (1 + math.exp(-2))
    expected = [(row[0], high_score, 1) for row in accepted_rows] + [
        (row[0], 1 - high_score, 0) for row in rejected_rows
    ]
    assert_same_rows(WORD_COUNT_MODEL.score(docs_df), expected)
    assert_same_rows(WORD_COUNT_MODEL.keep_good(docs_df), accepted_rows)
    assert collect_rows(WORD_COUNT_MODEL.rule_table(spark)) == [
        ("n_words > 2 AND digit_share <= 0", 4)
    ]


def test_filter_computes_statistics_once_without_python_udf_or_shuffle(
    spark, small_data
):
    plan = get_physical_plan(
        WORD_COUNT_MODEL.keep_good(
            spark.read.parquet(f"{small_data}/documents.parquet")
        )
    )
    assert plan.count("[0-9]") == 1 and "Python" not in plan and "Exchange" not in plan


def test_lasso_matches_mllib(table):
    rng = np.random.default_rng(0)
    x = rng.integers(2, size=(200, 6))
    counts = rng.integers(1, 5, size=200)
    y = (x @ [2, -1.5, 0, 0, 0, 1] + rng.logistic(size=200) > 0).astype(int)
    train_df = table(
        "x array<double>, label int, n int",
        zip(x.tolist(), y.tolist(), counts.tolist()),
    )
    lasso = LogisticRegression(
        weightCol="n", regParam=0.02, elasticNetParam=1, standardization=False
    )
    mllib_model = lasso.fit(
        train_df.coalesce(1).withColumn("features", array_to_vector("x"))
    )
    actual = quality.fit_lasso_logistic(x, y, counts, 0.02)
    np.testing.assert_allclose(
        actual, [*mllib_model.coefficients, mllib_model.intercept], atol=1e-3
    )
    assert (actual == 0).any()


def test_lasso_selects_sparse_rule_set(documents, table):
    texts = [
        " ".join(f"w{j}" + "#" * (i % 3 == 0) for j in range(5 + i)) for i in range(150)
    ]
    labels_df = table(LABEL_SCHEMA, [(i, int(i % 3 > 0)) for i in range(150)])
    model = quality.fit_rule_ensemble(documents(texts), labels_df, max_examples=100)
    assert 0 < len(model.weights) < 25
    assert_same_rows(
        model.score(documents(texts)).drop("score"), collect_rows(labels_df)
    )


def test_single_class_training_data_falls_back_to_prior(documents, table):
    labels_df = table(LABEL_SCHEMA, [(0, 1), (0, 1), (1, None), (None, 0), (99, 0)])
    model = quality.fit_rule_ensemble(documents(["a", None]), labels_df)
    assert_same_rows(model.score(documents(["b"])), [(0, 2 / 3, 1)])

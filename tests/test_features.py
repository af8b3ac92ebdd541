"""Tests for vector assembly, binning, category indexing and one-hot encoding."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector

from tablewright.features import binning, encoding, vectors
from tablewright.features.categories import CategoryIndexer
from tablewright.features.encoding import OneHotCategoryEncoder, get_encoded_column_name
from tablewright.models import evaluation, trees
from tablewright.models.linear import fit_linear
from tablewright.models.stages import Regressor
from tablewright.operators import sampling
from tests.support import INF, NAN, assert_same_rows, collect_rows


def test_uses_last_column_as_label(table):
    df = table(
        "id int, z int, a double, y float", [(1, 0, 2.5, 3.0), (2, None, 1.0, 1.0)]
    )
    assert_same_rows(
        vectors.assemble_labelled_by_last_column(df, keep=["id"]),
        [(1, [0.0, 2.5], 3.0)],
    )


def test_null_nan_and_infinite_values_are_imputed_and_counted(table):
    rows = [
        (1, 1.0, 2.0),
        (2, None, 2.0),
        (3, NAN, INF),
        (4, 1.0, -INF),
        (5, None, None),
    ]
    assert_same_rows(
        vectors.assemble_imputed(
            table("id int, a double, b double", rows), ["b", "a"], ["id"]
        ),
        [
            (1, [2, 1], 0),
            (2, [2, 0], 1),
            (3, [0, 0], 2),
            (4, [0, 1], 1),
            (5, [0, 0], 2),
        ],
    )


def test_low_cardinality_slots_are_indexed_with_zero_first(table):
    codes = [-1.0, 0.0, -0.0, 7.0, 9.0]
    rows = [(i, code, 3.0, i / 2) for i, code in enumerate(codes)] + [
        (5, 8.0, NAN, 0.0)
    ]
    df = table("id int, code double, same double, many double", rows)
    assert_same_rows(
        vectors.index_categorical_slots(df, ["code", "same", "many"], keep=["id"]),
        [(i, [index, 0, i / 2], [0, 1]) for i, index in enumerate([1, 0, 0, 2, 3])],
    )


def test_bins_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(8_000, numPartitions=1).selectExpr(
        "if(id = 0, -9999, 5000 + sin(id)) AS sentinel",
        "if(id % 4 = 0, exp(20 * sin(id)), 0) AS sparse",
        "if(id = 5, 0, 1) AS flag",
        "1 AS same",
    )
    edges = binning.compute_bin_edges(df, df.columns, bins=8)
    assert edges == binning.compute_bin_edges(df.repartition(5), df.columns, bins=8)
    assert edges["flag"] == [0.5] and "same" not in edges and len(edges["sparse"]) > 4
    bin_counts = (
        binning.with_bin_numbers(df, edges).groupBy("sentinel_bin").count().collect()
    )
    assert sorted(bin_number for bin_number, _ in bin_counts) == list(range(1, 9))
    assert all(900 < count < 1_100 for _, count in bin_counts)


def test_categories_are_ordered_by_frequency_then_code_point(table, either_size):
    expected_order = ["z", "", " a", "A", "a", "é", "é", "～", "\U0001f600"]
    df = table("c string", zip([*reversed(expected_order), "z", None]))
    indexed_df = CategoryIndexer(["c"]).fit(df).transform(df)
    assert dict(collect_rows(indexed_df)) == {None: None} | {
        c: i for i, c in enumerate(expected_order)
    }


def test_long_categories_are_compared_without_truncation(table):
    long_prefix = "x" * 5_000
    df = table("c string", [(long_prefix + "b",), (long_prefix + "a",), ("y",)])
    indexed_df = CategoryIndexer(["c"]).fit(df).transform(df)
    assert dict(collect_rows(indexed_df)) == {
        long_prefix + "a": 0,
        long_prefix + "b": 1,
        "y": 2,
    }


def test_unseen_and_null_categories_get_separate_indices(table):
    indexer = CategoryIndexer(["n"], index_nulls=True).fit(
        table("n int", [(9,), (10,), (None,)])
    )
    indexed_df = indexer.transform(table("n int", [(10,), (9,), (5,), (None,)]))
    assert dict(collect_rows(indexed_df)) == {10: 0, 9: 1, 5: 2, None: 3}


def test_encoding_puts_categorical_features_first_and_drops_last_category(table):
    rows = [(i, c, "only", i, 1.5) for i, c in enumerate("bacc")]
    incomplete_rows = [
        (7, "b", "other", None, 1.0),
        (8, "b", "other", 1, NAN),
        (9, None, "only", 1, 1.0),
    ]
    df = table(
        "id int, c string, single string, x int, y double", rows + incomplete_rows
    )
    examples = encoding.encode_examples(df, "id", ["single", "c"], ["x"], "y").collect()
    assert sorted((row.id, list(row.features), row.label) for row in examples) == [
        (0, [0, 0, 0], 1.5),
        (1, [0, 1, 1], 1.5),
        (2, [1, 0, 2], 1.5),
        (3, [1, 0, 3], 1.5),
    ]


def test_single_category_encodes_to_empty_vector(table):
    df = table("c string", [("only",)])
    pipeline = Pipeline(stages=[CategoryIndexer(["c"]), OneHotCategoryEncoder(["c"])])
    encoded_df = pipeline.fit(df).transform(df)
    vector_col = get_encoded_column_name("c")
    slots_df = encoded_df.select(
        encoding.one_hot_size(vector_col), encoding.one_hot_indices(vector_col)
    )
    assert collect_rows(slots_df) == [(0, [])]


def test_pipeline_does_not_refit_fitted_stage(table):
    indexer = CategoryIndexer(["c"]).fit(table("c string", [("a",), ("a",), ("b",)]))
    new_df = table("c string", [("b",), ("b",), ("new",)])
    model = Pipeline(
        stages=[indexer, OneHotCategoryEncoder(["c"], drop_last=False)]
    ).fit(new_df)
    encoded = {
        row.c: list(row[get_encoded_column_name("c")])
        for row in model.transform(new_df).collect()
    }
    assert encoded == {"b": [0, 1], "new": [0, 0]}


def test_schema_size_does_not_grow_with_cardinality(spark):
    def get_schema_size(n_categories):
        df = spark.range(n_categories).selectExpr("string(id) AS c", "id AS x")
        pipeline = Pipeline(
            stages=[
                encoding.build_encoding_pipeline(["c"], ["x"]),
                OneHotCategoryEncoder(["c"]),
            ]
        )
        encoded_df = pipeline.fit(df).transform(df)
        assert encoded_df.first().features.size == n_categories
        return len(encoded_df.schema.json())

    assert get_schema_size(300_000) < get_schema_size(6_000) + 20


def test_slot_indexer_applies_training_indices_to_holdout_rows(table):
    rows = [([code, i / 2],) for i, code in enumerate([5, 0, -1] * 2)]
    train_df = table("features array<double>", rows)
    holdout_df = table(
        "features array<double>",
        [([-1, 9.0],), ([5, 9.0],), ([2, 9.0],), ([NAN, 9.0],)],
    )
    indexed_df = vectors.SlotIndexer().fit(train_df).transform(holdout_df)
    assert [vector for _, vector in collect_rows(indexed_df)] == [
        [1, 9],
        [2, 9],
        [3, 9],
        [None, 9],
    ]


@pytest.mark.parametrize(
    "fit, options",
    [
        (fit_linear, {}),
        (fit_linear, {"penalty": 0.3}),
        (trees.fit_tree, {}),
        (trees.fit_forest, {"n_trees": 5}),
        (trees.fit_boosted, {"n_trees": 2}),
    ],
)
def test_regressor_fits_feature_vectors_as_final_pipeline_stage(spark, fit, options):
    df = spark.range(600).selectExpr("id", "sin(id) AS x", "id % 3 * 5 AS code")
    examples_df = vectors.assemble_labelled(
        df.selectExpr("*", "3 * x + code AS y"), ["x", "code"], "y", ["id"]
    )
    if options:
        examples_df = examples_df.withColumn("features", array_to_vector("features"))
    train_df, test_df = sampling.split(examples_df, "id")
    indexer = vectors.SlotIndexer().fit(train_df)
    model = Pipeline(
        stages=[indexer, Regressor(fit, "indexed_features", **options)]
    ).fit(train_df)
    assert model.transform(test_df).columns == [
        *test_df.columns,
        "indexed_features",
        "prediction",
    ]
    assert (
        evaluation.compute_regression_metrics(evaluation.score(model, test_df, "label"))
        .first()
        .r2
        > 0.9
    )


def test_regressor_fits_encoded_examples(spark):
    df = spark.range(60).selectExpr("id", "string(id % 3) AS c", "sin(id) AS x")
    df = df.selectExpr("*", "2 * x + if(c = '1', 7, 0) AS y")
    examples_df = encoding.encode_examples(df, "id", ["c"], ["x"], "y")
    assert Regressor(fit_linear).fit(examples_df).fitted.estimates == pytest.approx(
        [0, 7, 2, 0]
    )

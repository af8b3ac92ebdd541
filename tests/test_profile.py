"""Tests for summary statistics, missing values, distinct counts, distributions and correlations."""

from datetime import date

import numpy as np
import pytest

from tablewright.operators import correlation, distributions, profile, quality
from tablewright.plans import profiling
from tablewright.sources import local
from tablewright.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, collect_by_key, collect_rows


def test_describe_does_not_cast_strings_to_numbers(table):
    df = table(
        "`a.n` int, `it's` string, blank string, flag boolean, day date",
        [
            (1, "10", None, True, date.min),
            (3, "9", None, None, None),
            (None, "", None, None, None),
        ],
    )
    assert_same_rows(
        profile.describe(df),
        [
            ("a.n", 2, 2.0, 2**0.5, 1.0, 3.0, None, None),
            ("it's", 3, None, None, None, None, "", "9"),
            ("blank", 0, None, None, None, None, None, None),
        ],
    )


def test_skewness_and_kurtosis_are_invariant_to_large_offset(spark):
    x = np.random.default_rng(3).gamma(2, size=5_000)
    df = local.from_columns(
        spark, {"x": x, "shifted": x + 1e9, "constant": np.full(len(x), 0.1)}
    )
    shape_stats = collect_by_key(profile.shape(df, df.columns), "column_name")
    z = (x - x.mean()) / x.std()
    for name in ("x", "shifted"):
        assert shape_stats[name][2:] == pytest.approx(
            [(z**3).mean(), (z**4).mean() - 3], rel=1e-6
        )
    assert shape_stats["constant"][1:] == (5_000, None, None)


def test_only_null_and_nan_are_missing(table):
    rows = [(NAN, "", None), (None, " ", 0), (INF, "NULL", 0), (0.0, None, 0)]
    assert_same_rows(
        quality.missing_values(table("x double, s string, n int", rows)),
        [("x", 4, 1, 1, 0, 0.5), ("s", 4, 1, 0, 1, 0.25), ("n", 4, 1, 0, 0, 0.25)],
    )


def test_categorical_column_detection_is_exact(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "id % 5 AS five",
        "array(0D, double('-0'), 1D, 2D, double('inf'), double('nan'), NULL)[int(id % 7)] AS four",
        "string(NULL) AS none",
    )
    counts = collect_by_key(quality.distinct_counts(df), "column_name")
    assert counts["id"].approx_distinct == pytest.approx(200_000, rel=0.05)
    assert counts["five"][1:] == (200_000, 5, False)
    assert counts["four"][1:] == (142_858, 4, True)
    assert counts["none"][1:] == (0, 0, False)


def test_distinct_counts_with_two_level_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SKETCHES_PER_MERGE", 3)
    ids_df = spark.range(300_000, numPartitions=12)
    df = ids_df.selectExpr("id % 100000 AS many", "if(id < 50, id, NULL) AS early")
    counts = collect_by_key(quality.distinct_counts(df), "column_name")
    assert (counts["many"].n_values, counts["early"].approx_distinct) == (300_000, 50)
    assert counts["many"].approx_distinct == pytest.approx(100_000, rel=0.03)


def test_transaction_distinct_counts_match_pandas(spark, awkward_data):
    transactions = read_table(spark, awkward_data, "card_transactions").toPandas()
    counts = collect_by_key(
        profiling.approx_distinct_counts(spark, awkward_data), "column_name"
    )
    assert set(counts) == set(transactions)
    for name, column in transactions.items():
        assert counts[name].n_values == column.count()
        assert counts[name].approx_distinct == pytest.approx(
            column.nunique(), rel=0.05, abs=1
        )
        assert counts[name].is_categorical == (1 <= column.nunique() <= 4)


def test_equal_width_histogram_edge_cases(table):
    df = table(
        "x int, same double, none double",
        [(0, 2.5, NAN), (9, 2.5, None), (8, INF, None)],
    )
    assert_same_rows(
        distributions.equal_width_histograms(df, df.columns, bins=3),
        [("x", 0, 0.0, 3.0, 1), ("x", 1, 3.0, 6.0, 0), ("x", 2, 6.0, 9.0, 2)]
        + [("same", 0, 2.5, 2.5, 2)],
    )


def test_histogram_with_explicit_edges_matches_numpy(table):
    edges = [0, 0.5, 2, 3, 10]
    values = [-1e-9, -0.0, 0.5, 1.0, 3.0, 10.0, 10.1, INF]
    histogram_df = distributions.histogram(
        table("x double", zip([*values, NAN, None])), "x", edges
    )
    assert [row[3] for row in sorted(collect_rows(histogram_df))] == np.histogram(
        values, edges
    )[0].tolist()


@pytest.mark.parametrize("edges", [[1], [1, 1], [2, 1]])
def test_bin_edges_must_be_strictly_increasing(table, edges):
    with pytest.raises(ValueError):
        distributions.histogram(table("x double", []), "x", edges)


def test_pairwise_histogram_bins_span_full_column_range(table):
    df = table("a double, b double", [(0.0, 1.0), (4.0, 1.0), (10.0, NAN)])
    assert_same_rows(
        distributions.pair_counts(df, ["a", "b"], bins=2),
        [
            ("a", "a", 0, 0, 2),
            ("a", "a", 1, 1, 1),
            ("a", "b", 0, 0, 2),
            ("b", "b", 0, 0, 2),
        ],
    )


def test_value_on_iqr_fence_is_not_an_outlier(table):
    values = [-4.1, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 9.0, 50.0]
    df = table("x double, none double", [(x, None) for x in values])
    assert_same_rows(
        distributions.box_stats(df, df.columns),
        [
            ("x", 9, 2.0, 4.0, 6.0, -4.0, 9.0, 2),
            ("none", 0, None, None, None, None, None, 0),
        ],
    )


@pytest.mark.parametrize("width", [3, 40])
def test_correlations_match_numpy(spark, width):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(500, width)) @ rng.normal(size=(width, width)) + 1e6
    matrix[:, 0] = 0.1
    matrix[:3] = [[NAN], [INF], [-INF]]
    matrix[:3, 0] = 7
    columns = [f"x{i}" for i in range(width)]
    df = local.from_columns(spark, dict(zip(columns, matrix.T))).repartition(7)

    result = collect_by_key(
        correlation.correlations(df, columns), "column_a", "column_b"
    )
    assert {row.n_rows for row in result.values()} == {497}
    assert {result["x0", name].correlation for name in columns} == {None}
    actual = np.array(
        [[result[a, b].correlation for b in columns[1:]] for a in columns[1:]]
    )
    np.testing.assert_allclose(actual, np.corrcoef(matrix[3:, 1:].T), atol=1e-9)
    assert (actual == actual.T).all() and (np.diag(actual) == 1).all()


def test_correlation_ranking_uses_pairwise_complete_rows(table):
    df = table(
        "y int, flat double, weak double, down double, up double",
        [
            (0, 0.1, 1.0, 2.0, -2.0),
            (1, 0.1, 0.0, 0.0, 0.0),
            (2, 0.1, 2.0, NAN, None),
            (None, 5.0, 9.0, 9.0, 9.0),
        ],
    )
    assert_same_rows(
        correlation.rank_by_correlation(df, df.columns[1:], "y"),
        [
            ("down", 2, -1.0, 1),
            ("up", 2, 1.0, 2),
            ("weak", 3, 0.5, 3),
            ("flat", 3, None, 4),
        ],
    )


def test_correlation_is_null_on_overflow_or_underflow(table):
    rows = [(0, 1e300, 1e-300), (1, -1.7e308, 3e-300), (2, 1.7e308, 2e-300)]
    df = table("y int, huge double, tiny double", rows)
    assert_same_rows(
        correlation.rank_by_correlation(df, ["huge", "tiny"], "y"),
        [("huge", 3, None, 1), ("tiny", 3, None, 2)],
    )

"""Tests for exact percentiles (sorting or range narrowing) against NumPy, and sketch error bounds."""

import numpy as np
import pytest

from tablewright import settings
from tablewright.operators import profile
from tablewright.operators.percentiles import summarize_with_percentiles
from tablewright.plans import profiling
from tablewright.sources import local
from tablewright.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, collect_by_key, filter_finite

PERCENTS = [0, 0.1, 10, 25, 50, 75, 99.9, 100]
N_ROWS = 6_000


def make_edge_case_columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    normal = rng.normal(size=N_ROWS)
    return {
        "normal": normal,
        "mostly zero": np.where(rng.random(N_ROWS) < 0.6, 0.0, normal),
        "signed zeros": np.where(normal > 1, 1.0, np.sign(normal) * 0.0),
        "large mean": 1e12 + normal,
        "neighbouring doubles": 1 + np.finfo(float).eps * rng.integers(0, 3, N_ROWS),
        "outliers": np.append(normal[2:], [1.7e308, -1.7e308]),
        "all magnitudes": np.sign(normal) * 10.0 ** rng.uniform(-300, 300, N_ROWS),
        "nested clusters": 5 + normal * 1000.0 ** -rng.integers(0, 5, N_ROWS),
        "subnormal": 5e-324 * rng.integers(0, 2_000, N_ROWS),
        "constant": np.full(N_ROWS, 0.1),
        "with gaps": np.where(normal > 0, normal, rng.choice([NAN, INF, -INF], N_ROWS)),
    }


def test_percentiles_match_numpy_on_edge_case_distributions(spark, either_size):
    columns = make_edge_case_columns()
    df = local.from_columns(spark, columns)
    result = collect_by_key(
        summarize_with_percentiles(df, list(columns), PERCENTS), "position"
    )
    for position, (name, values) in enumerate(columns.items()):
        values = filter_finite(values)
        assert result[position].n_values == len(values)
        np.testing.assert_allclose(
            result[position].percentiles,
            np.percentile(values, PERCENTS),
            rtol=1e-10,
            atol=1e-323,
            err_msg=name,
        )


def test_grouped_percentiles_with_mixed_group_sizes(table, configure):
    configure({settings.MAX_SORTED_VALUES.key: str(32 * 50)})
    rng = np.random.default_rng(2)
    group_sizes = {
        ("a", 1): 3_000,
        (None, 1): 800,
        ("a", None): 51,
        ("b", 2): 50,
        (None, None): 1,
    }
    groups = {
        key: rng.lognormal(size=(n, 2)).round(2) for key, n in group_sizes.items()
    }
    rows = [(*key, *pair) for key, values in groups.items() for pair in values.tolist()]
    df = table(
        "value string, count int, x double, y double",
        rows + [("c", 3, NAN, None)] * 200,
    )

    result = summarize_with_percentiles(df, ["x", "y"], PERCENTS, by=["value", "count"])
    result = collect_by_key(result, "value", "count", "position")
    assert len(result) == 12
    assert result["c", 3, 0].percentiles == [None] * len(PERCENTS)
    for key, values in groups.items():
        for position in (0, 1):
            expected = np.percentile(values[:, position], PERCENTS)
            assert result[(*key, position)].percentiles == pytest.approx(expected)


def test_quartiles_are_interpolated(table):
    rows = [(1, 7.0, None), (2, NAN, NAN), (3, None, INF), (4, INF, -INF)]
    df = table("four int, one double, none double", rows)
    assert [tuple(row) for row in profile.summary_table(df, df.columns).collect()] == [
        ("count", 4, 1, 0),
        ("mean", 2.5, 7, None),
        ("stddev", pytest.approx(1.2909944487), None, None),
        ("min", 1, 7, None),
        ("max", 4, 7, None),
        ("25%", 1.75, 7, None),
        ("50%", 2.5, 7, None),
        ("75%", 3.25, 7, None),
    ]


@pytest.mark.parametrize(
    "build", [profile.percentile_table, profile.approximate_percentile_table]
)
def test_empty_table_returns_null_for_each_percentile(table, build):
    result = build(table("x double", []), ["x"], [25, 75])
    assert_same_rows(result, [("x", 25, 0, None), ("x", 75, 0, None)])


@pytest.mark.parametrize("columns, percents", [(["x"], [101]), (["x"], []), ([], [50])])
def test_rejects_invalid_arguments(table, columns, percents):
    with pytest.raises(ValueError):
        summarize_with_percentiles(table("x double", []), columns, percents)


def assert_within_rank_error(row, values):
    n = len(values)
    assert row.n_values == n and row.value in values
    assert (values < row.value).sum() <= (row.pct / 100 + 0.001) * n + 1
    assert (values <= row.value).sum() >= (row.pct / 100 - 0.001) * n - 1


def test_merged_sketches_stay_within_rank_error(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr(
        "id", "exp(3 * randn(1)) AS skewed"
    )
    pdf = df.toPandas()
    for row in profile.approximate_percentile_table(
        df, df.columns, range(5, 100, 5)
    ).collect():
        assert_within_rank_error(row, pdf[row.column_name].to_numpy())


def test_approx_percentiles_of_all_measures_stay_within_rank_error(spark, awkward_data):
    result = profiling.approx_percentiles(spark, awkward_data).collect()
    table_names = {row.table_name for row in result}
    tables = {
        name: read_table(spark, awkward_data, name).toPandas() for name in table_names
    }
    assert len(result) == (7 + 200) * 11
    for row in result:
        assert_within_rank_error(
            row, filter_finite(tables[row.table_name][row.column_name])
        )

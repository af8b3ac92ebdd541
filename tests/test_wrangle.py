"""Tests for selecting, renaming, filling, rounding and combining columns."""

from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import numpy as np
import pytest

from tablewright.operators import wrangle
from tablewright.operators.versions import merge_changes
from tests.support import INF, NAN, assert_same_rows, collect_rows


def test_select_containing_is_case_sensitive(table):
    df = table("id int, var_1 int, VAR_2 int, `my.var_3` int", [])
    assert wrangle.select_containing(df, "var_", keep=["id"]).columns == [
        "id",
        "var_1",
        "my.var_3",
    ]


def test_filter_below_excludes_null_and_nan(table):
    df = table("x double", [(13.9,), (14.0,), (None,), (NAN,), (-INF,)])
    assert_same_rows(wrangle.filter_below(df, "x", 14), [(13.9,), (-INF,)])


def test_rename_mapped_can_swap_column_names(table):
    df = table("a int, b int, c int", [(1, 2, 3)])
    renamed_df = wrangle.rename_mapped(df, {"a": "b", "b": "a", "z": "y"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c": 3}


def test_rename_by_position_requires_one_name_per_column(table):
    with pytest.raises(ValueError, match="1 names for the 2 columns"):
        wrangle.rename_by_position(table("a int, b int", []), ["x"])


def test_fill_numeric_replaces_only_missing_numeric_values(table):
    df = table(
        "n bigint, x double, s string, b boolean",
        [(None, NAN, None, None), (2**53 + 1, INF, "", True), (1, None, "a", False)],
    )
    assert_same_rows(
        wrangle.fill_numeric(df),
        [(0, 0.0, None, None), (2**53 + 1, INF, "", True), (1, 0.0, "a", False)],
    )


@pytest.mark.parametrize("places", [-1, 0, 2, 5])
def test_rounding_matches_decimal_arithmetic(table, places):
    rng = np.random.default_rng(0)
    ties = (rng.integers(-(10**9), 10**9, 500) * 10 + 5) / 10 ** (places + 1)
    mixed_magnitudes = rng.normal(size=2_000) * 10.0 ** rng.integers(-8, 20, 2_000)
    near_ties = np.concatenate([np.nextafter(ties, INF), np.nextafter(ties, -INF)])
    values = [
        0.125,
        0.575,
        -0.165,
        1e300,
        5e-324,
        *ties.tolist(),
        *mixed_magnitudes.tolist(),
        *near_ties.tolist(),
    ]
    with localcontext(prec=400):
        unit = Decimal(1).scaleb(-places)
        expected = [
            float(Decimal(repr(x)).quantize(unit, ROUND_HALF_EVEN)) for x in values
        ]
    rounded_df = wrangle.round_floats(table("x double", zip(values)), places)
    assert [x for (x,) in collect_rows(rounded_df)] == expected


def test_rounding_preserves_null_non_finite_and_non_float_values(table):
    rows = [(None, 1, "0.125"), (NAN, 2, None), (-INF, None, "")]
    assert_same_rows(
        wrangle.round_floats(table("x double, n int, s string", rows)), rows
    )


def test_concatenation_is_null_if_any_input_is_null(table):
    df = table("s string, n int", [("G", -107), ("", 5), (None, 1), ("a", None)])
    concatenated_df = wrangle.concat_as_text(df, ["s", "n"], "both").select("both")
    assert collect_rows(concatenated_df) == [("G-107",), ("5",), (None,), (None,)]


def test_union_matches_columns_by_name(table):
    first_df = table("a int, b string", [(1, "x")] * 2)
    second_df = table("c double, a int", [(0.5, 2)])
    assert_same_rows(
        wrangle.union_by_name(first_df, second_df),
        [(1, "x", None)] * 2 + [(2, None, 0.5)],
    )


@pytest.mark.parametrize(
    "values, total", [([2.0, -2.0, INF], 0.0), ([None, NAN], None)]
)
def test_share_is_null_when_total_is_zero_or_null(table, values, total):
    shares_df = wrangle.with_share_of_total(table("x double", zip(values)), "x")
    assert_same_rows(shares_df, [(x, total, None) for x in values])


def test_share_of_group(table, either_size):
    expected = [(1, 1.0, 0.05)] * 20 + [
        (1, NAN, None),
        (2, 3.0, None),
        (2, -3.0, None),
        (None, 4.0, None),
    ]
    df = table("card int, x double", [row[:2] for row in expected])
    assert_same_rows(wrangle.with_share_of_group(df, "x", "card", "share"), expected)


def test_latest_change_replaces_entire_row(table):
    existing_df = table("id int, x double", [(1, 1.0), (1, 1.0), (2, 2.0)])
    changes_df = table(
        "x double, id int, line int", [(9.0, 2, 1), (None, 2, 2), (NAN, 3, 1)]
    )
    merged_df = merge_changes(existing_df, changes_df, "id", ["line"])
    assert_same_rows(
        merged_df, [(1, 1.0, "kept"), (2, None, "updated"), (3, NAN, "inserted")]
    )

    first_merge_df = merged_df.drop("origin")
    assert_same_rows(
        merge_changes(first_merge_df, changes_df, "id", ["line"]).drop("origin"),
        collect_rows(first_merge_df),
    )

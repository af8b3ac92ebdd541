"""Key-sorted joins match Spark's native rows and ordering while shuffling each side only once."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright import settings
from tablewright.operators.joins import JOIN_TYPES, join
from tablewright.operators.ordering import KeyOrder, sort_rows
from tablewright.plans import joining, joining_sql
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

KEY_THEN_ID_ORDER = KeyOrder("key", then="id")

# Join key -> (ids on one side, row count on the other). Keys with more than five rows are hot.
KEYS = {
    None: ([None, *range(12)], 13),
    -(2**63): ([1, None, 1], 1),
    -1: ([1, *[2] * 17, 3], 2),
    0: ([*[None] * 12, 1], 1),
    1: ([], 14),
    2: ([3, None, 1, 1], 16),
    3: ([1], 0),
    4: (range(12), 0),
    5: ([], 2),
    2**63 - 2: ([2, 1], 3),
    2**63 - 1: (range(23), 3),
}


def sorted_join(left, right, how, order=KEY_THEN_ID_ORDER):
    return sort_rows(join(left, right, order.key, how, order=order), order)


def shuffles_each_side_once(df) -> bool:
    exchanges = re.findall(r"\w*Exchange \w+", get_physical_plan(df))
    return exchanges == 2 * ["Exchange shufflepartitionidpassthrough"]


def assert_matches_native_join(result, left, right, how, order=KEY_THEN_ID_ORDER):
    native_df = left.join(right, order.key, how).orderBy(*order)
    assert result.dtypes == native_df.dtypes
    actual = collect_rows(result)
    expected = collect_rows(native_df)
    assert_same_rows(actual, expected)
    secondary_index = native_df.columns.index(order.then)
    indexed_sort_keys = (
        [(i, row[0], row[secondary_index]) for i, row in enumerate(rows)]
        for rows in (actual, expected)
    )
    assert_same_rows(*indexed_sort_keys)


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def sides(table):
    left_rows = [(i, key) for key, (ids, _) in KEYS.items() for i in ids]
    right_rows = [(i % 7, key) for key, (_, n) in KEYS.items() for i in range(n)]
    return table("id int, key bigint", left_rows), table(
        "b int, key bigint", right_rows
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (joining.join_full, joining_sql.ALL_PAYMENTS_AND_CHECKS),
        (joining.join_right, joining_sql.CARDS_WITH_PAYMENTS),
        (joining.join_left, joining_sql.PAYMENTS_WITH_CHECKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_shuffle_each_table_once(
    spark, awkward_data, as_if_large, configure, job, sql
):
    configure({settings.HOT_KEY_ROWS.key: "100"})
    result = job(spark, awkward_data)
    assert shuffles_each_side_once(result)
    assert_matches_sql(result, sql, awkward_data)


def test_payments_stay_sorted_within_hot_key(
    spark, awkward_data, as_if_large, configure
):
    configure({settings.HOT_KEY_ROWS.key: "50"})
    pairs = [row[:2] for row in collect_rows(joining.join_right(spark, awkward_data))]
    assert pairs == sorted(pairs, key=lambda pair: (-pair[0], pair[1] or -INF))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_null_duplicate_and_unmatched_keys(sides, as_if_large, how, descending):
    order = KeyOrder("key", "id", descending)
    left, right = sides if descending else reversed(sides)
    result = sorted_join(left, right, how, order)
    assert shuffles_each_side_once(result)
    assert_matches_native_join(result, left, right, how, order)


@pytest.mark.parametrize("filled", [(True, False), (False, True), (False, False)])
def test_empty_sides(sides, as_if_large, filled):
    left, right = (
        side.filter(F.lit(has_rows)) for side, has_rows in zip(sides, filled)
    )
    assert_matches_native_join(sorted_join(left, right, "full"), left, right, "full")


def test_special_float_keys_and_quoted_column_names(table, as_if_large):
    keys = [None, -INF, -0.0, 0.0, INF, NAN]
    left = table(
        "`the key` double, `a.b` string", [(keys[i % 6], str(i)) for i in range(72)]
    )
    right = table(
        "`the key` double, place int", [(key, i) for i, key in enumerate(keys)]
    )
    order = KeyOrder("the key", "a.b")
    result = sorted_join(left, right, "full", order)
    assert shuffles_each_side_once(result)
    assert_matches_native_join(result, left, right, "full", order)


@pytest.mark.parametrize("hot_key, n", [("7", 9_000), ("7", 45_000), ("NULL", 45_000)])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(
    spark, as_if_large, configure, hot_key, n
):
    configure({settings.HOT_KEY_ROWS.key: "1000"})
    left = spark.range(n).selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key", "id")
    result = sorted_join(left, spark.range(100).toDF("key"), "full")
    assert shuffles_each_side_once(result)
    assert max(count_rows_per_partition(result)) < 2_000


@pytest.mark.parametrize("flood, other", [("id", "b"), ("b", "id")])
def test_skewed_side_is_spread_across_partitions_and_is_not_build_side(
    spark, as_if_large, configure, flood, other
):
    configure({settings.HOT_KEY_ROWS.key: "500"})
    left = spark.range(9_000, numPartitions=24).selectExpr("if(id % 2 = 0, 7, id)", "0")
    right = spark.range(20_000).selectExpr("id % 10000", "id")
    result = sorted_join(left.toDF("key", flood), right.toDF("key", other), "full")
    assert shuffles_each_side_once(result) and "BuildRight" in get_physical_plan(result)
    assert max(count_rows_per_partition(result)) < 2_500


def test_hot_key_on_both_sides_is_salted(spark, as_if_large):
    left = spark.range(60).selectExpr("if(id % 2 = 0, 7, id) AS key", "id")
    right = left.toDF("key", "b")
    result = sorted_join(left, right, "full")
    assert "_left_salt" in get_physical_plan(result)
    assert_matches_native_join(result, left, right, "full")


@pytest.mark.parametrize(
    "right_type, descending", [("bigint", False), ("string", True)]
)
def test_string_keys_match_native_sort_order(
    spark, as_if_large, right_type, descending
):
    left = spark.range(30).selectExpr("string(id) AS key", "id")
    right = spark.range(20).selectExpr(f"{right_type}(id) AS key")
    order = KeyOrder("key", "id", descending)
    assert_matches_native_join(
        sorted_join(left, right, "left", order), left, right, "left", order
    )


@pytest.mark.parametrize(
    "setting, value",
    [
        ("spark.sql.adaptive.enabled", "false"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.autoBroadcastJoinThreshold", "10m"),
        ("spark.sql.requireAllClusterKeysForDistribution", "true"),
    ],
)
def test_order_does_not_depend_on_planner_settings(
    sides, as_if_large, configure, setting, value
):
    configure({setting: value})
    assert_matches_native_join(sorted_join(*sides, "left"), *sides, "left")


@pytest.mark.parametrize("columns", [("b", "id"), ("key", "absent"), ("key", "key")])
def test_rejects_unsupported_sort_order(sides, columns):
    with pytest.raises(ValueError, match="cannot prepare"):
        join(*sides, "key", order=KeyOrder(*columns))

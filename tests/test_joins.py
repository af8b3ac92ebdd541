"""Tests that every join strategy matches Spark's native join and that skewed keys are salted."""

import pytest
from pyspark.sql import functions as F

from tablewright import settings
from tablewright.operators import joins
from tablewright.operators.joins import JOIN_TYPES, join, join_coverage
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Join key -> (left row count, right row count).
ROW_COUNTS_BY_KEY = {
    "hot on the left": (40, 2),
    "hot on the right": (1, 30),
    "hot on both": (17, 12),
    "hot and only left": (25, 0),
    "hot and only right": (0, 25),
    "plain": (2, 3),
    "only left": (1, 0),
    "only right": (0, 1),
    None: (20, 20),
}


@pytest.fixture
def sides(table):
    def make_side(side_index, column):
        rows = [
            (i % 3, key)
            for key, counts in ROW_COUNTS_BY_KEY.items()
            for i in range(counts[side_index])
        ]
        return table(f"{column} int, key string", rows)

    return make_side(0, "a").repartition(5), make_side(1, "b")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_matches_native_join(sides, how, either_size):
    left, right = sides
    joined_df = join(left, right, "key", how)
    expected_df = left.join(right, "key", how)
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, collect_rows(expected_df))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, configure, hot_key
):
    configure({settings.HOT_KEY_ROWS.key: "500", "spark.sql.shuffle.partitions": "24"})
    left = spark.range(90_000, numPartitions=48).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = join(left, spark.range(100).toDF("key"), "key", "full")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)


def test_hot_key_in_single_input_partition_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({settings.HOT_KEY_ROWS.key: "500", "spark.sql.shuffle.partitions": "24"})
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id", "map(1, 2) AS tags"
    )
    joined_df = join(df.repartition("key"), spark.range(100).toDF("key"), "key", "full")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)


@pytest.mark.parametrize("counted", [False, True])
def test_precomputed_keys_avoid_evaluating_left_side(
    spark, sides, as_if_large, counted
):
    left, right = sides
    keys_df = left.groupBy("key").count() if counted else left.select("key")
    failing_df = (
        spark.range(9)
        .filter("assert_true(id < 0) IS NULL")
        .selectExpr("string(id) AS key")
    )
    assert "_left_salt" in get_physical_plan(
        join(failing_df, right, "key", "left", keys_df)
    )
    expected_df = left.join(right, "key", "full")
    assert_same_rows(
        join(left, right, "key", "full", keys_df), collect_rows(expected_df)
    )


def test_high_fanout_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure({settings.HOT_KEY_ROWS.key: "3000", "spark.sql.shuffle.partitions": "24"})
    df = spark.range(2_000, numPartitions=12).selectExpr("id DIV 2000 AS key")
    joined_df = join(df, df, "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_skewed_side_is_not_replicated_for_single_matching_row(spark, configure):
    configure({settings.HOT_KEY_ROWS.key: "10"})
    skewed_df = spark.range(50_000).selectExpr("id DIV 50000 AS key")
    assert collect_rows(
        joins._compute_salt_counts(skewed_df, skewed_df.distinct(), "key")
    ) == [(0, 4_096, 1)]


def test_only_side_passing_size_check_is_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_df = spark.range(2_000_000)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        join(large_df, small_df, "id", "left")
    )
    assert "Broadcast" not in get_physical_plan(join(small_df, large_df, "id", "left"))


def test_rejects_unsupported_join_type(sides):
    with pytest.raises(ValueError, match="cross"):
        join(*sides, "key", "cross")


def test_coverage_matches_full_join_counts(sides):
    assert_same_rows(
        join_coverage(*sides, "key"),
        [
            ("both", 320, 4, 0, 204),
            ("left_only", 46, 2, 20, 25),
            ("right_only", 46, 2, 20, 25),
        ],
    )


def test_coverage_of_empty_tables_is_all_zeros(table):
    empty_df = table("key int", [])
    assert [
        row[1:] for row in collect_rows(join_coverage(empty_df, empty_df, "key"))
    ] == [(0, 0, 0, 0)] * 3

"""Tests for sorting, row numbering, train/test splitting and sampling."""

import math

import pytest
from pyspark.sql import functions as F

from tablewright.operators import ordering, sampling
from tablewright.plans import joining, profiling, wrangling
from tablewright.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, collect_rows


def test_row_numbers_follow_sort_order_of_special_values(table, as_if_large):
    sorted_rows = [
        (None, 9),
        (-INF, 8),
        (0.0, 1),
        (-0.0, 2),
        (0.0, 3),
        (INF, 1),
        (NAN, 0),
    ]
    df = table("x double, id int", reversed(sorted_rows))
    numbered_df = ordering.number_rows(df, ["x", "id"], "place")
    assert_same_rows(
        numbered_df, [(i, *row) for i, row in enumerate(sorted_rows, start=1)]
    )


def test_duplicate_rows_are_spread_across_range_partitions(spark, as_if_large):
    duplicates_df = spark.range(8_000, numPartitions=16).selectExpr("1 AS x")
    numbered_df = ordering.number_rows(duplicates_df, ["x"], "place")
    assert [row.place for row in numbered_df.collect()] == list(range(1, 8_001))
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4_000
    )


def test_number_rows_handles_empty_table(table):
    assert ordering.number_rows(table("x int", []), ["x"], "place").collect() == []


def test_top_n_rows_truncates_ties_at_limit(table):
    df = table("x int", [(1,), (5,), (5,), (9,)])
    assert collect_rows(ordering.top_n_rows(df, [F.desc("x")], "place", n=2)) == [
        (1, 9),
        (2, 5),
    ]


@pytest.mark.parametrize(
    "job, descending",
    [
        (wrangling.sort_ascending, False),
        (wrangling.sort_descending, False),
        (joining.join_left, False),
        (joining.join_full, False),
        (joining.join_right, True),
    ],
)
def test_sorted_jobs_return_rows_in_order(
    spark, awkward_data, as_if_large, job, descending
):
    keys = [
        -INF if row[0] is None else row[0] for row in job(spark, awkward_data).collect()
    ]
    assert keys == sorted(keys, reverse=descending)


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_complete_disjoint_and_independent_of_partitioning(spark, key):
    n = 10_000
    df = spark.range(2 * n).selectExpr(f"nullif(id % {n}, 0) AS id")
    train, test = (collect_rows(split) for split in sampling.split(df, key, share=0.7))
    assert len(train) + len(test) == 2 * n
    assert not set(train) & set(test)
    assert abs(len(set(train)) / n - 0.7) < 2.5 / math.sqrt(n)
    assert_same_rows(sampling.split(df.repartition(7), key, share=0.7)[0], train)


def test_different_seeds_produce_different_splits(spark):
    first_df, second_df = (
        sampling.split(spark.range(100), "id", seed=seed)[0] for seed in (1, 2)
    )
    assert collect_rows(first_df) != collect_rows(second_df)


@pytest.mark.parametrize("share", [0, 1, 60])
def test_rejects_out_of_range_training_fraction(share):
    with pytest.raises(ValueError):
        sampling.is_training("id", share)


def test_sample_is_independent_of_partitioning_and_capped_at_input_size(spark):
    df = spark.range(1_000)
    sample = collect_rows(sampling.sample_rows(df, "id", 50))
    assert len(set(sample)) == 50
    assert_same_rows(sampling.sample_rows(df.repartition(7), "id", 50), sample)
    assert sampling.sample_rows(df, "id", 2_000).count() == 1_000


def test_pair_plot_sample_is_representative(spark, data):
    sample = profiling.pair_plot_sample(spark, data).toPandas()
    population = (
        read_table(spark, data, "account_signals").select(*sample).toPandas().dropna()
    )
    assert len(sample.merge(population).drop_duplicates("account_id")) == 500
    assert (
        (sample.mean() - population.mean()).abs()
        <= 5 * population.std() / math.sqrt(500)
    ).all()

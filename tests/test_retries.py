"""Tests that results remain correct after mid-task failures or loss of shuffle output."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark import TaskContext

from tablewright import settings
from tablewright.operators import ordering, profile
from tablewright.operators.joins import join
from tablewright.sources.store import Store
from tests.support import assert_same_rows, collect_rows

N_ROWS = 3_000
MAX_FAILURES = 8


def inject_task_failure(df):
    """Return the same rows, but fail partition 1's first task attempt after its first batch."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output as stages start."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    affected_stages = set()

    def drop_shuffle_output():
        while not stop_event.wait(0.01):
            for stage_id in set(status_tracker.getActiveStageIds()) - affected_stages:
                if len(affected_stages) < MAX_FAILURES:
                    affected_stages.add(stage_id)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_stages


@pytest.fixture
def rows(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    configure(
        {settings.HOT_KEY_ROWS.key: "200", settings.MAX_SORTED_VALUES.key: "1000"}
    )
    return spark.range(N_ROWS, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )


def test_row_numbering_recovers_from_task_failure(rows):
    numbered_df = ordering.number_rows(inject_task_failure(rows), ["key"], "place")
    expected = list(enumerate(sorted(key for (key,) in collect_rows(rows)), start=1))
    assert collect_rows(inject_task_failure(numbered_df)) == expected


def test_salted_join_and_write_recover_from_task_failure(spark, rows, tmp_path):
    right = spark.range(20).selectExpr("id % 10 AS key", "id")
    joined_df = join(inject_task_failure(rows), right, "key", "full")
    stored_df = Store(spark, tmp_path).replace("joined", inject_task_failure(joined_df))
    assert_same_rows(stored_df, collect_rows(rows.join(right, "key", "full")))


def test_sorted_join_recovers_from_task_failure(spark, rows):
    right = spark.range(20).selectExpr("id % 10 AS key", "id")
    order = ordering.KeyOrder("key", then="id")
    result = ordering.sort_rows(
        join(inject_task_failure(rows), right, "key", "full", order=order), order
    )
    assert collect_rows(inject_task_failure(result)) == collect_rows(
        rows.join(right, "key", "full").orderBy(*order)
    )


def test_percentiles_recover_from_task_failure(rows):
    result = profile.summarize(
        inject_task_failure(rows), ["key"], profile.DECILES
    ).first()
    assert result.percentiles == pytest.approx(
        np.percentile(collect_rows(rows), profile.DECILES)
    )


def test_join_and_row_numbering_recover_from_lost_shuffle_output(
    spark, rows, configure
):
    configure({"spark.sql.shuffle.partitions": "40"})
    right = spark.range(20).selectExpr("id % 10 AS key", "id")
    expected = collect_rows(rows.join(right, "key", "full").orderBy("key", "id"))
    with losing_shuffle_output(spark):
        joined_df = join(rows, right, "key", "full")
        actual = collect_rows(ordering.number_rows(joined_df, ["key", "id"], "place"))
    assert actual == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]

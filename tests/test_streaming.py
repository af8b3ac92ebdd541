"""Streaming jobs produce the same results despite late files, restarts and replayed batches."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tablewright import settings
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming import monitoring, payments, payments_sql, sales, sales_sql
from tablewright.streaming.copies import drop_copies
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_csv_files,
)

STREAMING_CASES = [
    (payments.stream_csv_ingest, "transaction_csv", payments_sql.TOTALS_PER_FILE),
    (
        payments.stream_running_profile,
        "card_transactions",
        payments_sql.PAYMENT_PROFILE,
    ),
    (
        payments.stream_daily_histogram,
        "card_transactions",
        payments_sql.DAILY_HISTOGRAM,
    ),
    (sales.stream_linear_refit, "advertising_csv", sales_sql.FEED_COEFFICIENTS),
    (sales.stream_plan_scoring, "ad_plans", sales_sql.LATEST_PLAN_SCORES),
    (sales.stream_error_monitor, "campaign_briefs", sales_sql.MONTHLY_ERROR),
]


def backdate(path, days: int) -> None:
    timestamp = time.time() - days * 24 * 3600
    os.utime(path, (timestamp, timestamp))


@pytest.mark.parametrize(
    "job, source, sql",
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_resumes_after_crash(
    spark, awkward_data, configure, tmp_path, job, source, sql
):
    configure(
        {settings.MAX_FILES_PER_BATCH.key: "1", "spark.sql.shuffle.partitions": "2"}
    )
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    shutil.copytree(
        Path(awkward_data, "ad_campaigns.parquet"), input_dir / "ad_campaigns.parquet"
    )
    source_dir = input_dir / f"{source}.parquet"
    source_dir.mkdir()
    # Rows were randomly assigned to these files, so each contains late rows and duplicates.
    first_file, *remaining_files = sorted(
        Path(awkward_data, f"{source}.parquet").iterdir()
    )

    empty_input_counts = {
        payments.stream_running_profile: 7,
        sales.stream_linear_refit: 5,
    }
    assert job(spark, str(input_dir), output_dir).count() == empty_input_counts.get(
        job, 0
    )

    shutil.copy(first_file, source_dir)
    assert_matches_sql(job(spark, str(input_dir), output_dir), sql, input_dir)

    # Delete the commit log entries to simulate a crash right after the batch wrote its output.
    for commit_file in list(output_dir.glob("checkpoints/*/commits/*")):
        commit_file.unlink()
    # Backfill files moved into the source directory keep their original modification time.
    for days, file in zip([0, 80], remaining_files, strict=True):
        backdate(shutil.copy(file, source_dir), days)
    assert_matches_sql(job(spark, str(input_dir), output_dir), sql, awkward_data)
    if job is sales.stream_plan_scoring:
        assert_matches_sql(
            Store(spark, output_dir).read("plan_scores"), sql, awkward_data
        )


def test_plain_csv_files_are_ingested_exactly_once(spark, awkward_data, tmp_path):
    lines = read_table(spark, awkward_data, "transaction_csv")
    expected = collect_rows(
        payments.stream_csv_ingest(spark, awkward_data).drop("file_id")
    )
    for file_filter in ["file_id % 2 = 0", "file_id % 2 = 1", "false"]:
        write_csv_files(lines.filter(file_filter), tmp_path / "transaction_csv")
        for late_file in tmp_path.glob("transaction_csv/*[13579].csv"):
            backdate(late_file, 80)
        totals = payments.stream_csv_ingest(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(totals.drop("file_id"), expected)
    assert Store(spark, tmp_path / "out").read("payments").count() == sum(
        r[0] for r in expected
    )


def test_batch_lookup_avoids_shuffle_and_full_holdout_scan(spark, configure, tmp_path):
    holdout = Store(spark, tmp_path).replace("holdout", spark.range(100_000))
    configure({settings.MAX_BROADCAST_BYTES.key: "999"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = monitoring.lookup_join(spark.range(40, 45), holdout, "id")
    plan = get_physical_plan(joined_df)
    assert "GreaterThanOrEqual(id,40)" in plan and "hashpartitioning" not in plan
    assert joined_df.count() == 5


def test_running_stream_picks_up_new_files(spark, awkward_data, configure, tmp_path):
    configure({settings.TRIGGER_SECONDS.key: "1"})
    source_dir = tmp_path / "card_transactions.parquet"
    source_dir.mkdir()
    first_file, second_file, _ = sorted(Path(awkward_data, source_dir.name).iterdir())
    shutil.copy(first_file, source_dir)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            payments.stream_daily_histogram, spark, str(tmp_path), tmp_path / "out"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(shutil.copy(second_file, tmp_path / "upload")).rename(
                source_dir / second_file.name
            )
            time.sleep(1)
            query.processAllAvailable()
            histogram_df = Store(spark, tmp_path / "out").read("daily_histogram")
            assert_matches_sql(histogram_df, payments_sql.DAILY_HISTOGRAM, tmp_path)
        finally:
            query.stop()


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, tmp_path):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id < 100, nullif(id, 0), 7) AS key"
    )
    df.write.parquet(str(tmp_path / "rows.parquet"))
    deduplicated_df = drop_copies(
        stream_table(spark, str(tmp_path), "rows", "key bigint"), "key"
    )
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start(str(tmp_path / "once"))
    query.awaitTermination()

    assert spark.read.parquet(str(tmp_path / "once")).count() == 100
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_resumed_stream_reuses_stored_model(spark, small_data, tmp_path):
    initial_scores = collect_rows(
        sales.stream_plan_scoring(spark, small_data, tmp_path)
    )
    model_parts = Store(spark, tmp_path).parts("model")
    assert_same_rows(
        sales.stream_plan_scoring(spark, small_data, tmp_path), initial_scores
    )
    assert Store(spark, tmp_path).parts("model") == model_parts


def test_coefficients_are_null_while_fit_is_underdetermined(spark, tmp_path):
    (tmp_path / "advertising_csv").mkdir()
    (tmp_path / "advertising_csv" / "a.csv").write_text(
        "header\n1,1,2,3,0,9\n2,2,1,0,2,7\n"
    )
    coefficients = sales.stream_linear_refit(spark, str(tmp_path)).collect()
    assert [(row.estimate, row.n_rows) for row in coefficients] == [(None, 2)] * 5


def test_deduplication_state_is_stored_on_disk_without_changing_session_config(
    spark, small_data, tmp_path
):
    original_conf = spark.conf.getAll
    payments.stream_daily_histogram(spark, small_data, tmp_path)
    assert list(tmp_path.glob("checkpoints/*/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf

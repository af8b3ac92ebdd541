"""Inspect, validate and upsert raw CSV feeds, and export tables as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.datasets import PAYMENT_FIELDS
from tablewright.operators import feeds
from tablewright.operators.columnwise import union_with_label
from tablewright.operators.versions import merge_changes
from tablewright.session import run_concurrently
from tablewright.sources import csv, scratch
from tablewright.sources.sizing import repartition_if_small
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table

FEEDS = ("transaction_csv", "signal_csv", "advertising_csv")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column names and types from a full scan of its files."""
    tasks = {
        name: partial(
            feeds.infer_feed_types, spark, csv.feed_location(spark, data_dir, name)
        )
        for name in FEEDS
    }
    return union_with_label("feed", run_concurrently(spark, tasks))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the advertising feed, inferring the type of every column except the key."""
    location = csv.feed_location(spark, data_dir, "advertising_csv")
    return feeds.load_feed(spark, location, pinned={"campaign_id": "bigint"}).rows


def csv_validate_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the payment feed against its declared schema and return the rejected lines.

    Writes the tables ``accepted`` (typed), ``quarantine`` (raw lines with a rejection reason) and
    ``counts``. Every data line is in exactly one of the first two.
    """
    # Parse once, keeping raw text only for rejected lines; each output then reads its own columns.
    validated = scratch.stage(
        _read_payment_lines(spark, data_dir)
        .transform(feeds.validate_lines, PAYMENT_FIELDS, id_column="transaction_id")
        .withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))
    )
    quarantine_columns = ["file_id", "line_no", "reason", "column_name", "line_text"]
    count_exprs = [
        "count_if(reason IS NULL) AS n_accepted",
        "count(reason) AS n_rejected",
    ]
    outputs = {
        "accepted": lambda: validated.filter("reason IS NULL").select("record.*"),
        "quarantine": lambda: validated.filter("reason IS NOT NULL").select(
            *quarantine_columns
        ),
        "counts": lambda: validated.selectExpr(*count_exprs),
    }
    return Store(spark, output_dir).replace_all(outputs)["quarantine"]


def csv_upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's latest record for each transaction into the existing payments.

    Writes the table ``transactions`` with all columns and returns the main ones. The inputs are
    never modified, so the job is idempotent.
    """
    existing = read_table(spark, data_dir, "card_transactions")
    order_columns = ["arrived_at", "file_id", "line_no"]
    lines = csv.data_lines(_read_payment_lines(spark, data_dir))
    changes = (
        lines.filter(feeds.has_field_count(len(PAYMENT_FIELDS)))
        .transform(csv.split_fields, list(PAYMENT_FIELDS), keep=order_columns)
        .transform(feeds.with_types, PAYMENT_FIELDS)
        .filter("transaction_id IS NOT NULL")
        .selectExpr("*", "arrived_at AS received_at")
    )
    merged = merge_changes(existing, changes, "transaction_id", order_columns)
    stored = Store(spark, output_dir).replace("transactions", merged)
    measures = ["is_fraud", "amount", "distance", "v338"]
    return stored.select(
        "transaction_id", "card_id", "received_at", *measures, "origin"
    )


def csv_round_trip_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all payments to CSV files with headers, then read them back.

    The result shows what downstream consumers get: numeric precision, microseconds and line breaks
    are preserved, but empty strings become null. Each run writes a new versioned directory under
    ``payments_csv``.
    """
    payments = read_table(spark, data_dir, "card_transactions")
    export_dir = Store(spark, output_dir).next_version("payments_csv")
    csv.write_export(repartition_if_small(payments), export_dir)
    return csv.read_export(spark, export_dir, payments.schema)


def _read_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.read_lines(spark, csv.feed_location(spark, data_dir, "transaction_csv"))

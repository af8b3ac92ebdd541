"""Streaming jobs that ingest and profile payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.datasets import (
    BIN_EDGES_0_TO_100,
    PAYMENT_FIELDS,
    PAYMENT_NUMERIC_COLUMNS,
)
from tablewright.functions import statistics
from tablewright.functions.numeric import edge_bin, finite_or_null
from tablewright.operators.columnwise import stack
from tablewright.operators.feeds import stream_feed
from tablewright.sources import local
from tablewright.sources.csv import feed_location
from tablewright.sources.store import Store
from tablewright.sources.tables import stream_table
from tablewright.streaming.copies import drop_copies
from tablewright.streaming.runner import materialize_aggregate, run_stream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming payment file to a typed table exactly once and return per-file totals.

    Writes to the ``payments`` table. Spark's file sink records each committed batch's files in
    the table's metadata log, so readers never see output from a failed batch.
    """
    store = Store(spark, output_dir)
    table_path = store.location("payments")
    stream_df = stream_feed(
        spark, feed_location(spark, data_dir, "transaction_csv"), PAYMENT_FIELDS
    )
    run_stream(
        stream_df.writeStream.format("parquet").option("path", table_path),
        store,
        "payments",
    )

    agg_exprs = {
        "n_rows": "count(*)",
        "n_ids": "count(DISTINCT transaction_id)",
        "n_amounts": f"count({finite_or_null('amount')})",
        "amount_sum": f"sum({finite_or_null('amount')})",
    }
    ingested_df = spark.read.schema(stream_df.schema).parquet(table_path)
    return ingested_df.groupBy("file_id").agg(*statistics.build_agg_columns(agg_exprs))


def stream_running_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain numeric column statistics for deduplicated payments in the ``profile`` table."""
    schema = ", ".join(
        [
            "transaction_id bigint",
            *(f"{name} double" for name in PAYMENT_NUMERIC_COLUMNS),
        ]
    )
    payments_df = (
        stream_table(spark, data_dir, "card_transactions", schema)
        .selectExpr(
            "transaction_id",
            *(f"{finite_or_null(name)} AS {name}" for name in PAYMENT_NUMERIC_COLUMNS),
        )
        .transform(drop_copies, "transaction_id")
    )
    profile_df = (
        stack(payments_df, PAYMENT_NUMERIC_COLUMNS)
        .filter("value IS NOT NULL")
        .groupBy("position")
        .agg(
            *statistics.build_agg_columns(
                statistics.summary("value") | statistics.shape("value")
            )
        )
    )

    def include_all_columns(stats_df: DataFrame) -> DataFrame:
        names_df = local.from_rows(
            spark, enumerate(PAYMENT_NUMERIC_COLUMNS), ["position", "column_name"]
        )
        return (
            names_df.join(stats_df, "position", "left")
            .drop("position")
            .fillna({"n_values": 0})
        )

    store = Store(spark, output_dir)
    return materialize_aggregate(
        profile_df, store, "profile", finish=include_all_columns, large_state=True
    )


def stream_daily_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ``daily_histogram`` table of amounts, counting late payments by event date.

    Bins 0 to 19 cover 0 to 100 in steps of 5. Bin -1 holds refunds and bin 20 amounts over 100.
    """
    schema = "transaction_id bigint, occurred_at timestamp_ntz, amount double"
    histogram_df = (
        stream_table(spark, data_dir, "card_transactions", schema)
        .selectExpr(
            "transaction_id",
            "CAST(occurred_at AS date) AS payment_day",
            f"{edge_bin('amount', BIN_EDGES_0_TO_100)} AS bin",
        )
        .dropna()
        .transform(drop_copies, "transaction_id")
        .groupBy("payment_day", "bin")
        .agg(F.count("*").alias("n_payments"))
    )
    return materialize_aggregate(
        histogram_df, Store(spark, output_dir), "daily_histogram", large_state=True
    )

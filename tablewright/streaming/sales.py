"""Streaming jobs that refit, apply and monitor the sales model."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.datasets import (
    ADVERTISING_FIELDS,
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
)
from tablewright.models import evaluation
from tablewright.models.least_squares import solve
from tablewright.models.linear import LinearModel
from tablewright.operators.feeds import prevent_filter_pushdown, stream_feed
from tablewright.operators.moments import Moments, moments_per_group
from tablewright.plans.campaigns import fit_sales_model, split_campaigns
from tablewright.sources import local
from tablewright.sources.csv import feed_location
from tablewright.sources.store import Store
from tablewright.sources.tables import stream_table
from tablewright.streaming import monitoring
from tablewright.streaming.runner import materialize_aggregate, run_stream


def stream_linear_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the least-squares fit of all advertising records in the ``coefficients`` table.

    The streaming state is a single row of moments, so processed files are never reread.
    """

    def compute_coefficients(batch_df: DataFrame) -> DataFrame:
        rows = batch_df.collect()
        moments = (
            Moments.from_row(rows[0]) if rows else Moments.empty(len(SALES_COLUMNS))
        )
        solution = solve(moments)
        estimate_expr = "estimate" if solution.unique else "double(NULL) AS estimate"
        terms_df = LinearModel(SALES_FEATURES, solution.estimates).to_table(spark)
        return terms_df.selectExpr("term", estimate_expr, f"{moments.n}L AS n_rows")

    feed_path = feed_location(spark, data_dir, "advertising_csv")
    advertising_df = stream_feed(spark, feed_path, ADVERTISING_FIELDS).select(
        *SALES_COLUMNS
    )
    moments_df = moments_per_group(
        prevent_filter_pushdown(advertising_df), SALES_COLUMNS
    )
    return materialize_aggregate(
        moments_df,
        Store(spark, output_dir),
        "coefficients",
        finish=compute_coefficients,
    )


def stream_plan_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert predicted sales for each plan's highest revision into the ``plan_scores`` table.

    The first run fits the model and saves it to the ``model`` table; later runs reuse it.
    """
    store = Store(spark, output_dir)

    def train_model() -> DataFrame:
        train_df, _ = split_campaigns(spark, data_dir)
        return fit_sales_model(train_df).to_table(spark)

    model = LinearModel.from_table(store.read_or_create("model", train_model))
    revision_schema = "plan_id bigint, revision int, submitted_at timestamp_ntz"
    budget_schema = "tv double, radio double, newspaper double, promo_tier int"
    plans_df = stream_table(
        spark, data_dir, "ad_plans", f"{revision_schema}, {budget_schema}"
    )
    scored_df = model.transform(plans_df).drop(*SALES_FEATURES)

    def upsert_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        store.upsert("plan_scores", batch_df, key="plan_id", order=["revision"])

    if not store.parts("plan_scores"):
        upsert_batch(local.from_rows(spark, [], scored_df.schema))
    run_stream(scored_df.writeStream.foreachBatch(upsert_batch), store, "plan_scores")
    return store.read("plan_scores")


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``monthly_error`` table for held-out campaigns as their briefs arrive.

    The first run fits the model and saves its errors to ``holdout``, sorted by the join key;
    later runs reuse them. Metrics are derived from running sums stored in ``monthly_sums``.
    """
    store = Store(spark, output_dir)

    def compute_holdout_errors() -> DataFrame:
        train_df, test_df = split_campaigns(spark, data_dir)
        errors_df = evaluation.score(
            fit_sales_model(train_df), test_df, SALES_LABEL, keep=["campaign_id"]
        )
        return errors_df.orderBy("campaign_id")

    holdout_df = store.read_or_create("holdout", compute_holdout_errors)
    schema = "campaign_id bigint, closed_at timestamp_ntz"
    closed_df = (
        stream_table(spark, data_dir, "campaign_briefs", schema)
        .filter("closed_at IS NOT NULL")
        .selectExpr(
            "campaign_id", "trunc(CAST(closed_at AS date), 'month') AS closed_month"
        )
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = monitoring.lookup_join(batch_df, holdout_df, "campaign_id")
        sums_df = monitoring.update_error_sums(
            store, "monthly_sums", scored_df, "closed_month", batch_id
        )
        store.replace(
            "monthly_error", monitoring.accuracy_from_sums(sums_df, "closed_month")
        )

    if not store.parts("monthly_error"):
        update_metrics(local.from_rows(spark, [], closed_df.schema), batch_id=-1)
    run_stream(
        closed_df.writeStream.foreachBatch(update_metrics), store, "monthly_sums"
    )
    return store.read("monthly_error")

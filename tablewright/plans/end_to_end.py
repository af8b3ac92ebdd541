"""End-to-end jobs that turn a raw CSV feed or a typed table into stored tables and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.datasets import (
    ADVERTISING_FIELDS,
    BIN_EDGES_0_TO_100,
    SELECTED_SIGNAL_COLUMNS,
    PAYMENT_FIELDS,
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
    SIGNAL_PREFIX,
    SIGNAL_COLUMNS,
)
from tablewright.features import encoding, vectors
from tablewright.functions.numeric import all_finite
from tablewright.models import evaluation
from tablewright.models.linear import fit_linear
from tablewright.operators import (
    correlation,
    distributions,
    feeds,
    profile,
    sampling,
    wrangle,
)
from tablewright.operators.columnwise import (
    columns_containing,
    union_all,
    union_with_label,
)
from tablewright.operators.moments import table_moments
from tablewright.plans.assessment import assess_linear, assess_trees
from tablewright.plans.campaigns import (
    PENALTIES,
    TREE_LEARNERS,
    read_campaigns_with_briefs,
    fit_pipelines,
)
from tablewright.session import run_concurrently
from tablewright.sources import scratch
from tablewright.sources.csv import feed_location
from tablewright.sources.store import Store

PREVIEW_ROWS = 5


def transaction_wrangle_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payment feed, zero-fill missing numeric values, and add each row's share of v338.

    Writes the tables ``payments`` (returned), ``column_types`` and ``preview``. The share is
    computed before filling, so it is null rather than zero when v338 is missing.
    """
    # Upstream sources send text such as "unknown" in these two fields; use strings to preserve it.
    column_types = PAYMENT_FIELDS | {"billing_zone": "string", "distance": "string"}
    feed = feeds.load_feed(
        spark, feed_location(spark, data_dir, "transaction_csv"), column_types
    )
    cleaned = (
        wrangle.with_share_of_total(feed.rows, "v338")
        .drop("v338_total")
        .transform(wrangle.fill_numeric, columns=feed.rows.columns)
    )
    store = Store(spark, output_dir)
    payments = store.replace("payments", cleaned)
    store.replace_all(
        {
            "column_types": lambda: feed.types,
            "preview": lambda: payments.limit(PREVIEW_ROWS),
        }
    )
    return payments


def signal_exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and profile the wide account feed, returning one row per column and statistic.

    Computes summary statistics for all signals, exact percentiles and correlations (pairwise and
    with the target) for the first six, and skewness and kurtosis for the first. Writes the typed
    table ``accounts`` and one table per report, including histogram counts for charts.
    """
    column_types = dict.fromkeys(["target", *SIGNAL_COLUMNS], "double")
    feed = feeds.load_feed(
        spark, feed_location(spark, data_dir, "signal_csv"), column_types
    )
    store = Store(spark, output_dir)
    # Materialise the feed so that reports avoid reparsing the CSV and benefit from column pruning.
    accounts = store.replace("accounts", feed.rows)

    summary_cols = ["target", *columns_containing(accounts, SIGNAL_PREFIX)]
    plot_cols = ["target", *SELECTED_SIGNAL_COLUMNS]
    reports = store.replace_all(
        {
            "summary": lambda: profile.summary_rows(accounts, summary_cols),
            "percentiles": lambda: profile.percentile_table(
                accounts, SELECTED_SIGNAL_COLUMNS, profile.QUARTILES_AND_DECILES
            ),
            "shape": lambda: profile.shape(accounts, SELECTED_SIGNAL_COLUMNS[:1]),
            "correlations": lambda: correlation.correlations(accounts, plot_cols),
            "pair_counts": lambda: distributions.pair_counts(accounts, plot_cols),
            "histogram": lambda: distributions.histogram(
                accounts, "var_108", BIN_EDGES_0_TO_100
            ),
            "low_var_100": lambda: wrangle.filter_below(accounts, "var_100", 14.0),
            "column_types": lambda: feed.types,
        }
    )
    statistics = [
        reports["summary"],
        reports["percentiles"].selectExpr("column_name", "concat(pct, '%')", "value"),
        reports["shape"].unpivot(
            "column_name", ["skewness", "kurtosis"], "statistic", "value"
        ),
        reports["correlations"].selectExpr(
            "column_a", "concat('corr:', column_b)", "correlation"
        ),
    ]
    return union_all(df.toDF("column_name", "statistic", "value") for df in statistics)


def advertising_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and profile the advertising feed, fit five sales models and compare their R2.

    Writes the valid rows as ``campaigns``, the tables ``column_types``, ``profile``,
    ``correlations``, ``pair_counts`` and ``comparison`` (returned), and a directory of predictions
    and reports for each model. All models use the same train/test split.
    """
    location = feed_location(spark, data_dir, "advertising_csv")
    feed = feeds.load_feed(spark, location, ADVERTISING_FIELDS)
    store = Store(spark, output_dir)
    is_valid = f"campaign_id IS NOT NULL AND {all_finite(SALES_COLUMNS)}"
    campaigns = store.replace(
        "campaigns", feeds.prevent_filter_pushdown(feed.rows).filter(is_valid)
    )

    profiling_reports = {
        "column_types": lambda: feed.types,
        "profile": lambda: profile.summary_table(campaigns, SALES_COLUMNS),
        "correlations": lambda: correlation.correlations(campaigns, SALES_COLUMNS),
        "pair_counts": lambda: distributions.pair_counts(campaigns, SALES_COLUMNS),
    }
    comparison_report = {"comparison": lambda: _compare_models(store, campaigns)}
    return store.replace_all(comparison_report | profiling_reports)["comparison"]


def model_chain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode campaigns with briefs as feature vectors, fit five pipelines and score the holdout.

    Encoders, indexer and models are fitted on the training set only; if it is empty, no rows are
    scored. Writes the table ``comparison`` with each model's holdout R2, and a directory per model
    with its predictions, diagnostics, and coefficients or tree summaries.
    """
    train, test = _campaign_examples(spark, data_dir)
    pipelines = fit_pipelines(train)
    store = Store(spark, output_dir)
    holdout = test.limit(0) if train.isEmpty() else test

    def score_and_assess(name: str) -> dict[str, DataFrame]:
        assess = assess_linear if name in PENALTIES else assess_trees
        scored = evaluation.score(
            pipelines[name], holdout, "label", keep=["campaign_id"]
        )
        return assess(store.section(name), pipelines[name].stages[-1].fitted, scored)

    reports = run_concurrently(
        spark, {name: partial(score_and_assess, name) for name in pipelines}
    )

    def union_across_models(table: str) -> DataFrame:
        return union_with_label(
            "model", {name: tables[table] for name, tables in reports.items()}
        )

    store.replace(
        "comparison",
        union_across_models("holdout_accuracy").select("model", "n_test", "r2"),
    )
    return union_across_models("predictions").select(
        "model", "campaign_id", "label", "prediction"
    )


def _campaign_examples(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build the training and holdout sets, joining and encoding once for all models."""
    categorical_cols = ["objective", "ad_format"]
    campaigns = read_campaigns_with_briefs(
        spark, data_dir, categorical_cols, SALES_FEATURES
    )
    train, test = sampling.split(
        scratch.stage(campaigns.dropna(subset=categorical_cols)), "campaign_id"
    )
    encoder = encoding.build_encoding_pipeline(categorical_cols, SALES_FEATURES).fit(
        train
    )
    columns = ["campaign_id", "features", f"{SALES_LABEL} AS label"]
    encoded_splits = (
        encoder.transform(df).selectExpr(*columns) for df in (train, test)
    )
    return [
        scratch.stage(vectors.convert_features_to_arrays(df)) for df in encoded_splits
    ]


def _compare_models(store: Store, campaigns: DataFrame) -> DataFrame:
    train, test = sampling.split(campaigns, "campaign_id")
    moments = table_moments(train, SALES_COLUMNS)

    def fit_and_assess(name: str) -> DataFrame:
        if name in PENALTIES:
            model = fit_linear(
                train, SALES_FEATURES, SALES_LABEL, PENALTIES[name], moments
            )
            assess = assess_linear
        else:
            model = TREE_LEARNERS[name](train, SALES_FEATURES, SALES_LABEL)
            assess = assess_trees
        scored = evaluation.score(model, test, SALES_LABEL, keep=["campaign_id"])
        return assess(store.section(name), model, scored)["holdout_accuracy"]

    tasks = {
        name: partial(fit_and_assess, name) for name in (*PENALTIES, *TREE_LEARNERS)
    }
    metrics = union_with_label("model", run_concurrently(store.spark, tasks))
    return metrics.selectExpr("model", f"{moments.n}L AS n_train", "n_test", "r2")

"""Fit, evaluate and apply linear models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablewright.datasets import (
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
    SIGNAL_COLUMNS,
    SPEND_COLUMNS,
)
from tablewright.functions.literals import array
from tablewright.functions.numeric import double_array
from tablewright.models import evaluation
from tablewright.models.categorical import fit_categorical
from tablewright.models.effects import fit_effects
from tablewright.models.linear import (
    LinearFit,
    LinearModel,
    fit_linear,
    fit_per_group,
    sum_errors,
    sum_errors_per_group,
)
from tablewright.operators import sampling
from tablewright.operators.joins import join
from tablewright.operators.moments import Moments, moments_per_group, table_moments
from tablewright.plans.assessment import assess_linear
from tablewright.plans.campaigns import (
    GLM_PENALTY,
    PENALTIES,
    read_campaigns_with_briefs,
    read_complete_campaigns,
    fit_sales_model,
    split_campaigns,
)
from tablewright.sources import local, scratch
from tablewright.sources.sizing import repartition_if_small
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table

MIN_CAMPAIGNS_PER_MARKET = 10
REPEATED_SEEDS = range(1, 11)
SWEPT_PENALTIES = (0.0, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)


def linear_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares sales model, write its reports, and return the holdout predictions."""
    return _run_linear_job(spark, data_dir, output_dir, penalty=0.0)


def glm_gaussian_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an L2-penalised Gaussian GLM of sales, write its reports, and score the holdout.

    Returns an empty DataFrame if there are no training campaigns to fit the model on.
    """
    return _run_linear_job(spark, data_dir, output_dir, GLM_PENALTY).filter(
        "prediction IS NOT NULL"
    )


def linear_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares sales coefficients with standard errors and significance."""
    train, _ = split_campaigns(spark, data_dir)
    return fit_sales_model(train).coefficient_table(spark)


def glm_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalised sales coefficients with standard errors and significance."""
    train, _ = split_campaigns(spark, data_dir)
    return fit_sales_model(train, GLM_PENALTY).coefficient_table(spark)


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares model's goodness-of-fit metrics on the training set."""
    train, _ = split_campaigns(spark, data_dir)
    return fit_sales_model(train).training_metrics(spark)


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unpenalised and penalised models on the holdout set."""
    train, test = split_campaigns(spark, data_dir)
    errors = sum_errors(test, SALES_LABEL, _fit_per_penalty(train, PENALTIES.values()))
    rows = [
        (name, err.n, err.sse, err.sst, err.r2) for name, err in zip(PENALTIES, errors)
    ]
    return local.from_rows(
        spark, rows, "model string, n_test bigint, sse double, sst double, r2 double"
    )


def repeated_holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout R2 for ten random splits in two scans, to show its sampling variability."""
    train_predicates = {
        seed: sampling.is_training("campaign_id", seed=seed) for seed in REPEATED_SEEDS
    }
    assignments = array(
        f"struct({seed}, {predicate})" for seed, predicate in train_predicates.items()
    )
    campaigns = repartition_if_small(read_complete_campaigns(spark, data_dir))
    splits = campaigns.selectExpr(
        *SALES_COLUMNS, f"inline({assignments}) AS (seed, trains)"
    )
    moment_rows = moments_per_group(
        splits.filter("trains"), SALES_COLUMNS, ["seed"]
    ).collect()
    moments_by_seed = dict.fromkeys(REPEATED_SEEDS, Moments.empty(len(SALES_COLUMNS)))
    moments_by_seed |= {row.seed: Moments.from_row(row) for row in moment_rows}
    fits = {
        seed: [
            fit_linear(
                splits.filter(f"trains AND seed = {seed}"),
                SALES_FEATURES,
                SALES_LABEL,
                0,
                moments,
            )
        ]
        for seed, moments in moments_by_seed.items()
    }
    errors = sum_errors_per_group(
        splits.filter("NOT trains"), SALES_LABEL, fits, group="seed"
    )
    rows = [
        (seed, moments_by_seed[seed].n, err.n, err.r2)
        for seed, (err,) in errors.items()
    ]
    return local.from_rows(
        spark, rows, "split_seed int, n_train bigint, n_test bigint, r2 double"
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout R2 for a grid of L2 penalties in two scans, for tuning."""
    train, _ = split_campaigns(spark, data_dir)
    fits = _fit_per_penalty(train, SWEPT_PENALTIES)
    train_flag = f"int({sampling.is_training('campaign_id')})"
    campaigns = read_complete_campaigns(spark, data_dir)
    errors = sum_errors_per_group(
        campaigns, SALES_LABEL, {1: fits, 0: fits}, group=train_flag
    )
    rows = [
        (p, train_err.r2, test_err.r2)
        for p, train_err, test_err in zip(SWEPT_PENALTIES, errors[1], errors[0])
    ]
    return local.from_rows(
        spark, rows, "penalty double, train_r2 double, test_r2 double"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned counts for plotting actual against predicted sales on the holdout set."""
    return evaluation.compute_prediction_grid(_score_holdout(spark, data_dir))


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier count of the least-squares model's holdout errors."""
    return evaluation.error_box(
        scratch.stage(_score_holdout(spark, data_dir).select("error"))
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error by area and objective to reveal over- and underprediction."""
    briefs = read_table(spark, data_dir, "campaign_briefs")
    areas = read_table(spark, data_dir, "markets").select("market_id", "area")
    segments = join(
        briefs.select("campaign_id", "market_id", "objective"),
        areas,
        "market_id",
        "left",
    )
    scored = _score_holdout(spark, data_dir).join(segments, "campaign_id", "left")
    return evaluation.compute_regression_metrics(scored, by=["area", "objective"]).drop(
        "r2"
    )


def regression_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model of sales on spend for each market with enough campaigns."""
    campaigns = read_campaigns_with_briefs(spark, data_dir, ["market_id"])
    fits = fit_per_group(
        campaigns, SPEND_COLUMNS, SALES_LABEL, ["market_id"], MIN_CAMPAIGNS_PER_MARKET
    )
    markets = read_table(spark, data_dir, "markets").select("market_id", "market_name")
    return markets.join(fits, "market_id", "left").fillna({"n_rows": 0})


def wide_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised GLM of the target on all 200 account signals and return its coefficients."""
    train, _ = sampling.split(
        read_table(spark, data_dir, "account_signals"), "account_id"
    )
    fit = fit_linear(train, SIGNAL_COLUMNS, "target", GLM_PENALTY)
    return fit.to_table(spark).selectExpr(
        "term", "estimate", f"{fit.n_train}L AS n_train"
    )


def encoded_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout sales from spend, duration and categorical objective and format effects."""
    categorical_cols = ["objective", "ad_format"]
    numeric_cols = [*SPEND_COLUMNS, "run_weeks"]
    campaigns = read_campaigns_with_briefs(
        spark, data_dir, [*categorical_cols, "run_weeks"]
    ).dropna()
    train, test = sampling.split(campaigns, "campaign_id")
    model = fit_categorical(
        scratch.stage(train), categorical_cols, numeric_cols, SALES_LABEL
    )
    return evaluation.score(model, test, SALES_LABEL, keep=["campaign_id"])


def many_category_glm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout sales from spend and a penalised effect for each of thousands of agencies.

    Writes the table ``convergence``, with the iteration count and whether the fit converged.
    """
    campaigns = read_campaigns_with_briefs(spark, data_dir, ["agency"]).filter(
        "agency IS NOT NULL"
    )
    train, test = sampling.split(campaigns, "campaign_id")
    model = fit_effects(train, "agency", SPEND_COLUMNS, SALES_LABEL, GLM_PENALTY)
    Store(spark, output_dir).replace("convergence", model.convergence(spark))
    return evaluation.score(model, test, SALES_LABEL, keep=["campaign_id"]).drop(
        "error"
    )


def score_plans_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the sales model, then predict sales for every planned budget.

    Writes the tables ``model`` and ``scored_plans``.
    """
    store = Store(spark, output_dir)
    train, _ = split_campaigns(spark, data_dir)
    model_table = store.replace("model", fit_sales_model(train).to_table(spark))

    key_cols = ["plan_id", "revision"]
    scored = LinearModel.from_table(model_table).transform(
        read_table(spark, data_dir, "ad_plans")
    )
    deduplicated = scored.select(*key_cols, "prediction").dropDuplicates(key_cols)
    return store.replace("scored_plans", deduplicated)


def _run_linear_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, penalty: float
) -> DataFrame:
    train, test = split_campaigns(spark, data_dir)
    test = test.selectExpr("*", f"{double_array(SALES_FEATURES)} AS features")
    fit = fit_sales_model(train, penalty)
    scored = evaluation.score(fit, test, SALES_LABEL, keep=["campaign_id", "features"])
    return assess_linear(Store(spark, output_dir), fit, scored)["predictions"]


def _fit_per_penalty(train: DataFrame, penalties: Iterable[float]) -> list[LinearFit]:
    moments = table_moments(train, SALES_COLUMNS)
    return [
        fit_linear(train, SALES_FEATURES, SALES_LABEL, penalty, moments)
        for penalty in penalties
    ]


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_campaigns(spark, data_dir)
    return evaluation.score(
        fit_sales_model(train), test, SALES_LABEL, keep=["campaign_id"]
    )

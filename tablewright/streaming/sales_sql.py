"""DuckDB reference queries for the ``sales`` streams' results after all input is processed."""

from tablewright.datasets import ADVERTISING_FIELDS, SALES_COLUMNS
from tablewright.plans.linear_models_sql import (
    LEAST_SQUARES,
    PLAN_PREDICTION,
    PLANS_WITH_MODEL,
    R2,
)
from tablewright.plans.shared_sql import all_finite, linear_fits, typed_feed

_ALL_LINES = f"""(
    SELECT *, 'all' AS fit, 0 AS penalty, true AS trains
    FROM {typed_feed("advertising_csv", ADVERTISING_FIELDS)} WHERE {all_finite(SALES_COLUMNS)})"""

FEED_COEFFICIENTS = f"""{linear_fits(_ALL_LINES)}
    SELECT term, estimate, (SELECT count(*) FROM examples) AS n_rows FROM terms"""

LATEST_PLAN_SCORES = f"""{LEAST_SQUARES}
    SELECT plan_id, revision, submitted_at, {PLAN_PREDICTION} AS prediction
    FROM {PLANS_WITH_MODEL}
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY revision DESC) = 1"""

MONTHLY_ERROR = f"""{LEAST_SQUARES}
    SELECT date_trunc('month', closed_at)::DATE AS closed_month, count(*) AS n_test,
        avg(error) AS mean_error, sqrt(avg(error ** 2)) AS rmse, {R2} AS r2
    FROM scored JOIN campaign_briefs USING (campaign_id)
    WHERE NOT trains AND closed_at IS NOT NULL GROUP BY closed_month"""

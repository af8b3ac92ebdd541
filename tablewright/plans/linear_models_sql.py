"""DuckDB reference queries for the ``linear_models`` plans."""

from tablewright.datasets import (
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
    SPEND_COLUMNS,
)
from tablewright.plans.linear_models import SWEPT_PENALTIES
from tablewright.plans.shared_sql import (
    all_finite,
    double_list,
    linear_fits,
    sales_fits,
    equal_width_bin,
    is_training,
)

LEAST_SQUARES = sales_fits({"linear": 0})
R2 = "if(min(label) < max(label), 1 - avg(error ** 2) / var_pop(label), NULL)"

_HOLDOUT = f"""
    SELECT campaign_id, {double_list(SALES_FEATURES)} AS features, label, prediction, error
    FROM scored WHERE NOT trains"""

LINEAR_PREDICTIONS = LEAST_SQUARES + _HOLDOUT

PENALISED_PREDICTIONS = sales_fits({"glm": 0.3}) + _HOLDOUT

TRAINING_METRICS = f"""{LEAST_SQUARES}
    SELECT count(*) AS n_train, avg(error ** 2) AS mse, sqrt(mse) AS rmse, {R2} AS r2,
        0 AS iterations
    FROM scored WHERE trains"""

HOLDOUT_R2 = f"""{sales_fits({"linear": 0, "glm": 0.3})}
    SELECT fit AS model, count(*) AS n_test, sum(error ** 2) AS sse,
        count(*) * var_pop(label) AS sst, {R2} AS r2
    FROM scored WHERE NOT trains GROUP BY fit"""

_TEN_SPLITS = f"""(
    SELECT *, 0 AS penalty, {is_training("campaign_id", seed="fit")} AS trains
    FROM ad_campaigns, generate_series(1, 10) seeds(fit) WHERE {all_finite(SALES_COLUMNS)})"""

R2_PER_SPLIT = f"""{linear_fits(_TEN_SPLITS)}
    SELECT fit::INT AS split_seed, n_train, count(*) AS n_test, {R2} AS r2
    FROM (SELECT *, count(*) FILTER (trains) OVER (PARTITION BY fit) AS n_train FROM scored)
    WHERE NOT trains GROUP BY fit, n_train"""

R2_PER_PENALTY = f"""{sales_fits({str(penalty): penalty for penalty in SWEPT_PENALTIES})}
    SELECT penalty, max(r2) FILTER (trains) AS train_r2, max(r2) FILTER (NOT trains) AS test_r2
    FROM (SELECT penalty, trains, {R2} AS r2 FROM scored GROUP BY penalty, trains)
    GROUP BY penalty"""

PREDICTION_GRID = f"""{LEAST_SQUARES}
    SELECT label_bin, prediction_bin, count(*) AS n_rows,
        avg(label) AS mean_label, avg(prediction) AS mean_prediction
    FROM (
        SELECT *, {equal_width_bin("label")} AS label_bin, {equal_width_bin("prediction")} AS prediction_bin
        FROM scored WHERE NOT trains)
    GROUP BY label_bin, prediction_bin"""

ERROR_BOX_STATS = f"""{LEAST_SQUARES},
    errors AS (SELECT error FROM scored WHERE NOT trains),
    box AS (
        SELECT quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median,
            quantile_cont(error, 0.75) AS q3
        FROM errors)
    SELECT count(*) AS n_test, q1, median, q3, min(error) FILTER (inside) AS lower_whisker,
        max(error) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, error BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM errors, box)
    GROUP BY q1, median, q3"""

ERROR_PER_SEGMENT = f"""{LEAST_SQUARES}
    SELECT area, objective, count(*) AS n_test, avg(error) AS mean_error,
        sqrt(avg(error ** 2)) AS rmse
    FROM scored LEFT JOIN campaign_briefs USING (campaign_id) LEFT JOIN markets USING (market_id)
    WHERE NOT trains GROUP BY area, objective"""

_CAMPAIGNS_BY_MARKET = f"""(
    SELECT *, market_id AS fit, 0 AS penalty, true AS trains
    FROM ad_campaigns JOIN campaign_briefs USING (campaign_id)
    WHERE {all_finite([*SPEND_COLUMNS, SALES_LABEL])})"""

FITS_PER_MARKET = f"""{linear_fits(_CAMPAIGNS_BY_MARKET, SPEND_COLUMNS)},
    sizes AS (SELECT market_id, count(*) AS n FROM examples GROUP BY market_id),
    fits AS (
        SELECT market_id, any_value(estimates) AS b, {R2} AS r2
        FROM scored GROUP BY market_id HAVING count(*) >= 10)
    SELECT market_id, market_name, coalesce(n, 0) AS n_rows, b[1] AS coef_tv, b[2] AS coef_radio,
        b[3] AS coef_newspaper, b[4] AS intercept, r2
    FROM markets LEFT JOIN sizes USING (market_id) LEFT JOIN fits USING (market_id)"""

PLAN_PREDICTION = f"""if({all_finite(SALES_FEATURES)},
    b[1] * tv + b[2] * radio + b[3] * newspaper + b[4] * promo_tier + b[5], NULL)"""

PLANS_WITH_MODEL = (
    "ad_plans, (SELECT list(estimate ORDER BY term_position) AS b FROM terms)"
)

SCORED_PLANS = f"""{LEAST_SQUARES}
    SELECT DISTINCT plan_id, revision, {PLAN_PREDICTION} AS prediction FROM {PLANS_WITH_MODEL}"""

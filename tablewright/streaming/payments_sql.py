"""DuckDB reference queries for the ``payments`` streams' results after all input is processed."""

from tablewright.datasets import PAYMENT_FIELDS, PAYMENT_NUMERIC_COLUMNS
from tablewright.plans.profiling_sql import shape_statistics
from tablewright.plans.shared_sql import finite_or_null, unpivot, typed_feed

_DEDUPLICATED_PAYMENTS = (
    "(SELECT DISTINCT ON (transaction_id) * FROM card_transactions)"
)
_DEDUPLICATED_MEASURES = unpivot(_DEDUPLICATED_PAYMENTS, PAYMENT_NUMERIC_COLUMNS)

TOTALS_PER_FILE = f"""
    SELECT file_id, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
        count({finite_or_null("amount")}) AS n_amounts, sum({finite_or_null("amount")}) AS amount_sum
    FROM {typed_feed("transaction_csv", PAYMENT_FIELDS)} GROUP BY file_id"""

PAYMENT_PROFILE = f"""
    SELECT column_name, n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min_value, max(x) AS max_value, skewness, kurtosis
    FROM {_DEDUPLICATED_MEASURES} JOIN ({shape_statistics(_DEDUPLICATED_MEASURES)}) USING (column_name)
    GROUP BY ALL"""

DAILY_HISTOGRAM = f"""
    SELECT occurred_at::DATE AS payment_day,
        CASE WHEN amount < 0 THEN -1 WHEN amount > 100 THEN 20
            ELSE least(19, floor(amount / 5))::INT END AS bin,
        count(*) AS n_payments
    FROM {_DEDUPLICATED_PAYMENTS} WHERE occurred_at IS NOT NULL AND isfinite(amount) GROUP BY ALL"""

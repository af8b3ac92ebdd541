"""DuckDB SQL equivalents of the ``wrangling`` plans."""

from tablewright.datasets import PAYMENT_NUMERIC_COLUMNS, SPEND_COLUMNS
from tablewright.plans.shared_sql import all_finite, finite_or_null, unpivot

LOW_SIGNALS = (
    "SELECT account_id, COLUMNS('var_') FROM account_signals WHERE var_100 < 14"
)

RENAMED_CAMPAIGNS = """
    SELECT campaign_id AS id, tv AS b, radio AS a, newspaper AS paper, sales FROM ad_campaigns"""

SALES_PER_SPEND = f"""
    SELECT * REPLACE (promo_tier::DOUBLE AS promo_tier),
        CASE WHEN {all_finite(SPEND_COLUMNS)} THEN tv + radio + newspaper END AS total_spend,
        {finite_or_null("sales")} / nullif({finite_or_null("total_spend")}, 0) AS sales_per_spend
    FROM ad_campaigns"""

_FILL_EXPRS = [
    f"coalesce({name}, 0) AS {name}" for name in ("card_id", "is_fraud", "billing_zone")
] + [
    f"CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}"
    for name in PAYMENT_NUMERIC_COLUMNS
]

FILLED_PAYMENTS = f"SELECT * REPLACE ({', '.join(_FILL_EXPRS)}) FROM card_transactions"

# Cast through VARCHAR so that rounding ties are determined on the shortest decimal representation.
_ROUND_TO_CENTS = """coalesce(
    round_even((try_cast({0}::VARCHAR AS DECIMAL(35, 20)) * 100)::VARCHAR::DOUBLE, 0) / 100,
    {0}) AS {0}"""

ROUNDED_PAYMENTS = f"""
    SELECT transaction_id, product_code, {", ".join(map(_ROUND_TO_CENTS.format, PAYMENT_NUMERIC_COLUMNS))}
    FROM card_transactions"""

PRODUCT_ZONES = """
    SELECT transaction_id, product_code, billing_zone, product_code || billing_zone AS product_zone
    FROM card_transactions"""

MEASURE_TOTALS = f"""
    SELECT column_name, count(x) AS n_values, sum(x) AS total
    FROM {unpivot("card_transactions", PAYMENT_NUMERIC_COLUMNS)} GROUP BY column_name"""

PAYMENT_SHARES = f"""
    SELECT transaction_id, card_id, sum(x) OVER () AS v338_total,
        x / nullif(v338_total, 0) AS v338_norm,
        CASE WHEN card_id IS NOT NULL
            THEN x / nullif(sum(x) OVER (PARTITION BY card_id), 0) END AS card_share
    FROM (SELECT *, {finite_or_null("v338")} AS x FROM card_transactions)"""

CAMPAIGNS_AND_PLANS = (
    "SELECT * FROM ad_campaigns UNION ALL BY NAME SELECT * FROM ad_plans"
)

PAYMENTS_BY_AMOUNT = """
    SELECT row_number() OVER (ORDER BY amount NULLS FIRST, transaction_id) AS sort_position,
        transaction_id, amount
    FROM card_transactions"""

PAYMENTS_BY_DOMAIN = """
    SELECT row_number() OVER (ORDER BY email_domain DESC NULLS LAST, transaction_id)
        AS sort_position, transaction_id, email_domain
    FROM card_transactions"""

LARGEST_PAYMENTS = """
    SELECT (row_number() OVER (ORDER BY amount DESC, transaction_id))::INT AS sort_position,
        transaction_id, card_id, product_code, amount
    FROM card_transactions WHERE isfinite(amount) QUALIFY sort_position <= 20"""

"""DuckDB reference queries for the ``preparing`` plans."""

from tablewright.datasets import (
    SALES_LABEL,
    SALES_COLUMNS,
    SALES_FEATURES,
    SIGNAL_COLUMNS,
    SPEND_COLUMNS,
)
from tablewright.plans.shared_sql import all_finite, double_list, unpivot, is_training


def _vocabulary(table: str, column: str) -> str:
    """Build a subquery of categories with their index (``_indexed``) and total (``_count``)."""
    return f"""(
        SELECT {column}, count(*) OVER () AS {column}_count,
            (row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1)::INT
                AS {column}_indexed
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""


def _one_hot_expr(column: str, size_expr: str | None = None) -> str:
    size_expr = size_expr or f"{column}_count - 1"
    return f"list_transform(range({size_expr}), lambda slot: if(slot = {column}_indexed, 1e0, 0e0))"


SPEND_EXAMPLES = f"""
    SELECT campaign_id, sales AS label, {double_list(SPEND_COLUMNS)} AS features
    FROM ad_campaigns WHERE {all_finite([*SPEND_COLUMNS, SALES_LABEL])}"""

CAMPAIGN_EXAMPLES = f"""
    SELECT campaign_id, {double_list(SALES_FEATURES)} AS features, sales AS label
    FROM ad_campaigns WHERE {all_finite(SALES_COLUMNS)}"""

FILLED_SIGNAL_VECTORS = f"""
    SELECT account_id, list(coalesce(x, 0) ORDER BY slot) AS features,
        (count(*) - count(x))::INT AS n_filled
    FROM {unpivot("account_signals", SIGNAL_COLUMNS, keep=["account_id"])} GROUP BY account_id"""

_COMPLETE_ACCOUNTS = f"(FROM account_signals WHERE {all_finite(SIGNAL_COLUMNS)})"

INDEXED_SIGNAL_VECTORS = f"""
    SELECT account_id, list(if(is_categorical, renumbered, x) ORDER BY slot) AS indexed_features,
        coalesce(list(slot::INT ORDER BY slot) FILTER (is_categorical), []) AS categorical_slots
    FROM (
        SELECT *, count(DISTINCT x) OVER (PARTITION BY slot) <= 4 AS is_categorical,
            dense_rank() OVER (PARTITION BY slot ORDER BY x <> 0, x) - 1 AS renumbered
        FROM {unpivot(_COMPLETE_ACCOUNTS, SIGNAL_COLUMNS, keep=["account_id"])})
    GROUP BY account_id"""

INDEXED_CAMPAIGNS_AND_PLANS = f"""
    WITH used AS (
        SELECT if({is_training("campaign_id")}, 'train', 'campaign') AS source, campaign_id AS row_id,
            0 AS revision, {", ".join(SALES_FEATURES)}
        FROM ad_campaigns WHERE {all_finite(SALES_FEATURES)}
        UNION
        SELECT 'plan', plan_id, revision, {", ".join(SALES_FEATURES)}
        FROM ad_plans WHERE {all_finite(SALES_FEATURES)}),
    slots AS {unpivot("used", SALES_FEATURES, keep=["source", "row_id", "revision"])},
    numbering AS (
        SELECT slot, x, row_number() OVER (PARTITION BY slot ORDER BY x <> 0, x) - 1 AS number
        FROM slots WHERE source = 'train' GROUP BY slot, x),
    sizes AS (SELECT slot, count(*) AS k FROM numbering GROUP BY slot HAVING k <= 4)
    SELECT source, row_id, revision,
        list(if(k IS NULL, x, coalesce(number, k)) ORDER BY slot) AS indexed_features,
        coalesce(list(slot::INT ORDER BY slot) FILTER (k IS NOT NULL), []) AS categorical_slots,
        bool_or(k IS NOT NULL AND number IS NULL) AS unseen
    FROM slots LEFT JOIN sizes USING (slot) LEFT JOIN numbering USING (slot, x)
    WHERE source <> 'train' GROUP BY source, row_id, revision"""

INDEXED_PAYMENTS = f"""
    SELECT transaction_id, product_code, email_domain, product_code_indexed, email_domain_indexed
    FROM card_transactions
    LEFT JOIN {_vocabulary("card_transactions", "product_code")} USING (product_code)
    LEFT JOIN {_vocabulary("card_transactions", "email_domain")} USING (email_domain)"""

AGENCY_ONE_HOT = f"""
    SELECT campaign_id, agency_indexed, (agency_count - 1)::INT AS n_slots,
        if(agency_indexed < n_slots, [agency_indexed], []) AS hot_slots
    FROM campaign_briefs JOIN {_vocabulary("campaign_briefs", "agency")} USING (agency)"""

ENCODED_CAMPAIGNS = f"""
    WITH used AS (
        FROM ad_campaigns JOIN campaign_briefs USING (campaign_id)
        WHERE objective IS NOT NULL AND ad_format IS NOT NULL AND {all_finite([*SPEND_COLUMNS, SALES_LABEL])})
    SELECT campaign_id,
        {_one_hot_expr("objective")} || {_one_hot_expr("ad_format")} || {double_list(SPEND_COLUMNS)}
            AS features,
        sales AS label
    FROM used JOIN {_vocabulary("used", "objective")} USING (objective)
    JOIN {_vocabulary("used", "ad_format")} USING (ad_format)"""

ENCODED_CHECKS = f"""
    WITH used AS (
        FROM device_checks
        WHERE device_type IS NOT NULL AND screen_width IS NOT NULL AND isfinite(trust_score))
    SELECT check_id,
        {_one_hot_expr("device_type")} || {_one_hot_expr("screen_width")} || [trust_score] AS features
    FROM used JOIN {_vocabulary("used", "device_type")} USING (device_type)
    JOIN {_vocabulary("used", "screen_width")} USING (screen_width)"""

ENCODED_HOLDOUT_BRIEFS = f"""
    WITH used AS (
        SELECT *, {is_training("campaign_id")} AS trains FROM campaign_briefs
        WHERE ad_format IS NOT NULL AND agency IS NOT NULL AND run_weeks IS NOT NULL),
    train AS (FROM used WHERE trains),
    sizes AS (
        SELECT count(DISTINCT ad_format) AS n_formats, count(DISTINCT agency) AS n_agencies
        FROM train),
    indexed AS (
        SELECT campaign_id, run_weeks, n_formats,
            f.ad_format_indexed IS NULL OR a.agency_indexed IS NULL AS unseen,
            coalesce(f.ad_format_indexed, n_formats)::INT AS ad_format_indexed,
            coalesce(a.agency_indexed, n_agencies)::INT AS agency_indexed
        FROM sizes, used
        LEFT JOIN {_vocabulary("train", "ad_format")} f USING (ad_format)
        LEFT JOIN {_vocabulary("train", "agency")} a USING (agency)
        WHERE NOT trains)
    SELECT campaign_id, ad_format_indexed, agency_indexed, unseen,
        {_one_hot_expr("ad_format", "n_formats")} || [run_weeks::DOUBLE] AS features
    FROM indexed"""

PAYMENT_SPLIT = f"""
    SELECT transaction_id, product_code, amount,
        if({is_training("transaction_id")}, 'train', 'test') AS split
    FROM card_transactions"""

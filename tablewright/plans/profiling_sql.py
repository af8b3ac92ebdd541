"""DuckDB reference queries for the ``profiling`` plans."""

from collections.abc import Iterable, Sequence

from tablewright.datasets import (
    SELECTED_SIGNAL_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    SALES_COLUMNS,
    SIGNAL_COLUMNS,
)
from tablewright.plans.shared_sql import (
    all_finite,
    finite_or_null,
    unpivot,
    equal_width_bin,
)

SUMMARY = {
    "count": "count(x)",
    "mean": "avg(x)",
    "stddev": "stddev_samp(x)",
    "min": "min(x)",
    "max": "max(x)",
}
QUARTILES_AND_DECILES = (*range(0, 101, 10), 25, 75)

_SIGNAL_VALUES = unpivot("account_signals", SIGNAL_COLUMNS, keep=["target"])
_PAYMENT_VALUES = unpivot("card_transactions", PAYMENT_NUMERIC_COLUMNS)
_PAYMENT_TEXTS = ("product_code", "email_domain", "memo")
_QUARTILE_PROFILE = """count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""


def percentiles(percents: Iterable[int]) -> dict[str, str]:
    """Map each percentile label to its aggregate expression."""
    return {f"{p}%": f"quantile_cont(x, {p / 100})" for p in percents}


def statistic_rows(long_table: str, statistics: dict[str, str]) -> str:
    """Build a query with one row per column and statistic from a long-format table."""
    return f"""
        SELECT column_name, unnest({list(statistics)}) AS summary,
            unnest([{", ".join(statistics.values())}]::DOUBLE[]) AS value
        FROM {long_table} GROUP BY column_name"""


def shape_statistics(long_table: str) -> str:
    """Build a query for per-column population skewness and excess kurtosis of long-format data."""
    return f"""
        SELECT column_name, count(x) AS n_values,
            if(min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
            if(min(x) < max(x), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
        FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM {long_table})
        GROUP BY column_name"""


def correlations(table: str, columns: Sequence[str]) -> str:
    """Build a query for the correlation of each ordered column pair, using only complete rows."""
    complete_rows = f"(SELECT row_number() OVER () AS row_no, * FROM {table} WHERE {all_finite(columns)})"
    return f"""
        WITH complete AS MATERIALIZED {unpivot(complete_rows, columns, keep=["row_no"])}
        SELECT column_a, column_b, coalesce(n, 0) AS n_rows, correlation
        FROM (
            SELECT *, unnest({list(columns)}) AS column_b FROM unnest({list(columns)}) a(column_a))
        LEFT JOIN (
            SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
                if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
            FROM complete a JOIN complete b USING (row_no) GROUP BY ALL
        ) USING (column_a, column_b)"""


def _missing_counts(
    table: str,
    float_columns: Sequence[str],
    string_columns: Sequence[str],
    other_columns: Sequence[str],
) -> str:
    all_columns = [*float_columns, *string_columns, *other_columns]

    def count_matching(condition: str, subset: Sequence[str]) -> str:
        predicates = (
            condition.format(name) if name in subset else "false"
            for name in all_columns
        )
        return f"unnest([{', '.join(f'count(*) FILTER ({predicate})' for predicate in predicates)}])"

    return f"""
        SELECT '{table}' AS table_name, unnest({all_columns}) AS column_name, count(*) AS n_rows,
            {count_matching("{} IS NULL", all_columns)} AS n_null, {count_matching("isnan({})", float_columns)} AS n_nan,
            {count_matching("length({}) = 0", string_columns)} AS n_empty
        FROM {table}"""


PAYMENT_DESCRIPTION = f"""
    SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min_number, max(x) AS max_number
    FROM {unpivot("card_transactions", ["is_fraud", "billing_zone", *PAYMENT_NUMERIC_COLUMNS])}
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(x) AS n_values, min(x) AS min_text, max(x) AS max_text
    FROM (
        SELECT unnest({list(_PAYMENT_TEXTS)}) AS column_name,
            unnest([{", ".join(_PAYMENT_TEXTS)}]) AS x
        FROM card_transactions)
    GROUP BY column_name"""

CAMPAIGN_QUARTILES = f"""
    SELECT summary,
        {", ".join(f"max(value) FILTER (column_name = '{c}') AS {c}" for c in SALES_COLUMNS)}
    FROM ({statistic_rows(
        unpivot("ad_campaigns", SALES_COLUMNS), SUMMARY | percentiles([25, 50, 75]))})
    GROUP BY summary"""

SIGNAL_DECILES = statistic_rows(
    _SIGNAL_VALUES, SUMMARY | percentiles(range(0, 101, 10))
)

AMOUNTS_PER_CARD = f"""
    SELECT card_id, {_QUARTILE_PROFILE}
    FROM (SELECT card_id, {finite_or_null("amount")} AS x FROM card_transactions)
    WHERE card_id IS NOT NULL GROUP BY card_id"""

SIGNALS_PER_TARGET = f"""
    SELECT target, column_name, {_QUARTILE_PROFILE}
    FROM {_SIGNAL_VALUES} WHERE target IS NOT NULL GROUP BY target, column_name"""

PAYMENT_PERCENTILES = f"""
    SELECT column_name, unnest({list(QUARTILES_AND_DECILES)}) AS pct, count(x) AS n_values,
        unnest([{", ".join(percentiles(QUARTILES_AND_DECILES).values())}]) AS value
    FROM {_PAYMENT_VALUES} GROUP BY column_name"""

SIGNAL_SHAPE_STATISTICS = shape_statistics(_SIGNAL_VALUES)

_OTHER_PAYMENT_COLUMNS = "transaction_id card_id occurred_at received_at is_fraud billing_zone address_match".split()

MISSING_VALUES = f"""
    SELECT *, (n_null + n_nan) / nullif(n_rows, 0) AS missing_share FROM (
        {_missing_counts("card_transactions", PAYMENT_NUMERIC_COLUMNS, _PAYMENT_TEXTS, _OTHER_PAYMENT_COLUMNS)}
        UNION ALL {_missing_counts("account_signals", SIGNAL_COLUMNS, [], ["account_id", "target"])})"""

SIGNAL_CORRELATIONS = correlations("account_signals", ["target", *SIGNAL_COLUMNS])

SALES_CORRELATION_MATRIX = f"""
    SELECT column_a AS column_name,
        {", ".join(f"max(correlation) FILTER (column_b = '{c}') AS {c}" for c in SALES_COLUMNS)}
    FROM ({correlations("ad_campaigns", SALES_COLUMNS)}) GROUP BY column_a"""

TARGET_CORRELATION_RANKS = f"""
    SELECT column_name, count(x) AS n_rows,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
        (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, slot))::INT AS strength_rank
    FROM (
        SELECT column_name, slot,
            if(target IS NULL, NULL, x) AS x, if(x IS NULL, NULL, target) AS y
        FROM {_SIGNAL_VALUES})
    GROUP BY column_name, slot"""

SIGNAL_HISTOGRAMS = f"""
    WITH binned AS (
        SELECT column_name, x, {equal_width_bin("x", "PARTITION BY column_name")} AS bin
        FROM {_SIGNAL_VALUES} WHERE x IS NOT NULL),
    ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM binned GROUP BY column_name),
    bins AS (SELECT *, unnest(range(if(lo = hi, 1, 10)))::INT AS bin FROM ranges)
    SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge,
        lo + (bin + 1) * (hi - lo) / 10 AS upper_edge, count(x) AS n_values
    FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY ALL"""

HISTOGRAM_0_TO_100 = """
    SELECT b::INT AS bin, 5e0 * b AS lower_edge, 5e0 * b + 5 AS upper_edge,
        count(var_108) AS n_values
    FROM range(20) bins(b) LEFT JOIN account_signals
        ON var_108 >= 5 * b AND (var_108 < 5 * b + 5 OR (b = 19 AND var_108 = 100))
    GROUP BY b"""

PAYMENT_BOX_STATS = f"""
    SELECT column_name, count(x) AS n_values, q1, median, q3,
        min(x) FILTER (inside) AS lower_whisker, max(x) FILTER (inside) AS upper_whisker,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {_PAYMENT_VALUES}
        JOIN (SELECT column_name, {_QUARTILE_PROFILE} FROM {_PAYMENT_VALUES} GROUP BY column_name)
            USING (column_name))
    GROUP BY column_name, q1, median, q3"""

PAIRWISE_HISTOGRAMS = f"""
    WITH binned AS (
        SELECT *, {equal_width_bin("x", "PARTITION BY column_name")} AS bin
        FROM {unpivot("account_signals", ["target", *SELECTED_SIGNAL_COLUMNS], keep=["account_id"])}
        WHERE x IS NOT NULL)
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
    FROM binned a JOIN binned b ON a.account_id = b.account_id AND a.slot <= b.slot
    GROUP BY ALL"""

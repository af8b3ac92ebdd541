"""DuckDB reference queries for ``end_to_end``."""

from tablewright.datasets import SELECTED_SIGNAL_COLUMNS, PAYMENT_FIELDS, SIGNAL_COLUMNS
from tablewright.plans.profiling_sql import (
    QUARTILES_AND_DECILES,
    SUMMARY,
    correlations,
    percentiles,
    shape_statistics,
    statistic_rows,
)
from tablewright.plans.shared_sql import finite_or_null, unpivot, typed_feed

_PAYMENT_TYPES = PAYMENT_FIELDS | {"billing_zone": "string", "distance": "string"}
_FILL_EXPRS = ", ".join(
    (
        f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name} ELSE 0 END AS {name}"
        if data_type in ("int", "bigint", "double")
        else name
    )
    for name, data_type in _PAYMENT_TYPES.items()
)

WRANGLED_PAYMENTS = f"""
    SELECT {_FILL_EXPRS}, x / nullif(sum(x) OVER (), 0) AS v338_norm
    FROM (SELECT *, {finite_or_null("v338")} AS x FROM {typed_feed("transaction_csv", _PAYMENT_TYPES)})"""

_MEASURE_COLUMNS = ("target", *SIGNAL_COLUMNS)
_ACCOUNTS = typed_feed(
    "signal_csv", {"account_id": "bigint"} | dict.fromkeys(_MEASURE_COLUMNS, "double")
)

SIGNAL_STATISTICS = f"""
    WITH accounts AS MATERIALIZED {_ACCOUNTS}
    SELECT column_name, summary AS statistic, value
    FROM ({statistic_rows(unpivot("accounts", _MEASURE_COLUMNS), SUMMARY)})
    UNION ALL
    {statistic_rows(unpivot("accounts", SELECTED_SIGNAL_COLUMNS), percentiles(QUARTILES_AND_DECILES))}
    UNION ALL
    SELECT column_name, unnest(['skewness', 'kurtosis']), unnest([skewness, kurtosis])
    FROM ({shape_statistics(unpivot("accounts", ["var_0"]))})
    UNION ALL
    SELECT column_a, 'corr:' || column_b, correlation
    FROM ({correlations("accounts", ["target", *SELECTED_SIGNAL_COLUMNS])})"""

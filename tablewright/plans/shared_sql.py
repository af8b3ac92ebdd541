"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable, Mapping, Sequence

from tablewright.datasets import SALES_LABEL, SALES_COLUMNS, SALES_FEATURES

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
    "boolean": "(?i)true|false",
}


def finite_or_null(expr: str) -> str:
    """Cast an expression to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are finite."""
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)


def double_list(columns: Iterable[str]) -> str:
    """Combine the columns into a list of doubles."""
    return f"[{', '.join(columns)}]::DOUBLE[]"


def is_training(key: str, seed: str = "42") -> str:
    """Build a predicate that is true for keys in the training set of the 60/40 hash split."""
    return f"('0x' || md5({seed} || '|' || {key})[:8])::BIGINT / 4294967296 < 0.6"


def unpivot(table: str, columns: Sequence[str], keep: Sequence[str] = ()) -> str:
    """Build a long-format subquery with ``column_name``, ``slot`` and ``x`` (finite or null)."""
    passthrough = "".join(f"{name}, " for name in keep)
    return f"""(
        SELECT * REPLACE ({finite_or_null("x")} AS x) FROM (
            SELECT {passthrough} unnest({list(columns)}) AS column_name,
                unnest(range({len(columns)})) AS slot, unnest({double_list(columns)}) AS x
            FROM {table}))"""


def equal_width_bin(expr: str, window: str = "") -> str:
    """Assign a value to one of ten equal-width bins spanning its range within the window."""
    low = f"min({expr}) OVER ({window})"
    high = f"max({expr}) OVER ({window})"
    return f"""CASE WHEN {low} = {high} THEN 0
        ELSE least(9, floor(10 * ({expr} - {low}) / ({high} - {low})))::INT END"""


def csv_lines(feed: str) -> str:
    """Build a subquery that splits each non-blank line of a feed into a ``fields`` list."""
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM {feed} WHERE NOT regexp_full_match(line_text, ' *'))"""


def parse_field(field: str, data_type: str) -> str:
    """Cast a string field to ``data_type``, yielding null if it cannot be parsed."""
    if data_type == "string":
        return field
    matches_pattern = f"regexp_full_match({field}, '{_TYPE_PATTERNS[data_type]}')"
    return f"if({matches_pattern}, try_cast({field} AS {data_type}), NULL)"


def typed_feed(feed: str, schema: Mapping[str, str]) -> str:
    """Build a subquery of a feed's data lines, with a typed column added for each field."""
    columns = ", ".join(
        f"{parse_field(f'fields[{i}]', data_type)} AS {name}"
        for i, (name, data_type) in enumerate(schema.items(), start=1)
    )
    return f"(SELECT *, {columns} FROM {csv_lines(feed)} WHERE line_no > 1)"


def linear_fits(examples: str, features: Sequence[str] = SALES_FEATURES) -> str:
    """Build a WITH clause that fits a linear regression of sales for each ``fit`` in ``examples``.

    ``examples`` must also have the columns ``penalty`` and ``trains``. The L2-regularised normal
    equations are solved with the sweep operator, one pivot per CTE. The clause defines ``terms``
    (coefficient estimates and the diagonal of the inverse matrix) and ``scored`` (the examples with
    prediction and error).
    """
    intercept_idx = len(features) + 1
    label_idx = len(features) + 2
    sweep_ctes = "".join(
        f"""
        swept_{k} AS MATERIALIZED (
            SELECT m.fit, m.i, m.j, CASE
                WHEN m.i = {k} AND m.j = {k} THEN -1 / p.a
                WHEN m.i = {k} OR m.j = {k} THEN m.a / p.a
                ELSE m.a - r.a * c.a / p.a END AS a
            FROM swept_{k - 1} m
            JOIN swept_{k - 1} p ON p.fit = m.fit AND p.i = {k} AND p.j = {k}
            JOIN swept_{k - 1} r ON r.fit = m.fit AND r.i = m.i AND r.j = {k}
            JOIN swept_{k - 1} c ON c.fit = m.fit AND c.i = {k} AND c.j = m.j),"""
        for k in range(1, intercept_idx + 1)
    )
    return f"""
        WITH examples AS MATERIALIZED (
            SELECT *, {double_list([*features, "1", SALES_LABEL])} AS x FROM {examples}),
        swept_0 AS MATERIALIZED (
            SELECT fit, i, j, fsum(x[i] * x[j]) + if(i = j AND i < {intercept_idx},
                penalty * count(*) * var_pop(x[i]) / stddev_pop({SALES_LABEL}), 0) AS a
            FROM examples, generate_series(1, {label_idx}) r(i), generate_series(1, {label_idx}) c(j)
            WHERE trains GROUP BY fit, penalty, i, j),{sweep_ctes}
        terms AS (
            SELECT fit, i::INT AS term_position, {[*features, "intercept"]}[i] AS term,
                max(a) FILTER (j = {label_idx}) AS estimate, -max(a) FILTER (j = i) AS diagonal
            FROM swept_{intercept_idx} WHERE i < {label_idx} GROUP BY fit, i),
        scored AS (
            SELECT *, {SALES_LABEL} AS label, list_dot_product(x[:{intercept_idx}], estimates) AS prediction,
                prediction - label AS error
            FROM examples JOIN (
                SELECT fit, list(estimate ORDER BY term_position) AS estimates
                FROM terms GROUP BY fit) USING (fit))"""


def sales_fits(penalties: Mapping[str, float]) -> str:
    """Apply ``linear_fits`` to the training campaigns, with one model per named penalty."""
    fit_rows = ", ".join(
        f"('{name}', {penalty}::DOUBLE)" for name, penalty in penalties.items()
    )
    return linear_fits(
        f"""(SELECT *, {is_training("campaign_id")} AS trains
        FROM ad_campaigns, (VALUES {fit_rows}) fits(fit, penalty) WHERE {all_finite(SALES_COLUMNS)})"""
    )

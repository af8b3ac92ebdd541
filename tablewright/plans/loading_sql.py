"""DuckDB reference queries for the ``loading`` plans."""

from tablewright.datasets import ADVERTISING_FIELDS, PAYMENT_FIELDS
from tablewright.plans.shared_sql import csv_lines, parse_field, typed_feed

_PAYMENT_LINES = typed_feed("transaction_csv", PAYMENT_FIELDS)
_WELL_FORMED = """len(fields) = 16
    AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*')"""


def _column_types(feed: str) -> str:
    type_cases = " ".join(
        f"WHEN count({parse_field('field', data_type)}) = count(field) THEN '{data_type}'"
        for data_type in ("int", "bigint", "double", "timestamp", "boolean")
    )
    position_expr = "generate_subscripts(fields, 1)::INT AS column_position"
    return f"""
        SELECT '{feed}' AS feed, column_position, column_name,
            CASE WHEN count(field) = 0 THEN 'string' {type_cases} ELSE 'string' END
                AS column_type,
            count(field) AS n_values
        FROM (
            SELECT unnest(fields) AS column_name, {position_expr}
            FROM (FROM {csv_lines(feed)} WHERE line_no = 1 ORDER BY file_id LIMIT 1))
        LEFT JOIN (
            SELECT unnest(fields) AS field, {position_expr} FROM {csv_lines(feed)} WHERE line_no > 1
        ) USING (column_position)
        GROUP BY column_position, column_name"""


FEED_COLUMN_TYPES = " UNION ALL ".join(
    map(_column_types, ["transaction_csv", "signal_csv", "advertising_csv"])
)

ADVERTISING_ROWS = f"""
    SELECT {", ".join(ADVERTISING_FIELDS)}
    FROM {typed_feed("advertising_csv", ADVERTISING_FIELDS | {"promo_tier": "int"})}"""

_FIRST_UNPARSABLE_COLUMN = " ".join(
    f"WHEN fields[{i}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for i, name in enumerate(PAYMENT_FIELDS, start=1)
)

REJECTED_LINES = f"""
    SELECT file_id, line_no,
        CASE WHEN NOT ({_WELL_FORMED}) THEN 'field_count' WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN unreadable IS NOT NULL THEN 'bad_value' END AS reason,
        if(reason = 'bad_value', unreadable, NULL) AS column_name, line_text
    FROM (SELECT *, CASE {_FIRST_UNPARSABLE_COLUMN} END AS unreadable FROM {_PAYMENT_LINES})
    WHERE reason IS NOT NULL"""

_MAIN_COLUMNS = "transaction_id, card_id, received_at, is_fraud, amount, distance, v338"

MERGED_PAYMENTS = f"""
    WITH changes AS (
        SELECT *, arrived_at AS received_at FROM {_PAYMENT_LINES}
        WHERE {_WELL_FORMED} AND transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT {_MAIN_COLUMNS},
        if(transaction_id IN (SELECT transaction_id FROM card_transactions), 'updated', 'inserted')
            AS origin
    FROM changes
    UNION ALL
    SELECT DISTINCT {_MAIN_COLUMNS}, 'kept'
    FROM card_transactions ANTI JOIN changes USING (transaction_id)"""

PAYMENTS_WITHOUT_EMPTY_TEXT = """
    SELECT * REPLACE (
        nullif(product_code, '') AS product_code,
        nullif(email_domain, '') AS email_domain,
        nullif(memo, '') AS memo)
    FROM card_transactions"""

"""Sample tables with edge cases: infinities, key skew, unusual strings and malformed CSV lines."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FILES_PER_TABLE = 3

# Key and non-nullable columns, which must not be modified.
_PROTECTED_COLUMNS = {
    "card_transactions": ["transaction_id", "received_at"],
    "device_checks": ["check_id"],
    "cards": ["card_id"],
    "account_signals": ["account_id"],
    "ad_campaigns": ["campaign_id"],
    "campaign_briefs": ["campaign_id"],
    "ad_plans": ["plan_id", "revision", "submitted_at"],
    "markets": ["market_id", "market_name"],
}

_EDGE_CASE_NUMBERS = [None, np.nan, np.inf, -np.inf, -0.0, 0.125, -0.165]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [None, "", " ", "NULL", "it's", "～", "\U0001f600"]

# Synthetic CSV lines, deliberately corrupted.
_EDGE_CASE_LINES = {
    "transaction_csv": [
        '1,2,2025-07-01 00:00:00,0,1e2,G, a.example ,7,.5,TRUE,NaN,-1.,+3,4,5,"a ""b"", c\\"',
        '+1,2,2025-07-01 00:00:01,0,9,"",,,,fAlSe,,,,,,back\\slash',
        "2,2,2025-02-30 00:00:00,0,5,G,,,,,,,,,,",
        "3,2,2025-07-01 24:00:00,0,5,G,,,,,,,,,,",
        "4,2,2025-07-01,0,5,G,,,,,,,,,,",
        "5,2,,2147483648,5,G,,,,,,,,,,",
        "6,2,,0, 5,G,,,,,,,,,,",
        "7,2,,0,5d,G,,,,yes,,,,Infinity,,",
        "8,2,,0,1e999,G,,,,y,,,,1e999,,",
        '"9","2",,"1","2.5",G,,,,,,,,,,',
        "9223372036854775808,2,,0,5,G,,,,,,,,,,",
        "10.0,2,,0,5,G,,,,,,,,,,",
        "#11,2",
        ",,,,,,,,,,,,,,,",
        "12,2,,0,5,G,,,,,,,,,,memo,surplus",
        "   ",
    ],
    "signal_csv": ["1,yes,1e999,NaN,abc, 1,2", "2,1,1,2,3,4,5,6", ""],
    "advertising_csv": [
        "1,1e999,2,3,0,4",
        ",1,2,3,0,4",
        '"2",1e2,NaN,3,0,4',
        "3,1",
        "4,1,2,3,0,4,5",
    ],
}


def write_tables(source_dir: str, target_dir: Path) -> None:
    """Write an edge-case version of each table in ``source_dir`` as a Parquet directory."""
    rng = np.random.default_rng(7)
    for name in [*_PROTECTED_COLUMNS, *_EDGE_CASE_LINES]:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        if name in _EDGE_CASE_LINES:
            rows += _make_edge_case_file(rows, _EDGE_CASE_LINES[name])
        else:
            rows = _with_edge_case_values(
                rows, source_table.schema, _PROTECTED_COLUMNS[name], rng
            )
            rows = _with_skewed_key(name, rows, source_dir)
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for i in range(FILES_PER_TABLE):
            part = pa.Table.from_pylist(
                shuffled[i::FILES_PER_TABLE], source_table.schema
            )
            pq.write_table(part, table_dir / f"part-{i}.parquet")


def _with_edge_case_values(rows, schema, protected_columns, rng):
    """Inject up to two edge-case values into about 25% of rows, keeping duplicates identical."""
    fields = [field for field in schema if field.name not in protected_columns]
    values_by_type = {pa.float64(): _EDGE_CASE_NUMBERS, pa.string(): _EDGE_CASE_STRINGS}
    rows_by_key = {}
    for row in rows:
        row = rows_by_key[tuple(row[name] for name in protected_columns)] = dict(row)
        for i in rng.choice(len(fields), 2 * (rng.random() < 0.25)):
            candidates = values_by_type.get(fields[i].type, [None])
            row[fields[i].name] = candidates[rng.integers(len(candidates))]
    return [rows_by_key[tuple(row[name] for name in protected_columns)] for row in rows]


def _with_skewed_key(table_name, rows, source_dir):
    """Make one transaction a hot key, with a third of the payment rows and many device checks."""
    if table_name == "card_transactions":
        return rows + rows[:1] * (len(rows) // 2)
    if table_name == "device_checks":
        hot_key = pq.read_table(f"{source_dir}/card_transactions.parquet")[
            "transaction_id"
        ][0].as_py()
        return [row | {"transaction_id": hot_key} for row in rows[:8]] + rows[8:]
    return rows


def _make_edge_case_file(rows, lines):
    header = next(row["line_text"] for row in rows if row["line_no"] == 1)
    metadata = {
        "file_id": max(row["file_id"] for row in rows) + 1,
        "arrived_at": datetime(2025, 7, 1),
    }
    numbered_lines = enumerate([header, *lines], start=1)
    return [
        metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in numbered_lines
    ]

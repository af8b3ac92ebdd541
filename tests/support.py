"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

NAN = math.nan
INF = math.inf


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by a unique key. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            parquet_glob = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        expected = conn.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())


def filter_finite(values: Iterable[float]) -> np.ndarray:
    """Return the finite values as a NumPy array."""
    values = np.asarray(values, float)
    return values[np.isfinite(values)]


def write_csv_files(lines_df: DataFrame, output_dir: Path) -> None:
    """Collect a small DataFrame of text lines and write one CSV file per file_id."""
    output_dir.mkdir(exist_ok=True)
    for file_id, file_lines in (
        lines_df.toPandas().sort_values("line_no").groupby("file_id")
    ):
        (output_dir / f"{file_id}.csv").write_text(
            "\n".join(file_lines.line_text) + "\n", encoding="utf-8"
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and (list(a) == list(b) or all(map(_is_close, a, b)))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point error rarely affects order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        f"{round(value, 6) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats

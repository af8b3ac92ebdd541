"""Tests that CSV exports preserve values when read back by Spark and by an independent parser."""

import csv as standard_csv
import itertools
from datetime import datetime

import numpy as np
import pytest

from tablewright.plans import loading
from tablewright.sources import csv
from tests.support import INF, NAN, collect_rows

# Synthetic test data covering every short combination of CSV special characters.
EDGE_CASE_STRINGS = [
    *(
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product('a", \\\n\r\0', repeat=n)
    ),
    *[
        "NULL",
        "null",
        "NaN",
        "#note",
        "\t",
        "\ufeffx",
        "e\u0301",
        "\u2028\x85\x1a",
        "first",
        "last",
    ],
    'long, "long"\r\n' * 100_000,
]


def read_csv_files(export_dir):
    """Yield the header and rows of each file, parsed with the standard library CSV reader."""
    standard_csv.field_size_limit(2**30)
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = standard_csv.reader(csv_file, strict=True)
            yield header, rows


def round_trip(df, export_dir, **options):
    csv.write_export(df, str(export_dir), **options)
    return collect_rows(csv.read_export(df.sparkSession, str(export_dir), df.schema))


def test_round_trip_preserves_strings_in_any_column_position(table, tmp_path):
    rows = sorted((text, str(i), text) for i, text in enumerate(EDGE_CASE_STRINGS))
    df = table("first string, id string, last string", rows)
    export_dir = tmp_path / "export"
    actual = round_trip(df, export_dir, rows_per_file=500)
    assert [row for row in set(rows) ^ set(actual)][:9] == [] and len(actual) == len(
        rows
    )

    files = list(read_csv_files(export_dir))
    assert all(
        header == df.columns and len(records) <= 500 for header, records in files
    )
    assert sorted(tuple(record) for _, records in files for record in records) == rows


def test_round_trip_preserves_numeric_and_timestamp_precision(
    table, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    random_doubles = np.frombuffer(
        np.random.default_rng(1).bytes(8 * 500), float
    ).tolist()
    numbers = [None, NAN, INF, -INF, 5e-324, 0.1 + 0.2, 2e23, *random_doubles]
    # The third value falls in a New York DST gap, the fourth in the Julian-Gregorian cutover gap.
    timestamps = [
        None,
        datetime.min,
        datetime(2025, 3, 9, 2, 30),
        datetime(1582, 10, 10),
        datetime.max,
    ]
    rows = [
        (2**63 - 1 - i, x, timestamps[i % 5], i % 2 == 0) for i, x in enumerate(numbers)
    ]
    df = table("id bigint, x double, at timestamp_ntz, flag boolean", rows)
    assert sorted(map(repr, round_trip(df, tmp_path / "export"))) == sorted(
        map(repr, rows)
    )


@pytest.mark.parametrize("names", [["a"], ["a", "b"]])
def test_round_trip_keeps_empty_rows_and_rows_matching_header(table, tmp_path, names):
    null_row = (None,) * len(names)
    schema = ", ".join(f"{name} string" for name in names)
    actual = round_trip(
        table(schema, [null_row, ("",) * len(names), names]), tmp_path / "export"
    )
    assert sorted(actual, key=repr) == [tuple(names), null_row, null_row]


@pytest.mark.parametrize("schema", ["a int", "other string"])
def test_read_fails_on_schema_mismatch(spark, table, tmp_path, schema):
    csv.write_export(table("a string", [("word",)]), str(tmp_path / "export"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv.read_export(spark, str(tmp_path / "export"), schema).collect()


def test_rerun_does_not_overwrite_previous_export(spark, small_data, tmp_path):
    counts = [
        loading.csv_round_trip_job(spark, small_data, str(tmp_path)).count()
        for _ in "12"
    ]
    export_dirs = sorted((tmp_path / "payments_csv").iterdir())
    assert [
        sum(len(rows) for _, rows in read_csv_files(path)) for path in export_dirs
    ] == counts
    assert set(counts) == {
        spark.read.parquet(f"{small_data}/card_transactions.parquet").count()
    }

"""Tests for predicate pushdown, column pruning, and scan and shuffle counts."""

import re

import pytest

from tablewright.plans import end_to_end, loading, preparing, profiling, wrangling
from tablewright.sources import csv
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "9999"})
    configure({"spark.sql.debug.maxToStringFields": "999"})


def get_scanned_columns(plan: str) -> list[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return [field.split(":")[0] for schema in schemas for field in schema.split(",")]


def test_filter_predicate_is_pushed_down(spark, small_data):
    assert "LessThan(var_100,14.0)" in get_physical_plan(
        wrangling.filter_rows(spark, small_data)
    )


def test_histogram_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(profiling.histogram_given_edges(spark, small_data))
    assert get_scanned_columns(plan) == ["var_108"]


@pytest.mark.parametrize(
    "job", [profiling.profile_deciles, profiling.skewness_kurtosis]
)
def test_wide_profile_scans_each_column_once_and_shuffles_once(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert len(get_scanned_columns(plan)) == len(set(get_scanned_columns(plan))) == 200
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        wrangling.fill_nulls,
        wrangling.round_numeric,
        wrangling.derive_columns,
        wrangling.stack_by_name,
        wrangling.preview_top_rows,
        profiling.pair_plot_sample,
        preparing.assemble_features,
        preparing.index_strings,
        preparing.one_hot,
    ],
)
def test_rows_are_not_shuffled(spark, small_data, job):
    assert not re.search(r"\bExchange ", get_physical_plan(job(spark, small_data)))


@pytest.mark.parametrize("job", [wrangling.sort_ascending, wrangling.share_of_total])
def test_plan_has_no_window_operator(spark, small_data, job):
    assert "Window" not in get_physical_plan(job(spark, small_data))


def test_csv_scan_reads_and_parses_only_selected_column(spark, small_data):
    plan = get_physical_plan(loading.csv_scan(spark, small_data).select("radio"))
    assert get_scanned_columns(plan) == ["radio"] and plan.count("RLIKE") == 1


@pytest.fixture
def count_rows_from(spark, monkeypatch):
    """Return a helper that patches a function to count rows read from its result across all scans."""

    def attach_row_counter(module, function_name):
        row_counter = spark.sparkContext.accumulator(0)
        original = getattr(module, function_name)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(batch.num_rows)
                yield batch

        def wrapper(*args):
            df = original(*args)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(module, function_name, wrapper)
        return row_counter

    return attach_row_counter


def test_end_to_end_job_parses_each_csv_line_once(spark, small_data, count_rows_from):
    lines_read = count_rows_from(csv, "data_lines")
    assert (
        end_to_end.transaction_wrangle_job(spark, small_data).count()
        == lines_read.value
    )


def test_share_of_total_scans_large_table_twice(
    spark, small_data, as_if_large, count_rows_from
):
    rows_read = count_rows_from(wrangling, "read_table")
    assert (
        2 * len(wrangling.share_of_total(spark, small_data).collect())
        == rows_read.value
    )

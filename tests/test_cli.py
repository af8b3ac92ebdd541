"""Tests for the command-line interface."""

import pytest

from tablewright import cli
from tablewright.sources.store import Store


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_jobs())
    assert all(len(line.split()) > 3 for line in lines)


@pytest.mark.parametrize(
    "job, tables",
    [("global_sum", {"result"}), ("train_test_split", {"result", "train", "test"})],
)
def test_run_writes_result_and_job_tables_to_output_dir(
    spark, small_data, tmp_path, job, tables
):
    cli.main(["run", job, "--data", small_data, "--output", str(tmp_path)])
    assert {table_dir.name for table_dir in tmp_path.iterdir()} == tables
    assert Store(spark, tmp_path).read("result").count() > 0


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["global_sum", "--conf", "no-value"]]
)
def test_run_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "."])

"""Tests for local data conversion, the table store and the shared scratch directory."""

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tablewright.plans import joining, joining_sql
from tablewright.sources import local, scratch
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

COLUMN_NAMES = ["id", "code", "homes"]
COLUMN_TYPES = [("id", "bigint"), ("code", "string"), ("homes", "bigint")]
ROWS = [(1, "0750", None), (2, None, 2**53 + 1), (3, " Süd ", 7)]


def test_all_local_formats_produce_same_dataframe(spark):
    columns = dict(zip(COLUMN_NAMES, map(list, zip(*ROWS))))
    dfs = [
        local.from_rows(spark, ROWS, COLUMN_NAMES),
        local.from_rows(spark, map(list, ROWS), "id bigint, code string, homes bigint"),
        local.from_rows(spark, ROWS).toDF(*COLUMN_NAMES),
        local.from_columns(spark, columns),
        local.from_pandas(spark, pd.DataFrame(columns, index=[7, 8, 9], dtype=object)),
    ]
    for df in dfs:
        assert df.dtypes == COLUMN_TYPES
        assert collect_rows(df) == ROWS


def test_lookup_accepts_any_local_format(spark, awkward_data):
    markets = read_table(spark, awkward_data, "markets").toArrow()
    as_lists = [list(row.values()) for row in markets.to_pylist()]
    reordered = markets.select(markets.column_names[::-1])
    for lookup_data in (
        as_lists,
        markets.to_pydict(),
        reordered.to_pydict(),
        reordered.to_pandas(),
    ):
        briefs = joining.local_lookup_table(spark, awkward_data, lookup_data)
        assert briefs.dtypes[-1] == ("households", "int")
        assert_matches_sql(briefs, joining_sql.BRIEFS_WITH_MARKETS, awkward_data)


def test_rejects_dict_with_missing_column(spark):
    with pytest.raises(ValueError, match="code"):
        local.create_dataframe(
            spark, {"id": [1], "other": ["a"]}, "id int, code string"
        )


def test_tuples_without_schema_get_default_column_names(spark):
    assert local.from_rows(spark, [(1, 2), (3, 4)]).columns == ["_1", "_2"]


@pytest.mark.parametrize("rows, names", [([(1, 2), (3,)], ["a", "b"]), ([], None)])
def test_rejects_rows_when_schema_cannot_be_inferred(spark, rows, names):
    with pytest.raises(ValueError):
        local.from_rows(spark, rows, names)


def test_pandas_round_trip_preserves_nullable_integers(spark, table):
    df = table("id int, homes bigint", [(None, 2**53 + 1), (2, None)])
    round_trip_df = local.from_pandas(spark, local.collect_as_pandas(df, max_rows=2))
    assert round_trip_df.dtypes == df.dtypes
    assert_same_rows(round_trip_df, collect_rows(df))


def test_collect_raises_only_when_max_rows_is_exceeded(spark):
    assert len(local.collect_as_tuples(spark.range(10), max_rows=10)) == 10
    with pytest.raises(local.TooManyRowsError):
        local.collect_as_tuples(spark.range(11), max_rows=10)


def test_schema_table(table):
    df = table("day date, values array<double>", [])
    assert collect_rows(local.schema_table(df)) == [
        (1, "day", "date"),
        (2, "values", "array<double>"),
    ]


def test_replace_overwrites_stored_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(3))
    assert_same_rows(store.read("numbers"), [(0,), (1,), (2,)])
    store.replace("numbers", spark.range(1))
    assert_same_rows(store.read("numbers"), [(0,)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        store.replace("numbers", failing_df)
    assert store.read("numbers").count() == 2
    store.replace("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).read("nothing")


def test_upserts_keep_latest_row_across_compactions(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    first_batch = [(1, 1, "old"), (1, 2, "new"), (2, 5, "kept")]
    for batch in [
        first_batch,
        [(2, 4, "late"), (3, 1, "added")],
        [(3, 2, None)],
        first_batch,
    ]:
        store.upsert(
            "plans",
            table("id int, revision int, note string", batch),
            "id",
            ["revision"],
        )
        assert store.read("plans").where("id = 2").collect() == [(2, 5, "kept")]
    assert_same_rows(store.read("plans"), [(1, 2, "new"), (2, 5, "kept"), (3, 2, None)])


def test_small_upserts_do_not_rewrite_large_table(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr("tablewright.sources.store._MAX_PARTS", 3)
    store = Store(spark, tmp_path)
    store.upsert(
        "plans",
        spark.range(50_000).selectExpr("id", "0 AS revision"),
        "id",
        ["revision"],
    )
    (base_part,) = store.parts("plans")
    for revision in range(1, 9):
        update_df = table("id long, revision int", [(revision % 5, revision)])
        store.upsert("plans", update_df, "id", ["revision"])
    assert (
        store.parts("plans")[-1] == base_part
        and len(list(tmp_path.glob("plans/v*"))) <= 6
    )
    current_df = Store(spark, tmp_path).read("plans")
    assert current_df.count() == 50_000
    assert_same_rows(
        current_df.where("revision > 0"), [(4, 4), (0, 5), (1, 6), (2, 7), (3, 8)]
    )


def test_store_expires_only_versions_it_wrote(spark, tmp_path):
    Store(spark, tmp_path).replace("numbers", spark.range(1))
    store = Store(spark, tmp_path)
    for n in range(2, 8):
        store.replace("numbers", spark.range(n))
    assert sorted(int(path.name[1:]) for path in tmp_path.glob("numbers/v*")) == [
        1,
        5,
        6,
        7,
    ]


def test_scratch_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    scratch.shared_folder(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert scratch.stage(spark.range(3)).count() == 3
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert list(tmp_path.glob("stage-*/*.parquet")) and list(
        tmp_path.glob("*/rdd-*/part-*")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))

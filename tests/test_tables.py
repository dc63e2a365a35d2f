"""Tests for lake table contents after loads, failures, and a restart with an empty catalog."""

import json
import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snaplake.lake import DailyTable, Lake
from snaplake.lake.catalog import CatalogPartitions
from snaplake.operators.reshape import SchemaConflictError
from snaplake.schemas import QUOTES
from snaplake.sources.files import FileSystem
from snaplake.sources.manifest import Manifest
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    with_executor_failure,
    file_operations,
    read_all_files,
    clear_catalog,
    make_df,
    local_path,
)


def make_daily_df(spark, *rows):
    return make_df(spark, rows, "id string, ingest_date date")


def read_table_rows(table):
    return table.read().select("id", "ingest_date")


@pytest.fixture
def table(spark, lake):
    table = lake.daily("things")
    table.append(make_daily_df(spark, ("a", DAY_1), ("b", DAY_2)), "first")
    return table


def test_append_skips_duplicate_load_and_adds_new_load(spark, table):
    table.append(make_daily_df(spark, ("a", DAY_1), ("b", DAY_2)), "first")
    table.append(make_daily_df(spark, ("b", DAY_2)), "second")
    assert_rows_equal(
        read_table_rows(table), [("a", DAY_1), ("b", DAY_2), ("b", DAY_2)]
    )
    partition_columns = [
        column.name
        for column in spark.catalog.listColumns(table.name)
        if column.isPartition
    ]
    assert partition_columns == ["ingest_date", "load_id"]


def test_retrying_partial_load_appends_missing_partitions(spark, table):
    table.append(
        make_daily_df(spark, ("a", DAY_1), ("b", DAY_2), ("c", DAY_3)), "first"
    )
    assert_rows_equal(
        read_table_rows(table), [("a", DAY_1), ("b", DAY_2), ("c", DAY_3)]
    )


def test_replace_overwrites_only_target_partitions(spark, table):
    table.append(make_daily_df(spark, ("b2", DAY_2), ("c", DAY_3)), "second")
    table.replace(make_daily_df(spark, ("new", DAY_2)), "again", days=[DAY_2, DAY_3])
    assert_rows_equal(read_table_rows(table), [("a", DAY_1), ("new", DAY_2)])
    table.append(make_daily_df(spark, ("later", DAY_2), ("back", DAY_3)), "third")
    assert_rows_equal(
        read_table_rows(table),
        [("a", DAY_1), ("new", DAY_2), ("later", DAY_2), ("back", DAY_3)],
    )


@pytest.mark.parametrize("write", [DailyTable.append, DailyTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    files_before = read_all_files(local_path(table.location))
    with pytest.raises(Exception, match="made to fail"):
        write(
            table, with_executor_failure(make_daily_df(spark, ("x", DAY_2))), "broken"
        )
    assert_rows_equal(read_table_rows(table), [("a", DAY_1), ("b", DAY_2)])
    assert read_all_files(local_path(table.location)) == files_before


@pytest.mark.parametrize("statements_run", [0, 1, 2, 3])
def test_interrupted_catalog_update_recovers_on_reopen(
    spark, lake, table, monkeypatch, statements_run
):
    table.append(make_daily_df(spark, ("b2", DAY_2)), "second")
    allowed_calls = iter(range(statements_run))
    original_alter = CatalogPartitions._alter

    def alter_or_interrupt(partitions, clause):
        if next(allowed_calls, None) is None:
            raise KeyboardInterrupt
        original_alter(partitions, clause)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogPartitions, "_alter", alter_or_interrupt)
        table.replace(make_daily_df(spark, ("new", DAY_2)), "again")
    assert not read_table_rows(table).filter(F.col("ingest_date") == DAY_2).isEmpty()
    assert_rows_equal(
        read_table_rows(Lake(spark, lake.root).daily("things")),
        [("a", DAY_1), ("new", DAY_2)],
    )


def test_append_conforms_loads_to_table_schema(spark, lake):
    table = lake.daily("typed")
    table.append(
        make_df(spark, [("a", 1.5, DAY_1)], "id string, size double, ingest_date date"),
        "first",
    )
    table.append(
        make_df(spark, [(DAY_1, "x", 2)], "ingest_date date, unknown string, size int"),
        "drifted",
    )
    with pytest.raises(SchemaConflictError, match="size is string"):
        table.append(
            make_df(spark, [("3", DAY_1)], "size string, ingest_date date"),
            "conflicting",
        )
    assert_rows_equal(
        table.read().drop("load_id"), [("a", 1.5, DAY_1), (None, 2.0, DAY_1)]
    )


def test_publish_replaces_entire_table_even_when_reading_from_it(spark, lake):
    table = lake.published("numbers")
    first_version_df = table.publish(spark.range(3), note="first")
    table.publish(table.read().selectExpr("id + 10 AS id"), note="second")
    assert_rows_equal(spark.table(table.name), [(10,), (11,), (12,)])
    assert_rows_equal(first_version_df, [(0,), (1,), (2,)])
    assert_rows_equal(
        table.publish(spark.range(1).selectExpr("array(struct(id)) AS other")),
        [([(0,)],)],
    )
    assert table.properties == {}


def test_failed_publish_preserves_previous_version(spark, lake):
    table = lake.published("numbers")
    table.publish(spark.range(2), note="kept")
    with pytest.raises(Exception, match="made to fail"):
        table.publish(with_executor_failure(spark.range(5)), note="lost")
    assert_rows_equal(spark.table(table.name), [(0,), (1,)])
    assert Lake(spark, lake.root).published("numbers").properties == {"note": "kept"}


def test_publish_deletes_only_versions_from_current_run(spark, lake):
    lake.published("numbers").publish(spark.range(1))
    table = Lake(spark, lake.root).published("numbers")
    for num_rows in range(2, 6):
        table.publish(spark.range(num_rows))
    assert lake.files.names(table.location) == ["v00000001", "v00000004", "v00000005"]


def test_open_lake_sees_writes_from_another_instance(spark, lake):
    published_table = lake.published("numbers")
    daily_table = lake.daily("things")
    other_lake = Lake(spark, lake.root)
    other_lake.published("numbers").publish(spark.range(1), note="theirs")
    other_lake.daily("things").append(make_daily_df(spark, ("a", DAY_1)), "theirs")
    assert published_table.properties == {"note": "theirs"}
    assert_rows_equal(published_table.publish(spark.range(2)), [(0,), (1,)])
    daily_table.append(make_daily_df(spark, ("b", DAY_1)), "ours")
    assert_rows_equal(read_table_rows(daily_table), [("a", DAY_1), ("b", DAY_1)])


def test_filesystem_does_not_delete_or_overwrite_unowned_paths(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    fs = FileSystem(spark, str(tmp_path))
    fs.discard(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        fs.write_text(str(tmp_path / "theirs"), "lost")
    with pytest.raises(FileExistsError):
        fs.claim(str(tmp_path), "_mine.json", {})
    fs.discard(str(tmp_path))
    assert (tmp_path / "theirs").read_text() == "kept"


def test_attach_restores_catalog_from_storage(spark, lake, table):
    table.replace(make_daily_df(spark, ("new", DAY_2)), "again")
    table.clear([DAY_1], "dropped")
    lake.published("numbers").publish(spark.range(1))
    clear_catalog(spark, lake)
    Lake(spark, lake.root).attach()
    assert_rows_equal(
        spark.sql(f"SELECT id, ingest_date FROM {table.name}"), [("new", DAY_2)]
    )
    assert_rows_equal(spark.table(f"{lake.name}_serving.numbers"), [(0,)])
    assert spark.table(f"{lake.name}_views.price_quote_view").schema == QUOTES.schema


def test_lake_rejects_conflicting_or_invalid_names(spark, tmp_path):
    Lake(spark, str(tmp_path / "one"), "shared_name")
    shutil.copytree(tmp_path / "one", tmp_path / "copy")
    for root, name in (
        ("two", "shared_name"),
        ("copy", None),
        ("one", "renamed"),
        ("three", "not a name"),
    ):
        with pytest.raises(ValueError, match="name"):
            Lake(spark, str(tmp_path / root), name)


def test_open_and_append_file_operations_are_independent_of_partition_count(
    spark, tmp_path
):
    def record_file_operations(num_days):
        lake = Lake(spark, str(tmp_path / str(num_days)))
        table = lake.daily("things")
        table.append(make_daily_df(spark, ("old", DAY_1)), "first")
        (load,) = table.loads(DAY_1)
        past_days = [DAY_1 - timedelta(offset) for offset in range(1, num_days)]
        Manifest(lake.files, table.location).commit(
            {str(day): [replace(load, day=day).as_json()] for day in past_days}
        )
        clear_catalog(spark, lake)
        with file_operations() as calls:
            table = Lake(spark, lake.root).daily("things")
            table.append(make_daily_df(spark, ("new", DAY_2)), "second")
            assert_rows_equal(table.read_day(table.newest_day()), [("new", DAY_2)])
        assert len(table.days()) == num_days + 1 and not spark.catalog.tableExists(
            table.name
        )
        return [name for name, _ in calls]

    baseline_operations = record_file_operations(3)
    assert (
        baseline_operations == record_file_operations(1000)
        and "move" not in baseline_operations
    )


def test_write_interrupted_before_commit_is_not_visible(
    spark, lake, table, monkeypatch
):
    df = make_daily_df(spark, ("x", DAY_1), ("y", DAY_3))
    original_write_text = FileSystem.write_text

    def write_half_then_interrupt(fs, path, text):
        original_write_text(fs, path, text[: len(text) // 2])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "write_text", write_half_then_interrupt)
        table.replace(df, "again", [DAY_2])
    reopened = Lake(spark, lake.root).daily("things")
    assert_rows_equal(read_table_rows(reopened), [("a", DAY_1), ("b", DAY_2)])
    reopened.replace(df, "again", [DAY_2])
    assert_rows_equal(read_table_rows(reopened), [("x", DAY_1), ("y", DAY_3)])
    assert [
        len(reopened.abandoned(cutoff))
        for cutoff in (datetime(2000, 1, 1), datetime.max)
    ] == [0, 1]


def test_legacy_table_without_manifest_is_migrated(spark, lake):
    location = local_path(lake.root) / "serving" / "things"
    for load_id, row_id in (
        ("000001-add-first", "replaced"),
        ("000002-replace-again", "kept"),
    ):
        load_dir = location / f"ingest_date={DAY_1}" / f"load_id={load_id}"
        make_df(spark, [(row_id,)], "id string").write.parquet(str(load_dir))
    (load_dir / "_notes.json").write_text(json.dumps({"origins": ["landing/a.csv"]}))
    (location / "_schema.json").write_text(make_daily_df(spark).schema.json())
    table = lake.attach()[-1]
    table.append(make_daily_df(spark, ("skipped", DAY_1), ("new", DAY_2)), "first")
    assert_rows_equal(read_table_rows(table), [("kept", DAY_1), ("new", DAY_2)])
    assert table.origins(DAY_1) == {"landing/a.csv"} and len(table.superseded()) == 1


def test_table_stays_readable_if_schema_change_fails_at_any_step(
    spark, lake, monkeypatch
):
    table = lake.published("numbers")
    original_sql = spark.sql
    observed_rows = []
    for _ in range(2):
        table.publish(spark.range(1))

    def read_then_execute(statement):
        observed_rows.append(tuple(spark.table(table.name).first()))
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", read_then_execute)
    table.publish(spark.range(1).selectExpr("'text' AS id", "2 AS added"))
    assert list(dict.fromkeys(observed_rows)) == [(0,), ("text", 2)]
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: original_sql(statement.replace("ALTER VIEW", "made to fail")),
    )
    with pytest.raises(Exception, match="made to fail"):
        table.publish(spark.range(5, 6))
    monkeypatch.undo()
    assert_rows_equal(spark.table(table.name), [("text", 2)])
    assert_rows_equal(Lake(spark, lake.root).published("numbers").read(), [(5,)])
    assert len(spark.catalog.listTables(f"{lake.name}_serving")) == 3


def test_incomplete_version_is_skipped(spark, lake):
    table = lake.published("numbers")
    table.publish(spark.range(1))
    spark.range(9).write.parquet(f"{table.location}/v00000002")
    (local_path(table.location) / "v00000002" / "_details.json").write_text(
        '{"schema": '
    )
    reopened = Lake(spark, lake.root).published("numbers")
    assert_rows_equal(reopened.read(), [(0,)])
    assert_rows_equal(reopened.publish(spark.range(1, 2)), [(1,)])
    assert len(reopened.superseded()) == 2

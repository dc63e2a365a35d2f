"""Tests for point-in-time restore and supplier purge."""

import pytest

from snaplake.cli import main
from snaplake.history.components import upsert_component_master
from snaplake.history.quotes import merge_quote_book
from snaplake.lake import DailyTable, Lake
from snaplake.plans.corrections import purge_supplier, restore_lake, stored_quotes
from snaplake.plans.loading import import_history, load_staged, reload_day
from snaplake.plans.maintenance import expire_and_compact, reclaimable_files
from snaplake.plans.serving import DASHBOARD_TABLE, rebuild_serving
from snaplake.quality.load_log import lake_load_log
from snaplake.schemas import COMPONENTS, QUOTES
from snaplake.sources.staging import get_staging_path
from snaplake.streaming.ingest import load_new_staged
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    at,
    make_bill,
    make_component,
    with_executor_failure,
    read_all_files,
    make_df,
    local_path,
    quote,
    simulate_storage_cleanup,
    collect_records,
    write_archive,
)

REFERENCE_TIME = at(DAY_2)
QUOTE_ROWS = [
    quote("on time", DAY_1),
    quote("on time", DAY_1, supplier="  s-2 and a remark"),
    quote("late", DAY_1, loaded_at=at(DAY_3), supplier=None),
    quote("at the moment", DAY_2, supplier="S-22"),
    quote("retried", DAY_2, loaded_at=at(DAY_2, 9), supplier="\tS-2"),
    quote("newest", DAY_3, supplier="S-2"),
]


@pytest.fixture
def archive(lake, tmp_path):
    tables = {
        "bill_of_materials": [make_bill("retried", ("C", "1"), day=DAY_3)],
        "comp_boss": [make_component("C")],
    }
    archive_dir = write_archive(tmp_path / "archive", price_quote=QUOTE_ROWS, **tables)
    import_history(lake, archive_dir)
    lake.attach()
    rebuild_serving(lake)
    return archive_dir


def names(df):
    return sorted(row[0] for row in df.collect())


@pytest.mark.parametrize("is_compacted", [False, True])
def test_restore_rolls_back_later_loads_and_allows_reimport(
    spark, lake, archive, is_compacted
):
    if is_compacted:
        expire_and_compact(lake)
    assert_rows_equal(
        restore_lake(spark, lake.root, REFERENCE_TIME),
        [
            ("lake", "price_quote", DAY_1, 3, 2),
            ("lake", "price_quote", DAY_2, 2, 1),
            ("lake", "price_quote", DAY_3, 1, 0),
            ("lake", "bill_of_materials", DAY_3, 1, 0),
            ("lake", "comp_boss", DAY_1, 1, 1),
            ("views", "price_quote", DAY_2, 1, 1),
            ("views", "bill_of_materials", None, 1, 0),
            ("views", "comp_boss", DAY_1, 1, 1),
            ("serving", "bill_of_materials_unpivot", None, 8, 0),
            ("serving", "nested_materials", None, 1, 0),
            ("serving", "flat_grafico", None, 1, 1),
        ],
    )
    assert names(spark.table(f"{lake.name}_views.price_quote_view")) == [
        "at the moment"
    ]
    files_before = read_all_files(local_path(lake.root))
    restore_lake(spark, lake.root, REFERENCE_TIME)
    assert read_all_files(local_path(lake.root)) == files_before
    for _ in range(2):
        import_history(lake, archive)
    assert names(lake.history(QUOTES)) == sorted(
        row["tube_assembly_id"] for row in QUOTE_ROWS
    )


def test_rolled_back_directory_can_be_loaded_again(spark, lake, tmp_path, monkeypatch):
    def load_both():
        for name, hour in (("early", 1), ("late", 9)):
            make_df(spark, [quote(name)], QUOTES.schema).write.mode("ignore").parquet(
                str(tmp_path / name)
            )
            load_staged(lake, QUOTES, str(tmp_path / name), DAY_2, at(DAY_2, hour))

    load_both()
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    main(["restore", lake.root, REFERENCE_TIME.isoformat()])
    assert names(lake.history(QUOTES)) == ["early"]
    load_both()
    load_both()
    assert names(lake.history(QUOTES)) == ["early", "late"]


def test_stream_reingests_rolled_back_directory(spark, lake):
    make_df(spark, [quote("a")], QUOTES.schema).write.parquet(
        get_staging_path(lake.root, QUOTES.name, DAY_1)
    )
    load_new_staged(lake)
    restore_lake(spark, lake.root, REFERENCE_TIME)
    assert names(lake.history(QUOTES)) == []
    load_new_staged(lake)
    load_new_staged(lake)
    assert names(lake.history(QUOTES)) == ["a"]


def test_purge_removes_supplier_permanently(spark, lake, archive):
    expected = [
        (row["tube_assembly_id"], row["supplier"], None)
        for row in (QUOTE_ROWS[0], *QUOTE_ROWS[2:5])
    ]
    expected += [("at the moment", "S-22", 0), ("retried", "\tS-2", 1)]
    stored_df = stored_quotes(purge_supplier(spark, lake.root, "S-2"))
    assert_rows_equal(
        stored_df.select("tube_assembly_id", "supplier", "element_count"), expected
    )
    assert names(spark.table(f"{lake.name}_views.price_quote_view")) == [
        "at the moment",
        "retried",
    ]
    assert not spark.catalog.tableExists(
        f"{lake.published(DASHBOARD_TABLE).name}_v00000001"
    )
    files_before = read_all_files(local_path(lake.root))
    import_history(lake, archive)
    purge_supplier(spark, lake.root, "S-2")
    assert read_all_files(local_path(lake.root)) == files_before


@pytest.mark.parametrize(
    ("correct", "argument", "left"),
    [
        (restore_lake, REFERENCE_TIME, ["at the moment"]),
        (purge_supplier, "S-2", ["at the moment", "retried"]),
    ],
)
def test_failed_correction_preserves_dashboard_and_can_be_retried(
    spark, lake, archive, monkeypatch, correct, argument, left
):
    original_replace = DailyTable.replace

    def failing_replace(table, df, *args, **kwargs):
        original_replace(table, with_executor_failure(df), *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(DailyTable, "replace", failing_replace)
        correct(spark, lake.root, argument)
    assert names(lake.published(DASHBOARD_TABLE).read()) == ["newest"]
    correct(spark, lake.root, argument)
    assert names(Lake(spark, lake.root).published(DASHBOARD_TABLE).read()) == left


def reload_quotes(lake, hour, *quotes):
    return reload_day(
        lake, QUOTES, make_df(lake.spark, quotes, QUOTES.schema), DAY_1, at(DAY_1, hour)
    )


def restore_and_get_names(lake, hour):
    restore_lake(lake.spark, lake.root, at(DAY_1, hour))
    return names(lake.history(QUOTES))


@pytest.fixture
def reloaded(lake, tmp_path):
    """Return a lake with one daily partition built from two loads, compacted, then reloaded at 06:00."""
    good_quotes = [
        quote("good", loaded_at=at(DAY_1, 1)),
        quote("also good", supplier="S-2", loaded_at=at(DAY_1, 3)),
    ]
    import_history(lake, write_archive(tmp_path / "archive", price_quote=good_quotes))
    expire_and_compact(lake)
    reload_quotes(lake, 6, quote("bad"))
    return lake


def test_restore_recovers_rows_replaced_by_reloads(reloaded):
    reload_quotes(reloaded, 9)
    assert [restore_and_get_names(reloaded, hour) for hour in (7, 4, 4, 2)] == [
        ["bad"],
        *[["also good", "good"]] * 2,
        ["good"],
    ]
    assert reload_quotes(reloaded, 6, quote("mended"))
    assert restore_and_get_names(reloaded, 4) == ["good"]


def test_restore_does_not_recover_superseded_rows_of_purged_supplier(spark, reloaded):
    purge_supplier(spark, reloaded.root, "s-2")
    assert restore_and_get_names(reloaded, 4) == ["good"]


def test_restore_fails_without_changes_when_required_files_were_reclaimed(
    spark, reloaded
):
    reload_day(
        reloaded,
        COMPONENTS,
        make_df(spark, [make_component("C")], COMPONENTS.schema),
        DAY_1,
        at(DAY_1, 6),
    )
    simulate_storage_cleanup(reclaimable_files(reloaded))
    files_before = read_all_files(local_path(reloaded.root))
    with pytest.raises(FileNotFoundError, match="no longer has"):
        restore_and_get_names(reloaded, 4)
    assert read_all_files(local_path(reloaded.root)) == files_before


def test_load_log_reports_status_of_each_load(spark, reloaded):
    restore_and_get_names(reloaded, 4)
    simulate_storage_cleanup(reclaimable_files(reloaded)[:1])
    assert_rows_equal(
        lake_load_log(spark, reloaded.root).drop("source", "ingest_date"),
        [
            (1, "add", at(DAY_1, 1), "compacted", False, 0),
            (2, "add", at(DAY_1, 3), "compacted", True, 0),
            (3, "replace", None, "reload", True, 0),
            (4, "replace", at(DAY_1, 6), "undone", True, 0),
            (5, "replace", None, "shown", True, 2),
        ],
    )


def test_restore_does_not_recover_expired_partition(spark, reloaded):
    reload_day(
        reloaded,
        QUOTES,
        make_df(spark, [quote("next")], QUOTES.schema),
        DAY_2,
        at(DAY_1, 2),
    )
    expire_and_compact(reloaded, keep=1)
    assert restore_and_get_names(reloaded, 4) == ["next"]


@pytest.mark.parametrize("merge", [merge_quote_book, upsert_component_master])
def test_merged_tables_drop_rolled_back_loads_but_retain_expired_days(
    spark, lake, tmp_path, merge
):
    def build_archive(name, *rows):
        quotes = [
            quote(key, day, cost=value, loaded_at=loaded_at)
            for key, day, value, loaded_at in rows
        ]
        components = [
            make_component(key, day, height_over_tube=value, loaded_at=loaded_at)
            for key, day, value, loaded_at in rows
        ]
        return write_archive(tmp_path / name, price_quote=quotes, comp_boss=components)

    first_day_rows = [
        (key, DAY_1, 1.0, at(DAY_1))
        for key in ("steady", "only expired", "back by mistake")
    ]
    good_archive = build_archive(
        "good",
        *first_day_rows,
        ("steady", DAY_2, 1.0, REFERENCE_TIME),
        ("left out", DAY_2, 2.0, REFERENCE_TIME),
    )
    last_day_rows = [
        (key, DAY_3, 99.0, at(DAY_3))
        for key in ("steady", "back by mistake", "never real")
    ]
    for archive_dir in (
        good_archive,
        build_archive("bad", *last_day_rows, ("left out", DAY_2, 99.0, at(DAY_3))),
    ):
        import_history(lake, archive_dir)
    merge(spark, lake.root, lake.root)
    expire_and_compact(lake, keep=2)
    restore_lake(spark, lake.root, REFERENCE_TIME)
    assert_rows_equal(
        merge(spark, lake.root, lake.root), collect_records(merge(spark, good_archive))
    )

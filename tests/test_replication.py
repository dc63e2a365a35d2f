"""Tests for the standby replica: consistency, incremental replication and failover."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from snaplake.cli import main
from snaplake.lake import DailyTable, Lake
from snaplake.plans.corrections import purge_supplier, restore_lake
from snaplake.plans.loading import import_history, reload_day
from snaplake.plans.maintenance import expire_and_compact, reclaimable_files
from snaplake.plans.refresh import refresh_day
from snaplake.plans.replication import (
    ReplicaDivergedError,
    diff_loads,
    diff_replica,
    replicate_lake,
    active_loads,
)
from snaplake.plans.serving import DASHBOARD_TABLE, rebuild_serving
from snaplake.schemas import ASSEMBLY_ID, QUOTES, SOURCES
from snaplake.session import checkpoint_to_parquet
from snaplake.sources.archive import Archive
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    at,
    file_operations,
    read_all_files,
    clear_catalog,
    make_df,
    write_landing_file,
    local_path,
    get_max_buffered_rows,
    quote,
    simulate_storage_cleanup,
    collect_records,
    settings,
    spark_events,
    write_archive,
)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "standby copy"


@pytest.fixture
def replicate(spark, lake, target):
    """Provide a function that replicates the lake, asserts the quotes match, and returns the rows copied per day."""

    def run():
        report_df = replicate_lake(spark, lake.root, str(target))
        assert_rows_equal(
            Lake(spark, str(target)).history(QUOTES),
            collect_records(lake.history(QUOTES)),
        )
        return dict(report_df.select("ingest_date", "rows_shipped").collect())

    return run


@pytest.fixture
def deliver(lake, tmp_path):
    def import_quotes(*quotes):
        import_history(
            lake,
            write_archive(tmp_path / "archive", price_quote=list(quotes)),
            [QUOTES],
        )

    lake.create_tables()
    import_quotes(
        quote("a"),
        quote("b", DAY_2),
        quote("b", DAY_2),
        quote("c", DAY_2, supplier="S-2", loaded_at=at(DAY_2, 6)),
    )
    return import_quotes


def reload_quotes(lake, day, *assembly_ids):
    reload_day(
        lake,
        QUOTES,
        make_df(lake.spark, map(quote, assembly_ids), QUOTES.schema),
        day,
        at(DAY_3, 9),
    )


def collect_assembly_ids(df):
    return "".join(sorted(row[0] for row in df.collect()))


def test_replicates_edge_case_values_unchanged_without_renaming_files(
    spark, lake, target, odd_archive, monkeypatch
):
    import_history(lake, odd_archive)
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    files_before = read_all_files(local_path(lake.root))
    with file_operations() as calls:
        main(["replicate", lake.root, str(target), "--verify"])
    assert (
        "move" not in dict(calls)
        and read_all_files(local_path(lake.root)) == files_before
    )
    for source in SOURCES:
        assert_rows_equal(
            Lake(spark, str(target)).history(source),
            collect_records(lake.history(source)),
        )


def test_replication_is_incremental(spark, lake, target, deliver, replicate):
    assert replicate() == {DAY_1: 1, DAY_2: 3}
    files_before = read_all_files(target)
    initial_loads_df = checkpoint_to_parquet(active_loads(Lake(spark, str(target))))
    expire_and_compact(lake)
    simulate_storage_cleanup(reclaimable_files(lake))
    assert replicate() == {} and read_all_files(target) == files_before
    deliver(quote("d", DAY_2, loaded_at=at(DAY_3)))
    reload_quotes(lake, DAY_1, "x", "x")
    assert replicate() == {DAY_1: 2, DAY_2: 1}
    assert_rows_equal(
        diff_loads(initial_loads_df, Lake(spark, str(target))).drop("source"),
        [
            (DAY_1, at(DAY_1), "dropped", 0, 0),
            (DAY_1, at(DAY_3, 9), "added", 2, 1),
            (DAY_2, at(DAY_2), "kept", 2, 1),
            (DAY_2, at(DAY_2, 6), "kept", 1, 1),
            (DAY_2, at(DAY_3), "added", 1, 1),
        ],
    )


def test_purge_restore_and_expiration_propagate_to_replica(
    spark, lake, target, deliver, replicate
):
    deliver(quote("d", DAY_3), quote("e", DAY_3, supplier="S-2"))
    replicate()
    replica = Lake(spark, str(target))
    rebuild_serving(replica)
    purge_supplier(spark, lake.root, "S-2")
    replicate()
    assert collect_assembly_ids(replica.published(DASHBOARD_TABLE).read()) == "d"
    restore_lake(spark, lake.root, at(DAY_2, 12))
    expire_and_compact(lake, keep=1)
    assert replicate() == {DAY_1: 0, DAY_3: 0}
    assert (
        collect_assembly_ids(spark.table(f"{replica.name}_views.price_quote_view"))
        == "bb"
    )


def test_interrupted_replication_is_atomic_per_partition_and_resumable(
    spark, lake, target, deliver, replicate, monkeypatch
):
    replicate()
    reload_quotes(lake, DAY_1, "x")
    reload_quotes(lake, DAY_2, "y")
    deliver(quote("z", DAY_2, loaded_at=at(DAY_3, 10)))
    original_set_day = DailyTable.set_day

    def interrupt_before_second_day(table, day, *args):
        if day == DAY_2:
            raise KeyboardInterrupt
        original_set_day(table, day, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyTable, "set_day", interrupt_before_second_day)
        replicate()
    assert collect_assembly_ids(Lake(spark, str(target)).history(QUOTES)) == "bbcx"
    assert replicate() == {DAY_2: 2}


def test_write_with_duplicate_part_file_is_not_committed(
    spark, lake, target, deliver, replicate, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def write_with_duplicate_part_file(writer, path):
        original_parquet(writer, path)
        shutil.copy(
            next(local_path(path).glob("part-*")),
            local_path(path) / "part-again.parquet",
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="instead of"):
        patch.setattr(DataFrameWriter, "parquet", write_with_duplicate_part_file)
        replicate()
    assert Lake(spark, str(target)).history(QUOTES).isEmpty() and not list(
        target.rglob("*.parquet")
    )
    replicate()


def test_daily_refresh_continues_on_replica_after_failover(
    spark, lake, target, replicate
):
    for root in (local_path(lake.root), target):
        write_landing_file(root, DAY_1, "price_quote.csv", ASSEMBLY_ID, "a")
    refresh_day(spark, lake.root, DAY_1, retry_delay=0)
    replicate()
    shutil.rmtree(local_path(lake.root))
    clear_catalog(spark, Lake(spark, str(target)))
    write_landing_file(target, DAY_2, "price_quote.csv", ASSEMBLY_ID, "b")
    for day, expected_ids in ((DAY_1, "a"), (DAY_2, "b")):
        replica = refresh_day(spark, str(target), day, retry_delay=0)
        assert (
            collect_assembly_ids(replica.published(DASHBOARD_TABLE).read())
            == expected_ids
        )
    assert collect_assembly_ids(replica.history(QUOTES)) == "ab"


def test_diverged_replica_is_not_overwritten(spark, lake, target, deliver, replicate):
    replicate()
    reload_quotes(Lake(spark, str(target)), DAY_1, "ours")
    reload_quotes(lake, DAY_1, "theirs")
    reload_quotes(lake, DAY_2, "theirs")
    files_before = read_all_files(target)
    with pytest.raises(ReplicaDivergedError):
        replicate()
    assert read_all_files(target) == files_before


def test_checksum_detects_modified_replica_file(
    spark, lake, target, deliver, replicate
):
    replicate()
    (path,) = target.rglob(f"ingest_date={DAY_1}/*/part-*")
    arrow_table = pq.ParquetFile(path).read()
    pq.write_table(
        arrow_table.set_column(0, ASSEMBLY_ID, [["changed"]]),
        path.with_name("part-other.parquet"),
    )
    path.unlink()
    clear_catalog(spark, Lake(spark, str(target)))
    assert_rows_equal(
        diff_replica(lake, Lake(spark, str(target))), [(QUOTES.name, DAY_1, 1, 1)]
    )


def test_replicates_to_different_file_system(spark, lake, target, deliver):
    target.mkdir()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.standby.link./bucket", target.as_uri()
    )
    replicate_lake(spark, lake.root, "viewfs://standby/bucket/tubes")
    replica = Lake(spark, "viewfs://standby/bucket/tubes")
    assert diff_replica(lake, replica).isEmpty()
    reload_quotes(replica, DAY_3, "x")
    assert collect_assembly_ids(replica.current(QUOTES)) == "x"


def test_replication_requires_existing_source_and_different_target(spark, lake, target):
    with pytest.raises(FileNotFoundError):
        replicate_lake(spark, str(target), lake.root)
    with pytest.raises(ValueError, match="own copy"):
        replicate_lake(spark, lake.root, lake.root)
    assert replicate_lake(spark, lake.root, str(target)).isEmpty()


def test_distinct_count_does_not_buffer_whole_file_in_one_task(spark, tmp_path):
    rows = [quote(f"TA-{n % 3000}") for n in range(4000)]
    archive = Archive(spark, write_archive(tmp_path / "many", price_quote=rows))
    initial_loads_df = checkpoint_to_parquet(active_loads(archive))
    with settings(spark, {"spark.snaplake.taskRows": "250"}), spark_events(
        spark, tmp_path / "events"
    ) as events:
        assert_rows_equal(
            diff_loads(initial_loads_df, archive),
            [("price_quote", DAY_1, at(DAY_1), "kept", 4000, 3000)],
        )
    assert 0 < get_max_buffered_rows(events) < 500


def test_heavily_duplicated_row_counts_as_one_distinct_row(spark, any_size, tmp_path):
    rows = [quote(None, cost=None)] * 300 + [quote(f"TA-{n % 50}") for n in range(100)]
    archive = Archive(
        spark, write_archive(tmp_path / "copies", parts=2, price_quote=rows)
    )
    diff_df = diff_loads(checkpoint_to_parquet(active_loads(archive)), archive)
    assert_rows_equal(diff_df, [("price_quote", DAY_1, at(DAY_1), "kept", 400, 51)])

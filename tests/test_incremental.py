"""Tests that streaming and merge results do not depend on input order, batching, restarts or replays."""

import os
import re
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from snaplake.jobs import JOBS
from snaplake.lake import DailyTable, Lake
from snaplake.operators.skew import MIN_HOT_ROWS_SETTING
from snaplake.plans.corrections import restore_lake
from snaplake.plans.loading import import_history, load_day, reload_day
from snaplake.plans.maintenance import expire_and_compact, reclaimable_files
from snaplake.plans.serving import DASHBOARD_TABLE, compact_attributes, rebuild_serving
from snaplake.quality.loads import daily_counts
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENTS, QUOTES, SOURCES
from snaplake.session import TASK_ROWS_SETTING
from snaplake.sources.archive import Archive
from snaplake.sources.file_streams import BATCH_BYTES_SETTING
from snaplake.sources.staging import get_staging_path
from snaplake.streaming.ingest import load_new_staged
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_bill,
    make_component,
    file_operations,
    read_all_files,
    make_df,
    local_path,
    get_max_buffered_rows,
    quote,
    collect_records,
    settings,
    spark_events,
    get_task_metrics,
    write_archive,
    write_part_file,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
MERGE_JOBS = ["upsert_component_master", "merge_quote_book"]


def split_into_batches(seed, num_batches):
    """Yield the edge-case tables in batches. Loads arrive in random order, and a load may span batches."""
    tables = generate_edge_case_tables(seed)
    rng = Random(seed)
    for source in SOURCES:
        sorted_rows = sorted(tables[source.name], key=lambda row: row["loaded_at"])
        loads = [
            list(rows) for _, rows in groupby(sorted_rows, lambda row: row["loaded_at"])
        ]
        rng.shuffle(loads)
        tables[source.name] = [row for load in loads for row in load]
    for batch_index in range(num_batches):
        start, end = batch_index / num_batches, (batch_index + 1) / num_batches
        batch = {
            name: rows[int(start * len(rows)) : int(end * len(rows))]
            for name, rows in tables.items()
        }
        yield batch | {
            "landing_files": tables["landing_files"] if batch_index == 0 else []
        }


def write_batch(archive_dir, tables):
    for name, rows in tables.items():
        write_part_file(archive_dir, name, rows)
    return str(archive_dir)


def drop_last_checkpoint_commit(lake):
    """Simulate each stream failing after writing its last micro-batch but before committing it to the checkpoint."""
    for commits_dir in local_path(lake.root).glob("checkpoints/*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()),
            default=0,
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def test_late_data_shifts_price_change_and_reload_retracts_it(spark, lake, tmp_path):
    steps = [
        ([quote("a", DAY_1, cost=1.0), quote("a", DAY_3, cost=2.0)], [(DAY_3, DAY_1)]),
        ([quote("a", DAY_2, cost=2.0)], [(DAY_2, DAY_1)]),
        ([quote("a", DAY_1, cost=2.0, loaded_at=at(DAY_3))], []),
    ]
    for rows, expected in steps:
        archive_dir = write_archive(tmp_path / "archive", price_quote=rows)
        changes_df = JOBS["stream_price_changes"](spark, archive_dir, lake.root)
        assert_rows_equal(changes_df.select("ingest_date", "previous_date"), expected)


def test_late_bill_retracts_unmatched_quotes(spark, lake, tmp_path):
    job = JOBS["stream_quotes_missing_bills"]
    archive_dir = write_archive(
        tmp_path / "archive",
        price_quote=[quote("a", day) for day in (DAY_1, DAY_2, DAY_3, DAY_3)],
    )
    assert_rows_equal(
        job(spark, archive_dir, lake.root),
        [(DAY_1, "a", 1), (DAY_2, "a", 1), (DAY_3, "a", 2)],
    )
    write_archive(tmp_path / "archive", bill_of_materials=[make_bill("a", day=DAY_1)])
    assert_rows_equal(job(spark, archive_dir, lake.root), [(DAY_3, "a", 2)])


def test_enriched_quotes_are_written_to_daily_partitions_without_sorting(
    spark, tmp_path
):
    archive_dir = write_archive(
        tmp_path / "archive",
        price_quote=[quote("TA-1", day) for day in [DAY_1, DAY_2, DAY_3] * 2],
        bill_of_materials=[make_bill("TA-1", ("C-1", "2"))],
        comp_boss=[make_component("C-1", weight="3")],
    )
    with spark_events(spark, tmp_path / "events") as events:
        enriched_df = JOBS["stream_quotes_with_components"](
            spark, archive_dir, str(tmp_path / "feed")
        )
    plans = [event.get("physicalPlanDescription", "") for event in events]
    write_plans = [plan for plan in plans if "enriched_quotes/_loads" in plan]
    assert write_plans and not any(
        re.search(r"\bSort \(", plan) for plan in write_plans
    )
    actual_df = enriched_df.selectExpr("ingest_date", "inline(components)")
    assert_rows_equal(
        actual_df, [(day, "C-1", "2", "3") for day in [DAY_1, DAY_2, DAY_3] * 2]
    )


def test_stream_reads_new_loads_and_ignores_compaction(spark, lake, tmp_path):
    def run_stream():
        enriched_df = JOBS["stream_quotes_with_components"](
            spark, lake.root, str(tmp_path / "feed")
        )
        return enriched_df.select("price_id", "ingest_date")

    assert_rows_equal(run_stream(), [])
    two_loads = [quote("a"), quote("b", loaded_at=at(DAY_2))]
    import_history(lake, write_archive(tmp_path / "archive", price_quote=two_loads))
    assert_rows_equal(run_stream(), [("a", DAY_1), ("b", DAY_1)])
    expire_and_compact(lake)
    reload_day(
        lake, QUOTES, make_df(spark, [quote("c")], QUOTES.schema), DAY_2, at(DAY_3)
    )
    assert_rows_equal(run_stream(), [("a", DAY_1), ("b", DAY_1), ("c", DAY_2)])


def test_streams_match_lake_after_reload_expiry_and_compaction(spark, lake, tmp_path):
    def assert_streams_match_lake(*output_dirs):
        rebuild_serving(lake)
        for output_dir in output_dirs:
            serving_df = JOBS["stream_serving_refresh"](
                spark, lake.root, str(tmp_path / output_dir)
            )
            assert_rows_equal(
                serving_df,
                collect_records(
                    compact_attributes(lake.published(DASHBOARD_TABLE).read())
                ),
            )
            enriched_df = JOBS["stream_quotes_with_components"](
                spark, lake.root, str(tmp_path / output_dir)
            )
            columns = ["ingest_date", "cost"]
            assert_rows_equal(
                enriched_df.select(columns),
                collect_records(lake.history(QUOTES).select(columns)),
            )

    def reload_quotes(day, hour, *costs):
        reload_day(
            lake,
            QUOTES,
            make_df(spark, [quote("a", cost=cost) for cost in costs], QUOTES.schema),
            day,
            at(day, hour),
        )

    quotes = [
        quote("a", day, cost=float(hour), loaded_at=at(day, hour))
        for day in (DAY_1, DAY_2, DAY_3)
        for hour in (1, 2)
    ]
    tables = {
        "bill_of_materials": [make_bill("a", ("C", "1"))],
        "comp_boss": [make_component("C")],
    }
    import_history(
        lake, write_archive(tmp_path / "archive", price_quote=quotes, **tables)
    )
    assert_streams_match_lake("running")
    reload_quotes(DAY_3, 9, 7.0)
    drop_last_checkpoint_commit(Lake(spark, str(tmp_path / "running")))
    assert_streams_match_lake("running", "after the reload")
    reload_quotes(DAY_3, 10)
    assert_streams_match_lake("running")
    expire_and_compact(lake, keep=1)
    for pattern in map(local_path, reclaimable_files(lake)):
        for path in pattern.parent.glob(pattern.name):
            path.unlink()
    assert_streams_match_lake("after the expiry")


def test_counting_streams_reset_after_restore(spark, lake, tmp_path):
    def run_stream(job_name):
        return JOBS[job_name](spark, lake.root, str(tmp_path / "feed"))

    for hour in (4, 9):
        load_metadata = {"loaded_at": at(DAY_1, hour)}
        tables = {
            "price_quote": [quote("a", **load_metadata)],
            "comp_boss": [make_component(f"C-{hour}", **load_metadata)],
        }
        import_history(lake, write_archive(tmp_path / "archive", **tables))
    assert_rows_equal(run_stream("stream_quotes_missing_bills"), [(DAY_1, "a", 2)])
    assert_rows_equal(
        run_stream("stream_latest_snapshot").select("component_id"), [("C-9",)]
    )
    restore_lake(spark, lake.root, at(DAY_1, 6))
    for _ in range(2):
        assert_rows_equal(run_stream("stream_quotes_missing_bills"), [(DAY_1, "a", 1)])
        assert_rows_equal(
            run_stream("stream_latest_snapshot").select("component_id"), [("C-4",)]
        )


def test_lines_arriving_before_file_metadata_are_emitted_once(spark, lake, tmp_path):
    def ingest_and_get_slots(file_ids, line_file_ids):
        header = "tube_assembly_id,component_id_1"
        file_rows = [
            {"file_id": n, "source": BILLS.name, "ingest_date": DAY_1, "header": header}
            for n in file_ids
        ]
        line_rows = [{"file_id": n, "line": f"TA-{n},C"} for n in line_file_ids]
        archive_dir = write_archive(
            tmp_path / "archive", landing_files=file_rows, landing_lines=line_rows
        )
        return JOBS["stream_landing_bill_slots"](spark, archive_dir, lake.root).select(
            "tube_assembly_id"
        )

    assert_rows_equal(ingest_and_get_slots([1], [1, 2, 3]), [("TA-1",)])
    drop_last_checkpoint_commit(lake)
    assert_rows_equal(ingest_and_get_slots([2], [2]), [("TA-1",), ("TA-2",), ("TA-2",)])
    for file_ids in ([3], []):
        assert_rows_equal(
            ingest_and_get_slots(file_ids, []),
            [("TA-1",), ("TA-2",), ("TA-2",), ("TA-3",)],
        )


@pytest.mark.parametrize(
    ("name", "old_part"),
    [
        ("stream_supplier_weeks", "year=2020-01-01"),
        ("stream_quotes_missing_bills", f"ingest_date={DAY_1}"),
        ("stream_price_changes", f"quote_prices/.*/ingest_date={DAY_1}"),
        ("stream_latest_snapshot", r"load_id=latest_components\..*\.0/"),
    ],
)
def test_small_batch_does_not_read_or_rewrite_old_partitions(
    spark, lake, tmp_path, name, old_part
):
    old_quotes = [quote("old", quote_date=at(DAY_1.replace(year=2020)))]
    archive_dir = write_archive(
        tmp_path / "archive",
        price_quote=[*old_quotes, quote("a", DAY_2)],
        comp_boss=[make_component("C")],
    )
    JOBS[name](spark, archive_dir, lake.root)
    JOBS[name](
        spark,
        write_archive(tmp_path / "archive", price_quote=[quote("b", DAY_2)]),
        lake.root,
    )

    def read_old_partition_files():
        all_files = read_all_files(local_path(lake.root))
        return {
            path: data
            for path, data in all_files.items()
            if re.search(old_part, str(path))
        }

    old_files = read_old_partition_files()
    assert old_files
    for path in old_files:
        if path.suffix == ".parquet":
            path.write_text("unreadable, made up for the test")
    write_archive(
        tmp_path / "archive",
        price_quote=[quote("a", DAY_3, cost=2.0)],
        comp_boss=[make_component("D")],
    )
    result_df = JOBS[name](spark, archive_dir, lake.root)
    assert read_old_partition_files().keys() == old_files.keys()
    for path, data in old_files.items():
        path.write_bytes(data)
    assert_matches_sql(result_df, archive_dir, name)


def test_backlog_triggers_single_rebuild(spark, lake, tmp_path):
    for assembly_id in "abc":
        archive_dir = write_archive(
            tmp_path / "archive", price_quote=[quote(assembly_id)]
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        JOBS["stream_serving_refresh"](spark, archive_dir, lake.root)
    assert (
        Lake(spark, lake.root).published(DASHBOARD_TABLE).folder.endswith("v00000001")
    )


def test_quote_book_splits_price_runs_on_late_data(spark, any_size, lake, tmp_path):
    def merge_and_count_runs(*prices):
        quotes = [
            quote(assembly_id, DAY_1 + timedelta(day_offset), cost=cost)
            for assembly_id, day_offset, cost in prices
        ]
        archive_dir = write_archive(tmp_path / "archive", price_quote=quotes)
        assert_matches_sql(
            JOBS["merge_quote_book"](spark, archive_dir, lake.root),
            archive_dir,
            "merge_quote_book",
        )
        return dict(
            Lake(spark, lake.root)
            .published("quote_book")
            .read()
            .selectExpr(ASSEMBLY_ID, "size(runs)")
            .collect()
        )

    assert merge_and_count_runs(
        *[
            (assembly_id, day_offset, 1.0)
            for assembly_id in "ab"
            for day_offset in (0, 1, 2, 6, 7, 8, 9)
        ]
    ) == {"a": 1, "b": 1}
    assert merge_and_count_runs(("a", 3, 2.0), ("a", 5, 2.0)) == {"a": 3, "b": 2}
    assert merge_and_count_runs(("a", 4, 1.0), ("b", 4, 1.0)) == {"a": 5, "b": 3}


def test_staged_directory_is_ingested_as_one_load_after_success_marker(spark, lake):
    staging_dir = get_staging_path(lake.root, COMPONENTS.name, DAY_1)
    make_df(
        spark, [make_component(f"C-{n}") for n in range(400)], COMPONENTS.schema
    ).repartition(4).write.parquet(staging_dir)
    for i, path in enumerate(local_path(staging_dir).glob("*.parquet")):
        os.utime(path, (1e9 + i, 1e9 + i))
    success_marker = local_path(staging_dir) / "_SUCCESS"
    success_marker.unlink()
    load_new_staged(lake)
    assert lake.history(COMPONENTS).isEmpty()
    success_marker.touch()
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        load_new_staged(lake)
    assert_rows_equal(
        lake.history(COMPONENTS).groupBy("loaded_at").count().select("count"), [(400,)]
    )
    assert JOBS["component_history"](spark, lake.root).count() == 400


def test_staged_loads_are_ingested_exactly_once(spark, lake):
    def stage_quotes(day, *assembly_ids):
        staging_dir = get_staging_path(lake.root, QUOTES.name, day)
        make_df(spark, map(quote, assembly_ids), QUOTES.schema).write.mode(
            "append"
        ).parquet(staging_dir)
        return local_path(staging_dir)

    def ingest_and_get_counts():
        load_new_staged(Lake(spark, lake.root))
        return daily_counts(Lake(spark, lake.root)).drop("source")

    assert_rows_equal(ingest_and_get_counts(), [])
    stage_quotes(None, "one-off")
    stage_quotes(DAY_3, "a", "b", None)
    assert_rows_equal(ingest_and_get_counts(), [(DAY_3, 3, 3, 2)])
    stage_quotes(DAY_3, "a")
    for path in stage_quotes(DAY_1, "late").iterdir():
        os.utime(path, (1e9, 1e9))
    for _ in range(2):
        assert_rows_equal(ingest_and_get_counts(), [(DAY_1, 1, 1, 1), (DAY_3, 4, 3, 2)])
        drop_last_checkpoint_commit(lake)


def test_distinct_count_does_not_buffer_whole_file_in_one_task(spark, tmp_path):
    quotes = [quote(f"TA-{n // 2}", quantity=n) for n in range(4000)]
    archive = Archive(spark, write_archive(tmp_path / "many", price_quote=quotes))
    with settings(spark, {TASK_ROWS_SETTING: "400"}):
        counts_df = daily_counts(archive)
        with spark_events(spark, tmp_path / "events") as events:
            assert_rows_equal(counts_df, [(QUOTES.name, DAY_1, 4000, 4000, 2000)])
    assert get_max_buffered_rows(events) <= 400


def test_daily_counts_are_exact_and_avoid_skew_with_hot_null_and_duplicate_keys(
    spark, as_if_huge, tmp_path
):
    hot_key_rows = [quote("copied")] * 600 + [
        quote(assembly_id, quantity=n)
        for assembly_id in ("popular", None)
        for n in range(600)
    ]
    edge_case_rows = [
        quote(assembly_id, DAY_2, cost=cost)
        for assembly_id in ("a", "A", "", None)
        for cost in (0.0, -0.0, float("nan"), None)
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path / "odd", parts=3, price_quote=hot_key_rows + edge_case_rows * 2
        ),
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "50"}), spark_events(
        spark, tmp_path / "events"
    ) as events:
        assert_rows_equal(
            daily_counts(archive).drop("source"),
            [(DAY_1, 1800, 1201, 2), (DAY_2, 32, 12, 3)],
        )
    assert (
        max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in get_task_metrics(events)
        )
        < 600
    )


def test_run_without_new_data_reads_no_loads_and_writes_nothing(spark, lake):
    for day, assembly_ids in ((DAY_1, "ab"), (DAY_2, "c"), (DAY_3, "")):
        make_df(spark, map(quote, assembly_ids), QUOTES.schema).write.parquet(
            get_staging_path(lake.root, QUOTES.name, day)
        )
    load_day(lake, QUOTES, DAY_1)
    load_new_staged(lake)
    files_before = read_all_files(local_path(lake.root))
    with file_operations() as calls:
        load_new_staged(Lake(spark, lake.root))
    assert all(
        "/_manifest/" in path if operation == "read_text" else "/staging" in path
        for operation, path in calls
    )
    assert read_all_files(local_path(lake.root)) == files_before and not any(
        "checkpoints" in path.parts for path in files_before
    )
    assert lake.history(QUOTES).count() == 3


def test_run_interrupted_between_batches_resumes_from_manifest(
    spark, lake, monkeypatch
):
    staging_dir = f"{get_staging_path(lake.root, QUOTES.name, DAY_1)}/a retry+ré 100%"
    make_df(spark, [quote(f"TA-{n}") for n in range(30)], QUOTES.schema).repartition(
        3
    ).write.parquet(staging_dir)
    original_append = DailyTable.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise OSError("made to fail")

    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made to fail"
        ):
            patch.setattr(DailyTable, "append", append_then_fail)
            load_new_staged(lake)
        assert 0 < lake.history(QUOTES).count() < 30
        load_new_staged(Lake(spark, lake.root))
    assert_rows_equal(
        lake.history(QUOTES).select(ASSEMBLY_ID), [(f"TA-{n}",) for n in range(30)]
    )

"""End-to-end tests for bootstrap and daily refresh, from CSV files to the dashboard table, including failure recovery."""

import pytest

from snaplake.cli import main
from snaplake.jobs import JOBS
from snaplake.lake import Lake
from snaplake.plans import refresh, serving
from snaplake.plans.loading import reload_extracts
from snaplake.plans.refresh import (
    object_counts,
    refresh_counts,
    refresh_day,
    bootstrap_lake,
)
from snaplake.schemas import BILLS, COMPONENTS, QUOTES
from snaplake.sources.staging import stage_day
from snaplake.streaming.ingest import load_new_staged
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    with_executor_failure,
    read_all_files,
    clear_catalog,
    write_landing_file,
    count_rows_read,
    settings,
    spark_events,
)

NUM_STEPS = 7


@pytest.fixture
def root(tmp_path):
    """Write two days of extracts. On day 2, the components file has no rows and TA-1 uses a different component."""
    for day, component_id, assembly_ids in (
        (DAY_1, "C-1", ["TA-1", "TA-2"]),
        (DAY_2, "C-2", ["TA-1"]),
    ):
        write_landing_file(
            tmp_path,
            day,
            "bill_of_materials.csv",
            "tube_assembly_id,component_id_1,quantity_1",
            f"TA-1,{component_id},2",
        )
        write_landing_file(
            tmp_path,
            day,
            "price_quote.csv",
            "tube_assembly_id,cost",
            *[f"{assembly_id},1.5" for assembly_id in assembly_ids],
        )
    write_landing_file(
        tmp_path, DAY_1, "comp_boss.csv", "component_id,weight", "C-1,0.1", "C-2,0.2"
    )
    write_landing_file(tmp_path, DAY_2, "comp_boss.csv", "component_id,weight")
    return tmp_path


def run_refresh(spark, root, day, **options):
    return refresh_day(spark, str(root), day, retry_delay=0, **options)


def read_dashboard(spark, root):
    return (
        Lake(spark, str(root))
        .published(serving.DASHBOARD_TABLE)
        .read()
        .select("price_id", "attributes.weight")
    )


def assert_first_day_published(spark, root):
    assert_rows_equal(read_dashboard(spark, root), [("TA-1", ["0.1"]), ("TA-2", None)])


def assert_both_days_loaded_once(spark, root):
    assert_rows_equal(read_dashboard(spark, root), [("TA-1", ["0.2"])])
    assert_rows_equal(
        refresh_counts(Lake(spark, str(root)), DAY_2).drop("layer"),
        [
            (BILLS.name, DAY_1, 1),
            (BILLS.name, DAY_2, 1),
            (COMPONENTS.name, DAY_1, 2),
            (QUOTES.name, DAY_1, 2),
            (QUOTES.name, DAY_2, 1),
            (serving.UNPIVOTED_TABLE, DAY_2, 8),
            (serving.NESTED_TABLE, DAY_2, 1),
            (serving.DASHBOARD_TABLE, DAY_2, 1),
        ],
    )


def test_bootstrap_creates_nine_objects_and_supports_later_refreshes(spark, root):
    bootstrap_lake(spark, str(root))
    source_counts = {"price_quote": 2, "bills_of_materials": 1, "comp_boss": 2}
    serving_counts = {
        "bill_of_materials_unpivot": 8,
        "nested_materials": 1,
        "flat_grafico": 2,
    }
    assert_rows_equal(
        object_counts(bootstrap_lake(spark, str(root))),
        [("lake", name, count) for name, count in source_counts.items()]
        + [("views", f"{name}_view", count) for name, count in source_counts.items()]
        + [("serving", name, count) for name, count in serving_counts.items()],
    )
    run_refresh(spark, root, DAY_1)
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)


def test_bootstrap_without_extracts_creates_empty_objects(spark, tmp_path):
    assert [
        row.row_count
        for row in object_counts(bootstrap_lake(spark, str(tmp_path))).collect()
    ] == [0] * 9


def test_refresh_is_idempotent_and_handles_out_of_order_days(spark, root):
    run_refresh(spark, root, DAY_2)
    run_refresh(spark, root, DAY_1)
    files_before = read_all_files(root)
    run_refresh(spark, root, DAY_2)
    assert read_all_files(root) == files_before
    assert_both_days_loaded_once(spark, root)


def test_refresh_tolerates_one_missing_extract_but_fails_if_all_are_missing(
    spark, root
):
    with pytest.raises(FileNotFoundError):
        run_refresh(spark, root, DAY_3)
    assert [path.name for path in root.iterdir()] == ["landing"]
    run_refresh(spark, root, DAY_1)
    (root / "landing" / str(DAY_2) / "comp_boss.csv").unlink()
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)


def test_corrected_extract_overwrites_partition_before_or_after_refresh(spark, root):
    lake = run_refresh(spark, root, DAY_1)
    write_landing_file(
        root, DAY_1, "price_quote.csv", "tube_assembly_id", "TA-7", "TA-8"
    )
    for day in (DAY_1, DAY_2):
        reload_extracts(lake, QUOTES, day)
        run_refresh(spark, root, day)
    assert_both_days_loaded_once(spark, root)
    assert_rows_equal(
        lake.history(QUOTES).select("tube_assembly_id"),
        [("TA-7",), ("TA-8",), ("TA-1",)],
    )


def test_late_arriving_extract_is_ingested_by_next_refresh(spark, root):
    bootstrap_lake(spark, str(root))
    for suffix, assembly_id in (("late", "TA-3"), ("later", "TA-4")):
        write_landing_file(
            root, DAY_1, f"price_quote.{suffix}.csv", "tube_assembly_id", assembly_id
        )
        run_refresh(spark, root, DAY_1)
        run_refresh(spark, root, DAY_1)
    assert_rows_equal(
        read_dashboard(spark, root).select("price_id"),
        [("TA-1",), ("TA-2",), ("TA-3",), ("TA-4",)],
    )


def test_refresh_and_stream_never_load_a_folder_twice(spark, root):
    load_new_staged(run_refresh(spark, root, DAY_1))
    for source in (QUOTES, BILLS, COMPONENTS):
        stage_day(spark, str(root), source, DAY_2)
    load_new_staged(Lake(spark, str(root)))
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)


def test_refresh_recovers_from_interruption_after_each_step(spark, root):
    lake = run_refresh(spark, root, DAY_1)
    for max_steps in range(1, NUM_STEPS):
        completed_steps = []

        def interrupt_after_max_steps(step):
            completed_steps.append(step)
            if len(completed_steps) == max_steps:
                raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            run_refresh(
                spark, root, DAY_2, workers=1, on_step=interrupt_after_max_steps
            )
        assert_first_day_published(spark, root)
        clear_catalog(spark, lake)
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)


def test_restart_samples_each_snapshot_once_and_rerun_reads_no_rows(spark, root):
    def interrupt_before_rebuild(step):
        if step == f"load {QUOTES.name}":
            raise KeyboardInterrupt

    bill_lines = ["TA-1,C-1,2", "TA-1,C-1,2", ",C-2,1", "TA-2,,", "TA-3,NA,NA"]
    write_landing_file(
        root,
        DAY_1,
        "bill_of_materials.csv",
        "tube_assembly_id,component_id_1,quantity_1",
        *bill_lines,
    )
    with pytest.raises(KeyboardInterrupt):
        run_refresh(spark, root, DAY_1, workers=1, on_step=interrupt_before_rebuild)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with spark_events(spark, root / "restart") as restart_events:
            lake = run_refresh(spark, root, DAY_1)
        with spark_events(spark, root / "repeat") as rerun_events:
            run_refresh(spark, root, DAY_1)
    # Each snapshot is scanned once for sampling and once for a join. The bills are scanned again for the unpivoted table.
    component_count = quote_count = nested_count = 2
    assert (count_rows_read(restart_events), count_rows_read(rerun_events)) == (
        3 * len(bill_lines) + 2 * component_count + 2 * quote_count + nested_count,
        0,
    )
    materials_df = (
        lake.published(serving.NESTED_TABLE)
        .read()
        .select("tube_assembly_id", "attributes.weight")
    )
    assert_rows_equal(materials_df, [("TA-1", ["0.1", "0.1"]), (None, ["0.2"])])
    assert_rows_equal(
        read_dashboard(spark, root), [("TA-1", ["0.1", "0.1"]), ("TA-2", None)]
    )


def test_partially_written_staging_folder_is_quarantined(spark, root):
    run_refresh(spark, root, DAY_1)
    partial_dir = root / "staging" / "carga_31012024" / "price_quote"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut off, made up for the test")
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)
    assert (
        len(list(partial_dir.parent.glob("_unfinished-price_quote-*/part-0.parquet")))
        == 1
    )


def test_step_failing_after_commit_is_retried_without_duplicates(
    spark, root, monkeypatch
):
    run_refresh(spark, root, DAY_1)
    calls, original_load_day = [], refresh.load_day

    def load_then_fail_once(lake, source, *args, **kwargs):
        original_load_day(lake, source, *args, **kwargs)
        calls.append(source)
        if calls.count(source) == 1:
            raise OSError("connection lost")

    monkeypatch.setattr(refresh, "load_day", load_then_fail_once)
    run_refresh(spark, root, DAY_2)
    assert len(calls) == 6
    assert_both_days_loaded_once(spark, root)


def test_rebuild_is_skipped_when_load_fails_twice(spark, root, monkeypatch):
    run_refresh(spark, root, DAY_1)
    attempts, original_load_day = [], refresh.load_day

    def fail_quotes_load(lake, source, *args, **kwargs):
        if source is QUOTES:
            attempts.append(source)
            raise OSError("disk full")
        original_load_day(lake, source, *args, **kwargs)

    monkeypatch.setattr(refresh, "load_day", fail_quotes_load)
    with pytest.raises(OSError, match="disk full"):
        run_refresh(spark, root, DAY_2)
    assert len(attempts) == 2
    assert_first_day_published(spark, root)


def test_failed_rebuild_preserves_dashboard_and_completes_on_rerun(
    spark, root, monkeypatch
):
    run_refresh(spark, root, DAY_1)
    original_attach = serving.attach_components
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(
            serving,
            "attach_components",
            lambda *args: with_executor_failure(original_attach(*args)),
        )
        run_refresh(spark, root, DAY_2)
    assert_first_day_published(spark, root)
    run_refresh(spark, root, DAY_2)
    assert_both_days_loaded_once(spark, root)


def test_cli_runs_refresh_steps_individually(spark, root, monkeypatch, capsys):
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    main(["setup", str(root), "--name", "by_hand"])
    for source in (QUOTES, BILLS):
        main(["stage", str(root), source.name, "--day", str(DAY_2)])
        main(["load", str(root), source.name, "--day", str(DAY_2)])
    main(["reload", str(root), QUOTES.name, "--day", str(DAY_2)])
    main(["rebuild", str(root)])
    main(["refresh", str(root), "--day", str(DAY_2)])
    assert_both_days_loaded_once(spark, root)

    main(["run", "quote_coverage", str(root), "--output", str(root / "coverage")])
    assert_rows_equal(
        spark.read.parquet(str(root / "coverage")), [("all_known", 1, 1, 1.0)]
    )
    capsys.readouterr()
    main(
        [
            "sql",
            str(root),
            "SELECT component_id_1 FROM by_hand_views.bills_of_materials_view",
        ]
    )
    assert "C-2" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --root"):
        main(["run", "quote_coverage", str(root), "--root", str(root)])


def test_cli_runs_streaming_import_and_maintenance_commands(
    spark, root, monkeypatch, capsys
):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    assert "double" in run_cli("convert", root, COMPONENTS.name)
    for day in (DAY_1, DAY_2):
        for source in (QUOTES, BILLS, COMPONENTS):
            run_cli("stage", root, source.name, "--day", day)
    run_cli("load-new", root)
    target_root = root / "copy"
    run_cli("import", target_root, root)
    run_cli("rebuild", target_root)
    assert_both_days_loaded_once(spark, target_root)
    assert str(DAY_1) in run_cli("backfill", target_root, DAY_1)
    assert run_cli("maintain", target_root, "--keep", 1).count("expired") == 2
    assert len(run_cli("reclaimable", target_root).splitlines()) == 2
    assert len(run_cli("jobs").splitlines()) == len(JOBS)

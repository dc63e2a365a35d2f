"""Tests for backfilling missed daily runs and reconciling daily row counts. All extracts are synthetic."""

from datetime import timedelta

import pytest

from snaplake.cli import main
from snaplake.lake import Lake
from snaplake.lake.loads import EXPIRED
from snaplake.plans import serving
from snaplake.plans.loading import reload_extracts
from snaplake.plans.maintenance import compact_day
from snaplake.plans.refresh import catch_up, refresh_day, bootstrap_lake
from snaplake.quality.deliveries import reconcile_deliveries
from snaplake.quality.reconciliation import reconcile
from snaplake.schemas import BILLS, COMPONENTS, QUOTES
from snaplake.sources.audits import CorruptExtractError, Tolerance
from snaplake.sources.staging import stage_day
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    make_bill,
    file_operations,
    make_df,
    write_landing_file,
    local_path,
    quote,
)


@pytest.fixture
def root(tmp_path):
    """Write landing files: three days of quotes, two of bills, and one of components followed by a header-only file."""
    for day_number, day in enumerate((DAY_1, DAY_2, DAY_3), 1):
        write_landing_file(
            tmp_path,
            day,
            "price_quote.csv",
            "tube_assembly_id,cost",
            *[f"TA-1,{day_number}"] * day_number,
        )
    for day_number, day in enumerate((DAY_1, DAY_2), 1):
        write_landing_file(
            tmp_path,
            day,
            "bill_of_materials.csv",
            "tube_assembly_id,component_id_1",
            f"TA-1,C-{day_number}",
        )
    write_landing_file(
        tmp_path, DAY_1, "comp_boss.csv", "component_id,weight", "C-1,0.1", "C-2,0.2"
    )
    write_landing_file(tmp_path, DAY_3, "comp_boss.csv", "component_id,weight")
    return tmp_path


def read_dashboard(lake):
    return (
        lake.published(serving.DASHBOARD_TABLE)
        .read()
        .select("cost", "attributes.weight")
    )


def count_quotes_per_day(lake):
    return dict(lake.history(QUOTES).groupBy("ingest_date").count().collect())


def test_backfills_all_missed_days_and_builds_serving_tables_once(spark, root):
    lake = catch_up(spark, str(root), retry_delay=0)
    assert_rows_equal(read_dashboard(lake), [(3.0, ["0.2"])] * 3)
    assert [lake.published(name).superseded() for name in serving.SERVING_TABLES] == [
        []
    ] * 3
    row_counts = {
        QUOTES.name: {DAY_1: 1, DAY_2: 2, DAY_3: 3},
        BILLS.name: {DAY_1: 1, DAY_2: 1},
    }
    row_counts[COMPONENTS.name] = {DAY_1: 2, DAY_3: 0}
    expected = [
        (name, day, 1, count, count, "complete")
        for name, daily_counts in row_counts.items()
        for day, count in daily_counts.items()
    ]
    assert_rows_equal(reconcile_deliveries(lake), expected)

    with file_operations() as calls:
        catch_up(spark, str(root), retry_delay=0)
    assert not [
        path
        for operation, path in calls
        if operation == "write_text" or "/staging" in path or "/_origins" in path
    ]


def test_resumes_from_previous_runs_and_loads_late_arriving_extracts(spark, root):
    bootstrap_lake(spark, str(root))
    refresh_day(spark, str(root), DAY_2, retry_delay=0)
    assert count_quotes_per_day(catch_up(spark, str(root), DAY_2, retry_delay=0)) == {
        DAY_1: 1,
        DAY_2: 2,
    }
    write_landing_file(root, DAY_1, "price_quote.late.csv", "cost", "9")
    steps = []
    lake = catch_up(spark, str(root), retry_delay=0, workers=1, on_step=steps.append)
    assert count_quotes_per_day(lake) == {DAY_1: 2, DAY_2: 2, DAY_3: 3}
    expected_loads = [
        f"comp_boss of {DAY_3}",
        f"price_quote of {DAY_3}",
        f"price_quote of {DAY_1}",
    ]
    assert steps[:-1] == [
        f"{step} {load}" for load in expected_loads for step in ("stage", "load")
    ]


def test_corrupt_extract_blocks_only_its_day_and_serving_rebuild(spark, root):
    write_landing_file(root, DAY_2, "price_quote.csv", "cost", "none")
    with pytest.raises(CorruptExtractError, match=str(DAY_2)):
        catch_up(spark, str(root), retry_delay=0, tolerance=Tolerance(0), workers=1)
    lake = Lake(spark, str(root))
    assert (
        count_quotes_per_day(lake) == {DAY_1: 1, DAY_3: 3}
        and not lake.published(serving.DASHBOARD_TABLE).exists
    )
    lake.table(QUOTES).clear([DAY_1], EXPIRED)
    write_landing_file(root, DAY_2, "price_quote.csv", "cost", "2")
    assert count_quotes_per_day(
        catch_up(spark, str(root), retry_delay=0, tolerance=Tolerance(0))
    ) == {DAY_2: 1, DAY_3: 3}


def test_delivery_reconciliation_reports_state_per_day(
    spark, tmp_path, monkeypatch, capsys
):
    states = [
        "expired",
        "corrected",
        "unaudited",
        "mismatch",
        "complete",
        "staged",
        "landed",
    ]
    day_by_state = {
        state: DAY_1 + timedelta(offset) for offset, state in enumerate(states)
    }
    for day in day_by_state.values():
        for part in "ab":
            write_landing_file(tmp_path, day, f"price_quote.{part}.csv", "cost", "1")
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    main(
        [
            "catch-up",
            str(tmp_path),
            "--day",
            str(day_by_state["complete"]),
            "--retry-delay",
            "0",
        ]
    )
    lake = Lake(spark, str(tmp_path))
    table = lake.table(QUOTES)
    table.clear([day_by_state["expired"]], EXPIRED)
    reload_extracts(lake, QUOTES, day_by_state["corrected"])
    table.append(
        make_df(
            spark, [quote("TA-9", day_by_state["unaudited"])], QUOTES.history_schema
        ),
        "by_hand",
    )
    next(
        local_path(table.folder(*table.loads(day_by_state["mismatch"]))).glob(
            "*.parquet"
        )
    ).unlink()
    assert compact_day(lake, QUOTES, day_by_state["complete"])
    stage_day(spark, str(tmp_path), QUOTES, day_by_state["staged"])
    row_counts = [(2, 0), (2, 2), (2, 3), (2, 1), (2, 2), (2, 0), (None, 0)]
    expected = [
        (QUOTES.name, day_by_state[state], 2, *counts, state)
        for state, counts in zip(states, row_counts)
    ]
    assert_rows_equal(reconcile_deliveries(lake), expected)
    main(["trace", str(tmp_path), "--since", str(day_by_state["staged"])])
    output = capsys.readouterr().out
    assert [state for state in states if state in output] == ["staged", "landed"]


def test_empty_root_has_nothing_to_backfill_or_reconcile(spark, tmp_path):
    lake = catch_up(spark, str(tmp_path), retry_delay=0)
    assert read_dashboard(lake).collect() == reconcile_deliveries(lake).collect() == []


def test_bills_appended_during_rebuild_appear_after_next_rebuild(
    spark, root, monkeypatch
):
    original_nest_components = serving.nest_components

    def nest_with_concurrent_append(*tables):
        new_bills_df = make_df(
            spark, [make_bill("TA-1", ("C-2", "1"), day=DAY_2)], BILLS.history_schema
        )
        Lake(spark, str(root)).table(BILLS).append(new_bills_df, "meanwhile")
        return original_nest_components(*tables)

    with monkeypatch.context() as patch:
        patch.setattr(serving, "nest_components", nest_with_concurrent_append)
        lake = refresh_day(spark, str(root), DAY_1, retry_delay=0)
    assert_rows_equal(read_dashboard(lake), [(1.0, ["0.1"])])
    serving.rebuild_serving(lake)
    assert_rows_equal(read_dashboard(lake), [(1.0, ["0.2"])])
    assert reconcile(lake, lake).filter("NOT agrees").isEmpty()

"""Tests for time travel: reading the lake as of a past timestamp."""

from datetime import timedelta

import pytest

from snaplake.cli import main
from snaplake.plans.corrections import (
    history_at,
    purge_supplier,
    quotes_before_last_load,
    restore_lake,
    snapshot_at,
)
from snaplake.plans.loading import import_history, reload_day
from snaplake.plans.maintenance import compact_day, reclaimable_files
from snaplake.schemas import QUOTES
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    read_all_files,
    make_df,
    local_path,
    quote,
    simulate_storage_cleanup,
    write_archive,
)


def names(df):
    return sorted(
        row.tube_assembly_id for row in df.select("tube_assembly_id").collect()
    )


@pytest.fixture
def reloaded(spark, lake, tmp_path):
    """Return a lake with day 1 compacted from two loads and day 2's good rows overwritten by a reload."""
    quotes = [
        quote("first", DAY_1),
        quote("added", DAY_1, loaded_at=at(DAY_1, 9)),
        quote("good", DAY_2),
        quote("private", DAY_2, supplier="S-2"),
    ]
    import_history(
        lake, write_archive(tmp_path / "archive", price_quote=quotes), [QUOTES]
    )
    assert compact_day(lake, QUOTES, DAY_1)
    reload_day(
        lake, QUOTES, make_df(spark, [quote("bad")], QUOTES.schema), DAY_2, at(DAY_3)
    )
    return lake


def test_time_travel_returns_snapshot_as_of_timestamp_without_writing(spark, reloaded):
    files_before = read_all_files(local_path(reloaded.root))
    expected = {
        at(DAY_1) - timedelta(microseconds=1): [],
        at(DAY_1): ["first"],
        at(DAY_1, 10): ["added", "first"],
        at(DAY_2): ["good", "private"],
        at(DAY_3): ["bad"],
    }
    assert {
        timestamp: names(snapshot_at(reloaded, QUOTES, timestamp))
        for timestamp in expected
    } == expected
    assert names(quotes_before_last_load(spark, reloaded.root)) == ["good", "private"]
    assert read_all_files(local_path(reloaded.root)) == files_before


def test_time_travel_matches_restore_and_excludes_purged_supplier(spark, reloaded):
    purge_supplier(spark, reloaded.root, "S-2")
    historical_ids = names(history_at(reloaded, QUOTES, at(DAY_2)))
    restore_lake(spark, reloaded.root, at(DAY_2))
    assert (
        historical_ids == names(reloaded.history(QUOTES)) == ["added", "first", "good"]
    )


def test_time_travel_fails_if_snapshot_files_were_reclaimed(reloaded):
    simulate_storage_cleanup(reclaimable_files(reloaded))
    with pytest.raises(FileNotFoundError):
        snapshot_at(reloaded, QUOTES, at(DAY_2))
    assert names(snapshot_at(reloaded, QUOTES, at(DAY_1))) == ["first"]


def test_cli_as_of_writes_historical_snapshot(spark, reloaded, tmp_path):
    main(
        [
            "as-of",
            reloaded.root,
            QUOTES.name,
            at(DAY_2).isoformat(),
            "--output",
            str(tmp_path / "past"),
        ]
    )
    assert names(spark.read.parquet(str(tmp_path / "past"))) == ["good", "private"]

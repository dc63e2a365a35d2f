"""Concurrent writes to one lake: a second application commits while the first is still writing."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import COMPACTED, EXPIRED
from snaplake.plans.corrections import purge_supplier, restore_lake
from snaplake.plans.loading import load_day, reload_day
from snaplake.plans.maintenance import compact_day
from snaplake.schemas import QUOTES
from snaplake.sources.manifest import ConcurrentWriteError, again_if_overtaken
from snaplake.sources.staging import stage_day
from snaplake.streaming.ingest import load_new_staged
from tests.support import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    at,
    make_df,
    write_landing_file,
    quote,
)


@contextmanager
def overtaken_by(lake, rival):
    """Run `rival` on a separate Lake instance with the same root, between the block's first write and its commit."""
    pending_writers = [rival]
    original_new_write = DailyTable.new_write

    @contextmanager
    def new_write_with_concurrent_commit(table):
        with original_new_write(table) as write:
            yield write
        if pending_writers:
            pending_writers.pop()(Lake(lake.spark, lake.root))

    with patch.object(DailyTable, "new_write", new_write_with_concurrent_commit):
        yield
    assert not pending_writers


def append_quote(lake, assembly_id, day=DAY_1, **overrides):
    lake.table(QUOTES).append(
        make_df(
            lake.spark, [quote(assembly_id, day, **overrides)], QUOTES.history_schema
        ),
        assembly_id,
    )


def assert_lake_contents(lake, *assembly_ids):
    """Assert that the lake contains exactly these quotes and no orphan files from a rejected write."""
    reopened_lake = Lake(lake.spark, lake.root)
    assert_rows_equal(
        reopened_lake.history(QUOTES).select("tube_assembly_id"),
        [(assembly_id,) for assembly_id in assembly_ids],
    )
    assert reopened_lake.table(QUOTES).abandoned(at(DAY_1.max)) == []


@pytest.fixture
def staged(spark, lake, tmp_path):
    for day, assembly_id in ((DAY_1, "a"), (DAY_2, "b")):
        write_landing_file(
            tmp_path / "lake root",
            day,
            "price_quote.csv",
            "tube_assembly_id",
            assembly_id,
        )
        stage_day(spark, lake.root, QUOTES, day)
    return lake


@pytest.fixture
def loaded(lake):
    append_quote(lake, "a")
    append_quote(lake, "b", supplier="S-2", loaded_at=at(DAY_1, 6))
    return lake


def test_daily_load_skips_data_committed_by_concurrent_stream(staged):
    with overtaken_by(staged, load_new_staged):
        load_day(staged, QUOTES, DAY_1)
    assert_lake_contents(staged, "a", "b")


def test_stream_skips_data_committed_by_concurrent_daily_load(staged):
    with overtaken_by(staged, lambda other_lake: load_day(other_lake, QUOTES, DAY_1)):
        load_new_staged(staged)
    assert_lake_contents(staged, "a", "b")


def test_concurrent_appends_to_same_partition_both_commit(loaded):
    with overtaken_by(loaded, lambda other_lake: append_quote(other_lake, "c")):
        append_quote(loaded, "d")
    assert_lake_contents(loaded, "a", "b", "c", "d")


def test_compaction_includes_concurrent_append(loaded):
    with overtaken_by(loaded, lambda other_lake: append_quote(other_lake, "late")):
        assert compact_day(loaded, QUOTES, DAY_1)
    assert_lake_contents(loaded, "a", "b", "late")
    assert [load.name for load in loaded.table(QUOTES).loads(DAY_1)] == [COMPACTED]


def test_compaction_does_not_restore_concurrently_expired_partition(loaded):
    with overtaken_by(
        loaded, lambda other_lake: other_lake.table(QUOTES).clear([DAY_1], EXPIRED)
    ):
        assert not compact_day(loaded, QUOTES, DAY_1)
    assert_lake_contents(loaded)


def test_concurrent_append_to_other_partition_does_not_conflict(loaded):
    table = loaded.table(QUOTES)
    with overtaken_by(loaded, lambda other_lake: append_quote(other_lake, "c", DAY_2)):
        table.replace(
            table.read_day(DAY_1).filter("supplier = 'S-1'"),
            "trimmed",
            read_at=table.version,
        )
    assert_lake_contents(loaded, "a", "c")


def test_purge_removes_only_supplier_rows_from_concurrent_appends(spark, loaded):
    with overtaken_by(
        loaded,
        lambda other_lake: [
            append_quote(other_lake, "kept"),
            append_quote(other_lake, "erased", supplier="S-2"),
        ],
    ):
        purge_supplier(spark, loaded.root, "S-2")
    assert_lake_contents(loaded, "a", "kept")


def test_reload_with_later_timestamp_wins_even_if_committed_first(spark, loaded):
    def reload(lake, assembly_id, hour):
        return reload_day(
            lake,
            QUOTES,
            make_df(spark, [quote(assembly_id)], QUOTES.schema),
            DAY_1,
            at(DAY_1, hour),
        )

    with overtaken_by(loaded, lambda other_lake: reload(other_lake, "later", 9)):
        assert not reload(loaded, "earlier", 8)
    assert_lake_contents(loaded, "later")


def test_restore_fails_if_partition_changed_after_planning(spark, loaded):
    with overtaken_by(
        loaded, lambda other_lake: append_quote(other_lake, "c")
    ), pytest.raises(ConcurrentWriteError):
        restore_lake(spark, loaded.root, at(DAY_1, 5))
    assert_lake_contents(loaded, "a", "b", "c")


def test_write_conflict_is_raised_after_retries_are_exhausted():
    @again_if_overtaken
    def raise_conflict():
        raise ConcurrentWriteError

    with pytest.raises(ConcurrentWriteError):
        raise_conflict()

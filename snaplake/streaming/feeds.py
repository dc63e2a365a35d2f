"""Stream a source's loads, staying consistent with its table across compactions and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import Load
from snaplake.schemas import Source
from snaplake.sources.file_streams import stream_files
from snaplake.sources.files import glob_for_paths, base_name
from snaplake.sources.manifest import Manifest
from snaplake.store import Store


@dataclass(frozen=True)
class Feed:
    """A stream of rows. `corrections` maps each day corrected since it began to the latest correcting load's number."""

    rows: DataFrame
    corrections: dict[date, int] = field(default_factory=dict)

    def withdraw_from(self, table: DailyTable) -> None:
        """Clear the corrected partitions of a downstream table, once per correction, before the new rows arrive."""
        for day, load_number in self.corrections.items():
            if not table.has_load(day, f"corrected.{load_number}"):
                table.clear([day], f"corrected.{load_number}")


def open_feed(store: Store, source: Source, lake: Lake, stream_name: str) -> Feed:
    """Open a source's feed for the named stream, whose checkpoint is stored in `lake`.

    A new stream starts from the loads currently in the source table and persists those starting offsets. It then
    reads every load that appends to or corrects a day. Compactions are skipped, as they only rewrite existing rows.
    """
    if not isinstance(store, Lake):
        return Feed(store.stream(source))
    table = store.table(source)
    offsets_path = f"{lake.root}/checkpoints/{stream_name}.{source.name}"
    start_offsets = Manifest(lake.files, offsets_path)
    if not start_offsets.version:
        initial_offsets = {
            str(day): _get_first_load_number(table, day) for day in table.known_days()
        }
        # Streams that predate the manifest have their starting offsets in a legacy JSON file.
        start_offsets.commit(
            lake.files.read_json(f"{offsets_path}.json", initial_offsets)
        )

    loads, corrections = [], {}
    for day in table.known_days():
        start = start_offsets.get(str(day), 0)
        loads_since_start = [
            load for load in table.history(day) if load.number >= start
        ]
        last_correction = max(
            (
                load.number
                for load in loads_since_start
                if load.is_correction and load.number > start
            ),
            default=0,
        )
        active_loads = [
            load
            for load in loads_since_start
            if load.number >= last_correction and load.has_rows
        ]
        loads += [
            load for load in active_loads if load.number == start or not load.is_upkeep
        ]
        if last_correction:
            corrections[day] = last_correction
    return Feed(_stream_loads(store, source, loads), corrections)


def reset_stream_after_corrections(
    store: Store, sources: Sequence[Source], stream_name: str, table: DailyTable
) -> str:
    """Return a stream name that changes with every source correction, for streams that cannot retract rows.

    Partitions written to `table` under another name are cleared, so load names must start with the returned name.
    """
    correction_count = (
        sum(store.table(source).corrections() for source in sources)
        if isinstance(store, Lake)
        else 0
    )
    versioned_name = f"{stream_name}.{correction_count}"
    table.clear(
        [
            day
            for day in table.days()
            if not table.loads(day)[0].name.startswith(f"{versioned_name}.")
        ],
        "restarted",
    )
    return versioned_name


def _get_first_load_number(table: DailyTable, day: date) -> int:
    """Return the number of the day's first active load, or of the load that cleared the day."""
    return (table.loads(day) or table.history(day)[-1:])[0].number


def _stream_loads(store: Lake, source: Source, loads: list[Load]) -> DataFrame:
    """Stream the given loads. The filter only affects replayed batches, which may contain a since-retracted load."""
    table = store.table(source)
    schema = source.history_schema
    folders = [table.folder(load) for load in loads]
    file_schema = StructType(
        [column for column in schema if column.name != table.day_column]
    )
    relative_path = F.substring_index(
        "_metadata.file_path", f"/{base_name(table.location)}/", -1
    )
    load_folder = F.replace(relative_path, F.concat(F.lit("/"), "_metadata.file_name"))
    partition_value = F.substring(
        F.substring_index("folder", f"{table.day_column}=", -1), 1, 10
    )
    return (
        stream_files(store.spark, glob_for_paths(table.location, folders), file_schema)
        .withColumn("folder", load_folder)
        .filter(F.col("folder").isin([load.folder for load in loads]))
        .withColumn(table.day_column, partition_value.cast("date"))
        .select(schema.names)
    )

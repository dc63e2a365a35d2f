"""Ingest staged loads and landing lines incrementally, without waiting for the daily run."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import explode_slots
from snaplake.functions.values import is_populated
from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import LoadMetadata
from snaplake.plans.loading import files_to_load, build_load_notes
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, SOURCES, Source
from snaplake.session import literal_dataframe, parallel_map_io, parallel_map
from snaplake.sources import staging
from snaplake.sources.file_streams import stream_files
from snaplake.sources.files import glob_for_paths, base_name
from snaplake.sources.landing import (
    LINES_SCHEMA,
    split_lines_with_positions,
    read_landing_files,
    stream_landing_lines,
    cast_fields,
)
from snaplake.sources.manifest import ConcurrentWriteError, Manifest, again_if_overtaken
from snaplake.streaming.runner import get_batch_name, run_available_now

SLOTS_TABLE = "bill_slots"


class _PendingLoad(NamedTuple):
    """A staged load and those of its `paths` not yet ingested into the day's partition."""

    day: date
    delivery: staging.StagedLoad
    paths: list[str]


def load_new_staged(lake: Lake) -> None:
    """Append each new, completed staged load to its source's lake table, partitioned by its directory's date.

    Additional loads for a day can be placed in subdirectories of that day's directory and are appended to the same
    partition. Each directory is one load, timestamped with its completion time, however its files are batched.

    The table's manifest stores a fingerprint of each ingested directory, so skipping one costs a single listing.
    Each batch commits its file list together with its rows. Runs resume from that list, which is shared with the
    daily run, so the streaming checkpoint lasts for one run and does not grow with the history. If a concurrent run
    ingests some of a batch's files first, the batch is discarded and the pending files are recomputed.
    """
    parallel_map(lake.spark, partial(_load_source, lake), SOURCES)


def stream_landing_bill_slots(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the populated slots of new bills of materials as soon as their CSV lines land.

    Lines that arrive before their file is listed are deferred, then ingested by the first run that sees its header.
    """
    lake = Lake(spark, root)
    files_df = read_landing_files(spark, folder)
    listed_files = files_df.select("file_id", "source", "ingest_date").collect()
    bill_file_dates = {
        file_id: day for file_id, source, day in listed_files if source == BILLS.name
    }
    is_known_file = F.col("file_id").isin([file.file_id for file in listed_files])
    deferred_folder = f"{lake.root}/checkpoints/{SLOTS_TABLE}.early"
    deferred_manifest = Manifest(lake.files, deferred_folder)
    if not deferred_manifest.version:
        # Streams that predate the manifest have each batch's file IDs in that batch's directory.
        batch_names = lake.files.names(deferred_folder)
        file_id_lists = [
            lake.files.read_json(f"{deferred_folder}/{name}/_listed.json")
            for name in batch_names
        ]
        deferred_manifest.commit(
            {
                name: {"folder": name, "listed": ids}
                for name, ids in zip(batch_names, file_id_lists)
            }
        )

    def extract_slots(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
        parsed_df = split_lines_with_positions(
            lines_df.filter(F.col("file_id").isin(list(bill_file_dates))), files_df
        )
        bills_df = parsed_df.select(
            "ingest_date", *extra_cols, *cast_fields(BILLS.schema)
        )
        populated_df = explode_slots(bills_df, "ingest_date", *extra_cols).filter(
            is_populated(COMPONENT_ID)
        )
        return populated_df.selectExpr(
            "ingest_date",
            ASSEMBLY_ID,
            "slot",
            f"{COMPONENT_ID} AS componente",
            "quantity AS quantidade",
            *extra_cols,
        )

    schema = extract_slots(literal_dataframe(spark, [], LINES_SCHEMA)).schema
    table = lake.daily(SLOTS_TABLE).create(schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the deferred lines first, so a replay excludes the same files even if they have since been listed.
        if str(batch_id) not in deferred_manifest:
            with lake.files.new_folder(f"{deferred_folder}/") as path:
                batch_df.filter(~is_known_file).write.parquet(path)
            deferred_manifest.commit(
                {
                    str(batch_id): {
                        "folder": base_name(path),
                        "listed": list(bill_file_dates),
                    }
                }
            )
        ready_df = batch_df.filter(
            F.col("file_id").isin(deferred_manifest[str(batch_id)]["listed"])
        )
        table.append(extract_slots(ready_df), get_batch_name(SLOTS_TABLE, batch_id))

    run_available_now(
        lake, SLOTS_TABLE, stream_landing_lines(spark, folder), write_batch
    )
    for batch_id, entry in deferred_manifest.items():
        prefix, deferred_path = (
            f"early.{batch_id}.",
            f"{deferred_folder}/{entry['folder']}",
        )
        late_ids = bill_file_dates.keys() - entry["listed"]
        pending_ids = [
            file_id
            for file_id in late_ids
            if not table.has_load(bill_file_dates[file_id], f"{prefix}{file_id}")
        ]
        deferred_df = (
            spark.read.schema(LINES_SCHEMA)
            .parquet(deferred_path)
            .filter(F.col("file_id").isin(pending_ids))
        )
        if pending_ids and not deferred_df.isEmpty():
            table.append(
                extract_slots(deferred_df, "file_id"),
                F.concat(F.lit(prefix), F.col("file_id").cast("string")),
            )
    return table.read().select(schema.names)


@again_if_overtaken
def _load_source(lake: Lake, source: Source) -> None:
    fs = lake.files
    table = lake.table(source).create(source.history_schema)

    def list_new_loads(day: date) -> list[staging.StagedLoad]:
        folder = staging.get_staging_path(lake.root, source.name, day)
        return staging.list_completed_loads(fs, folder, table.receipts(day))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Re-raise after the query ends; the streaming query would otherwise wrap the error in another exception type.
        try:
            _append_batch(lake, table, pending_loads, batch_df, batch_id)
        except ConcurrentWriteError as error:
            write_conflicts.append(error)

    days = staging.list_staged_days(fs)
    pending_loads = {}
    fingerprints = defaultdict(list)
    write_conflicts = []
    for day, staged_loads in zip(days, parallel_map_io(list_new_loads, days)):
        ingested_files = table.origins(day) if staged_loads else set()
        for staged_load in staged_loads:
            fingerprints[day].append(staging.compute_fingerprint(fs, staged_load.files))
            if paths := files_to_load(lake, staged_load, ingested_files):
                pending_loads[staging.compute_fingerprint(fs, paths)] = _PendingLoad(
                    day, staged_load, paths
                )
    if pending_loads:
        pattern = glob_for_paths(
            f"{lake.root}/{staging.STAGING_DIR}",
            [load.delivery.folder for load in pending_loads.values()],
        )
        staged_df = stream_files(
            lake.spark, pattern, source.schema, pathGlobFilter=staging.DATA_FILE_PATTERN
        )
        with_path_df = staged_df.withColumn(
            "address",
            F.substring_index("_metadata.file_path", f"/{staging.STAGING_DIR}/", -1),
        )
        with fs.new_folder(
            f"{lake.root}/checkpoints/staged_{source.name}."
        ) as checkpoint:
            run_available_now(lake, base_name(checkpoint), with_path_df, write_batch)
        fs.discard(checkpoint)
    if write_conflicts:
        raise write_conflicts[0]
    table.acknowledge(fingerprints)


def _append_batch(
    lake: Lake,
    table: DailyTable,
    pending_loads: dict[str, _PendingLoad],
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Append one load per directory in the batch. An `Observation` collects the batch's files during the write."""
    pending_files = [
        (key, path) for key, load in pending_loads.items() for path in load.paths
    ]
    file_metadata = (
        {
            "address": lake.files.address(path).rpartition(f"/{staging.STAGING_DIR}/")[
                2
            ],
            "file": index,
            "load": get_batch_name(f"staged.{key}", batch_id),
            "ingest_date": pending_loads[key].day,
            "loaded_at": pending_loads[key].delivery.finished_at.isoformat(),
        }
        for index, (key, path) in enumerate(pending_files)
    )
    metadata_schema = "address string, file int, load string, ingest_date date, loaded_at timestamp_ntz"
    observation = Observation()
    enriched_df = batch_df.join(
        F.broadcast(
            literal_dataframe(batch_df.sparkSession, file_metadata, metadata_schema)
        ),
        "address",
    )

    @cache
    def get_observed_paths() -> dict[str, list[str]]:
        groups = groupby(
            (pending_files[index] for index in sorted(observation.get["files"])),
            itemgetter(0),
        )
        return {key: [path for _, path in group] for key, group in groups}

    def build_metadata(load_name: str) -> LoadMetadata:
        key = load_name.split(".")[1]
        return build_load_notes(
            lake, get_observed_paths()[key], pending_loads[key].delivery.finished_at
        )

    table.append(
        enriched_df.observe(observation, F.collect_set("file").alias("files")),
        F.col("load"),
        build_metadata,
    )

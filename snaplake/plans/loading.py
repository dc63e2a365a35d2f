"""Load data into the lake tables and read it through their views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.days import to_midnight, timestamp_literal, to_micros, utc_now
from snaplake.lake import Lake
from snaplake.lake.loads import Load, LoadMetadata
from snaplake.operators.snapshots import select_load
from snaplake.schemas import BILLS, COMPONENTS, QUOTES, SOURCES, Source
from snaplake.session import parallel_map, temporary_folder
from snaplake.sources.audits import Tolerance
from snaplake.sources.extracts import Extract, require_extracts, write_parquet
from snaplake.sources.files import FileSystem
from snaplake.sources.manifest import again_if_overtaken
from snaplake.sources.staging import (
    StagedLoad,
    list_completed_loads,
    get_file_key,
    compute_fingerprint,
    get_staging_path,
)
from snaplake.store import open_store, read_history

_RELOAD = "reload"


def load_staged(
    lake: Lake,
    source: Source,
    folder: str,
    day: date,
    loaded_at: datetime | None = None,
) -> None:
    """Append a staged folder to the `day` partition of the source's lake table, creating the table if needed.

    Columns not in the table are ignored, and a type mismatch raises `SchemaConflictError`. Each partition tracks
    its ingested files: loading the same folder again appends only new files, while a different folder is appended
    in full. `loaded_at` defaults to the folder's completion time.
    """
    fs = FileSystem(lake.spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    _load_delivery(lake, source, StagedLoad.at(fs, folder), day, loaded_at)


def load_day(lake: Lake, source: Source, day: date) -> None:
    """Append all completed staged loads for `day` that have not been ingested yet."""
    table = lake.table(source)
    for delivery in list_completed_loads(
        lake.files, get_staging_path(lake.root, source.name, day), table.receipts(day)
    ):
        # Daily extracts are always converted to the source schema, so the schema inference job can be skipped.
        _load_delivery(
            lake,
            source,
            delivery,
            day,
            schema=source.schema if delivery.extracts else None,
        )
        table.acknowledge({day: [compute_fingerprint(lake.files, delivery.files)]})


def files_to_load(
    lake: Lake, delivery: StagedLoad, ingested_keys: set[str]
) -> list[str]:
    """Return the delivery's files not in `ingested_keys`, or none if its extracts were already ingested another way."""
    ingested_extracts = ingested_keys.intersection(_delivery_extracts(lake, delivery))
    if ingested_extracts and len(ingested_extracts) < len(delivery.extracts):
        raise ValueError(
            f"{delivery.folder} mixes new extracts with {sorted(ingested_extracts)}, which its day already has"
        )
    return (
        []
        if ingested_extracts
        else [
            path
            for path in delivery.files
            if get_file_key(lake.files, path) not in ingested_keys
        ]
    )


def build_load_notes(
    lake: Lake, paths: Sequence[str], loaded_at: datetime
) -> LoadMetadata:
    """Build the metadata for a load that ingests `paths`."""
    return {
        "origins": sorted(get_file_key(lake.files, path) for path in paths),
        "loaded_at": loaded_at.isoformat(),
    }


def arrival_of(load: Load) -> datetime | None:
    """Return the arrival time of a staged, reloaded or imported load, or None for any other load."""
    if "loaded_at" in load.notes:
        return datetime.fromisoformat(load.notes["loaded_at"])
    return (
        datetime(1970, 1, 1) + timedelta(microseconds=int(load.name))
        if load.name.lstrip("-").isdigit()
        else None
    )


@again_if_overtaken
def reload_day(
    lake: Lake,
    source: Source,
    rows: DataFrame,
    day: date,
    loaded_at: datetime,
    paths: Sequence[str] = (),
) -> bool:
    """Overwrite the `day` partition with `rows`, even if empty, unless it has a load at or after `loaded_at`.

    Returns whether the partition was overwritten. The latest delivery always wins, so reloads are idempotent and
    can be applied in any order. The input files in `paths` are marked as ingested and will not be loaded again.
    """
    table = lake.table(source)
    read_version = table.version
    if any(
        arrival >= loaded_at
        for arrival in filter(None, map(arrival_of, table.standing(day)))
    ):
        return False
    undated_loads = [load for load in table.loads(day) if arrival_of(load) is None]
    if (
        undated_loads
        and not table.read_day(day, undated_loads)
        .filter(F.col("loaded_at") >= timestamp_literal(loaded_at))
        .isEmpty()
    ):
        return False
    table.replace(
        _with_load_metadata(rows, day, loaded_at),
        _RELOAD,
        [day],
        build_load_notes(lake, paths, loaded_at),
        read_at=read_version,
    )
    return True


def reload_extracts(
    lake: Lake, source: Source, day: date, tolerance: Tolerance = Tolerance()
) -> None:
    """Overwrite a partition with the current contents of its landing folder, after an upstream correction.

    If an extract is corrupt beyond `tolerance`, `CorruptExtractError` is raised and the partition is left unchanged.
    """
    paths = require_extracts(lake.files, source.name, day)
    staged_loads = list_completed_loads(
        lake.files, get_staging_path(lake.root, source.name, day)
    )
    stale_paths = [
        path
        for delivery in staged_loads
        if delivery.extracts
        for path in delivery.files
    ]
    with temporary_folder(lake.spark) as folder:
        for audit in write_parquet(
            [Extract(lake.spark, lake.files, path) for path in paths],
            source.schema,
            folder,
        ):
            tolerance.check(audit)
        df = lake.spark.read.schema(source.schema).parquet(folder)
        reload_day(lake, source, df, day, utc_now(), paths + stale_paths)


def import_history(
    lake: Lake, folder: str, sources: Sequence[Source] = SOURCES
) -> None:
    """Append all loads from an archive or another lake, in one pass per source. The import is idempotent."""
    store = open_store(lake.spark, folder)
    loaded_at_micros = to_micros("loaded_at")
    parallel_map(
        lake.spark,
        lambda source: lake.table(source).append(
            store.history(source), loaded_at_micros
        ),
        sources,
    )


def open_as_lake(spark: SparkSession, folder: str) -> Lake:
    """Open the lake in `folder`. If the folder is an archive, import it into a scratch lake instead."""
    if Lake.lies_in(spark, folder):
        return Lake(spark, folder)
    lake = Lake(spark)
    import_history(lake, folder)
    return lake


def with_partition_time(lake: Lake, source: Source) -> DataFrame:
    """Read a full lake table, adding the start of each row's ingest date as `partition_time`."""
    return lake.history(source).select(
        *source.columns, to_midnight(F.col("ingest_date")).alias("partition_time")
    )


def reload_day_replace(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import the quotes, keeping only the latest load for each day instead of appending every load."""
    lake = Lake(spark, root)
    history = read_history(spark, folder, QUOTES)
    loads = sorted(history.select("ingest_date", "loaded_at").distinct().collect())

    def apply_in_order(day_loads: list[tuple[date, datetime]]) -> None:
        for day, loaded_at in day_loads:
            reload_day(
                lake,
                QUOTES,
                select_load(history, day, loaded_at).select(QUOTES.columns),
                day,
                loaded_at,
            )

    parallel_map(
        spark,
        apply_in_order,
        [list(group) for _, group in groupby(loads, lambda load: load[0])],
    )
    return lake.history(QUOTES).drop("loaded_at")


def price_quote_view(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import the quotes and read them through the persistent view of the latest partition."""
    return _read_via_view(Lake(spark, root), folder, QUOTES)


def bills_of_materials_view(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import the bills and read them through the persistent view of the latest partition."""
    return _read_via_view(Lake(spark, root), folder, BILLS)


def comp_boss_view(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import the components and read them through the persistent view of the latest partition."""
    return _read_via_view(Lake(spark, root), folder, COMPONENTS)


@again_if_overtaken
def _load_delivery(
    lake: Lake,
    source: Source,
    delivery: StagedLoad,
    day: date,
    loaded_at: datetime | None = None,
    schema: StructType | None = None,
) -> None:
    table = lake.table(source)
    if paths := files_to_load(lake, delivery, table.origins(day)):
        loaded_at = loaded_at or delivery.finished_at or utc_now()
        input_paths = paths + _delivery_extracts(lake, delivery)
        load_name = f"staged.{compute_fingerprint(lake.files, input_paths)}"
        metadata = build_load_notes(lake, input_paths, loaded_at)
        table.append(
            _with_load_metadata(
                lake.spark.read.load(paths, "parquet", schema), day, loaded_at
            ),
            load_name,
            lambda _: metadata,
        )


def _delivery_extracts(lake: Lake, delivery: StagedLoad) -> list[str]:
    """Return the delivery's extract paths, or none if it was staged under another root (paths are root-relative)."""
    return delivery.extracts if delivery.folder.startswith(f"{lake.root}/") else []


def _read_via_view(lake: Lake, folder: str, source: Source) -> DataFrame:
    view = lake.create_view(source)
    import_history(lake, folder, [source])
    return lake.spark.table(view)


def _with_load_metadata(rows: DataFrame, day: date, loaded_at: datetime) -> DataFrame:
    return rows.withColumns(
        {"ingest_date": F.lit(day), "loaded_at": timestamp_literal(loaded_at)}
    )

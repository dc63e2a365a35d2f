"""A Parquet table partitioned by day, with exactly-once loads."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.days import utc_now
from snaplake.lake import folder_layout
from snaplake.lake.catalog import CatalogPartitions, create_table, upsert_view
from snaplake.lake.loads import (
    ADD,
    CLEAR,
    LOAD_ID,
    REPLACE,
    Load,
    LoadMetadata,
    get_active_loads,
)
from snaplake.operators.reshape import conform_to_schema
from snaplake.session import partitioned_writer
from snaplake.sources.files import FileSystem, unique_name
from snaplake.sources.manifest import MANIFEST_DIR, ConcurrentWriteError, Manifest

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Hidden, so that a direct scan of the table's folder does not pick up superseded or uncommitted loads.
_LOADS_DIR = "_loads"
_ORIGINS_DIR = "_origins"
_WRITE_TIME_FORMAT = "%Y%m%dT%H%M%S"


class DailyTable:
    """An external table partitioned by day and, within a day, by load.

    Each write goes to its own immutable folder. A single manifest commit adds its loads to the table atomically,
    across all of their days. No files are renamed, and neither opening the table nor appending to it lists or reads
    earlier partitions.

    Writes use optimistic concurrency control. A write that detects a conflict at commit time raises
    `ConcurrentWriteError` and cleans up its files; see `append` and `replace`.

    The manifest is the source of truth, and metadata lookups use its state as of the last `refresh`, write or
    `read`. The catalog is synced from it incrementally by day, which also recovers from a run that stopped between
    the commit and the sync. A table missing from the catalog is registered only when it is needed by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        name: str,
        location: str,
        day_column: str = "ingest_date",
    ) -> None:
        self.name = name
        self.location = location
        self.day_column = day_column
        self.schema: StructType | None = None
        self._spark = spark
        self._files = files
        self._lock = threading.RLock()
        self._newest_view = f"{name}_newest"
        self._in_catalog: int | None = None
        self._manifest = Manifest(files, location)
        if not self._manifest and folder_layout.lies_in(files, location):
            self._manifest.commit(
                folder_layout.build_manifest_from_folders(files, location, day_column)
            )
        if self.refresh().exists:
            self._update_catalog()

    @staticmethod
    def lies_in(files: FileSystem, location: str) -> bool:
        return files.exists(f"{location}/{MANIFEST_DIR}") or folder_layout.lies_in(
            files, location
        )

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def version(self) -> int:
        """The latest manifest version this instance has seen."""
        return self._manifest.version

    @property
    def properties(self) -> Mapping[str, Any]:
        return self._manifest.get("properties", {})

    def refresh(self) -> DailyTable:
        """Pick up commits from other writers."""
        with self._lock:
            if "table" in self._manifest.refresh() and not self.exists:
                self.day_column = self._manifest["table"]["day_column"]
                self.schema = StructType.fromJson(self._manifest["table"]["schema"])
        return self

    def create(self, schema: StructType) -> DailyTable:
        """Create an empty table if it does not exist. The schema must include the day column."""
        with self._lock:
            if not (self.exists or self.refresh().exists):
                self._manifest.commit(
                    {
                        "table": {
                            "schema": schema.jsonValue(),
                            "day_column": self.day_column,
                        }
                    }
                )
                self.register()
        return self

    def register(self) -> None:
        """Register the table's current state in the catalog."""
        with self._lock:
            if self.refresh().exists:
                self._update_catalog(even_if_missing=True)

    def read(self) -> DataFrame:
        """Return all rows, with the day and `load_id` as the last two columns."""
        self.register()
        return self._spark.table(self.name)

    def read_day(
        self, day: date | None, loads: Iterable[Load] | None = None
    ) -> DataFrame:
        """Read a day, or specific loads from its history, directly from storage. A `day` of None returns no rows."""
        file_schema = StructType(
            [field for field in self.schema if field.name != self.day_column]
        )
        df = self._spark.read.schema(file_schema).parquet(
            *map(self.folder, self.loads(day) if loads is None else loads)
        )
        return df.withColumn(self.day_column, F.lit(day and str(day)).cast("date"))

    def rows_per_load(self) -> DataFrame:
        """Return the number of active `rows` for each `load_name`."""
        counts_df = self.read().groupBy(LOAD_ID).count()
        return counts_df.groupBy(F.split(LOAD_ID, "-", 3)[2].alias("load_name")).agg(
            F.sum("count").alias("rows")
        )

    def newest_day_view(self) -> str:
        """Return the name of a single-row view holding the latest `day`, so SQL can find it without a table scan."""
        with self._lock:
            self.register()
            self._point_at_newest_day()
        return self._newest_view

    def append(
        self,
        rows: DataFrame,
        name: str | Column,
        notes: Callable[[str], LoadMetadata] = lambda name: {},
    ) -> None:
        """Append rows to their day partitions as the named load, skipping days that already have that load.

        A missing table is created from the input schema; otherwise the rows are conformed to the table's schema. If
        `name` is a column, multiple loads are written in a single pass. `notes` is called after the rows are written
        to get the metadata for each load name. The metadata may list the load's source files under `origins`; if the
        day has since ingested any of them under another load name, `ConcurrentWriteError` is raised.
        """
        self._write(rows, ADD, name, notes, once=True)

    def replace(
        self,
        rows: DataFrame,
        name: str,
        days: Iterable[date] = (),
        notes: LoadMetadata | None = None,
        once: bool = False,
        read_at: int | None = None,
        compression: str | None = None,
    ) -> None:
        """Overwrite the day partitions present in `rows`, and clear any of `days` that receives no rows.

        The rows may be derived from this table. If computing them fails, the table is unchanged. With `once`,
        days that already have a load with this name are skipped. `read_at` is the `version` that the caller read;
        if an affected day has changed since, `ConcurrentWriteError` is raised to prevent a lost update.
        `compression` overrides the session's Parquet codec.
        """
        self._write(
            rows, REPLACE, name, lambda _: notes or {}, once, days, read_at, compression
        )

    def clear(self, days: Iterable[date], name: str) -> None:
        """Soft-delete days by committing an empty load with this name. Their files are kept; see `superseded`."""
        with self._lock:
            self.refresh()._add(
                [Load(day, 0, CLEAR, name, unique_name()) for day in days], lambda _: {}
            )

    def acknowledge(self, receipts: Mapping[date, Iterable[str]]) -> None:
        """Record the deliveries each day has fully ingested. Rolling back any load invalidates its day's receipts."""
        with self._lock:
            self.refresh()
            self._commit(
                {
                    _receipts_key(day): sorted(self.receipts(day).union(new))
                    for day, new in receipts.items()
                }
            )

    def set_properties(self, properties: Mapping[str, Any]) -> None:
        with self._lock:
            if properties:
                self._commit(
                    {"properties": {**self.refresh().properties, **properties}}
                )

    def set_day(
        self, day: date, history: Sequence[Load], receipts: Iterable[str]
    ) -> None:
        """Overwrite a day's history and receipts. Its active loads must be stored in folders from `new_write`."""
        with self._lock:
            self.refresh()
            self._commit(
                {
                    str(day): [load.as_json() for load in history],
                    _receipts_key(day): sorted(receipts),
                }
            )

    @contextmanager
    def new_write(self) -> Iterator[str]:
        """Yield a new, uncommitted write folder, relative to the table. It is removed if the block raises."""
        with self._files.new_folder(
            f"{self.location}/{_LOADS_DIR}/{utc_now():{_WRITE_TIME_FORMAT}}-"
        ) as folder:
            yield folder.removeprefix(f"{self.location}/")

    def store_origins(self, origins: Sequence[str]) -> str | None:
        """Store a list of source files outside the manifest, which would otherwise grow with the table's size."""
        if not origins:
            return None
        path = f"{_ORIGINS_DIR}/{unique_name()}.json"
        self._files.write_json(f"{self.location}/{path}", {"origins": list(origins)})
        return path

    def origins_of(self, load: Load) -> list[str]:
        return (
            self._files.read_json(f"{self.location}/{load.origins}")["origins"]
            if load.origins
            else []
        )

    def origins(self, day: date) -> set[str]:
        """Return the source files ingested for a day. Unlike `receipts`, this reads from storage."""
        return {
            origin for load in self.standing(day) for origin in self.origins_of(load)
        }

    def receipts(self, day: date) -> set[str]:
        return set(self._manifest.get(_receipts_key(day), []))

    def has_load(self, day: date, name: str) -> bool:
        """Check whether the load was committed for the day and not rolled back, even if since compacted or dropped."""
        return any(load.name == name for load in self.standing(day))

    def history(self, day: date | None) -> list[Load]:
        """Return all of a day's loads in commit order, including empty ones."""
        return [Load(day, **fields) for fields in self._manifest.get(str(day), [])]

    def standing(self, day: date) -> list[Load]:
        """Return the day's history, excluding rolled-back loads."""
        history = self.history(day)
        rolled_back = {
            number for load in history for number in load.notes.get("undone", [])
        }
        return [load for load in history if load.number not in rolled_back]

    def loads(self, day: date | None) -> list[Load]:
        """Return the day's active loads."""
        return get_active_loads(self.history(day))

    def known_days(self) -> list[date]:
        """Return every day that has ever had a load."""
        return _parse_days(self._manifest)

    def days(self) -> list[date]:
        """Return the days that have rows, oldest first."""
        return [day for day in self.known_days() if self.loads(day)]

    def newest_day(self) -> date | None:
        return next(
            (day for day in reversed(self.known_days()) if self.loads(day)), None
        )

    def newest_loads(self) -> tuple[date | None, list[Load]]:
        """Return the latest day and its active loads, both from the same manifest version."""
        with self._lock:
            day = self.newest_day()
            return day, self.loads(day)

    def corrections(self) -> int:
        """Count the loads that retracted a day's earlier rows."""
        return sum(
            load.is_correction
            for day in self.known_days()
            for load in self.history(day)
        )

    def mark(self, day: date) -> str:
        """Return a fingerprint that changes whenever the day's rows may have changed."""
        return " ".join(load.load_id for load in self.loads(day))

    def folder(self, load: Load) -> str:
        if load.folder is None:
            raise FileNotFoundError(
                f"{self.name} has never held the rows of load {load.load_id} of {load.day}"
            )
        return f"{self.location}/{load.folder}"

    def is_intact(self, load: Load) -> bool:
        """Check whether all of a load's files still exist."""
        return load.folder is not None and 0 < load.files == len(
            self._files.names(self.folder(load))
        )

    def superseded(self) -> list[str]:
        """Return the folders of loads that are no longer active."""
        inactive = (
            load
            for day in self.known_days()
            for load in set(self.history(day)) - set(self.loads(day))
        )
        return [self.folder(load) for load in sorted(inactive) if load.folder]

    def abandoned(self, before: datetime) -> list[str]:
        """Return the folders of uncommitted writes that started before the given UTC time."""
        folders = (
            load.folder for day in self.known_days() for load in self.history(day)
        )
        committed = {folder.split("/")[1] for folder in folders if folder}
        uncommitted = (
            set(self._files.names(f"{self.location}/{_LOADS_DIR}")) - committed
        )
        return [
            f"{self.location}/{_LOADS_DIR}/{write_dir}"
            for write_dir in sorted(uncommitted)
            if write_dir < f"{before:{_WRITE_TIME_FORMAT}}"
        ]

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        name: str | Column,
        notes: Callable[[str], LoadMetadata],
        once: bool,
        days: Iterable[date] = (),
        read_at: int | None = None,
        compression: str | None = None,
    ) -> None:
        self.create(rows.schema)
        conformed_df = conform_to_schema(
            rows.withColumn(LOAD_ID, F.lit(name)), self.schema, also=[LOAD_ID]
        )
        with self.new_write() as write_dir:
            writer = partitioned_writer(conformed_df, self.day_column, LOAD_ID)
            writer.parquet(f"{self.location}/{write_dir}", compression=compression)
            written_loads = list(self._loads_in(write_dir, mode))
        with self._lock:
            self.refresh()
            empty_days = sorted(set(days) - {load.day for load in written_loads})
            clear_loads = [
                Load(day, 0, CLEAR, name, write_dir)
                for day in empty_days
                if notes(name) or self.loads(day)
            ]
            new_loads = [
                load
                for load in written_loads + clear_loads
                if not (once and self.has_load(load.day, load.name))
            ]
            try:
                self._refuse_if_overtaken(new_loads, notes, read_at)
                self._add(new_loads, notes)
            except ConcurrentWriteError:
                self._files.discard(f"{self.location}/{write_dir}")
                raise
        if set(written_loads).isdisjoint(new_loads):
            self._files.discard(f"{self.location}/{write_dir}")
        else:
            for skipped in set(written_loads) - set(new_loads):
                self._files.discard(
                    f"{self.location}/{write_dir}",
                    skipped.folder.removeprefix(f"{write_dir}/"),
                )

    def _refuse_if_overtaken(
        self,
        loads: Iterable[Load],
        notes: Callable[[str], LoadMetadata],
        read_at: int | None,
    ) -> None:
        changed_days = (
            set()
            if read_at is None
            else set(_parse_days(self._manifest.changed_since(read_at)))
        )
        for load in loads:
            if load.day in changed_days:
                raise ConcurrentWriteError(
                    f"{load.day} of {self.name} has changed since it was read"
                )
            origins = notes(load.name).get("origins") if load.mode == ADD else None
            if origins and not self.origins(load.day).isdisjoint(origins):
                raise ConcurrentWriteError(
                    f"{load.day} of {self.name} has meanwhile taken in files of {load.name}"
                )

    def _loads_in(self, write_dir: str, mode: str) -> Iterator[Load]:
        for day_dir in self._files.names(f"{self.location}/{write_dir}"):
            # Sort by length so that names with a numeric suffix are in numeric order.
            for load_dir in sorted(
                self._files.names(f"{self.location}/{write_dir}/{day_dir}"), key=len
            ):
                folder = f"{write_dir}/{day_dir}/{load_dir}"
                name = load_dir.partition("=")[2]
                if not _LOAD_NAME_PATTERN.fullmatch(name):
                    raise ValueError(
                        f"load names must match {_LOAD_NAME_PATTERN.pattern}"
                    )
                num_files = len(self._files.names(f"{self.location}/{folder}"))
                yield Load(
                    date.fromisoformat(day_dir.partition("=")[2]),
                    0,
                    mode,
                    name,
                    write_dir,
                    folder,
                    num_files,
                )

    def _add(self, loads: Iterable[Load], notes: Callable[[str], LoadMetadata]) -> None:
        """Assign each load the next sequence number for its day, and commit them all atomically."""
        histories: dict[date, list[Load]] = {}
        for load in loads:
            history, metadata = histories.setdefault(
                load.day, self.history(load.day)
            ), dict(notes(load.name))
            origins_path = self.store_origins(metadata.pop("origins", []))
            history.append(
                replace(
                    load, number=len(history) + 1, origins=origins_path, notes=metadata
                )
            )
        cleared_receipts = {
            _receipts_key(day): []
            for day, history in histories.items()
            if history[-1].notes.get("undone")
        }
        self._commit(
            {
                str(day): [load.as_json() for load in history]
                for day, history in histories.items()
            }
            | cleared_receipts
        )

    def _commit(self, entries: Mapping[str, Any]) -> None:
        if changes := {
            key: value
            for key, value in entries.items()
            if self._manifest.get(key) != value
        }:
            self._manifest.commit(changes)
            self._update_catalog()

    def _update_catalog(self, even_if_missing: bool = False) -> None:
        partitions = CatalogPartitions(self._spark, self.name, self.day_column)
        if self._in_catalog is None:
            self._in_catalog = partitions.version()
        if self._in_catalog is None and even_if_missing:
            catalog_schema = StructType(list(self.schema)).add(LOAD_ID, "string")
            create_table(
                self._spark,
                self.name,
                catalog_schema,
                self.location,
                [self.day_column, LOAD_ID],
            )
            self._in_catalog = 0
        if self._in_catalog is not None and (
            days := _parse_days(self._manifest.changed_since(self._in_catalog))
        ):
            folders = {
                day: {load.load_id: self.folder(load) for load in self.loads(day)}
                for day in days
            }
            stale_partitions = partitions.add(
                folders, [day for day in days if self.loads(day) != self.history(day)]
            )
            if self._spark.catalog.tableExists(self._newest_view):
                self._point_at_newest_day()
            partitions.finish(stale_partitions, self._manifest.version)
            self._in_catalog = self._manifest.version

    def _point_at_newest_day(self) -> None:
        upsert_view(
            self._spark,
            self._newest_view,
            f"SELECT try_cast('{self.newest_day()}' AS date) AS day",
        )


def _receipts_key(day: date) -> str:
    return f"receipts {day}"


def _parse_days(keys: Iterable[str]) -> list[date]:
    return sorted(date.fromisoformat(key) for key in keys if key[0].isdigit())

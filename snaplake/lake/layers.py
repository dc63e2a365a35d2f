"""The data lake: a root folder exposed through three catalog namespaces."""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.lake.catalog import sql_string_literal
from snaplake.lake.daily_table import DailyTable
from snaplake.lake.published_table import PublishedTable
from snaplake.operators.reshape import union_all
from snaplake.schemas import SOURCES, Source
from snaplake.session import scratch_folder
from snaplake.sources.files import FileSystem
from snaplake.sources.manifest import MANIFEST_DIR, Manifest

LAKE, VIEWS, SERVING = "lake", "views", "serving"

# Legacy lakes, which predate the manifest, store their name in this file.
_NAME_FILE = "_name"


class Snapshot:
    """A point-in-time view of a source's latest day. Later loads affect neither its `rows` nor its `mark`."""

    def __init__(self, table: DailyTable, source: Source) -> None:
        self._table, self._source = table, source
        self._day, self._loads = table.newest_loads()
        self.mark = (
            " ".join([str(self._day), *(load.load_id for load in self._loads)])
            if self._day
            else None
        )

    @cached_property
    def rows(self) -> DataFrame:
        table = self._table.create(self._source.history_schema)
        return _align_to_schema(
            table.read_day(self._day, self._loads), self._source.schema
        )


class Lake:
    """The tables under one root folder.

    * `<name>_lake` has one table per source that retains every load, partitioned by ingestion day.
    * `<name>_views` has one view per source that shows its latest day.
    * `<name>_serving` has the derived tables that dashboards read.

    If no root is given, a new lake is created in the shared scratch folder. The name is set when the lake is
    first opened, derived from the root by default, and is persisted under the root. All state lives in storage, so
    a lake can be opened from any application, with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root or scratch_folder(spark))
        self.root = self.files.root
        self.name = self._settle_name(name)
        self._tables: dict[str, DailyTable | PublishedTable] = {}
        self._lock = threading.Lock()
        for layer in (LAKE, VIEWS, SERVING):
            if not spark.catalog.databaseExists(namespace := f"{self.name}_{layer}"):
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_string_literal(f'{self.root}/{layer}')}"
                )

    @staticmethod
    def lies_in(spark: SparkSession, folder: str) -> bool:
        return any(
            map(
                FileSystem(spark, folder).exists,
                [f"{folder}/{MANIFEST_DIR}", f"{folder}/{_NAME_FILE}"],
            )
        )

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.name}_{layer}.{name}"

    def table(self, source: Source) -> DailyTable:
        """Return a source's lake table. The table is created by its first load, or by `create_tables`."""
        return self._open(DailyTable, LAKE, source.table).refresh()

    def daily(self, name: str, day_column: str = "ingest_date") -> DailyTable:
        """Return a derived table that is loaded incrementally by day."""
        return self._open(DailyTable, SERVING, name, day_column).refresh()

    def published(self, name: str) -> PublishedTable:
        """Return a derived table that is fully replaced on each write."""
        return self._open(PublishedTable, SERVING, name)

    def create_tables(self) -> None:
        """Create an empty lake table with the declared schema for each source that does not have one."""
        for source in SOURCES:
            self.table(source).create(source.history_schema)

    def create_view(self, source: Source) -> str:
        """Create or replace a source's latest-day view and return its qualified name. It tracks new loads automatically."""
        table = self.table(source).create(source.history_schema)
        columns = ", ".join(
            f"`{name}`"
            for name in table.schema.names
            if name not in ("ingest_date", "loaded_at")
        )
        view = self.qualified(VIEWS, f"{source.table}_view")
        self.spark.sql(f"""CREATE OR REPLACE VIEW {view}
            COMMENT {sql_string_literal(f"The newest daily snapshot of {source.description}")}
            AS SELECT {columns} FROM {table.name}
            WHERE ingest_date = (SELECT max(day) FROM {table.newest_day_view()})""")
        return view

    def ensure_view(self, source: Source) -> str:
        """Like `create_view`, but leave an existing view unchanged."""
        view = self.qualified(VIEWS, f"{source.table}_view")
        return (
            view if self.spark.catalog.tableExists(view) else self.create_view(source)
        )

    def attach(self) -> list[DailyTable | PublishedTable]:
        """Register every table and view under the root in this session's catalog, and return the tables."""
        for source in SOURCES:
            self.create_view(source)
        tables: list[DailyTable | PublishedTable] = [
            self.table(source) for source in SOURCES
        ]
        for name in self.files.names(f"{self.root}/{SERVING}"):
            is_daily = DailyTable.lies_in(self.files, f"{self.root}/{SERVING}/{name}")
            table = self.daily(name) if is_daily else self.published(name)
            if table.exists:
                table.register()
                tables.append(table)
        return tables

    def history(self, source: Source) -> DataFrame:
        """Return all rows of a source, including `ingest_date` and `loaded_at`."""
        return _align_to_schema(
            self.table(source).create(source.history_schema).read(),
            source.history_schema,
        )

    def read_days(self, source: Source, days: Sequence[date]) -> DataFrame:
        """Like `history`, but read a small number of days directly from storage."""
        table = self.table(source).create(source.history_schema)
        return _align_to_schema(
            union_all(map(table.read_day, days or [None])), source.history_schema
        )

    def days(self, source: Source) -> list[date]:
        return self.table(source).days()

    def day_marks(self, source: Source) -> dict[date, str]:
        """Return a fingerprint of each day's loads, so that a job can tell which days it has already processed."""
        table = self.table(source)
        return {day: table.mark(day) for day in table.days()}

    def withdrawn_days(self, source: Source) -> list[date]:
        """Return the days emptied by a correction. Unlike expired days, they are treated as never loaded."""
        table = self.table(source)
        return [
            day
            for day in table.known_days()
            if not table.loads(day) and table.history(day)[-1].is_correction
        ]

    def snapshot(self, source: Source) -> Snapshot:
        return Snapshot(self.table(source), source)

    def snapshot_mark(self, source: Source) -> str | None:
        """Return a fingerprint that changes whenever the source's current rows may have changed."""
        return self.snapshot(source).mark

    def current(self, source: Source) -> DataFrame:
        """Return the same rows as the source's view, read directly from the latest day's folders."""
        return self.snapshot(source).rows

    def _open(self, table_cls: type, layer: str, name: str, *args: str):
        qualified_name = self.qualified(layer, name)
        with self._lock:
            if qualified_name not in self._tables:
                location = f"{self.root}/{layer}/{name}"
                self._tables[qualified_name] = table_cls(
                    self.spark, self.files, qualified_name, location, *args
                )
            return self._tables[qualified_name]

    def _settle_name(self, name: str | None) -> str:
        name_file = f"{self.root}/{_NAME_FILE}"
        manifest = Manifest(self.files, self.root)
        stored_name = (
            self.files.read_text(name_file)
            if self.files.exists(name_file)
            else manifest.get("name")
        )
        if stored_name and name not in (None, stored_name):
            raise ValueError(
                f"the lake at {self.root} is named {stored_name}, not {name}"
            )
        name = (
            name
            or stored_name
            or f"snaplake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a lake's name takes lower-case letters, digits and underscores, not {name!r}"
            )
        catalog = self.spark.catalog
        namespace = f"{name}_{LAKE}"
        location = (
            unquote(catalog.getDatabase(namespace).locationUri)
            if catalog.databaseExists(namespace)
            else None
        )
        if location not in (None, f"{self.root}/{LAKE}"):
            raise ValueError(f"the catalog already has another lake named {name}")
        if not stored_name:
            manifest.commit({"name": name})
        return name


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, keeping their stored types and filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                f.name
                if f.name in existing_columns
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            )
            for f in schema
        ]
    )

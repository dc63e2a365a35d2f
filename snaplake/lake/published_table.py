"""A Parquet table that is replaced atomically and stays readable during writes."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.lake.catalog import create_table, upsert_view
from snaplake.sources.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem

_CLAIM_FILE = "_started.json"
_DETAILS_FILE = "_details.json"


class PublishedTable:
    """A versioned table whose name resolves to the latest committed version folder.

    An in-place overwrite deletes the old rows before the new ones exist, and cannot read from its own target. Instead,
    each version is written to a new folder and committed by writing its metadata file last. Each version is a separate
    external table behind a view that is swapped in one statement, so even schema changes cause no downtime.
    A version's `properties` are committed atomically with its rows, so a job can use them to checkpoint its
    progress. Only one application may write to a table at a time.
    """

    def __init__(
        self, spark: SparkSession, files: FileSystem, name: str, location: str
    ) -> None:
        self.name = name
        self.location = location
        self._spark = spark
        self._files = files
        self._versions: list[str] = []
        self._newest: str | None = None
        self._details: dict[str, Any] = {}
        self._in_catalog: str | None = None

    @property
    def folder(self) -> str | None:
        """The folder of the current version, or None if nothing has been published."""
        return self.refresh()._newest and f"{self.location}/{self._newest}"

    @property
    def exists(self) -> bool:
        return self.folder is not None

    @property
    def properties(self) -> dict[str, Any]:
        return self.refresh()._details.get("properties", {})

    def refresh(self) -> PublishedTable:
        """Find the latest committed version, which may have been written by another or an interrupted run."""
        self._versions = self._files.names(self.location)
        for version in reversed(self._versions):
            if version == self._newest:
                break
            if metadata := self._files.read_json(
                f"{self.location}/{version}/{_DETAILS_FILE}"
            ):
                self._newest, self._details = version, metadata
                break
        return self

    def register(self) -> None:
        """Point the catalog at the current version."""
        folder = self.folder
        if self._newest != self._in_catalog:
            version_table = f"{self.name}_{self._newest}"
            create_table(
                self._spark,
                version_table,
                StructType.fromJson(self._details["schema"]),
                folder,
            )
            upsert_view(self._spark, self.name, f"SELECT * FROM {version_table}")
            self._in_catalog = self._newest
            if len(self._versions) > 2:
                self.forget_versions(but=2)

    def read(self) -> DataFrame:
        self.register()
        return self._spark.table(self.name)

    def publish(
        self,
        rows: DataFrame,
        wait: Callable[[], object] = lambda: None,
        **properties: Any,
    ) -> DataFrame:
        """Replace the table's contents with `rows`, which may be derived from this table, and return the new version.

        The previous version is retained for in-flight queries. Older versions are deleted if they were written
        in this run, which keeps a long-running stream from filling the disk. `wait` is called after the rows are
        written and before the commit, so that tables can be written in parallel and still commit in order.
        """
        superseded_folders = self.superseded()
        next_version = int(self._versions[-1][1:]) + 1 if self._versions else 1
        folder = f"{self.location}/v{next_version:08d}"
        self._files.claim(folder, _CLAIM_FILE, {"after": self._newest})
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder, mode="append")
        wait()
        metadata = {"schema": rows.schema.jsonValue(), "properties": properties}
        self._files.write_json(f"{folder}/{_DETAILS_FILE}", metadata)
        published_df = self.read()
        for folder in superseded_folders:
            self._files.discard(folder)
        return published_df

    def superseded(self) -> list[str]:
        """Return the folders of all versions older than the current one, committed or not."""
        return [
            f"{self.location}/{version}"
            for version in self.refresh()._versions
            if version < (self._newest or "")
        ]

    def forget_versions(self, but: int) -> None:
        """Drop old versions from the catalog, retaining the latest `but` versions. No files are deleted."""
        namespace, _, name = self.name.rpartition(".")
        tables = self._spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{name}_v*'"
        ).collect()
        version_tables = sorted(
            row.tableName
            for row in tables
            if re.fullmatch(rf"{name}_v\d{{8}}", row.tableName)
        )
        for version_table in version_tables[:-but]:
            self._spark.sql(f"DROP TABLE IF EXISTS {namespace}.{version_table}")

"""Catalog DDL helpers shared by the lake's tables. All tables are external, so no statement deletes data files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from snaplake.functions.values import quoted
from snaplake.lake.loads import LOAD_ID

_VERSION_PROPERTY = "snaplake.manifestVersion"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_cols: Sequence[str] = (),
) -> None:
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {sql_string_literal(location)}"
    )


def upsert_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update a view in a single catalog operation, even if its schema changes.

    `CREATE OR REPLACE VIEW` is avoided because it drops the view first. The only drop needed is a one-time
    migration when a table already exists under the same name.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE VIEW {name} AS {query}")


class CatalogPartitions:
    """Manages a daily table's catalog metadata: one partition per load, and the manifest version they reflect."""

    def __init__(self, spark: SparkSession, name: str, day_column: str) -> None:
        self._spark = spark
        self._name = name
        self._day_column = day_column

    def version(self) -> int | None:
        """Return the manifest version recorded in the catalog, or None if the table does not exist."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        return int(
            dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect()).get(
                _VERSION_PROPERTY, 0
            )
        )

    def add(
        self,
        locations_by_day: Mapping[date, Mapping[str, str]],
        replaced_days: Collection[date],
    ) -> list[str]:
        """Add partitions for locations keyed by day and load ID. Return the stale partition specs of `replaced_days`.

        If a day has a stale partition, it is repointed to a new location so that readers never see the day empty.
        """
        existing_ids = self._listed(replaced_days)
        to_add = []
        stale_specs = []
        for day, locations in locations_by_day.items():
            new_ids, stale_ids = sorted(locations.keys() - existing_ids[day]), sorted(
                existing_ids[day] - locations.keys()
            )
            if new_ids and stale_ids:
                reused_spec, load_id = self._partition(
                    day, stale_ids.pop(0)
                ), new_ids.pop(0)
                self._alter(
                    f"{reused_spec} SET LOCATION {sql_string_literal(locations[load_id])}"
                )
                self._alter(f"{reused_spec} RENAME TO {self._partition(day, load_id)}")
            to_add += [
                f"{self._partition(day, load_id)} LOCATION {sql_string_literal(locations[load_id])}"
                for load_id in new_ids
            ]
            stale_specs += [self._partition(day, load_id) for load_id in stale_ids]
        if to_add:
            self._alter(f"ADD IF NOT EXISTS {' '.join(to_add)}")
        return stale_specs

    def finish(self, stale_specs: Sequence[str], version: int) -> None:
        if stale_specs:
            self._alter(f"DROP IF EXISTS {', '.join(stale_specs)}")
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')")

    def _listed(self, days: Collection[date]) -> dict[date, set[str]]:
        load_ids_by_day = defaultdict(set)
        if days:
            partition_filter = (
                f"PARTITION ({self._day_column} = '{min(days)}')"
                if len(days) == 1
                else ""
            )
            for (partition,) in self._spark.sql(
                f"SHOW PARTITIONS {self._name} {partition_filter}"
            ).collect():
                day, load_id = (part.partition("=")[2] for part in partition.split("/"))
                load_ids_by_day[date.fromisoformat(day)].add(load_id)
        return load_ids_by_day

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")

    def _partition(self, day: date, load_id: str) -> str:
        return f"PARTITION ({self._day_column} = '{day}', {LOAD_ID} = '{load_id}')"

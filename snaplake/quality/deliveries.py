"""Auditing and reconciliation of the extracts under a root: data lost in conversion, and ingestion status."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import EXPIRED
from snaplake.operators.reshape import union_all
from snaplake.schemas import SOURCES, SOURCES_BY_NAME
from snaplake.session import literal_dataframe, parallel_map_io
from snaplake.sources import staging
from snaplake.sources.extracts import find_extracts, list_landing_days
from snaplake.sources.files import FileSystem, base_name

_AUDITS_SCHEMA = (
    "source string, ingest_date date, extract string, rows bigint, damaged_rows bigint, short_rows bigint, "
    "long_rows bigint, misfits array<struct<column_name: string, value_count: bigint>>, "
    "missing_columns array<string>, ignored_columns array<string>"
)
_RECORDS_SCHEMA = "source string, ingest_date date, extracts bigint, converted_rows bigint, state string"


def read_conversion_audits(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per extract staged for a day, with its `Audit` counts; `misfits` is sorted by column name.

    The counts were recorded during conversion, so no extract is read again.
    """
    files = FileSystem(spark, root)

    def read_audit_records(source: str, day: date) -> list[dict[str, object]]:
        deliveries = staging.list_completed_loads(
            files, staging.get_staging_path(files.root, source, day)
        )
        return [
            asdict(audit)
            | {
                "source": source,
                "ingest_date": day,
                "extract": base_name(audit.extract),
            }
            | {
                "misfits": [
                    {"column_name": name, "value_count": n}
                    for name, n in sorted(audit.misfits.items())
                ]
            }
            for delivery in deliveries
            for audit in staging.read_audits(files, delivery)
        ]

    source_days = [
        (source, day)
        for day in staging.list_staged_days(files)
        for source in SOURCES_BY_NAME
    ]
    batches = parallel_map_io(lambda item: read_audit_records(*item), source_days)
    return literal_dataframe(
        spark, (record for batch in batches for record in batch), _AUDITS_SCHEMA
    )


def reconcile_deliveries(lake: Lake, since: date = date.min) -> DataFrame:
    """Reconcile row counts for each landed, staged or loaded source and day, to detect lost or duplicated rows.

    `extracts` is the number of landed or staged extracts, `converted_rows` the row count from the day's conversions,
    if any, and `lake_rows` the row count in the table's files. `state` is the first of these that applies:

    * `landed`: an extract is neither staged nor loaded. `staged`: a completed staging folder is not loaded.
    * `expired`: the day was dropped. `corrected`: it was reloaded, purged or restored, so its counts may differ.
    * `unaudited`: it has loads that were not converted into its own staging folder, such as imports.
    * `complete` if the two counts match, and `mismatch` otherwise.
    """
    lake.create_tables()
    tables = {source.name: lake.table(source) for source in SOURCES}
    delivered_days = {
        *list_landing_days(lake.files),
        *staging.list_staged_days(lake.files),
    }
    source_days = [
        (name, day)
        for name, table in tables.items()
        for day in delivered_days.union(table.known_days())
    ]
    recent_source_days = [(name, day) for name, day in source_days if day >= since]
    records = parallel_map_io(
        lambda item: _build_delivery_record(lake.files, tables[item[0]], *item),
        recent_source_days,
    )
    lake_df = union_all(
        table.read().select(F.lit(name).alias("source"), "ingest_date")
        for name, table in tables.items()
    )
    counts = (
        lake_df.filter(F.col("ingest_date") >= F.lit(str(since)).cast("date"))
        .groupBy("source", "ingest_date")
        .count()
    )
    records_df = literal_dataframe(
        lake.spark, map(asdict, filter(None, records)), _RECORDS_SCHEMA
    )
    return records_df.join(counts, ["source", "ingest_date"], "left").selectExpr(
        "* EXCEPT (state, count)",
        "coalesce(count, 0) AS lake_rows",
        "coalesce(state, if(converted_rows = lake_rows, 'complete', 'mismatch')) AS state",
    )


@dataclass(frozen=True)
class _DeliveryRecord:
    """A day's delivery status from its folders and the manifest. `state` is None if it depends on the row count."""

    source: str
    ingest_date: date
    extracts: int
    converted_rows: int | None
    state: str | None


def _build_delivery_record(
    files: FileSystem, table: DailyTable, source: str, day: date
) -> _DeliveryRecord | None:
    deliveries = staging.list_completed_loads(
        files, staging.get_staging_path(files.root, source, day)
    )
    landed_keys = {
        staging.get_file_key(files, path) for path in find_extracts(files, source, day)
    }
    if not (landed_keys or deliveries or table.history(day)):
        return None
    loads = table.standing(day)
    origins_per_load = [
        set(table.origins_of(load)) for load in loads if not load.is_upkeep
    ]
    loaded_keys = set().union(*origins_per_load)
    staged_keys = {extract for delivery in deliveries for extract in delivery.extracts}
    converted_counts, audited_keys, has_pending_load = [], set(), False
    for delivery in deliveries:
        part_keys = {staging.get_file_key(files, path) for path in delivery.files}
        counts = [audit.rows for audit in staging.read_audits(files, delivery)]
        converted_counts += counts
        audited_keys |= part_keys if counts else set()
        is_loaded = part_keys <= loaded_keys or not loaded_keys.isdisjoint(
            delivery.extracts
        )
        has_pending_load |= not is_loaded and staging.compute_fingerprint(
            files, delivery.files
        ) not in table.receipts(day)
    states = {
        "landed": not landed_keys <= staged_keys | loaded_keys,
        "staged": has_pending_load,
        "expired": any(load.is_upkeep and load.name == EXPIRED for load in loads),
        "corrected": any(load.is_correction for load in loads),
        "unaudited": not converted_counts
        or any(audited_keys.isdisjoint(origins) for origins in origins_per_load),
    }
    state = next((name for name, applies in states.items() if applies), None)
    return _DeliveryRecord(
        source,
        day,
        len(landed_keys | staged_keys),
        sum(converted_counts) if converted_counts else None,
        state,
    )

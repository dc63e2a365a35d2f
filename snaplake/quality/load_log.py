"""The manifests as a queryable log of every load in the lake's history and its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import ADD, LOAD_ID, Load
from snaplake.operators.reshape import union_all
from snaplake.plans.loading import arrival_of, open_as_lake
from snaplake.schemas import SOURCES
from snaplake.session import literal_dataframe, parallel_map_io

_LOAD_LOG_SCHEMA = (
    f"source string, ingest_date date, number int, {LOAD_ID} string, mode string, loaded_at timestamp_ntz, "
    "state string, has_files boolean"
)


def build_load_log(lake: Lake) -> DataFrame:
    """Return one row per load, with its sequence `number` within the day and its `mode`: `add`, `replace` or `clear`.

    `state` is `shown` (active), `undone`, or the name of the operation that superseded it, such as `reload` or
    `expired`. `row_count` is the number of its rows visible in the table, and `has_files` is whether all of its data
    files still exist. A rewrite of multiple loads has a null `loaded_at`.
    """
    lake.create_tables()
    tables = {source.name: lake.table(source) for source in SOURCES}
    source_days = [
        (name, day) for name, table in tables.items() for day in table.known_days()
    ]
    loads = [
        (name, load) for name, day in source_days for load in tables[name].history(day)
    ]

    def build_entry(name: str, load: Load) -> dict[str, object]:
        loaded_at = arrival_of(load)
        return {
            "source": name,
            "ingest_date": load.day,
            "number": load.number,
            LOAD_ID: load.load_id,
            "mode": load.mode,
            "loaded_at": loaded_at and loaded_at.isoformat(),
            "state": _state(tables[name], load),
            "has_files": not load.has_rows or tables[name].is_intact(load),
        }

    entries = parallel_map_io(lambda item: build_entry(*item), loads)
    join_keys = ["source", "ingest_date", LOAD_ID]
    active_df = union_all(
        table.read().withColumn("source", F.lit(name)).select(join_keys)
        for name, table in tables.items()
    )
    counts = active_df.groupBy(join_keys).agg(F.count("*").alias("row_count"))
    return (
        literal_dataframe(lake.spark, entries, _LOAD_LOG_SCHEMA)
        .join(counts, join_keys, "left")
        .drop(LOAD_ID)
        .fillna(0)
    )


def lake_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """List every load and its state, to help choose a restore point and detect missing files."""
    return build_load_log(open_as_lake(spark, folder))


def _state(table: DailyTable, load: Load) -> str:
    if load not in table.standing(load.day):
        return "undone"
    return next(
        (
            later_load.name
            for later_load in table.history(load.day)[load.number :]
            if later_load.mode != ADD
        ),
        "shown",
    )

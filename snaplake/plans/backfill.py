"""Backfill the dashboard table as of past dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import all_not_null
from snaplake.lake import Lake
from snaplake.operators.reshape import nest
from snaplake.operators.skew import estimate_join_tasks
from snaplake.operators.snapshots import latest_day_as_of
from snaplake.plans.serving import (
    ATTRIBUTE_FIELDS,
    DASHBOARD_TABLE,
    attach_components,
    match_components,
    unpivot_bills,
)
from snaplake.schemas import (
    ASSEMBLY_ID,
    BILLS,
    COMPONENT_ID,
    COMPONENTS,
    MISSING_MARKER,
    QUOTES,
    SOURCES,
    Source,
)
from snaplake.session import literal_dataframe, parallel_map
from snaplake.store import Store, open_store

HISTORY_TABLE = f"{DASHBOARD_TABLE}_by_day"

_SNAPSHOT_DAY_COLUMNS = {
    QUOTES: "quote_day",
    BILLS: "bill_day",
    COMPONENTS: "component_day",
}

# Components are denormalized onto every quote for every day, so this is by far the largest table in the lake.
_COMPRESSION = "zstd"


def backfill(store: Store, lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Backfill the dashboard table for `days` (default: all ingest dates), overwriting only those partitions.

    Each day uses the latest snapshot of each source on or before that day. All days run in a single job, and days
    with the same bill and component snapshots reuse the nested materials. Returns the snapshot dates and row
    counts for each day.
    """
    days_by_source = dict(zip(SOURCES, parallel_map(lake.spark, store.days, SOURCES)))
    days = sorted(set().union(*days_by_source.values()) if days is None else set(days))
    calendar_rows = [
        {
            "as_of": day,
            **{
                name: latest_day_as_of(days_by_source[source], day)
                for source, name in _SNAPSHOT_DAY_COLUMNS.items()
            },
        }
        for day in days
    ]
    # One row per day, so it is safe to broadcast regardless of the source table sizes.
    calendar = literal_dataframe(
        lake.spark,
        calendar_rows,
        "as_of date, quote_day date, bill_day date, component_day date",
    )

    def read_source_snapshots(source: Source) -> DataFrame:
        day_column = _SNAPSHOT_DAY_COLUMNS[source]
        required_days = {row[day_column] for row in calendar_rows} - {None}
        df = store.history(source).filter(
            F.col("ingest_date").isin(sorted(required_days))
        )
        return df.select(*source.columns, F.col("ingest_date").alias(day_column))

    snapshot_keys = ["bill_day", "component_day"]
    bills = read_source_snapshots(BILLS).filter(all_not_null(ASSEMBLY_ID))
    slots = unpivot_bills(
        bills.join(F.broadcast(calendar.select(snapshot_keys).distinct()), "bill_day"),
        snapshot_keys,
    )
    components = read_source_snapshots(COMPONENTS)
    # Most slots are empty. Drop them before the shuffle, unless a component uses the missing marker as its ID.
    if components.filter(F.col(COMPONENT_ID) == MISSING_MARKER).isEmpty():
        slots = slots.filter(F.col("metricas.componente") != MISSING_MARKER)
    matches = match_components(slots, components, ["component_day"])
    quotes = (
        read_source_snapshots(QUOTES)
        .join(F.broadcast(calendar), "quote_day")
        .drop("quote_day")
    )
    num_tasks = estimate_join_tasks(quotes)
    nested = nest(
        matches,
        [ASSEMBLY_ID, *snapshot_keys],
        ATTRIBUTE_FIELDS,
        "attributes",
        ascending=False,
        tasks=num_tasks,
    )

    table = lake.daily(HISTORY_TABLE, "as_of")
    dashboard_df = attach_components(
        quotes, nested, snapshot_keys, grouped=True, tasks=num_tasks
    ).drop(*snapshot_keys)
    table.replace(dashboard_df, "backfill", days, compression=_COMPRESSION)
    return _count_rows_per_day(table.read().filter(F.col("as_of").isin(days)), calendar)


def backfill_serving_days(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Backfill the dashboard table for every ingest date and return daily quote and match counts."""
    return backfill(open_store(spark, folder), Lake(spark, root))


def _count_rows_per_day(dashboard_df: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = dashboard_df.groupBy("as_of").agg(
        F.count("*").alias("flat_rows"),
        F.count(ASSEMBLY_ID).alias("matched_rows"),
        F.sum(F.array_size("attributes.componente")).alias("element_count"),
    )
    return calendar.join(counts, "as_of", "left").fillna(0)

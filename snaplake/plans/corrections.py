"""Remove rows from the lake by restoring to a point in time or purging a supplier.

Only affected partitions are rewritten, each atomically, so an interrupted job neither loses nor duplicates rows and
is safe to rerun. Superseded files stay on disk until the paths listed by `reclaimable_files` are deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.days import timestamp_literal, utc_now
from snaplake.functions.values import ascii_upper
from snaplake.lake import DailyTable, Lake
from snaplake.lake.layers import LAKE, SERVING, VIEWS
from snaplake.lake.loads import EXPIRED, LOAD_ID, Load, get_active_loads
from snaplake.operators.reshape import union_all
from snaplake.plans.loading import arrival_of, open_as_lake
from snaplake.plans.serving import DASHBOARD_TABLE, SERVING_TABLES, rebuild_serving
from snaplake.schemas import ASSEMBLY_ID, QUOTES, SOURCES, Source
from snaplake.session import literal_dataframe, parallel_map
from snaplake.sources.manifest import again_if_overtaken

_REPORT_SCHEMA = (
    "layer string, name string, ingest_date date, rows_before bigint, rows_after bigint"
)
_PURGED_SUPPLIERS = "purged_suppliers"


@dataclass(frozen=True)
class _Rollback:
    """Rollback plan for one partition: loads to revert (`undone`) and overwritten loads to reinstate (`displaced`)."""

    table: DailyTable
    read_at: int
    day: date
    undone: list[int]
    displaced: list[Load]


def restore_lake(spark: SparkSession, root: str, moment: datetime) -> DataFrame:
    """Roll back every load that arrived after `moment`, in any partition, and rebuild the serving tables.

    A rolled-back load can be ingested again, so remove bad loads from the landing and staging folders or the next
    run for that day will re-ingest them. Rolling back a reload restores the rows it overwrote; if their files have
    been deleted, `FileNotFoundError` is raised before any change is made. Purged suppliers and expired partitions
    are not restored. A partition that receives a load during the restore is left unchanged, and
    `ConcurrentWriteError` is raised. Returns before and after row counts for each table, partition and view.
    """
    lake = Lake(spark, root)
    lake.create_tables()
    for source in SOURCES:
        lake.ensure_view(source)
    counts_before = _row_counts(lake)
    source_plans = parallel_map(
        spark, lambda source: _plan_rollbacks(lake.table(source), moment), SOURCES
    )
    parallel_map(
        spark,
        lambda rollback: _apply_rollback(rollback, moment),
        [plan for plans in source_plans for plan in plans],
    )
    rebuild_serving(lake)
    counts_after = _row_counts(lake)
    latest_days = {source.name: lake.table(source).newest_day() for source in SOURCES}
    derived_keys = [(VIEWS, source.name, None) for source in SOURCES] + [
        (SERVING, name, None) for name in SERVING_TABLES
    ]
    report = (
        {
            "layer": layer,
            "name": name,
            "ingest_date": latest_days[name] if layer == VIEWS else day,
            "rows_before": counts_before.get((layer, name, day), 0),
            "rows_after": counts_after.get((layer, name, day), 0),
        }
        for layer, name, day in {*counts_before, *derived_keys}
    )
    return literal_dataframe(spark, report, _REPORT_SCHEMA)


def history_at(lake: Lake, source: Source, moment: datetime) -> DataFrame:
    """Return a source's rows as they would be after restoring to `moment`, without modifying the lake.

    Unlike a filter on `loaded_at`, this includes rows that later reloads overwrote.
    """
    table = lake.table(source).create(source.history_schema)
    reinstated_dfs = [
        _reinstated_rows(rollback)
        for rollback in _plan_rollbacks(table, moment)
        if rollback.displaced
    ]
    history = union_all(
        df.select(table.schema.names) for df in [table.read(), *reinstated_dfs]
    )
    return history.filter(F.col("loaded_at") <= timestamp_literal(moment))


def snapshot_at(lake: Lake, source: Source, moment: datetime) -> DataFrame:
    """Return the latest partition of `history_at`, using the manifest to prune partitions with only later loads."""
    history = history_at(lake, source, moment)
    table = lake.table(source)
    for day in reversed(table.known_days()):
        if any(
            (arrival_of(load) or moment) <= moment
            for load in table.history(day)
            if load.has_rows
        ):
            snapshot = history.filter(F.col("ingest_date") == day)
            if not snapshot.isEmpty():
                return snapshot
    return history.filter(F.lit(False))


def quotes_before_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quote snapshot from just before the latest load, to review that load before rolling it back."""
    lake = open_as_lake(spark, folder)
    table = lake.table(QUOTES)
    arrival_times = (
        arrival_of(load) for day in table.known_days() for load in table.standing(day)
    )
    return snapshot_at(
        lake,
        QUOTES,
        max(filter(None, arrival_times), default=utc_now()) - timedelta(microseconds=1),
    )


def purge_supplier(spark: SparkSession, root: str, supplier: str) -> Lake:
    """Delete a supplier's quotes from every partition of the lake table and rebuild the dashboard table.

    ID matching ignores ASCII case, leading spaces and any text after the next space. The loads stay in the
    manifest, so neither redelivering them nor restoring the lake brings the rows back. Tables derived by other
    jobs are not modified.
    """
    if not supplier or " " in supplier:
        raise ValueError(f"not a supplier's id: {supplier!r}")
    lake = Lake(spark, root)
    _purge_supplier_rows(lake, supplier)
    rebuild_serving(lake)
    lake.published(DASHBOARD_TABLE).forget_versions(but=1)
    return lake


def stored_quotes(lake: Lake) -> DataFrame:
    """Return all quotes in the lake and dashboard tables, labeled by `layer`, to verify a purge."""
    lake_df = lake.history(QUOTES).select(
        F.lit(LAKE).alias("layer"), "ingest_date", *QUOTES.columns
    )
    dashboard_df = (
        lake.published(DASHBOARD_TABLE)
        .read()
        .select(
            F.lit(SERVING).alias("layer"),
            F.col("price_id").alias(ASSEMBLY_ID),
            *QUOTES.attributes,
            F.coalesce(F.array_size("attributes.componente"), F.lit(0))
            .cast("bigint")
            .alias("element_count"),
        )
    )
    return union_all([lake_df, dashboard_df], allow_missing=True)


@again_if_overtaken
def _purge_supplier_rows(lake: Lake, supplier: str) -> None:
    table = lake.table(QUOTES).create(QUOTES.history_schema)
    table.set_properties(
        {
            _PURGED_SUPPLIERS: sorted(
                {*table.properties.get(_PURGED_SUPPLIERS, []), supplier}
            )
        }
    )
    read_version = table.version
    is_match = _matches_supplier(supplier)
    days = [
        day
        for (day,) in table.read()
        .filter(is_match)
        .select("ingest_date")
        .distinct()
        .collect()
    ]
    if days:
        table.replace(
            table.read().filter(F.col("ingest_date").isin(days) & ~is_match),
            "purged",
            days,
            read_at=read_version,
        )


def _matches_supplier(supplier: str) -> Column:
    first_word = F.substring_index(F.ltrim("supplier"), " ", 1)
    return ascii_upper(first_word).eqNullSafe(ascii_upper(F.lit(supplier)))


def _plan_rollbacks(table: DailyTable, moment: datetime) -> list[_Rollback]:
    """Plan per-partition rollbacks, scanning only loads with no arrival time in the manifest (e.g. compacted ones)."""
    read_version = table.version
    undated_load_ids = {
        load.load_id
        for day in table.days()
        for load in table.loads(day)
        if arrival_of(load) is None
    }
    grouped_by_load = (
        table.read()
        .filter(F.col(LOAD_ID).isin(undated_load_ids))
        .groupBy("ingest_date", LOAD_ID)
    )
    min_max_rows = grouped_by_load.agg(F.min("loaded_at"), F.max("loaded_at")).collect()
    arrival_bounds = {(day, load_id): bounds for day, load_id, *bounds in min_max_rows}

    def get_arrival_times(load: Load) -> list[datetime]:
        return list(
            filter(
                None, arrival_bounds.get((load.day, load.load_id), [arrival_of(load)])
            )
        )

    rollbacks = []
    for day in table.known_days():
        active_arrivals = [
            arrival for load in table.loads(day) for arrival in get_arrival_times(load)
        ]
        reloads = _reloads_after(table, day, moment)
        if reloads or any(arrival > moment for arrival in active_arrivals):
            prior_loads = [
                load
                for reload in reloads
                for load in get_active_loads(table.history(day)[: reload.number - 1])
            ]
            overwritten_loads = [
                load for load in prior_loads if (arrival_of(load) or moment) <= moment
            ]
            if missing_ids := [
                load.load_id for load in overwritten_loads if not table.is_intact(load)
            ]:
                raise FileNotFoundError(
                    f"{table.name} no longer has the files of {missing_ids}, which {day} held at {moment}"
                )
            # A rewritten load with no recorded arrival time is rolled back only if its entire partition is.
            default_arrival = (
                moment
                if overwritten_loads
                else min(active_arrivals, default=datetime.max)
            )
            loads_to_revert = [
                load.number
                for load in table.standing(day)
                if min(get_arrival_times(load), default=default_arrival) > moment
            ]
            rollbacks.append(
                _Rollback(table, read_version, day, loads_to_revert, overwritten_loads)
            )
    return rollbacks


def _reloads_after(table: DailyTable, day: date, moment: datetime) -> list[Load]:
    last_expiry_number = max(
        (
            load.number
            for load in table.history(day)
            if load.is_upkeep and load.name == EXPIRED
        ),
        default=0,
    )
    corrections = [
        load
        for load in table.standing(day)
        if load.is_correction and load.number > last_expiry_number
    ]
    return [load for load in corrections if (arrival_of(load) or moment) > moment]


def _reinstated_rows(rollback: _Rollback) -> DataFrame:
    df = rollback.table.read_day(rollback.day, rollback.displaced)
    for supplier in rollback.table.properties.get(_PURGED_SUPPLIERS, []):
        df = df.filter(~_matches_supplier(supplier))
    return df


def _apply_rollback(rollback: _Rollback, moment: datetime) -> None:
    table, day = rollback.table, rollback.day
    df = (
        table.read_day(day)
        .unionByName(_reinstated_rows(rollback))
        .filter(F.col("loaded_at") <= timestamp_literal(moment))
    )
    table.replace(
        df, "restored", [day], {"undone": rollback.undone}, read_at=rollback.read_at
    )


def _row_counts(lake: Lake) -> dict[tuple[str, str, date | None], int]:
    def select_group_keys(df: DataFrame, layer: str, name: str) -> DataFrame:
        day = F.col("ingest_date") if layer == LAKE else F.lit(None).cast("date")
        return df.select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), day.alias("day")
        )

    key_dfs = [
        select_group_keys(lake.history(source), LAKE, source.name) for source in SOURCES
    ]
    views = [
        (lake.spark.table(lake.qualified(VIEWS, f"{source.table}_view")), source.name)
        for source in SOURCES
    ]
    key_dfs += [select_group_keys(df, VIEWS, name) for df, name in views]
    serving_tables = [name for name in SERVING_TABLES if lake.published(name).exists]
    key_dfs += [
        select_group_keys(lake.published(name).read(), SERVING, name)
        for name in serving_tables
    ]
    return {
        tuple(key): count
        for *key, count in union_all(key_dfs)
        .groupBy("layer", "name", "day")
        .count()
        .collect()
    }

"""Replication of the lake to a standby replica, which may be on an object store.

The replica is a complete lake with the same load history and source file lineage. After a failover, the daily run
can therefore continue on the replica without loading anything twice.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import row_hash
from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import COMPACTED, LOAD_ID, Load, get_active_loads
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import count_row_occurrences
from snaplake.plans.serving import DASHBOARD_TABLE, rebuild_serving
from snaplake.schemas import SOURCES, Source
from snaplake.session import literal_dataframe, parallel_map
from snaplake.store import Store

_LOAD_KEY = ["source", "ingest_date", "loaded_at"]


class ReplicaDivergedError(RuntimeError):
    """The replica has a load that the primary does not, which replication would discard."""


def replicate_lake(
    spark: SparkSession, root: str, target: str, name: str | None = None
) -> DataFrame:
    """Incrementally sync the replica at `target` with the primary at `root`, copying only the missing loads.

    Changes are detected by comparing the two manifests, without scanning any data. Loads are written to new folders
    and their row counts verified before a single manifest record commits the day. An interruption therefore loses at
    most the days in progress, and the newest days are replicated first. Serving tables are not copied; they are
    rebuilt if the replica has them.

    Returns `loads_shipped` and `rows_shipped` for each changed day. Raises `ReplicaDivergedError`, without making any
    changes, if the replica has been written to. A new replica uses `name`, or a name derived from its root.
    """
    if not Lake.lies_in(spark, root):
        raise FileNotFoundError(f"there is no lake at {root}")
    lake = Lake(spark, root)
    standby = Lake(spark, target, name)
    if lake.root == standby.root:
        raise ValueError("a lake cannot be its own copy")
    tables = {
        source.name: (lake.table(source), standby.table(source)) for source in SOURCES
    }
    outdated = [
        (day, source)
        for source, (primary, replica) in tables.items()
        for day in _outdated_days(primary, replica)
    ]
    for source in SOURCES:
        primary, replica = tables[source.name]
        if primary.exists:
            replica.create(primary.schema).set_properties(primary.properties)
            standby.ensure_view(source)

    def replicate_partition(day: date, source: str) -> dict[str, object]:
        counts = _replicate_day(*tables[source], day)
        return {
            "source": source,
            "ingest_date": day,
            "loads_shipped": len(counts),
            "rows_shipped": sum(counts),
        }

    report = parallel_map(
        spark, lambda item: replicate_partition(*item), sorted(outdated, reverse=True)
    )
    if standby.published(DASHBOARD_TABLE).exists:
        rebuild_serving(standby)
        standby.published(DASHBOARD_TABLE).forget_versions(but=1)
    return literal_dataframe(
        spark,
        report,
        "source string, ingest_date date, loads_shipped int, rows_shipped bigint",
    )


def diff_replica(primary: Store, replica: Store) -> DataFrame:
    """Return the days on which the replica differs from the primary, with both row counts. Empty after replication.

    Unlike replication, this scans every row on both sides, so it also detects files that were later lost or modified.
    Only a count and a sum of row hashes per day are shuffled.
    """

    def signed_hashes(store: Store, source: Source, sign: int) -> DataFrame:
        checksum = (
            row_hash([*source.columns, "loaded_at"]).cast("decimal(28, 0)") * sign
        )
        return _history_with_source(store, source).select(
            "source", "ingest_date", F.lit(sign).alias("sign"), checksum.alias("hash")
        )

    hashes_df = union_all(
        signed_hashes(store, source, sign)
        for store, sign in ((primary, 1), (replica, -1))
        for source in SOURCES
    )
    agg_exprs = map(
        F.expr,
        [
            "count_if(sign > 0) AS lake_rows",
            "count_if(sign < 0) AS copy_rows",
            "sum(hash) AS balance",
        ],
    )
    daily_totals = hashes_df.groupBy("source", "ingest_date").agg(*agg_exprs)
    return daily_totals.filter("lake_rows != copy_rows OR balance != 0").drop("balance")


def active_loads(store: Store) -> DataFrame:
    """Return the `source`, `ingest_date` and `loaded_at` of every load that currently has rows."""
    return union_all(
        _history_with_source(store, source).select(_LOAD_KEY) for source in SOURCES
    ).distinct()


def diff_loads(before_df: DataFrame, store: Store) -> DataFrame:
    """Label each load `kept`, `dropped` or `added` since `before_df`, with its current total and distinct row counts.

    `before_df` is an earlier result of `active_loads` and must already be materialized.
    """

    def count_rows_per_load(source: Source) -> DataFrame:
        occurrences = count_row_occurrences(store.history(source)).withColumn(
            "source", F.lit(source.name)
        )
        return occurrences.groupBy(_LOAD_KEY).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    current_df = union_all(parallel_map(store.spark, count_rows_per_load, SOURCES))
    joined_df = current_df.join(
        before_df.withColumn("was_shown", F.lit(True)), _LOAD_KEY, "full"
    )
    action = "CASE WHEN row_count IS NULL THEN 'dropped' WHEN was_shown THEN 'kept' ELSE 'added' END AS action"
    return joined_df.selectExpr(
        *_LOAD_KEY, action, "row_count", "distinct_rows"
    ).fillna(0)


def _history_with_source(store: Store, source: Source) -> DataFrame:
    return store.history(source).withColumn("source", F.lit(source.name))


def _outdated_days(primary: DailyTable, replica: DailyTable) -> list[date]:
    """Return the days on which the replica is missing a load, ignoring compactions because they change no rows."""
    if (
        primary.exists
        and replica.exists
        and primary.schema.simpleString() != replica.schema.simpleString()
    ):
        raise ReplicaDivergedError(
            f"{replica.name} has other columns than {primary.name}"
        )
    for day in replica.known_days():
        if replica.history(day) != primary.history(day)[: len(replica.history(day))]:
            raise ReplicaDivergedError(
                f"{replica.name} has had a load on {day} that {primary.name} has not"
            )
    missing_loads = {
        day: primary.history(day)[len(replica.history(day)) :]
        for day in primary.known_days()
    }
    return [
        day
        for day, loads in missing_loads.items()
        if not all(map(_is_compaction, loads))
    ]


def _is_compaction(load: Load) -> bool:
    return load.is_upkeep and load.name == COMPACTED


def _replicate_day(primary: DailyTable, replica: DailyTable, day: date) -> list[int]:
    """Replicate a day's load history and the data of its active loads. Return the row count of each copied load."""
    history, row_counts = replica.history(day), []
    for load in primary.history(day)[len(history) :]:
        replica_load = replace(
            load,
            folder=None,
            files=0,
            origins=replica.store_origins(primary.origins_of(load)),
        )
        if load in primary.loads(day):
            replaced_loads = get_active_loads(history)
            if _is_compaction(load) and all(
                replaced.folder for replaced in replaced_loads
            ):
                replica_load, _ = _write_load(
                    replica, replica_load, replica.read_day(day, replaced_loads)
                )
            else:
                replica_load, count = _write_load(
                    replica, replica_load, _read_verified_load(primary, load)
                )
                row_counts.append(count)
        history.append(replica_load)
    replica.set_day(day, history, primary.receipts(day))
    return row_counts


def _read_verified_load(table: DailyTable, load: Load) -> DataFrame:
    if not table.is_intact(load):
        raise FileNotFoundError(f"files of {table.folder(load)} are missing")
    return table.read_day(load.day, [load])


def _write_load(replica: DailyTable, load: Load, df: DataFrame) -> tuple[Load, int]:
    """Write a load and verify its row count: without atomic renames, a retried task may duplicate or lose its file."""
    with replica.new_write() as write_dir:
        load = replace(
            load,
            folder=f"{write_dir}/{replica.day_column}={load.day}/{LOAD_ID}={load.name}",
        )
        df.drop(replica.day_column).write.parquet(replica.folder(load))
        written_df = replica.read_day(load.day, [load])
        if (count := written_df.count()) != df.count():
            raise OSError(
                f"{replica.folder(load)} has received {count} rows instead of {df.count()}"
            )
    return replace(load, files=len(written_df.inputFiles())), count

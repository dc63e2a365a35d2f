"""Keep the latest snapshots and the dashboard table up to date, even when loads arrive out of order."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.lake import DailyTable, Lake
from snaplake.operators.reshape import union_all
from snaplake.operators.snapshots import select_load, snapshot
from snaplake.plans.serving import DASHBOARD_TABLE, compact_attributes, rebuild_serving
from snaplake.schemas import COMPONENTS, SOURCES, SOURCES_BY_NAME, Source
from snaplake.session import parallel_map
from snaplake.store import open_store
from snaplake.streaming.feeds import open_feed, reset_stream_after_corrections
from snaplake.streaming.runner import get_batch_name, run_available_now

LATEST_TABLE = "latest_components"

_SERVING_STREAM = "serving_refresh"

# The snapshot is stored in a single partition so that it can be replaced atomically.
_SINGLE_PARTITION_DATE = date(1970, 1, 1)


def stream_latest_snapshot(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain a snapshot of the rows received for the latest component load, by ingest date and then load time.

    A newer load overwrites the snapshot, further rows of the same load are appended, and older loads are ignored.
    After a correction in a source lake, the snapshot is rebuilt.
    """
    store = open_store(spark, folder)
    lake = Lake(spark, root)
    schema = (
        StructType(list(COMPONENTS.schema))
        .add("ingest_date", "date")
        .add("copy", "date")
    )
    table = lake.daily(LATEST_TABLE, "copy").create(schema)
    stream = reset_stream_after_corrections(store, [COMPONENTS], LATEST_TABLE, table)
    components = open_feed(store, COMPONENTS, lake, stream).rows
    run_available_now(
        lake, stream, components, partial(_write_latest_load, table, stream)
    )
    return table.read().select(*COMPONENTS.columns, "ingest_date")


def stream_serving_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Refresh the serving tables with new loads from all sources and return the dashboard table.

    Batches are append-only. After the stream has caught up, the affected downstream tables are rebuilt once.
    Partitions corrected in a source lake are also replaced in the target lake.
    """
    store = open_store(spark, folder)
    lake = Lake(spark, root)
    if isinstance(store, Lake) and store.root == lake.root:
        raise ValueError(
            "a lake cannot be fed from itself; use rebuild_serving to refresh it"
        )
    lake.create_tables()

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        _append_latest_days(lake, batch, get_batch_name(_SERVING_STREAM, batch_id))

    feeds = [
        (source, open_feed(store, source, lake, _SERVING_STREAM)) for source in SOURCES
    ]
    for source, feed in feeds:
        feed.withdraw_from(lake.table(source))
    streams = [
        feed.rows.withColumn("source", F.lit(source.name)) for source, feed in feeds
    ]
    run_available_now(
        lake, _SERVING_STREAM, union_all(streams, allow_missing=True), append_batch
    )
    for source, feed in feeds:
        if feed.corrections:
            _restore_latest_day(store, lake, source, max(feed.corrections))
    rebuild_serving(lake)
    return compact_attributes(lake.published(DASHBOARD_TABLE).read())


def _write_latest_load(
    table: DailyTable, stream: str, batch: DataFrame, batch_id: int
) -> None:
    latest = batch.agg(F.max(F.struct("ingest_date", "loaded_at"))).first()[0]
    if latest is None:
        return
    day, loaded_at = latest
    # Load names embed the ingest date and load time, so they sort chronologically.
    incoming_load = f"{stream}.{day}.{loaded_at.isoformat(timespec='microseconds').replace(':', '')}"
    stored_load = max(
        (part.name.rpartition(".")[0] for part in table.loads(_SINGLE_PARTITION_DATE)),
        default="",
    )
    load_df = select_load(batch, day, loaded_at).withColumn(
        "copy", F.lit(_SINGLE_PARTITION_DATE)
    )
    if incoming_load == stored_load:
        table.append(load_df, get_batch_name(incoming_load, batch_id))
    elif incoming_load > stored_load:
        table.replace(load_df, get_batch_name(incoming_load, batch_id))


def _restore_latest_day(
    store: Lake, lake: Lake, source: Source, corrected_day: date
) -> None:
    """If a correction emptied the latest day, backfill the new latest day, which the stream may have skipped."""
    latest_day = store.table(source).newest_day()
    if latest_day and latest_day < corrected_day:
        load_name = f"copy.{store.table(source).history(latest_day)[-1].number}"
        if not lake.table(source).has_load(latest_day, load_name):
            lake.table(source).replace(
                snapshot(store.history(source), latest_day), load_name
            )


def _append_latest_days(lake: Lake, batch: DataFrame, batch_name: str) -> None:
    """Append each source's latest day in the batch, unless the lake has a newer one. Other rows are never served."""
    latest_days = batch.groupBy("source").agg(F.max("ingest_date")).collect()
    days_to_append = {
        source: day
        for source, day in latest_days
        if day >= (lake.table(SOURCES_BY_NAME[source]).newest_day() or date.min)
    }
    is_latest = F.lit(False)
    for source, day in days_to_append.items():
        is_latest |= (F.col("source") == source) & (F.col("ingest_date") == day)
    latest_df = batch.filter(is_latest).persist()

    def append_source(source: str) -> None:
        lake.table(SOURCES_BY_NAME[source]).append(
            latest_df.filter(F.col("source") == source), batch_name
        )

    try:
        parallel_map(lake.spark, append_source, days_to_append)
    finally:
        latest_df.unpersist()

"""Run streaming queries with the available-now trigger and idempotent sinks that tolerate batch replays."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.lake import DailyTable, Lake
from snaplake.session import temporary_folder, write_and_read_back

# Without a watermark, state is never evicted, so it is kept on disk rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def run_available_now(
    lake: Lake,
    stream: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each available micro-batch of `df` and its batch ID, then stop.

    The query runs in update mode, so aggregations emit only changed groups. The checkpoint is stored in the lake,
    alongside the tables it tracks. After a failure, the last batch is replayed with the same ID and rows.
    """
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{stream}")
        .trigger(availableNow=True)
    )
    with _state_store_config(lake.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_batch_name(stream: str, batch_id: int) -> str:
    """Return the load name for a batch, which tables use as an idempotency key to detect replays."""
    return f"{stream}.{batch_id}"


def append_available_now(
    lake: Lake, stream: str, df: DataFrame, table: DailyTable
) -> DataFrame:
    """Append new rows to `table` exactly once and return the full table."""
    table.create(df.schema)
    run_available_now(
        lake,
        stream,
        df,
        lambda batch, batch_id: table.append(batch, get_batch_name(stream, batch_id)),
    )
    return table.read().select(df.columns)


def merge_available_now(
    lake: Lake,
    stream: str,
    df: DataFrame,
    table: DailyTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """For each new batch, overwrite the affected partitions of `table` with `merge_fn(existing, batch)`.

    Other partitions are neither read nor written. Each partition records the batch, so replays are idempotent.
    The batch is materialized to find its partitions, unless the table is still empty.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def merge_partitions(updates: DataFrame, affected_days: list[date]) -> None:
            existing = (
                table.read()
                .filter(F.col(table.day_column).isin(affected_days))
                .select(table.schema.names)
            )
            table.replace(
                merge_fn(existing, updates),
                get_batch_name(stream, batch_id),
                affected_days,
                once=True,
            )

        if not table.days():
            return merge_partitions(batch, [])
        with temporary_folder(lake.spark) as staging_dir:
            updates = write_and_read_back(batch, staging_dir)
            merge_partitions(
                updates,
                [
                    day
                    for (day,) in updates.select(table.day_column).distinct().collect()
                ],
            )

    run_available_now(lake, stream, df, process_batch)
    return table.read().select(table.schema.names)


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Maintain running aggregates per key in the state store, setting `is_new` in the first batch with that key.

    Unlike `dropDuplicates`, an aggregation combines duplicate rows before the shuffle. In a streaming query,
    `current_timestamp` is the batch timestamp, even on replay, so a key is new exactly when all its rows share one.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(is_new, *agg_exprs)
    )


@contextmanager
def _state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options, so that a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

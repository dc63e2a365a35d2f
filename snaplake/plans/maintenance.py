"""Retention and compaction for the append-only lake: expire old partitions and compact the rest."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.days import utc_now
from snaplake.lake import DailyTable, Lake
from snaplake.lake.loads import COMPACTED, EXPIRED
from snaplake.operators.ordering import repartition_sorted_runs
from snaplake.operators.reshape import union_all
from snaplake.plans.loading import import_history
from snaplake.schemas import SOURCES, Source
from snaplake.session import literal_dataframe, parallel_map
from snaplake.sources.manifest import again_if_overtaken
from snaplake.sources.staging import DATA_FILE_PATTERN

RETENTION_DAYS = 3
TARGET_FILE_BYTES = 256 * 1024 * 1024

# A write that is still uncommitted after this long is assumed to have been killed.
MAX_WRITE_DURATION = timedelta(days=3)


@again_if_overtaken
def compact_day(
    lake: Lake, source: Source, day: date, file_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Compact a partition into files of about `file_bytes` if that reduces the file count. Returns whether it did."""
    table = lake.table(source)
    read_version = table.version
    loads = table.loads(day)
    file_sizes = [
        size for load in loads for size in lake.files.sizes(table.folder(load))
    ]
    target_file_count = max(1, math.ceil(sum(file_sizes) / file_bytes))
    if len(file_sizes) <= target_file_count or [load.name for load in loads] == [
        COMPACTED
    ]:
        return False
    # Repartitioning gives evenly sized files regardless of key skew; sorting keeps each file compressing well.
    table.replace(
        repartition_sorted_runs(table.read_day(day), source.key, target_file_count),
        COMPACTED,
        read_at=read_version,
    )
    return True


def expire_and_compact(
    lake: Lake, keep: int = RETENTION_DAYS, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Retain and compact the latest `keep` partitions of each lake table, and expire the rest.

    Returns before and after row counts per table and partition, with the latter read back from the table. An
    interrupted run loses no retained rows, because old files are superseded only once the new ones are complete.
    """
    if keep < 1:
        raise ValueError("the newest day is the current snapshot and must be kept")
    counts_before = _rows_per_day(lake, "rows_before").collect()
    retained_partitions: list[tuple[Source, date]] = []
    for source in SOURCES:
        days = lake.days(source)
        lake.table(source).clear(days[:-keep], EXPIRED)
        retained_partitions += [(source, day) for day in days[-keep:]]
    parallel_map(
        lake.spark,
        lambda partition: compact_day(lake, *partition, file_bytes),
        retained_partitions,
    )

    retained_keys = {(source.name, day) for source, day in retained_partitions}
    report = literal_dataframe(
        lake.spark,
        (
            {
                **row.asDict(),
                "action": (
                    "kept"
                    if (row.source, row.ingest_date) in retained_keys
                    else "expired"
                ),
            }
            for row in counts_before
        ),
        "source string, ingest_date date, action string, rows_before bigint",
    )
    return report.join(
        _rows_per_day(lake, "rows_after"), ["source", "ingest_date"], "left"
    ).fillna(0)


def reclaimable_files(lake: Lake) -> list[str]:
    """Return glob patterns for data files that are no longer referenced by any table.

    The lake does not delete files written by earlier runs; pass this list to the storage system's cleanup once
    in-flight queries have finished. A reload cannot be rolled back after the files it superseded are deleted.
    """
    patterns = []
    for table in lake.attach():
        patterns += [
            f"{folder}/{DATA_FILE_PATTERN}"
            for folder in table.superseded()
            if lake.files.names(folder)
        ]
        if isinstance(table, DailyTable):
            patterns += [
                f"{folder}/*"
                for folder in table.abandoned(utc_now() - MAX_WRITE_DURATION)
            ]
    return patterns


def expire_and_compact_lake(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import the loads in `folder` into a lake, then retain and compact each table's latest three partitions."""
    lake = Lake(spark, root)
    import_history(lake, folder)
    return expire_and_compact(lake)


def _rows_per_day(lake: Lake, count_column: str) -> DataFrame:
    df = union_all(
        lake.history(source).select(F.lit(source.name).alias("source"), "ingest_date")
        for source in SOURCES
    )
    return df.groupBy("source", "ingest_date").agg(F.count("*").alias(count_column))

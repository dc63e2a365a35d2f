"""Read report inputs from a directory that contains either a lake or an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.lake import Lake
from snaplake.schemas import Source
from snaplake.session import parallel_map
from snaplake.sources.archive import Archive

Store = Lake | Archive


def open_store(spark: SparkSession, folder: str) -> Store:
    return (
        Lake(spark, folder) if Lake.lies_in(spark, folder) else Archive(spark, folder)
    )


def read_history(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all loads of a source, including the `ingest_date` and `loaded_at` columns."""
    return open_store(spark, folder).history(source)


def read_current(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all rows for a source's latest ingest date."""
    return open_store(spark, folder).current(source)


def read_snapshots(
    spark: SparkSession, folder: str, *sources: Source
) -> list[DataFrame]:
    """Read the latest snapshot of each source. Ingest dates may differ between the snapshots."""
    return parallel_map(spark, open_store(spark, folder).current, sources)

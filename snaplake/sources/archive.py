"""Reader for archives, which store each source's loads in a plain Parquet file or folder named `<source>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.snapshots import latest_day_as_of, list_load_days, snapshot
from snaplake.schemas import Source
from snaplake.sources.file_streams import stream_table


class Archive:
    """A read-only store with one Parquet table per source.

    Each table has the source's columns followed by `ingest_date` and `loaded_at`, which together identify a load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._days: dict[str, list[date]] = {}

    def history(self, source: Source) -> DataFrame:
        return self.spark.read.schema(source.history_schema).parquet(self._path(source))

    def read_days(self, source: Source, days: Sequence[date]) -> DataFrame:
        return self.history(source).filter(F.col("ingest_date").isin(list(days)))

    def stream(self, source: Source) -> DataFrame:
        return stream_table(self.spark, self._path(source), source.history_schema)

    def days(self, source: Source) -> list[date]:
        if source.name not in self._days:
            self._days[source.name] = list_load_days(self.history(source))
        return self._days[source.name]

    def day_marks(self, source: Source) -> dict[date, str]:
        """Return a fingerprint of each day's loads, which jobs use to detect new or changed days."""
        daily_stats = (
            self.history(source)
            .groupBy("ingest_date")
            .agg(F.count("*"), F.max("loaded_at"))
            .collect()
        )
        return {
            day: f"{row_count} rows until {last_loaded_at}"
            for day, row_count, last_loaded_at in daily_stats
        }

    def withdrawn_days(self, source: Source) -> list[date]:
        """Return an empty list: archives do not track corrections, so a removed day is treated as expired."""
        return []

    def current(self, source: Source) -> DataFrame:
        return snapshot(
            self.history(source), latest_day_as_of(self.days(source))
        ).select(source.columns)

    def _path(self, source: Source) -> str:
        return f"{self.folder}/{source.name}.parquet"

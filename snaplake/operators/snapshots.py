"""Select and compare the daily snapshots of an append-only table.

Every load is a full extract, so the current state is the whole snapshot for the latest day. This differs from the
latest row per key: duplicates within the day are kept, and rows that appear only on earlier days are excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.days import timestamp_literal


def list_load_days(history: DataFrame) -> list[date]:
    """Return the distinct ingest dates, oldest first. Only one value per day is collected, regardless of table size."""
    return sorted(day for (day,) in history.select("ingest_date").distinct().collect())


def snapshot(history: DataFrame, day: date | None) -> DataFrame:
    """Return the rows for `day`, or no rows if it is None. The literal enables partition and row group pruning."""
    return history.filter(F.col("ingest_date") == F.lit(day).cast("date"))


def select_load(history: DataFrame, day: date, loaded_at: datetime) -> DataFrame:
    return snapshot(history, day).filter(
        F.col("loaded_at") == timestamp_literal(loaded_at)
    )


def latest_day_as_of(days: Sequence[date], as_of: date = date.max) -> date | None:
    """Return the latest day on or before `as_of`, or None if there is none."""
    return max((day for day in days if day <= as_of), default=None)


def latest_loads(history: DataFrame) -> DataFrame:
    """Keep only the rows from the latest load of each day."""
    # One row per calendar day, so this is safe to broadcast regardless of table size.
    latest_load_times = history.groupBy("ingest_date").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return history.join(
        F.broadcast(latest_load_times), ["ingest_date", "loaded_at"], "semi"
    ).select(history.columns)


def max_row_per_key(
    df: DataFrame, key: str, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing `columns` in order with nulls lowest, plus any named aggregates.

    Unlike a ranking window, an aggregate reduces a hot key before the shuffle.
    """
    max_rows = df.groupBy(key).agg(
        F.max(F.struct(*columns)).alias("_greatest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return max_rows.select(key, "_greatest.*", *aggregates)


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with its `old_count` and `new_count`. Nulls compare equal."""
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    return (
        combined.groupBy(*new_df.columns)
        .agg(
            F.count_if(~F.col("_is_new")).alias("old_count"),
            F.count_if("_is_new").alias("new_count"),
        )
        .filter("old_count != new_count")
    )


def two_newest(days: Iterable[date]) -> tuple[date | None, date | None]:
    """Return the second-latest and latest days, with None for any that does not exist."""
    previous, latest = [None, None, *sorted(days)][-2:]
    return previous, latest

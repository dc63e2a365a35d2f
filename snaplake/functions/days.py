"""Helpers for load dates, timestamps and date-based staging folder names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staged loads are stored in `carga` (one-off) or `carga_<ddMMyyyy>` (daily). These names do not sort by date.
LOAD_FOLDER_PREFIX = "carga"

_EPOCH = "timestamp_ntz'1970-01-01'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(timestamp_column: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch, regardless of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {timestamp_column})")


def to_midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def date_array(days: Sequence[date]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(repr(str(day)) for day in days)}) AS array<date>)"
    )


def next_load_day(day: Column, load_days: Sequence[date]) -> Column:
    """Return the day that follows `day` in the sorted `load_days`, or null if `day` is the last."""
    days_array = date_array(load_days)
    return F.get(days_array, F.array_position(days_array, day).cast("int"))


def load_folder_name(day: date | None) -> str:
    """Return the staging folder name for `day`, or the one-off folder name if `day` is None."""
    return (
        LOAD_FOLDER_PREFIX
        if day is None
        else f"{LOAD_FOLDER_PREFIX}_{day.day:02d}{day.month:02d}{day.year:04d}"
    )


def load_folder_column(day: Column) -> Column:
    return F.concat(F.lit(f"{LOAD_FOLDER_PREFIX}_"), F.date_format(day, "ddMMyyyy"))


def load_folder_day(name: str) -> date | None:
    """Parse the date from a daily staging folder name, returning None if the name does not match."""
    try:
        return datetime.strptime(name, f"{LOAD_FOLDER_PREFIX}_%d%m%Y").date()
    except ValueError:
        return None

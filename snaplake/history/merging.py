"""Folding a growing history of loads into a keyed table, without reading again what it already holds.

Each key keeps its `runs`: the stretches of load days on which it had one value. So a day can be merged late, merged
again after a correction or taken back out, while the days that the lake has expired stay in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.days import next_load_day
from snaplake.lake import PublishedTable
from snaplake.schemas import Source
from snaplake.store import Store

DAYS_PER_MERGE = 5


@dataclass(frozen=True)
class MergeStep:
    """One merge: the days that the table holds `before` and `after` it, and those it `changes`. Each list is sorted."""

    before: list[date]
    changes: list[date]
    after: list[date]

    @property
    def newest(self) -> Column:
        return F.lit(max(map(str, self.after), default=None)).cast("date")


# Takes the stored table (None before the first merge) and all rows of the days that the step changes.
MergeFunction = Callable[[DataFrame | None, DataFrame, MergeStep], DataFrame]


def merge_new_days(
    table: PublishedTable,
    store: Store,
    source: Source,
    merge: MergeFunction,
    days_per_merge: int = DAYS_PER_MERGE,
) -> DataFrame:
    """Merge, each as a whole, the source's days that are new, have changed or were withdrawn, and read the table back.

    A backlog is worked off a few days at a time, which bounds each shuffle and what a failure can cost. The table
    records the days in the same step as their rows.
    """
    merged = {
        date.fromisoformat(day): mark
        for day, mark in table.properties.get("merged_days", {}).items()
    }
    marks = dict.fromkeys(store.withdrawn_days(source)) | store.day_marks(source)
    pending = sorted(day for day, mark in marks.items() if merged.get(day) != mark)
    batches = [
        pending[start : start + days_per_merge]
        for start in range(0, len(pending), days_per_merge)
    ]
    if not batches and not table.exists:
        batches = [[]]
    for days in batches:
        before = sorted(merged)
        merged = {
            day: mark
            for day, mark in (merged | {day: marks[day] for day in days}).items()
            if mark
        }
        rows = store.read_days(source, days)
        result = merge(
            table.read() if table.exists else None,
            rows,
            MergeStep(before, days, sorted(merged)),
        )
        table.publish(
            result, merged_days={str(day): mark for day, mark in merged.items()}
        )
    return table.read()


def merge_runs(
    stored: DataFrame | None,
    daily: DataFrame,
    key: Sequence[str],
    value: str,
    step: MergeStep,
) -> DataFrame:
    """Each key that is left with its `runs`, oldest first. `daily` has a key's `value` once per `ingest_date`."""
    rows = daily.selectExpr(
        *key,
        f"array(struct(ingest_date AS first, ingest_date AS last, {value})) AS runs",
    )
    if stored is not None:
        rows = rows.unionByName(
            stored.select(*key, _remove_changed_days(F.col("runs"), step).alias("runs"))
        )
    gathered = rows.groupBy(*key).agg(
        F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs")
    )
    # As a plain column, the sort would be repeated for every run.
    ordered = gathered.select(*key, F.explode(F.array("runs")).alias("runs")).filter(
        "size(runs) > 0"
    )
    return ordered.withColumn(
        "runs", _merge_adjacent_runs(F.col("runs"), value, step.after)
    )


def _remove_changed_days(runs: Column, step: MergeStep) -> Column:
    """Cut the runs open around days that come late, come again or go."""

    def cut(run: Column, day: date) -> Column:
        before = F.lit(
            str(max((other for other in step.before if other < day), default=date.min))
        ).cast("date")
        after = F.lit(
            str(min((other for other in step.before if other > day), default=date.max))
        ).cast("date")
        halves = F.array(
            run.withField("last", F.least(run["last"], before)),
            run.withField("first", F.greatest(run["first"], after)),
        )
        return F.filter(halves, lambda half: half["first"] <= half["last"])

    for day in step.changes:
        if day <= max(step.before, default=date.min):
            runs = F.flatten(F.transform(runs, lambda run: cut(run, day)))
    return runs


def _merge_adjacent_runs(runs: Column, value: str, calendar: list[date]) -> Column:
    """Make one run of those that follow each other directly, with one value."""

    def goes_on(at: Column) -> Column:
        before, run = F.get(runs, at - 1), F.get(runs, at)
        adjacent = next_load_day(before["last"], calendar) == run["first"]
        return F.coalesce((before[value] == run[value]) & adjacent, F.lit(False))

    starts = F.filter(runs, lambda run, at: ~goes_on(at))
    ends = F.filter(runs, lambda run, at: ~goes_on(at + 1))
    return F.zip_with(
        starts, ends, lambda start, end: end.withField("first", start["first"])
    )

"""Incrementally refresh the nested materials table by merging only changed assemblies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import explode_slots
from snaplake.lake import Lake
from snaplake.operators.skew import salted_join
from snaplake.operators.snapshots import diff_row_counts, snapshot, two_newest
from snaplake.plans.serving import NESTED_TABLE, compact_attributes, joinable_materials
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, COMPONENTS
from snaplake.session import checkpoint_to_parquet, parallel_map
from snaplake.sources.files import base_name
from snaplake.store import open_store

BASE_TABLE = f"{NESTED_TABLE}_base"
DELTA_TABLE = f"{NESTED_TABLE}_delta"
CHANGES_TABLE = f"{NESTED_TABLE}_changes"

# Compact the delta into the base once it exceeds this fraction of the base's size.
_MAX_DELTA_RATIO = 0.25


class MergedMaterials:
    """Merge-on-read nested materials: a base table plus a delta with each assembly's latest change since the base.

    Both tables record the snapshot `days` they are current to. A delta applies only to the base version it references.
    """

    def __init__(self, lake: Lake) -> None:
        self._files = lake.files
        self._base = lake.published(BASE_TABLE)
        self._delta = lake.published(DELTA_TABLE)

    @property
    def days(self) -> list[list] | None:
        return (self._delta if self._has_delta() else self._base).properties.get("days")

    def read(self) -> DataFrame:
        return (
            merge_changes(self._base.read(), self._delta.read())
            if self._has_delta()
            else self._base.read()
        )

    def start_from(self, df: DataFrame, days: list[list]) -> None:
        self._base.publish(df, days=days)

    def apply(self, changes: DataFrame, days: list[list]) -> None:
        if days == self.days:
            return
        if self._has_delta():
            changes = (
                self._delta.read()
                .join(changes, ASSEMBLY_ID, "anti")
                .unionByName(changes)
            )
        self._delta.publish(changes, days=days, base=base_name(self._base.folder))
        delta_bytes, base_bytes = (
            sum(self._files.sizes(table.folder)) for table in (self._delta, self._base)
        )
        if delta_bytes > _MAX_DELTA_RATIO * base_bytes and not changes.isEmpty():
            self.start_from(self.read(), days)

    def _has_delta(self) -> bool:
        return self._base.exists and self._delta.properties.get("base") == base_name(
            self._base.folder
        )


def find_affected_assemblies(
    old_bills: DataFrame,
    bills: DataFrame,
    old_components: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Return assemblies whose bills changed or reference a changed component. Only these can have new attributes."""
    changed_components = (
        diff_row_counts(old_components, components).select(COMPONENT_ID).distinct()
    )
    affected_slots = salted_join(
        explode_slots(bills).select(ASSEMBLY_ID, COMPONENT_ID),
        changed_components,
        [COMPONENT_ID],
        "semi",
    )
    return (
        diff_row_counts(old_bills, bills)
        .select(ASSEMBLY_ID)
        .union(affected_slots.select(ASSEMBLY_ID))
        .distinct()
    )


def find_changes(
    target: DataFrame, affected_ids: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Recompute the affected assemblies and return those that differ from `target`, with their `change` type."""
    recomputed = joinable_materials(
        salted_join(bills, affected_ids, [ASSEMBLY_ID], "semi"), components
    )
    existing = target.join(affected_ids, ASSEMBLY_ID, "semi").withColumnRenamed(
        "attributes", "before"
    )
    change_type = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("attributes"), "delete")
        .otherwise("update")
    )
    changed = existing.join(recomputed, ASSEMBLY_ID, "full").filter(
        "NOT (before <=> attributes)"
    )
    return changed.select(ASSEMBLY_ID, change_type.alias("change"), "attributes")


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `target` with the upserts and deletes in `changes` applied. The merge is idempotent."""
    upserts = changes.filter("change != 'delete'").drop("change")
    return target.join(changes.select(ASSEMBLY_ID), ASSEMBLY_ID, "anti").unionByName(
        upserts
    )


def refresh_changed_assemblies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the nested materials table to the latest snapshots and return the applied changes.

    The snapshot dates recorded on the table are the baseline for the diff. If the table does not exist, or one of
    those snapshots has since changed or expired, it is first rebuilt from each source's second-latest snapshot.
    """
    store = open_store(spark, folder)
    lake = Lake(spark, root)
    sources = (BILLS, COMPONENTS)
    markers = parallel_map(spark, store.day_marks, sources)

    def build_snapshot_state(days: Sequence[date | None]) -> list[list]:
        return [
            [day and day.isoformat(), source_markers.get(day)]
            for day, source_markers in zip(days, markers)
        ]

    def read_source_snapshots(days: Sequence[date | None]) -> list[DataFrame]:
        return [
            snapshot(store.history(source), day).select(source.columns)
            for source, day in zip(sources, days)
        ]

    previous_days, latest_days = zip(*map(two_newest, markers))
    table = MergedMaterials(lake)
    baseline_days = [day and date.fromisoformat(day) for day, _ in table.days or []]
    if table.days != build_snapshot_state(baseline_days):
        baseline_days = previous_days
        table.start_from(
            joinable_materials(*read_source_snapshots(baseline_days)),
            build_snapshot_state(baseline_days),
        )

    (old_bills, old_components), (bills, components) = read_source_snapshots(
        baseline_days
    ), read_source_snapshots(latest_days)
    affected_ids = checkpoint_to_parquet(
        find_affected_assemblies(old_bills, bills, old_components, components)
    )
    changes = lake.published(CHANGES_TABLE).publish(
        find_changes(table.read(), affected_ids, bills, components)
    )
    table.apply(changes, build_snapshot_state(latest_days))
    return compact_attributes(changes)

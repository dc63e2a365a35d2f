"""Lake bootstrap and the daily pipeline that ingests a day's extracts and rebuilds the serving tables."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.days import utc_now
from snaplake.lake import Lake
from snaplake.lake.layers import LAKE, SERVING, VIEWS
from snaplake.operators.reshape import union_all
from snaplake.plans.loading import load_day, load_staged
from snaplake.plans.serving import SERVING_TABLES, rebuild_serving
from snaplake.schemas import SOURCES, Source
from snaplake.session import parallel_map_io, parallel_map
from snaplake.sources import staging
from snaplake.sources.audits import CorruptExtractError, Tolerance
from snaplake.sources.extracts import (
    find_extracts,
    first_landing_day,
    list_landing_days,
)
from snaplake.sources.files import FileSystem

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120.0


def bootstrap_lake(spark: SparkSession, root: str, name: str | None = None) -> Lake:
    """Create the three layers and ingest the oldest extract of each source whose table is still empty."""
    lake = Lake(spark, root, name)
    lake.create_tables()

    def bootstrap_source(source: Source) -> None:
        day = first_landing_day(lake.files, source.name)
        if day is not None and not lake.days(source):
            staging_path = staging.get_staging_path(lake.root, source.name)
            staging.quarantine_if_incomplete(lake.files, staging_path)
            if not lake.files.exists(staging_path):
                staging.convert_extract(spark, lake.root, source.name, source.schema)
            load_staged(lake, source, staging_path, day)
        lake.create_view(source)

    parallel_map(spark, bootstrap_source, SOURCES)
    rebuild_serving(lake)
    return lake


def refresh_day(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    *,
    retry_delay: float = RETRY_DELAY_SECONDS,
    tolerance: Tolerance = Tolerance(),
    workers: int = len(SOURCES),
    on_step: Callable[[str], None] = log.info,
) -> Lake:
    """Stage and load the three extracts for `day` (default: today in UTC), then rebuild the serving tables.

    The date is resolved once for all steps, so a run can cross midnight or backfill a past day. A failed step is
    retried once. Every step is idempotent: to resume an interrupted run, call this again with the same day, which
    also ingests any late-arriving extracts. A source with no extract keeps its previous snapshot; it is an error
    if no source has one. Up to `workers` sources are ingested concurrently, and `on_step` is called after each
    completed step.

    An extract whose corruption exceeds `tolerance` is not loaded. The run then raises `CorruptExtractError` and
    skips the rebuild, so the dashboard is unchanged until the day is rerun with a corrected file.
    """
    day = day or utc_now().date()
    sources = _delivered_sources(FileSystem(spark, root), day)
    steps = _RefreshSteps(Lake(spark, root), retry_delay, tolerance, on_step)
    parallel_map(
        spark, lambda source: steps.take_in(source, day, source.name), sources, workers
    )
    return steps.rebuild()


def catch_up(
    spark: SparkSession,
    root: str,
    until: date | None = None,
    *,
    retry_delay: float = RETRY_DELAY_SECONDS,
    tolerance: Tolerance = Tolerance(),
    workers: int = 2 * len(SOURCES),
    on_step: Callable[[str], None] = log.info,
) -> Lake:
    """Backfill all missed runs and late-arriving extracts through `until` (default: today in UTC).

    The result is the same as calling `refresh_day` for each day, but days are ingested in parallel and the serving
    tables are rebuilt only once, since they depend only on the latest snapshots. A failed day does not block other
    days from loading, but it does prevent the rebuild. Call this again to resume after an interruption.
    """
    steps = _RefreshSteps(Lake(spark, root), retry_delay, tolerance, on_step)

    def try_ingest(source: Source, day: date, fingerprint: str) -> Exception | None:
        try:
            steps.take_in(source, day, f"{source.name} of {day}")
        except Exception as error:
            log.error("%s of %s was not taken in: %s", source.name, day, error)
            return error
        steps.lake.table(source).acknowledge({day: [fingerprint]})
        return None

    pending = _find_unprocessed_deliveries(steps.lake, until or utc_now().date())
    if errors := list(
        filter(
            None, parallel_map(spark, lambda item: try_ingest(*item), pending, workers)
        )
    ):
        raise errors[0]
    return steps.rebuild()


def object_counts(lake: Lake) -> DataFrame:
    """Return the row count of each lake table, view and serving table, read by its qualified name."""
    objects = [
        *[(LAKE, source.table) for source in SOURCES],
        *[(VIEWS, f"{source.table}_view") for source in SOURCES],
        *[(SERVING, name) for name in SERVING_TABLES],
    ]
    return union_all(_count_rows(lake, layer, name) for layer, name in objects)


def refresh_counts(lake: Lake, day: date) -> DataFrame:
    """Return lake row counts per source and ingest date, plus serving table row counts after the run for `day`."""
    lake_df = union_all(
        lake.history(source).select(
            F.lit(LAKE).alias("layer"), F.lit(source.name).alias("name"), "ingest_date"
        )
        for source in SOURCES
    )
    serving_counts = union_all(
        _count_rows(lake, SERVING, name) for name in SERVING_TABLES
    )
    daily_counts = lake_df.groupBy("layer", "name", "ingest_date").agg(
        F.count("*").alias("row_count")
    )
    return daily_counts.unionByName(
        serving_counts.withColumn("ingest_date", F.lit(day).cast("date"))
    )


@dataclass(frozen=True)
class _RefreshSteps:
    """The steps of a refresh run. Each step is idempotent and is retried once on failure."""

    lake: Lake
    retry_delay: float
    tolerance: Tolerance
    on_step: Callable[[str], None]

    def take_in(self, source: Source, day: date, label: str) -> None:
        self._run(
            f"stage {label}",
            partial(_stage_new_extracts, self.lake, source, day, self.tolerance),
        )
        self._run(f"load {label}", partial(load_day, self.lake, source, day))

    def rebuild(self) -> Lake:
        self._run("rebuild serving tables", partial(rebuild_serving, self.lake))
        return self.lake

    def _run(self, step: str, work: Callable[[], object]) -> None:
        try:
            work()
        except CorruptExtractError:
            raise
        except Exception:
            log.exception(
                "%s failed; trying once more in %g seconds", step, self.retry_delay
            )
            time.sleep(self.retry_delay)
            work()
        self.on_step(step)


def _find_unprocessed_deliveries(
    lake: Lake, until: date
) -> list[tuple[Source, date, str]]:
    """Return (source, day, fingerprint) for landed extracts with no receipt in the manifest, newest first."""
    tables = {source.name: lake.table(source) for source in SOURCES}
    source_days = [
        (source, day)
        for day in reversed(list_landing_days(lake.files))
        if day <= until
        for source in SOURCES
    ]
    listings = parallel_map_io(
        lambda item: find_extracts(lake.files, item[0].name, item[1]), source_days
    )
    return [
        (source, day, fingerprint)
        for (source, day), paths in zip(source_days, listings)
        if paths
        and (fingerprint := staging.compute_fingerprint(lake.files, paths))
        not in tables[source.name].receipts(day)
    ]


def _delivered_sources(files: FileSystem, day: date) -> list[Source]:
    """Return the sources whose extract for `day` has landed, or was staged before the landing file was removed."""
    delivered = []
    for source in SOURCES:
        staging_path = staging.get_staging_path(files.root, source.name, day)
        if find_extracts(files, source.name, day) or staging.list_completed_loads(
            files, staging_path
        ):
            delivered.append(source)
        else:
            log.warning("%s sent no extract for %s", source.name, day)
    if not delivered:
        raise FileNotFoundError(f"no extract for {day} has landed under {files.root}")
    return delivered


def _stage_new_extracts(
    lake: Lake, source: Source, day: date, tolerance: Tolerance
) -> None:
    """Stage extracts not yet staged or loaded into the day's folder, or a subfolder if it already holds a delivery."""
    files = lake.files
    staging_path = staging.get_staging_path(lake.root, source.name, day)
    staged = staging.list_completed_loads(files, staging_path)
    processed_keys = (
        lake.table(source)
        .origins(day)
        .union(*(delivery.extracts for delivery in staged))
    )
    new_paths = [
        path
        for path in find_extracts(files, source.name, day)
        if staging.get_file_key(files, path) not in processed_keys
    ]
    if new_paths:
        if not staged:
            staging.quarantine_if_incomplete(files, staging_path)
        target = f"{staging_path}/late-{uuid.uuid4().hex}" if staged else staging_path
        staging.stage_extracts(
            lake.spark, files, new_paths, source.schema, target, tolerance
        )


def _count_rows(lake: Lake, layer: str, name: str) -> DataFrame:
    df = lake.spark.table(lake.qualified(layer, name))
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("name"),
        F.count("*").alias("row_count"),
    )

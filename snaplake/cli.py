"""Command-line interface: run `python -m snaplake <command>`, or pass the same arguments to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.days import utc_now
from snaplake.jobs import JOBS
from snaplake.lake import Lake
from snaplake.plans import (
    backfill,
    corrections,
    csv_export,
    loading,
    maintenance,
    refresh,
    replication,
    serving,
)
from snaplake.quality import deliveries
from snaplake.schemas import SOURCES_BY_NAME
from snaplake.session import build_session
from snaplake.sources import staging
from snaplake.sources.audits import CorruptExtractError, Tolerance
from snaplake.streaming.ingest import load_new_staged

Command = Callable[[SparkSession, argparse.Namespace], None]

_SHOW_MAX_ROWS = 50
_SHOW_TRUNCATE_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snaplake").setLevel(logging.INFO)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{_get_docstring_summary(job)}")
    else:
        try:
            options.command(build_session(), options)
        except CorruptExtractError as error:
            raise SystemExit(f"refused: {error}") from None


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the lake's layers and bootstrap them from each source's oldest extract."""
    refresh.object_counts(
        refresh.bootstrap_lake(spark, options.root, options.name)
    ).show(truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily refresh: stage and load a day's extracts, then rebuild the serving tables."""
    tolerance = _build_tolerance(options)
    refresh.refresh_day(
        spark,
        options.root,
        options.day,
        retry_delay=options.retry_delay,
        tolerance=tolerance,
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage and load all pending extracts up to a given day, then rebuild the serving tables once."""
    refresh.catch_up(
        spark,
        options.root,
        options.day,
        retry_delay=options.retry_delay,
        tolerance=_build_tolerance(options),
    )


def _audits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save the audit of data lost while converting each extract."""
    audits_df = deliveries.read_conversion_audits(spark, options.root)
    _show_or_save(audits_df.orderBy(F.desc("ingest_date"), "extract"), options.output)


def _trace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save the pipeline status and row count reconciliation of each day's extracts."""
    reconciliation_df = deliveries.reconcile_deliveries(
        Lake(spark, options.root), options.since
    )
    _show_or_save(
        reconciliation_df.orderBy(F.desc("ingest_date"), "source"), options.output
    )


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a one-off Parquet conversion of a source's oldest extract, inferring its schema."""
    folder = staging.convert_extract(spark, options.root, options.source)
    staging.profile_staged(spark, [folder]).orderBy("position").show(
        _SHOW_MAX_ROWS, truncate=False
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a source's daily extract to Parquet in that day's staging folder."""
    print(
        staging.stage_day(
            spark,
            options.root,
            SOURCES_BY_NAME[options.source],
            options.day,
            _build_tolerance(options),
        )
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a staged folder to its lake table."""
    lake = Lake(spark, options.root)
    source = SOURCES_BY_NAME[options.source]
    if options.folder:
        loading.load_staged(lake, source, options.folder, options.day)
    else:
        loading.load_day(lake, source, options.day)


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a daily partition of a lake table with the corrected extract in its landing folder."""
    lake = Lake(spark, options.root)
    source = SOURCES_BY_NAME[options.source]
    loading.reload_extracts(lake, source, options.day, _build_tolerance(options))


def _load_new(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append all unprocessed staged files using a streaming query that stops once it has caught up."""
    load_new_staged(Lake(spark, options.root))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append all loads from an archive or another lake."""
    loading.import_history(Lake(spark, options.root), options.folder)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the serving tables whose snapshots have changed."""
    serving.rebuild_serving(Lake(spark, options.root))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the dashboard table as of past days."""
    lake = Lake(spark, options.root)
    backfill.backfill(lake, lake, options.days or None).orderBy("as_of").show(
        _SHOW_MAX_ROWS
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop expired partitions from the lake tables and compact the rest."""
    report_df = maintenance.expire_and_compact(Lake(spark, options.root), options.keep)
    report_df.orderBy("source", "ingest_date").show(_SHOW_MAX_ROWS)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the loads that arrived after a timestamp, and rebuild the serving tables."""
    report_df = corrections.restore_lake(spark, options.root, options.moment)
    report_df.orderBy("layer", "name", "ingest_date").show(
        _SHOW_MAX_ROWS, truncate=False
    )


def _as_of(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save a source's snapshot as of a past timestamp, without modifying the lake."""
    lake = Lake(spark, options.root)
    source = SOURCES_BY_NAME[options.source]
    _show_or_save(corrections.snapshot_at(lake, source, options.moment), options.output)


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete a supplier's quotes from all partitions and from the dashboard table."""
    corrections.purge_supplier(spark, options.root, options.supplier)


def _replicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync a standby replica of the lake, copying only the missing loads."""
    report_df = replication.replicate_lake(
        spark, options.root, options.target, options.name
    )
    report_df.orderBy("source", "ingest_date").show(_SHOW_MAX_ROWS)
    if options.verify:
        diff_df = replication.diff_replica(
            Lake(spark, options.root), Lake(spark, options.target)
        )
        if mismatched_partitions := [
            f"{row.source} {row.ingest_date}" for row in diff_df.collect()
        ]:
            raise SystemExit(
                f"the copy differs from the lake on: {', '.join(sorted(mismatched_partitions))}"
            )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export daily partitions as CSV extracts that the daily refresh can reload."""
    for folder in csv_export.export_extracts(
        Lake(spark, options.root), options.target, days=options.days or None
    ):
        print(folder)


def _reclaimable(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data files that are no longer referenced by any table."""
    for pattern in maintenance.reclaimable_files(Lake(spark, options.root)):
        print(pattern)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one SQL statement with the lake's tables and views registered in the catalog."""
    Lake(spark, options.root).attach()
    spark.sql(options.statement).show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_WIDTH)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a lake or an archive, and show or save its result."""
    job = JOBS[options.job]
    if options.root and "root" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables, so it takes no --root")
    result_df = (
        job(spark, options.folder, options.root)
        if options.root
        else job(spark, options.folder)
    )
    _show_or_save(result_df, options.output)


def _build_tolerance(options: argparse.Namespace) -> Tolerance:
    return Tolerance(options.most_damaged, options.most_missing)


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snaplake", description="A Spark data lake for daily CSV extracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, source: bool = False, day: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        if command is not _run:
            subparser.add_argument("root", help="the lake's root folder")
        if source:
            subparser.add_argument("source", choices=SOURCES_BY_NAME)
        if day:
            subparser.add_argument(
                "--day",
                type=date.fromisoformat,
                default=utc_now().date(),
                help="default: today in UTC",
            )
        return subparser

    add_command("setup", _setup).add_argument(
        "--name", help="what the lake's catalog namespaces start with"
    )
    refresh_parsers = [
        add_command("refresh", _refresh, day=True),
        add_command("catch-up", _catch_up, day=True),
    ]
    for refresh_parser in refresh_parsers:
        refresh_parser.add_argument(
            "--retry-delay",
            type=float,
            default=refresh.RETRY_DELAY_SECONDS,
            help="seconds before a step is retried",
        )
    add_command("convert", _convert, source=True)
    staging_parsers = [
        add_command("stage", _stage, source=True, day=True),
        add_command("reload", _reload, source=True, day=True),
    ]
    for ingest_parser in refresh_parsers + staging_parsers:
        ingest_parser.add_argument(
            "--most-damaged",
            type=float,
            default=1.0,
            help="share of an extract's rows; default 1",
        )
        ingest_parser.add_argument(
            "--most-missing",
            type=int,
            help="columns that an extract may lack; default: any",
        )
    add_command("audits", _audits).add_argument(
        "--output", help="a new folder for the rows, as Parquet"
    )
    trace_parser = add_command("trace", _trace)
    trace_parser.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="default: every day"
    )
    trace_parser.add_argument("--output", help="a new folder for the rows, as Parquet")
    add_command("load", _load, source=True, day=True).add_argument(
        "--folder", help="default: the day's staging folder"
    )
    add_command("load-new", _load_new)
    add_command("import", _import).add_argument(
        "folder", help="an archive or another lake"
    )
    add_command("rebuild", _rebuild)
    add_command("backfill", _backfill).add_argument(
        "days", nargs="*", type=date.fromisoformat, help="default: every load day"
    )
    add_command("maintain", _maintain).add_argument(
        "--keep", type=int, default=maintenance.RETENTION_DAYS, help="days per table"
    )
    add_command("restore", _restore).add_argument(
        "moment", type=datetime.fromisoformat, help="in UTC, without a zone"
    )
    as_of_parser = add_command("as-of", _as_of, source=True)
    as_of_parser.add_argument(
        "moment", type=datetime.fromisoformat, help="in UTC, without a zone"
    )
    as_of_parser.add_argument("--output", help="a new folder for the rows, as Parquet")
    add_command("purge", _purge).add_argument("supplier")
    replicate_parser = add_command("replicate", _replicate)
    replicate_parser.add_argument("target", help="the copy's root folder")
    replicate_parser.add_argument(
        "--name", help="what the copy's catalog namespaces start with"
    )
    replicate_parser.add_argument(
        "--verify", action="store_true", help="then compare all rows by checksums"
    )
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "target", help="the root whose landing folder gets the extracts"
    )
    export_parser.add_argument(
        "days", nargs="*", type=date.fromisoformat, help="default: every day"
    )
    add_command("reclaimable", _reclaimable)
    add_command("sql", _sql).add_argument("statement")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that `jobs` lists"
    )
    run_parser.add_argument("folder", help="the lake or archive to read")
    run_parser.add_argument(
        "--root", help="the lake that keeps the job's tables between runs"
    )
    run_parser.add_argument("--output", help="a new folder for the result, as Parquet")
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]

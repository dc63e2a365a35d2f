"""Export lake partitions as daily CSV extracts, for downstream tools or to seed another lake."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.formatting import format_csv_line
from snaplake.lake import DailyTable, Lake
from snaplake.operators.ordering import is_first_in_partition
from snaplake.operators.reshape import conform_to_schema, union_all
from snaplake.plans.loading import open_as_lake
from snaplake.schemas import SOURCES, Source
from snaplake.session import literal_dataframe, scratch_folder, parallel_map
from snaplake.sources.extracts import (
    EXPORT_FILE,
    LANDING,
    find_extracts,
    is_unfinished_export,
)
from snaplake.sources.files import SUCCESS_MARKER, NO_SUCCESS_MARKER_OPTIONS, FileSystem
from snaplake.sources.staging import quarantine_if_incomplete


def export_extracts(
    lake: Lake,
    target: str,
    sources: Sequence[Source] = SOURCES,
    days: Collection[date] | None = None,
) -> list[str]:
    """Export `days` (default: all) to `<target>/landing/<day>/<source>.csv` and return the output folders.

    Each extract is a folder of UTF-8 part files with their own headers, which avoids a shuffle or a single-task
    write. Values round-trip through the daily conversion, except that line breaks become spaces, fractional seconds
    are dropped, and empty strings and non-finite numbers become null.

    Reruns skip extracts that are complete and up to date. Any other existing extract for the same source and day
    raises `FileExistsError` and is left unchanged.
    """
    fs = FileSystem(lake.spark, target)
    tables = [(source, lake.table(source)) for source in sources]
    partitions = [
        (source, table, day)
        for source, table in tables
        for day in table.days()
        if days is None or day in days
    ]
    return parallel_map(
        lake.spark, lambda partition: _export_day(fs, *partition), partitions
    )


def read_exported_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each non-header `line` written by `export_extracts`, along with its source and ingest date."""

    def read_source_lines(source: Source, paths: list[str]) -> DataFrame:
        day = F.substring(
            F.substring_index("_metadata.file_path", "/", -3), 1, 10
        ).cast("date")
        lines = spark.read.text(paths).filter(F.col("value") != _header(source))
        return lines.select(
            F.lit(source.name).alias("source"),
            day.alias("ingest_date"),
            F.col("value").alias("line"),
        )

    source_paths = [
        (source, [path for path in folders if path.endswith(f"/{source.name}.csv")])
        for source in SOURCES
    ]
    empty_df = literal_dataframe(
        spark, [], "source string, ingest_date date, line string"
    )
    return union_all(
        [
            empty_df,
            *[
                read_source_lines(source, paths)
                for source, paths in source_paths
                if paths
            ],
        ]
    )


def export_csv_extracts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export every lake partition to `root` as CSV extracts that the daily run can load, and return their lines."""
    return read_exported_lines(
        spark,
        export_extracts(open_as_lake(spark, folder), root or scratch_folder(spark)),
    )


def _header(source: Source) -> str:
    return ",".join(source.columns)


def _export_day(fs: FileSystem, source: Source, table: DailyTable, day: date) -> str:
    folder = f"{fs.root}/{LANDING}/{day}/{source.name}.csv"
    loads = table.loads(day)
    lineage = [[load.write, load.load_id] for load in loads]
    if is_unfinished_export(fs, folder):
        quarantine_if_incomplete(fs, folder)
    if fs.read_json(f"{folder}/{EXPORT_FILE}") == lineage:
        return folder
    if existing_extracts := find_extracts(fs, source.name, day):
        raise FileExistsError(existing_extracts[0])
    # Each task writes one file, so prepend the header to the first row of each Spark partition.
    header = F.when(is_first_in_partition(), f"{_header(source)}\n").otherwise("")
    lines = conform_to_schema(table.read_day(day, loads), source.schema).select(
        F.concat(header, format_csv_line(source.schema))
    )
    fs.claim(folder, EXPORT_FILE, lineage)
    lines.write.mode("append").options(
        maxRecordsPerFile=0, **NO_SUCCESS_MARKER_OPTIONS
    ).text(folder)
    # Spark's first task writes a file even when it has no rows.
    if fs.first_line(f"{folder}/{(first_file := fs.names(folder)[0])}") is None:
        fs.discard(folder, first_file)
    fs.write_text(f"{folder}/{SUCCESS_MARKER}", "")
    return folder

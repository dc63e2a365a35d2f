"""Detect and handle schema drift when loading extracts into lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.lake import Lake
from snaplake.operators.reshape import union_all
from snaplake.schemas import SOURCES, SOURCES_BY_NAME, Source
from snaplake.session import parallel_map
from snaplake.sources.landing import (
    split_lines_with_positions,
    read_landing_files,
    read_landing_lines,
    cast_fields,
    find_invalid_columns,
)


def check_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Validate each file from a known source against that source's schema, in one pass over the lines.

    Adds `dropped_columns`, `missing_columns`, `conflicting_columns` and an `accepted` flag.
    """
    expected_columns = F.coalesce(
        *[
            F.when(F.col("source") == source.name, F.lit(source.columns))
            for source in SOURCES
        ]
    )
    known_files = files.filter(F.col("source").isin(*SOURCES_BY_NAME)).withColumn(
        "recorded", expected_columns
    )
    # With a plain explode, Spark would validate every line twice because it first filters out empty arrays.
    invalid_columns = (
        split_lines_with_positions(lines, known_files)
        .select("file_id", F.explode_outer(find_invalid_columns()).alias("name"))
        .dropna()
    )
    conflicts = invalid_columns.groupBy("file_id").agg(
        F.collect_set("name").alias("unfit")
    )
    return (
        known_files.join(conflicts, "file_id", "left")
        .withColumns(
            {
                "dropped_columns": F.array_sort(F.array_except("names", "recorded")),
                "missing_columns": F.array_sort(F.array_except("recorded", "names")),
                "conflicting_columns": F.array_sort(
                    F.array_intersect(F.coalesce("unfit", F.array()), "recorded")
                ),
            }
        )
        .withColumn("accepted", F.size("conflicting_columns") == 0)
        .drop("recorded", "unfit")
    )


def load_with_schema_drift(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load landing files whose headers differ from their table schemas, and return a per-file report.

    Added, removed or reordered columns do not block ingestion: unknown columns are dropped and missing ones are
    filled with null. If any value cannot be cast to its column's type, the entire file is rejected before anything
    is written. Loading the same file again is a no-op.
    """
    lake = Lake(spark, root)
    lake.create_tables()
    lines = read_landing_lines(spark, folder)
    drift_report = lake.published("landing_drift").publish(
        check_drift(lines, read_landing_files(spark, folder))
    )
    load_name = F.concat(F.lit("file."), F.col("file_id"))

    def load_source(source: Source) -> None:
        accepted_files = drift_report.filter(
            F.col("accepted") & (F.col("source") == source.name)
        )
        df = split_lines_with_positions(lines, accepted_files)
        metadata_cols = [
            "ingest_date",
            F.col("arrived_at").alias("loaded_at"),
            "file_id",
        ]
        lake.table(source).append(
            df.select(*cast_fields(source.schema), *metadata_cols), load_name
        )

    parallel_map(spark, load_source, SOURCES)
    load_counts = union_all(lake.table(source).rows_per_load() for source in SOURCES)
    return drift_report.join(
        load_counts, load_name == F.col("load_name"), "left"
    ).select(
        "file_id",
        "source",
        "accepted",
        F.coalesce("rows", F.lit(0)).alias("rows_loaded"),
        "dropped_columns",
        "missing_columns",
        "conflicting_columns",
    )

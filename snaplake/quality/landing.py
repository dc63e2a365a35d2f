"""Pre-load checks on landing files: schema inference, validation and quarantine of invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.parsing import infer_type
from snaplake.lake import Lake
from snaplake.schemas import (
    ASSEMBLY_ID,
    COMPONENT_ID,
    COMPONENTS,
    MISSING_MARKER,
    SOURCES_BY_NAME,
)
from snaplake.session import parallel_map
from snaplake.sources.landing import (
    split_lines_with_positions,
    read_landing_files,
    read_landing_lines,
    split_lines,
    get_field_text,
    cast_fields,
    find_invalid_columns,
)

QUARANTINE_TABLE = "quarantine"
OTHER_SOURCES = "other"


def infer_column_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each file's header columns, and count the non-empty values."""
    inferred_df = (
        split_lines(lines, files.select("file_id", F.size("names").alias("width")))
        .select(
            "file_id",
            F.posexplode(F.slice("fields", 1, "width")).alias("index", "text"),
        )
        .filter("text != ''")
        .groupBy("file_id", "index")
        .agg(
            infer_type(F.col("text")).alias("data_type"),
            F.count("*").alias("value_count"),
        )
    )
    return (
        files.select("file_id", F.posexplode("names").alias("index", "column_name"))
        .join(inferred_df, ["file_id", "index"], "left")
        .fillna({"data_type": "string", "value_count": 0})
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "column_name",
            "data_type",
            "value_count",
        )
    )


def validate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Tag each nonblank line with its first rejection `reason` (null if valid) and the `column_name` of a bad value."""
    record_id = F.when(
        F.col("source") == COMPONENTS.name, get_field_text(COMPONENT_ID)
    ).otherwise(get_field_text(ASSEMBLY_ID))
    first_invalid_column = F.get(find_invalid_columns(), 0)
    reason = (
        F.when(F.size("fields") != F.size("names"), "field_count")
        .when(
            F.coalesce(record_id, F.lit(MISSING_MARKER)) == MISSING_MARKER, "missing_id"
        )
        .when(first_invalid_column.isNotNull(), "bad_value")
    )
    validated_df = split_lines_with_positions(lines, files).withColumn("reason", reason)
    return validated_df.withColumn(
        "column_name", F.when(F.col("reason") == "bad_value", first_invalid_column)
    )


def infer_landing_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landing file's inferred column types, to catch columns that a single bad value widens to string."""
    return infer_column_types(
        read_landing_lines(spark, folder), read_landing_files(spark, folder)
    )


def quarantine_landing_lines(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Split landing lines into typed and quarantined rows, and return the quarantined rows with their reasons.

    Every nonblank line is written to exactly one table: `quarantine`, or its day's partition of `accepted_<source>`.
    Files from unknown sources go to `accepted_other`, with string fields. A rerun overwrites the days it covers.
    """
    lake = Lake(spark, root)
    lines, files = read_landing_lines(spark, folder), read_landing_files(spark, folder)
    is_known_source = F.col("source").isin(*SOURCES_BY_NAME)
    files = files.withColumn(
        "destination", F.when(is_known_source, F.col("source")).otherwise(OTHER_SOURCES)
    )
    days_by_destination = dict(
        files.groupBy("destination").agg(F.collect_set("ingest_date")).collect()
    )

    def write(destination: str) -> None:
        if destination == QUARANTINE_TABLE:
            rejected_df = validate_lines(lines, files).filter("reason IS NOT NULL")
            quarantine_df = rejected_df.select(
                "line_id",
                "file_id",
                "source",
                "reason",
                "column_name",
                "line",
                "ingest_date",
            )
            lake.daily(QUARANTINE_TABLE).replace(
                quarantine_df, "checked", set().union(*days_by_destination.values())
            )
        else:
            accepted_df = validate_lines(
                lines, files.filter(F.col("destination") == destination)
            ).filter("reason IS NULL")
            lake.daily(f"accepted_{destination}").replace(
                _typed(accepted_df, destination),
                "checked",
                days_by_destination[destination],
            )

    parallel_map(spark, write, [QUARANTINE_TABLE, *days_by_destination])
    return lake.daily(QUARANTINE_TABLE).read().drop("ingest_date", "load_id")


def _typed(accepted_df: DataFrame, destination: str) -> DataFrame:
    lineage_columns = ["line_id", "file_id", "ingest_date"]
    if destination == OTHER_SOURCES:
        return accepted_df.select("source", "names", "fields", *lineage_columns)
    return accepted_df.select(
        *cast_fields(SOURCES_BY_NAME[destination].schema), *lineage_columns
    )

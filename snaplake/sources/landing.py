"""Read extracts that were ingested line by line into two landing tables instead of being stored as files.

`landing_files.parquet` has one row per file, with its source, ingest date and header line; it grows only with the
number of days. `landing_lines.parquet` holds the data lines that follow each header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.parsing import parse_csv_fields, is_blank, misfits, parse_as
from snaplake.schemas import SOURCES, TYPED_COLUMNS
from snaplake.sources.file_streams import stream_table

FILES_SCHEMA = "file_id bigint, source string, ingest_date date, arrived_at timestamp_ntz, header string"
LINES_SCHEMA = "line_id bigint, file_id bigint, line string"

_SOURCE_COLUMN_NAMES = sorted({name for source in SOURCES for name in source.columns})


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing files table, parsing each header into the `names` array column."""
    files_df = spark.read.schema(FILES_SCHEMA).parquet(
        f"{folder}/landing_files.parquet"
    )
    return files_df.withColumn("names", parse_csv_fields(F.col("header")))


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/landing_lines.parquet")


def stream_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, f"{folder}/landing_lines.parquet", LINES_SCHEMA)


def split_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join non-blank lines to their file metadata and parse each line into the `fields` array column.

    The files table has only a few rows per day, so it is broadcast, which avoids skew from very large files.
    """
    joined_df = lines_df.filter(~is_blank(F.col("line"))).join(
        F.broadcast(files_df), "file_id"
    )
    # Explode a one-element array; a plain projection would re-parse the line for each field a downstream filter uses.
    return joined_df.withColumn(
        "fields", F.explode(F.array(parse_csv_fields(F.col("line"))))
    )


def split_lines_with_positions(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Like `split_lines`, adding the positions that `get_field_text`, `cast_fields` and `find_invalid_columns` need.

    Column positions are resolved once per file, from its header, rather than once per line.
    """
    position_exprs = [
        f"int(array_position(names, '{name}')) AS {_position_column_name(name)}"
        for name in _SOURCE_COLUMN_NAMES
    ]
    typed_structs = ", ".join(
        f"struct({_position_column_name(name)} AS place, '{name}' AS name)"
        for name in TYPED_COLUMNS
    )
    present_typed_cols = F.expr(
        f"sort_array(filter(array({typed_structs}), column -> column.place > 0))"
    )
    return split_lines(
        lines_df,
        files_df.selectExpr("*", *position_exprs).withColumn(
            "_typed", present_typed_cols
        ),
    )


def get_field_text(name: str) -> Column:
    """Return the raw text of the named field, or null if it is empty or missing."""
    return _get_field_at(F.col(_position_column_name(name)))


def cast_fields(schema: StructType) -> list[Column]:
    """Cast a line's fields to the columns of `schema`. Values that cannot be cast become null."""
    return [
        parse_as(get_field_text(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def find_invalid_columns() -> Column:
    """Return the names of the columns whose values cannot be cast to their declared type, in header order."""

    def is_invalid(typed_col: Column) -> Column:
        text = _get_field_at(typed_col["place"])
        return F.coalesce(
            *[
                F.when(typed_col["name"] == name, misfits(text, dtype))
                for name, dtype in TYPED_COLUMNS.items()
            ]
        )

    return F.filter("_typed", is_invalid)["name"]


def _get_field_at(position: Column) -> Column:
    text = F.get("fields", position - 1)
    return F.when(text != "", text)


def _position_column_name(name: str) -> str:
    return f"_place_of_{name}"

"""Column profiling, and casting of the components' string columns to proper types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import (
    parse_flag,
    nullify_unknown_number,
    nullify_unknown_text,
    parse_measure,
)
from snaplake.lake import Lake
from snaplake.operators.profiling import profile_columns
from snaplake.operators.reshape import union_all
from snaplake.schemas import COMPONENTS, SOURCES
from snaplake.store import read_current, read_snapshots

TYPED_TABLE = "typed_components"

CLASS_COLUMNS = [
    "component_type_id",
    "type",
    "connection_type_id",
    "outside_shape",
    "base_type",
]
MEASURE_COLUMNS = [
    "bolt_pattern_long",
    "bolt_pattern_wide",
    "base_diameter",
    "shoulder_diameter",
    "weight",
]
DIMENSION_COLUMNS = [
    "height_over_tube",
    "bolt_pattern_long",
    "bolt_pattern_wide",
    "base_diameter",
    "shoulder_diameter",
]
FLAG_COLUMNS = ["groove", "unique_feature", "orientation"]


def cast_component_columns(components: DataFrame) -> DataFrame:
    """Cast measures to numbers and flags to booleans, replacing sentinel and unparseable values with null."""
    return components.withColumns(
        {
            **{name: nullify_unknown_text(name) for name in CLASS_COLUMNS},
            **{name: parse_measure(name) for name in MEASURE_COLUMNS},
            **{name: parse_flag(name) for name in FLAG_COLUMNS},
            "height_over_tube": nullify_unknown_number(F.col("height_over_tube")),
        }
    )


def typed_components(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish a typed version of the current catalogue that can be aggregated and filtered without parsing strings."""
    return (
        Lake(spark, root)
        .published(TYPED_TABLE)
        .publish(cast_component_columns(read_current(spark, folder, COMPONENTS)))
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls, sentinel values and distinct values in each column of the current snapshots."""
    return union_all(
        profile_columns(df)
        .select(F.lit(source.name).alias("source"), "*")
        .drop("index")
        for source, df in zip(SOURCES, read_snapshots(spark, folder, *SOURCES))
    )

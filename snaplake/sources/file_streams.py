"""Structured Streaming readers for folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.sources.files import base_name, parent_path

# Maximum bytes read per micro-batch, so that a large backlog is processed incrementally.
BATCH_BYTES_SETTING = "spark.snaplake.batchBytes"
_DEFAULT_BATCH_BYTES = 64 * 1024**3


def stream_files(
    spark: SparkSession, pattern: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files that match `pattern`, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)),
        )
        # By default Spark ignores files over a week older than the newest one seen, which could skip late loads.
        .option("maxFileAge", "36500d")
        .options(**options)
        .parquet(pattern)
    )


def stream_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream a Parquet table. Braces turn the path into a glob, since Spark otherwise rejects a single file."""
    return stream_files(spark, f"{parent_path(path)}/{{{base_name(path)}}}", schema)

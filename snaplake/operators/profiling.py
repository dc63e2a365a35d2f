"""Column-level profiling statistics for any flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from snaplake.functions.values import quoted
from snaplake.schemas import MISSING_MARKER, UNKNOWN_MARKER
from snaplake.session import literal_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 0-based `index`, `column_name`, and null, sentinel and distinct counts.

    The table is scanned once. Computing value counts first keeps the statistics exact and lets partial aggregation
    collapse a constant column before the shuffle.
    """
    fields = df.schema.fields
    column_metadata = literal_dataframe(
        df.sparkSession,
        (
            {
                "index": index,
                "column_name": field.name,
                "is_text": isinstance(field.dataType, StringType),
                "sentinel": str(
                    float(UNKNOWN_MARKER)
                    if isinstance(field.dataType, FractionalType)
                    else UNKNOWN_MARKER
                ),
            }
            for index, field in enumerate(fields)
        ),
        "index int, column_name string, is_text boolean, sentinel string",
    )
    value_counts = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(_as_text, fields))})) AS (index, value)"
        )
        .groupBy("index", "value")
        .agg(F.count("*").alias("copies"))
    )
    # Add a placeholder row per column so that it still appears, with zero counts, when the table is empty.
    padded_counts = value_counts.unionByName(
        column_metadata.selectExpr(
            "index", "CAST(NULL AS string) AS value", "0L AS copies"
        )
    )
    return (
        padded_counts.join(F.broadcast(column_metadata), "index")
        .groupBy("index", "column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            F.expr(f"sum(if(value = '{MISSING_MARKER}', copies, 0)) AS na_count"),
            F.expr("sum(if(value = sentinel, copies, 0)) AS sentinel_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(if(value IS NULL, 0, copies)) AS top_count"),
            F.expr("max(if(is_text, length(value), NULL)) AS max_length"),
        )
    )


def _as_text(field: StructField) -> str:
    # Adding zero normalizes -0.0 to 0.0; the two are numerically equal but cast to different strings.
    add_zero = " + 0" if isinstance(field.dataType, FractionalType) else ""
    return f"CAST({quoted(field.name)}{add_zero} AS string)"

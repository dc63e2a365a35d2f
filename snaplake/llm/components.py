"""Connected components over edges between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.graph import connected_components
from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `key` in the (`src`, `dst`) edges with a `label`, which is one of the keys in its component."""
    edges = checkpoint_to_parquet(
        edges_df.select(F.col("src").cast("string"), F.col("dst").cast("string"))
    )
    labels = connected_components(edges)
    return checkpoint_to_parquet(
        labels.select(
            F.col("vertex").cast("long").alias("key"), F.col("label").cast("long")
        )
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component `label` for each row's `key`. A key with no edges is its own label."""
    return df.join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )


def with_label_aggregates(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Add per-`label` aggregates to each row. Unlike a window, this never shuffles a whole component to one task."""
    df = checkpoint_to_parquet(df)
    per_label = df.groupBy("label").agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
    )
    return salted_join(df, checkpoint_to_parquet(per_label), ["label"])

"""Sorted and flattened exports of serving-layer quotes for consumers other than the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import explode_slots
from snaplake.lake import Lake
from snaplake.operators.ordering import with_row_number
from snaplake.operators.skew import salted_join
from snaplake.plans.serving import (
    SLOT_FIELDS,
    attach_components,
    dashboard_order,
    read_dashboard_table,
)
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, COMPONENTS, QUOTES
from snaplake.session import num_shuffle_partitions
from snaplake.store import read_snapshots

SORTED_TABLE = "sorted_quotes"

# Spark pads part numbers to five digits, so file names sort correctly only up to this many files.
_MAX_SORTED_FILES = 100_000


def number_quotes(
    quotes: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each quote's `position` in dashboard order. The order needs only IDs, so no arrays are built or sorted."""
    component_ids = components.select(COMPONENT_ID).distinct()
    matched_slots = salted_join(
        explode_slots(bills).select(ASSEMBLY_ID, COMPONENT_ID),
        component_ids,
        [COMPONENT_ID],
        "semi",
    )
    joined_df = attach_components(quotes, matched_slots.select(ASSEMBLY_ID).distinct())
    return with_row_number(joined_df, dashboard_order()).select(
        "position", *joined_df.columns
    )


def flatten_components(dashboard_df: DataFrame) -> DataFrame:
    """Explode to one row per quote and component, keeping a single row for quotes with no components.

    `line_count` is the quote's number of components; divide the cost by it to avoid double counting.
    """
    component_cols = [*SLOT_FIELDS, "component_type_id", "weight"]
    # Project the four required fields first so that nested schema pruning skips the other thirteen.
    components = F.arrays_zip(
        *[F.col(f"attributes.{name}").alias(name) for name in component_cols]
    )
    line_count = F.coalesce(F.array_size("attributes.componente"), F.lit(0)).alias(
        "line_count"
    )
    quote_cols = ["price_id", "supplier", "quote_date", "quantity", "cost"]
    return dashboard_df.select(
        *quote_cols, line_count, F.inline_outer(components)
    ).select(*quote_cols, *component_cols, "line_count")


def sorted_serving_export(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Number the quotes in dashboard order and write them so that file name order matches row order."""
    numbered_df = number_quotes(
        *read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS)
    )
    if num_shuffle_partitions(spark) > _MAX_SORTED_FILES:
        numbered_df = numbered_df.repartitionByRange(
            _MAX_SORTED_FILES, "position"
        ).sortWithinPartitions("position")
    return Lake(spark, root).published(SORTED_TABLE).publish(numbered_df)


def quote_component_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the stored dashboard table to one row per quote and component, for tools without array support."""
    return flatten_components(read_dashboard_table(spark, folder))

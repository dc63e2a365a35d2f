"""Bill of materials reports: component where-used, assembly roll-ups and component demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import (
    get_assembly_component_pairs,
    get_component_weights,
    get_distinct_ids_with_flag,
    get_filled_slots,
    deduplicate_bills,
    explode_slots,
)
from snaplake.functions.values import all_not_null, is_populated, piece_count
from snaplake.operators.skew import find_hot_keys, many_to_many_join, salted_join
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, COMPONENTS, QUOTES
from snaplake.store import read_snapshots


def summarize_component_usage(
    quotes_df: DataFrame, bills_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Count the assemblies, quotes and suppliers that a change to each component would affect."""
    pairs_df = get_assembly_component_pairs(bills_df)
    quote_counts_df = quotes_df.groupBy(ASSEMBLY_ID, "supplier").count()
    impact_df = (
        many_to_many_join(
            quote_counts_df, pairs_df, [ASSEMBLY_ID], ancestors=(quotes_df, bills_df)
        )
        .groupBy(COMPONENT_ID, "supplier")
        .agg(F.sum("count").alias("quotes"))
        .groupBy(COMPONENT_ID)
        .agg(F.sum("quotes").alias("quotes"), F.count("supplier").alias("suppliers"))
    )
    return (
        pairs_df.groupBy(COMPONENT_ID)
        .agg(F.count("*").alias("assemblies"))
        .join(impact_df, COMPONENT_ID, "left")
        .join(
            get_distinct_ids_with_flag(components_df, COMPONENT_ID, "known"),
            COMPONENT_ID,
            "left",
        )
        .fillna({"quotes": 0, "suppliers": 0, "known": False})
    )


def roll_up_bills(bills_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Aggregate `filled_slots`, `pieces`, `weighed_slots` and `known_weight` per assembly.

    A slot counts towards `weighed_slots` and `known_weight` only if its quantity and component weight both parse.
    """
    hot_keys = find_hot_keys(explode_slots(bills_df), [COMPONENT_ID])
    # Always keep the first slot so that an empty bill still produces a row.
    slots_df = explode_slots(deduplicate_bills(bills_df)).filter(
        is_populated(COMPONENT_ID) | (F.col("slot") == 1)
    )
    pieces = F.when(is_populated(COMPONENT_ID), piece_count(F.col("quantity")))
    return (
        salted_join(
            slots_df,
            get_component_weights(components_df),
            [COMPONENT_ID],
            "left",
            hot_keys,
        )
        .select(
            ASSEMBLY_ID,
            is_populated(COMPONENT_ID).alias("filled"),
            pieces.alias("pieces"),
            "weight",
        )
        .groupBy(ASSEMBLY_ID)
        .agg(
            F.expr("int(count_if(filled)) AS filled_slots"),
            F.expr("sum(pieces) AS pieces"),
            F.expr("int(count(pieces * weight)) AS weighed_slots"),
            F.expr("sum(pieces * weight) AS known_weight"),
        )
    )


def compute_yearly_demand(quotes_df: DataFrame, bills_df: DataFrame) -> DataFrame:
    """Return each component's annual demand and top consuming assembly, based on each assembly's latest usage."""
    latest_usage_df = (
        quotes_df.filter(
            all_not_null(ASSEMBLY_ID, "quote_date") & (F.col("annual_usage") >= 0)
        )
        .groupBy(ASSEMBLY_ID)
        .agg(F.expr("max(struct(quote_date, annual_usage)).annual_usage AS usage"))
    )
    return (
        get_filled_slots(
            deduplicate_bills(bills_df).join(latest_usage_df, ASSEMBLY_ID), "usage"
        )
        .withColumn("units", piece_count(F.col("quantity")) * F.col("usage"))
        .filter(all_not_null("units"))
        .groupBy(COMPONENT_ID, ASSEMBLY_ID)
        .agg(F.sum("units").alias("units"))
        .groupBy(COMPONENT_ID)
        .agg(
            F.count("*").alias("assemblies"),
            F.sum("units").alias("annual_units"),
            F.expr(f"min(struct(-units, {ASSEMBLY_ID})).{ASSEMBLY_ID} AS top_assembly"),
        )
    )


def component_where_used(spark: SparkSession, folder: str) -> DataFrame:
    """Report the impact of changing a component: the number of assemblies, quotes and suppliers affected."""
    return summarize_component_usage(
        *read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS)
    )


def assembly_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each assembly's weight from the catalogue and report how complete the estimate is."""
    return roll_up_bills(*read_snapshots(spark, folder, BILLS, COMPONENTS)).drop(
        "pieces"
    )


def component_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual demand per component across all assemblies, for consolidated purchasing."""
    return compute_yearly_demand(*read_snapshots(spark, folder, QUOTES, BILLS))

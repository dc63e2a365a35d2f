"""Bill of materials similarity: duplicates, frequent itemsets, connected components and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import (
    get_distinct_ids_with_flag,
    get_filled_slots,
    component_id_array,
)
from snaplake.functions.values import all_not_null
from snaplake.operators.graph import connected_components
from snaplake.operators.itemsets import frequent_itemsets, nearest_sets
from snaplake.operators.skew import salted_join, with_group_totals
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, MISSING_MARKER, QUOTES
from snaplake.session import checkpoint_to_parquet
from snaplake.store import read_current, read_snapshots

MIN_KIT_SUPPORT = 10
MIN_SIMILARITY = 0.5


def find_identical_bills(bills_df: DataFrame) -> DataFrame:
    """Return assemblies with identical sets of (component, quantity) pairs, with each group's smallest id and size.

    Sets are compared by fingerprint: the XOR of 240 bits of each pair's SHA-256. XOR is order-independent and is
    partially aggregated before the shuffle, so the rows of an id with many bills are never collected in one task.
    """
    pairs_df = (
        get_filled_slots(bills_df)
        .fillna(MISSING_MARKER, "quantity")
        .select(ASSEMBLY_ID, COMPONENT_ID, "quantity")
        .distinct()
    )
    digest = F.sha2(
        F.concat_ws(":", F.length(COMPONENT_ID), COMPONENT_ID, "quantity"), 256
    )
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    fingerprints_df = checkpoint_to_parquet(
        pairs_df.withColumn("digest", digest)
        .groupBy(ASSEMBLY_ID)
        .agg(
            F.expr(f"struct({xor_exprs}) AS fingerprint"),
            F.count("*").cast("int").alias("pair_count"),
        )
    )
    group_aggs = {"representative": F.min(ASSEMBLY_ID), "group_size": F.count("*")}
    return (
        with_group_totals(fingerprints_df, ["fingerprint"], group_aggs)
        .filter("group_size > 1")
        .select(ASSEMBLY_ID, *group_aggs, "pair_count")
    )


def find_frequent_kits(
    bills_df: DataFrame, min_support: int = MIN_KIT_SUPPORT
) -> DataFrame:
    """Return all sets of two or more components that co-occur in a single bill for at least `min_support` assemblies."""
    baskets_df = bills_df.select(
        F.col(ASSEMBLY_ID).alias("owner"), component_id_array().alias("items")
    )
    itemsets_df = frequent_itemsets(
        baskets_df.filter(all_not_null("owner")), min_support
    )
    return itemsets_df.selectExpr(
        "items AS components", "size(items) AS kit_size", "support"
    )


def cluster_assemblies(bills_df: DataFrame) -> DataFrame:
    """Group assemblies into families that are transitively connected by shared components.

    The graph is bipartite (assembly to component), so a common part adds one edge per assembly that uses it rather
    than one per pair of assemblies. A one-letter prefix keeps assembly and component ids from colliding.
    """
    assembly_vertex = F.concat(F.lit("a"), ASSEMBLY_ID)
    edges_df = (
        bills_df.filter(all_not_null(ASSEMBLY_ID))
        .select(
            assembly_vertex.alias("src"),
            F.explode_outer(component_id_array()).alias(COMPONENT_ID),
        )
        .select(
            "src", F.coalesce(F.concat(F.lit("c"), COMPONENT_ID), "src").alias("dst")
        )
    )
    vertices_df = connected_components(edges_df).selectExpr(
        f"if(startswith(vertex, 'a'), substr(vertex, 2), NULL) AS {ASSEMBLY_ID}",
        "label",
    )
    family_stats_df = vertices_df.groupBy("label").agg(
        F.min(ASSEMBLY_ID).alias("family_id"),
        F.count(ASSEMBLY_ID).alias("family_size"),
        F.count_if(F.isnull(ASSEMBLY_ID)).alias("family_components"),
    )
    return salted_join(
        vertices_df.filter(all_not_null(ASSEMBLY_ID)), family_stats_df, ["label"]
    ).drop("label")


def find_nearest_quoted_assemblies(
    quotes_df: DataFrame, bills_df: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Match each unquoted assembly to the quoted one with the most similar component set, subject to `min_similarity`."""
    flagged_df = salted_join(
        bills_df,
        get_distinct_ids_with_flag(quotes_df, ASSEMBLY_ID, "quoted"),
        [ASSEMBLY_ID],
        "left",
    )
    items_df = get_filled_slots(flagged_df, "quoted").selectExpr(
        f"{ASSEMBLY_ID} AS id",
        f"{COMPONENT_ID} AS item",
        "quoted IS NOT NULL AS is_candidate",
    )
    return nearest_sets(items_df.distinct(), min_similarity).selectExpr(
        f"id AS {ASSEMBLY_ID}", "int(size) AS set_size", "nearest", "similarity"
    )


def identical_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate assemblies that have different ids but identical bills, and could be purchased as one."""
    return find_identical_bills(read_current(spark, folder, BILLS))


def component_kits(spark: SparkSession, folder: str) -> DataFrame:
    """Find the combinations of components that ten or more assemblies share, as candidates for pre-packed kits."""
    return find_frequent_kits(read_current(spark, folder, BILLS))


def assembly_families(spark: SparkSession, folder: str) -> DataFrame:
    """Split assemblies into groups that share no components and can be sourced independently."""
    return cluster_assemblies(read_current(spark, folder, BILLS))


def nearest_quoted_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Match each unquoted assembly to the most similar quoted one, whose price serves as an initial estimate."""
    return find_nearest_quoted_assemblies(*read_snapshots(spark, folder, QUOTES, BILLS))

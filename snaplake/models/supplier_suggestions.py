"""Recommend suppliers for new assemblies, based on quotes for assemblies that share their components."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.cleaning import get_assembly_component_pairs, get_distinct_ids_with_flag
from snaplake.functions.days import timestamp_literal
from snaplake.functions.values import all_not_null
from snaplake.models.quote_cost import TRAINING_CUTOFF
from snaplake.operators.skew import find_hot_keys, many_to_many_join, salted_join
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, OFFER_KEY, QUOTES
from snaplake.session import checkpoint_to_parquet
from snaplake.store import read_snapshots

NUM_SUGGESTIONS = 3


def suggest_suppliers(
    quotes: DataFrame, bills: DataFrame, top_k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the `top_k` suppliers, ranked from 1 in `choice`, for each assembly that has components but no quote.

    A supplier's score for a component is the share of that component's quoted assemblies that it quoted. Its score
    for an assembly is the maximum over the components. Ties, including scores of zero, are broken by `reach`, the
    number of assemblies quoted. Because the score is a maximum, an assembly's top suppliers are always among the
    top suppliers of its components or the top suppliers by reach. Restricting candidates to those keeps a common
    component from causing a cross join of assemblies and suppliers.
    """
    quotes = quotes.filter(all_not_null(ASSEMBLY_ID, "supplier")).select(
        ASSEMBLY_ID, "supplier"
    )
    reach = checkpoint_to_parquet(
        quotes.distinct().groupBy("supplier").agg(F.count("*").alias("reach"))
    )
    quoted_ids = get_distinct_ids_with_flag(quotes, ASSEMBLY_ID, "quoted")
    assembly_components = checkpoint_to_parquet(
        salted_join(
            get_assembly_component_pairs(bills),
            quoted_ids,
            [ASSEMBLY_ID],
            "left",
            find_hot_keys(bills, [ASSEMBLY_ID]),
        )
    )
    unquoted = assembly_components.filter("quoted IS NULL").drop("quoted")

    top_by_component = _top_suppliers_by_component(
        quotes, assembly_components.filter("quoted").drop("quoted"), reach, top_k
    )
    component_candidates = salted_join(unquoted, top_by_component, [COMPONENT_ID]).drop(
        COMPONENT_ID
    )
    top_by_reach = (
        reach.orderBy(F.desc("reach"), "supplier")
        .limit(top_k)
        .agg(F.collect_list(F.struct("*")))
    )
    fallback_candidates = (
        unquoted.select(ASSEMBLY_ID)
        .distinct()
        .select("*", F.inline(top_by_reach.scalar()), F.lit(0.0).alias("score"))
    )
    candidates = component_candidates.unionByName(fallback_candidates)
    scores = candidates.groupBy(ASSEMBLY_ID, "supplier", "reach").agg(
        F.max("score").alias("score")
    )
    return _top_suppliers(scores, ASSEMBLY_ID, top_k).select(
        ASSEMBLY_ID, "choice", "supplier"
    )


def recommend_suppliers(
    spark: SparkSession, folder: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest three suppliers for each assembly that had no quote before `training_ends`, from earlier quotes only."""
    quotes, bills = read_snapshots(spark, folder, QUOTES, BILLS)
    training_quotes = quotes.filter(
        all_not_null(*OFFER_KEY)
        & (F.col("quote_date") < timestamp_literal(training_ends))
    )
    return suggest_suppliers(training_quotes, bills)


def _top_suppliers_by_component(
    quotes: DataFrame, assembly_components: DataFrame, reach: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` suppliers per component. A component's scores share a denominator, so divide after ranking."""
    cooccurrences = (
        many_to_many_join(
            quotes.distinct(),
            assembly_components,
            [ASSEMBLY_ID],
            ancestors=(quotes, assembly_components),
        )
        .groupBy(COMPONENT_ID, "supplier")
        .agg(F.count("*").alias("score"))
    )
    with_reach = salted_join(
        cooccurrences, reach, ["supplier"], hot=find_hot_keys(quotes, ["supplier"])
    )
    return (
        _top_suppliers(with_reach, COMPONENT_ID, top_k).join(
            assembly_components.groupBy(COMPONENT_ID).count(), COMPONENT_ID
        )
        # Add one to the denominator so that a single quote on a rare component does not get a perfect score.
        .selectExpr(COMPONENT_ID, "supplier", "reach", "score / (count + 1) AS score")
    )


def _top_suppliers(scores: DataFrame, key: str, top_k: int) -> DataFrame:
    """Return the `top_k` suppliers per key. Spark applies the limit in every task before the shuffle."""
    window = Window.partitionBy(key).orderBy(
        F.desc("score"), F.desc("reach"), "supplier"
    )
    return scores.withColumn("choice", F.row_number().over(window)).filter(
        F.col("choice") <= top_k
    )

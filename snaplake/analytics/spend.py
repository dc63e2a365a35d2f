"""Spend analysis by assembly and by component type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import filter_valid_cost_quotes, explode_slots
from snaplake.operators.ordering import with_cumulative_share
from snaplake.operators.skew import salted_join
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, COMPONENTS, QUOTES
from snaplake.store import read_current, read_snapshots

_TYPE_COLUMN = "component_type_id"


def rank_assemblies_by_spend(quotes_df: DataFrame) -> DataFrame:
    """Rank assemblies by their lowest quoted annual spend and add the cumulative share of total spend."""
    spend_df = (
        filter_valid_cost_quotes(quotes_df, ASSEMBLY_ID)
        .filter("annual_usage > 0")
        .groupBy(ASSEMBLY_ID)
        .agg(F.expr("min(annual_usage * cost) AS spend"))
    )
    ranked_df = with_cumulative_share(
        spend_df, [F.desc("spend"), F.asc(ASSEMBLY_ID)], "spend"
    )
    return ranked_df.select(ASSEMBLY_ID, "position", "spend", "cumulative_share")


def build_cost_cube(
    quotes_df: DataFrame, bills_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Build a cube of quote costs by component type and year, counting each quote once per cell.

    Cubing quotes joined to their components would count each quote once per component. Instead, both sides are
    pre-aggregated by assembly, each with an extra null row that represents all years or all types.
    """
    yearly_costs_df = (
        filter_valid_cost_quotes(quotes_df, ASSEMBLY_ID, "quote_date")
        .withColumn("quote_year", F.year(F.to_date("quote_date")))
        .groupingSets(
            [[ASSEMBLY_ID, "quote_year"], [ASSEMBLY_ID]], ASSEMBLY_ID, "quote_year"
        )
        .agg(
            F.count("*").alias("quotes"),
            F.sum("cost").alias("total"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
        )
    )
    component_types_df = (
        components_df.select(COMPONENT_ID, _TYPE_COLUMN).dropna().distinct()
    )
    assembly_types_df = (
        salted_join(
            explode_slots(bills_df).select(ASSEMBLY_ID, COMPONENT_ID),
            component_types_df,
            [COMPONENT_ID],
        )
        .select(
            ASSEMBLY_ID,
            F.explode(F.array(_TYPE_COLUMN, F.lit(None))).alias(_TYPE_COLUMN),
        )
        .distinct()
    )
    level_expr = f"""CASE
        WHEN {_TYPE_COLUMN} IS NULL THEN if(quote_year IS NULL, 'total', 'year')
        ELSE if(quote_year IS NULL, 'type', 'type_year')
    END AS level"""
    return (
        yearly_costs_df.join(assembly_types_df, ASSEMBLY_ID)
        .groupBy(F.expr(level_expr), _TYPE_COLUMN, "quote_year")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("assemblies"),
            F.expr("sum(total) / sum(quotes) AS mean_cost"),
            F.min("min_cost").alias("min_cost"),
            F.max("max_cost").alias("max_cost"),
        )
    )


def assembly_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank assemblies by annual spend to identify the few that account for most of it (Pareto analysis)."""
    return rank_assemblies_by_spend(read_current(spark, folder, QUOTES))


def cost_by_component_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current quote costs by component type and year, with subtotals."""
    return build_cost_cube(*read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS))

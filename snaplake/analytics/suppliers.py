"""Supplier reports: scorecards, cost trends, switching costs and a stratified sample of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.analytics.prices import find_two_cheapest_suppliers
from snaplake.cleaning import filter_valid_cost_quotes
from snaplake.operators.ordering import group_medians
from snaplake.operators.sampling import sample_per_group
from snaplake.schemas import ASSEMBLY_ID, QUOTES
from snaplake.store import read_current

SAMPLE_SIZE = 20


def build_scorecards(quotes_df: DataFrame) -> DataFrame:
    """Return one row per supplier. `sole_assemblies` counts assemblies no other supplier quotes; the median is exact."""
    valid_df = filter_valid_cost_quotes(quotes_df, "supplier", ASSEMBLY_ID)
    quote_stats_df = valid_df.groupBy("supplier").agg(
        F.count("*").alias("quotes"),
        F.min("quote_date").alias("first_quote"),
        F.max("quote_date").alias("last_quote"),
        F.expr("count_if(bracket_pricing = 'Yes') / count(*) AS bracket_share"),
        F.avg("cost").alias("mean_cost"),
    )
    pairs_df = valid_df.select("supplier", ASSEMBLY_ID).distinct()
    assembly_counts_df = pairs_df.groupBy("supplier").agg(
        F.count("*").alias("assemblies")
    )
    sole_source_df = (
        pairs_df.groupBy(ASSEMBLY_ID)
        .agg(F.count("*").alias("suppliers"), F.min("supplier").alias("supplier"))
        .filter("suppliers = 1")
        .groupBy("supplier")
        .agg(F.count("*").alias("sole_assemblies"))
    )
    medians_df = group_medians(valid_df, ["supplier"], "cost")
    return (
        quote_stats_df.join(assembly_counts_df, "supplier")
        .join(medians_df, "supplier")
        .join(sole_source_df, "supplier", "left")
        .selectExpr(
            "supplier",
            "quotes",
            "assemblies",
            "coalesce(sole_assemblies, 0) AS sole_assemblies",
            "first_quote",
            "last_quote",
            "bracket_share",
            "mean_cost",
            "(lower_median + upper_median) / 2 AS median_cost",
        )
    )


def compute_monthly_trends(quotes_df: DataFrame) -> DataFrame:
    """Return the mean cost, trailing 12-month mean and year-over-year ratio per supplier and month."""
    monthly_df = (
        filter_valid_cost_quotes(quotes_df, "supplier", "quote_date")
        .groupBy(
            "supplier", F.trunc(F.to_date("quote_date"), "month").alias("quote_month")
        )
        .agg(F.count("*").alias("quotes"), F.sum("cost").alias("total"))
        .withColumn("mean_cost", F.expr("total / quotes"))
    )
    # There is one row per supplier and month here. Range frames count calendar months, including those with no row.
    month_window = Window.partitionBy("supplier").orderBy(
        F.year("quote_month") * 12 + F.month("quote_month")
    )
    trailing_window = month_window.rangeBetween(-11, 0)
    prior_year_window = month_window.rangeBetween(-12, -12)
    return monthly_df.withColumns(
        {
            "trailing_mean_cost": F.sum("total").over(trailing_window)
            / F.sum("quotes").over(trailing_window),
            "year_ratio": F.col("mean_cost")
            / F.max("mean_cost").over(prior_year_window),
        }
    ).drop("total")


def compute_switching_costs(quotes_df: DataFrame) -> DataFrame:
    """Summarize the orders (assembly and quantity) each supplier is cheapest for, and the cost of replacing it.

    `switching_cost` is the extra cost of using the second-cheapest suppliers. `value_without_rival` is the value of
    the orders that no other supplier has quoted.
    """
    return (
        find_two_cheapest_suppliers(quotes_df)
        .groupBy(F.col("best_supplier").alias("supplier"))
        .agg(
            F.expr("count(*) AS orders_won"),
            F.expr("count_if(second_cost IS NULL) AS orders_without_rival"),
            F.expr("sum(quantity * best_cost) AS order_value"),
            F.expr(
                "sum(if(second_cost IS NULL, quantity * best_cost, 0)) AS value_without_rival"
            ),
            F.expr(
                "sum(quantity * (coalesce(second_cost, best_cost) - best_cost)) AS switching_cost"
            ),
        )
    )


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each supplier's quote volume, sole-source assemblies and costs."""
    return build_scorecards(read_current(spark, folder, QUOTES))


def monthly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report each supplier's monthly costs from current quotes, with a rolling mean and year-over-year ratio."""
    return compute_monthly_trends(read_current(spark, folder, QUOTES))


def supplier_switching_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Report dependence on each supplier: the orders it is cheapest for and the cost of replacing it."""
    return compute_switching_costs(read_current(spark, folder, QUOTES))


def dashboard_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 20 current quotes per supplier for quick charts, with sampling weights for estimating totals."""
    return sample_per_group(
        read_current(spark, folder, QUOTES), ["supplier"], SAMPLE_SIZE
    )

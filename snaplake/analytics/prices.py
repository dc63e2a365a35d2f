"""Price comparisons across quantities, across suppliers, over time and against the median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.cleaning import filter_valid_cost_quotes, filter_valid_offer_quotes
from snaplake.operators.ordering import group_medians, with_lag
from snaplake.operators.reshape import nest
from snaplake.operators.skew import find_hot_keys, salted_join, with_group_totals
from snaplake.schemas import ASSEMBLY_ID, OFFER_KEY, QUOTES, QUOTE_KEY
from snaplake.store import read_current

OUTLIER_FACTOR = 16
_MIN_QUOTES_FOR_MEDIAN = 3


def build_price_tiers(quotes_df: DataFrame) -> DataFrame:
    """Return each bracket-priced offer's sorted `tiers`, their `up_to` quantity bounds and the overall discount."""
    tiers_df = nest(
        _deduplicate_quotes(quotes_df.filter("bracket_pricing = 'Yes'")),
        OFFER_KEY,
        ["quantity", "cost"],
        "steps",
        True,
    )
    return tiers_df.selectExpr(
        *OFFER_KEY,
        "transform(steps, (s, i) -> struct(s.quantity, get(steps, i + 1).quantity - 1 AS up_to, s.cost)) AS tiers",
        "element_at(steps, -1).cost / steps[0].cost AS top_tier_ratio",
        "size(filter(steps, (s, i) -> s.cost > get(steps, i - 1).cost)) > 0 AS has_rise",
    )


def find_two_cheapest_suppliers(quotes_df: DataFrame) -> DataFrame:
    """Return the supplier count and the two cheapest suppliers by latest quote, per assembly and quantity."""
    group_key = [ASSEMBLY_ID, "quantity"]
    latest_df = (
        filter_valid_offer_quotes(quotes_df)
        .groupBy(*group_key, "supplier")
        .agg(F.expr("-max(struct(quote_date, -cost AS negated)).negated AS cost"))
    )
    # Spark applies the rank limit in each task before the shuffle, so a group with many suppliers stays small.
    cost_rank = F.row_number().over(
        Window.partitionBy(*group_key).orderBy("cost", "supplier")
    )
    top_two_df = (
        latest_df.withColumn("place", cost_rank)
        .filter("place <= 2")
        .groupBy(*group_key)
        .agg(
            *[
                F.expr(
                    f"max({field}) FILTER (WHERE place = {rank}) AS {prefix}_{field}"
                )
                for rank, prefix in ((1, "best"), (2, "second"))
                for field in ("supplier", "cost")
            ]
        )
    )
    return (
        latest_df.groupBy(*group_key)
        .agg(F.count("cost").alias("suppliers"))
        .join(top_two_df, group_key)
    )


def compute_yearly_prices(quotes_df: DataFrame) -> DataFrame:
    """Price each offer at its annual usage or its minimum orderable quantity, whichever is greater."""
    valid_df = filter_valid_offer_quotes(quotes_df).select(
        *QUOTE_KEY, "annual_usage", "min_order_quantity", "cost"
    )
    quantity_aggs = {
        "usage": F.max("annual_usage"),
        "minimum": F.max("min_order_quantity"),
        "smallest": F.min("quantity"),
    }
    return (
        with_group_totals(valid_df, OFFER_KEY, quantity_aggs)
        .withColumn("order_quantity", F.greatest("usage", "minimum", "smallest"))
        .filter("usage > 0 AND quantity <= order_quantity")
        .groupBy(*OFFER_KEY, "order_quantity")
        .agg(F.expr("max(struct(quantity, -cost AS negated)) AS tier"))
        .selectExpr(
            *OFFER_KEY,
            "order_quantity",
            "tier.quantity AS tier_quantity",
            "-tier.negated AS unit_cost",
            "order_quantity * -tier.negated AS annual_cost",
        )
    )


def compare_with_previous_quotes(quotes_df: DataFrame) -> DataFrame:
    """Compare each quote with the previous one for the same supplier, assembly and quantity."""
    partition_key = [ASSEMBLY_ID, "supplier", "quantity"]
    lag_columns = {"previous_date": "quote_date", "previous_cost": "cost"}
    return (
        with_lag(
            _deduplicate_quotes(quotes_df),
            partition_key,
            "quote_date",
            lag_columns,
            find_hot_keys(quotes_df, partition_key),
        )
        .filter("previous_date IS NOT NULL")
        .selectExpr(
            *partition_key,
            "quote_date",
            "cost",
            *lag_columns,
            "cost / previous_cost AS cost_ratio",
            "datediff(to_date(quote_date), to_date(previous_date)) AS days_between",
        )
    )


def find_price_outliers(
    quotes_df: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return quotes costing more than `factor` times, or less than 1/`factor` of, their assembly's lower median."""
    valid_df = filter_valid_cost_quotes(quotes_df, ASSEMBLY_ID).select(
        *QUOTE_KEY, "cost"
    )
    hot_keys = find_hot_keys(valid_df, [ASSEMBLY_ID])
    medians_df = (
        group_medians(valid_df, [ASSEMBLY_ID], "cost", hot_keys)
        .filter(F.col("group_size") >= _MIN_QUOTES_FOR_MEDIAN)
        .select(ASSEMBLY_ID, F.col("lower_median").alias("median_cost"))
    )
    cost, median = F.col("cost"), F.col("median_cost")
    direction = F.when(cost > median * factor, "high").when(
        cost < median / factor, "low"
    )
    flagged_df = salted_join(
        valid_df, medians_df, [ASSEMBLY_ID], hot=hot_keys
    ).withColumn("direction", direction)
    return flagged_df.filter("direction IS NOT NULL")


def price_ladders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per current offer with quantity breaks, showing its price tiers and volume discount."""
    return build_price_tiers(read_current(spark, folder, QUOTES))


def cheapest_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cheapest and second-cheapest supplier for each assembly and quantity."""
    return find_two_cheapest_suppliers(read_current(spark, folder, QUOTES))


def price_at_annual_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annual cost of each current offer, so that offers with different tiers can be compared."""
    return compute_yearly_prices(read_current(spark, folder, QUOTES))


def requote_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the price change each time a supplier requoted the same assembly and quantity."""
    return compare_with_previous_quotes(read_current(spark, folder, QUOTES))


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List current quotes above 16 times or below 1/16 of their assembly's median cost, as likely data entry errors."""
    return find_price_outliers(read_current(spark, folder, QUOTES))


def _deduplicate_quotes(quotes_df: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by quote key, keeping the minimum cost."""
    return (
        filter_valid_offer_quotes(quotes_df)
        .groupBy(*QUOTE_KEY)
        .agg(F.min("cost").alias("cost"))
    )

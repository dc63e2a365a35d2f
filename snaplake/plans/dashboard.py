"""Compute chart metrics using only the dashboard table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import is_positive
from snaplake.plans.serving import read_dashboard_table

UNKNOWN_LABEL = "unknown"

# Order quantity bucket labels, keyed by inclusive lower bound.
_QUANTITY_BANDS = {
    1: "1",
    2: "2-9",
    10: "10-49",
    50: "50-249",
    250: "250-999",
    1000: "1000+",
}

# Maps each chart to a component attribute. An assembly counts toward one bar per distinct attribute value.
_COMPONENT_CHARTS = {
    "component_type": "component_type_id",
    "connection_type": "connection_type_id",
    "outside_shape": "outside_shape",
}


def compute_chart_metrics(dashboard_df: DataFrame) -> DataFrame:
    """Return quote counts and cost statistics per `chart` and `label` (one row per bar).

    A quote is counted once in each bar it belongs to. Every chart therefore sums to the `overview`, except the
    component charts, where an assembly with several attribute values appears under each. Quotes with a non-positive
    cost are included in `quotes` but excluded from the cost statistics.
    """
    per_assembly = _bars_by_quote(dashboard_df).unionByName(
        _bars_by_assembly(dashboard_df)
    )
    return per_assembly.groupBy("chart", "label").agg(
        F.expr("sum(quotes) AS quotes"),
        F.expr("count(price_id) AS assemblies"),
        F.expr("sum(matched) / sum(quotes) AS share_with_components"),
        F.expr("try_divide(sum(cost_sum), sum(costs)) AS mean_cost"),
        # Use the geometric mean, which is less sensitive to outliers such as a misplaced decimal point.
        F.expr("exp(try_divide(sum(log_sum), sum(costs))) AS typical_cost"),
        F.expr("min(min_cost) AS min_cost"),
        F.expr("max(max_cost) AS max_cost"),
    )


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the metrics for every chart from the stored dashboard table."""
    return compute_chart_metrics(read_dashboard_table(spark, folder))


def _bars_by_quote(dashboard_df: DataFrame) -> DataFrame:
    """Compute partial aggregates for the quote-level charts, without reading the array columns."""
    buckets = [
        F.when(F.col("quantity") >= lower_bound, label)
        for lower_bound, label in _QUANTITY_BANDS.items()
    ]
    labels = {
        "month": F.trunc(F.to_date("quote_date"), "month").cast("string"),
        "supplier": F.col("supplier"),
        "bracket_pricing": F.col("bracket_pricing"),
        "order_quantity": F.coalesce(*reversed(buckets)),
    }
    bars = F.array(*[_bar(chart, label) for chart, label in labels.items()])
    return (
        dashboard_df.select("*", F.inline(bars))
        .groupBy("chart", "label", "price_id")
        .agg(*_totals())
    )


def _bars_by_assembly(dashboard_df: DataFrame) -> DataFrame:
    """Compute partial aggregates for the component charts.

    All quotes for an assembly share the same components, so they are aggregated before exploding.
    """

    def build_bars(chart: str) -> Column:
        labels = F.coalesce(chart, F.lit([UNKNOWN_LABEL]))
        return F.array_distinct(F.transform(labels, lambda label: _bar(chart, label)))

    attribute_cols = [
        F.col(f"attributes.{name}").alias(chart)
        for chart, name in _COMPONENT_CHARTS.items()
    ]
    component_count = F.coalesce(F.array_size("component_type"), F.lit(0)).cast(
        "string"
    )
    summary_bars = F.array(
        _bar("overview", F.lit("all quotes")), _bar("known_components", component_count)
    )
    return (
        dashboard_df.groupBy("price_id", *attribute_cols)
        .agg(*_totals())
        .select(
            "*", F.inline(F.concat(summary_bars, *map(build_bars, _COMPONENT_CHARTS)))
        )
        .drop(*_COMPONENT_CHARTS)
    )


def _bar(chart: str, label: Column) -> Column:
    return F.struct(
        F.lit(chart).alias("chart"), F.nvl(label, F.lit(UNKNOWN_LABEL)).alias("label")
    )


def _totals() -> list[Column]:
    positive_cost = F.when(is_positive("cost"), F.col("cost"))
    return [
        F.count("*").alias("quotes"),
        F.count("tube_assembly_id").alias("matched"),
        F.count(positive_cost).alias("costs"),
        F.sum(positive_cost).alias("cost_sum"),
        F.sum(F.log(positive_cost)).alias("log_sum"),
        F.min(positive_cost).alias("min_cost"),
        F.max(positive_cost).alias("max_cost"),
    ]

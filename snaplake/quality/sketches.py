"""Approximate statistics over the lake's full history, computed with mergeable sketches.

Each query scans the history once and shuffles only sketches, whose size is independent of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.cleaning import explode_slots
from snaplake.functions.values import all_not_null, is_populated, is_finite
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, QUOTES, QUOTE_KEY
from snaplake.store import open_store, read_history

# 2^14 registers give a standard error of 0.8% at 8 KB per sketch.
_HLL_BITS = 14

# The relative rank error of a percentile is 1 / accuracy.
_QUANTILE_ACCURACY = 500
_PERCENTILES = (10, 50, 90, 99)

# Tracking this many ids bounds the count error below 0.1% of the total, so the threshold keeps every id with a
# share of at least 1% and none below 0.5%.
_TRACKED_IDS = 3000
_HEAVY_HITTER_THRESHOLD = 0.0075
_MERGE_TASKS = 64


def distinct_keys_per_day(quote_history_df: DataFrame) -> DataFrame:
    """Return the exact `row_count` and approximate distinct counts per ingest date.

    Distinct counts cover assemblies, suppliers, quotes and cumulative quotes to date.
    """

    def build_hll_sketch(*columns: str) -> Column:
        # Hash first so that composite keys and empty strings count as values.
        return F.hll_sketch_agg(
            F.when(all_not_null(*columns), F.xxhash64(*columns)), _HLL_BITS
        )

    daily_df = quote_history_df.groupBy("ingest_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(build_hll_sketch(ASSEMBLY_ID)).alias("assemblies"),
        F.hll_sketch_estimate(build_hll_sketch("supplier")).alias("suppliers"),
        build_hll_sketch(*QUOTE_KEY).alias("quote_sketch"),
    )
    # An unpartitioned window is safe here because there is only one sketch per calendar day.
    cumulative_sketch = F.hll_union_agg("quote_sketch").over(
        Window.orderBy("ingest_date")
    )
    return daily_df.withColumns(
        {
            "quotes": F.hll_sketch_estimate("quote_sketch"),
            "quotes_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("quote_sketch")


def cost_percentiles(quote_history_df: DataFrame) -> DataFrame:
    """Per load day and supplier, costs that occur and lie within 0.2% of the rank of four percentiles."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        quote_history_df.filter(is_finite("cost") & all_not_null("supplier"))
        .groupBy("ingest_date", "supplier")
        .agg(
            F.count("*").alias("quotes"),
            F.percentile_approx("cost", quantiles, _QUANTILE_ACCURACY).alias("costs"),
        )
        .selectExpr(
            "* EXCEPT (costs)",
            *[
                f"costs[{i}] AS p{percentile}"
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def find_heavy_hitters(
    quote_history_df: DataFrame, bill_history_df: DataFrame
) -> DataFrame:
    """Return estimated counts for assembly, supplier and component ids with about 1% or more of their kind's total."""
    quote_keys_df = quote_history_df.selectExpr(
        f"stack(2, 'assembly', {ASSEMBLY_ID}, 'supplier', supplier) AS (kind, id)"
    )
    component_keys_df = (
        explode_slots(bill_history_df)
        .filter(is_populated(COMPONENT_ID))
        .selectExpr("'component' AS kind", f"{COMPONENT_ID} AS id")
    )
    top_k = int(2 / _HEAVY_HITTER_THRESHOLD)
    # Merge in two stages so that a single task does not receive the sketches of up to a million input tasks.
    return (
        quote_keys_df.unionByName(component_keys_df)
        .filter(all_not_null("id"))
        .withColumn("part", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("kind", "part")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {_TRACKED_IDS}) AS sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_IDS}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (id, estimate)",
        )
        .filter(F.col("estimate") >= F.col("total") * _HEAVY_HITTER_THRESHOLD)
        .select("kind", "id", "estimate", "total")
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily number of distinct assemblies, suppliers and quotes in the lake, to within about 2%."""
    return distinct_keys_per_day(read_history(spark, folder, QUOTES))


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each supplier's cost distribution per ingest date, without sorting the history."""
    return cost_percentiles(read_history(spark, folder, QUOTES))


def heavy_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the join keys that account for about 1% or more of the lake's rows and therefore cause skew."""
    store = open_store(spark, folder)
    return find_heavy_hitters(store.history(QUOTES), store.history(BILLS))

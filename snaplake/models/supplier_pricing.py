"""Supplier pricing models: like-for-like price indexes and volume discount curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import filter_valid_cost_quotes, filter_valid_offer_quotes
from snaplake.models.regression import fit_supplier_effects
from snaplake.operators.skew import find_hot_keys, with_group_totals
from snaplake.schemas import ASSEMBLY_ID, OFFER_KEY, QUOTES
from snaplake.session import checkpoint_to_parquet
from snaplake.store import read_current

INDEX_SWEEPS = 10


def compute_price_indexes(
    quotes: DataFrame, num_iterations: int = INDEX_SWEEPS
) -> DataFrame:
    """Compute each supplier's `price_index`: 1.1 means 10% above other suppliers for the same assembly and quantity.

    A simple mean would mostly reflect which suppliers quote heavy parts. Log cost is therefore decomposed into an
    effect per (assembly, quantity) and an effect per supplier, using combinations quoted by at least two suppliers.
    """
    item_keys = [ASSEMBLY_ID, "quantity"]
    valid_quotes = filter_valid_cost_quotes(quotes, ASSEMBLY_ID, "supplier").filter(
        "quantity > 0"
    )
    pair_totals = valid_quotes.groupBy(*item_keys, "supplier").agg(
        F.count("*").alias("rows"), F.sum(F.log("cost")).alias("total")
    )
    with_bidders = with_group_totals(
        pair_totals,
        item_keys,
        {"bidders": F.count("*")},
        find_hot_keys(valid_quotes, item_keys),
    )
    effects = fit_supplier_effects(
        checkpoint_to_parquet(with_bidders.filter("bidders > 1").drop("bidders")),
        item_keys,
        num_iterations,
    )
    return effects.selectExpr(
        "supplier", "rows AS quotes", "exp(effect) AS price_index"
    )


def fit_discount_curves(quotes: DataFrame) -> DataFrame:
    """Estimate each supplier's `doubling_factor`, the multiplier on unit cost when the quantity doubles.

    It is derived from the least-squares slope of log cost on log quantity with a separate intercept per offer. This
    reduces to pooling the within-offer sums of squares, so it takes two aggregations regardless of the offer count.
    """
    offer_stats = (
        filter_valid_offer_quotes(quotes)
        .withColumns({"x": F.log("quantity"), "y": F.log("cost")})
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("points"),
            F.expr("min(quantity) < max(quantity) AS varies"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
        )
    )
    return (
        offer_stats.filter("varies")
        .groupBy("supplier")
        .agg(
            F.count("*").alias("offers"),
            F.sum("points").alias("points"),
            F.expr("pow(2, sum(sxy) / sum(sxx)) AS doubling_factor"),
        )
    )


def supplier_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute like-for-like supplier price indexes from the current quotes, where 1 is the typical price level."""
    return compute_price_indexes(read_current(spark, folder, QUOTES))


def fit_price_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each supplier's volume discount from the current quotes."""
    return fit_discount_curves(read_current(spark, folder, QUOTES))

"""A unit cost model for predicting the price of future quotes.

Log cost is a linear function of the quantity, the date and the assembly's bill of materials, plus a supplier effect
and an assembly effect. Ids not seen in training get an effect of zero and fall back to the linear features.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import asdict
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.analytics.materials import roll_up_bills
from snaplake.cleaning import filter_valid_cost_quotes
from snaplake.functions.days import timestamp_literal
from snaplake.functions.values import all_not_null
from snaplake.lake import Lake, PublishedTable
from snaplake.models.regression import (
    LinearFit,
    clipped,
    fit_linear,
    fit_supplier_effects,
)
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import salted_join
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENTS, QUOTES
from snaplake.session import literal_dataframe, checkpoint_to_parquet
from snaplake.store import read_snapshots

MODEL_TABLE = "quote_cost_model"
TRAINING_CUTOFF = datetime(2023, 7, 1)

# Shrinkage pseudo-counts: a supplier or assembly with this many quotes gets half of its observed effect.
_SUPPLIER_PRIOR = 10
_ASSEMBLY_PRIOR = 1
_SWEEPS = 3

# Clip residuals (in natural log units) so that outliers such as a misplaced decimal point cannot dominate an effect.
_MAX_RESIDUAL = 2.0

# The cost trend applies between these quantiles of the training dates, and is extrapolated this many years further.
_DATE_QUANTILES = (0.01, 0.99)
_EXTRAPOLATION_YEARS = 2


def with_bill_features(
    quotes: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Add the assembly size and weight features that both training and prediction require."""
    return salted_join(quotes, roll_up_bills(bills, components), [ASSEMBLY_ID], "left")


def train_cost_model(table: PublishedTable, quotes: DataFrame) -> None:
    """Fit the model and publish it to `table`. The quotes must have bill features and a positive cost.

    The effects are stored as table rows and the linear fit as table properties, so both are replaced together.
    """
    year_range = _trend_year_range(quotes)
    features = _features(year_range)
    linear_fit = fit_linear(quotes, features, F.log("cost"))
    if linear_fit is None:
        table.publish(
            literal_dataframe(
                quotes.sparkSession, [], "kind string, id string, effect double"
            ),
            linear=None,
        )
        return
    residual = clipped(
        F.log("cost") - linear_fit.predict(features), -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    pair_totals = checkpoint_to_parquet(
        quotes.filter(all_not_null("supplier", ASSEMBLY_ID))
        .groupBy("supplier", ASSEMBLY_ID)
        .agg(F.count("*").alias("rows"), F.sum(residual).alias("total"))
    )
    supplier_effects = fit_supplier_effects(
        pair_totals, [ASSEMBLY_ID], _SWEEPS, _ASSEMBLY_PRIOR, _SUPPLIER_PRIOR
    ).drop("rows")
    assembly_effects = (
        salted_join(pair_totals, supplier_effects, ["supplier"])
        .groupBy(ASSEMBLY_ID)
        .agg(
            F.expr(
                f"sum(total - rows * effect) / (sum(rows) + {_ASSEMBLY_PRIOR}) AS effect"
            )
        )
    )
    effects = union_all(
        df.select(F.lit(key).alias("kind"), F.col(key).alias("id"), "effect")
        for key, df in (("supplier", supplier_effects), (ASSEMBLY_ID, assembly_effects))
    )
    table.publish(effects, linear=asdict(linear_fit), years=year_range)


def predict_quote_costs(table: PublishedTable, quotes: DataFrame) -> DataFrame:
    """Add `predicted_cost` from the saved model. The quotes must have bill features; their actual cost is not used."""
    if table.properties["linear"] is None:
        return quotes.withColumn("predicted_cost", F.lit(None).cast("double"))
    linear_fit = LinearFit(**table.properties["linear"])
    log_cost = linear_fit.predict(_features(table.properties["years"]))
    with_effects = quotes
    for key in ("supplier", ASSEMBLY_ID):
        effects = (
            table.read()
            .filter(F.col("kind") == key)
            .selectExpr(f"id AS {key}", f"effect AS {key}_effect")
        )
        with_effects = salted_join(with_effects, effects, [key], "left")
        log_cost += F.coalesce(f"{key}_effect", F.lit(0.0))
    return with_effects.select(
        *quotes.columns, F.exp(linear_fit.clip(log_cost)).alias("predicted_cost")
    )


def predict_quote_cost(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    training_ends: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the model on the current quotes dated before `training_ends`, then predict costs for the rest."""
    quotes, bills, components = read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS)
    valid_quotes = with_bill_features(
        filter_valid_cost_quotes(quotes, "quote_date").filter("quantity > 0"),
        bills,
        components,
    )
    # Training makes several passes, so materialize the join once, with balanced partitions.
    valid_quotes = checkpoint_to_parquet(valid_quotes.hint("rebalance"))
    is_training = F.col("quote_date") < timestamp_literal(training_ends)
    table = Lake(spark, root).published(MODEL_TABLE)
    train_cost_model(table, valid_quotes.filter(is_training))
    return predict_quote_costs(table, valid_quotes.filter(~is_training)).select(
        *QUOTES.columns, "predicted_cost"
    )


def _trend_year_range(quotes: DataFrame) -> list[float]:
    """Return the year range of the cost trend, using quantiles of the daily quote counts to exclude outlier dates."""
    daily_counts = sorted(quotes.groupBy(_fractional_year()).count().collect())
    if not daily_counts:
        return [0.0, 0.0]
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    first, last = (
        daily_counts[bisect_left(cumulative_counts, q * cumulative_counts[-1])][0]
        for q in _DATE_QUANTILES
    )
    return [first, last + _EXTRAPOLATION_YEARS]


def _fractional_year() -> Column:
    return 1970 + F.unix_date(F.to_date("quote_date")) / 365.25


def _features(year_range: list[float]) -> dict[str, Column]:
    def log_size(name: str) -> Column:
        return F.log1p(clipped(F.coalesce(name, F.lit(0)), 0, 1e9))

    log_quantity = F.log(F.greatest("quantity", F.lit(1)))
    return {
        "log_quantity": log_quantity,
        "log_quantity_squared": log_quantity * log_quantity,
        "year": clipped(_fractional_year(), *year_range),
        "bracket_pricing": F.col("bracket_pricing").eqNullSafe("Yes").cast("double"),
        "no_components": (F.coalesce("filled_slots", F.lit(0)) == 0).cast("double"),
        **{
            name: log_size(name)
            for name in ("filled_slots", "weighed_slots", "pieces", "known_weight")
        },
    }

"""Linear and two-way fixed-effects regressions shared by the models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    salted_join,
    with_group_totals,
)
from snaplake.session import checkpoint_to_parquet

# A small L2 penalty keeps the normal equations solvable when features are constant or collinear.
_RIDGE = 1e-3


@dataclass(frozen=True)
class LinearFit:
    """A linear model over named features, with the range of its training labels."""

    intercept: float
    coefficients: dict[str, float]
    lowest: float
    highest: float

    def predict(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )

    def clip(self, prediction: Column) -> Column:
        """Clip a prediction to the training label range, to guard against outlier features."""
        return clipped(prediction, self.lowest, self.highest)


def clipped(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.least(value, F.lit(upper)), F.lit(lower))


def fit_linear(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearFit | None:
    """Fit least squares on non-null features with the single-pass normal equation solver. Return None if `df` is empty."""
    min_label, max_label = df.agg(F.min(label), F.max(label)).first()
    if min_label is None:
        return None
    input_columns = [f"feature_{index}" for index in range(len(features))]
    training_df = df.select(
        label.alias("label"), *map(Column.alias, features.values(), input_columns)
    )
    assembled = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(training_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(assembled)
    return LinearFit(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist())),
        min_label,
        max_label,
    )


def fit_supplier_effects(
    pair_totals: DataFrame,
    item_keys: Sequence[str],
    num_iterations: int,
    item_prior: float = 0,
    supplier_prior: float = 0,
) -> DataFrame:
    """Fit additive item and supplier effects by backfitting (alternating means), starting from effects of 0.

    `pair_totals` has one row per item and `supplier`, with its number of `rows` and the `total` of their values.
    Every iteration reads it, so it should be checkpointed. Each prior is a pseudo-count of rows with value 0, which
    shrinks the effects of rare keys. Returns each `supplier` with its `rows` and `effect`.
    """
    can_broadcast = fits_broadcast(pair_totals.select("supplier").distinct())
    hot_items = find_hot_keys(pair_totals, item_keys)
    hot_suppliers = None if can_broadcast else find_hot_keys(pair_totals, ["supplier"])
    item_aggs = {
        "unexplained": F.sum(F.expr("total - rows * effect")),
        "item_rows": F.sum("rows"),
    }
    item_effect = F.col("unexplained") / (F.col("item_rows") + item_prior)
    effect = F.sum(F.col("total") - F.col("rows") * item_effect) / (
        F.sum("rows") + supplier_prior
    )

    with_effects = pair_totals.withColumn("effect", F.lit(0.0))
    effects = None
    for _ in range(num_iterations):
        with_totals = with_group_totals(with_effects, item_keys, item_aggs, hot_items)
        effects = checkpoint_to_parquet(
            with_totals.groupBy("supplier").agg(
                F.sum("rows").alias("rows"), effect.alias("effect")
            )
        )
        if can_broadcast:
            with_effects = pair_totals.join(
                F.broadcast(effects.drop("rows")), "supplier"
            )
        else:
            with_effects = salted_join(
                pair_totals, effects.drop("rows"), ["supplier"], hot=hot_suppliers
            )
    return effects

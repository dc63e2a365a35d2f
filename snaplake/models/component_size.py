"""Impute missing component weights and cluster components into size classes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import all_not_null, is_positive
from snaplake.models.regression import fit_linear
from snaplake.operators.skew import find_hot_keys, with_group_totals
from snaplake.operators.snapshots import max_row_per_key
from snaplake.quality.columns import (
    CLASS_COLUMNS,
    DIMENSION_COLUMNS,
    FLAG_COLUMNS,
    cast_component_columns,
)
from snaplake.schemas import COMPONENT_ID, COMPONENTS
from snaplake.session import checkpoint_to_parquet
from snaplake.store import read_current

SIZE_CLASSES = 8

_SIZE_COLUMNS = ["height_over_tube", "weight"]

# Target encoding pseudo-count, which shrinks the means of rare classes toward the global mean.
_CLASS_PRIOR = 0.5
_FOLDS = 5

# K-means can converge to a poor local optimum, so restart it while the unexplained variance exceeds this ratio.
_ACCEPTABLE_COST_RATIO = 0.2
_MAX_STARTS = 5


def estimate_weights(components: DataFrame, held_out: Column) -> DataFrame:
    """Return `known_weight` and `predicted_weight` for components that have no weight or are `held_out` of training.

    Weight scales with a product of lengths, so log weight is first regressed on the log dimensions. A second fit
    adds target encodings of the class columns, derived from the first fit. The encodings are joined to the rows
    rather than stored in the model, so class cardinality is not limited.
    """
    typed = cast_component_columns(components.filter(all_not_null(COMPONENT_ID)))
    labeled = typed.withColumn(
        "known_weight", F.when(is_positive("weight"), F.col("weight"))
    )
    df = checkpoint_to_parquet(
        labeled.withColumn("is_training", F.col("known_weight").isNotNull() & ~held_out)
    )
    features = _dimension_features()
    label = F.log("known_weight")
    predicted = F.lit(None).cast("double")
    if baseline_fit := fit_linear(df.filter("is_training"), features, label):
        baseline = baseline_fit.predict(features)
        label_mean = df.filter("is_training").agg(F.avg(label)).first()[0]
        df, encoded_columns = _with_target_encoding(
            df, {"residual": label - baseline, "size": baseline - label_mean}
        )
        features |= {name: F.col(name) for name in encoded_columns}
        fit = fit_linear(df.filter("is_training"), features, label)
        predicted = F.exp(fit.clip(fit.predict(features)))
    return df.filter("NOT is_training").select(
        COMPONENT_ID, "known_weight", predicted.alias("predicted_weight")
    )


def assign_size_classes(
    components: DataFrame, num_classes: int = SIZE_CLASSES
) -> DataFrame:
    """Assign a `size_class` (0 is smallest) by k-means on log height and log weight. Both values must be positive."""
    valid = cast_component_columns(components).filter(
        is_positive("weight") & is_positive("height_over_tube")
    )
    deduplicated = max_row_per_key(
        valid.filter(all_not_null(COMPONENT_ID)),
        COMPONENT_ID,
        ["weight", "height_over_tube"],
    )
    df = checkpoint_to_parquet(deduplicated.select(COMPONENT_ID, *_SIZE_COLUMNS))
    moments = [
        F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
        for name in _SIZE_COLUMNS
    ]
    count, *moments = df.agg(F.count("*"), *moments).first()
    if count == 0:
        return df.withColumn("size_class", F.lit(0))
    standardized = {
        f"{name}_score": (F.log(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_SIZE_COLUMNS, moments)
    }
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    points = assembler.transform(df.withColumns(standardized))
    model = _fit_best_kmeans(
        points, num_classes, total_spread=count * len(_SIZE_COLUMNS)
    )
    centers = model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster].sum()
    )
    size_class = F.array_position(F.lit(clusters_by_size), F.col("prediction")) - 1
    return model.transform(points).select(
        *df.columns, size_class.cast("int").alias("size_class")
    )


def impute_component_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing weights in the catalogue. Ids ending in 0 or 5 are held out for evaluation."""
    held_out = F.right(F.col(COMPONENT_ID), F.lit(1)).isin("0", "5")
    return estimate_weights(read_current(spark, folder, COMPONENTS), held_out)


def cluster_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the current components into eight size classes, e.g. for storage bins or freight rates."""
    return assign_size_classes(read_current(spark, folder, COMPONENTS))


def _dimension_features() -> dict[str, Column]:
    features = {name: F.expr(f"if({name}, 1d, 0d)") for name in FLAG_COLUMNS}
    for name in DIMENSION_COLUMNS:
        features[f"log {name}"] = F.when(is_positive(name), F.log(name)).otherwise(0.0)
        features[f"no {name}"] = F.when(is_positive(name), 0.0).otherwise(1.0)
    return features


def _with_target_encoding(
    df: DataFrame, targets: dict[str, Column]
) -> tuple[DataFrame, list[str]]:
    """Add the training means of `targets` for each class column, and return the result with the new column names.

    Training rows use out-of-fold means to prevent target leakage.
    """
    fold = F.when(F.col("is_training"), F.pmod(F.xxhash64(COMPONENT_ID), F.lit(_FOLDS)))
    result = df.withColumns({**targets, "rows": F.lit(1.0), "fold": fold})
    encoded_columns = []
    fold_sums = {
        f"{name}_{fold}": F.sum(
            F.when(F.col("fold") == fold, F.col(name)).otherwise(0.0)
        )
        for name in [*targets, "rows"]
        for fold in range(_FOLDS)
    }

    def out_of_fold_sum(name: str) -> Column:
        return F.expr(
            " + ".join(
                f"if(fold <=> {fold}, 0, {name}_{fold})" for fold in range(_FOLDS)
            )
        )

    for key in CLASS_COLUMNS:
        means = {
            f"{key}_{name}": out_of_fold_sum(name)
            / (out_of_fold_sum("rows") + _CLASS_PRIOR)
            for name in targets
        }
        result = (
            with_group_totals(result, [key], fold_sums, find_hot_keys(df, [key]))
            .withColumns(means)
            .drop(*fold_sums)
        )
        encoded_columns += means
    return checkpoint_to_parquet(result), encoded_columns


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_spread: float
) -> KMeansModel:
    def cost_ratio(model: KMeansModel) -> float:
        return model.summary.trainingCost / total_spread

    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=20, tol=0.01).fit(points)
        )
        if cost_ratio(models[-1]) <= _ACCEPTABLE_COST_RATIO:
            break
    return min(models, key=cost_ratio)

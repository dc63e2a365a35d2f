"""Deterministic stratified sampling that does not depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.values import row_hash


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows from each group, uniformly and without replacement.

    `sample_weight` is the number of input rows that each sampled row represents. Every row gets an exponentially
    distributed arrival time derived from a hash of its values, and the earliest rows are selected. Duplicate rows
    are aggregated into a count: the j-th of m duplicates arrives an exponential interval, divided by m - j + 1,
    after the previous one, so only the first `sample_size` need to be generated. Spark limits each task to its top
    `sample_size` rows per group before the shuffle.
    """
    columns = df.columns

    def add_interarrival_time(elapsed: Column, copy_number: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", copy_number), 12) + 0.5
        ) / 2.0**52
        return elapsed - F.log(uniform) / (F.col("_copies") - copy_number + 1)

    with_arrival_times = (
        df.groupBy(columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_hash", row_hash(columns, seed))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
        .withColumn(
            "_time",
            F.aggregate(
                F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_time", *columns))
    sampled = (
        with_arrival_times.withColumn("_place", rank)
        .filter(F.col("_place") <= sample_size)
        .withColumn("_group", F.struct(*keys))
    )
    group_sizes = (
        df.groupBy(*keys)
        .count()
        .select(F.struct(*keys).alias("_group"), F.col("count").alias("_rows"))
    )
    weight = F.col("_rows") / F.least("_rows", F.lit(sample_size))
    return sampled.join(group_sizes, "_group").select(
        *columns, weight.alias("sample_weight")
    )

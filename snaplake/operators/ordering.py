"""Row numbers, running totals, lags and medians that avoid moving a whole table or hot group to a single task.

All use the same approach: range-partition the rows by sort order, compute within each partition, and add the total
of the preceding partitions as an offset. Only per-partition totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.values import column
from snaplake.operators.skew import HotKeys, find_hot_keys
from snaplake.session import checkpoint_partitions, required_tasks

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


def is_first_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1) == 0


def sort_balanced(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort like `orderBy`, but let tied rows span several partitions so that a hot value does not cause skew."""
    return df.orderBy(*order_by, F.spark_partition_id())


def repartition_sorted_runs(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition evenly, regardless of key skew, into partitions made of long runs sorted by `key`.

    A small enough partition is a single run. Otherwise key ranges are sorted in parallel and then redistributed, so
    that no task has to sort a whole partition. The partition assignment is deterministic across task retries.
    """
    num_ranges = required_tasks(df)
    if num_ranges <= num_partitions:
        return df.repartition(num_partitions).sortWithinPartitions(key)
    # The salt lets a hot key span several ranges, and separates duplicate rows from different input partitions.
    salt = F.hash(*map(column, df.columns)).cast("bigint") + F.spark_partition_id()
    sorted_runs = (
        df.withColumn("_tie", salt)
        .repartitionByRange(num_ranges, key, "_tie")
        .drop("_tie")
        .sortWithinPartitions(key)
    )
    with_partition_id = sorted_runs.withColumn(
        "_part", F.pmod(salt, F.lit(num_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "_part").drop("_part")


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order. The output partitions follow that order."""
    ordered, partition_id, row_index = _materialize_order(sort_balanced(df, order_by))
    partition_counts = dict(ordered.groupBy(partition_id).count().collect())
    return ordered.withColumn(
        output_col,
        _prefix_sums(partition_counts, "bigint")[partition_id] + row_index + 1,
    ).drop("_id")


def _materialize_order(sorted_df: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Checkpoint the rows with an `_id`, and return them with the partition id and row index derived from it.

    Every action resamples the range boundaries, so the partitioning must be materialized before it is counted.
    """
    ordered = checkpoint_partitions(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    return (
        ordered,
        F.shiftright("_id", _ROW_BITS).cast("int"),
        F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1),
    )


def with_cumulative_share(df: DataFrame, order_by: Order, amount_col: str) -> DataFrame:
    """Add `position` and `cumulative_share`, the running total of `amount_col` as a fraction of its grand total.

    The offsets reuse the running total from the last row of each partition, so for non-negative amounts the share
    never decreases due to rounding and ends at exactly 1. Null amounts count as zero.
    """

    # A window would reshuffle the sorted partitions. Nested so that it is serialized with the task.
    def add_running_total(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = np.zeros(1)
        for batch in batches:
            running_totals = np.append(
                running_totals[-1], batch[amount_col].fill_null(0).to_numpy()
            ).cumsum()
            yield batch.append_column("_running", pa.array(running_totals[1:]))

    schema = StructType(list(df.schema)).add("_running", "double")
    ordered, partition_id, row_index = _materialize_order(
        sort_balanced(df, order_by).mapInArrow(add_running_total, schema)
    )
    partition_totals = (
        ordered.groupBy(partition_id)
        .agg(F.count("*"), F.max_by("_running", "_id"))
        .collect()
    )
    row_offsets = _prefix_sums(
        {partition: count for partition, count, _ in partition_totals}, "bigint"
    )
    amount_offsets = _prefix_sums(
        {partition: total for partition, _, total in partition_totals}, "double"
    )
    return ordered.withColumns(
        {
            "position": row_offsets[partition_id] + row_index + 1,
            "cumulative_share": F.try_divide(
                amount_offsets[partition_id] + F.col("_running"),
                F.element_at(amount_offsets, -1),
            ),
        }
    ).drop("_id", "_running")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: dict[str, str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add values from the previous row in each group; `columns` maps output names to source columns.

    Cold groups use `lag`. Hot groups are numbered in parallel and self-joined on the row number.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(order_by)
    lag_columns = {name: F.lag(source).over(window) for name, source in columns.items()}
    if not hot:
        return df.withColumns(lag_columns)
    numbered = with_row_number(
        df.filter(hot.contains()), [*keys, order_by], "_position"
    )
    numbered = numbered.withColumn("_group", F.struct(*keys))
    previous_rows = numbered.select(
        "_group",
        (F.col("_position") + 1).alias("_position"),
        *[F.col(source).alias(name) for name, source in columns.items()],
    )
    joined = numbered.join(previous_rows, ["_group", "_position"], "left").drop(
        "_group", "_position"
    )
    return df.filter(~hot.contains()).withColumns(lag_columns).unionByName(joined)


def with_group_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, hot: HotKeys | None = None
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, without ties, and the `group_size`.

    Cold groups use a window, which can spill to disk. Hot groups are numbered in parallel, and the start offset of
    each of these few groups is broadcast back to its rows.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "rank": F.row_number().over(window),
        "group_size": F.count("*").over(unbounded_window),
    }
    if not hot:
        return df.withColumns(rank_columns)
    numbered = with_row_number(
        df.filter(hot.contains()), [*keys, *order_by], "_position"
    )
    numbered = numbered.withColumn("_group", F.struct(*keys))
    group_offsets = numbered.groupBy("_group").agg(
        F.min("_position").alias("_first"), F.count("*").alias("group_size")
    )
    ranked = numbered.join(F.broadcast(group_offsets), "_group").withColumn(
        "rank", F.expr("_position - _first + 1")
    )
    return (
        df.filter(~hot.contains())
        .withColumns(rank_columns)
        .unionByName(ranked.drop("_group", "_position", "_first"))
    )


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the exact `lower_median`, `upper_median` and `group_size` of each group, ignoring nulls.

    Spark's built-in `median` would buffer all of a group's values in the memory of one task.
    """
    return (
        with_group_rank(
            df.select(*keys, value_col).filter(F.col(value_col).isNotNull()),
            keys,
            [value_col],
            hot,
        )
        .filter("rank BETWEEN (group_size + 1) DIV 2 AND group_size DIV 2 + 1")
        .groupBy(*keys, "group_size")
        .agg(
            F.min(value_col).alias("lower_median"),
            F.max(value_col).alias("upper_median"),
        )
    )


def _prefix_sums(partition_totals: dict[int, float], data_type: str) -> Column:
    """Return an array whose element i is the total of the partitions before i. The last element is the grand total."""
    ordered_totals = (
        partition_totals.get(partition, 0)
        for partition in range(max(partition_totals, default=-1) + 1)
    )
    offsets = ", ".join(
        f"'{offset!r}'" for offset in accumulate(ordered_totals, initial=0)
    )
    return F.expr(f"CAST(array({offsets}) AS array<{data_type}>)")

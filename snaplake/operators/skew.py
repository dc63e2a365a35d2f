"""Skew-resistant joins and window aggregates.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the case
when the lookup side is an aggregate, and it never splits a window. These operators detect hot keys from a sample
and handle them separately from the remaining (cold) keys. Sampling only affects partitioning; every row is processed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from snaplake.functions.values import column, quoted
from snaplake.session import num_shuffle_partitions, max_rows_per_task, required_tasks

# A key with fewer rows than this is never worth salting, regardless of its share of the data.
MIN_HOT_ROWS_SETTING = "spark.snaplake.minHotRows"
_MIN_HOT_ROWS = 50_000

# Minimum expected number of sampled rows, both for the smallest possible hot key and for one task's worth of rows.
_SAMPLED_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of `keys`, each mapped to its number of salt buckets.

    A key is hot when it would fill more than half of an average shuffle task, so there are at most twice as
    many hot keys as tasks, regardless of data size. A hash collision only causes a cold key to be treated as hot.
    """

    keys: Sequence[str]
    spread: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.spread)

    def contains(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self._one_of(self.spread))

    def ways(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 for a cold key."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.spread.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = " ".join(
            f"WHEN {self._one_of(hashes)} THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END")

    def split(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the row's values and partition id, so it also separates duplicate rows and, unlike
        a random salt, is deterministic across task retries.
        """
        bucket = F.pmod(
            F.hash(*map(column, rows.columns)).cast("bigint") + F.spark_partition_id(),
            self.ways(),
        )
        return rows.withColumn(
            salt_col, F.when(self.contains(), bucket.cast("int")).otherwise(0)
        )

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self.ways() - 1))
        )

    def _one_of(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({', '.join(f'{h}L' for h in hashes)})"


class KeySample:
    """A shared sample used to estimate the row count and the most frequent values of each of `key_sets`.

    Sampling is lazy, so no Spark job runs unless an estimate is requested.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self.min_hot_rows = int(
            rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))
        )
        self._fraction = min(
            1.0,
            _SAMPLED_PER_HOT_KEY
            / min(self.min_hot_rows, max_rows_per_task(rows.sparkSession)),
        )
        self._rows = rows
        self._hashes = {
            tuple(keys): f"hash_{index}" for index, keys in enumerate(key_sets)
        }
        self._counts: list[Row] = []
        self._has_all_counts = False

    def row_count(self) -> float:
        """Return the estimated row count."""
        counts = self._counts or self._largest(
            2 * num_shuffle_partitions(self._rows.sparkSession)
        )
        return counts[0]["count"] / self._fraction if counts else 0

    def most_rows(self) -> int:
        """Return `row_count` plus three standard errors, so that sampling error does not overload a task."""
        estimate = self.row_count()
        return math.ceil(estimate + 3 * math.sqrt(estimate * (1 / self._fraction - 1)))

    def commonest(self, keys: Sequence[str], top_n: int) -> dict[int, float]:
        """Estimate row counts by key hash, covering all keys above both `min_hot_rows` and 1/`top_n` of the rows."""
        hash_col = self._hashes[tuple(keys)]
        return {
            row[hash_col]: row["count"] / self._fraction
            for row in self._largest(top_n)
            if row[hash_col] is not None
        }

    def _largest(self, limit_per_key_set: int) -> list[Row]:
        """Return the sample size and top key counts, recomputing only if a lower limit truncated the cached result."""
        hash_cols = list(self._hashes.values())
        limit = 1 + limit_per_key_set * len(self._hashes)
        if not self._has_all_counts and len(self._counts) < limit:
            self._counts = (
                self._rows.select(
                    *[
                        F.xxhash64(*keys).alias(name)
                        for keys, name in self._hashes.items()
                    ]
                )
                .sample(self._fraction, seed=0)
                .groupingSets([*[[name] for name in hash_cols], []], *hash_cols)
                .count()
                .filter(
                    F.coalesce(*hash_cols).isNull()
                    | (F.col("count") > self.min_hot_rows * self._fraction)
                )
                .orderBy(F.desc("count"))
                .take(limit)
            )
            self._has_all_counts = len(self._counts) < limit
        return self._counts


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int = 0,
    sample: KeySample | None = None,
) -> HotKeys:
    """Detect hot keys by sampling, unless the whole input is small enough for one task.

    `tasks` is the number of tasks that will process the rows, and defaults to the session's shuffle partition count.
    Pass a `sample` of the same rows to share its scan with another step.
    """
    if _input_bytes(rows) <= _broadcast_limit(rows):
        return HotKeys(keys)
    sample = sample or KeySample(rows, keys)
    max_hot_keys = 2 * (tasks or num_shuffle_partitions(rows.sparkSession))
    key_counts = sample.commonest(keys, max_hot_keys)
    hot_threshold = max(sample.row_count() / max_hot_keys, sample.min_hot_rows)
    bucket_counts = {
        key_hash: 2 ** math.ceil(math.log2(count / hot_threshold))
        for key_hash, count in key_counts.items()
        if count > hot_threshold
    }
    return HotKeys(keys, bucket_counts)


def estimate_join_tasks(
    rows: DataFrame, lookup: DataFrame | None = None, sample: KeySample | None = None
) -> int:
    """Estimate how many join tasks keep each task's sort of `rows` bounded, or return 0 to let Spark decide.

    Spark uses at most the session's shuffle partition count, and coalesces partitions by compressed size, down to
    one per core. A non-zero result is never below that count, so no task gets more of the lookup than it would by
    default. The rows are counted unless a `sample` is provided.
    """
    if _input_bytes(rows) <= _broadcast_limit(rows) or (
        lookup is not None and _is_auto_broadcast(lookup)
    ):
        return 0
    tasks = required_tasks(rows, sample.most_rows() if sample else None)
    shuffle_partitions = num_shuffle_partitions(rows.sparkSession)
    return (
        max(tasks, shuffle_partitions)
        if tasks
        > min(shuffle_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        else 0
    )


def repartition_by_keys(tasks: int, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by `keys` into `tasks` partitions for a later join or aggregation. No-op if `tasks` is 0."""
    return rows.repartition(tasks, *map(column, keys)) if tasks else rows


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    grouped: bool = False,
    tasks: int = 0,
    sample: KeySample | None = None,
) -> DataFrame:
    """Equi-join `rows` to `lookup` (inner, left, semi or anti), salting the hot keys of `rows`.

    A lookup within Spark's broadcast threshold is broadcast and needs no salt. Otherwise each hot key is split into
    salt buckets, and its lookup rows are replicated to every bucket. Pass `hot` to reuse keys detected earlier, or
    detected in a cheaper upstream DataFrame.

    A lookup that has just been `grouped` by the join keys is already partitioned for the join, and salting would
    reshuffle all of it. Its cold keys are therefore joined in place and its hot keys separately, at the cost of a
    second scan of both sides.

    `tasks`, from `estimate_join_tasks`, is the join's partition count; a `grouped` lookup should use the same count.
    Pass the `sample` given to `estimate_join_tasks` to detect the hot keys without another scan.
    """

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return repartition_by_keys(tasks, left, on).join(
            repartition_by_keys(tasks, right, on), list(on), how
        )

    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if hot is None and not _is_auto_broadcast(lookup):
        hot = find_hot_keys(rows, keys, tasks, sample)
    if not hot:
        return repartition_and_join(rows, lookup, keys)
    if grouped:
        hot_joined = salted_join(
            rows.filter(hot.contains()),
            lookup.filter(hot.contains()),
            keys,
            how,
            hot,
            tasks=tasks,
        )
        return repartition_and_join(
            rows.filter(~hot.contains()), lookup, keys
        ).unionByName(hot_joined)
    return repartition_and_join(
        hot.split(rows, "_salt"), hot.copy(lookup, "_salt"), [*keys, "_salt"]
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ancestors: tuple[DataFrame, DataFrame] | None = None,
    exploded: bool = False,
    left_sample: KeySample | None = None,
) -> DataFrame:
    """Inner equi-join two DataFrames that may both be skewed. A key that is hot on both sides gets both salts.

    Pass `ancestors` to detect the hot keys in upstream DataFrames that are cheaper to compute than the join inputs.
    `exploded` inputs are never broadcast, because Spark's size estimate ignores the rows that an explode adds.
    Pass a `left_sample` shared with another step to detect the hot keys of `left` without an extra scan.
    """
    if exploded:
        left = left.hint("merge")
    elif _is_auto_broadcast(left) or _is_auto_broadcast(right):
        return left.join(right, list(keys))
    left_source, right_source = ancestors or (left, right)
    left_hot = find_hot_keys(left_source, keys, sample=left_sample)
    right_hot = find_hot_keys(right_source, keys)
    salt_cols = []
    if left_hot:
        left = left_hot.split(left, "_left_salt")
        right = left_hot.copy(right, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot:
        left = right_hot.copy(left, "_right_salt")
        right = right_hot.split(right, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the given group-level aggregates to every row. Null is treated as a regular key value.

    Cold groups use a window. Rows in hot groups are not shuffled: their aggregates, one row for each of the few
    hot keys, are broadcast back to them.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    window_columns = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    if not hot:
        return rows.withColumns(window_columns)
    hot_rows = rows.filter(hot.contains()).withColumn("_group", F.struct(*keys))
    hot_totals = hot_rows.groupBy("_group").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    hot_joined = hot_rows.join(F.broadcast(hot_totals), "_group").drop("_group")
    return (
        rows.filter(~hot.contains()).withColumns(window_columns).unionByName(hot_joined)
    )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`, optimized for mostly unique rows. Nulls compare equal.

    A plain `groupBy` would partially aggregate each scan task's rows in a hash table, with no benefit. Instead, rows
    are shuffled directly to a number of tasks based on the row count. Only hot rows are aggregated map-side.
    """
    keys = list(map(column, rows.columns))
    hot = find_hot_keys(rows, rows.columns)
    tasks = max(required_tasks(rows), rows.sparkSession.sparkContext.defaultParallelism)
    cold_counts = (
        (rows.filter(~hot.contains()) if hot else rows)
        .repartition(tasks, *keys)
        .groupBy(*keys)
        .count()
    )
    return (
        cold_counts.unionByName(rows.filter(hot.contains()).groupBy(*keys).count())
        if hot
        else cold_counts
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the measured size against the session's broadcast threshold, for when Spark's estimate is unreliable."""
    size_in_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_in_bytes or 0) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if auto-broadcast is disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_auto_broadcast(rows: DataFrame) -> bool:
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _broadcast_limit(rows)


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's inputs. Unlike the plan's own estimate, this is not inflated by joins."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )

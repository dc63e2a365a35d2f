"""Process rows in any number of buckets, each of which fits in memory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from snaplake.llm.batches import Batches, release_memory
from snaplake.session import num_shuffle_partitions

# Spark tracks every shuffle partition for every map task, so the partition count must stay bounded as data grows.
_MOST_TASKS = 20_000


def map_buckets(
    df: DataFrame, buckets: int, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `work` to the rows of each bucket. The `bucket` column takes `buckets` consecutive values.

    Buckets are assigned to partitions round-robin, which unlike hash partitioning leaves no task idle. A task with
    several buckets processes them sequentially.
    """
    num_partitions = min(
        buckets, max(num_shuffle_partitions(df.sparkSession), _MOST_TASKS)
    )
    partitioned_df = df.repartitionById(num_partitions, "bucket")
    sorted_df = (
        partitioned_df.sortWithinPartitions("bucket")
        if num_partitions < buckets
        else partitioned_df
    )
    return sorted_df.mapInArrow(partial(_apply_per_bucket, work=work), schema)


def _apply_per_bucket(batches: Batches, work: Callable[[Batches], Batches]) -> Batches:
    for _, bucket_batches in groupby(
        _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
    ):
        yield from work(bucket_batches)
        release_memory()


def _split_batches_by_bucket(batches: Batches) -> Batches:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["bucket"].to_numpy(), prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)

"""Spark session utilities: configuration, checkpointing, concurrent jobs and small literal DataFrames."""

from __future__ import annotations

import json
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem, unique_name

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Target rows per task for sorts and aggregations, where size on disk is a poor predictor of size in memory.
TASK_ROWS_SETTING = "spark.snaplake.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_REQUESTS_PER_THREAD, _MOST_THREADS = 16, 32

# Each open file buffers one row group, so a write task's memory is bounded by max open files times row group size.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 16
_ROW_GROUP_BYTES = 32 * 1024**2

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "snaplake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. No job requires these settings to run."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to all executors.

    It must be configured on a cluster. Only local mode, where all tasks share a disk, falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snaplake-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/snaplake-{unique_name()}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder under the shared folder and delete it when the block exits."""
    fs = FileSystem(spark, shared_folder(spark))
    with fs.new_folder(f"{fs.root}/snaplake-") as folder:
        yield folder
    fs.discard(folder)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder, where it survives executor loss until the application exits.

    Parquet gives downstream plans accurate size statistics and column pruning. A native checkpoint would inherit the
    upstream plan's size estimate, which every join multiplies.
    """
    fs = FileSystem(df.sparkSession, shared_folder(df.sparkSession))
    with fs.new_folder(f"{fs.root}/snaplake-") as folder:
        checkpointed_df = write_and_read_back(df, folder)
    fs.discard_at_exit(folder)
    return checkpointed_df


def write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a Parquet writer that keeps one file open per partition, avoiding Spark's default per-task sort.

    A task that exceeds the open file limit falls back to sorting its remaining rows. The limit is set only if the
    session has none, and is never reset, because that would break a write already planned by another thread.
    """
    if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
        df.sparkSession.conf.set(_OPEN_FILES_SETTING, _MOST_OPEN_FILES)
    return (
        df.write.partitionBy(*columns)
        .options(**NO_SUCCESS_MARKER_OPTIONS)
        .option("parquet.block.size", _ROW_GROUP_BYTES)
    )


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint_to_parquet`, but preserve partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task should hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def required_tasks(df: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks needed for each partition to fit in memory. Counts `df` if `row_count` is omitted."""
    return max(
        1,
        math.ceil(
            (df.count() if row_count is None else row_count)
            / max_rows_per_task(df.sparkSession)
        ),
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions used for a large shuffle."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one scan task reads from splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `work` to each item in a thread pool so that the Spark jobs it submits run concurrently.

    Results are returned in input order. Exceptions propagate once all submitted work has finished.
    """
    items = list(items)
    if max_workers == 1 or len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def parallel_map_io(
    request: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Like `parallel_map`, but for small I/O-bound storage requests that do not submit Spark jobs."""
    if len(items) < 2 * _REQUESTS_PER_THREAD:
        return [request(item) for item in items]
    with ThreadPoolExecutor(
        min(len(items) // _REQUESTS_PER_THREAD, _MOST_THREADS)
    ) as pool:
        return list(pool.map(request, items))


@contextmanager
def meanwhile(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Callable[[], Result]]:
    """Run `work` in a background thread and yield a function that waits for its result or raises its exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield future.result
        future.result()


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame, such as a list of dates, from rows embedded in the query plan as a literal.

    Unlike `createDataFrame`, this starts no Python worker, and the optimizer knows that the result is small.
    """
    rows_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema_ddl}>>"))
    )

"""Test helpers for building small tables and comparing DataFrames with expected rows or SQL results."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.duckdb_sql import find_sql
from snaplake.lake.layers import LAKE, SERVING, VIEWS, Lake
from snaplake.operators.skew import MIN_HOT_ROWS_SETTING
from snaplake.schemas import BILLS, MISSING_MARKER, SLOTS, SOURCES, Source
from snaplake.sources.files import FileSystem

DAY_1 = date(2024, 1, 30)
DAY_2 = date(2024, 1, 31)
DAY_3 = date(2024, 2, 1)

ARROW_SCHEMAS = {
    **{source.name: to_arrow_schema(source.history_schema) for source in SOURCES},
    "landing_files": pa.schema(
        {
            "file_id": pa.int64(),
            "source": pa.string(),
            "ingest_date": pa.date32(),
            "arrived_at": pa.timestamp("us"),
            "header": pa.string(),
        }
    ),
    "landing_lines": pa.schema(
        {"line_id": pa.int64(), "file_id": pa.int64(), "line": pa.string()}
    ),
}

# Force small tables through the large-data code paths: disable broadcast joins and lower the hot key threshold.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(day: date, hour: int = 4) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


def quote(assembly: str | None, day: date = DAY_1, **values: object) -> dict:
    defaults = {
        "supplier": "S-1",
        "quote_date": datetime(2023, 1, 1),
        "quantity": 1,
        "cost": 1.0,
    }
    return {
        "tube_assembly_id": assembly,
        **defaults,
        "ingest_date": day,
        "loaded_at": at(day),
        **values,
    }


def make_bill(
    assembly: str | None, *slots: tuple[str | None, str | None], day: date = DAY_1
) -> dict:
    row = {"tube_assembly_id": assembly, "ingest_date": day, "loaded_at": at(day)}
    for slot, (component_id, quantity) in zip(
        SLOTS, [*slots, *[(MISSING_MARKER, MISSING_MARKER)] * len(SLOTS)]
    ):
        row |= {f"component_id_{slot}": component_id, f"quantity_{slot}": quantity}
    return row


def make_component(
    component_id: str | None, day: date = DAY_1, **values: object
) -> dict:
    return {
        "component_id": component_id,
        "ingest_date": day,
        "loaded_at": at(day),
        **values,
    }


def write_part_file(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Append the rows as one Parquet part file to a table of the archive in `folder`."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), path)


def write_archive(folder: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        for part in range(parts):
            write_part_file(folder, table, tables.get(table, [])[part::parts])
    return str(folder)


def write_landing_file(root: Path, day: date, name: str, *lines: str) -> Path:
    """Write a CSV file to the landing folder for `day`."""
    path = root / "landing" / str(day) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def read_all_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def clear_catalog(spark: SparkSession, lake: Lake) -> None:
    """Drop the lake's catalog entries but keep its files, simulating a new application without a metastore."""
    for layer in (LAKE, VIEWS, SERVING):
        for object_type in ("VIEW", "TABLE"):
            for namespace, name, _ in spark.sql(
                f"SHOW {object_type}S IN {lake.name}_{layer}"
            ).collect():
                spark.sql(f"DROP {object_type} {namespace}.{name}")


@contextmanager
def file_operations() -> Iterator[list[tuple[str, str]]]:
    """Record the method name and path of every list, read, write and rename made through `FileSystem` in the block."""
    calls = []

    def make_spy(name: str) -> Callable:
        original = getattr(FileSystem, name)
        return lambda fs, path, *args: calls.append((name, path)) or original(
            fs, path, *args
        )

    with patch.multiple(
        FileSystem,
        **{
            name: make_spy(name)
            for name in ("names", "read_text", "write_text", "move")
        },
    ):
        yield calls


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read from files so far by the local session, including its tasks."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@contextmanager
def spark_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log for the block. The yielded list is populated only after the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def get_task_metrics(events: Iterable[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(events: Iterable[dict]) -> int:
    return sum(
        task["Input Metrics"]["Records Read"] for task in get_task_metrics(events)
    )


def get_max_buffered_rows(events: Iterable[dict]) -> int:
    """Return the maximum number of rows read by any task that sorted or aggregated in memory."""
    buffering_tasks = [
        task for task in get_task_metrics(events) if task["Peak Execution Memory"]
    ]
    read_metrics = [
        (task["Input Metrics"], task["Shuffle Read Metrics"])
        for task in buffering_tasks
    ]
    return max(
        (
            scan["Records Read"] + shuffle["Total Records Read"]
            for scan, shuffle in read_metrics
        ),
        default=0,
    )


def simulate_storage_cleanup(patterns: Iterable[str]) -> None:
    """Delete the files matching the glob patterns, as storage cleanup would."""
    for pattern in map(local_path, patterns):
        for path in pattern.parent.glob(pattern.name):
            path.unlink()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Selects all columns so the optimizer prunes no step."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null and extra keys are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_executor_failure(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails on the executors when evaluated."""
    return df.where(F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in ARROW_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_records(folder: str, sql: str) -> list[dict]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def query_current_records(folder: str, source: Source) -> list[dict]:
    return query_records(
        folder, f"FROM {source.name} QUALIFY ingest_date = max(ingest_date) OVER ()"
    )


def get_components_by_assembly(folder: str) -> dict[str, set[str]]:
    """Map each assembly to the component ids in its current bills of materials."""
    components = defaultdict(set)
    for row in query_current_records(folder, BILLS):
        if row["tube_assembly_id"] is not None:
            components[row["tube_assembly_id"]] |= {
                row[f"component_id_{slot}"] for slot in SLOTS
            } - {None, MISSING_MARKER}
    return dict(components)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows, including duplicates, ignoring row order and float rounding."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (collect_records(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nexpected {expected_row}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, folder: str, name: str, sql: str | None = None
) -> None:
    """Assert that `df` has the same columns, types and rows as the named query (or `sql`) run on the archive in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql or find_sql(name)).to_arrow_table()
    assert df.columns == expected.column_names
    assert [_kind(field.type) for field in to_arrow_schema(df.schema)] == [
        _kind(t) for t in expected.schema.types
    ]
    assert_rows_equal(df, expected.to_pylist())


def _kind(data_type: pa.DataType) -> object:
    if pa.types.is_struct(data_type):
        return [(field.name, _kind(field.type)) for field in data_type]
    return (
        ("list", _kind(data_type.value_type))
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    return f"{value + 0:.6e}" if isinstance(value, float) else repr(value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

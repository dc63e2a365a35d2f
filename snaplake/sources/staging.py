"""Convert CSV extracts to Parquet, in `<root>/staging/carga/<source>` or `carga_<ddMMyyyy>/<source>`."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.days import load_folder_day, load_folder_name
from snaplake.functions.parsing import TYPE_NAMES
from snaplake.operators.profiling import profile_columns
from snaplake.operators.reshape import union_all
from snaplake.schemas import Source
from snaplake.session import literal_dataframe, parallel_map
from snaplake.sources.audits import Audit, Tolerance
from snaplake.sources.extracts import (
    Extract,
    first_landing_day,
    require_extracts,
    write_parquet,
)
from snaplake.sources.files import (
    SUCCESS_MARKER,
    FileSystem,
    base_name,
    parent_path,
    unique_name,
)

STAGING_DIR = "staging"
DATA_FILE_PATTERN = "*.parquet"

_EXTRACTS_FILE = "_extracts.json"
_AUDITS_FILE = "_audits.json"

STAGED_PROFILE_SCHEMA = (
    "source string, position int, column_name string, data_type string, "
    "row_count bigint, null_count bigint, distinct_count bigint"
)


@dataclass(frozen=True)
class StagedLoad:
    """A staged directory with its data `files`, its source `extracts` (if known) and its completion time."""

    folder: str
    files: list[str]
    extracts: list[str]
    finished_at: datetime | None

    @classmethod
    def at(cls, fs: FileSystem, folder: str) -> StagedLoad:
        folder = fs.qualified(folder)
        if _is_partially_staged(fs, folder):
            raise ValueError(f"the conversion into {folder} has not finished")
        return cls(
            folder,
            [
                f"{folder}/{name}"
                for name in fs.names(folder)
                if fnmatch(name, DATA_FILE_PATTERN)
            ],
            fs.read_json(f"{folder}/{_EXTRACTS_FILE}", []),
            (
                fs.modified_at(f"{folder}/{SUCCESS_MARKER}")
                if is_complete(fs, folder)
                else None
            ),
        )


def get_staging_path(root: str, source: str, day: date | None = None) -> str:
    return f"{root}/{STAGING_DIR}/{load_folder_name(day)}/{source}"


def list_staged_days(fs: FileSystem) -> list[date]:
    return sorted(
        filter(None, map(load_folder_day, fs.names(f"{fs.root}/{STAGING_DIR}")))
    )


def list_completed_loads(
    fs: FileSystem, folder: str, known_fingerprints: Collection[str] = ()
) -> list[StagedLoad]:
    """Recursively list the completed loads in `folder` and its subdirectories.

    A directory whose data files match one of the `known_fingerprints` is skipped, at the cost of one listing.
    """
    paths = [f"{folder}/{name}" for name in fs.names(folder)]
    data_files = {path for path in paths if fnmatch(base_name(path), DATA_FILE_PATTERN)}
    is_new = compute_fingerprint(
        fs, data_files
    ) not in known_fingerprints and is_complete(fs, folder)
    subfolders = [
        path for path in paths if path not in data_files and fs.is_folder(path)
    ]
    top_level_loads = [StagedLoad.at(fs, folder)] if is_new else []
    return top_level_loads + [
        load
        for path in subfolders
        for load in list_completed_loads(fs, path, known_fingerprints)
    ]


def read_audits(fs: FileSystem, staged_load: StagedLoad) -> list[Audit]:
    """Read the data loss audit of each extract in a load. Directories written by other tools have no audits."""
    return [
        Audit(**counts)
        for counts in fs.read_json(f"{staged_load.folder}/{_AUDITS_FILE}", [])
    ]


def compute_fingerprint(fs: FileSystem, paths: Iterable[str]) -> str:
    """Return a short hash that identifies this set of file paths."""
    return hashlib.sha256(
        "\n".join(sorted(get_file_key(fs, path) for path in paths)).encode()
    ).hexdigest()[:20]


def get_file_key(fs: FileSystem, path: str) -> str:
    """Return the key used to track a file. Paths under the root are made relative, so that the root can be moved."""
    return path.removeprefix(f"{fs.root}/")


def convert_extract(
    spark: SparkSession, root: str, source: str, schema: StructType | None = None
) -> str:
    """Convert a source's earliest extract into the undated staging directory and return its path.

    Other extracts from the same day are included. Unless `schema` is given, column types are inferred across all of
    them. Raises `FileExistsError`, changing nothing, if the directory exists.
    """
    fs = FileSystem(spark, root)
    day = first_landing_day(fs, source)
    if day is None:
        raise FileNotFoundError(f"no extract of {source} has landed under {root}")
    return stage_extracts(
        spark,
        fs,
        require_extracts(fs, source, day),
        schema,
        get_staging_path(fs.root, source),
    )


def stage_day(
    spark: SparkSession,
    root: str,
    source: Source,
    day: date,
    tolerance: Tolerance = Tolerance(),
) -> str:
    """Stage a source's extracts for one day using its declared schema, and return that day's staging directory.

    Raises `FileExistsError`, changing nothing, if the directory exists. Other days' directories are not modified.
    """
    fs = FileSystem(spark, root)
    folder = get_staging_path(fs.root, source.name, day)
    return stage_extracts(
        spark,
        fs,
        require_extracts(fs, source.name, day),
        source.schema,
        folder,
        tolerance,
    )


def stage_extracts(
    spark: SparkSession,
    fs: FileSystem,
    paths: list[str],
    schema: StructType | None,
    folder: str,
    tolerance: Tolerance = Tolerance(),
) -> str:
    """Convert extracts into a new directory, record their lineage and audits, and write the success marker last.

    Partial output from an earlier attempt is quarantined. Raises `CorruptExtractError` if an extract's data loss
    exceeds `tolerance`. The directory is then kept for inspection, with no success marker, so it is never loaded.
    """
    if _is_partially_staged(fs, folder):
        quarantine_if_incomplete(fs, folder)
    extracts = [Extract(spark, fs, path) for path in paths]
    fs.claim(folder, _EXTRACTS_FILE, [get_file_key(fs, path) for path in paths])
    audits = write_parquet(extracts, schema, folder)
    fs.write_json(f"{folder}/{_AUDITS_FILE}", list(map(asdict, audits)))
    for audit in audits:
        tolerance.check(audit)
    fs.write_text(f"{folder}/{SUCCESS_MARKER}", "")
    return folder


def _is_partially_staged(fs: FileSystem, folder: str) -> bool:
    return fs.exists(f"{folder}/{_EXTRACTS_FILE}") and not is_complete(fs, folder)


def is_complete(fs: FileSystem, folder: str) -> bool:
    """Return whether the directory has a success marker, meaning that the job that wrote it finished."""
    return fs.exists(f"{folder}/{SUCCESS_MARKER}")


def quarantine_if_incomplete(fs: FileSystem, folder: str) -> None:
    """Rename a partially written directory (e.g. from another tool), freeing its path and keeping it for inspection."""
    if fs.exists(folder) and not is_complete(fs, folder):
        fs.move(
            folder,
            f"{parent_path(folder)}/_unfinished-{base_name(folder)}-{unique_name()}",
        )


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet files of one staged load using their stored schema."""
    return spark.read.parquet(folder, pathGlobFilter=DATA_FILE_PATTERN)


def read_staged_days(spark: SparkSession, root: str, source: Source) -> DataFrame:
    """Read a source's staged rows for all days, adding the load directory's name as `load_folder`."""
    fs = FileSystem(spark, root)
    folders = [
        get_staging_path(fs.root, source.name, day) for day in list_staged_days(fs)
    ]
    paths = [
        path
        for folder in folders
        for load in list_completed_loads(fs, folder)
        for path in load.files
    ]
    staged_df = spark.read.schema(source.schema).parquet(*paths)
    load_folder = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{STAGING_DIR}/", -1), "/", 1
    )
    return staged_df.select(load_folder.alias("load_folder"), "*")


def profile_staged(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Return one row per directory and column, with the stored data type and the row, null and distinct counts."""

    def profile_folder(folder: str) -> DataFrame:
        staged_df = read_staged(spark, folder)
        columns_df = literal_dataframe(
            spark,
            (
                {
                    "index": index,
                    "source": base_name(folder),
                    "position": index + 1,
                    "column_name": field.metadata.get("header", field.name),
                    "data_type": TYPE_NAMES.get(
                        field.dataType, field.dataType.simpleString()
                    ),
                }
                for index, field in enumerate(staged_df.schema)
            ),
            "index int, source string, position int, column_name string, data_type string",
        )
        counts_df = profile_columns(staged_df).select(
            "index", "row_count", "null_count", "distinct_count"
        )
        return counts_df.join(F.broadcast(columns_df), "index").drop("index")

    return union_all(
        [
            literal_dataframe(spark, [], STAGED_PROFILE_SCHEMA),
            *parallel_map(spark, profile_folder, folders),
        ]
    )

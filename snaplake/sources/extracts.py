"""Discovery and parsing of the raw CSV extracts delivered to `<root>/landing/<yyyy-MM-dd>/<source>.csv`."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplake.functions.parsing import (
    parse_csv_fields,
    fitting_types,
    is_blank,
    narrowest_type,
    parse_as,
    split_fields,
)
from snaplake.operators.reshape import union_all
from snaplake.session import parallel_map_io, max_split_bytes
from snaplake.sources.audits import Audit
from snaplake.sources.files import SUCCESS_MARKER, NO_SUCCESS_MARKER_OPTIONS, FileSystem

LANDING = "landing"

# Marker file written first when an extract is exported from a lake.
EXPORT_FILE = "_export.json"

# Extensions of unsplittable compression codecs, and their approximate compression ratio for CSV.
_UNSPLITTABLE = r"\.(gz|zst|zstd|deflate|lz4|snappy)$"
_SHRINKAGE = 5
# Number of consecutive lines sent to the same task, which keeps similar rows together for Parquet encoding.
_LINES_PER_BLOCK = 1024


def list_landing_days(files: FileSystem) -> list[date]:
    """Return the days that have a landing folder, oldest first."""
    names = files.names(f"{files.root}/{LANDING}")
    return [
        date.fromisoformat(name)
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def find_extracts(files: FileSystem, source: str, day: date) -> list[str]:
    """Return a source's extract paths for a day: `<source>.csv` and any `<source>.<tag>.csv`, optionally compressed."""
    folder = f"{files.root}/{LANDING}/{day}"
    pattern = re.compile(rf"{re.escape(source)}(\.[^.]+)?\.csv(\.gz|\.bz2|\.zst)?")
    names = [name for name in files.names(folder) if pattern.fullmatch(name)]
    return [
        f"{folder}/{name}" for name in sorted(names, key=lambda name: (len(name), name))
    ]


def first_landing_day(files: FileSystem, source: str) -> date | None:
    return next(
        (day for day in list_landing_days(files) if find_extracts(files, source, day)),
        None,
    )


class Extract:
    """A CSV file with a header, or a folder of part files that all start with the same header.

    Fields are read as untrimmed strings and resolved by exact header name rather than position, so reordered columns
    are read correctly. For duplicate names, the first occurrence is used. Lines containing only spaces are skipped,
    empty and missing fields become null, extra fields are dropped, and `NA` is treated as an ordinary string.

    The constructor reads the first line of each part file without starting a Spark job. A scan cannot identify the
    first line of a file, so it filters out and counts every line equal to the header. Matches beyond one per file are
    data rows, which can be reconstructed from the header.

    A gzip or Zstandard file must be decompressed by a single task. If the file is large, its lines are repartitioned
    to parallelize the much more expensive parsing and writing. Other files are not shuffled.
    """

    def __init__(self, spark: SparkSession, files: FileSystem, path: str) -> None:
        if files.is_folder(path) and is_unfinished_export(files, path):
            raise ValueError(f"the export to {path} has not finished")
        lines_df = spark.read.text(path)
        part_paths = list(map(unquote, lines_df.inputFiles()))
        unsplittable_paths = [
            part_path for part_path in part_paths if re.search(_UNSPLITTABLE, part_path)
        ]
        self._lines = _repartition_unsplittable(
            lines_df, parallel_map_io(files.size, unsplittable_paths)
        )
        header_lines = list(filter(None, parallel_map_io(files.first_line, part_paths)))
        if not header_lines:
            raise ValueError(f"{path} has no header line")
        if len(set(header_lines)) > 1:
            raise ValueError(
                f"the parts of {path} do not all start with the same header"
            )
        self.path = path
        self.header = split_fields(header_lines[0].decode(errors="replace"))
        self._parts = len(header_lines)
        self._header_line = F.lit(header_lines[0]).cast("string")
        self._like_header = F.col("value") == self._header_line

    def infer_schema(self) -> StructType:
        """Infer the schema of this extract alone. See `infer_common_schema`."""
        return infer_common_schema([self])

    def fitting_types(self) -> DataFrame:
        """Return the `types` compatible with the values at each header position `pos`, in up to two rows each."""
        fields_df = _with_fields(self._lines).select(
            self._like_header.alias("like_header"), F.posexplode("fields")
        )
        return (
            fields_df.filter(F.col("pos") < len(self.header))
            .groupBy("pos", "like_header")
            .agg(
                F.count("*").alias("lines"),
                fitting_types(F.nullif("col", F.lit(""))).alias("types"),
            )
            .filter(f"NOT like_header OR lines > {self._parts}")
            .select("pos", "types")
        )

    def scan(self, schema: StructType, observation: Observation) -> DataFrame:
        """Parse all lines that differ from the header. Values that fail to cast become null and their rows are kept."""
        return self._typed(self._lines, self._like_header, schema, observation)

    def left_out(
        self,
        schema: StructType,
        scan_observation: Observation,
        observation: Observation,
    ) -> DataFrame | None:
        """Reconstruct the data rows that a completed `scan` dropped as headers, or return None if there were none."""
        num_dropped_rows = scan_observation.get["like_header"] - self._parts
        if num_dropped_rows < 0:
            raise ValueError(f"{self.path} has changed while it was being read")
        if not num_dropped_rows:
            return None
        lines_df = self._lines.sparkSession.range(num_dropped_rows).select(
            self._header_line.alias("value")
        )
        return self._typed(lines_df, F.lit(False), schema, observation)

    def audit(self, schema: StructType, observations: Sequence[Observation]) -> Audit:
        """Build an `Audit` from the observed metrics of a completed `scan` and any rows recovered by `left_out`."""
        counts = sum(
            (Counter(observation.get) for observation in observations), Counter()
        )
        expected_columns = [_header_name(field) for field in schema]
        return Audit(
            self.path,
            *(counts[name] for name in ("kept", "damaged", "short", "long")),
            misfits={
                field.name: count
                for index, field in enumerate(schema)
                if (count := counts[f"unfit_{index}"])
            },
            missing_columns=[
                name for name in expected_columns if name not in self.header
            ],
            ignored_columns=[
                name
                for name in dict.fromkeys(self.header)
                if name not in expected_columns
            ],
        )

    def _typed(
        self,
        lines_df: DataFrame,
        matches_header: Column,
        schema: StructType,
        observation: Observation,
    ) -> DataFrame:
        """Parse lines into `schema` and record error counts in `observation`.

        Columns are named by index until the final select, since a header may contain arbitrary names.
        """
        raw_values = [self._text(_header_name(field)) for field in schema]
        non_string_indices = [
            index
            for index, field in enumerate(schema)
            if field.dataType != StringType()
        ]
        parsed_df = _with_fields(lines_df).select(
            matches_header.alias("like_header"),
            F.expr(f"size(fields) - {len(self.header)} AS surplus"),
            *[
                parse_as(raw_values[index], field.dataType).alias(f"value_{index}")
                for index, field in enumerate(schema)
            ],
            *[
                raw_values[index].isNotNull().alias(f"given_{index}")
                for index in non_string_indices
            ],
        )
        error_conditions = {"short": "surplus < 0", "long": "surplus > 0"}
        error_conditions |= {
            f"unfit_{index}": f"given_{index} AND value_{index} IS NULL"
            for index in non_string_indices
        }
        conditions = error_conditions | {
            "damaged": f"greatest({', '.join(error_conditions.values())})",
            "kept": "true",
        }
        metrics = [
            F.expr(f"count_if(NOT like_header AND {condition}) AS {name}")
            for name, condition in conditions.items()
        ]
        data_df = parsed_df.observe(
            observation, F.expr("count_if(like_header) AS like_header"), *metrics
        ).filter("NOT like_header")
        return data_df.select(
            *[
                F.col(f"value_{index}").alias(
                    field.name, metadata=field.metadata or None
                )
                for index, field in enumerate(schema)
            ]
        )

    def _text(self, name: str) -> Column:
        return F.expr(
            f"nullif(get(fields, {self.header.index(name)}), '')"
            if name in self.header
            else "string(NULL)"
        )


def is_unfinished_export(files: FileSystem, path: str) -> bool:
    return files.exists(f"{path}/{EXPORT_FILE}") and not files.exists(
        f"{path}/{SUCCESS_MARKER}"
    )


def require_extracts(files: FileSystem, source: str, day: date) -> list[str]:
    paths = find_extracts(files, source, day)
    if not paths:
        raise FileNotFoundError(
            f"no extract of {source} for {day} has landed under {files.root}"
        )
    return paths


def infer_common_schema(extracts: Sequence[Extract]) -> StructType:
    """Infer a merged schema in one scan, giving each column the narrowest type that fits its values in all extracts.

    Columns are ordered by first appearance. Since column names may be sanitized, each field's metadata records the
    original name under `header`.
    """
    types_df = union_all(
        extract.fitting_types().withColumn("extract", F.lit(index))
        for index, extract in enumerate(extracts)
    )
    candidate_types = defaultdict(list)
    for position, types, extract_index in types_df.collect():
        header = extracts[extract_index].header
        if header.index(header[position]) == position:
            candidate_types[header[position]].append(types)
    headers = list(
        dict.fromkeys(name for extract in extracts for name in extract.header)
    )
    return StructType(
        [
            StructField(
                name,
                narrowest_type(candidate_types[header]),
                metadata={"header": header},
            )
            for header, name in zip(headers, _sanitize_column_names(headers))
        ]
    )


def write_parquet(
    extracts: Sequence[Extract], schema: StructType | None, folder: str
) -> list[Audit]:
    """Append all extracts to a Parquet folder in one scan, or two if the schema must be inferred.

    Returns an `Audit` of the data lost in converting each extract.
    """
    schema = infer_common_schema(extracts) if schema is None else schema

    def write(dfs: list[DataFrame]) -> None:
        union_all(dfs).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            folder, mode="append"
        )

    observations_by_extract = {extract: [Observation()] for extract in extracts}
    write(
        [
            extract.scan(schema, *observations)
            for extract, observations in observations_by_extract.items()
        ]
    )
    recovered_dfs = []
    for extract, observations in observations_by_extract.items():
        if (
            recovered_df := extract.left_out(
                schema, *observations, observation := Observation()
            )
        ) is not None:
            recovered_dfs.append(recovered_df)
            observations.append(observation)
    if recovered_dfs:
        write(recovered_dfs)
    return [
        extract.audit(schema, observations)
        for extract, observations in observations_by_extract.items()
    ]


def _header_name(field: StructField) -> str:
    return field.metadata.get("header", field.name)


def _repartition_unsplittable(
    lines_df: DataFrame, unsplittable_sizes: Sequence[int]
) -> DataFrame:
    """Repartition the lines of unsplittable files that are too large for one task, leaving other files unshuffled."""
    max_bytes = max_split_bytes(lines_df.sparkSession)
    oversized_bytes = sum(
        size for size in unsplittable_sizes if size * _SHRINKAGE > max_bytes
    )
    if not oversized_bytes:
        return lines_df
    # Filters on file name and size are pushed down to the file listing, so each file is still read only once.
    is_oversized = F.col("_metadata.file_name").rlike(_UNSPLITTABLE) & (
        F.col("_metadata.file_size") * _SHRINKAGE > max_bytes
    )
    num_partitions = math.ceil(oversized_bytes * _SHRINKAGE / max_bytes)
    # Lines are always read in the same order, so this round-robin assignment is deterministic across task retries.
    partition_id = F.expr(
        f"int((monotonically_increasing_id() div {_LINES_PER_BLOCK}) % {num_partitions})"
    )
    repartitioned_df = (
        lines_df.filter(is_oversized)
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return (
        lines_df.filter(~is_oversized)
        .select("value")
        .union(repartitioned_df.select("value"))
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Explode a single-element array to parse each line once; a plain column would be re-evaluated for every field.
    return lines_df.filter(~is_blank(F.col("value"))).withColumn(
        "fields", F.explode(F.array(parse_csv_fields(F.col("value"))))
    )


def _sanitize_column_names(header: list[str]) -> list[str]:
    """Return column names that are non-empty and case-insensitively unique, as Spark requires."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        while not name or name.lower() in (existing.lower() for existing in names):
            name = f"{name}_{position}"
        names.append(name)
    return names

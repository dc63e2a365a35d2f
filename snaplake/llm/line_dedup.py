"""Line-level deduplication across documents, using an LSM-style index of line hashes.

Each line is normalised by trimming ASCII whitespace and lowercasing A-Z, then compared by its 128-bit hash.
`LineIndex` stores the document frequency of each hash in sorted runs. A run is a table bucketed and sorted by hash,
so a sort-merge join with it shuffles only the other side. Each new batch is aggregated, anti-joined with the hashes
that already meet the threshold in some run, and written as a new run on the lowest level. A full level is compacted
into a single run on the next level, so each entry is rewritten a logarithmic number of times.

Texts are split on line feeds and never truncated. A null or empty text counts as one empty line and is returned
unchanged. Blank lines are always kept. Every row counts as a document regardless of its id, so a duplicate row counts
twice, but a line repeated within one text counts once. Empty input produces empty output. Other columns pass through,
except that `n_lines` and `n_dropped` are overwritten.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.lake.catalog import sql_string_literal
from snaplake.llm.batches import Batches, slice_batches
from snaplake.llm.columns import indices, let, unique_column_name
from snaplake.operators.skew import salted_join
from snaplake.session import (
    literal_dataframe,
    checkpoint_to_parquet,
    num_shuffle_partitions,
    temporary_folder,
    write_and_read_back,
)
from snaplake.sources.files import FileSystem, base_name
from snaplake.sources.manifest import Manifest

_RUN_SCHEMA = "hash binary, documents long"
_LINES_SCHEMA = (
    "owner struct<id: long, text: long>, position int, hash binary, is_first boolean"
)
_DROPPED_SCHEMA = "owner struct<id: long, text: long>, positions array<int>"


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    batches: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents.

    Lines shorter than `min_length` code points after normalisation are kept. Adds `n_lines` (the original line count)
    and `n_dropped`. The corpus is loaded into a temporary index in `batches` batches; more batches make each shuffle
    smaller without changing the result.
    """
    spark = documents.sparkSession
    with temporary_folder(spark) as folder, LineIndex(
        spark, f"{folder}/index", min_documents, min_length
    ) as index:
        line_hashes = _compute_line_hashes(
            documents, min_length, id_column, text_column
        )
        line_hashes = line_hashes.withColumn(
            "batch", F.pmod(F.hash("owner"), F.lit(batches))
        )
        line_hashes.write.partitionBy("batch").parquet(f"{folder}/lines")
        lines = spark.read.schema(line_hashes.schema).parquet(f"{folder}/lines")
        for batch in range(batches):
            index.add_lines(lines.filter(F.col("batch") == batch), str(batch))
        return _remove_lines(
            documents,
            checkpoint_to_parquet(_find_positions_to_drop(lines, index.common())),
            id_column,
            text_column,
        )


class LineIndex:
    """A persistent index of line hashes in a shared `folder`, to which later applications can add batches.

    Settings are fixed when the index is created. Each level holds fewer than `fanout` runs, and each run has `buckets`
    buckets (default: the number of shuffle partitions). Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_length: int = 1,
        fanout: int = 2,
        buckets: int | None = None,
    ) -> None:
        if min(min_documents, min_length) < 1 or fanout < 2:
            raise ValueError(
                "min_documents and min_length must be positive, and the fanout at least 2"
            )
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._state = Manifest(self._files, self._files.root)
        if "settings" not in self._state:
            settings = [
                min_documents,
                min_length,
                fanout,
                buckets or num_shuffle_partitions(spark),
            ]
            self._state.commit({"settings": settings, "levels": [[]]})
        self.min_documents, self.min_length, self.fanout, self.buckets = self._state[
            "settings"
        ]

    def __enter__(self) -> LineIndex:
        return self

    def __exit__(self, *error: object) -> None:
        """Drop the run tables from the session catalog, leaving their data files in place."""
        for run in self._runs():
            self._spark.sql(f"DROP TABLE IF EXISTS {run}")

    @property
    def levels(self) -> list[list[str]]:
        """The run names in each level, lowest level first."""
        return [list(runs) for runs in self._state["levels"]]

    def add(
        self,
        documents: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Add a batch's line counts to the index. Idempotent: a batch name that is already indexed is skipped."""
        self.add_lines(
            _compute_line_hashes(documents, self.min_length, id_column, text_column),
            batch,
        )

    def clean(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Like `drop_common_lines`, but using the current counts. Shuffles the input's hashes, never the runs."""
        with temporary_folder(self._spark) as folder:
            lines = write_and_read_back(
                _compute_line_hashes(
                    documents, self.min_length, id_column, text_column
                ),
                folder,
            )
            return _remove_lines(
                documents,
                checkpoint_to_parquet(
                    _find_positions_to_drop(lines, self.common_among(lines))
                ),
                id_column,
                text_column,
            )

    def take_in(
        self,
        documents: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """`clean` a batch against earlier batches, then `add` it. With `min_documents=1`, only unseen lines are kept.

        The dropped positions are committed atomically with the batch's run. A replayed batch (e.g. a `foreachBatch`
        retry after a failure) therefore returns the same result instead of being deduplicated against itself.
        """
        if f"dropped {batch}" not in self._state:
            if f"batch {batch}" in self._state:
                raise ValueError(f"batch {batch} has been added without being cleaned")
            with temporary_folder(self._spark) as folder:
                lines = write_and_read_back(
                    _compute_line_hashes(
                        documents, self.min_length, id_column, text_column
                    ),
                    folder,
                )
                with self._files.new_folder(
                    f"{self._files.root}/dropped_"
                ) as positions_path:
                    _find_positions_to_drop(
                        lines, self.common_among(lines)
                    ).write.parquet(positions_path)
                self._add_run(
                    lines,
                    {
                        f"batch {batch}": True,
                        f"dropped {batch}": base_name(positions_path),
                    },
                )
        self._compact()
        positions = self._spark.read.schema(_DROPPED_SCHEMA).parquet(
            f"{self._files.root}/{self._state[f'dropped {batch}']}"
        )
        return _remove_lines(documents, positions, id_column, text_column)

    def add_lines(self, lines: DataFrame, batch: str) -> None:
        """Like `add`, for lines with a precomputed `hash` and `is_first` (first occurrence within the document)."""
        if f"batch {batch}" not in self._state:
            self._add_run(lines, {f"batch {batch}": True})
        self._compact()

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Count `documents` per `hash`, excluding hashes that already reach `min_documents` in a single run."""
        counts = (
            lines.filter("is_first")
            .groupBy("hash")
            .agg(F.count("*").alias("documents"))
        )
        for run in self._runs():
            common_hashes = self._read_run(run).filter(
                F.col("documents") >= self.min_documents
            )
            counts = counts.join(common_hashes.hint("merge"), "hash", "anti")
        return counts

    def common(self) -> DataFrame:
        """Return every `hash` that occurs in at least `min_documents` documents across all batches."""
        return (
            self._merged(self._runs())
            .filter(F.col("documents") >= self.min_documents)
            .select("hash")
        )

    def common_among(self, lines: DataFrame) -> DataFrame:
        """Return the `common` hashes in `lines`. The input hashes are sorted once and merge-joined with each run."""
        hashes = lines.select("hash").distinct().repartition(self.buckets, "hash")
        totals = hashes.withColumn("total", F.lit(0))
        for run in self._runs():
            totals = totals.join(self._read_run(run).hint("merge"), "hash", "left")
            totals = totals.selectExpr(
                "hash", "total + coalesce(documents, 0) AS total"
            )
        return totals.filter(F.col("total") >= self.min_documents).select("hash")

    def _add_run(self, lines: DataFrame, manifest_entries: dict[str, object]) -> None:
        levels = self.levels
        levels[0].append(
            self._write_run(self.unsettled(lines).repartition(self.buckets, "hash"))
        )
        self._state.commit({"levels": levels, **manifest_entries})

    def _compact(self) -> None:
        while full_levels := [
            i for i, runs in enumerate(self.levels) if len(runs) >= self.fanout
        ]:
            levels, level = [*self.levels, []], full_levels[0]
            runs_to_merge, levels[level] = levels[level], []
            levels[level + 1].append(self._write_run(self._merged(runs_to_merge)))
            self._state.commit({"levels": levels if levels[-1] else levels[:-1]})
            for run in runs_to_merge:
                self._spark.sql(f"DROP TABLE IF EXISTS {run}")
                self._files.discard(f"{self._files.root}/{run}")

    def _merged(self, runs: list[str]) -> DataFrame:
        """Sum the runs' counts with sort-merge joins, smallest run first. Merging two runs needs no shuffle."""

        def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(right.toDF("hash", "more").hint("merge"), "hash", "full")
            return joined.selectExpr(
                "hash", "coalesce(documents, 0) + coalesce(more, 0) AS documents"
            )

        return (
            reduce(merge_counts, map(self._read_run, runs))
            if runs
            else literal_dataframe(self._spark, [], _RUN_SCHEMA)
        )

    def _runs(self) -> list[str]:
        return [run for runs in self.levels for run in runs]

    def _write_run(self, counts: DataFrame) -> str:
        with self._files.new_folder(f"{self._files.root}/line_run_") as folder:
            run = base_name(folder)
            counts.write.bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(
                run, "parquet", path=folder
            )
        return run

    def _read_run(self, run: str) -> DataFrame:
        """Register and read a run as a table, because Spark only gets bucketing metadata from the catalog."""
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {run} ({_RUN_SCHEMA}) USING parquet
            CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS
            LOCATION {sql_string_literal(f"{self._files.root}/{run}")}"""
        )
        return self._spark.table(run)


def _document_key(id_column: str, text_column: str) -> Column:
    """Build the join key from lines to documents. Rows sharing a key have the same text, so drop the same lines."""
    return F.struct(
        F.xxhash64(column(id_column)).alias("id"),
        F.xxhash64(column(text_column)).alias("text"),
    )


def _compute_line_hashes(
    documents: DataFrame, min_length: int, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(
        _document_key(id_column, text_column).alias("owner"),
        column(text_column).alias("text"),
    )
    return texts.mapInArrow(
        partial(_hash_line_batches, min_length=min_length), _LINES_SCHEMA
    )


def _hash_line_batches(batches: Batches, min_length: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        normalized = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_length
        )
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        encoded = normalized.take(line_indices).cast(pa.binary()).dictionary_encode()
        hashes = pa.array(
            map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist()), pa.binary()
        )
        is_first = np.zeros(len(line_indices), bool)
        is_first[
            np.unique(
                row_indices * len(hashes) + encoded.indices.to_numpy(),
                return_index=True,
            )[1]
        ] = True
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(row_indices),
                "position": (
                    line_indices - lines.offsets.to_numpy()[row_indices]
                ).astype(np.int32),
                "hash": hashes.take(encoded.indices),
                "is_first": is_first,
            }
        )


def _find_positions_to_drop(lines: DataFrame, common_hashes: DataFrame) -> DataFrame:
    """Collect the `positions` of common lines per `owner`. The join is salted, as very frequent lines cause skew."""
    common_lines = salted_join(
        lines.select("owner", "position", "hash"),
        checkpoint_to_parquet(common_hashes),
        ["hash"],
        "semi",
    )
    return common_lines.groupBy("owner").agg(
        F.collect_set("position").alias("positions")
    )


def _remove_lines(
    documents: DataFrame, positions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Remove the lines at `positions`. Only positions, not line text, are joined back to the documents."""
    key_column = unique_column_name(documents, "owner")
    dropped_column = unique_column_name(documents, "dropped")
    keyed = documents.withColumn(key_column, _document_key(id_column, text_column))
    joined = keyed.join(positions.toDF(key_column, dropped_column), key_column, "left")

    def concat_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(indices(F.size(lines)), dropped_column),
                lambda i: lines[i],
            ),
            "\n",
        )

    text = column(text_column)
    all_lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return joined.withColumns(
        {
            text_column: F.when(F.col(dropped_column).isNull(), text).otherwise(
                let(all_lines, concat_remaining_lines)
            ),
            "n_lines": F.size(all_lines).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped_column), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(key_column, dropped_column)

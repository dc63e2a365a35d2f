"""Pack tokenised documents into as few fixed-length training sequences as possible, splitting only oversized ones.

`split_into_pieces` tokenises, `pack_pieces` assigns each piece to a sequence, and `build_sequences` concatenates them.
Bin packing shuffles only the piece lengths. These are hash-partitioned into shards of a fixed target size, and each
shard is packed with best-fit decreasing and improved by local search (see `bin_search`). A second pass then repacks
the least-filled sequences across shards.

A null or empty text yields only the end token. Rows with null or duplicate ids are packed like any other. Pieces of
equal length are assigned in input order. Empty input produces no pieces and no sequences.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from snaplake.llm.bin_search import Bin, best_fit_decreasing, improve_packing
from snaplake.llm.buckets import map_buckets
from snaplake.llm.columns import column_ddl, unique_column_name
from snaplake.llm.token_ids import get_encoder, broadcast_vocabulary
from snaplake.session import checkpoint_to_parquet

_ID_BYTES = 4
# The least-filled 1/N of each shard's sequences are repacked together with those of other shards.
_REPACK_ONE_IN = 16
_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, reopened boolean"
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns the document id with `piece` (0-based), `start`, `length` and `ids` (little-endian 32-bit integers).
    Every piece of a document except the first is exactly `capacity` tokens long.
    """
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).cast("string").alias("text")
    )
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    split_batches = partial(
        _tokenize_and_split, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    pieces = texts.mapInArrow(
        split_batches,
        f"{column_ddl(texts, 'id')}, piece int, start long, length long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


def _tokenize_and_split(
    batches: Batches, vocabulary: Broadcast, end_id: int, capacity: int
) -> Batches:
    for batch in slice_batches(batches, "text", 4_000_000):
        tokens = get_encoder(vocabulary).encode(batch["text"])
        token_offsets = tokens.offsets.to_numpy()
        ids = np.insert(tokens.flatten().to_numpy(), token_offsets[1:], end_id).astype(
            "<u4"
        )
        token_counts = np.diff(token_offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        byte_offsets = pa.py_buffer(
            (lengths_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, byte_offsets, pa.py_buffer(ids)]
                ),
            }
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 40_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, overwriting those columns if present. Others pass through.

    `length` must be between 1 and `capacity`. Pieces within a sequence are contiguous, starting at offset 0.
    """
    row_id_column = unique_column_name(pieces, "row")
    indexed_pieces = checkpoint_to_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_column, F.monotonically_increasing_id()
        )
    )
    lengths = indexed_pieces.select(
        F.col(row_id_column).alias("row"), F.col("length").cast("long")
    )
    is_invalid = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    num_pieces, num_invalid = lengths.agg(F.count("*"), F.count_if(is_invalid)).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 1 to {capacity}")

    num_shards = max(1, math.ceil(num_pieces / pieces_per_shard))
    first_pass = checkpoint_to_parquet(
        _pack_shards(
            lengths, F.pmod(F.xxhash64("row"), F.lit(num_shards)), num_shards, capacity
        )
    )
    num_repack_shards = math.ceil(num_shards / _REPACK_ONE_IN)
    to_repack = first_pass.filter("reopened").select("row", "length", "sequence_id")
    second_pass = _pack_shards(
        to_repack,
        num_shards + F.pmod(F.xxhash64("sequence_id"), F.lit(num_repack_shards)),
        num_repack_shards,
        capacity,
    )
    placements = (
        first_pass.filter("NOT reopened")
        .union(second_pass)
        .select(F.col("row").alias(row_id_column), "sequence_id", "offset")
    )
    return indexed_pieces.join(placements, row_id_column).drop(row_id_column)


def _pack_shards(
    pieces: DataFrame, shard_id: Column, num_shards: int, capacity: int
) -> DataFrame:
    sharded = pieces.withColumn("bucket", shard_id.cast("int"))
    return map_buckets(
        sharded, num_shards, partial(_pack_shard, capacity=capacity), _PLACEMENT_SCHEMA
    )


def _pack_shard(batches: Batches, capacity: int) -> Batches:
    """Pack one shard, starting from its existing sequences or best-fit decreasing. Row order does not matter."""
    pieces = pa.Table.from_batches(batches).sort_by(
        [("length", "ascending"), ("row", "ascending")]
    )
    if "sequence_id" in pieces.column_names:
        grouped = pieces.group_by("sequence_id", use_threads=False).aggregate(
            [("length", "list")]
        )
        initial_bins: list[Bin] = grouped["length_list"].to_pylist()
    else:
        initial_bins = best_fit_decreasing(pieces["length"].to_pylist(), capacity)
    bins = sorted(improve_packing(initial_bins, capacity), key=sum)

    piece_counts = np.array([len(lengths) for lengths in bins])
    lengths = np.concatenate(bins)
    bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
    shard_offsets = lengths_to_offsets(lengths)
    offsets = (
        shard_offsets[:-1]
        - shard_offsets[lengths_to_offsets(piece_counts)[bin_indices]]
    )
    length_order = np.argsort(lengths, kind="stable")
    yield pa.record_batch(
        {
            "row": pieces["row"].combine_chunks(),
            "length": lengths[length_order],
            "sequence_id": (pieces["bucket"][0].as_py() << 32)
            + bin_indices[length_order],
            "offset": offsets[length_order],
            "reopened": bin_indices[length_order] <= len(bins) // _REPACK_ONE_IN,
        }
    )


def build_sequences(packed_pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per `sequence_id` with its concatenated binary `ids` and `documents` metadata for masking."""
    piece = F.struct("offset", "length", column(id_column), "piece", "ids")
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("documents"),
    )

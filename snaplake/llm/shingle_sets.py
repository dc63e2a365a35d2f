"""Convert documents to sets of word shingles, each ordered by ascending corpus frequency.

Counting takes two shuffles: shingles are partitioned by hash and counted, then those that occur in more than one set
are regrouped by set. Both shuffles use packed arrays, which are much smaller than one row per shingle.

A shingle is identified by its hash, called a token here, and a set by a 64-bit content hash, its `key`. Exact
duplicates therefore share a key and are counted once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from snaplake.llm.buckets import map_buckets
from snaplake.llm.columns import column_ddl
from snaplake.session import checkpoint_to_parquet, num_shuffle_partitions

# A counted token stores its frequency level above these bits: 1 for two or three sets, plus one per doubling.
TOKEN_BITS = 48
# Values below this are reserved for the set's size, which is shuffled along with its tokens.
_MIN_TOKEN = 1 << 32

# Tokens that occur in this fraction of a batch's sets would skew the counting stage. The most frequent of them are
# collected up front, assigned levels starting at HOT_LEVEL, and distributed across all tasks.
HOT_LEVEL = 40
_HOT_SHARE = 0.02
_MIN_HOT_SETS = 8
_MAX_HOT_TOKENS = 200_000
# In a large corpus a much smaller fraction also causes skew, so occurrences are sampled up front and a token with
# enough samples is hot too. This affects how tokens are partitioned, but not which sets are linked.
_OCCURRENCES_PER_SAMPLE = 2048
_MIN_HOT_SAMPLES = 32

_TOKENS_PER_BUCKET = 2_000_000
_PACKED_SCHEMA = "bucket int, keys binary, counts binary, tokens binary"
_SETS_SCHEMA = "key long, size long, tokens array<long>, commonness float"


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus and the mapping from input rows to those sets.

    `members` has `id`, `row_key`, `key` and `size` for every row; an empty set uses its `row_key` as its key.

    `sets` has `key`, `size`, `tokens` and `commonness` for each distinct set that overlaps the rest of the corpus
    enough to be a match candidate. `tokens` is sorted ascending and omits tokens unique to the set.
    """

    members: DataFrame
    sets: DataFrame


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    return F.xxhash64(
        column(id_column), column(id_column).isNull(), column(text_column)
    )


def shingle_sets(
    documents: DataFrame, id_column: str, text_column: str, width: int, percent: int
) -> ShingleSets:
    """Build shingle sets in two passes: one for sizes, keys and hot tokens, and one to count all other tokens."""
    spark = documents.sparkSession
    texts = documents.select(
        column(id_column).alias("id"),
        row_key(id_column, text_column).alias("row_key"),
        column(text_column).cast("string").alias("text"),
    )
    stats_type = "struct<token: long, sets: long, samples: long>"
    schema = f"{column_ddl(texts, 'id')}, row_key long, key long, size long, hot array<{stats_type}>"
    summary_df = checkpoint_to_parquet(
        texts.mapInArrow(partial(_summarize_rows, width=width), schema)
    )
    total_tokens = summary_df.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        num_shuffle_partitions(spark), math.ceil(total_tokens / _TOKENS_PER_BUCKET)
    )
    hot = spark.sparkContext.broadcast(_find_hot_tokens(summary_df))

    packed_df = texts.select("text").mapInArrow(
        partial(_partition_tokens, width=width, buckets=buckets, hot=hot),
        _PACKED_SCHEMA,
    )
    counted_df = map_buckets(
        packed_df,
        buckets,
        partial(_count_tokens, buckets=buckets, hot=hot),
        _PACKED_SCHEMA,
    )
    sets = map_buckets(
        counted_df, buckets, partial(_assemble_sets, percent=percent), _SETS_SCHEMA
    )
    members = summary_df.select(
        "id", "row_key", F.expr("if(size = 0, row_key, key)").alias("key"), "size"
    )
    return ShingleSets(members, checkpoint_to_parquet(sets))


def _find_hot_tokens(summary_df: DataFrame) -> np.ndarray:
    """Return a two-row array: the hot tokens in ascending order, and their frequency levels."""
    estimated_count = F.when(
        F.sum("samples") >= _MIN_HOT_SAMPLES, F.sum("samples") * _OCCURRENCES_PER_SAMPLE
    )
    hot_table = (
        summary_df.select(F.inline("hot"))
        .groupBy("token")
        .agg(F.greatest(F.sum("sets"), estimated_count).alias("sets"))
        .filter("sets > 0")
        .orderBy(F.desc("sets"), "token")
        .limit(_MAX_HOT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    levels = HOT_LEVEL + np.log2(hot_table["sets"].to_numpy())
    return np.stack(
        [hot_table["token"].to_numpy().astype(np.uint64), levels.astype(np.uint64)]
    )


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes[words.codes]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[offset : offset - width])
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets))


def _to_tokens(shingles: np.ndarray) -> np.ndarray:
    return np.maximum(shingles >> np.uint64(64 - TOKEN_BITS), np.uint64(_MIN_TOKEN))


def _summarize_rows(batches: Batches, width: int) -> Batches:
    """Compute each row's set key and size. The first row of a batch also holds the batch's hot and sampled tokens."""
    for batch in slice_batches(batches, "text"):
        sets = _hash_shingles(batch["text"], width)
        keys = _hash_sets(sets)
        _, first_indices = np.unique(keys, return_index=True)
        occurrences = _to_tokens(
            np.concatenate([sets[index] for index in first_indices])
        )
        tokens, counts = np.unique(occurrences, return_counts=True)
        is_hot = counts >= max(_MIN_HOT_SETS, _HOT_SHARE * len(first_indices))
        rng = np.random.default_rng(keys)
        sampled_tokens = rng.choice(
            occurrences, rng.binomial(len(occurrences), 1 / _OCCURRENCES_PER_SAMPLE)
        )
        sample_counts = np.bincount(
            np.searchsorted(tokens, sampled_tokens), minlength=len(tokens)
        )
        stats = np.stack([tokens.astype(np.int64), counts * is_hot, sample_counts])[
            :, is_hot | (sample_counts > 0)
        ]
        hot = pa.StructArray.from_arrays(list(stats), ["token", "sets", "samples"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "row_key": batch["row_key"],
                "key": keys.view(np.int64),
                "size": np.fromiter(map(len, sets), np.int64),
                "hot": pa.ListArray.from_arrays(
                    np.array([0] + [len(hot)] * len(sets), np.int32), hot
                ),
            }
        )


def _partition_tokens(
    batches: Batches, width: int, buckets: int, hot: Broadcast
) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = _hash_shingles(batch["text"], width)
        by_key = {
            key: shingles
            for key, shingles in zip(_hash_sets(sets), sets)
            if len(shingles)
        }
        if by_key:
            sizes = np.fromiter(map(len, by_key.values()), np.int64)
            keys = np.repeat(np.fromiter(by_key, np.uint64), sizes + 1)
            tokens = np.insert(
                _to_tokens(np.concatenate(list(by_key.values()))),
                lengths_to_offsets(sizes)[:-1],
                sizes,
            )
            is_size_or_hot = (tokens < _MIN_TOKEN) | (
                _lookup_hot_levels(tokens, hot) > 0
            )
            yield _pack(
                np.where(is_size_or_hot, keys, tokens) % np.uint64(buckets),
                keys,
                tokens,
                TOKEN_BITS // 8,
            )


def _count_tokens(batches: Batches, buckets: int, hot: Broadcast) -> Batches:
    keys, tokens = _unpack(batches, TOKEN_BITS // 8, once_per_key=True)
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    levels = np.log2(counts).astype(np.uint8)[inverse]
    hot_levels = _lookup_hot_levels(tokens, hot)
    is_size = tokens < _MIN_TOKEN
    levels = np.where(is_size, 0, np.maximum(levels * (hot_levels == 0), hot_levels))
    selected = np.flatnonzero(is_size | (levels > 0))
    if len(selected):
        ranked_tokens = tokens[selected] | (
            levels[selected].astype(np.uint64) << np.uint64(TOKEN_BITS)
        )
        yield _pack(
            keys[selected] % np.uint64(buckets),
            keys[selected],
            ranked_tokens,
            TOKEN_BITS // 8 + 1,
        )


def _assemble_sets(batches: Batches, percent: int) -> Batches:
    keys, tokens = _unpack(batches, TOKEN_BITS // 8 + 1, once_per_key=False)
    order = np.lexsort([tokens, keys])
    keys = keys[order].view(np.int64)
    tokens = tokens[order].view(np.int64)
    starts = np.flatnonzero(tokens < _MIN_TOKEN)
    sizes = tokens[starts]
    shared_counts = np.diff(starts, append=len(tokens)) - 1
    is_candidate = 100 * shared_counts >= percent * sizes
    starts = starts[is_candidate]
    sizes = sizes[is_candidate]
    shared_counts = shared_counts[is_candidate]
    if len(starts):
        tokens = tokens[concat_ranges(starts + 1, shared_counts)]
        offsets = lengths_to_offsets(shared_counts)
        commonness = np.add.reduceat(tokens >> TOKEN_BITS, offsets[:-1]) / sizes
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        columns = {
            "key": keys[starts],
            "size": sizes,
            "tokens": token_lists,
            "commonness": commonness.astype(np.float32),
        }
        yield pa.record_batch(columns)


def _lookup_hot_levels(tokens: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return each token's frequency level if it is hot, otherwise 0."""
    hot_tokens, levels = hot.value
    positions = (
        pc.index_in(tokens, pa.array(hot_tokens)).fill_null(len(hot_tokens)).to_numpy()
    )
    return np.append(levels.astype(np.uint8), np.uint8(0))[positions]


def _pack(
    buckets: np.ndarray, keys: np.ndarray, tokens: np.ndarray, token_bytes: int
) -> pa.RecordBatch:
    """Serialize tokens into one row per bucket, with their keys run-length encoded."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, keys = buckets[order], keys[order]
    data = tokens[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :token_bytes]
    run_starts = np.flatnonzero(
        np.append(True, (keys[1:] != keys[:-1]) | (buckets[1:] != buckets[:-1]))
    )
    run_lengths = np.diff(run_starts, append=len(keys)).astype("<u4")
    bucket_starts = np.flatnonzero(np.append(True, np.diff(buckets[run_starts]) != 0))
    return pa.record_batch(
        {
            "bucket": buckets[run_starts[bucket_starts]].astype(np.int32),
            "keys": [
                part.tobytes()
                for part in np.split(keys[run_starts].astype("<u8"), bucket_starts[1:])
            ],
            "counts": [
                part.tobytes() for part in np.split(run_lengths, bucket_starts[1:])
            ],
            "tokens": [
                part.tobytes() for part in np.split(data, run_starts[bucket_starts[1:]])
            ],
        }
    )


def _unpack(
    batches: Batches, token_bytes: int, once_per_key: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed rows into parallel arrays of keys and tokens.

    Duplicate sets produce identical runs, so `once_per_key` keeps only the first run for each key.
    """
    buffers = {"keys": bytearray(), "counts": bytearray(), "tokens": bytearray()}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += b"".join(batch[name].to_pylist())
    keys = np.frombuffer(buffers["keys"], "<u8")
    counts = np.frombuffer(buffers["counts"], "<u4").astype(np.int64)
    padded = np.zeros((counts.sum(), 8), np.uint8)
    padded[:, :token_bytes] = np.frombuffer(buffers["tokens"], np.uint8).reshape(
        -1, token_bytes
    )
    tokens = padded.view("<u8").ravel()
    if once_per_key:
        keys, first_runs = np.unique(keys, return_index=True)
        tokens = tokens[
            concat_ranges(lengths_to_offsets(counts)[first_runs], counts[first_runs])
        ]
        counts = counts[first_runs]
    return np.repeat(keys, counts), tokens

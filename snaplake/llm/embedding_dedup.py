"""Near-duplicate vector detection with sorted LSH signatures (Charikar, "Similarity estimation techniques", 2002).

Each pass computes a signature per vector from the signs of 63 random projections, sorts all vectors by signature, and
compares each one with a sliding window of its predecessors. The verified pairs from all passes form a graph whose
connected components are the clusters. A window cannot find every link in a cluster larger than itself, so the links
within each cluster are then counted exactly.

The sort carries only an int8-quantized sketch of each vector and its angular quantization error. Angles obey the
triangle inequality, so the sketches are enough to accept or reject most pairs. Full vectors are fetched only for the
distinct pairs that remain uncertain.

In dense regions, more than a window of vectors can sort between two linked ones. Every pass therefore estimates each
vector's probability of finding a neighbour at the threshold. Vectors below the target recall go through additional
passes with wider windows, regardless of table size. A vector also needs no more passes once its cluster is larger than
a window, since the cluster then fills the window and all links within it are counted.

Cosine similarity is computed in double precision. Vectors that are null, empty or zero, or that contain null or
non-finite components, have no links, and vectors of different lengths never link. Each row counts as a separate vector,
so duplicate rows link to each other. Null ids sort last. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import Batches
from snaplake.llm.columns import let
from snaplake.llm.components import (
    label_connected_components,
    with_label_aggregates,
    with_labels,
)
from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet

_KEY_BITS = 63
_TILE = 1024
_MAX_QUANTIZED_VALUE = 127
_MAX_WINDOW = 1024
# Safety margin so that rounding error cannot decide a link that is inferred rather than computed.
_MARGIN = 1e-6
# Lookup table for the log of the standard normal CDF.
_Z_SCORES = np.linspace(0, 6, 121)
_LOG_NORMAL_CDF = np.log(
    [(1 + math.erf(z_score / math.sqrt(2))) / 2 for z_score in _Z_SCORES]
)


class SimilarityGraph(NamedTuple):
    """The edges (`src`, `dst`) that connect linked keys, and the connected component `label` of each such `key`."""

    pairs: DataFrame
    labels: DataFrame


def estimate_num_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the number of passes needed to find a pair exactly at the threshold with probability `recall`.

    Assumes evenly distributed vectors. A pair is compared if its signatures share a prefix long enough that only one
    window of vectors has it.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    hit_prob = bit_match_prob ** math.log2(max(num_vectors / window, 2))
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - hit_prob)) if hit_prob < 1 else 1
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 64,
    recall: float = 0.999,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per input row with its id, `n_links`, `component_id` (the smallest id in its cluster) and `kept`.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "the threshold and the recall must lie between 0 and 1, and the window be positive"
        )
    vector = column(vector_column)
    is_valid = F.forall(
        vector, lambda value: ~F.isnan(value) & (F.abs(value) < math.inf)
    )
    is_valid &= F.exists(vector, lambda value: value != 0)
    rows = embeddings.select(
        column(id_column).alias("id"), F.when(is_valid, vector).alias("vector")
    )
    key = F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("key")
    rows = rows.select("id", key, "vector")
    by_key = rows.filter("key IS NOT NULL").groupBy("key")
    unique_vectors = checkpoint_to_parquet(
        by_key.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    passes = estimate_num_passes(unique_vectors.count(), threshold, window, recall)
    labels = build_similarity_graph(
        unique_vectors, threshold, window, passes, seed, recall
    ).labels
    link_counts = _count_links(unique_vectors.join(labels, "key"), threshold)
    assignments = (
        unique_vectors.select("key", "copies")
        .join(link_counts, "key", "left")
        .select(
            "key",
            F.coalesce("label", "key").alias("label"),
            (F.coalesce("reached", "copies") - 1).alias("n_links"),
        )
    )

    members = salted_join(
        rows.filter("key IS NOT NULL").drop("vector"), assignments, ["key"]
    )
    clustered = with_label_aggregates(members, {"component_id": F.min("id")})
    invalid_rows = rows.filter("key IS NULL").select("id", F.lit(0).cast("long"), "id")
    return (
        clustered.select("id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", id_column)
    )


def build_similarity_graph(
    vectors: DataFrame,
    threshold: float,
    window: int,
    passes: int,
    seed: int,
    recall: float = 0.0,
) -> SimilarityGraph:
    """Build the similarity graph for rows with a `key` and a valid `vector`.

    All rows go through `passes` passes. Rows whose miss probability (`missed`) exceeds `1 - recall` stay pending and
    get further passes while any of them is outside a cluster larger than the window. A link can be found from either
    endpoint, so pending rows only need to be compared with each other.
    """
    pending = vectors.select("key", "vector", F.lit(1.0).alias("missed"))
    pairs = None
    pass_numbers = range(passes)
    current_window = window
    while True:
        pass_results = _run_sorted_neighbourhood_passes(
            pending, threshold, current_window, pass_numbers, seed
        )
        new_pairs = _verify_pairs(pass_results, pending, threshold)
        pairs = checkpoint_to_parquet(
            (new_pairs if pairs is None else new_pairs.union(pairs)).distinct()
        )
        labels = label_connected_components(pairs)
        pending = checkpoint_to_parquet(
            _update_miss_probabilities(
                pending, pass_results, passes, current_window
            ).filter(F.col("missed") > 1 - recall)
        )
        pending_labels = (
            with_labels(pending.select("key"), labels).select("label").distinct()
        )
        if pending_labels.join(
            labels.groupBy("label").count().filter(F.col("count") > window),
            "label",
            "anti",
        ).isEmpty():
            return SimilarityGraph(pairs, labels)
        pass_numbers = range(pass_numbers.stop, pass_numbers.stop + passes)
        current_window = max(min(4 * current_window, _MAX_WINDOW), window)


def _verify_pairs(found: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return (`src`, `dst`) for the certain links and for the uncertain ones confirmed by their full vectors.

    A key has at most two windows of candidates per pass, so the joins have no hot keys.
    """
    candidates = found.filter("partner != key")
    edge_exprs = ["least(key, partner) AS src", "greatest(key, partner) AS dst"]
    uncertain = checkpoint_to_parquet(
        candidates.filter("NOT certain").selectExpr(*edge_exprs).distinct()
    )
    required_vectors = vectors.join(
        uncertain.select(F.explode(F.array("src", "dst")).alias("key")), "key", "semi"
    )
    unit_vectors = required_vectors.select("key", _l2_normalize(F.col("vector")))
    vector_pairs = uncertain.join(unit_vectors.toDF("src", "one"), "src").join(
        unit_vectors.toDF("dst", "other"), "dst"
    )
    verified = vector_pairs.filter(
        _dot(F.col("one"), F.col("other")) >= threshold
    ).select("src", "dst")
    return candidates.filter("certain").selectExpr(*edge_exprs).union(verified)


def _update_miss_probabilities(
    pending: DataFrame, found: DataFrame, passes: int, window: int
) -> DataFrame:
    """Multiply each row's `missed` by its miss probability in these passes.

    Rows whose window covered all other rows are dropped. Rows with equal signatures are ordered randomly, which gives
    a lower bound on the hit probability.
    """
    random_hit_prob = min(window / max(pending.count(), 1), 1.0)
    hit_prob = F.greatest(F.min("chance"), F.lit(random_hit_prob)).alias("chance")
    per_pass = found.filter("chance IS NOT NULL").groupBy("key", "pass").agg(hit_prob)
    miss_probs = per_pass.groupBy("key").agg(
        F.product(1 - F.col("chance")).alias("again"), F.count("*").alias("n")
    )
    window_limited = pending.join(miss_probs.filter(F.col("n") == passes), "key")
    return window_limited.selectExpr("key", "vector", "missed * again AS missed")


def _run_sorted_neighbourhood_passes(
    vectors: DataFrame, threshold: float, window: int, numbers: range, seed: int
) -> DataFrame:
    """Run the passes in `numbers` and return the output of `_compare_neighbours`.

    The sort is distributed across tasks even when signatures are equal. Rows at either end of each partition are
    compared again, per pass, so that no window is truncated at a partition boundary.
    """
    entry_schema = (
        "pass int, width int, signs long, key long, sketch array<tinyint>, error float"
    )
    result_schema = f"{entry_schema}, partner long, certain boolean, chance float"
    sort_keys = ["pass", "width", "signs", F.xxhash64("key", "pass"), "key"]
    compare = partial(
        _compare_neighbours, threshold=threshold, window=window, seed=seed
    )
    signatures = vectors.select("key", "vector").mapInArrow(
        partial(_compute_signatures, numbers=numbers, seed=seed), entry_schema
    )
    results = checkpoint_to_parquet(
        signatures.orderBy(*sort_keys).mapInArrow(compare, result_schema)
    )
    boundary_rows = (
        results.filter("sketch IS NOT NULL")
        .select(signatures.columns)
        .repartition("pass")
        .sortWithinPartitions(*sort_keys)
    )
    return results.union(
        checkpoint_to_parquet(
            boundary_rows.mapInArrow(compare, result_schema).filter("sketch IS NULL")
        )
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of unit rows. Scaling first avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantize_vectors(unit_vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the vectors quantized to int8, and an upper bound on the angular error of each."""
    codes = np.rint(
        _MAX_QUANTIZED_VALUE
        * unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    sketches = pa.ListArray.from_arrays(
        np.arange(0, codes.size + 1, codes.shape[1], np.int32), codes.ravel()
    )
    chord_lengths = np.linalg.norm(unit_vectors - _normalize_vectors(sketches), axis=1)
    return sketches, (2 * np.arcsin(chord_lengths / 2) + _MARGIN).astype(np.float32)


def _random_hyperplanes(seed: int, number: int, width: int) -> np.ndarray:
    return np.random.default_rng([seed, number]).standard_normal((width, _KEY_BITS))


def _compute_signatures(batches: Batches, numbers: range, seed: int) -> Batches:
    bit_weights = 1 << np.arange(_KEY_BITS - 1, -1, -1)
    for batch in batches:
        widths = pc.list_value_length(batch["vector"]).to_numpy()
        for width in np.unique(widths).tolist():
            rows = batch.filter(widths == width)
            unit_vectors = _normalize_vectors(rows["vector"])
            sketches, errors = _quantize_vectors(unit_vectors)
            for pass_number in numbers:
                hyperplanes = _random_hyperplanes(seed, pass_number, width)
                yield pa.record_batch(
                    {
                        "pass": np.full(len(unit_vectors), pass_number, np.int32),
                        "width": np.full(len(unit_vectors), width, np.int32),
                        "signs": (unit_vectors @ hyperplanes > 0) @ bit_weights,
                        "key": rows["key"],
                        "sketch": sketches,
                        "error": errors,
                    }
                )


def _compare_neighbours(
    batches: Batches, threshold: float, window: int, seed: int
) -> Batches:
    """Compare each entry of a sorted partition with the `window` entries before it.

    Yields three kinds of rows: candidate pairs (`key`, `partner`), hit probabilities (`key`, `pass`, `chance`) for
    each side on which the key's window is full, and the partition's first and last `window` entries unchanged.
    """
    overlap, n_head_rows = None, 0
    for batch in batches:
        if n_head_rows < window:
            yield _to_unpaired_results(batch.slice(0, window - n_head_rows))
            n_head_rows += batch.num_rows
        n_overlap = 0 if overlap is None else overlap.num_rows
        batch = batch if overlap is None else pa.concat_batches([overlap, batch])
        keys, pass_numbers, signatures = (
            batch[name].to_numpy() for name in ("key", "pass", "signs")
        )
        is_boundary = (np.diff(pass_numbers) != 0) | (
            np.diff(batch["width"].to_numpy()) != 0
        )
        bounds = [0, *(np.flatnonzero(is_boundary) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            unit_vectors = _normalize_vectors(batch["sketch"][start:end])
            errors = batch["error"][start:end]
            segment_keys = keys[start:end]
            links = _find_window_links(
                unit_vectors,
                errors.to_numpy(),
                max(n_overlap - start, 0),
                threshold,
                window,
            )
            for row_idx, neighbour_idx, is_certain in links:
                yield _build_result_batch(
                    batch,
                    {
                        "key": segment_keys[row_idx],
                        "partner": segment_keys[neighbour_idx],
                        "certain": is_certain,
                    },
                )
            row_idx = np.arange(max(n_overlap, start + window), end)
            if len(row_idx):
                projections = unit_vectors @ _random_hyperplanes(
                    seed, int(pass_numbers[start]), unit_vectors.shape[1]
                )
                indices = np.append(row_idx, row_idx - window)
                differing_bits = np.tile(
                    signatures[row_idx] ^ signatures[row_idx - window], 2
                )
                hit_probs = _estimate_hit_probabilities(
                    projections, indices - start, differing_bits, threshold
                ).astype(np.float32)
                yield _build_result_batch(
                    batch,
                    {
                        "key": keys[indices],
                        "pass": pass_numbers[indices],
                        "chance": hit_probs,
                    },
                )
        overlap = batch.slice(max(batch.num_rows - window, 0))
    if overlap is not None:
        yield _to_unpaired_results(overlap)


def _to_unpaired_results(entries: pa.RecordBatch) -> pa.RecordBatch:
    return _build_result_batch(
        entries, {name: entries[name] for name in entries.column_names}
    )


def _build_result_batch(
    entries: pa.RecordBatch, given: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Build a batch with the entry columns plus `partner`, `certain` and `chance`. Columns not in `given` are null."""
    fields = [
        *entries.schema,
        *pa.schema(
            {"partner": pa.int64(), "certain": pa.bool_(), "chance": pa.float32()}
        ),
    ]
    return pa.record_batch(
        {field.name: pa.nulls(len(given["key"]), field.type) for field in fields}
        | given
    )


def _estimate_hit_probabilities(
    projections: np.ndarray,
    rows: np.ndarray,
    differing_bits: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Estimate the probability that a neighbour at the threshold, in a random direction, sorts within each row's window.

    It does if it matches the row's signature through the first bit that differs at the far end of the window. The
    further a row lies from a hyperplane, the more likely that bit matches. If no bit differs there is no guarantee,
    so the estimate is 0.
    """
    prefix_lengths = _KEY_BITS - np.searchsorted(
        1 << np.arange(_KEY_BITS), differing_bits, "right"
    )
    z_scores = np.abs(projections[:, : prefix_lengths.max() + 1]) / max(
        math.tan(math.acos(threshold)), _MARGIN
    )
    log_match_probs = np.interp(z_scores, _Z_SCORES, _LOG_NORMAL_CDF).cumsum(axis=1)
    return np.where(
        differing_bits == 0,
        0.0,
        np.exp(log_match_probs[rows, np.minimum(prefix_lengths, _KEY_BITS - 1)]),
    )


def _find_window_links(
    unit_vectors: np.ndarray,
    errors: np.ndarray,
    first: int,
    threshold: float,
    window: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate links between rows from index `first` on and their preceding window, flagging the certain ones.

    A link is skipped if the row's nearest certain neighbour already has a certain link to the same target, since the
    clusters are unaffected. A run of near-duplicates therefore produces one link per row instead of a full window.
    """
    block_size = max(window, 256)
    max_angle = math.acos(threshold)
    for start in range(first, len(unit_vectors), block_size):
        block_start = max(start - window, 0)
        block = unit_vectors[block_start : start + block_size]
        lag = np.subtract.outer(np.arange(len(block)), np.arange(len(block)))
        cosines = block @ block.T
        error_bound = 2 * float(errors[block_start : start + block_size].max())
        is_candidate = (
            (cosines >= math.cos(min(max_angle + error_bound, math.pi)))
            & (lag > 0)
            & (lag <= window)
        )
        is_certain = (
            is_candidate
            & (cosines >= math.cos(max_angle - error_bound))
            & (error_bound < max_angle)
        )
        nearest_idx = len(block) - 1 - is_certain[:, ::-1].argmax(axis=1)
        is_redundant = is_certain[nearest_idx] & is_certain.any(axis=1, keepdims=True)
        row_idx, neighbour_idx = np.nonzero(
            (is_candidate & ~is_redundant)[start - block_start :]
        )
        if len(row_idx):
            yield row_idx + start, neighbour_idx + block_start, is_certain[
                row_idx + start - block_start, neighbour_idx
            ]


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return each clustered `key` with its `label` and the number of rows it matches (`reached`), including its copies.

    Vectors within half the threshold angle of the cluster centroid are guaranteed to link, so this core is counted
    without comparisons. Only vectors outside it are compared with the rest of the cluster, in tiles distributed
    across tasks.
    """
    members = checkpoint_to_parquet(
        members.withColumn("unit", _l2_normalize(F.col("vector")))
    )
    sums = (
        members.select("label", F.posexplode("unit"))
        .groupBy("label", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
    in_core = _dot(F.col("unit"), F.col("centre")) > min_cosine * F.sqrt(
        _dot(F.col("centre"), F.col("centre"))
    )
    classified = salted_join(members, checkpoint_to_parquet(centroids), ["label"])
    classified = classified.select(
        "key", "label", "copies", "vector", in_core.alias("core")
    )
    aggregates = {
        "in_core": F.sum(F.when(F.col("core"), F.col("copies"))),
        "n_all": F.count("*"),
        "n_outside": F.count_if(~F.col("core")),
    }
    classified = checkpoint_to_parquet(with_label_aggregates(classified, aggregates))

    def num_tiles(count_column: str) -> Column:
        return F.ceil(F.col(count_column) / _TILE)

    def assign_tiles(
        rows: DataFrame,
        hash_axis: str,
        hash_count_column: str,
        replica_axis: str,
        replica_count_column: str,
    ) -> DataFrame:
        rows = rows.withColumn(hash_axis, F.pmod("key", num_tiles(hash_count_column)))
        rows = rows.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), num_tiles(replica_count_column) - 1)),
        )
        return rows.select("label", "row", "column", "key", "copies", "core", "vector")

    non_core = assign_tiles(
        classified.filter("NOT core"), "row", "n_outside", "column", "n_all"
    )
    all_members = assign_tiles(
        classified.filter("n_outside > 0"), "column", "n_all", "row", "n_outside"
    )
    tile_counts = (
        non_core.groupBy("label", "row", "column")
        .cogroup(all_members.groupBy("label", "row", "column"))
        .applyInArrow(
            lambda rows, columns: _count_tile_links(rows, columns, threshold),
            "key long, label long, reached long",
        )
    )
    core_counts = classified.filter("core").select(
        "key", "label", F.col("in_core").alias("reached")
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("key", "label")
        .agg(F.sum("reached").alias("reached"))
    )


def _count_tile_links(
    non_core: pa.Table, all_members: pa.Table, threshold: float
) -> pa.Table:
    """Count one tile's matches: non-core vectors against all members, and core vectors against non-core ones."""
    if not non_core.num_rows or not all_members.num_rows:
        return pa.table(
            dict.fromkeys(["key", "label", "reached"], np.empty(0, np.int64))
        )
    non_core_keys = non_core["key"].to_numpy()
    member_keys = all_members["key"].to_numpy()
    cosines = (
        _normalize_vectors(non_core["vector"].combine_chunks())
        @ _normalize_vectors(all_members["vector"].combine_chunks()).T
    )
    is_linked = (cosines >= threshold) | np.equal.outer(non_core_keys, member_keys)
    is_core = all_members["core"].to_numpy()
    match_counts = np.append(
        is_linked @ all_members["copies"].to_numpy(),
        non_core["copies"].to_numpy() @ is_linked[:, is_core],
    )
    labels = np.full(len(match_counts), non_core["label"][0].as_py())
    return pa.table(
        {
            "key": np.append(non_core_keys, member_keys[is_core]),
            "label": labels,
            "reached": match_counts,
        }
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    scaled = divide(
        vector.cast("array<double>"),
        F.array_max(F.transform(vector, lambda value: F.abs(value))),
    )
    return let(scaled, lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))))

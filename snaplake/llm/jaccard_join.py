"""Exact Jaccard similarity self-join on word shingles, using prefix filtering over token combinations.

Two similar sets must overlap in their rarest tokens. Rare tokens are indexed individually. Frequent tokens would
match sets that merely quote the same passage, so they are indexed in pairs and the most frequent in triples, with the
prefix extended to compensate (Wang et al., "Local similarity search for unstructured text", 2016). Sets that share a
signature are then verified. Buckets are never capped and candidates are never dropped.

Text is lower-cased (A-Z) and split on ASCII whitespace. A document's set contains its distinct shingles of `width`
words. Shorter texts form a single shingle, and null or wordless texts give an empty set, which matches nothing.
Shingles are compared by 48-bit hash, so two texts of 20,000 words each have about a one in a million chance of a
collision. Empty input gives empty output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import Batches
from snaplake.llm.columns import unique_column_name
from snaplake.llm.components import (
    label_connected_components,
    with_label_aggregates,
    with_labels,
)
from snaplake.llm.key_filters import filter_by_keys
from snaplake.llm.shingle_sets import HOT_LEVEL, TOKEN_BITS, row_key, shingle_sets
from snaplake.operators.skew import (
    find_hot_keys,
    many_to_many_join,
    salted_join,
    with_group_totals,
)
from snaplake.session import checkpoint_to_parquet

# Tokens at or above this frequency level (in 16 or more sets) are indexed in pairs, and hot tokens in triples.
_FREQUENT_LEVEL = 4
_SIGNATURES_PER_BATCH = 100_000


def cluster_by_jaccard(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Cluster near-duplicate documents, returning each input row's id, `n_shingles`, `component_id` and `kept`.

    Documents are linked when their Jaccard similarity is at least `percent`. `component_id` is the smallest id in the
    connected component, and `kept` marks the document with that id. Null ids sort last, so `component_id` is null
    only if all ids in the cluster are. Duplicate rows are preserved in the result; other columns are ignored.
    """
    return _cluster_documents(documents, id_column, text_column, width, percent).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return the row that `cluster_by_jaccard` marks as kept in each cluster, with all its columns.

    Rows with the same id and text count as one. Documents without words form singleton clusters and are retained.
    """
    key_column = unique_column_name(documents, "row_key")
    by_row_key = _cluster_documents(
        documents, id_column, text_column, width, percent
    ).groupBy(F.col("row_key").alias(key_column), "kept")
    duplicate_keys = checkpoint_to_parquet(
        by_row_key.count().filter("NOT kept OR count > 1")
    )
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    kept_duplicate_keys = duplicate_keys.filter("kept")
    deduplicated = filter_by_keys(keyed, duplicate_keys.select(key_column), "anti")
    if not kept_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_keys(
                keyed, kept_duplicate_keys.select(key_column), "semi"
            ).dropDuplicates([key_column])
        )
    return deduplicated.select(*map(column, documents.columns))


def find_jaccard_pairs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has `left_id` < `right_id`, `intersection` and `union`, with each set represented by its
    smallest document id. The second maps each row's id to that `representative_id`. A cluster of n near-duplicates
    has up to n * n / 2 pairs; `cluster_by_jaccard` finds the clusters without enumerating them.
    """
    _validate_params(width, percent)
    shingles = shingle_sets(documents, id_column, text_column, width, percent)
    pairs = _verify_candidates(
        _generate_cross_label_candidates(
            shingles.sets.withColumn("label", F.col("key")), percent
        ),
        shingles.sets,
        percent,
    )
    members = with_group_totals(
        shingles.members, ["key"], {"representative_id": F.min("id")}
    )
    representatives = shingles.members.groupBy("key").agg(F.min("id").alias("id"))
    for side in ("src", "dst"):
        pairs = salted_join(
            checkpoint_to_parquet(pairs),
            representatives.toDF(side, f"{side}_id"),
            [side],
        )
    ordered_ids = F.least("src_id", "dst_id").alias("left_id"), F.greatest(
        "src_id", "dst_id"
    ).alias("right_id")
    membership = members.select(F.col("id").alias(id_column), "representative_id")
    return pairs.select(*ordered_ids, "intersection", "union"), membership


def _validate_params(width: int, percent: int) -> None:
    if width < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be 50 to 100 percent"
        )


def _cluster_documents(
    documents: DataFrame, id_column: str, text_column: str, width: int, percent: int
) -> DataFrame:
    """Cluster documents in two phases, so that cost is linear rather than quadratic in the size of a large cluster.

    First, each set is compared with the hub (most typical set) of each of its signatures, which connects most of each
    cluster. Then the remaining candidate pairs are verified, skipping those already in the same component.
    """
    _validate_params(width, percent)
    shingles = shingle_sets(documents, id_column, text_column, width, percent)
    sets = shingles.sets
    initial_labels = label_connected_components(
        _verify_candidates(_generate_hub_candidates(sets, percent), sets, percent)
    )
    extra_edges = _verify_candidates(
        _generate_cross_label_candidates(
            checkpoint_to_parquet(with_labels(sets, initial_labels)), percent
        ),
        sets,
        percent,
    )
    extra_edges = checkpoint_to_parquet(extra_edges.select("src", "dst"))
    labels = (
        initial_labels
        if extra_edges.isEmpty()
        else label_connected_components(
            extra_edges.union(initial_labels.select("key", "label"))
        )
    )

    labelled = salted_join(shingles.members, labels, ["key"], "left").withColumn(
        "label", F.coalesce("label", "key")
    )
    representative = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))
    return with_label_aggregates(
        labelled.drop("key"), {"first": representative}
    ).withColumns(
        {
            "component_id": F.col("first.id"),
            "kept": F.col("first.row_key") == F.col("row_key"),
        }
    )


def _generate_hub_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (`src`, `dst`) between each signature's hub (most typical set) and its other sets."""
    entries = _entries(sets, ["key", "size", "commonness"], percent)
    hub = F.max(
        F.when(F.col("indexed"), F.struct("commonness", "key", "size", "shared"))
    )
    return (
        with_group_totals(entries, ["signature"], {"hub": hub})
        .filter(
            (F.col("hub.key") != F.col("key")) & _can_reach_threshold("hub", percent)
        )
        .select(F.col("hub.key").alias("src"), F.col("key").alias("dst"))
        .distinct()
    )


def _generate_cross_label_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs (`src`, `dst`) of sets with different labels.

    At least one set of such a pair is outside the signature's most frequent label, so pairs within that label are
    never generated.
    """
    aggregates = {
        "least": F.min("label"),
        "most": F.max("label"),
        "largest": F.mode("label", deterministic=True),
        "found": F.max("indexed"),
    }
    entries = with_group_totals(
        _entries(sets, ["key", "size", "label"], percent), ["signature"], aggregates
    )
    entries = checkpoint_to_parquet(
        entries.filter("found AND least != most").drop("least", "most", "found")
    )
    minority_entries = entries.filter("label != largest").select(
        "signature",
        F.struct("key", "size", "shared", "label", "indexed").alias("other"),
    )
    smaller_is_indexed = "if(size < other.size, indexed, other.indexed) AND (size != other.size OR indexed)"
    return (
        many_to_many_join(minority_entries, entries, ["signature"])
        .filter(
            F.expr(f"other.label != label AND {smaller_is_indexed}")
            & _can_reach_threshold("other", percent)
        )
        .select(
            F.least("key", "other.key").alias("src"),
            F.greatest("key", "other.key").alias("dst"),
        )
        .distinct()
    )


def _can_reach_threshold(other_column: str, percent: int) -> Column:
    """Check whether two sets could meet the threshold, bounding their overlap by the smaller `shared` token count."""
    max_overlap = F.least("shared", f"{other_column}.shared")
    return 100 * max_overlap >= percent * (
        F.col("size") + F.col(f"{other_column}.size") - max_overlap
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their `intersection` and `union` sizes."""
    pairs = candidates = checkpoint_to_parquet(candidates)
    for side in ("dst", "src"):
        side_sets = sets.select("key", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = salted_join(
            pairs, side_sets, [side], hot=find_hot_keys(candidates, [side])
        )
    intersection_size = F.size(F.array_intersect("src_tokens", "dst_tokens")).cast(
        "long"
    )
    return (
        pairs.select(
            "src",
            "dst",
            F.explode(F.array(intersection_size)).alias("intersection"),
            "src_size",
            "dst_size",
        )
        .select(
            "src",
            "dst",
            "intersection",
            F.expr("src_size + dst_size - intersection").alias("union"),
        )
        .filter(100 * F.col("intersection") >= percent * F.col("union"))
    )


def _entries(
    sets: DataFrame, passthrough_columns: list[str], percent: int
) -> DataFrame:
    """Build the inverted index: one row per `signature` of each set, including `passthrough_columns`."""
    sets = sets.select("tokens", F.size("tokens").alias("shared"), *passthrough_columns)
    schema = (
        sets.drop("tokens").schema.add("signature", "long").add("indexed", "boolean")
    )
    return sets.mapInArrow(
        partial(_generate_signature_batches, percent=percent), schema
    )


def _generate_signature_batches(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        row_indices = []
        signatures = []
        indexed_flags = []
        for row_idx, (tokens, size) in enumerate(
            zip(batch["tokens"], batch["size"].to_pylist())
        ):
            row_signatures = compute_signatures(
                tokens.values.to_numpy().tolist(), size, percent
            )
            row_indices += [row_idx] * len(row_signatures)
            signatures += row_signatures
            indexed_flags += row_signatures.values()
            if row_indices and (
                len(row_indices) >= _SIGNATURES_PER_BATCH
                or row_idx == batch.num_rows - 1
            ):
                entries = (
                    batch.drop_columns("tokens")
                    .take(row_indices)
                    .append_column("signature", pa.array(signatures))
                )
                yield entries.append_column("indexed", pa.array(indexed_flags))
                row_indices = []
                signatures = []
                indexed_flags = []


def compute_signatures(tokens: list[int], size: int, percent: int) -> dict[int, bool]:
    """Map each signature of a set to whether it is indexed.

    `size` is the full set size, and `tokens` holds only the tokens that also occur in other sets. For any two sets
    that meet the threshold, some indexed signature of the smaller is also a signature of the larger. The smaller set
    needs a higher fraction of its tokens matched, so its prefix is shorter.
    """
    min_match_size = -(-percent * size // 100)
    max_misses = size - min_match_size
    max_misses_if_smaller = size - -(-2 * percent * size // (100 + percent))
    signatures = {}
    # Both sets must combine tokens the same way, so use the smaller set's size, rounded down to a power of two.
    for bits in range(min_match_size.bit_length(), size.bit_length() + 1):
        for signature, misses in _iter_prefix_signatures(
            tokens, size - len(tokens), max_misses, _classes(1 << bits - 1, percent)
        ):
            signatures[signature] = (
                bits == size.bit_length() and misses <= max_misses_if_smaller
            )
    return signatures


def _classes(size: int, percent: int) -> int:
    """Return the number of classes to partition frequent tokens into.

    Combining tokens only within a class limits the number of signatures. Each class consumes one token for pairs and
    two for triples, and any set of this size must have enough left to complete its prefix. With 0 classes, all tokens
    are indexed individually.
    """
    min_overlap = -(-percent * size // 100)
    return min(size - min_overlap + 1, (min_overlap - 1) // 3)


def _iter_prefix_signatures(
    tokens: list[int], misses: int, max_misses: int, num_classes: int
) -> Iterator[tuple[int, int]]:
    """Yield signatures, rarest token first, until a set sharing none of them would lack more than `max_misses` tokens.

    Each is paired with the minimum number of tokens missing from a set that shares none of the earlier signatures.
    """
    tokens_by_class = defaultdict(list)
    for token in tokens:
        if misses > max_misses:
            return
        level = token >> TOKEN_BITS
        n_extra_tokens = (
            (level >= _FREQUENT_LEVEL) + (level >= HOT_LEVEL) if num_classes else 0
        )
        previous_tokens = (
            tokens_by_class[n_extra_tokens, token % num_classes]
            if n_extra_tokens
            else []
        )
        for extra_tokens in combinations(previous_tokens, n_extra_tokens):
            yield hash((token, *extra_tokens)), misses
        misses += len(previous_tokens) >= n_extra_tokens
        previous_tokens.append(token)

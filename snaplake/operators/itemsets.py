"""Frequent itemset mining and Jaccard nearest-neighbour search for small sets such as bills of materials.

Both enumerate the subsets of each set instead of comparing sets pairwise, so the cost is linear in the number of
sets, even when one item appears in nearly all of them. Sets too large to enumerate are compared pairwise, but
prefix filtering limits the comparisons to sets that share several of their rarest items.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.skew import many_to_many_join, salted_join, with_group_totals
from snaplake.session import checkpoint_to_parquet

# A set of this size has 638 subsets of at least half its size. Larger ("wide") sets are matched by item combinations.
MAX_ENUMERATED_SIZE = 10
_COMBINATION_SIZE = 4


def explode_subsets(sets: DataFrame, min_size: Column) -> DataFrame:
    """Return one row per `subset` of the `items` array with at least `min_size` elements, preserving item order."""
    masks = F.expr("sequence(1, shiftleft(1, size(items)) - 1)")
    return (
        sets.filter(F.size("items") >= F.greatest(min_size, F.lit(1)))
        .withColumn("_mask", F.explode(masks))
        .filter(F.bit_count("_mask") >= min_size)
        .withColumn(
            "subset",
            F.expr("filter(items, (item, index) -> bit_get(_mask, index) = 1)"),
        )
        .drop("_mask")
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, min_size: int = 2
) -> DataFrame:
    """Return each set of `items` that at least `min_support` owners have within one basket, with its `support`.

    `baskets` has an `owner` and a short sorted array of distinct `items`. Support counts distinct owners rather
    than baskets, which is why MLlib's FP-growth is not used.
    """
    distinct_baskets = (
        baskets.filter(F.size("items") >= min_size).select("owner", "items").distinct()
    )
    with_counts = with_group_totals(
        distinct_baskets, ["owner"], {"baskets": F.count("*")}
    )
    # Single-basket owners cannot be double-counted, so pre-aggregate them into a count before the shuffle.
    weighted = with_counts.groupBy(
        "items", F.when(F.col("baskets") > 1, F.col("owner")).alias("owner")
    ).count()
    return (
        explode_subsets(weighted, F.lit(min_size))
        .groupBy("subset", "owner")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.col("subset").alias("items"))
        .agg(F.expr("sum(if(owner IS NULL, count, 1)) AS support"))
        .filter(F.col("support") >= min_support)
    )


def nearest_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find the candidate with the highest Jaccard similarity to each query (non-candidate) set. The search is exact.

    `members` has one row per distinct `id` and `item`, with a boolean `is_candidate` that is constant per id.
    Returns `id`, `size`, `nearest` and `similarity`; the last two are null if no candidate reaches `threshold`.
    Ties are broken by the smallest candidate id.
    """
    with_sizes = checkpoint_to_parquet(
        with_group_totals(members, ["id"], {"size": F.count("*")})
    )
    matches = _match_by_subsets(
        with_sizes.filter(F.col("size") <= MAX_ENUMERATED_SIZE), threshold
    )
    if not with_sizes.filter(F.col("size") > MAX_ENUMERATED_SIZE).isEmpty():
        matches = matches.unionByName(_match_by_combinations(with_sizes, threshold))
    similarity = F.col("shared") / (
        F.col("size") + F.col("nearest_size") - F.col("shared")
    )
    best_matches = (
        matches.withColumn("similarity", similarity)
        .filter(F.col("similarity") >= threshold)
        .groupBy("id")
        .agg(F.expr("min(struct(-similarity AS negated, nearest)) AS best"))
    )
    queries = with_sizes.filter("NOT is_candidate").select("id", "size").distinct()
    return queries.join(best_matches, "id", "left").selectExpr(
        "id", "size", "best.nearest", "-best.negated AS similarity"
    )


def _match_by_subsets(members: DataFrame, threshold: float) -> DataFrame:
    """Match each subset of a query set to the smallest candidate that contains it.

    For a given shared subset, the smallest candidate is the most similar. One candidate per subset is therefore
    enough, and a set's best match is the best across its subsets.
    """
    sets = members.groupBy("id", "is_candidate", "size").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    subsets = explode_subsets(sets, _min_overlap(threshold))
    smallest_candidates = (
        subsets.filter("is_candidate")
        .groupBy("subset")
        .agg(F.expr("min(struct(size AS nearest_size, id AS nearest)) AS smallest"))
    )
    matches = salted_join(
        subsets.filter("NOT is_candidate").select("id", "size", "subset"),
        smallest_candidates,
        ["subset"],
    )
    return matches.select("id", "size", "smallest.*", F.size("subset").alias("shared"))


def find_wide_candidates(
    members: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the `set` hash of each id, and the pairs involving a wide set that may reach the threshold.

    Identical sets are deduplicated first. With items ordered by ascending frequency, two sufficiently similar sets
    must share a combination of several prefix items, not just one, which is very rare for unrelated sets.
    """
    members = members.filter(F.col("size") > MAX_ENUMERATED_SIZE * threshold)
    shared_items = with_group_totals(members, ["item"], {"uses": F.count("*")}).filter(
        "uses > 1"
    )
    items = F.sort_array(F.collect_list(F.struct("uses", "item")))["item"].alias(
        "items"
    )
    sets = shared_items.groupBy("id", "is_candidate", "size").agg(items)
    sets = checkpoint_to_parquet(
        sets.withColumn("set", F.sha2(F.to_json(F.struct("size", "items")), 256))
    )
    distinct_sets = checkpoint_to_parquet(
        sets.groupBy("set", "is_candidate").agg(
            F.expr("min(struct(id, size, items)) AS least")
        )
    )
    distinct_sets = distinct_sets.select("set", "is_candidate", "least.*")
    signatures = checkpoint_to_parquet(_explode_signatures(distinct_sets, threshold))
    query_signatures = signatures.filter("NOT is_candidate").select(
        "signature", "set", "size"
    )
    candidate_signatures = signatures.filter("is_candidate").selectExpr(
        "signature", "set AS nearest_set", "size AS nearest_size"
    )
    pairs = checkpoint_to_parquet(
        many_to_many_join(query_signatures, candidate_signatures, ["signature"])
        .filter(
            F.least("size", "nearest_size")
            >= F.greatest("size", "nearest_size") * threshold
        )
        .select("set", "nearest_set")
        .distinct()
    )
    candidate_sets = distinct_sets.filter("is_candidate").selectExpr(
        "set AS nearest_set",
        "id AS nearest",
        "size AS nearest_size",
        "items AS nearest_items",
    )
    query_sets = distinct_sets.filter("NOT is_candidate").select("set", "size", "items")
    return sets, salted_join(
        salted_join(pairs, candidate_sets, ["nearest_set"]), query_sets, ["set"]
    )


def _match_by_combinations(members: DataFrame, threshold: float) -> DataFrame:
    """Return the best match and its overlap for each query set, among the pairs that involve a wide set."""
    sets, pairs = find_wide_candidates(members, threshold)
    scored_pairs = pairs.withColumn(
        "shared", F.size(F.array_intersect("items", "nearest_items"))
    )
    sort_key = "struct(-shared / (size + nearest_size - shared), nearest, nearest_size, shared)"
    best_matches = scored_pairs.groupBy("set").agg(F.expr(f"min({sort_key}) AS best"))
    matches = salted_join(
        sets.filter("NOT is_candidate").select("id", "size", "set"),
        best_matches,
        ["set"],
    )
    return matches.select(
        "id", "size", "best.nearest_size", "best.nearest", "best.shared"
    )


def _explode_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `signature`: a hashed combination of prefix items, tagged to match only the opposite side.

    Items are hashed into as many buckets as the smaller set of a pair allows, and combined within each bucket. The
    prefix is extended until any set sharing none of its combinations would fall short of the required overlap.
    """
    overlap_ratio = threshold / (1 + threshold)

    # Nested so that they are serialized with the task, and executors do not need this package installed.
    def ceil_with_tolerance(value: float) -> int:
        return math.ceil(value - 1e-9)

    def get_size_band(size: int) -> int:
        low_bits = max(size.bit_length() - 2, 0)
        return size >> low_bits << low_bits

    def iter_prefix_combinations(
        items: list[int], overlap: int, band: int
    ) -> Iterator[tuple[int, ...]]:
        min_overlap = ceil_with_tolerance(2 * overlap_ratio * band)
        num_other_items = min(_COMBINATION_SIZE, min_overlap) - 1
        num_buckets = max((min_overlap - 1) // (_COMBINATION_SIZE - 1), 1)
        buckets = defaultdict(list)
        misses_left = len(items) - overlap
        for item in items:
            if misses_left < 0:
                return
            bucket = buckets[item % num_buckets]
            yield from (
                (band, item, *other_items)
                for other_items in combinations(bucket, num_other_items)
            )
            misses_left -= len(bucket) >= num_other_items
            bucket.append(item)

    def iter_signatures(
        items: list[int], size: int, is_candidate: bool
    ) -> Iterator[int]:
        for combination in iter_prefix_combinations(
            items,
            ceil_with_tolerance(
                overlap_ratio * (size + max(size, MAX_ENUMERATED_SIZE + 1))
            ),
            get_size_band(size),
        ):
            yield hash((is_candidate, *combination))
        if size > MAX_ENUMERATED_SIZE:
            min_match_size = ceil_with_tolerance(threshold * size)
            for band in set(map(get_size_band, range(min_match_size, size + 1))):
                for combination in iter_prefix_combinations(
                    items,
                    ceil_with_tolerance(
                        overlap_ratio * (size + max(band, min_match_size))
                    ),
                    band,
                ):
                    yield hash((not is_candidate, *combination))

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                chunk = batch.slice(start, 500)
                signatures_per_row = map(
                    iter_signatures,
                    *(
                        chunk[name].to_pylist()
                        for name in ("items", "size", "is_candidate")
                    ),
                )
                signature_lists = pa.array(
                    [list(set(signatures)) for signatures in signatures_per_row],
                    pa.list_(pa.int64()),
                )
                yield chunk.drop_columns("items").append_column(
                    "signatures", signature_lists
                )

    hashed_sets = sets.select(
        "set",
        "is_candidate",
        "size",
        F.expr("transform(items, item -> xxhash64(item)) AS items"),
    )
    with_signatures = hashed_sets.mapInArrow(
        add_signatures,
        "set string, is_candidate boolean, size long, signatures array<long>",
    )
    return with_signatures.select(
        "set", "is_candidate", "size", F.explode("signatures").alias("signature")
    )


def _min_overlap(threshold: float) -> Column:
    """Return the minimum overlap a set needs to reach the threshold, erring low to allow for floating-point error."""
    return F.ceil(F.col("size") * threshold - 1e-9)

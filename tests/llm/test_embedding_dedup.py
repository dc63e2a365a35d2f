import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import embedding_dedup, queries
from snaplake.llm.embedding_dedup import (
    cluster_embeddings,
    build_similarity_graph,
    estimate_num_passes,
)
from tests.llm.support import find_connected_components
from tests.support import assert_rows_equal, make_df, collect_records, settings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return make_df(
        spark, enumerate(np.asarray(vectors).tolist()), VECTORS_SCHEMA
    ).repartition(3)


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return randomly oriented unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_edge_counts_and_clusters_match_brute_force(spark, any_size):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((500, 32))
    tight_cluster = base[0] + 0.05 * rng.standard_normal((300, 32))
    loose_cluster = base[1] + rng.uniform(0.05, 0.3, (1500, 1)) * rng.standard_normal(
        (1500, 32)
    )
    chain = [base[2:3]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    borderline = [
        make_vectors_at_cosine(rng, base[100:150], 0.9501),
        make_vectors_at_cosine(rng, base[150:200], 0.9499),
    ]
    duplicates = [np.repeat(base[3:4], 100, axis=0), 4 * base[3:5], loose_cluster[:20]]
    vectors = rng.permutation(
        np.concatenate(
            [base, tight_cluster, loose_cluster, *chain, *borderline, *duplicates]
        )
    )
    assert_rows_equal(
        cluster_embeddings(table(spark, vectors), recall=0.999999),
        brute_force_dedup(vectors),
    )


def test_recall_at_threshold_across_tasks_and_batches(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((4000, 64))
    vectors = table(
        spark, np.concatenate([base, make_vectors_at_cosine(rng, base, 0.951)])
    ).toDF("key", "vector")
    small_batch_config = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "777",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_config):
        edges = collect_records(
            build_similarity_graph(
                vectors, 0.95, 16, estimate_num_passes(8000, 0.95, 16, 0.95), seed=0
            ).pairs
        )
    assert all(edge["dst"] - edge["src"] == 4000 for edge in edges)
    assert len(edges) >= 0.93 * 4000


@pytest.mark.parametrize("mutual", [0.85, 0.7])
def test_recall_within_dense_cluster(spark, mutual):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(rng, np.ones((3000, 128)), math.sqrt(mutual))
    vectors = np.concatenate([cluster, make_vectors_at_cosine(rng, cluster, 0.951)])
    result_df = cluster_embeddings(table(spark, vectors), window=4).select(
        "vec_id", "component_id"
    )
    component_ids = dict(result_df.collect())
    assert (
        sum(
            component_ids[vec_id] == component_ids[vec_id + 3000]
            for vec_id in range(3000)
        )
        >= 0.998 * 3000
    )


def test_finds_edges_between_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE", 64)
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((3, 32))
    centroids = np.concatenate(
        [centroids, make_vectors_at_cosine(rng, centroids, 0.96)]
    )
    vectors = make_vectors_at_cosine(rng, np.repeat(centroids, 150, axis=0), 0.999999)
    assert_rows_equal(
        cluster_embeddings(table(spark, vectors), window=4), brute_force_dedup(vectors)
    )


@pytest.mark.parametrize("threshold", [0.95, 0.99999])
def test_pairs_within_quantization_error_of_threshold_use_exact_similarity(
    spark, threshold
):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((200, 48))
    neighbors = [
        make_vectors_at_cosine(rng, base[:100], threshold + 1e-9),
        make_vectors_at_cosine(rng, base[100:], threshold - 1e-9),
    ]
    vectors = table(spark, np.concatenate([base, *neighbors])).toDF("key", "vector")
    graph = build_similarity_graph(vectors, threshold, window=400, passes=1, seed=0)
    assert_rows_equal(graph.pairs, [(vec_id, vec_id + 200) for vec_id in range(100)])


@pytest.mark.parametrize("width", [1, 2, 64, 3000])
def test_quantized_angles_stay_within_error_bounds(width):
    vectors = np.random.default_rng(5).standard_cauchy((300, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized, errors = embedding_dedup._quantize_vectors(unit_vectors)
    exact_angles, approx_angles = (
        np.arccos(np.clip(matrix @ matrix.T, -1, 1))
        for matrix in (unit_vectors, embedding_dedup._normalize_vectors(quantized))
    )
    assert (np.abs(exact_angles - approx_angles) <= np.add.outer(errors, errors)).all()


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (23, [-1.0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]] + [
        (23, 1, 23, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    conflicting_cols_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"label": F.lit(1), "key": F.lit("x")}
    )
    assert_rows_equal(cluster_embeddings(conflicting_cols_df), expected)
    assert cluster_embeddings(make_df(spark, [], VECTORS_SCHEMA)).count() == 0


def test_query_edge_counts_match_brute_force_on_full_table(spark, small_archive):
    rows = collect_records(
        queries.read_table(spark, small_archive, "embeddings").orderBy("vec_id")
    )
    result_df = queries.find_near_duplicate_vectors(spark, small_archive).orderBy(
        "vec_id"
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert [row["n_links"] for row in collect_records(result_df)] == [
        n_links for _, n_links, *_ in expected
    ]

import random
import string
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.llm import jaccard_join, key_filters, queries
from snaplake.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_pairs,
    compute_signatures,
)
from snaplake.llm.shingle_sets import HOT_LEVEL, TOKEN_BITS, shingle_sets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    apply_random_edits,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_records

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWER_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_jaccard_join(texts, width=5, percent=80):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    pair_stats = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
    )
    edges = [
        pair for pair in pair_stats if pair[2] and 100 * pair[2] >= percent * pair[3]
    ]
    roots = find_connected_components(shingles, [edge[:2] for edge in edges])
    return edges, [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_edge_case_corpus():
    """Build a corpus with duplicates, chained near-duplicates, pairs near the threshold and a widely shared passage."""
    base = generate_text("base", 120)
    passage = generate_text("passage", 90)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉLAN",
        "élan",
        "a b c d",
        "A\x0bB\x0cC\rD",
        "a b c d e",
        "a b c d e f",
    ]
    texts += [base] * 12 + [
        apply_random_edits(base, 1 + seed % 3, seed) for seed in range(90)
    ]
    texts += [f"{passage} {generate_text(seed, 2 + seed % 30)}" for seed in range(90)]
    chain = generate_text("chain", 200)
    texts += [chain := apply_random_edits(chain, 3, step) for step in range(15)]
    words = generate_text("cut", 104).split()
    texts += [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "la " * 500,
        "la " * 7,
    ]
    texts += [
        long_text := generate_text("long", 30_000),
        apply_random_edits(long_text, 200, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, any_size):
    texts = make_edge_case_corpus()
    assert_rows_equal(
        cluster_by_jaccard(make_documents_df(spark, texts)),
        brute_force_jaccard_join(dict(enumerate(texts)))[1],
    )


def test_detects_hot_shingles_that_are_frequent_only_across_batches(spark, monkeypatch):
    monkeypatch.setattr("snaplake.llm.shingle_sets._OCCURRENCES_PER_SAMPLE", 2)
    monkeypatch.setattr("snaplake.llm.shingle_sets._HOT_SHARE", 2.0)
    passage = generate_text("passage", 60)
    texts = [
        f"{passage} {generate_text(doc_id // 2, 3)} x{doc_id}" for doc_id in range(300)
    ]
    rows = collect_records(
        shingle_sets(make_documents_df(spark, texts), "doc_id", "text", 5, 80).sets
    )
    assert len(rows) == 300
    assert {
        sum(token >> TOKEN_BITS >= HOT_LEVEL for token in row["tokens"]) for row in rows
    } == {56}


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 50)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, width, percent):
    texts = make_edge_case_corpus()
    first_id_by_set = {}
    canonical_ids = {
        doc_id: first_id_by_set.setdefault(
            frozenset(get_shingles(text, width)) or doc_id, doc_id
        )
        for doc_id, text in enumerate(texts)
    }
    edges, members = find_jaccard_pairs(
        make_documents_df(spark, texts), width=width, percent=percent
    )
    assert_rows_equal(
        edges,
        brute_force_jaccard_join(
            {doc_id: texts[doc_id] for doc_id in first_id_by_set.values()},
            width,
            percent,
        )[0],
    )
    assert_rows_equal(members, canonical_ids.items())


def test_handles_more_buckets_than_tasks(spark, monkeypatch):
    monkeypatch.setattr("snaplake.llm.shingle_sets._TOKENS_PER_BUCKET", 3000)
    monkeypatch.setattr("snaplake.llm.buckets._MOST_TASKS", 1)
    texts = make_edge_case_corpus()
    assert_rows_equal(
        cluster_by_jaccard(make_documents_df(spark, texts)),
        brute_force_jaccard_join(dict(enumerate(texts)))[1],
    )


def test_query_matches_brute_force_on_full_table(spark, small_archive):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_records(
            queries.read_table(spark, small_archive, "documents")
        )
    }
    assert_rows_equal(
        queries.find_near_duplicate_documents(spark, small_archive),
        brute_force_jaccard_join(texts)[1],
    )


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(1, 150), st.integers(50, 100))
def test_similar_sets_share_a_signature(rng, overlap, percent):
    num_unshared = overlap * 100 // percent - overlap
    num_small_only = rng.randint(0, num_unshared // 2)
    levels = rng.sample([1, 3, 5, 9, HOT_LEVEL + 4], rng.randint(1, 3))
    tokens = [
        rng.choice(levels) << TOKEN_BITS | rng.getrandbits(TOKEN_BITS)
        for _ in range(overlap + num_unshared)
    ]
    if rng.random() < 0.5:
        tokens.sort(reverse=True)
    small = sorted(tokens[: overlap + num_small_only])
    large = sorted(tokens[:overlap] + tokens[overlap + num_small_only :])
    indexed = {
        signature
        for signature, is_indexed in compute_signatures(
            small, len(small), percent
        ).items()
        if is_indexed
    }
    assert indexed & set(compute_signatures(large, len(large), percent))


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark):
    base = generate_text("hot", 200)
    sets_df = shingle_sets(
        make_documents_df(
            spark, [apply_random_edits(base, 1, seed) for seed in range(1000)]
        ),
        "doc_id",
        "text",
        5,
        80,
    ).sets
    assert 999 <= jaccard_join._generate_hub_candidates(sets_df, 80).count() < 5000


def test_shared_passage_alone_generates_no_candidates(spark):
    passage = generate_text("passage", 170)
    texts = [f"{passage} {generate_text(seed, 30)}" for seed in range(300)]
    sets_df = shingle_sets(
        make_documents_df(spark, texts), "doc_id", "text", 5, 80
    ).sets
    assert (
        jaccard_join._generate_cross_label_candidates(
            sets_df.withColumn("label", F.col("key")), 80
        ).count()
        == 0
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(key_filters, "_MOST_BROADCAST_KEYS", broadcast_limit)
    a, b, c = (generate_text(seed, 100) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (7, apply_random_edits(a, 1, 0)),
        (None, a),
        (None, b),
        (None, b),
        (8, None),
        (9, None),
        (9, c),
    ]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"row_key": F.lit(1), "kept": F.lit("x")}
    )
    expected = [(5, a), (None, b), (8, None), (9, None), (9, c)]
    assert_rows_equal(drop_near_duplicates(docs), [(*row, 1, "x") for row in expected])


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0

"""Tests for BM25 search. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import lexical_search, queries
from snaplake.llm.lexical_search import StratifiedPostings, build_index, search
from snaplake.session import checkpoint_to_parquet
from tests.llm.support import ascii_lower, load_corpus_sql, make_documents_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_records,
)

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def brute_force_bm25(rows, items, top_k=10, k1=8, b=75):
    doc_tfs = [
        (doc_id, tfs) for doc_id, text in rows if (tfs := Counter(extract_terms(text)))
    ]
    n = len(doc_tfs)
    total_length = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)

    def score(query_tfs, tfs):
        norm = 100 - b + b * tfs.total() * n // total_length
        idfs = {
            term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freqs[term] + 1)))
            for term in query_tfs & tfs
        }
        return sum(
            query_tfs[t] * idf * (10**9 * tfs[t] // (1000 * tfs[t] + k1 * norm))
            for t, idf in idfs.items()
        )

    for item_id, text in items:
        query_tfs = Counter(extract_terms(text))
        scored = sorted(
            (-score(query_tfs, tfs), doc_id is None, doc_id) for doc_id, tfs in doc_tfs
        )
        for rank, (neg_score, _, doc_id) in enumerate(scored[:top_k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def generate_random_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = [f"{stem}{i}" for i in range(150) for stem in ("w", "W", "é", "É")]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    lengths = [int(max_words ** rng.random()) for _ in range(count)]
    return [
        "".join(
            word + rng.choice(" _\n-\0") for word in rng.choices(words, weights, k=n)
        )
        for n in lengths
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "broadcast_bytes"), [(10**7, 10**7), (8_000, 0)]
)
def test_rankings_match_brute_force(
    spark, as_if_huge, monkeypatch, shard_bytes, broadcast_bytes
):
    monkeypatch.setattr(lexical_search, "_MOST_BROADCAST_BYTES", broadcast_bytes)
    texts = generate_random_texts(0, 600, 400)
    texts += [texts[7]] * 300
    items = list(enumerate(generate_random_texts(1, 40, 30) + [texts[7]]))
    index = checkpoint_to_parquet(
        build_index(make_documents_df(spark, texts), shard_bytes=shard_bytes)
    )
    results_df = search(
        index, make_df(spark, items, ITEMS_SCHEMA), queries_per_block=15
    )
    assert_rows_equal(results_df, brute_force_bm25(enumerate(texts), items))


def test_supports_custom_parameters_and_string_ids(spark):
    rows = [
        (f"d{i}", text) for i, text in enumerate(generate_random_texts(2, 100, 100))
    ]
    items = list(enumerate(generate_random_texts(3, 10, 10)))
    index = checkpoint_to_parquet(
        build_index(
            make_df(spark, rows, "key string, body string"), 100, 10**6, "key", "body"
        )
    )
    assert_rows_equal(
        search(index, make_df(spark, items, ITEMS_SCHEMA), top=3, k1=20),
        brute_force_bm25(rows, items, 3, 20, 100),
    )


def test_postings_are_grouped_by_stratum_and_then_by_frequency(spark):
    index = build_index(
        make_documents_df(
            spark, ["a b", "a a", "b A", "a a a a a a a b b b", "..."], parts=1
        )
    )
    rows = {row["term"]: row for row in collect_records(index)}
    runs = [rows["a"][name] for name in ("norms", "tfs", "sizes", "members")]
    assert runs == [[62, 62, 212], [2, 1, 7], [1, 2, 1], [1, 0, 2, 3]]
    assert (rows[""]["documents"], rows[""]["ids"]) == (4, [0, 1, 2, 3])


def test_prunes_strata_that_cannot_reach_top_k(spark, monkeypatch):
    texts = ["sought" + " filler" * 10 * i for i in range(100)]
    postings = (
        build_index(make_documents_df(spark, texts, parts=1))
        .filter("term = 'sought'")
        .toArrow()
    )
    strata = StratifiedPostings(postings.combine_chunks().to_batches()[0], k1=8)
    visited = []
    original_visit = strata.visit
    monkeypatch.setattr(
        strata,
        "visit",
        lambda cells, weights: visited.extend(cells) or original_visit(cells, weights),
    )
    doc_indices, scores = strata.best(np.array([0]), np.array([1]), top=10)
    assert doc_indices.tolist() == list(range(10)) and len(visited) < 20
    for min_score, expected in ((scores[1], [0, 1]), (scores[0] + 1, [])):
        visited.clear()
        assert (
            strata.best(np.array([0]), np.array([1]), 10, min_score)[0].tolist()
            == expected
            == visited
        )


@pytest.mark.parametrize("shards_per_pilot", [1, 2, 10**6])
def test_ties_with_pilot_shards_are_broken_by_doc_id(spark, shards_per_pilot):
    texts = [*["a tie"] * 200, *generate_random_texts(4, 200, 40), "a rarity"]
    items = list(enumerate(["tie", "rarity", *generate_random_texts(5, 10, 10)]))
    index = checkpoint_to_parquet(
        build_index(make_documents_df(spark, texts), shard_bytes=1_000)
    )
    results_df = search(
        index, make_df(spark, items, ITEMS_SCHEMA), shards_per_pilot=shards_per_pilot
    )
    assert_rows_equal(results_df, brute_force_bm25(enumerate(texts), items))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i % 70_000}" for i in range(300_000)) + " last"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (4, "A-B"),
        (6, long_text),
        (7, "c"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (None, "a a"),
        (4, "last b"),
        (4, "last b"),
        (5, long_text),
    ]
    conflicting_cols = dict.fromkeys(
        ["term", "row", "query", "score", "rank", "id"], F.lit("x")
    )
    index = checkpoint_to_parquet(
        build_index(
            make_df(spark, rows, "doc_id long, text string").withColumns(
                conflicting_cols
            )
        )
    )
    assert_rows_equal(
        search(
            index, make_df(spark, items, ITEMS_SCHEMA).withColumns(conflicting_cols)
        ),
        brute_force_bm25(rows, items),
    )
    assert search(index, make_df(spark, [], ITEMS_SCHEMA)).collect() == []
    for texts in ([], [None, "-"]):
        assert (
            search(
                checkpoint_to_parquet(build_index(make_documents_df(spark, texts))),
                make_df(spark, items[:4], ITEMS_SCHEMA),
            ).collect()
            == []
        )


def test_term_in_every_document_returns_no_results(spark):
    index = checkpoint_to_parquet(build_index(make_documents_df(spark, ["the"] * 600)))
    assert search(index, make_df(spark, [(1, "the")], ITEMS_SCHEMA)).collect() == []


def test_benchmark_query_matches_reference_sql(spark, medium_archive):
    results_df = queries.benchmark_matches(spark, medium_archive)
    assert_matches_sql(
        results_df,
        medium_archive,
        "",
        load_corpus_sql(medium_archive, "benchmark_matches"),
    )

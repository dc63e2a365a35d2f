import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm import queries, token_ids
from snaplake.llm.bin_search import best_fit_decreasing, improve_packing
from snaplake.llm.packing import build_sequences, split_into_pieces, pack_pieces
from snaplake.llm.token_ids import Encoder, vocabulary_path
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import make_df, collect_records

VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = Encoder(TOKENIZER.to_str())


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_no_gaps(placements, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


TEXT_FRAGMENTS = [
    "a",
    "é",
    "語",
    "😀",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x85",
    "'s",
    "'",
    "7",
    ".",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_cached_encoding_matches_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())[1:]).to_pylist() == list(
        map(ids_of, texts[1:])
    )


def test_encoder_handles_cache_eviction_and_other_tokenizer_types(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 50)
    for tokenizer in (
        TOKENIZER,
        Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")),
    ):
        encoder = Encoder(tokenizer.to_str())
        for text in (
            generate_text(1, 200),
            generate_text(2, 200),
            generate_text(1, 200),
        ):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(pa.array([text])).to_pylist() == [expected]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_pieces_and_never_adds_bins(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert Counter(length for pieces in bins for length in pieces) == Counter(lengths)
    assert all(0 < sum(pieces) <= 30 for pieces in bins) and len(bins) <= len(
        initial_bins
    )


def compute_min_bins(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimizing bin count and then last-bin fill for each subset."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*dp[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for n, fill, size in candidates
            )
        )
    return dp[-1][0]


def test_local_search_is_nearly_always_optimal_on_small_inputs():
    rng = random.Random(0)
    search_gaps = []
    best_fit_gaps = []
    for _ in range(300):
        lengths = [rng.randint(15, 55) for _ in range(11)]
        initial_bins = best_fit_decreasing(lengths, 100)
        min_bins = compute_min_bins(lengths, 100)
        search_gaps.append(len(improve_packing(initial_bins, 100)) - min_bins)
        best_fit_gaps.append(len(initial_bins) - min_bins)
    assert (
        set(search_gaps) <= {0, 1}
        and sum(search_gaps) <= 9
        and 3 * sum(search_gaps) < sum(best_fit_gaps)
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert sorted(
        map(sorted, improve_packing(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10))
    ) == [[3, 3, 4], [3, 3, 4]]
    rng = random.Random(0)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = sum(lengths) / 1024
    assert (
        len(improve_packing(initial_bins, 1024)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_local_search_stops_only_when_no_swap_increases_squared_fill():
    rng = random.Random(1)
    bins = improve_packing(
        best_fit_decreasing([rng.randint(200, 500) for _ in range(300)], 1024), 1024
    )
    for target, source in permutations(
        [pieces for pieces in bins if sum(pieces) < 1024], 2
    ):
        outgoing, incoming = (
            {sum(subset) for n in range(3) for subset in combinations(pieces, n)}
            for pieces in (target, source)
        )
        gains = [
            added - removed
            for added in incoming
            for removed in outgoing
            if 0 < added - removed <= 1024 - sum(target)
        ]
        assert all(sum(target) + gain <= sum(source) for gain in gains)


@pytest.mark.parametrize(
    ("shortest", "longest", "capacity"), [(1991, 2318, 16384), (1377, 1704, 8192)]
)
def test_local_search_reaches_fixed_point_on_slowly_converging_inputs(
    shortest, longest, capacity
):
    rng = random.Random(0)
    bins = improve_packing(
        best_fit_decreasing(
            [rng.randint(shortest, longest) for _ in range(2000)], capacity
        ),
        capacity,
    )
    assert improve_packing(bins, capacity) == bins


@pytest.mark.parametrize("most_tasks", [1, 100])
def test_documents_round_trip_through_packed_sequences(spark, monkeypatch, most_tasks):
    monkeypatch.setattr("snaplake.llm.buckets._MOST_TASKS", most_tasks)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text("long", 5000),
        *(generate_text(n, n) for n in range(60)),
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, texts), VOCABULARY_PATH, 2, 64
    )
    placements_df = pack_pieces(pieces_df, 64, pieces_per_shard=40)
    assert all(
        row["length"] == 64 for row in collect_records(pieces_df.filter("piece > 0"))
    )
    assert_no_gaps(collect_records(placements_df), 64)
    pieces_by_doc = defaultdict(dict)
    for sequence in collect_records(build_sequences(placements_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for span in sequence["documents"]:
            pieces_by_doc[span["doc_id"]][span["piece"]] = ids[
                span["offset"] : span["offset"] + span["length"]
            ]
    reconstructed = {
        doc_id: [i for piece in range(len(parts)) for i in parts[piece]]
        for doc_id, parts in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*ids_of(text), 2] for doc_id, text in enumerate(texts)
    }


def test_packed_documents_uses_no_more_sequences_than_best_fit(spark, medium_archive):
    rows = collect_records(queries.read_table(spark, medium_archive, "documents"))
    ids = {row["doc_id"]: np.array([*ids_of(row["text"]), 2], "<u4") for row in rows}
    placements = collect_records(queries.packed_documents(spark, medium_archive))
    assert sum(row["length"] for row in placements) == sum(map(len, ids.values()))
    for row in placements:
        assert row["ids_crc32"] == zlib.crc32(
            ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        )
    assert assert_no_gaps(placements, 1024) <= len(
        best_fit_decreasing([row["length"] for row in placements], 1024)
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    pieces_df = make_df(
        spark,
        [(None, 6, "mine", 99)] * 5 + [(1, 4, "mine", 99)] * 5,
        "doc_id long, length int, row string, offset int",
    )
    placements = collect_records(pack_pieces(pieces_df, 10))
    assert (
        assert_no_gaps(placements, 10) == 5
        and [row["row"] for row in placements] == ["mine"] * 10
    )
    with pytest.raises(ValueError, match="5 pieces"):
        pack_pieces(pieces_df, 5)


def test_handles_empty_input(spark):
    assert (
        queries.build_packing_plan(
            make_df(spark, [], DOCUMENTS_SCHEMA).withColumn("ids", F.lit(1))
        ).count()
        == 0
    )

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snaplake.llm import queries
from snaplake.llm.piece_lattice import PieceModel
from snaplake.llm.piece_sampling import decode_pieces, encode_sampled
from snaplake.llm.token_ids import vocabulary_path
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import assert_rows_equal, make_df, collect_records

VOCABULARY_PATH = vocabulary_path(queries.PIECE_VOCABULARY)
MODEL = PieceModel.load(VOCABULARY_PATH)
LIBRARY = SentencePieceProcessor(model_file=VOCABULARY_PATH)
PIECE_IDS = {
    piece_bytes: piece_id
    for piece_id, piece_bytes in enumerate(MODEL.spellings)
    if not LIBRARY.is_byte(piece_id)
}


def sample(texts, alpha=0.5):
    return MODEL.sample(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), alpha
    )


def enumerate_segmentations(data):
    if not data:
        return [()]
    prefix_lengths = (
        length for length in range(1, len(data) + 1) if data[:length] in PIECE_IDS
    )
    return [
        (PIECE_IDS[data[:length]], *rest)
        for length in prefix_lengths
        for rest in enumerate_segmentations(data[length:])
    ]


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("there", 0.0), ("station", 0.2), ("né  on", 0.1), ("undo it", 0.5)],
)
def test_samples_follow_exact_segmentation_distribution(text, alpha):
    weights = {
        ids: math.exp(alpha * MODEL.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".encode())
    }
    sample_counts = Counter(map(tuple, sample([text] * 50_000, alpha).to_pylist()))
    assert set(sample_counts) <= set(weights)
    total = sum(weights.values())
    assert (
        sum(
            abs(sample_counts[ids] / 50_000 - weight / total)
            for ids, weight in weights.items()
        )
        / 2
        < 0.025
    )


def test_large_alpha_selects_most_likely_segmentation():
    best = max(
        enumerate_segmentations(b" thereabouts"),
        key=lambda ids: MODEL.log_probabilities[list(ids)].sum(),
    )
    assert sample(["thereabouts"] * 5, 500.0).to_pylist() == [list(best)] * 5


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(
            st.sampled_from("ab é▁\n\t\x00🦩𐍈語<s>") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_decoding_is_lossless(texts):
    assert MODEL.decode(sample(texts)).to_pylist() == texts


def test_sentencepiece_decodes_sampled_ids():
    texts = [generate_text(1, 300), "  two  spaces ", "🦩 is rare", "a" * 5000]
    assert LIBRARY.decode(sample(texts).to_pylist()) == texts


@pytest.mark.parametrize(
    "phrase", ["यह एक वाक्य है। ", "이것은 문장입니다. ", "这是一个没有空格的句子。"]
)
def test_long_non_latin_texts_split_into_small_lattices(phrase):
    text = phrase * 20_000
    assert max(map(len, MODEL.split(pa.array([text])).distinct.to_pylist())) < len(
        phrase
    )
    assert LIBRARY.decode(sample([text]).to_pylist()) == [text]


def test_decode_handles_special_and_invalid_ids():
    id_lists = pa.array(
        [[1, PIECE_IDS[b" the"], None, 10**6, -5, 2], [int(MODEL.byte_ids[0xC3])]],
        pa.list_(pa.int32()),
    )
    assert MODEL.decode(id_lists).to_pylist() == ["the", "\ufffd"]


def test_ids_depend_on_key_and_seed_but_not_on_partitioning(spark):
    texts = [
        None,
        "",
        generate_text("long", 200_000),
        *[generate_text("same", 100)] * 8,
    ]

    def sample_ids(num_partitions, seed):
        encoded_df = encode_sampled(
            make_documents_df(spark, texts, num_partitions).withColumn(
                "seed", F.lit(1)
            ),
            VOCABULARY_PATH,
            seed=seed,
        )
        return {
            row["doc_id"]: row["ids"] and tuple(row["ids"])
            for row in collect_records(encoded_df)
        }

    baseline = sample_ids(1, 0)
    assert baseline == sample_ids(5, 0) != sample_ids(1, 1)
    assert (
        baseline[0] is None
        and not baseline[1]
        and len({baseline[doc_id] for doc_id in range(3, 11)}) == 8
    )
    assert_rows_equal(
        decode_pieces(
            encode_sampled(make_documents_df(spark, texts), VOCABULARY_PATH),
            VOCABULARY_PATH,
        ),
        enumerate(texts),
    )


def test_handles_null_keys_duplicates_and_empty_input(spark):
    first, second = collect_records(
        encode_sampled(
            make_df(
                spark, [(None, generate_text(0, 50))] * 2, "doc_id long, text string"
            ),
            VOCABULARY_PATH,
        )
    )
    assert first == second and first["lossless"]
    assert (
        encode_sampled(make_df(spark, [], DOCUMENTS_SCHEMA), VOCABULARY_PATH).count()
        == 0
    )


def test_sampled_segmentations_are_lossless_on_full_table(spark, medium_archive):
    lossless_df = queries.sampled_segmentations(spark, medium_archive).filter(
        "lossless"
    )
    assert (
        lossless_df.count()
        == queries.read_table(spark, medium_archive, "documents").count()
    )

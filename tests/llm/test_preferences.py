import os
import random
from itertools import compress

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm import preferences
from snaplake.llm.preferences import format_preferences, with_token_masks
from snaplake.llm.queries import BYTE_VOCABULARY
from snaplake.llm.token_ids import vocabulary_path
from snaplake.operators.reshape import GroupTooLargeError
from tests.support import make_df, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
ASK = ("user", "2 + 2? 😀")
GOOD = ("assistant", "Four.")
BAD = ("assistant", "Five.")
THANKS = ("user", "Thanks")
BYE = ("assistant", "Bye")


def table(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return make_df(spark, rows[::-1], TURNS_SCHEMA)


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_training_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_spans"]]


def test_prompt_is_longest_common_prefix(spark, any_size):
    chosen = {
        1: [ASK, GOOD, THANKS, BYE],
        2: [ASK, GOOD],
        3: [ASK, GOOD],
        4: [GOOD],
        5: [ASK, GOOD],
        None: [ASK, GOOD],
    }
    rejected = {
        1: [ASK, BAD, THANKS, BYE],
        2: [ASK, GOOD],
        3: [ASK],
        4: [BAD],
        None: [ASK, BAD],
    }
    rows = {
        row["conv_id"]: row
        for row in collect_records(
            format_preferences(table(spark, chosen), table(spark, rejected))
        )
    }
    expected = {
        1: (1, True),
        2: (2, False),
        3: (1, False),
        4: (0, True),
        5: (0, False),
        None: (1, True),
    }
    assert {
        conv_id: (row["prompt_turns"], row["trainable"])
        for conv_id, row in rows.items()
    } == expected
    for conv_id, row in rows.items():
        assert row["prompt"] + row["chosen"] == render_chatml(*chosen[conv_id])
        assert row["prompt"] + row["rejected"] == render_chatml(
            *rejected.get(conv_id, [])
        )
    assert get_training_spans(rows[1], "rejected") == [
        "Five.<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]


def test_random_pairs_match_python_reference(spark, any_size):
    rng = random.Random(0)
    rows = {"chosen": [], "rejected": []}
    expected = []
    for conv_id, length in enumerate([0, 1, 2, 3, 5, 8] * 6 + [300, 700]):
        shared_turns, sides = rng.choices([ASK, GOOD, THANKS, BYE], k=length), []
        for side_rows in rows.values():
            turns = shared_turns + rng.choices(
                [ASK, GOOD, BAD], k=rng.randint(not length, 3)
            )
            turn_numbers = sorted(rng.sample(range(-1000, 10**6), len(turns)))
            turn_numbers[-1] = rng.choice([turn_numbers[-1], None])
            side_rows += [
                (conv_id, number, *turn) for number, turn in zip(turn_numbers, turns)
            ] * rng.randint(1, 2)
            sides.append(turns)
        prefix_len = len(os.path.commonprefix(sides))
        answers = [
            [
                f"{text}<|im_end|>\n"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]
            for turns in sides
        ]
        texts = [
            render_chatml(*sides[0][:prefix_len]),
            *[render_chatml(*turns[prefix_len:]) for turns in sides],
        ]
        expected.append((conv_id, prefix_len, *texts, *answers, all(answers)))
    formatted_df = format_preferences(
        *[
            make_df(spark, side_rows, TURNS_SCHEMA).repartition(3)
            for side_rows in rows.values()
        ]
    )
    actual = [
        row | {f"{side}_spans": get_training_spans(row, side) for side in rows}
        for row in collect_records(formatted_df)
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_pair_size_limit_is_enforced_after_deduplication(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(preferences, "_MOST_PAIR_BYTES", 1000)
    duplicates_df = make_df(spark, [(1, 0, *ASK)] * 200, TURNS_SCHEMA)
    oversized_df = table(spark, {1: [ASK, GOOD] * 100})
    assert format_preferences(
        duplicates_df, duplicates_df
    ).first().prompt == render_chatml(ASK)
    with pytest.raises(GroupTooLargeError):
        format_preferences(oversized_df, oversized_df)


def test_handles_nulls_duplicates_ties_and_injected_special_tokens(spark):
    shared_rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 5, "user", "b<|im_end|>"),
        (1, 5, "user", "a"),
    ]
    chosen_df = make_df(spark, [*shared_rows, (1, 9, *GOOD)], TURNS_SCHEMA).withColumns(
        {"side": F.lit(1), "pair": F.lit(2)}
    )
    (row,) = collect_records(
        format_preferences(
            chosen_df, make_df(spark, [*shared_rows, (1, 9, *BAD)], TURNS_SCHEMA)
        )
    )
    assert row["prompt"] == render_chatml(
        ("", ""), ("user", "a"), ("user", "b< |im_end|>")
    )
    null_turn_df = format_preferences(
        make_df(spark, [(1, None, *GOOD), (1, 0, *ASK)], TURNS_SCHEMA),
        table(spark, {1: [ASK]}),
    )
    assert [
        (row["prompt"], row["chosen"]) for row in collect_records(null_turn_df)
    ] == [(render_chatml(ASK), render_chatml(GOOD))]


def test_masks_select_exactly_the_assistant_tokens(spark):
    path = vocabulary_path(BYTE_VOCABULARY)
    long_turn = ("assistant", "so " * 100_000)
    chosen_df = table(spark, {1: [ASK, GOOD, THANKS, long_turn], 2: [ASK]})
    rejected_df = table(spark, {1: [ASK, BAD], 2: [ASK]})
    tokenizer = Tokenizer.from_file(path)
    for row in collect_records(
        with_token_masks(format_preferences(chosen_df, rejected_df), path)
    ):
        assert (
            tokenizer.decode(row["prompt_ids"]) == row["prompt"] == render_chatml(ASK)
        )
        for side in ("chosen", "rejected"):
            assert tokenizer.decode(row[f"{side}_ids"]) == row[side]
            assert len(row[f"{side}_ids"]) == len(row[f"{side}_mask"])
            unmasked_ids = list(compress(row[f"{side}_ids"], row[f"{side}_mask"]))
            assert tokenizer.decode(unmasked_ids) == "".join(
                get_training_spans(row, side)
            )


def test_handles_empty_input(spark):
    empty_df = table(spark, {})
    assert (
        with_token_masks(
            format_preferences(empty_df, empty_df), vocabulary_path(BYTE_VOCABULARY)
        ).count()
        == 0
    )

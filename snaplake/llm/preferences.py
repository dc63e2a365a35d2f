"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form its completion, in
which only assistant messages and their end-of-turn markers count towards the loss.

Each side is sorted by turn number and the sides are aligned by position, so gaps in the numbering do not matter.
Null turn numbers sort last, identical rows are deduplicated, and ties are broken by role and text. A null role or text
is treated as empty, and long values are never truncated. A null pair id is treated like any other id, empty input
produces no rows, and other columns are ignored. Template markers inside a message are escaped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import Batches, lengths_to_offsets
from snaplake.llm.columns import column_ddl
from snaplake.llm.token_ids import get_encoder, broadcast_vocabulary
from snaplake.operators.reshape import GroupTooLargeError
from snaplake.operators.skew import find_hot_keys
from snaplake.session import checkpoint_to_parquet

SIDES = ("chosen", "rejected")
_MAX_TURN_INDEX = (1 << 63) - 1
_PAIRS_PER_BATCH = 500
# At one token id and one mask value per byte, a pair of this size would approach Spark's 2 GiB row limit.
_MOST_PAIR_BYTES = 256 * 1024**2


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, the role, `after_role`, the message and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._defused(role), F.lit(self.after_role)
        )

    def body(self, message: Column) -> Column:
        return F.concat(self._defused(message), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape template markers with a space after their first character, so a message cannot inject a turn."""
        for marker in (self.opening.strip(), self.closing.strip()):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    pair_column: str = "conv_id",
) -> DataFrame:
    """Combine two DataFrames of (pair id, `turn`, `role`, `text`) into one row per preference pair.

    Each row has `prompt_turns`, the `prompt`, and each side's completion and loss spans (e.g. `chosen_spans`, as
    end-exclusive code point offsets). `trainable` is false if either side has no loss spans, such as when the two
    conversations are identical.

    Duplicate rows are removed before the shuffle. If a pair is still too large for one row, `GroupTooLargeError` is
    raised before any task collects it.
    """
    turns = _select_turns(chosen, pair_column, "chosen").union(
        _select_turns(rejected, pair_column, "rejected")
    )
    if hot_keys := find_hot_keys(turns, ["pair"]):
        distinct_hot_turns = checkpoint_to_parquet(
            turns.filter(hot_keys.contains()).distinct()
        )
        rendered = F.concat(
            template.header(F.col("role")), template.body(F.col("text"))
        )
        pair_sizes = distinct_hot_turns.groupBy("pair").agg(
            F.sum(F.octet_length(rendered)).alias("bytes")
        )
        if oversized_pair := pair_sizes.filter(
            F.col("bytes") > _MOST_PAIR_BYTES
        ).first():
            raise GroupTooLargeError(
                f"{oversized_pair.asDict()} cannot be one training example; split it at its source"
            )
        turns = turns.filter(~hot_keys.contains()).union(distinct_hot_turns)

    def collect_sorted_turns(side: str) -> Column:
        distinct_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.transform(
            F.sort_array(distinct_turns), lambda turn: turn.dropFields("turn")
        ).alias(side)

    # 1-based position of the first turn that differs or is missing on one side; 0 if the sides are identical.
    first_mismatch = F.array_position(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    pairs = (
        turns.groupBy("pair")
        .agg(*map(collect_sorted_turns, SIDES))
        .withColumn("fork", first_mismatch)
    )
    prefix_length = F.expr("if(fork > 0, int(fork) - 1, size(chosen))")
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES
    }
    return pairs.select(
        F.col("pair").alias(pair_column),
        prefix_length.alias("prompt_turns"),
        _render(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *[
            _render(completion, template).alias(side)
            for side, completion in completions.items()
        ],
        *[
            _compute_loss_spans(completion, template).alias(f"{side}_spans")
            for side, completion in completions.items()
        ],
    ).withColumn(
        "trainable", F.expr("size(chosen_spans) > 0 AND size(rejected_spans) > 0")
    )


def _select_turns(conversations: DataFrame, pair_column: str, side: str) -> DataFrame:
    return conversations.select(
        column(pair_column).alias("pair"),
        F.lit(side).alias("side"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX)).alias("turn"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(
        turns,
        lambda turn: F.concat(
            template.header(turn["role"]), template.body(turn["text"])
        ),
    )
    return F.array_join(rendered, "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(template.header(turn["role"]))
        end = start + F.length(template.body(turn["text"]))
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return F.struct(
            end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(turns, initial, add_turn)["spans"]


def with_token_masks(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `prompt_ids`, plus token ids and a loss mask for each side (e.g. `chosen_ids`, `chosen_mask`).

    Segments inside and outside the loss spans are tokenised separately, so no token crosses a mask boundary.
    """
    schema = [
        *(column_ddl(formatted, name) for name in formatted.columns),
        "prompt_ids array<int>",
    ]
    schema += [f"{side}_ids array<int>, {side}_mask array<boolean>" for side in SIDES]
    vocabulary = broadcast_vocabulary(formatted.sparkSession, tokenizer_path)
    return formatted.mapInArrow(
        partial(_tokenize, vocabulary=vocabulary), ", ".join(schema)
    )


def _tokenize(batches: Batches, vocabulary: Broadcast) -> Batches:
    encoder = get_encoder(vocabulary)
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, _PAIRS_PER_BATCH):
            batch = input_batch.slice(start, _PAIRS_PER_BATCH)
            batch = batch.append_column("prompt_ids", encoder.encode(batch["prompt"]))
            for side in SIDES:
                segments = list(
                    map(
                        _split_by_spans,
                        batch[side].to_pylist(),
                        batch[f"{side}_spans"].to_pylist(),
                    )
                )
                tokens = encoder.encode(
                    pa.array(
                        [text for texts in segments for text in texts], pa.string()
                    )
                )
                is_loss_segment = np.concatenate(
                    [np.arange(len(texts)) % 2 == 1 for texts in segments]
                )
                mask = np.repeat(is_loss_segment, np.diff(tokens.offsets.to_numpy()))
                offsets = tokens.offsets.take(
                    lengths_to_offsets(np.array(list(map(len, segments))))
                )
                batch = batch.append_column(
                    f"{side}_ids", pa.ListArray.from_arrays(offsets, tokens.values)
                )
                batch = batch.append_column(
                    f"{side}_mask", pa.ListArray.from_arrays(offsets, mask)
                )
            yield batch


def _split_by_spans(text: str, spans: list[dict[str, int]]) -> list[str]:
    """Split the text at span boundaries into alternating segments, where odd-indexed ones count towards the loss."""
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]

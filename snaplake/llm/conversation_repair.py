"""Repair the role order in conversations of any length, using parallel Viterbi with rank convergence.

The method follows Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence"
(2014). Each conversation is split into chunks, which run the backward pass in parallel from a speculative cost vector:
the one that applies at the end of a conversation. A chunk's result quickly becomes independent of its initial vector,
up to a constant. Fix-up passes send each chunk its successor's result and recompute the chunks that assumed a
different one, until convergence. The converged vectors then drive the traceback, whose entry states are resolved in
the same way. These passes shuffle only two characters per turn, and no text.

Turns are ordered by `turn`, nulls first, with ties broken by role and then text. Only the first matching fault counts:

* blank: the text is null or contains only ASCII whitespace. The turn must be deleted.
* duplicate: the same role and text occur earlier in the conversation, as with a duplicate row. The turn must be deleted.
* truncated: the last visible character is not one of `.!?`.

Roles are identified by their first letter; a turn with a null or unknown role must be reassigned or deleted. Rows with
a null `conv_id` form one conversation. Texts are compared in full, regardless of length. Empty input produces empty
output, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm import turn_edits
from snaplake.llm.batches import Batches, slice_batches
from snaplake.llm.columns import column_ddl, let
from snaplake.llm.turn_edits import AT_END, START, EditCosts, Editor
from snaplake.operators.ordering import with_row_number
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from snaplake.session import checkpoint_to_parquet

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Capped because chunks that always depend on their initial value, such as a run of same-role turns, need a pass each.
_FIX_UP_PASSES = 3

_ROLES = {turn_edits.USER: "user", turn_edits.ASSISTANT: "assistant"}
_STEP_TYPE = pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
_TRACE_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 256
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation `chunk`.

    The output `turns` column holds the chunk's repaired turns, each with its original `turn` and one-letter `edit`
    code. `audit` lists the codes of all edits: Keep, Rerole, Delete and Insert. Ties between minimum-cost repairs go to
    the audit that sorts first. The `COUNT_COLUMNS` are additive across a conversation's chunks: missing turn numbers,
    the three fault types, invalid role transitions, and the cost. `is_whole` marks single-chunk conversations.
    """
    _validate_params(costs, chunk_turns)
    chunks = checkpoint_to_parquet(
        _chunk_turns(turns.select("conv_id", "turn", "role", "text"), chunk_turns)
    )
    resolved = chunks.filter("is_whole").withColumns(_default_boundary_columns())
    multi_chunk = chunks.filter("NOT is_whole").withColumn(
        "place", F.struct("conv_id", "chunk")
    )
    if multi_chunk.count():
        resolved = resolved.unionByName(
            multi_chunk.join(
                _compute_chunk_boundaries(multi_chunk, costs), "place"
            ).drop("place")
        )
    return _apply_repairs(resolved, costs)


def repair_messages(
    df: DataFrame,
    messages: str = "messages",
    role: str = "role",
    text: str = "content",
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Repair a table with one row per conversation, where `messages` is an array of structs with `role` and `text`.

    Each row is treated as a single chunk, so no shuffle is needed. All columns pass through except `repair`, which is
    overwritten with a struct of the `COUNT_COLUMNS`, the `audit` and the repaired `turns`. Each `turn` value is the
    index of the source message. A null array is treated as empty, and a null message as blank.
    """
    _validate_params(costs)

    def to_turn(message: Column, index: Column) -> Column:
        return F.struct(
            message[role].alias("role"),
            message[text].alias("text"),
            index.alias("turn"),
        )

    def encode_faults(sorted_turns: Column) -> Column:
        def classify_turn(turn: Column, index: Column) -> Column:
            previous = F.get(sorted_turns, index - 1)
            is_duplicate = previous["role"].eqNullSafe(turn["role"]) & (
                previous["text"] == turn["text"]
            )
            return F.struct(
                turn["turn"].alias("turn"),
                _classify_fault(turn["text"], is_duplicate).alias("fault"),
            )

        return F.array_join(
            F.sort_array(F.transform(sorted_turns, classify_turn))["fault"], ""
        )

    # Pack the input row into `conv_id` so that its columns pass through the repair.
    turns = F.coalesce(F.transform(column(messages), to_turn), F.array())
    packed = df.select(
        F.struct(*map(column, df.drop("repair").columns)).alias("conv_id"),
        turns.alias("rows"),
    )
    initials = F.array_join(F.transform("rows.role", _role_initial), "")
    chunk_columns = {
        "chunk": F.lit(0),
        "is_whole": F.lit(True),
        "is_last": F.lit(True),
    } | _default_boundary_columns()
    chunks = packed.withColumns(
        chunk_columns
        | {"initials": initials, "faults": let(F.sort_array("rows"), encode_faults)}
    )
    return _apply_repairs(chunks, costs).select(
        "conv_id.*", F.struct(*COUNT_COLUMNS, "audit", "turns").alias("repair")
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` to one row per turn. `chunk` and `index` define the turn order."""
    exploded = repairs.select(
        "conv_id", "chunk", F.posexplode("turns").alias("index", "repaired")
    )
    return exploded.select("conv_id", "chunk", "index", "repaired.*")


def build_repair_report(
    repairs: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's `COUNT_COLUMNS`, full `audit`, and the `repaired_sha256` of its `role:text` lines.

    Any `conv_id` in `conversations` with no turns gets zero counts. The digest must be computed sequentially, so this
    is the only step that streams all of a long conversation's chunks through one task. Only the audit accumulates in
    memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    text = F.array_join(lines, "\n").cast("binary").alias("text")
    rendered = repairs.select(
        "conv_id", "chunk", "is_whole", *COUNT_COLUMNS, "audit", text
    )
    single_chunk = rendered.filter("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    sorted_chunks = (
        rendered.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"{column_ddl(repairs, 'conv_id')}, {counts_ddl}, audit string, repaired_sha256 string"
    report = single_chunk.unionByName(
        sorted_chunks.mapInArrow(_summarize_repairs, schema)
    )
    if conversations is None:
        return report
    expected_ids = conversations.select(F.col("conv_id").alias("listed")).distinct()
    joined = report.join(
        expected_ids, F.col("conv_id").eqNullSafe(F.col("listed")), "full"
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", F.coalesce("conv_id", "listed"))
        .drop("listed")
        .fillna(defaults)
    )


def _validate_params(costs: EditCosts, chunk_turns: int = 1) -> None:
    if min(costs) < 0 or costs.insert < 1 or chunk_turns < 1:
        raise ValueError(
            "no cost may be negative, and that of an insertion and the chunk size must be positive"
        )


def _default_boundary_columns() -> dict[str, Column]:
    """Return the columns that `_compute_chunk_boundaries` would produce for a single-chunk conversation."""
    previous_turn = {
        "initial_before": F.lit(""),
        "turn_before": F.lit(None).cast("long"),
    }
    return {"ahead": F.lit(AT_END), "state": F.lit(START)} | previous_turn


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = F.right(
        F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), F.lit(1)
    )
    return (
        F.when(last_char == "", turn_edits.BLANK)
        .when(is_duplicate, turn_edits.DUPLICATE)
        .when(~last_char.isin(*".!?"), turn_edits.TRUNCATED)
        .otherwise(turn_edits.SOUND)
    )


def _role_initial(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin(turn_edits.SYSTEM, *_ROLES), initial).otherwise(
        turn_edits.OTHER
    )


def _chunk_turns(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Group turns into chunks of ordered `rows`, `initials` and `faults`. Except for hot keys, this shuffles once."""
    hot = find_hot_keys(turns, ["conv_id"])
    numbered_dfs = (
        [_numbered(turns.filter(~hot.contains())), _number_skewed_turns(turns, hot)]
        if hot
        else [_numbered(turns)]
    )
    initial = _role_initial(F.col("role"))
    fault = _classify_fault(F.col("text"), F.col("is_repeat"))
    row = F.struct(
        "position",
        "turn",
        "role",
        "text",
        initial.alias("initial"),
        fault.alias("fault"),
    )
    chunk = F.expr(f"position DIV {chunk_turns} AS chunk")
    aggregates = F.sort_array(F.collect_list(row)).alias("rows"), F.max("size").alias(
        "size"
    )
    return union_all(
        df.groupBy("conv_id", chunk).agg(*aggregates) for df in numbered_dfs
    ).select(
        "conv_id",
        "chunk",
        (F.col("size") <= chunk_turns).alias("is_whole"),
        (F.col("size") <= (F.col("chunk") + 1) * chunk_turns).alias("is_last"),
        F.array_join("rows.initial", "").alias("initials"),
        F.array_join("rows.fault", "").alias("faults"),
        F.array_max("rows.turn").cast("long").alias("last_turn"),
        F.arrays_zip(
            *[F.col(f"rows.{name}").alias(name) for name in ("turn", "role", "text")]
        ).alias("rows"),
    )


def _numbered(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position`, its conversation's `size`, and the `is_repeat` duplicate flag."""
    conversation_window = Window.partitionBy("conv_id")
    position = (
        F.row_number()
        .over(conversation_window.orderBy("turn", "role", "text"))
        .cast("long")
        - 1
    )
    numbered = turns.withColumns(
        {"position": position, "size": F.count("*").over(conversation_window)}
    )
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    return numbered.withColumn("is_repeat", F.row_number().over(duplicate_window) > 1)


def _number_skewed_turns(turns: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the same columns as `_numbered` for hot keys, using a distributed sort and aggregations to avoid skew."""
    ranked = with_row_number(
        turns.filter(hot.contains()), list(map(F.col, turns.columns)), "rank"
    )
    with_totals = with_group_totals(
        ranked, ["conv_id"], {"start": F.min("rank"), "size": F.count("*")}, hot
    )
    content_hash = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    first_ranks = checkpoint_to_parquet(
        ranked.groupBy(content_hash.alias("content")).agg(F.min("rank").alias("first"))
    )
    joined = salted_join(
        with_totals.withColumn("content", content_hash), first_ranks, ["content"]
    )
    return joined.selectExpr(
        *turns.columns, "rank - start AS position", "size", "rank > first AS is_repeat"
    )


def _compute_chunk_boundaries(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the converged `ahead` vector, entry `state`, and preceding role initial and turn per chunk key (`place`)."""
    encoded = chunks.select("place", "initials", "faults")
    vectors = _propagate_until_converged(
        encoded,
        costs,
        _compute_entry_vector,
        range(len(Editor(costs).vectors)),
        AT_END,
        -1,
    )
    vectors = vectors.withColumnRenamed("given", "ahead")
    states = _propagate_until_converged(
        vectors, costs, _compute_exit_state, turn_edits.STATES, START, 1
    )
    previous_turns = chunks.select(
        _shift_chunk_key(1),
        F.expr("right(initials, 1) AS initial_before"),
        F.expr("last_turn AS turn_before"),
    )
    return (
        states.selectExpr("place", "ahead", "given AS state")
        .join(previous_turns, "place", "left")
        .fillna("")
    )


def _compute_entry_vector(
    editor: Editor, initials: str, faults: str, ahead: int
) -> int:
    return editor.backward(initials, faults, ahead)[0]


def _compute_exit_state(
    editor: Editor, initials: str, faults: str, ahead: int, state: int
) -> int:
    return editor.trace(initials, faults, ahead, state, is_last=False)[-1].state


def _propagate_until_converged(
    chunks: DataFrame,
    costs: EditCosts,
    transition: Callable[..., int],
    domain: Sequence[int],
    initial_value: int,
    direction: int,
) -> DataFrame:
    """Add each chunk's input value as `given`, by propagating the result of `transition` between chunks in `direction`.

    Every chunk starts from `initial_value`, which is exact for the first chunk in that direction and speculative for
    the rest.
    """
    input_columns = [name for name in chunks.columns if name != "place"]
    transition_udf = _make_chunk_udf(transition, costs, pa.int32(), "int")
    initialized = chunks.withColumn("given", F.lit(initial_value))
    state = checkpoint_to_parquet(
        initialized.withColumn("result", transition_udf(*input_columns, "given"))
    )
    for _ in range(_FIX_UP_PASSES):
        joined = state.join(
            state.select(_shift_chunk_key(direction), F.col("result").alias("handed")),
            "place",
            "left",
        )
        is_stale = F.coalesce("handed", "given") != F.col("given")
        recomputed = joined.filter(is_stale).withColumns(
            {
                "given": F.col("handed"),
                "again": transition_udf(*input_columns, "handed"),
            }
        )
        updated = recomputed.unionByName(
            joined.filter(~is_stale).withColumn("again", F.col("result"))
        )
        state = checkpoint_to_parquet(
            updated.selectExpr(
                *initialized.columns,
                "again AS result",
                "again != result AS has_changed",
            )
        )
        if state.filter("has_changed").isEmpty():
            return state.select(initialized.columns)
    outcomes = F.array(
        *[transition_udf(*input_columns, F.lit(value)) for value in domain]
    )
    return chunks.join(
        _propagate_by_doubling(
            chunks.select("place", outcomes.alias("outcomes")), initial_value, direction
        ),
        "place",
    )


def _propagate_by_doubling(
    chunks: DataFrame, initial_value: int, direction: int
) -> DataFrame:
    """Compute the input value (`given`) for each `place` from the chunks' `outcomes` for every possible input.

    This is a parallel prefix scan: each pass doubles the number of chunks composed into a row's outcomes, until every
    row's range reaches the first chunk.
    """
    chunks = checkpoint_to_parquet(chunks)
    for power in range(chunks.agg(F.max("place.chunk")).first()[0].bit_length()):
        predecessors = chunks.select(
            _shift_chunk_key(direction * 2**power), F.col("outcomes").alias("earlier")
        )
        compose_expr = "coalesce(transform(earlier, value -> outcomes[value]), outcomes) AS outcomes"
        chunks = checkpoint_to_parquet(
            chunks.join(predecessors, "place", "left").selectExpr("place", compose_expr)
        )
    propagated = chunks.select(
        _shift_chunk_key(direction), F.col("outcomes")[initial_value].alias("given")
    )
    return (
        chunks.select("place").join(propagated, "place", "left").fillna(initial_value)
    )


def _shift_chunk_key(offset: int) -> Column:
    return (
        F.col("place").withField("chunk", F.col("place.chunk") + offset).alias("place")
    )


def _apply_repairs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    trace_ddl = "struct<cost: long, audit: string, steps: array<struct<edit: string, row: int, role: string>>>"
    trace = _make_chunk_udf(_trace_edits, costs, _TRACE_TYPE, trace_ddl)(
        "initials", "faults", "ahead", "state", "is_last"
    )

    def build_repaired_turn(step: Column) -> Column:
        row = F.get("rows", step["row"])
        role = F.coalesce(step["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def count_matches(codes: Column | str, pattern: str) -> Column:
        return F.regexp_count(codes, F.lit(pattern)).cast("long")

    turn_numbers = F.array_compact(
        F.array_union(F.array("turn_before"), F.col("rows.turn").cast("array<long>"))
    )
    return chunks.withColumn("trace", trace).select(
        "conv_id",
        "chunk",
        "is_whole",
        F.coalesce(
            F.array_max(turn_numbers)
            - F.array_min(turn_numbers)
            + 1
            - F.size(turn_numbers),
            F.lit(0),
        ).alias("gaps"),
        count_matches("faults", turn_edits.BLANK).alias("blank"),
        count_matches("faults", turn_edits.DUPLICATE).alias("duplicate"),
        count_matches("faults", turn_edits.TRUNCATED).alias("truncated"),
        count_matches(
            F.concat("initial_before", "initials"), "(?!su|ua|au).(?=.)"
        ).alias("illegal"),
        "trace.cost",
        "trace.audit",
        F.transform("trace.steps", build_repaired_turn).alias("turns"),
    )


def _trace_edits(
    editor: Editor, initials: str, faults: str, ahead: int, state: int, is_last: bool
) -> tuple:
    """Return the cost, the audit, and an (edit code, source row index, new role or None) tuple per output turn."""
    edits = editor.trace(initials, faults, ahead, state, is_last)
    row_indices = iter(range(len(faults)))
    source_indices = [
        None if edit.letter == turn_edits.INSERT else next(row_indices)
        for edit in edits
    ]
    steps = [
        (
            edit.letter,
            row_index,
            None if edit.letter == turn_edits.KEEP else _ROLES[edit.due],
        )
        for edit, row_index in zip(edits, source_indices)
        if edit.letter != turn_edits.DELETE
    ]
    return (
        sum(edit.cost for edit in edits),
        "".join(edit.letter for edit in edits),
        steps,
    )


def _make_chunk_udf(
    work: Callable, costs: EditCosts, arrow_type: pa.DataType, ddl: str
) -> Callable[..., Column]:
    """Wrap `work(editor, *values)` in an Arrow UDF that takes one column per value."""

    @F.arrow_udf(ddl)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        editor = Editor(costs)
        for batch in batches:
            rows = zip(*[field.to_pylist() for field in batch.flatten()])
            yield pa.array([work(editor, *values) for values in rows], arrow_type)

    return lambda *columns: apply(F.struct(*columns))


def _summarize_repairs(batches: Batches) -> Batches:
    rows = (
        (batch.schema, row)
        for batch in slice_batches(batches, "text")
        for row in batch.to_pylist()
    )
    for conv_id, chunks in groupby(
        rows, lambda schema_and_row: schema_and_row[1]["conv_id"]
    ):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for schema, chunk in chunks:
            totals = {name: total + chunk[name] for name, total in totals.items()}
            audits.append(chunk["audit"])
            if chunk["text"]:
                digest.update(separator + chunk["text"])
                separator = b"\n"
        summary = totals | {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        key_column = {"conv_id": pa.array([conv_id], schema.field("conv_id").type)}
        yield pa.record_batch(
            key_column | {name: [value] for name, value in summary.items()}
        )

"""Pure-Python reference implementation of conversation repair, using a different algorithm from the library."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

WHITESPACE = " \t\n\x0b\x0c\r"


def find_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        stripped = (text or "").strip(WHITESPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        violations.append(
            next((name for name, is_violated in checks.items() if is_violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    turns: list[tuple], costs: tuple[int, ...] = (3, 4, 3, 3)
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns via best-first search, breaking ties by script."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs
    violations = find_violations(turns)
    frontier = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, edit_script, repaired, position = heapq.heappop(frontier)
        role_codes = "".join(role[0] for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, repaired
        edits = [(insert_cost, "I", [(role, "")], 0) for role in ("user", "assistant")]
        if position < len(turns):
            (role, text), penalty = turns[position], truncation_cost * (
                violations[position] == "truncated"
            )
            edits.append((delete_cost, "D", [], 1))
            if violations[position] not in ("blank", "duplicate"):
                edits += [
                    (relabel_cost + penalty, "R", [(new_role, text)], 1)
                    for new_role in ("user", "assistant")
                ]
                edits += [(penalty, "K", [(role, text)], 1)] if role else []
        for edit_cost, op_code, new_turns, step in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + op_code,
                    (*repaired, *new_turns),
                    position + step,
                ),
            )


def build_expected_report(
    rows: Iterable[tuple],
    extra_conv_ids: Iterable = (),
    costs: tuple[int, ...] = (3, 4, 3, 3),
) -> Iterator[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    for conv_id, conv_rows in conversations.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        turns, turn_numbers = [(role, text) for _, role, text in conv_rows], {
            turn for turn, *_ in conv_rows
        } - {None}
        role_codes = [(role or "?")[0] for role, _ in turns]
        cost, edit_script, repaired = find_min_cost_repair(turns, costs)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(find_violations(turns).count, ("blank", "duplicate", "truncated")),
            sum(
                prev + curr not in ("su", "ua", "au")
                for prev, curr in zip(role_codes, role_codes[1:])
            ),
            cost,
            edit_script,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).hexdigest(),
        )

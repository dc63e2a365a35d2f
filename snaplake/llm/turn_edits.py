"""Viterbi steps that find the minimum-cost edits for a segment of conversation turns.

A repaired conversation is either empty or an optional system turn followed by user/assistant pairs. A segment is
encoded as two strings with one character per turn: `roles` and `faults`. A cost vector holds the cost of repairing
the rest of the conversation from each state of that pattern. Adding a constant to a vector changes no decision, so
vectors are normalized to a minimum of 0, which makes those that differ only by a constant compare equal.
"""

from __future__ import annotations

from functools import cache
from itertools import product
from typing import NamedTuple

SYSTEM, USER, ASSISTANT, OTHER = "suao"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
DELETE, INSERT, KEEP, REROLE = "DIKR"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the role given to an inserted or reassigned turn, and the resulting state.
_EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# Id of the cost vector at the end of a conversation.
AT_END = 0

Vector = tuple[int, ...]


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; `truncated` is a penalty per truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """One repair step: its operation code (`letter`), expected role (`due`), `cost` and resulting `state`."""

    letter: str
    due: str
    cost: int
    state: int


class Editor:
    """Finds minimum-cost edits using precomputed cost vectors, each identified by its index in `vectors`.

    At most two insertions complete a pair from any state, so only a few distinct vectors can occur.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._edits_of_turn = cache(self._edits_of_turn)
        self.vectors: list[Vector] = [(0, 2 * costs.insert, costs.insert, 0)]
        self._before: dict[tuple[int, str, str], int] = {}
        vector_ids = {self.vectors[AT_END]: AT_END}
        for next_vector_id, next_costs in enumerate(self.vectors):
            for turn in product(
                (SYSTEM, USER, ASSISTANT, OTHER), (SOUND, BLANK, DUPLICATE, TRUNCATED)
            ):
                totals = self._costs_before(*turn, next_costs)
                vector = tuple(total - min(totals) for total in totals)
                if vector not in vector_ids:
                    vector_ids[vector] = len(self.vectors)
                    self.vectors.append(vector)
                self._before[next_vector_id, *turn] = vector_ids[vector]

    def backward(self, roles: str, faults: str, end_vector_id: int) -> list[int]:
        """Run the backward pass, returning the id of the cost vector before each turn, followed by `end_vector_id`."""
        vector_ids = [end_vector_id]
        for role, fault in zip(reversed(roles), reversed(faults)):
            vector_ids.append(self._before[vector_ids[-1], role, fault])
        return vector_ids[::-1]

    def trace(
        self, roles: str, faults: str, end_vector_id: int, state: int, is_last: bool
    ) -> list[Edit]:
        """Return the minimum-cost edits starting from `state`, breaking ties lexicographically by operation code."""
        edits = []
        for role, fault, next_vector_id in zip(
            roles, faults, self.backward(roles, faults, end_vector_id)[1:]
        ):
            edits += self._edits_of_turn(state, role, fault, next_vector_id)
            state = edits[-1].state
        while is_last and state not in (START, AFTER_ASSISTANT):
            edits.append(self._insertion(state))
            state = edits[-1].state
        return edits

    def _edits_of_turn(
        self, state: int, role: str, fault: str, next_vector_id: int
    ) -> tuple[Edit, ...]:
        """Return any insertions before the turn, followed by the edit of the turn itself.

        Each operation code identifies a single edit in a given state, so greedy tie-breaking is correct.
        """
        next_costs = self.vectors[next_vector_id]
        min_costs = self._costs_before(role, fault, next_costs)
        insertion = self._insertion(state)
        totals = {
            edit: edit.cost + next_costs[edit.state]
            for edit in self._choices(state, role, fault)
        }
        totals[insertion] = insertion.cost + min_costs[insertion.state]
        edit = min(edit for edit, total in totals.items() if total == min_costs[state])
        return (
            (edit, *self._edits_of_turn(edit.state, role, fault, next_vector_id))
            if edit is insertion
            else (edit,)
        )

    def _costs_before(self, role: str, fault: str, next_costs: Vector) -> Vector:
        totals = [
            min(
                edit.cost + next_costs[edit.state]
                for edit in self._choices(s, role, fault)
            )
            for s in STATES
        ]
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            totals[state] = min(
                totals[state], self._costs.insert + totals[_NEXT_STATE[state]]
            )
        return tuple(totals)

    def _choices(self, state: int, role: str, fault: str) -> list[Edit]:
        expected_role = _EXPECTED_ROLE[state]
        penalty = self._costs.truncated if fault == TRUNCATED else 0
        choices = [Edit(DELETE, expected_role, self._costs.delete, state)]
        if fault in (BLANK, DUPLICATE):
            return choices
        if role == expected_role:
            return [*choices, Edit(KEEP, expected_role, penalty, _NEXT_STATE[state])]
        if role == SYSTEM and state == START:
            choices.append(Edit(KEEP, expected_role, penalty, AFTER_SYSTEM))
        return [
            *choices,
            Edit(
                REROLE, expected_role, self._costs.rerole + penalty, _NEXT_STATE[state]
            ),
        ]

    def _insertion(self, state: int) -> Edit:
        return Edit(
            INSERT, _EXPECTED_ROLE[state], self._costs.insert, _NEXT_STATE[state]
        )

"""The metadata that a daily table records for each load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

LOAD_ID = "load_id"

# Load modes: append to the day's earlier loads, overwrite them, or clear the day.
ADD, REPLACE, CLEAR = "add", "replace", "clear"

# Names of the maintenance loads that rewrite or clear a day. Any other overwrite is a data correction.
COMPACTED, EXPIRED = "compacted", "expired"

LoadMetadata = Mapping[str, Any]


@dataclass(frozen=True, order=True)
class Load:
    """One change to a day partition, with `number` as its sequence number within the day.

    `write` identifies the write that produced it, and is preserved when the table is copied. `files` is the number
    of data files in `folder`, and `origins` points to a file listing its source files; both paths are relative to
    the table. `notes` may list, under `undone`, the sequence numbers of earlier loads that it rolls back.
    """

    day: date
    number: int
    mode: str
    name: str
    write: str
    folder: str | None = field(default=None, compare=False)
    files: int = field(default=0, compare=False)
    origins: str | None = field(default=None, compare=False)
    notes: LoadMetadata = field(default_factory=dict, compare=False)

    @property
    def load_id(self) -> str:
        return f"{self.number:06d}-{self.mode}-{self.name}"

    @property
    def has_rows(self) -> bool:
        return self.mode != CLEAR

    @property
    def is_upkeep(self) -> bool:
        return self.mode != ADD and self.name in (COMPACTED, EXPIRED)

    @property
    def is_correction(self) -> bool:
        """Whether this load retracts the day's earlier rows."""
        return self.mode != ADD and not self.is_upkeep

    def as_json(self) -> dict[str, Any]:
        return {name: value for name, value in asdict(self).items() if name != "day"}


def get_active_loads(history: Sequence[Load]) -> list[Load]:
    """Return the loads that hold a day's current rows, given its history in commit order."""
    start = max(
        (index for index, load in enumerate(history) if load.mode != ADD), default=0
    )
    return [load for load in history[start:] if load.has_rows]

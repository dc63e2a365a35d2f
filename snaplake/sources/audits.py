"""Data quality metrics and thresholds for extract conversion.

Parsing is permissive: a malformed line never fails the conversion, and unparseable values become null. If a source
changed its delimiter or date format, the latest snapshot and the dashboard would silently fill with nulls. The
conversion therefore counts parse errors during the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass


class CorruptExtractError(ValueError):
    """Raised when an extract exceeds the error tolerance. Retrying the conversion will not help."""


@dataclass(frozen=True)
class Audit:
    """Data quality metrics for one `extract`.

    Of the total `rows`, `short_rows` have fewer fields than the header and `long_rows` have more. `misfits` maps each
    column with cast failures to their count. `damaged_rows` counts rows with any of these three errors.
    `missing_columns` are absent from the header and filled with nulls; `ignored_columns` are present but not stored.
    """

    extract: str
    rows: int
    damaged_rows: int
    short_rows: int
    long_rows: int
    misfits: dict[str, int]
    missing_columns: list[str]
    ignored_columns: list[str]


@dataclass(frozen=True)
class Tolerance:
    """The maximum fraction of malformed rows and number of missing columns per extract. Unlimited by default."""

    damaged_share: float = 1.0
    missing_columns: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.damaged_share <= 1 or (self.missing_columns or 0) < 0:
            raise ValueError(
                "a share lies between 0 and 1, and a number of columns is not negative"
            )

    def check(self, audit: Audit) -> None:
        """Raise `CorruptExtractError` if the audit exceeds either threshold. An empty extract always passes."""
        if (
            audit.rows
            and self.missing_columns is not None
            and len(audit.missing_columns) > self.missing_columns
        ):
            raise CorruptExtractError(
                f"{audit.extract} lacks the columns {', '.join(audit.missing_columns)}"
            )
        if audit.rows and audit.damaged_rows / audit.rows > self.damaged_share:
            error_counts = {"short": audit.short_rows, "long": audit.long_rows}
            error_counts |= {
                f"with an unfit {name}": count for name, count in audit.misfits.items()
            }
            summary = ", ".join(
                f"{count} {error}" for error, count in error_counts.items() if count
            )
            raise CorruptExtractError(
                f"{audit.damaged_rows} of {audit.rows} rows of {audit.extract} are damaged: {summary}"
            )

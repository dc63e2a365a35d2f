"""Column helpers for validating and parsing source values, which mix nulls, sentinels and numeric strings."""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplake.schemas import MISSING_MARKER, UNKNOWN_MARKER


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or spaces."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*column_names: str) -> Column:
    return reduce(operator.and_, (column(name).isNotNull() for name in column_names))


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Spark's `xxhash64` skips nulls, so null indicators are hashed as well."""
    return F.xxhash64(
        F.lit(seed),
        *map(column, column_names),
        *[column(name).isNull() for name in column_names],
    )


def is_populated(name: str) -> Column:
    """Return whether the value is neither null nor the missing-value marker. The result is never null."""
    return F.expr(
        f"{quoted(name)} IS NOT NULL AND {quoted(name)} != '{MISSING_MARKER}'"
    )


def is_finite(name: str) -> Column:
    """Return whether the number is finite. This also rejects NaN, which Spark orders above infinity."""
    return F.abs(name) < float("inf")


def is_positive(name: str) -> Column:
    """Return whether the number is finite and greater than zero."""
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def parse_measure(name: str) -> Column:
    """Parse a measurement string as a double. Returns null for the unknown marker or anything but an unsigned decimal."""
    text = F.col(name)
    return nullify_unknown_number(
        F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.cast("double"))
    )


def nullify_unknown_number(number: Column) -> Column:
    return F.nullif(number, F.lit(float(UNKNOWN_MARKER)))


def nullify_unknown_text(name: str) -> Column:
    """Replace the missing-value and unknown markers with null."""
    return F.when(~F.col(name).isin(MISSING_MARKER, str(UNKNOWN_MARKER)), F.col(name))


def piece_count(text: Column) -> Column:
    """Parse a slot quantity as a bigint. Returns null unless it consists of one to six digits."""
    return F.when(text.rlike(r"\A[0-9]{1,6}\z"), text.cast("bigint"))


def parse_flag(name: str) -> Column:
    """Parse Yes/No as a boolean, ignoring ASCII case. Any other value becomes null."""
    text = ascii_upper(F.col(name))
    return F.when(text == "YES", True).when(text == "NO", False)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that the result does not depend on locale or Unicode version."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)

"""Strict CSV parsing and type inference.

Spark's built-in casts are lenient: they trim whitespace and accept `1e3`, `NaN` or `2024-1-5`. Such values mean
that an extract's format has changed, so they are treated as invalid here and parsed as null.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)

# The accepted format for each type, in order of precedence for type inference.
_TYPE_PATTERNS: dict[DataType, str] = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _DECIMAL_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}

# Display names for inferred types.
TYPE_NAMES: dict[DataType, str] = {
    IntegerType(): "int",
    LongType(): "bigint",
    DoubleType(): "double",
    TimestampNTZType(): "timestamp",
    StringType(): "string",
}

_TYPE_BITS = {
    TYPE_NAMES[data_type]: 1 << index for index, data_type in enumerate(_TYPE_PATTERNS)
}

# Matches a field and its trailing comma. The field is quoted, quoted and ending in a literal backslash, or unquoted.
# Possessive quantifiers prevent stack overflows in the regex engine on long fields.
_CSV_FIELD_PATTERN = (
    r'("[^"\\]*+(?:(?:""|\\["\\]?+)[^"\\]*+)*+"|"[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
)
_CSV_ESCAPE_PATTERN = r'(?:\\|"(?="))(["\\])'


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as the given type, returning null if it is invalid."""
    if data_type == StringType():
        return text
    return F.when(
        text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type.simpleString())
    )


def misfits(text: Column, data_type: DataType) -> Column:
    """Return whether `text` is non-null but cannot be parsed as the given type."""
    return text.isNotNull() & parse_as(text, data_type).isNull()


def fitting_types(text: Column) -> Column:
    """Aggregate to a bitmask of the types compatible with all non-null values, or null if there are no such values."""
    int_mask = _TYPE_BITS["int"] | _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
    numeric_mask = (
        F.when(text.contains("."), _TYPE_BITS["double"])
        .when(text.try_cast("int").isNotNull(), int_mask)
        .when(
            text.try_cast("bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .otherwise(_TYPE_BITS["double"])
    )
    return F.bit_and(
        # Fast path: most strings start with a letter, which sorts after all digits and signs, so skip the regexes.
        F.when(text >= ":", 0)
        .when(text.rlike(_DECIMAL_PATTERN), numeric_mask)
        .when(parse_as(text, TimestampNTZType()).isNotNull(), _TYPE_BITS["timestamp"])
        .when(text.isNotNull(), 0)
    )


def narrowest_type(type_masks: Iterable[int | None]) -> DataType:
    """Return the narrowest type allowed by all `fitting_types` bitmasks, or string if none of them saw a value."""
    common_mask = reduce(
        operator.and_, [mask for mask in type_masks if mask is not None] or [0]
    )
    return next(
        (
            data_type
            for data_type in _TYPE_PATTERNS
            if common_mask & _TYPE_BITS[TYPE_NAMES[data_type]]
        ),
        StringType(),
    )


def infer_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type compatible with all non-null values, or `string` if all are null."""
    type_mask = fitting_types(text)
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces. Tabs do not count as blank."""
    return F.trim(line) == ""


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields and strip their enclosing double quotes.

    In a quoted field, a quote is escaped by doubling it or with a backslash, and a backslash is escaped by
    doubling it. Any other backslash is kept as a literal.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(
            field.substr(F.lit(2), F.length(field) - 2), _CSV_ESCAPE_PATTERN, "$1"
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def split_fields(line: str) -> list[str]:
    """Split a single line, such as a header, in plain Python using the same rules as `parse_csv_fields`."""
    fields = re.findall(_CSV_FIELD_PATTERN, f"{line},")
    return [
        (
            re.sub(_CSV_ESCAPE_PATTERN, r"\1", field[1:-1])
            if re.fullmatch('".*"', field, re.S)
            else field
        )
        for field in fields
    ]

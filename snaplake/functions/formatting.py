"""Format rows as CSV lines that round-trip through the `parsing` module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snaplake.functions.values import column


def format_csv_line(schema: StructType) -> Column:
    """Format the schema's columns as a CSV line. Nulls, empty strings and non-finite numbers become empty fields."""
    return F.concat_ws(
        ",", *[F.coalesce(_format_csv_field(field), F.lit("")) for field in schema]
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision without scientific notation. Non-finite values become null.

    No decimal type can represent every double, so the decimal point is shifted in the string instead.
    """
    text = number.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    unsigned = (
        F.when(
            point_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
        )
        .when(
            point_pos >= F.length(digits),
            F.concat(F.rpad(digits, point_pos, "0"), F.lit(".0")),
        )
        .otherwise(F.overlay(digits, F.lit("."), point_pos + 1, 0))
    )
    signed = F.concat(F.when(number < 0, "-").otherwise(""), unsigned)
    return F.when(
        F.abs(number) < float("inf"), F.when(text.contains("E"), signed).otherwise(text)
    )


def _format_csv_field(field: StructField) -> Column:
    value = column(field.name)
    if field.dataType == DoubleType():
        return format_plain_decimal(value)
    if field.dataType == TimestampNTZType():
        # Avoid `date_format`: it converts through the session time zone, which shifts times that fall in a DST gap.
        return F.substring_index(value.cast("string"), ".", 1)
    if field.dataType != StringType():
        return value.cast("string")
    single_line = F.replace(
        F.replace(value, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    quoted_value = F.concat(
        F.lit('"'), F.regexp_replace(single_line, r'["\\]', r"\\$0"), F.lit('"')
    )
    # Also quote values equal to the column name, so a data line can never be mistaken for the header.
    needs_quotes = (
        value.contains(",")
        | value.contains('"')
        | value.contains("\\")
        | (value == field.name)
    )
    return F.when(needs_quotes, quoted_value).otherwise(single_line)

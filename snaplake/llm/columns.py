"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import quoted


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as DDL, for the output schema of a task that passes it through."""
    return f"{quoted(name)} {df.schema[name].dataType.simpleString()}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it for each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array 0 .. count - 1, which is empty unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )

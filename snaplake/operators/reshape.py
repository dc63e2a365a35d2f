"""Reshaping operators: unpivoting, nesting and conforming to a target schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.functions.values import quoted
from snaplake.operators.skew import HotKeys, repartition_by_keys
from snaplake.session import checkpoint_to_parquet

# Type widenings that a load may need and that are lossless for any value a table could have held.
_WIDENINGS = {
    "int": {"bigint", "double", "string"},
    "bigint": {"string"},
    "float": {"double", "string"},
    "double": {"string"},
    "date": {"timestamp_ntz", "string"},
    "timestamp": {"timestamp_ntz", "string"},
    "timestamp_ntz": {"string"},
}


# Spark rows must be smaller than 2 GiB, and writing a row needs memory for several copies of it.
MAX_ROW_BYTES = 1024**3


class GroupTooLargeError(ValueError):
    """Raised when a group's elements exceed the maximum row size."""


class SchemaConflictError(ValueError):
    """Raised when a column's type is incompatible with the target schema."""


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    groups: Sequence[Mapping[str, str]],
    position_col: str,
) -> DataFrame:
    """Unpivot repeated column groups into one row per group, in a single scan and without a shuffle.

    Each group maps output names to source columns. All-null groups are kept, and `position_col` holds the 1-based
    group number. Values are cast to string because the inferred types may differ between groups.
    """

    def build_struct_expr(position: int, group: Mapping[str, str]) -> str:
        fields = (
            f"CAST({quoted(source)} AS string) AS {quoted(name)}"
            for name, source in group.items()
        )
        return f"struct({position} AS {quoted(position_col)}, {', '.join(fields)})"

    structs = ", ".join(
        build_struct_expr(position, group)
        for position, group in enumerate(groups, start=1)
    )
    return df.selectExpr(*map(quoted, id_cols), f"inline(array({structs}))")


def nest(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    ascending: bool,
    hot: HotKeys | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Collect each group's `fields` into an array of structs, sorted field by field with nulls lowest.

    Each array is sorted after aggregation because a shuffle would not preserve a prior global sort. Duplicate
    elements of `hot` groups are pre-aggregated into counts, so each distinct element reaches its group's task once.
    Raises `GroupTooLargeError`, before any array is built, if a hot group cannot fit in one row.

    If there are no hot groups, `tasks` sets the partition count to match a downstream join on the same keys, which
    saves a shuffle.
    """
    element = F.struct(*fields).alias("element")
    sorted_elements = F.sort_array(F.collect_list(element), ascending).alias(output_col)
    if not hot:
        return repartition_by_keys(tasks, df, keys).groupBy(*keys).agg(sorted_elements)
    element_counts = checkpoint_to_parquet(
        df.filter(hot.contains()).groupBy(*keys, element).count()
    )
    size_in_bytes = F.sum(F.col("count") * F.octet_length(F.to_json("element"))).alias(
        "bytes"
    )
    group_sizes = element_counts.groupBy(*keys).agg(
        F.sum("count").alias("elements"), size_in_bytes
    )
    if oversized_group := group_sizes.filter(F.col("bytes") > MAX_ROW_BYTES).first():
        raise GroupTooLargeError(
            f"{output_col} cannot fit in one row for {oversized_group.asDict()}; correct those rows at their source"
        )
    runs = F.sort_array(F.collect_list(F.struct("element", "count")), ascending)
    expanded_elements = F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run["element"], run["count"].cast("int"))
        )
    )
    cold_groups = df.filter(~hot.contains()).groupBy(*keys).agg(sorted_elements)
    return cold_groups.unionByName(
        element_counts.groupBy(*keys).agg(expanded_elements.alias(output_col))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, also: Sequence[str] = ()
) -> DataFrame:
    """Match columns to `schema` by exact name: drop extra columns, fill missing ones with null and widen types.

    Columns in `also` are passed through. Raises `SchemaConflictError`, before any data is read, if a cast could be
    lossy.
    """
    source_types = dict(df.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    conflicts = [
        f"{name} is {source_types[name]}, not {data_type}"
        for name, data_type in target_types.items()
        if name in source_types
        and data_type
        not in {source_types[name], *_WIDENINGS.get(source_types[name], ())}
    ]
    if conflicts:
        raise SchemaConflictError("; ".join(conflicts))
    return df.selectExpr(
        *[
            f"CAST({quoted(name) if name in source_types else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in target_types.items()
        ],
        *map(quoted, also),
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `allow_missing`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)

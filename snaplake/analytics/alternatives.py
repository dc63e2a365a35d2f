"""Find substitute components in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import all_not_null, is_positive
from snaplake.operators.neighbours import nearest_by_ratio
from snaplake.operators.skew import salted_join, with_group_totals
from snaplake.operators.snapshots import max_row_per_key
from snaplake.quality.columns import DIMENSION_COLUMNS, cast_component_columns
from snaplake.schemas import COMPONENT_ID, COMPONENTS
from snaplake.session import checkpoint_to_parquet
from snaplake.store import read_current

_COMPATIBILITY_COLUMNS = ["component_type_id", "connection_type_id"]


def find_closest_alternatives(components_df: DataFrame) -> DataFrame:
    """Return each component's number of `candidates`, its closest `alternative` and their dimension `ratio`.

    Candidates share the component type, connection type and set of populated dimensions. The ratio is taken on the
    dimension where the two components differ most, and ties are broken by the smallest id. Conflicting rows for an
    id are deduplicated by keeping the maximum row.
    """
    deduped_df = max_row_per_key(
        components_df.filter(all_not_null(COMPONENT_ID)),
        COMPONENT_ID,
        COMPONENTS.attributes,
    )
    dimensions = F.array(
        *[F.when(is_positive(name), F.col(name)) for name in DIMENSION_COLUMNS]
    )
    group_key = F.struct(
        *_COMPATIBILITY_COLUMNS,
        F.transform(dimensions, lambda value: value.isNotNull()).alias("known"),
    )
    is_comparable = all_not_null(*_COMPATIBILITY_COLUMNS) & (F.size("values") > 0)
    vectors_df = checkpoint_to_parquet(
        cast_component_columns(deduped_df)
        .withColumn("values", F.array_compact(dimensions))
        .select(
            F.col(COMPONENT_ID).alias("id"),
            F.when(is_comparable, group_key).alias("group"),
            "values",
        )
    )

    # Components with identical dimensions are alternatives to each other, so only the one with the smallest id
    # goes into the nearest-neighbour search.
    comparable_df = vectors_df.filter("group IS NOT NULL")
    vector_key = ["group", "values"]
    with_size_df = checkpoint_to_parquet(
        with_group_totals(comparable_df, ["group"], {"members": F.count("*")})
    )
    with_min_id_df = checkpoint_to_parquet(
        with_group_totals(with_size_df, vector_key, {"least": F.min("id")})
    )
    second_min_id = F.min(F.when(F.col("id") != F.col("least"), F.col("id"))).alias(
        "second"
    )
    distinct_df = checkpoint_to_parquet(
        with_min_id_df.groupBy(*vector_key, "least").agg(second_min_id)
    )
    nearest_df = nearest_by_ratio(
        distinct_df.withColumnRenamed("least", "id")
    ).withColumnRenamed("id", "least")
    alternatives_df = salted_join(
        with_min_id_df,
        distinct_df.select("least", "second").join(nearest_df, "least", "left"),
        ["least"],
    ).selectExpr(
        f"id AS {COMPONENT_ID}",
        "members - 1 AS candidates",
        "if(id != least, least, coalesce(second, nearest)) AS alternative",
        "if(second IS NULL, ratio, 1d) AS ratio",
    )
    incomparable_df = vectors_df.filter("group IS NULL").selectExpr(
        f"id AS {COMPONENT_ID}", "0L AS candidates"
    )
    return alternatives_df.unionByName(incomparable_df, allowMissingColumns=True)


def component_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Find each current component's closest match by dimensions among those of the same type and connection."""
    return find_closest_alternatives(read_current(spark, folder, COMPONENTS))

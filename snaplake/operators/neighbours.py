"""Exact nearest-neighbour search for low-dimensional points with positive coordinates, without an all-pairs join.

The distance between two points is their largest ratio in any coordinate, i.e. the Chebyshev distance in log space.
A point's neighbours along a Z-order curve give an upper bound on its nearest-neighbour distance. A grid with cells
about that size then finds all points within the bound by probing a few cells, so dense regions use fine grids and
sparse regions use coarse ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.ordering import with_row_number
from snaplake.operators.skew import many_to_many_join, salted_join
from snaplake.session import checkpoint_to_parquet

# Bits per coordinate used to quantize log values from -32 to 32 for the Z-order curve.
_CURVE_BITS = 24
_CURVE_NEIGHBOURS = 4
_BLOCK_SIZE = 1024
# An upper bound on any distance in log space, and a tolerance for floating-point error.
_FAR, _SLACK = 2048.0, 1e-9


def nearest_by_ratio(points: DataFrame) -> DataFrame:
    """Return the `nearest` other id in the same `group` and their `ratio` for each `id`. Ties go to the smallest id.

    Within a group, the `values` arrays must be distinct and of equal length. Single-point groups are omitted.
    """
    points = points.select(
        "id",
        "group",
        "values",
        F.transform("values", lambda value: F.log(value)).alias("logs"),
    )
    numbered = with_row_number(
        points.withColumn("curve", _z_order_key(F.col("logs"))),
        ["group", "curve", "id"],
    )
    curve_window = Window.partitionBy(
        "group", F.expr(f"position DIV {_BLOCK_SIZE}")
    ).orderBy("position")
    offsets = [
        offset for offset in range(-_CURVE_NEIGHBOURS, _CURVE_NEIGHBOURS + 1) if offset
    ]
    with_neighbours = numbered.withColumn(
        "beside",
        F.array(*[F.lag("logs", offset).over(curve_window) for offset in offsets]),
    )
    distances = F.transform(
        "beside",
        lambda other: F.array_max(F.zip_with("logs", other, lambda a, b: F.abs(a - b))),
    )
    with_radius = checkpoint_to_parquet(
        with_neighbours.withColumn(
            "reach", F.coalesce(F.array_min(distances), F.lit(_FAR)) + _SLACK
        )
        .withColumn("level", F.ceil(F.log2("reach")))
        .select("id", "group", "values", "logs", "reach", "level")
    )

    cell_key = F.xxhash64("group", "level", "place").alias("cell")
    probe_cells = with_radius.withColumn("place", F.explode(_cells_within_radius()))
    probes = probe_cells.select("id", "group", "values", "reach", cell_key)
    grid_levels = with_radius.groupBy("group").agg(
        F.collect_set("level").alias("levels")
    )
    indexed_points = (
        salted_join(with_radius.drop("level"), grid_levels, ["group"])
        .withColumn("level", F.explode("levels"))
        .withColumn("place", F.transform("logs", _grid_index))
        .select(F.struct("id", "group", "values").alias("other"), cell_key)
    )
    ratio = F.array_max(
        F.zip_with(
            "values", "other.values", lambda a, b: F.greatest(a, b) / F.least(a, b)
        )
    )
    # The min aggregate sorts each task's pairs, so first drop pairs outside the search radius and prune columns.
    return (
        many_to_many_join(probes, indexed_points, ["cell"], exploded=True)
        .filter("id != other.id AND group = other.group")
        .filter(ratio <= F.exp("reach"))
        .select("id", ratio.alias("ratio"), F.col("other.id").alias("nearest"))
        .groupBy("id")
        .agg(F.min(F.struct("ratio", "nearest")).alias("best"))
        .select("id", "best.nearest", "best.ratio")
    )


def _z_order_key(logs: Column) -> Column:
    """Interleave the bits of the coordinates into an array that sorts in Z-order."""
    quantized = F.transform(
        logs, lambda log: F.floor((log + 32) * 2.0 ** (_CURVE_BITS - 6))
    )

    def interleave_bits(bit_index: Column) -> Column:
        return F.aggregate(
            quantized,
            F.lit(0),
            lambda acc, value: 2 * acc + F.bit_get(value, bit_index),
        )

    return F.transform(F.sequence(F.lit(_CURVE_BITS - 1), F.lit(0)), interleave_bits)


def _grid_index(log: Column) -> Column:
    return F.floor(log / F.pow(F.lit(2.0), "level"))


def _cells_within_radius() -> Column:
    """Return the cells at a point's grid level that overlap its search radius, at most three per dimension."""

    def add_dimension(cells: Column, log: Column) -> Column:
        indices = F.sequence(
            _grid_index(log - F.col("reach")), _grid_index(log + F.col("reach"))
        )
        return F.flatten(
            F.transform(
                cells,
                lambda cell: F.transform(
                    indices, lambda index: F.array_append(cell, index)
                ),
            )
        )

    return F.aggregate(
        "logs", F.array(F.array()).cast("array<array<bigint>>"), add_dimension
    )

"""Connected components for graphs of arbitrary diameter and vertex degree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet, num_shuffle_partitions

# Maximum edges held in memory per task. Tasks get fewer, down to a tenth of this, when cores would otherwise be idle.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `vertex` with its component `label`, given undirected edges as string columns (`src`, `dst`).

    The graph is contracted until no edges remain. Each iteration repartitions the edges evenly and runs union-find
    within each partition. A vertex that appears in several partitions links their roots, and those links form the
    next, smaller graph. A high-degree vertex yields only one row per partition, and because roots are chosen by
    hash, a long chain takes a logarithmic number of iterations.
    """
    root_mappings = []
    shuffle_partitions = min_partitions = num_shuffle_partitions(edges.sparkSession)
    edges = edges.select("src", "dst")
    num_edges = edges.count()
    while num_edges or not root_mappings:
        num_partitions = max(min_partitions, math.ceil(num_edges / edges_per_task))
        contracted = checkpoint_to_parquet(
            _contract(edges.distinct().repartition(num_partitions, "src", "dst"))
        )
        root_mappings.append(contracted.select("vertex", "root"))
        root_edges = contracted.select(
            F.col("root").alias("src"), F.explode("roots").alias("dst")
        )
        edges = root_edges.filter("src != dst")
        num_edges = edges.count()
        min_partitions = min(
            shuffle_partitions, math.ceil(10 * num_edges / edges_per_task)
        )

    labels = root_mappings.pop().withColumnRenamed("root", "label")
    for root_mapping in reversed(root_mappings):
        resolved = salted_join(
            root_mapping, labels.withColumnRenamed("vertex", "root"), ["root"], "left"
        )
        labels = resolved.select("vertex", F.coalesce("label", "root").alias("label"))
    return labels


def _contract(edges: DataFrame) -> DataFrame:
    """Return each vertex's local `roots` (at most one per partition) and the one with the lowest hash as `root`."""

    # Nested so that it is pickled by value, and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = [
            table.select([f"{side}_order", side]).rename_columns(["order", "vertex"])
            for side in ("src", "dst")
        ]
        distinct_vertices = (
            pa.concat_tables(endpoints, promote_options="default")
            .group_by(["order", "vertex"])
            .aggregate([])
        )
        vertices = distinct_vertices.sort_by(
            [("order", "ascending"), ("vertex", "ascending")]
        )["vertex"]
        left, right = (
            pc.index_in(table[side], vertices).to_numpy() for side in ("src", "dst")
        )
        parent = np.arange(len(vertices))
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        yield from pa.table(
            {"vertex": vertices, "root": vertices.take(parent)}
        ).to_batches(100_000)

    hashed_edges = edges.withColumns(
        {"src_order": F.xxhash64("src"), "dst_order": F.xxhash64("dst")}
    )
    return (
        hashed_edges.mapInArrow(find_local_roots, "vertex string, root string")
        .groupBy("vertex")
        .agg(F.collect_set("root").alias("roots"))
        .withColumn(
            "root",
            F.expr(
                "array_min(transform(roots, root -> struct(xxhash64(root), root))).root"
            ),
        )
    )

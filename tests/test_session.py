"""Tests for checkpointing intermediate results to the shared folder."""

import pytest
from pyspark.sql import functions as F

from snaplake.operators.graph import connected_components
from snaplake.session import (
    checkpoint_to_parquet,
    temporary_folder,
    write_and_read_back,
)
from tests.support import with_executor_failure


def estimate_size_in_bytes(df):
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def test_checkpoint_keeps_size_estimate_bounded_after_repeated_joins(spark):
    df = spark.range(1000)
    for _ in range(6):
        df = checkpoint_to_parquet(df.join(df, "id").join(df, "id"))
    assert df.count() == 1000 and estimate_size_in_bytes(df) < 100_000


def test_checkpoint_keeps_size_estimate_bounded_after_graph_iterations(spark):
    edges_df = spark.range(2000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    labels_df = checkpoint_to_parquet(
        connected_components(edges_df, edges_per_task=600)
    )
    assert (
        labels_df.agg(F.count_distinct("label")).first()[0] == 1
        and estimate_size_in_bytes(labels_df) < 100_000
    )


def test_temporary_folder_and_failed_checkpoint_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("snaplake.session.shared_folder", lambda spark: str(tmp_path))
    with temporary_folder(spark) as folder:
        assert write_and_read_back(spark.range(3), folder).count() == 3
    with pytest.raises(Exception, match="made to fail"):
        checkpoint_to_parquet(with_executor_failure(spark.range(3, numPartitions=1)))
    assert list(tmp_path.iterdir()) == []

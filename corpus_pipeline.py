"""Build a training sequence packing plan from raw documents: filter, deduplicate, redact and pack.

Each stage consumes the previous stage's output, which is written as Parquet to the shared scratch folder and read
back, so losing an executor recomputes at most one stage. See the operator modules for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.columns import unique_column_name
from snaplake.llm.jaccard_join import drop_near_duplicates
from snaplake.llm.quality_rules import filter_by_quality
from snaplake.llm.queries import build_packing_plan, read_table
from snaplake.llm.secret_scan import redact_secrets
from snaplake.session import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or that fail the base rules or their language and source's outlier thresholds."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, and update `n_chars` where the text changed."""
    original_column = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_column, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_column), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_column)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Null text counts as a single end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Stage outputs are left in the shared scratch folder."""
    scratch_dir = scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

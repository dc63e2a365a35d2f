"""Queries that run each operator with production settings on a full table in a corpus directory.

The directory contains `documents.parquet`, `pages.parquet`, `embeddings.parquet` and `benchmark.parquet`. Vocabulary
files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import quality_rules
from snaplake.llm.embedding_dedup import cluster_embeddings
from snaplake.llm.html_extraction import extract_main_text
from snaplake.llm.jaccard_join import cluster_by_jaccard
from snaplake.llm.lexical_search import build_index, search
from snaplake.llm.license_scan import find_license_matches
from snaplake.llm.line_dedup import drop_common_lines
from snaplake.llm.packing import split_into_pieces, pack_pieces
from snaplake.llm.piece_sampling import encode_sampled
from snaplake.llm.secret_scan import secret_spans
from snaplake.llm.token_ids import vocabulary_path
from snaplake.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from snaplake.session import checkpoint_to_parquet

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def sampled_segmentations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece `ids`, their count, and whether they round-trip to its text."""
    encoded_df = encode_sampled(
        read_table(spark, corpus_dir, "documents"), vocabulary_path(PIECE_VOCABULARY)
    )
    return encoded_df.withColumn("n_pieces", F.array_size("ids").cast("long"))


def find_near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, corpus_dir, "documents"))


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus `spans` that also cover encoded ones."""
    findings_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", secret_spans(F.col("text")).alias("found")
    )
    plaintext_spans = F.filter("found", lambda span: span["layers"] == "")

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *map(count_by_kind, ("assign", "access", "hex")),
        F.sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size(plaintext_spans)).cast("long").alias("n_wrapped"),
    )


def classify_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either by a rule or by models trained on the rule-labeled URLs."""
    return filter_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def evaluate_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, its `kept` flag, and the rules it violates for its language and source."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    metrics_df = checkpoint_to_parquet(
        quality_rules.with_text_metrics(documents, "quality").drop("text")
    )
    thresholds = quality_rules.fit_thresholds(
        quality_rules.build_histograms(metrics_df, "quality")
    )
    output_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return quality_rules.apply_quality_rules(metrics_df, "quality", thresholds).select(
        "doc_id",
        *[f"quality.{name}" for name in output_fields],
        F.array_join("quality.broken_rules", ",").alias("broken_rules"),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 1,024-token sequence, and include a checksum of its token ids."""
    pieces = split_into_pieces(
        documents, vocabulary_path(BYTE_VOCABULARY), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, corpus_dir, "documents"))


def find_near_duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of neighbors with cosine similarity of at least 0.95."""
    return cluster_embeddings(read_table(spark, corpus_dir, "embeddings"))


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = read_table(spark, corpus_dir, "pages").select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's detected `licenses`, highest template `coverage`, and all `matches` with their spans."""
    matches_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", find_license_matches(F.col("text")).alias("matches")
    )
    return matches_df.select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.size("matches").cast("long").alias("n_matches"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


def common_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, and a digest of the remaining text.

    A line is dropped if it appears in ten or more documents.
    """
    cleaned_df = drop_common_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, as candidates for benchmark contamination."""
    index = checkpoint_to_parquet(
        build_index(read_table(spark, corpus_dir, "documents"))
    )
    return search(index, read_table(spark, corpus_dir, "benchmark"))

from pyspark.sql import functions as F

import corpus_pipeline
from snaplake.llm.secret_scan import PLACEHOLDER
from snaplake.session import checkpoint_to_parquet
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_records

CLEAN_TEXTS = [generate_text(i, 100 + i) for i in range(60)]
# Dummy password for testing only.
TEXT_WITH_SECRET = f"{generate_text('leak', 80)} password=not-a-real-one"


def corpus(spark):
    texts = [
        *CLEAN_TEXTS,
        TEXT_WITH_SECRET,
        CLEAN_TEXTS[0],
        apply_random_edits(CLEAN_TEXTS[1], 1, 0),
        generate_text("junk", 80).replace(" ", "$$$ "),
        "short",
        None,
    ]
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)


def test_each_stage_produces_expected_output(spark):
    conflicting_cols = dict.fromkeys(
        ["quality", "row_key", "original", "kept", "length", "id"], F.lit("extra")
    )
    docs_df, counts = corpus(spark).withColumns(conflicting_cols), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs_df.schema.simpleString()
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, ""))
        assert docs_df.schema.simpleString() == schema
        counts.append(docs_df.count())
    assert counts == [64, 61, 61]
    texts = [*CLEAN_TEXTS, f"{generate_text('leak', 80)} {PLACEHOLDER}"]
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in enumerate(texts)],
    )
    assert {
        row["doc_id"]
        for row in collect_records(corpus_pipeline.STAGES[-1][1](spark, docs_df, ""))
    } == set(range(61))


def test_pipeline_runs_end_to_end(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row["doc_id"]
        for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    } == set(range(61))


def test_long_texts_are_filtered_redacted_and_packed_without_truncation(spark):
    long_text = generate_text("long", 150_000)
    docs_df = make_documents_df(
        spark,
        [
            f"{long_text} {TEXT_WITH_SECRET}",
            apply_random_edits(long_text, 100, 0),
            f"{CLEAN_TEXTS[0]} {'spam ' * 100_000}",
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, ""))
    assert_rows_equal(
        docs_df.select("doc_id", "text"),
        [(0, f"{long_text} {generate_text('leak', 80)} {PLACEHOLDER}")],
    )
    pieces = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs_df, ""))
    assert (
        max(row["start"] + row["length"] for row in pieces)
        == sum(row["length"] for row in pieces)
        > 150_000
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    make_df(spark, [(None, None, None, None, None)], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

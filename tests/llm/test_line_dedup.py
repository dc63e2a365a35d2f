"""Tests for line-level deduplication. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaplake.llm import queries
from snaplake.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    load_corpus_sql,
    make_documents_df,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_executor_failure,
    make_df,
    get_physical_plan,
)

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force_dedup(rows, min_documents):
    doc_freqs = Counter(
        key
        for _, text in rows
        for key in set(map(key_of, (text or "").split("\n"))) - {""}
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_freqs[key_of(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_random_texts(seed, count):
    """Generate texts with varied case and padding, line frequencies above and below ten, and one very common line."""
    rng = random.Random(seed)

    def generate_line():
        words = rng.choice(
            [
                "Share this",
                "",
                f"Línea {rng.randrange(40)}",
                f"LÍNEA {rng.randrange(10**4)}",
            ]
        )
        return "".join(
            map(
                rng.choice,
                [["", " ", "\t\x0b"], [words, ascii_lower(words)], ["", "\r", "\xa0"]],
            )
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randrange(16)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_dedup_matches_brute_force(spark, any_size, batches):
    texts = generate_random_texts(batches, 300)
    cleaned_df = drop_common_lines(make_documents_df(spark, texts), batches=batches)
    assert_rows_equal(
        cleaned_df.select(*OUTPUT_COLUMNS),
        brute_force_dedup(list(enumerate(texts)), 10),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i % 50_000}" for i in range(150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (None, "twice\nmine"),
        (None, "TWICE"),
        (4, "own\nown\nown"),
    ]
    rows += [
        (5, "copy"),
        (5, "copy"),
        (5, "same id\n copy\n"),
        (6, long_text),
        (7, long_text[:200_000]),
    ]
    conflicting_cols = dict.fromkeys(
        ["owner", "dropped", "hash", "batch", "n_lines"], F.lit("x")
    )
    cleaned_df = drop_common_lines(
        make_df(spark, rows, "doc_id long, text string").withColumns(conflicting_cols),
        2,
        batches=2,
    )
    assert_rows_equal(cleaned_df.select(*OUTPUT_COLUMNS), brute_force_dedup(rows, 2))
    assert_rows_equal(
        cleaned_df.select("owner", "dropped", "hash", "batch").distinct(), [("x",) * 4]
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(make_documents_df(spark, []), batches=1).collect() == []


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_common_lines(
        make_documents_df(spark, ["éé\nabc"] * 2), 2, min_length=3, batches=1
    )
    assert_rows_equal(cleaned_df.select("text"), [("éé",)] * 2)


def test_batches_are_compacted_by_level_across_index_reopens(spark, tmp_path):
    texts = generate_random_texts(5, 250)
    run_counts = []
    for batch_id in range(5):
        with LineIndex(spark, str(tmp_path), fanout=2, buckets=3) as index:
            for _ in range(2):
                index.add(
                    make_documents_df(spark, texts[batch_id::5]), f"day {batch_id}"
                )
            run_counts.append([len(runs) for runs in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    with LineIndex(spark, str(tmp_path)) as index:
        assert_rows_equal(
            index.clean(make_documents_df(spark, texts)).select(*OUTPUT_COLUMNS),
            brute_force_dedup(list(enumerate(texts)), 10),
        )
        bucket_hashes = [
            pq.read_table(path)["hash"].to_pylist()
            for path in (tmp_path / index.levels[2][0]).glob("part-*")
        ]
    assert len(bucket_hashes) == 3 and all(
        hashes == sorted(set(hashes)) for hashes in bucket_hashes
    )


def test_add_skips_known_common_lines_without_shuffling_runs(spark, tmp_path):
    with LineIndex(spark, str(tmp_path), min_documents=1, fanout=3) as index:
        index.add(make_documents_df(spark, ["old\nolder"]), "first")
        second_batch_df = make_documents_df(spark, ["OLD\nnew"])
        assert_rows_equal(index.clean(second_batch_df).select("text"), [("new",)])
        plan = get_physical_plan(
            index.unsettled(
                make_df(spark, [(b"", True)], "hash binary, is_first boolean")
            )
        )
        assert (
            "SortMergeJoin" in plan
            and "LeftAnti" in plan
            and plan.count("Exchange") == 1
        )
        index.add(second_batch_df, "second")
        assert [spark.table(run).count() for run in index.levels[0]] == [2, 1]
        plan = get_physical_plan(index.common())
        assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan


def remove_frequent_lines(prior_rows, rows, min_documents):
    doc_freqs = Counter(
        key
        for _, text in prior_rows
        for key in set(map(key_of, (text or "").split("\n"))) - {""}
    )
    for doc_id, text in rows:
        yield doc_id, text and "\n".join(
            line for line in text.split("\n") if doc_freqs[key_of(line)] < min_documents
        )


@pytest.mark.parametrize("least", [1, 5])
def test_batch_is_deduplicated_against_prior_batches_even_on_replay(
    spark, tmp_path, least
):
    rows = [
        *enumerate(generate_random_texts(least, 120)),
        (None, None),
        (None, ""),
        (7, "copy"),
        (7, "copy"),
    ]
    batches = [rows[:40], [], rows[40:80], rows[80:]]
    for batch_id in (0, 1, 2, 3, 2, 0):
        with LineIndex(spark, str(tmp_path), least, fanout=3, buckets=3) as index:
            cleaned_df = index.take_in(
                make_df(spark, batches[batch_id], "doc_id long, text string"),
                str(batch_id),
            )
        assert_rows_equal(
            cleaned_df.select("doc_id", "text"),
            remove_frequent_lines(
                sum(batches[:batch_id], []), batches[batch_id], least
            ),
        )


def test_stream_failure_after_indexing_batch_loses_no_lines(spark, tmp_path):
    written, failures = {}, [OSError("made to fail")]

    def write_batch(batch_df, batch_id):
        with LineIndex(
            batch_df.sparkSession, str(tmp_path / "index"), min_documents=1
        ) as index:
            cleaned_df = index.take_in(batch_df, str(batch_id))
        if batch_id == 1 and failures:
            raise failures.pop()
        written[batch_id] = [row.text for row in cleaned_df.collect()]

    def run_stream():
        stream = (
            spark.readStream.schema(DOCUMENTS_SCHEMA)
            .parquet(str(tmp_path / "arrived"))
            .writeStream.foreachBatch(write_batch)
        )
        stream.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()

    make_documents_df(spark, ["Menu\nfirst"], parts=1).write.parquet(
        str(tmp_path / "arrived")
    )
    run_stream()
    make_documents_df(spark, ["menu\nsecond"], parts=1).write.parquet(
        str(tmp_path / "arrived"), mode="append"
    )
    with pytest.raises(Exception, match="made to fail"):
        run_stream()
    run_stream()
    assert written == {0: ["Menu\nfirst"], 1: ["second"]}


def test_clean_sums_counts_across_runs_without_shuffling_them(spark, tmp_path):
    with LineIndex(spark, str(tmp_path), min_documents=3, fanout=4, buckets=7) as index:
        for batch_id, text in enumerate(["thrice\ntwice", "thrice", "twice\nthrice"]):
            index.add(make_documents_df(spark, [text]), str(batch_id))
        assert_rows_equal(
            index.clean(make_documents_df(spark, ["twice\nthrice\nnever"])).select(
                "text"
            ),
            [("twice\nnever",)],
        )
        plan = get_physical_plan(
            index.common_among(make_df(spark, [(b"a",), (b"b",)], "hash binary"))
        )
        assert plan.count("Bucketed: true") == 3 and plan.count("Exchange") == 2
        with pytest.raises(ValueError, match="without being cleaned"):
            index.take_in(make_documents_df(spark, ["thrice"]), "1")


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    batch_df = make_documents_df(spark, ["line"])
    with LineIndex(spark, str(tmp_path), min_documents=2) as index:
        index.add(batch_df, "first")
        with pytest.raises(Exception, match="made to fail"):
            index.add(with_executor_failure(batch_df), "second")
        assert index.common().count() == 0
        index.add(batch_df, "second")
        assert index.common().count() == 1


def test_common_line_report_matches_reference_sql(spark, medium_archive):
    report_df = queries.common_line_report(spark, medium_archive)
    assert_matches_sql(
        report_df,
        medium_archive,
        "",
        load_corpus_sql(medium_archive, "common_line_report"),
    )
    assert not report_df.filter("n_dropped > 0").isEmpty()

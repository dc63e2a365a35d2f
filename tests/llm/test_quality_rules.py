import random
import re
import unicodedata
from collections import Counter
from itertools import compress

import numpy as np
from pyspark.sql import functions as F

from snaplake.llm import queries
from snaplake.llm.quality_rules import (
    RULES,
    filter_by_quality,
    fit_thresholds,
    text_metrics,
    build_histograms,
    with_text_metrics,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_records

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_document_rows(lang, source, texts):
    return [(None, text, lang, source, None) for text in texts]


def count_retained_texts(spark, rows):
    return Counter(
        row["text"]
        for row in collect_records(
            filter_by_quality(make_df(spark, rows, DOCUMENTS_SCHEMA))
        )
    )


def test_base_counts(spark):
    phrase = "a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "😀 x\u00a0y #<>",
        "x\n\nx\n x\nx\r\nx",
        "a a a a a",
        "a a a a a a",
        "la " * 50_000,
    ]
    texts += [
        f"{phrase} {generate_text(1, n_filler_words)} {phrase}"
        for n_filler_words in (39, 40)
    ]
    texts += [
        f"{phrase} f g {generate_text(2, 9)} {phrase} f h b c d e f",
        generate_text(3, 9),
        generate_text(4, 10),
    ]
    metrics_df = make_documents_df(spark, texts).select(
        "doc_id", text_metrics(F.col("text")).alias("m")
    )
    expected = [
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        metrics_df.select("doc_id", *[f"m.{name}" for name in COUNT_COLUMNS]), expected
    )


def test_quality_query_matches_reference_counts_and_labels(spark, medium_archive):
    quality_df = queries.evaluate_document_quality(spark, medium_archive)
    documents = collect_records(queries.read_table(spark, medium_archive, "documents"))
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(row["doc_id"], *compute_base_counts(row["text"])) for row in documents],
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        queries.read_table(spark, medium_archive, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.05


def test_thresholds_are_fitted_per_source(spark, any_size):
    table_texts = [generate_text(i, 80).replace(" ", " | ") for i in range(62)]
    clean_texts = [generate_text(-i, 80) for i in range(1, 200)]
    rows = make_document_rows("en", "tables", table_texts[:60]) + make_document_rows(
        "en", None, [*clean_texts, table_texts[60]]
    )
    # The third source is too small to fit its own thresholds, so it falls back to the corpus-wide ones.
    rows += make_document_rows(
        None, "tiny", [table_texts[61], generate_text("tiny", 80)]
    )
    assert count_retained_texts(spark, rows) == Counter(
        [*table_texts[:60], *clean_texts, generate_text("tiny", 80)]
    )


def all_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    return dict(zip(COUNT_COLUMNS, compute_base_counts(text))) | {
        "n_lines": len(lines),
        "n_stutter_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_digits": len(re.findall("[0-9]", text)),
    }


def test_filter_matches_exact_quartiles_within_histogram_error(spark):
    rng = random.Random(0)
    rows = []
    must_keep = set()
    may_keep = set()
    corruptions = [
        str.upper,
        "{}##".format,
        "{0} {0}".format,
        "{}20245".format,
        "{0}{0}{0}".format,
    ]
    for source, baseline_noise in (("tidy", 0.02), ("untidy", 0.3)):
        texts = []
        for i in range(300):
            corrupt, noise_rate = rng.choice(corruptions), rng.random() * (
                1 if i % 5 == 0 else baseline_noise
            )
            words = generate_text((source, i), 120).split()
            texts.append(
                " ".join(
                    corrupt(word) if rng.random() < noise_rate else word
                    for word in words
                )
            )
        rows += make_document_rows("en", source, texts)
        counts, max_threshold_ratio = list(map(all_counts, texts)), np.zeros(len(texts))
        for rule in RULES:
            numerator, denominator = (
                np.array([doc_counts[name] for doc_counts in counts])
                for name in (rule.count, rule.per)
            )
            q1, q3 = np.quantile(
                numerator / denominator, [0.25, 0.75], method="inverted_cdf"
            )
            threshold = q3 + 3 * max(q3 - q1, rule.least_spread)
            max_threshold_ratio = np.maximum(
                max_threshold_ratio, (numerator - rule.slack) / denominator / threshold
            )
        must_keep |= set(compress(texts, max_threshold_ratio < 0.93))
        may_keep |= set(compress(texts, max_threshold_ratio < 1.07))
    assert must_keep <= count_retained_texts(spark, rows).keys() <= may_keep
    assert len(may_keep - must_keep) < 20 and len(may_keep) < 570


def test_removes_each_type_of_low_quality_text(spark):
    clean_texts = [generate_text(i, 20 + 3 * i) for i in range(100)]
    text = generate_text("junk", 96)
    bad_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(f"{word} {word}" for word in text.split()),
    ]
    bad_texts += [text.replace(" ", ""), " ".join(map(str, range(10_000, 10_100)))]
    bad_texts.append("\n".join(f"ok\n{word}\nok\nok" for word in text.split()))
    assert count_retained_texts(
        spark, make_document_rows("en", "web", [*clean_texts, *bad_texts, None, ""])
    ) == Counter(clean_texts)


def test_merged_histograms_give_same_thresholds_as_full_dataset(spark):
    metrics_df = with_text_metrics(
        make_documents_df(spark, [generate_text(i, 30) for i in range(120)]), "m"
    )
    partial_histograms = [
        build_histograms(metrics_df.where(condition), "m")
        for condition in ("doc_id < 45", "doc_id >= 45")
    ]
    assert collect_records(
        fit_thresholds(partial_histograms[0].union(partial_histograms[1]))
    ) == collect_records(fit_thresholds(build_histograms(metrics_df, "m")))


def test_preserves_duplicates_and_conflicting_columns_without_python_udfs(
    spark, small_archive
):
    docs_df = queries.read_table(spark, small_archive, "documents")
    conflicting_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(["quality", "group", "fences", "kept", "a.b"], F.lit(1))
    )
    filtered_df = filter_by_quality(conflicting_df)
    assert filtered_df.columns == conflicting_df.columns
    assert {
        row["count"] for row in filtered_df.groupBy("doc_id").count().collect()
    } == {2}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(filtered_df))


def test_handles_empty_table(spark):
    assert count_retained_texts(spark, []) == Counter()

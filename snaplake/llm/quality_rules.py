"""Quality rules with adaptive thresholds per language and source, using only Spark built-in functions.

1. `text_metrics` counts words, symbols and repetition over the full text of each document.
2. `build_histograms` summarizes each metric in logarithmic buckets per language and source (a DDSketch). Histograms
   merge by summing their counts, so they support map-side aggregation and do not depend on partitioning.
3. `fit_thresholds` computes outlier bounds (Tukey fences) from each group's quartiles. A small group falls back to
   the merged histogram of its language, and a small language to that of the corpus.
4. `apply_quality_rules` joins the thresholds back to the documents and evaluates the rules.

Words are delimited by ASCII whitespace. A null text has no words and therefore fails the base rules.
A null language or source forms its own group. Each row is evaluated independently, regardless of duplicates or id.
Empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.values import column, row_hash
from snaplake.llm.columns import indices, let, unique_column_name
from snaplake.llm.key_filters import filter_by_keys
from snaplake.operators.skew import fits_broadcast, salted_join
from snaplake.session import checkpoint_to_parquet

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_WINDOW = 5
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Adjacent buckets differ by this factor, which bounds the quantile error at 1%. Values below the minimum count as zero.
_BUCKET_RATIO = 1.02
_MIN_BUCKET_VALUE = 1e-3


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two counts, relative to the document's group.

    Most clean texts have zero counts for these rules, so the interquartile range (IQR) is floored at
    `least_spread`. `slack` is an absolute tolerance on the count, which prevents false positives on short texts.
    """

    name: str
    count: str
    per: str
    least_spread: float
    slack: int
    has_minimum: bool = False


RULES = (
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        least_spread=0.6,
        slack=60,
        has_minimum=True,
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.04, slack=2),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15, slack=1
    ),
    QualityRule("stutter", "n_stutter_words", "n_words", least_spread=0.04, slack=2),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.1, slack=20),
    QualityRule("digits", "n_digits", "word_chars", least_spread=0.1, slack=60),
)


def text_metrics(text: Column) -> Column:
    """Return a struct of text counts plus `base_failed`, which flags too few words or too many in repeated n-grams."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_stutter_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_digits": count_matching_chars("[0-9]+"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def add_base_failed(counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        return counts.withField(
            "base_failed", (counts["n_words"] < MIN_WORDS) | is_repetitive
        )

    words = F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")
    return let(
        let(words, lambda words: let(lines, lambda lines: build_counts(words, lines))),
        add_base_failed,
    )


def _window_hashes(words: Column) -> Column:
    starts = indices(F.size(words) - _WINDOW + 1)
    return F.transform(
        starts,
        lambda start: F.xxhash64(*[words[start + offset] for offset in range(_WINDOW)]),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count words covered by repeated n-grams: sort by hash to find duplicates, then by position to merge overlaps."""

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["place"])

    def count_covered(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("place"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_repeated_positions), count_covered)
    )


def with_text_metrics(
    documents: DataFrame, metrics_column: str, text_column: str = "text"
) -> DataFrame:
    """Add `text_metrics` as `metrics_column`. Using a generator stops Spark from inlining it into later filters."""
    return documents.withColumn(
        metrics_column, F.explode(F.array(text_metrics(column(text_column))))
    )


def build_histograms(
    metrics_df: DataFrame,
    metrics_column: str,
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Count `documents` per `language`, `source`, `rule` and `bucket`. The null bucket represents zero.

    Documents that fail the base rules are not counted. Histograms of several corpora can be merged with `union`.
    """
    metrics = column(metrics_column)

    def bucketize(rule: QualityRule) -> Column:
        ratio = F.try_divide(metrics[rule.count], metrics[rule.per])
        index = F.when(
            ratio >= _MIN_BUCKET_VALUE,
            F.round(F.log(ratio) / math.log(_BUCKET_RATIO)).cast("int"),
        )
        return F.struct(F.lit(rule.name).alias("rule"), index.alias("bucket"))

    keys = column(language).cast("string").alias("language"), column(source).cast(
        "string"
    ).alias("source")
    return (
        metrics_df.select(
            *keys,
            (~metrics["base_failed"]).alias("counts"),
            F.inline(F.array(*map(bucketize, RULES))),
        )
        .groupBy("language", "source", "rule", "bucket")
        .agg(F.count_if("counts").alias("documents"))
    )


def fit_thresholds(
    histograms: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute each rule's `low` and `high` bounds per `language` and `source`.

    The bounds lie `iqr_multiplier` IQRs outside the quartiles. A group with fewer than `min_documents` falls back
    to the bounds of its language, then to those of the corpus.
    """
    histograms = checkpoint_to_parquet(histograms)
    group_bounds = _compute_thresholds(
        histograms, ["language", "source"], iqr_multiplier, min_documents
    )
    language_bounds = _compute_thresholds(
        histograms, ["language"], iqr_multiplier, min_documents
    ).select(F.struct("language").alias("group"), F.col("fences").alias("of_language"))
    corpus_bounds = (
        _compute_thresholds(histograms, [], iqr_multiplier, 1).select("fences").scalar()
    )
    return (
        group_bounds.withColumn("group", F.struct("language"))
        .join(language_bounds, "group", "left")
        .select(
            "language",
            "source",
            F.coalesce("fences", "of_language", corpus_bounds).alias("fences"),
        )
    )


def _compute_thresholds(
    histograms: DataFrame, keys: list[str], iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Merge histograms by `keys` and compute bounds. A window partition has one row per bucket, only a few hundred."""
    window = Window.partitionBy(*keys, "rule")
    cumulative_df = (
        histograms.groupBy(*keys, "rule", "bucket")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("reached", F.sum("documents").over(window.orderBy("bucket")))
        .withColumn("total", F.sum("documents").over(window))
    )

    def compute_bounds(rule: QualityRule) -> Column:
        value = F.coalesce(F.pow(F.lit(_BUCKET_RATIO), "bucket"), F.lit(0.0))
        q1, q3 = (
            F.min(
                F.when(
                    (F.col("rule") == rule.name)
                    & (F.col("reached") >= quantile * F.col("total")),
                    value,
                )
            )
            for quantile in (0.25, 0.75)
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        return F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    bounds = F.when(
        F.max("total") >= min_documents, F.struct(*map(compute_bounds, RULES))
    )
    return cumulative_df.groupBy(*keys).agg(bounds.alias("fences"))


def apply_quality_rules(
    metrics_df: DataFrame,
    metrics_column: str,
    thresholds: DataFrame,
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Add `broken_rules` and `kept` to the `metrics_column` struct. Groups without thresholds use only the base rules.

    The thresholds are broadcast if their measured size allows it. Otherwise a salted join handles skewed groups.
    """
    join_key = unique_column_name(metrics_df, "group")
    bounds_column = unique_column_name(metrics_df, "fences")
    lookup_df = checkpoint_to_parquet(
        thresholds.select(_group_key("language", "source"), "fences").toDF(
            join_key, bounds_column
        )
    )
    keyed_df = metrics_df.withColumn(join_key, _group_key(language, source))
    if fits_broadcast(lookup_df):
        joined_df = keyed_df.join(F.broadcast(lookup_df), join_key, "left")
    else:
        joined_df = salted_join(keyed_df, lookup_df, [join_key], "left")
    metrics = column(metrics_column)

    def check_rule(rule: QualityRule) -> Column:
        count = metrics[rule.count]
        total = metrics[rule.per]
        bounds = F.col(bounds_column)[rule.name]
        too_high = count - rule.slack > bounds["high"] * total
        return F.when(
            (
                too_high | (count + rule.slack < bounds["low"] * total)
                if rule.has_minimum
                else too_high
            ),
            rule.name,
        )

    violations = F.array_compact(F.array(*map(check_rule, RULES)))
    result = metrics.withField("broken_rules", violations).withField(
        "kept", ~metrics["base_failed"] & (F.size(violations) == 0)
    )
    return joined_df.withColumn(metrics_column, result).select(
        *map(column, metrics_df.columns)
    )


def _group_key(language: str, source: str) -> Column:
    return F.struct(
        column(language).cast("string").alias("language"),
        column(source).cast("string").alias("source"),
    )


def filter_by_quality(
    documents: DataFrame,
    text_column: str = "text",
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return passing documents with all their columns. Metrics are computed once and checkpointed without the text."""
    key = unique_column_name(documents, "verdict_key")
    keyed_df = documents.withColumn(key, row_hash([text_column, language, source]))
    input_df = keyed_df.select(*map(column, [key, text_column, language, source])).toDF(
        "key", "text", "lang", "source"
    )
    metrics_df = checkpoint_to_parquet(
        with_text_metrics(input_df, "quality").drop("text")
    )
    evaluated_df = apply_quality_rules(
        metrics_df, "quality", fit_thresholds(build_histograms(metrics_df, "quality"))
    )
    rejected_keys = evaluated_df.filter("NOT quality.kept").select(
        F.col("key").alias(key)
    )
    return filter_by_keys(keyed_df, rejected_keys, "anti").select(
        *map(column, documents.columns)
    )

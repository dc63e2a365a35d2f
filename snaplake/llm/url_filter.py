"""Classify URLs with allow/block rules, falling back to two character-level language models.

One variable-order Markov model is fitted to the accepted URLs and one to the rejected, both with Witten-Bell
smoothing. A URL's `score` is its per-character log-likelihood ratio under the two models. A logistic calibration,
fitted on held-out URLs, converts the score to the `probability` of rejection, assuming equal class priors.
N-grams are never pruned. Small models are broadcast; larger ones remain DataFrames and are joined to the URLs' n-grams.

A null URL, or one without "://", is scored with an empty host and path. Every row gets a verdict, including
duplicates. Without training examples of both classes, any URL that no rule blocks is allowed.
Empty input produces empty output.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.columns import indices
from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_FOLDS = 5
_CLASSES = ("accepted", "rejected")
_MAX_CACHED_GRAMS = 500_000
# Models with up to this many n-grams are broadcast. This affects only the execution strategy, not the scores.
_MAX_BROADCAST_GRAMS = 300_000
# Histogram settings for held-out scores. Scores beyond the limit are clipped into the outermost bins.
_BIN_WIDTH, _SCORE_LIMIT = 0.01, 20


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class MarkovModel:
    """A character-level Markov model that interpolates the longest observed context with the shorter ones."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self._counts = dict(counts)
        self._totals, self._kinds = Counter(), Counter()
        for gram, count in counts.items():
            self._totals[gram[:-1]] += count
            self._kinds[gram[:-1]] += 1

    def probability(self, gram: str) -> float:
        """Return the probability of the last character of `gram` given the preceding characters."""
        probability = 1 / _ALPHABET_SIZE
        for start in range(len(gram) - 1, -1, -1):
            num_types = self._kinds[gram[start:-1]]
            if not num_types:
                break
            gram_count = self._counts.get(gram[start:], 0)
            probability = (gram_count + num_types * probability) / (
                self._totals[gram[start:-1]] + num_types
            )
        return probability


@dataclass(frozen=True)
class UrlModel:
    """The `accepted` and `rejected` counts per `gram`, plus the logistic calibration from score to probability."""

    order: int
    counts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the `score` of each row's `address`, which must not be null.

        The score is the rejected-to-accepted log-likelihood ratio, averaged over the characters and the end marker.
        """
        if self.counts.count() <= _MAX_BROADCAST_GRAMS:
            return df.withColumn("score", self._broadcast_score(F.col("address")))
        return salted_join(
            df, self._joined_scores(df.select("address").distinct()), ["address"]
        )

    def _broadcast_score(self, address: Column) -> Column:
        table = self.counts.toArrow().to_pydict()
        counts = [
            {gram: count for gram, count in zip(table["gram"], table[name]) if count}
            for name in _CLASSES
        ]
        order = self.order
        broadcast_counts = self.counts.sparkSession.sparkContext.broadcast(counts)

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            accepted_model, rejected_model = map(MarkovModel, broadcast_counts.value)

            @lru_cache(_MAX_CACHED_GRAMS)
            def log_ratio(gram: str) -> float:
                return math.log(
                    rejected_model.probability(gram) / accepted_model.probability(gram)
                )

            def score_address(address: str) -> float:
                padded = _START * order + address + _END
                num_grams = len(address) + 1
                return (
                    sum(
                        log_ratio(padded[start : start + order + 1])
                        for start in range(num_grams)
                    )
                    / num_grams
                )

            for addresses in batches:
                yield pa.array(map(score_address, addresses.to_pylist()), pa.float64())

        return score_udf(address)

    def _joined_scores(self, addresses: DataFrame) -> DataFrame:
        """Score each distinct `address` using joins. N-grams carry a surrogate key, as addresses may be very long."""
        indexed = checkpoint_to_parquet(
            addresses.withColumn("number", F.monotonically_increasing_id())
        )
        grams = _explode_ngrams(indexed, self.order).groupBy("number", "gram").count()
        log_ratios = checkpoint_to_parquet(
            self._evidence(
                _explode_ngrams(indexed, self.order).select("gram").distinct()
            )
        )
        # Sum as decimals so that the result does not depend on row order.
        total = F.sum(
            F.col("evidence").cast("decimal(18, 14)") * F.col("count").cast("int")
        ).cast("double")
        scores = (
            salted_join(grams, log_ratios, ["gram"])
            .groupBy("number")
            .agg((total / F.sum("count")).alias("score"))
        )
        return checkpoint_to_parquet(indexed.join(scores, "number").drop("number"))

    def _evidence(self, grams: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of each distinct `gram`, with the same smoothing as `MarkovModel`."""
        context = F.left("ending", F.length("ending") - 1).alias("context")
        counts = self.counts.withColumnRenamed("gram", "ending")
        context_stats = counts.groupBy(context).agg(
            *[F.sum(name).alias(f"{name}_total") for name in _CLASSES],
            *[F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES],
        )
        suffixes = checkpoint_to_parquet(grams).select(
            "gram", F.explode(_gram_suffixes(self.order)).alias("ending")
        )
        suffix_stats = (
            suffixes.select("ending", context)
            .distinct()
            .join(counts, "ending", "left")
            .join(context_stats, "context")
        )
        level = F.struct(
            F.length("ending"),
            *[
                name
                for name in suffix_stats.columns
                if name not in ("ending", "context")
            ],
        )
        levels = checkpoint_to_parquet(
            suffix_stats.fillna(0).select("ending", level.alias("level"))
        )
        sorted_levels = F.sort_array(F.collect_list("level")).alias("levels")
        gram_levels = (
            salted_join(suffixes, levels, ["ending"], "left")
            .groupBy("gram")
            .agg(sorted_levels)
        )

        def probability(class_name: str) -> Column:
            def interpolate(lower_order: Column, level: Column) -> Column:
                gram_count = level[class_name]
                total = level[f"{class_name}_total"]
                num_types = level[f"{class_name}_kinds"]
                return F.when(
                    num_types > 0,
                    (gram_count + num_types * lower_order) / (total + num_types),
                ).otherwise(lower_order)

            return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

        return gram_levels.select(
            "gram",
            F.log(probability("rejected") / probability("accepted")).alias("evidence"),
        )

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (after the first "://", with A-Z lowercased) and the path up to the query or fragment."""
    host, path = (
        F.coalesce(
            F.regexp_extract(url.cast("string"), _URL_PARTS_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""

    def when_matches(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, rule.host),
        reverse=True,
    )
    return F.coalesce(
        *map(when_matches, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel:
    """Fit a model to the deduplicated (`address`, `rejected`) rows.

    Calibration uses a held-out fifth of the addresses, scored by models trained on the rest. The final models
    are trained on all addresses.
    """
    held_out = (F.pmod(F.xxhash64("address"), F.lit(_FOLDS)) == 0).alias("held_out")
    examples = checkpoint_to_parquet(
        examples.select("address", "rejected", held_out).dropna().distinct()
    )
    max_order_counts = (
        _explode_ngrams(examples, order)
        .groupBy("rejected", "gram")
        .agg(
            F.count("*").alias("total"),
            F.count_if(~F.col("held_out")).alias("training"),
        )
    )
    counts = checkpoint_to_parquet(
        max_order_counts.withColumn("gram", F.explode(_gram_suffixes(order)))
        .groupBy("rejected", "gram")
        .agg(F.sum("total").alias("total"), F.sum("training").alias("training"))
    )

    def build_model(count_column: str) -> UrlModel:
        class_sums = [
            F.sum(F.when(F.col("rejected") == label, F.col(count_column)).otherwise(0))
            for label in (False, True)
        ]
        gram_counts = (
            counts.filter(F.col(count_column) > 0).groupBy("gram").agg(*class_sums)
        )
        return UrlModel(
            order, checkpoint_to_parquet(gram_counts.toDF("gram", *_CLASSES))
        )

    model = build_model("total")
    if examples.select("rejected").distinct().count() < len(_CLASSES):
        return model
    scores = build_model("training").with_scores(examples.filter("held_out"))
    bins = F.round(
        F.greatest(F.lit(-_SCORE_LIMIT), F.least("score", F.lit(_SCORE_LIMIT)))
        / _BIN_WIDTH
    )
    histogram = scores.groupBy("rejected", bins * _BIN_WIDTH).count().collect()
    slope, intercept = _calibrate(sorted(histogram))
    return replace(model, slope=slope, intercept=intercept)


def _explode_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Explode `address` into one `gram` per character and end marker, each with `order` characters of context."""
    characters = F.split(F.concat(F.lit(_START * order), "address", F.lit(_END)), "")
    tokenized = df.withColumn("characters", F.explode(F.array(characters))).drop(
        "address"
    )
    return tokenized.withColumn(
        "gram", F.explode(_ngrams(F.col("characters"), order + 1))
    ).drop("characters")


def _gram_suffixes(order: int) -> Column:
    return F.array(*[F.right("gram", F.lit(length)) for length in range(1, order + 2)])


def _ngrams(characters: Column, length: int) -> Column:
    starts = indices(F.size(characters) - length + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(characters, start + 1, length), "")
    )


def _calibrate(histogram: Sequence[tuple[bool, float, int]]) -> tuple[float, float]:
    """Fit class-balanced Platt scaling by Newton's method. If a class is missing, use the score as the logit."""
    rejected, scores, counts = np.array(histogram, float).reshape(-1, 3).T
    n_rejected = counts @ rejected
    n_accepted = counts @ (1 - rejected)
    if not n_rejected or not n_accepted:
        return 1.0, 0.0
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    weights = counts / np.where(rejected, n_rejected, n_accepted)
    features = np.stack([scores, np.ones_like(scores)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features.T @ (weights * (targets - predicted))) / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict`, `score` and `probability`. Other columns are ignored.

    A URL that matches no rule is blocked if its probability exceeds `threshold`. If no `model` is given, one is
    fitted to the URLs labeled by the rules. Rules are inlined in the query plan, so use a few hundred at most.
    """
    host, path = host_and_path(column(url_column))
    parsed = pages.select(
        column(id_column).alias("id"), host.alias("host"), path.alias("path")
    )
    with_rule = parsed.withColumn(
        "rule", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    address = F.concat("host", "path").alias("address")
    model = model or fit_url_model(
        with_rule.select(address, (F.col("rule.verdict") == BLOCK).alias("rejected"))
    )
    probability = model.probability(F.col("score"))
    return model.with_scores(with_rule.select("*", address)).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "score",
        probability.alias("probability"),
    )

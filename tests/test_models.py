"""Tests that models beat their baselines on held-out rows, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.lake import Lake
from snaplake.models.component_size import (
    cluster_components,
    estimate_weights,
    impute_component_weight,
    assign_size_classes,
)
from snaplake.models.quote_cost import (
    MODEL_TABLE,
    TRAINING_CUTOFF,
    predict_quote_cost,
    predict_quote_costs,
    with_bill_features,
)
from snaplake.models.supplier_pricing import fit_discount_curves, compute_price_indexes
from snaplake.models.supplier_suggestions import recommend_suppliers
from snaplake.schemas import BILLS, COMPONENTS, QUOTES, SOURCES
from snaplake.store import read_current, read_snapshots
from tests.support import (
    assert_rows_equal,
    make_bill,
    make_component,
    query_current_records,
    make_df,
    get_components_by_assembly,
    quote,
    collect_records,
    write_archive,
)


def get_valid_quotes(archive_dir):
    return [
        row
        for row in query_current_records(archive_dir, QUOTES)
        if row["quote_date"]
        and (row["quantity"] or 0) > 0
        and 0 < (row["cost"] or 0) < math.inf
    ]


def mean_absolute_log_error(pairs):
    return fmean(abs(math.log(predicted / actual)) for predicted, actual in pairs)


def test_predicted_costs_outperform_median_baseline(spark, medium_archive):
    median_cost = median(
        row["cost"]
        for row in get_valid_quotes(medium_archive)
        if row["quote_date"] < TRAINING_CUTOFF
    )
    predictions = predict_quote_cost(spark, medium_archive).collect()
    error = mean_absolute_log_error(
        (row.predicted_cost, row.cost) for row in predictions
    )
    assert error < 0.45 * mean_absolute_log_error(
        (median_cost, row.cost) for row in predictions
    )


def test_all_held_out_quotes_are_scored_without_label_leakage(
    spark, as_if_huge, odd_archive, tmp_path
):
    held_out_rows = [
        row
        for row in get_valid_quotes(odd_archive)
        if row["quote_date"] >= TRAINING_CUTOFF
    ]
    predictions_df = predict_quote_cost(spark, odd_archive)
    assert_rows_equal(
        predictions_df.select(QUOTES.columns),
        [tuple(row[name] for name in QUOTES.columns) for row in held_out_rows],
    )
    assert all(0 < row.predicted_cost < math.inf for row in predictions_df.collect())

    tables = {
        source.name: query_current_records(odd_archive, source) for source in SOURCES
    }
    for row in tables[QUOTES.name]:
        if row["cost"] and row["quote_date"] and row["quote_date"] >= TRAINING_CUTOFF:
            row["cost"] *= 50
    assert_rows_equal(
        predict_quote_cost(spark, write_archive(tmp_path, **tables)).drop("cost"),
        collect_records(predictions_df.drop("cost")),
    )


def test_saved_model_scores_new_quotes(spark, lake, small_archive):
    predictions_df = predict_quote_cost(spark, small_archive, lake.root)
    unlabeled_df = predictions_df.select(QUOTES.columns).withColumn(
        "cost", F.lit(None).cast("double")
    )
    unlabeled_df = with_bill_features(
        unlabeled_df, *read_snapshots(spark, small_archive, BILLS, COMPONENTS)
    )
    rescored_df = predict_quote_costs(
        Lake(spark, lake.root).published(MODEL_TABLE), unlabeled_df
    )
    assert_rows_equal(
        rescored_df.select("predicted_cost"),
        predictions_df.select("predicted_cost").collect(),
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], None), ([quote("TA-1", cost=4.0)], 4.0)]
)
def test_cost_prediction_with_zero_or_one_training_row(
    spark, tmp_path, training, predicted
):
    held_out_quote = quote(None, supplier=None, quote_date=datetime(2044, 1, 1))
    archive_dir = write_archive(tmp_path, price_quote=[*training, held_out_quote])
    assert_rows_equal(
        predict_quote_cost(spark, archive_dir).select("predicted_cost"), [(predicted,)]
    )


def test_estimated_weights_outperform_median_baseline(spark, medium_archive):
    estimates = impute_component_weight(spark, medium_archive).collect()
    labeled_rows = [row for row in estimates if row.known_weight]
    assert len(labeled_rows) >= 50
    assert all(row.component_id[-1] in "05" for row in labeled_rows)
    median_weight = median(row.known_weight for row in labeled_rows)
    error = mean_absolute_log_error(
        (row.predicted_weight, row.known_weight) for row in labeled_rows
    )
    assert error < 0.4 * mean_absolute_log_error(
        (median_weight, row.known_weight) for row in labeled_rows
    )


def test_held_out_weights_do_not_affect_estimates(spark, odd_archive):
    components_df = read_current(spark, odd_archive, COMPONENTS)
    is_held_out = F.col("component_id").rlike("[2468]$")
    altered_df = components_df.withColumn(
        "weight", F.when(is_held_out, "77").otherwise(F.col("weight"))
    )
    estimates_df = estimate_weights(components_df, is_held_out).drop("known_weight")
    assert all(0 < row.predicted_weight < math.inf for row in estimates_df.collect())
    assert_rows_equal(
        estimate_weights(altered_df, is_held_out).drop("known_weight"),
        estimates_df.collect(),
    )


def test_size_clusters_are_compact_and_ordered(spark, medium_archive):
    clustered_rows = cluster_components(spark, medium_archive).collect()
    assert len({row.component_id for row in clustered_rows}) == len(clustered_rows)
    points = np.log([(row.height_over_tube, row.weight) for row in clustered_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.size_class for row in clustered_rows])
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.22 * (points**2).sum()
    )
    assert centroids[0].sum() < centroids[3].sum() < centroids[7].sum()


def test_size_classes_handle_small_input_with_duplicate_and_invalid_rows(spark):
    rows = [
        make_component("a", height_over_tube=5.0, weight="2"),
        make_component("a", height_over_tube=9.0, weight="1"),
        make_component("b", height_over_tube=5.0, weight="2"),
        *[
            make_component("c", height_over_tube=5.0, weight=raw_weight)
            for raw_weight in ("0", "9999", "1,5", None)
        ],
        *[
            make_component("d", height_over_tube=height, weight="1")
            for height in (math.nan, 9999.0, -1.0, None)
        ],
        make_component(None, height_over_tube=5.0, weight="2"),
    ]
    assert_rows_equal(
        assign_size_classes(make_df(spark, rows, COMPONENTS.schema)),
        [("a", 5.0, 2.0, 0), ("b", 5.0, 2.0, 0)],
    )


def get_quoted_suppliers(archive_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for row in query_current_records(archive_dir, QUOTES):
        if None not in (row["tube_assembly_id"], row["supplier"], row["quote_date"]):
            (train if row["quote_date"] < TRAINING_CUTOFF else held_out)[
                row["tube_assembly_id"]
            ].add(row["supplier"])
    return train, held_out


@pytest.mark.parametrize("archive", ["medium_archive", "odd_archive"])
def test_recommendations_match_brute_force_scoring(spark, any_size, request, archive):
    archive_dir = request.getfixturevalue(archive)
    (train, _), components = get_quoted_suppliers(
        archive_dir
    ), get_components_by_assembly(archive_dir)
    popularity = Counter(
        supplier for suppliers in train.values() for supplier in suppliers
    )
    component_counts = Counter(
        component
        for assembly_id in train
        for component in components.get(assembly_id, ())
    )
    cooccurrences = Counter(
        (component, s)
        for assembly_id in train
        for component in components.get(assembly_id, ())
        for s in train[assembly_id]
    )
    expected = []
    for assembly_id in components.keys() - train.keys():
        if components[assembly_id]:
            scores = {
                s: max(
                    cooccurrences[component, s] / (component_counts[component] + 1)
                    for component in components[assembly_id]
                )
                for s in popularity
            }
            top_suppliers = sorted((-scores[s], -popularity[s], s) for s in popularity)[
                :3
            ]
            expected += [
                (assembly_id, rank, supplier)
                for rank, (_, _, supplier) in enumerate(top_suppliers, start=1)
            ]
    assert_rows_equal(recommend_suppliers(spark, archive_dir), expected)


def test_recommendations_outperform_popularity_baseline(spark, medium_archive):
    train, held_out = get_quoted_suppliers(medium_archive)
    most_popular = {
        supplier
        for supplier, _ in Counter(
            s for suppliers in train.values() for s in suppliers
        ).most_common(3)
    }
    recommended = defaultdict(set)
    for assembly_id, _, supplier in recommend_suppliers(
        spark, medium_archive
    ).collect():
        recommended[assembly_id].add(supplier)
    eval_ids = recommended.keys() & held_out.keys()
    assert len(eval_ids) >= 50
    assert sum(bool(held_out[key] & recommended[key]) for key in eval_ids) >= 1.5 * sum(
        bool(held_out[key] & most_popular) for key in eval_ids
    )


def test_recommends_all_suppliers_when_fewer_than_three(spark, tmp_path):
    bills = [make_bill("new", ("C-1", "1")), make_bill("empty")]
    archive_dir = write_archive(
        tmp_path, price_quote=[quote("old")], bill_of_materials=bills
    )
    assert_rows_equal(recommend_suppliers(spark, archive_dir), [("new", 1, "S-1")])


def test_recovers_known_price_indexes_and_discounts(spark):
    rows = [
        quote(
            f"TA-{n}",
            supplier=supplier,
            quantity=quantity,
            cost=(n + 1) * price_index * discount_factor ** math.log2(quantity),
        )
        for supplier, price_index, discount_factor in (
            ("dear", 2.0, 0.8),
            ("cheap", 0.5, 0.8),
        )
        for n in range(3)
        for quantity in (1, 4, 16)
    ]
    quotes_df = make_df(spark, rows, QUOTES.schema)
    assert_rows_equal(
        compute_price_indexes(quotes_df), [("dear", 9, 2.0), ("cheap", 9, 0.5)]
    )
    assert_rows_equal(
        fit_discount_curves(quotes_df), [("dear", 3, 9, 0.8), ("cheap", 3, 9, 0.8)]
    )


def test_weight_model_handles_high_cardinality_component_types(spark, any_size):
    rng = np.random.default_rng(0)
    density = np.exp(rng.normal(0, 1, 400))
    typical_height = np.exp(rng.normal(3, 0.5, 400))
    rows = []
    for i in range(8000):
        type_index = rng.integers(400)
        height = typical_height[type_index] * np.exp(rng.normal(0, 0.3))
        weight = f"{density[type_index] * height:.4f}"
        rows.append(
            make_component(
                f"C-{i}",
                component_type_id=f"CP-{type_index}",
                height_over_tube=height,
                weight=weight,
            )
        )
    is_held_out = F.col("component_id").endswith("0")
    estimates = collect_records(
        estimate_weights(make_df(spark, rows, COMPONENTS.schema), is_held_out)
    )
    median_weight = median(float(row["weight"]) for row in rows)
    error = mean_absolute_log_error(
        (row["predicted_weight"], row["known_weight"]) for row in estimates
    )
    assert error <= 0.1 * mean_absolute_log_error(
        (median_weight, row["known_weight"]) for row in estimates
    )

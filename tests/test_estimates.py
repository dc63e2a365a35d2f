"""Tests that sketches stay within their error bounds and that sampling is unbiased and deterministic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from snaplake.analytics.suppliers import dashboard_sample
from snaplake.operators.sampling import sample_per_group
from snaplake.quality.sketches import (
    approx_cost_quantiles,
    approx_distinct_keys,
    heavy_join_keys,
)
from snaplake.schemas import QUOTES
from snaplake.store import read_current
from tests.support import assert_rows_equal, make_df, collect_records, query_records


@pytest.fixture(params=["large_archive", "odd_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = query_records(
        folder,
        """
        WITH keyed AS (
            SELECT *, if(tube_assembly_id IS NULL OR supplier IS NULL OR quote_date IS NULL OR quantity IS NULL,
                NULL, (tube_assembly_id, supplier, quote_date, quantity)) AS quote
            FROM price_quote
        )
        SELECT ingest_date, count(*) AS row_count, count(DISTINCT tube_assembly_id) AS assemblies,
            count(DISTINCT supplier) AS suppliers, count(DISTINCT quote) AS quotes,
            (SELECT count(DISTINCT quote) FROM keyed e WHERE e.ingest_date <= k.ingest_date) AS quotes_to_date
        FROM keyed k GROUP BY ingest_date ORDER BY ingest_date
        """,
    )
    estimates = collect_records(
        approx_distinct_keys(spark, folder).orderBy("ingest_date")
    )
    for actual, expected in zip(estimates, exact, strict=True):
        assert (actual["ingest_date"], actual["row_count"]) == (
            expected["ingest_date"],
            expected["row_count"],
        )
        for name in ("assemblies", "suppliers", "quotes", "quotes_to_date"):
            assert actual[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    sql = """SELECT ingest_date, supplier, list(cost ORDER BY cost) AS costs FROM price_quote
        WHERE supplier IS NOT NULL AND isfinite(cost) GROUP BY ALL"""
    costs_by_group = {
        (row["ingest_date"], row["supplier"]): row["costs"]
        for row in query_records(folder, sql)
    }
    estimates = approx_cost_quantiles(spark, folder).collect()
    assert len(estimates) == len(costs_by_group)
    for day, supplier, count, *percentiles in estimates:
        costs = costs_by_group[day, supplier]
        assert (count, percentiles) == (len(costs), sorted(percentiles))
        for quantile, cost in zip((0.1, 0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(costs, cost) + 1
            max_rank = bisect_right(costs, cost)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    sql = """
        SELECT kind, id, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total FROM (
            SELECT 'assembly' AS kind, tube_assembly_id AS id FROM price_quote
            UNION ALL SELECT 'supplier', supplier FROM price_quote
            UNION ALL SELECT 'component', nullif(unnest(list_value(*COLUMNS('component_id_'))), 'NA')
            FROM bill_of_materials
        ) WHERE id IS NOT NULL GROUP BY kind, id"""
    exact = {
        (row["kind"], row["id"]): (row["uses"], row["total"])
        for row in query_records(folder, sql)
    }
    heavy_hitters = heavy_join_keys(spark, folder).collect()
    reported_keys = {
        (key_type, key_value) for key_type, key_value, _, _ in heavy_hitters
    }
    assert len(reported_keys) == len(heavy_hitters)
    assert reported_keys >= {
        key
        for key, (exact_count, total) in exact.items()
        if exact_count >= 0.01 * total
    }
    for key_type, key_value, estimate, total in heavy_hitters:
        exact_count, exact_total = exact[key_type, key_value]
        assert total == exact_total
        assert exact_count >= 0.005 * total
        assert abs(estimate - exact_count) <= 0.005 * total


def test_sample_has_expected_rows_and_weights_regardless_of_row_order(spark, folder):
    quotes_df = read_current(spark, folder, QUOTES)
    sampled_rows = collect_records(dashboard_sample(spark, folder))
    group_sizes = Counter(row["supplier"] for row in collect_records(quotes_df))
    assert Counter(row["supplier"] for row in sampled_rows) == {
        supplier: min(size, 20) for supplier, size in group_sizes.items()
    }
    assert all(
        row["sample_weight"] == max(group_sizes[row["supplier"]] / 20, 1)
        for row in sampled_rows
    )
    assert (
        dashboard_sample(spark, folder)
        .drop("sample_weight")
        .exceptAll(quotes_df)
        .isEmpty()
    )
    assert_rows_equal(
        sample_per_group(quotes_df.repartition(5, "cost"), ["supplier"], 20),
        sampled_rows,
    )


@pytest.mark.parametrize("column", ["cost", "quote_date"])
def test_sample_is_not_biased_toward_low_or_high_values(spark, large_archive, column):
    quotes_df = read_current(spark, large_archive, QUOTES)
    values = defaultdict(list)
    for supplier, value in sorted(
        quotes_df.select("supplier", column).dropna().collect()
    ):
        values[supplier].append(value)
    sample_df = (
        dashboard_sample(spark, large_archive)
        .filter("sample_weight > 1")
        .select("supplier", column)
        .dropna()
    )
    ranks = [
        (bisect_left(values[supplier], value) + bisect_right(values[supplier], value))
        / 2
        / len(values[supplier])
        for supplier, value in sample_df.collect()
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    rows = [(group, max(n, 29)) for group in range(400) for n in range(40)]
    sample_df = sample_per_group(
        make_df(spark, rows, "group int, value int"), ["group"], 8
    )
    duplicate_counts = [
        count
        for _, count in sample_df.filter("value = 29")
        .groupBy("group")
        .count()
        .collect()
    ]
    mean = sum(duplicate_counts) / 400
    assert mean == pytest.approx(8 * 30 / 40, abs=0.2)
    assert sum(
        (count - mean) ** 2 for count in duplicate_counts
    ) / 400 == pytest.approx(8 * 0.75 * 0.25 * 32 / 39, abs=0.3)

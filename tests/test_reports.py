"""Validate the report jobs and their SQL statements against hand-computed results."""

from datetime import date, datetime
from random import Random

import pytest

from snaplake.jobs import JOBS
from snaplake.operators.neighbours import nearest_by_ratio
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_bill,
    make_component,
    make_df,
    get_physical_plan,
    quote,
    write_archive,
)

A, B, C = ("A", "1"), ("B", "1"), ("C", "1")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, **tables):
        folder = write_archive(tmp_path, **tables)
        result_df = JOBS[job_name](spark, folder)
        assert_matches_sql(result_df, folder, job_name)
        return result_df

    return run_report


def test_component_history_closes_version_on_change_or_delete_but_not_on_missing_load(
    report,
):
    feb_5, feb_6 = date(2024, 2, 5), date(2024, 2, 6)
    rows = [
        make_component("steady", day) for day in (DAY_1, DAY_2, DAY_3, feb_5, feb_6)
    ]
    rows += [
        make_component("x", day, weight=weight)
        for day, weight in ((DAY_1, "1"), (DAY_2, "2"), (feb_5, "2"))
    ]
    rows.append(make_component("superseded", DAY_2, loaded_at=at(DAY_2, 1)))
    assert_rows_equal(
        report("component_history", comp_boss=rows).select(
            "component_id", "version", "valid_from", "valid_to"
        ),
        [
            ("steady", 1, DAY_1, None),
            ("x", 1, DAY_1, DAY_2),
            ("x", 2, DAY_2, DAY_3),
            ("x", 3, feb_5, feb_6),
        ],
    )


def test_bill_changes_ignores_slot_order_and_duplicates(report):
    rows = [
        make_bill("1", A, B),
        make_bill("1", ("B", None), A, C, day=DAY_2),
        *[make_bill("1", C, ("B", "NA"), day=DAY_3)] * 2,
    ]
    assert_rows_equal(
        report("bill_changes", bill_of_materials=rows).drop(
            "tube_assembly_id", "previous_date"
        ),
        [
            (DAY_2, "B", "requantified", ["1"], ["NA"]),
            (DAY_2, "C", "added", None, ["1"]),
            (DAY_3, "A", "removed", ["1"], None),
        ],
    )


def test_component_substitutions_counts_only_one_for_one_swaps(report):
    daily_slots = {
        "1": ([A], [B], [B]),
        "2": ([A, C], [A, C], [("C", "2"), B]),
        "3": ([A, B], [C], [C]),
        "4": ([A], [], [B]),
    }
    rows = [
        make_bill(name, *slots, day=day)
        for name in daily_slots
        for day, slots in zip((DAY_1, DAY_2, DAY_3), daily_slots[name])
    ]
    assert_rows_equal(
        report("component_substitutions", bill_of_materials=rows),
        [("A", "B", 2, DAY_2, DAY_3)],
    )


def test_quote_churn_distinguishes_new_from_returning_quotes(report):
    costs = {
        "steady": (1.0, 2.0, 1.5),
        "skips": (1.0, None, 9.0),
        "new": (None, None, 1.0),
    }
    rows = [
        quote(name, day, cost=cost)
        for name in costs
        for day, cost in zip((DAY_1, DAY_2, DAY_3), costs[name])
        if cost
    ]
    assert_rows_equal(
        report("quote_churn", price_quote=rows),
        [
            (DAY_1, 2, 2, 0, 0, 0, 0),
            (DAY_2, 1, 0, 0, 1, 1, 0),
            (DAY_3, 3, 1, 1, 0, 0, 1),
        ],
    )


def test_quotes_join_to_bill_as_of_first_seen_date(report):
    quotes = [
        quote("1", DAY_2),
        quote("1", DAY_3),
        quote("1", DAY_3, supplier="S-2"),
        quote("2", DAY_1),
    ]
    bills = [
        make_bill("1", B, A),
        make_bill("1", A, day=DAY_3),
        make_bill("2", A, day=DAY_2),
    ]
    assert_rows_equal(
        report(
            "quotes_with_bill_as_of", price_quote=quotes, bill_of_materials=bills
        ).drop("quote_date", "first_seen"),
        [
            ("1", "S-1", DAY_1, ["A", "B"], True),
            ("1", "S-2", DAY_3, ["A"], False),
            ("2", "S-1", None, None, None),
        ],
    )


def test_price_ladder_has_one_tier_per_quantity(report):
    tiers = [(10, 6.0), (1, 8.0), (1, 9.0), (50, 7.0), (0, 1.0)]
    rows = [
        quote("1", quantity=quantity, cost=cost, bracket_pricing="Yes")
        for quantity, cost in tiers
    ]
    assert_rows_equal(
        report("price_ladders", price_quote=rows).select(
            "tiers", "top_tier_ratio", "has_rise"
        ),
        [([(1, 9, 8.0), (10, 49, 6.0), (50, None, 7.0)], 7 / 8, True)],
    )


def test_switching_cost_uses_latest_quote_per_supplier(report):
    rows = [
        quote("1", supplier="was cheap", cost=1.0),
        quote("1", supplier="was cheap", cost=5.0, quote_date=datetime(2023, 6, 1)),
        quote("1", supplier="steady", cost=3.0),
        quote("2", supplier="steady", cost=4.0, quantity=10),
    ]
    assert_rows_equal(
        report("supplier_switching_cost", price_quote=rows),
        [("steady", 2, 1, 43.0, 40.0, 2.0)],
    )


def test_id_repair_requires_exactly_one_candidate(report):
    quotes = [quote(" ta-1"), quote(" ta-1"), quote("ta-2"), quote("TA-1")]
    bills = [make_bill("TA-1", ("c-1", "1")), make_bill("TA-2"), make_bill("TA-2 ")]
    assert_rows_equal(
        report(
            "id_repairs",
            price_quote=quotes,
            bill_of_materials=bills,
            comp_boss=[make_component("C-1")],
        ),
        [("assembly", " ta-1", "TA-1", 2), ("component", "c-1", "C-1", 1)],
    )


def test_repack_bills_merges_components_and_compacts_slots(report):
    rows = [
        make_bill("1", ("B", "007"), (None, "2"), ("A", "1"), ("B", "3"), ("A", "few"))
    ]
    assert report("repack_bills", bill_of_materials=rows).first() == (
        "1",
        "A",
        "NA",
        "B",
        "10",
        *["NA"] * 12,
    )


def make_quotes(assembly_id, *costs, **overrides):
    return [quote(assembly_id, cost=cost, **overrides) for cost in costs]


def test_supplier_scorecard_counts_sole_sources_and_computes_exact_median(report):
    jan_1 = datetime(2023, 1, 1)
    jun_1 = datetime(2023, 6, 1)
    quotes = make_quotes("x", 1.0, 2.0, 0.0, bracket_pricing="Yes") + make_quotes(
        "y", 4.0, 9.0, quote_date=jun_1
    )
    quotes += make_quotes(
        "y", 5.0, supplier="S-2", quote_date=None, bracket_pricing="yes"
    )
    quotes += make_quotes("x", -1.0, supplier="S-2")
    expected = [
        ("S-1", 4, 2, 1, jan_1, jun_1, 0.5, 4.0, 3.0),
        ("S-2", 1, 1, 0, None, None, 0.0, 5.0, 5.0),
    ]
    assert_rows_equal(report("supplier_scorecard", price_quote=quotes), expected)


def test_price_at_annual_usage_selects_applicable_tier(report):
    tiers = [
        quote("x", quantity=quantity, cost=cost, annual_usage=60)
        for quantity, cost in ((1, 9.0), (50, 5.0), (50, 4.0), (100, 1.0))
    ]
    tiers += [
        quote("y", quantity=10, cost=2.0, annual_usage=3, min_order_quantity=25),
        quote("z", annual_usage=0),
    ]
    prices_df = report("price_at_annual_usage", price_quote=tiers).drop(
        "supplier", "quote_date"
    )
    assert_rows_equal(prices_df, [("x", 60, 50, 4.0, 240.0), ("y", 25, 10, 2.0, 50.0)])


def test_cost_outliers_differ_from_lower_median_by_more_than_16x(report):
    quotes = make_quotes(
        "x", 0.1, 0.125, 2.0, 2.0, 3.0, 32.0, 33.0, 33.0
    ) + make_quotes("too few", 1.0, 100.0)
    outliers_df = report("cost_outliers", price_quote=quotes).select(
        "cost", "median_cost", "direction"
    )
    assert_rows_equal(
        outliers_df, [(0.1, 2.0, "low"), (33.0, 2.0, "high"), (33.0, 2.0, "high")]
    )


TYPED_COMPONENTS = [
    make_component("A", component_type_id="T"),
    make_component("B", component_type_id="T"),
    make_component("C", component_type_id="U"),
]


def test_cost_by_component_type_counts_quote_once_per_type_and_once_in_total(report):
    quotes = make_quotes("x", 2.0) + make_quotes("y", 4.0) + make_quotes("no bill", 8.0)
    cube_df = report(
        "cost_by_component_type",
        price_quote=quotes,
        bill_of_materials=[make_bill("x", A, B, C), make_bill("y", A)],
        comp_boss=TYPED_COMPONENTS,
    )
    xy_stats = (2, 2, 3.0, 2.0, 4.0)
    x_stats = (1, 1, 2.0, 2.0, 2.0)
    expected = [
        ("type_year", "T", 2023, *xy_stats),
        ("type_year", "U", 2023, *x_stats),
        ("type", "T", None, *xy_stats),
    ]
    assert_rows_equal(
        cube_df,
        [
            *expected,
            ("type", "U", None, *x_stats),
            ("year", None, 2023, *xy_stats),
            ("total", None, None, *xy_stats),
        ],
    )


def test_dashboard_report_aggregates_quotes_by_chart_and_label(report):
    quotes = make_quotes("x", 2.0, 8.0, quantity=10) + make_quotes(
        "no bill", -1.0, quantity=None
    )
    dashboard_df = report(
        "dashboard_report",
        price_quote=quotes,
        bill_of_materials=[make_bill("x", A, B, C)],
        comp_boss=TYPED_COMPONENTS,
    )
    matched = (2, 1, 1.0, 5.0, 4.0, 2.0, 8.0)
    unmatched = (1, 1, 0.0, None, None, None, None)
    expected = [
        ("overview", "all quotes", 3, 2, 2 / 3, 5.0, 4.0, 2.0, 8.0),
        ("order_quantity", "10-49", *matched),
    ]
    expected += [("component_type", label, *matched) for label in "TU"]
    expected += [
        (chart, "unknown", *unmatched) for chart in ("order_quantity", "component_type")
    ]
    assert_rows_equal(
        dashboard_df.filter(
            "chart IN ('overview', 'order_quantity', 'component_type')"
        ),
        expected,
    )


def test_component_where_used_counts_assemblies_quotes_and_suppliers(report):
    bills = [
        make_bill("x", A, A),
        make_bill("x", A, B),
        make_bill("y", A),
        make_bill("z", ("D", "1")),
        make_bill(None, C),
    ]
    quotes = (
        make_quotes("x", 1.0, 1.0)
        + make_quotes("y", 1.0, supplier="S-2")
        + make_quotes("y", 1.0, supplier=None)
    )
    usage_df = report(
        "component_where_used",
        price_quote=quotes,
        bill_of_materials=bills,
        comp_boss=TYPED_COMPONENTS,
    )
    assert_rows_equal(
        usage_df, [("A", 2, 4, 2, True), ("B", 1, 2, 1, True), ("D", 1, 0, 0, False)]
    )


def test_component_demand_multiplies_latest_usage_by_slot_quantities(report):
    quotes = [
        quote("x", annual_usage=900),
        quote("x", annual_usage=10, quote_date=datetime(2023, 2, 1)),
        quote("y", annual_usage=50),
    ]
    bills = [
        make_bill("x", ("A", "2"), ("A", "3"), ("B", "few")),
        make_bill("y", A, C),
        make_bill("unquoted", B),
    ]
    assert_rows_equal(
        report("component_demand", price_quote=quotes, bill_of_materials=bills),
        [("A", 2, 100, "x"), ("C", 1, 50, "y")],
    )


def test_assembly_weight_sums_only_slots_with_valid_weight_and_quantity(report):
    components = [
        make_component("A", weight="1.5"),
        make_component("A", weight="0.5"),
        make_component("B", weight="9999"),
        make_component("C", weight="2"),
    ]
    bills = [make_bill("x", ("A", "2"), A, B, ("C", "1.5")), make_bill("y")]
    assert_rows_equal(
        report("assembly_weight", bill_of_materials=bills, comp_boss=components),
        [("x", 4, 2, 4.5), ("y", 0, 0, None)],
    )


def test_identical_bills_ignores_order_and_duplicates_but_not_quantities(report):
    bills = [
        make_bill("x", A, B),
        make_bill("y", B, A, A),
        make_bill("z", A),
        make_bill("z", B),
        make_bill("w", A, ("B", "2")),
        make_bill("u"),
        make_bill("v"),
    ]
    assert_rows_equal(
        report("identical_bills", bill_of_materials=bills),
        [(name, "x", 3, 2) for name in "xyz"],
    )


def test_duplicate_keys_lists_conflicting_columns(report):
    components = [
        make_component("A", weight="NA", type="t"),
        make_component("A", type="T"),
        make_component("A", type="T"),
        *[make_component(None)] * 2,
    ]
    duplicates_df = report(
        "duplicate_keys",
        bill_of_materials=[make_bill("x", A), make_bill("x", A), make_bill("X", A)],
        comp_boss=components,
    )
    assert_rows_equal(
        duplicates_df,
        [
            ("bill_of_materials", "x", 2, 1, []),
            ("comp_boss", "A", 3, 2, ["type", "weight"]),
        ],
    )


def test_broken_references_flags_near_matches(report):
    tables = {
        "price_quote": make_quotes(" x", 1.0, 1.0),
        "bill_of_materials": [make_bill("X", A, ("D", "1"), ("D", "2"))],
    }
    expected = [
        ("quote_without_bill", " x", 2, True),
        ("bill_without_quote", "X", 1, True),
    ]
    expected += [
        ("unknown_component", "D", 2, False),
        ("unused_component", "B", 1, False),
    ]
    assert_rows_equal(
        report("broken_references", comp_boss=TYPED_COMPONENTS[:2], **tables), expected
    )


def test_bill_slot_faults_reports_multiple_faults_per_slot(report):
    faults_df = report(
        "bill_slot_faults",
        bill_of_materials=[make_bill(None, ("A", None), ("NA", "2"), ("A", "0"), B)],
    )
    expected = [
        (1, "no_quantity"),
        (2, "no_component"),
        (3, "bad_quantity"),
        (3, "after_gap"),
        (3, "repeated_component"),
    ]
    assert_rows_equal(faults_df.select("slot", "fault"), expected)


def test_column_profile_distinguishes_nulls_from_sentinel_values(report):
    values = [
        ("NA", 9999.0),
        ("NA", 1.0),
        ("9999", None),
        ("é😀 kg", None),
        (None, None),
    ]
    profile_df = report(
        "column_profile",
        comp_boss=[
            make_component("A", weight=w, height_over_tube=h) for w, h in values
        ],
    )
    expected = [
        ("weight", 5, 1, 2, 1, 3, 2, 5),
        ("height_over_tube", 5, 3, 0, 1, 2, 1, None),
        ("type", 5, 5, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(
        profile_df.filter("column_name IN ('weight', 'height_over_tube', 'type')").drop(
            "source"
        ),
        expected,
    )


def make_boss_component(component_id, height, diameter="NA", connection="B-1"):
    return make_component(
        component_id,
        component_type_id="T",
        connection_type_id=connection,
        height_over_tube=height,
        base_diameter=diameter,
    )


def test_component_alternatives_selects_compatible_component_with_lowest_ratio(report):
    components = [
        make_boss_component("A", 10.0, "10"),
        make_boss_component("B", 10.0, "30"),
        make_boss_component("C", 20.0, "20"),
        make_boss_component("D", 10.0),
        make_boss_component("E", 10.0, "9999"),
    ]
    components += [
        make_boss_component("F", 10.0, connection="B-2"),
        make_boss_component("G", 10.0, connection="NA"),
        make_boss_component("H", 9999.0),
    ]
    expected = [
        ("A", 2, "C", 2.0),
        ("B", 2, "C", 2.0),
        ("C", 2, "A", 2.0),
        ("D", 1, "E", 1.0),
        ("E", 1, "D", 1.0),
    ]
    assert_rows_equal(
        report("component_alternatives", comp_boss=components),
        expected + [(name, 0, None, None) for name in "FGH"],
    )


def test_component_alternatives_is_exact_for_dense_and_sparse_data(report, any_size):
    rng = Random(0)
    sigmas = [rng.choice([0.001, 0.3, 20]) for _ in range(2100)]
    sizes = [
        (rng.lognormvariate(3, sigma), f"{rng.lognormvariate(3, sigma):.6f}")
        for sigma in sigmas
    ]
    components = [make_boss_component(f"C-{i}", *size) for i, size in enumerate(sizes)]
    assert report("component_alternatives", comp_boss=components).count() == 2100


def test_nearest_by_ratio_avoids_broadcasting_grid_cells_and_keeps_extreme_ratios(
    spark,
):
    points = [
        ("A", 1, [1.0]),
        ("B", 1, [2.0]),
        ("C", 1, [4.0]),
        ("D", 2, [1e-200]),
        ("E", 2, [1e200]),
    ]
    nearest_df = nearest_by_ratio(
        make_df(spark, points, "id string, group int, values array<double>")
    )
    assert "BroadcastHashJoin [cell" not in get_physical_plan(nearest_df)
    actual = {row.id: (row.nearest, row.ratio) for row in nearest_df.collect()}
    assert actual == {
        "A": ("B", 2),
        "B": ("A", 2),
        "C": ("B", 2),
        "D": ("E", float("inf")),
        "E": ("D", float("inf")),
    }


def test_slot_lookup_keeps_empty_and_unmatched_slots_and_fans_out_on_duplicate_keys(
    report, any_size
):
    bills = [
        make_bill("1", A, ("a", "2"), (None, "3"), B, ("A", None)),
        make_bill(None, B),
    ]
    components = [
        make_component("A", weight="1"),
        make_component("A", weight="2"),
        make_component("B", weight="3"),
        make_component(None),
    ]
    result_df = report(
        "slot_component_lookup", bill_of_materials=bills, comp_boss=components
    )
    filled_slots = [
        ("1", 1, A, "A", "1"),
        ("1", 1, A, "A", "2"),
        ("1", 2, ("a", "2"), None, None),
        ("1", 3, (None, "3"), None, None),
        ("1", 4, B, "B", "3"),
        ("1", 5, ("A", None), "A", "1"),
        ("1", 5, ("A", None), "A", "2"),
        (None, 1, B, "B", "3"),
    ]
    empty_slots = [
        (name, slot, ("NA", "NA"), None, None)
        for name, start in (("1", 6), (None, 2))
        for slot in range(start, 9)
    ]
    assert_rows_equal(
        result_df.select(
            "tube_assembly_id", "slot", "metricas", "component_id", "weight"
        ),
        filled_slots + empty_slots,
    )


def test_snapshot_diff_reports_repriced_quote_as_removed_and_added(report):
    old_quotes = [quote(name, DAY_2) for name in ("same", "repriced", None)]
    new_quotes = [
        quote("same", DAY_3),
        quote("repriced", DAY_3, cost=2.0),
        *[quote(None, DAY_3)] * 3,
    ]
    diff_df = report(
        "quote_snapshot_diff", price_quote=[quote("older"), *old_quotes, *new_quotes]
    )
    assert_rows_equal(
        diff_df.select("tube_assembly_id", "cost", "old_count", "new_count", "change"),
        [
            ("repriced", 1.0, 1, 0, "removed"),
            ("repriced", 2.0, 0, 1, "added"),
            (None, 1.0, 1, 3, "recounted"),
        ],
    )


def test_schema_inference_resolves_duplicate_column_names_by_position(report):
    landing_file = {
        "file_id": 1,
        "source": "x",
        "ingest_date": DAY_1,
        "arrived_at": at(DAY_1),
        "header": "n,n,day,none",
    }
    raw_lines = [
        '1,"1,5",2024-02-29,',
        "3000000000,2.5",
        "  ",
        ",,2024-03-01 10:00:00,,surplus",
    ]
    lines = [
        {"line_id": line_id, "file_id": 1, "line": text}
        for line_id, text in enumerate(raw_lines)
    ]
    assert_rows_equal(
        report(
            "infer_landing_schemas", landing_files=[landing_file], landing_lines=lines
        ).drop("file_id"),
        [
            (1, "n", "bigint", 2),
            (2, "n", "string", 2),
            (3, "day", "timestamp", 2),
            (4, "none", "string", 0),
        ],
    )


def test_source_freshness_uses_snapshot_date_not_arrival_time(report):
    quotes = [
        quote("a", DAY_3),
        quote("a", DAY_3),
        quote("late", loaded_at=at(DAY_3, 9)),
    ]
    assert_rows_equal(
        report("source_freshness", price_quote=quotes, comp_boss=[make_component("C")]),
        [
            ("price_quote", at(DAY_3, 0), "carga_01022024", 2, 3, at(DAY_3, 9), 0),
            ("comp_boss", at(DAY_1, 0), "carga_30012024", 1, 1, at(DAY_1), 2),
        ],
    )


def test_typed_components_converts_sentinel_and_malformed_values_to_null(report):
    components = [
        make_component(
            "NA",
            type="NA",
            weight="9999.0",
            height_over_tube=9999.0,
            groove="maybe",
            base_diameter=" 2",
        ),
        make_component(
            "C",
            type="na",
            weight="0.50",
            height_over_tube=-1.0,
            groove="yES",
            base_diameter="1,5",
        ),
    ]
    columns = [
        "component_id",
        "type",
        "weight",
        "height_over_tube",
        "groove",
        "base_diameter",
    ]
    result_df = report("typed_components", comp_boss=components).select(columns)
    assert_rows_equal(
        result_df, [("NA", *[None] * 5), ("C", "na", 0.5, -1.0, True, None)]
    )


def test_cheapest_supplier_uses_latest_quote_and_breaks_ties_by_name(report):
    prices = [
        ("S-1", 2022, 1.0),
        ("S-1", 2023, 9.0),
        ("S-3", 2023, 5.0),
        ("S-3", 2023, 7.0),
        ("S-2", 2020, 5.0),
    ]
    quotes = [
        quote("a", supplier=name, quote_date=datetime(year, 1, 1), cost=cost)
        for name, year, cost in prices
    ]
    assert_rows_equal(
        report(
            "cheapest_supplier",
            price_quote=[*quotes, quote("a", quantity=2), quote("free", cost=0.0)],
        ),
        [("a", 1, 3, "S-2", 5.0, "S-3", 5.0), ("a", 2, 1, "S-1", 1.0, None, None)],
    )


def test_requote_is_compared_with_most_recent_prior_price(report):
    first_ts = datetime(2023, 1, 1, 23)
    second_ts = datetime(2023, 1, 2, 1)
    third_ts = datetime(2023, 1, 2, 9)
    prices = [
        (first_ts, 4.0),
        (first_ts, 8.0),
        (second_ts, 2.0),
        (third_ts, 2.0),
        (third_ts, 2.0),
    ]
    quotes = [
        *[quote("a", quote_date=timestamp, cost=cost) for timestamp, cost in prices],
        quote("a", quantity=2),
    ]
    assert_rows_equal(
        report("requote_price_changes", price_quote=quotes).drop(
            "tube_assembly_id", "supplier", "quantity"
        ),
        [
            (second_ts, 2.0, first_ts, 4.0, 0.5, 1),
            (third_ts, 2.0, second_ts, 2.0, 1.0, 0),
        ],
    )


def test_spend_ranking_uses_lowest_spend_quote_and_breaks_ties_by_id(report):
    usages = [
        ("b", 10, 2.0),
        ("b", 1, 50.0),
        ("a", 20, 1.0),
        ("c", 6, 10.0),
        ("unused", 0, 9.0),
        (None, 9, 9.0),
    ]
    ranking_df = report(
        "assembly_spend_ranking",
        price_quote=[
            quote(name, annual_usage=usage, cost=cost) for name, usage, cost in usages
        ],
    )
    assert_rows_equal(
        ranking_df, [("c", 1, 60.0, 0.6), ("a", 2, 20.0, 0.8), ("b", 3, 20.0, 1.0)]
    )


def test_monthly_cost_trend_rolling_mean_spans_12_calendar_months(report):
    prices = [(2022, 1, 1.0), (2022, 1, 3.0), (2022, 12, 8.0), (2023, 1, 4.0)]
    quotes = [
        quote("a", quote_date=datetime(year, month, 31), cost=cost)
        for year, month, cost in prices
    ]
    assert_rows_equal(
        report("monthly_cost_trend", price_quote=quotes).drop("supplier"),
        [
            (date(2022, 1, 1), 2, 2.0, 2.0, None),
            (date(2022, 12, 1), 1, 8.0, 4.0, None),
            (date(2023, 1, 1), 1, 4.0, 6.0, 2.0),
        ],
    )


def test_stream_new_quotes_deduplicates_returning_quotes_but_emits_repriced_ones(
    report,
):
    quotes = [
        quote("a"),
        quote("a"),
        quote("a", DAY_2, cost=2.0),
        quote("a", DAY_3),
        quote(None),
        quote(None, DAY_3),
    ]
    result_df = report("stream_new_quotes", price_quote=quotes)
    assert_rows_equal(
        result_df.select("tube_assembly_id", "cost"),
        [("a", 1.0), ("a", 2.0), (None, 1.0)],
    )

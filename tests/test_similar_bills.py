"""Validate assembly families and nearest-neighbour search against brute-force results."""

from collections import defaultdict
from random import Random

import pytest

from snaplake.analytics.similar_bills import (
    assembly_families,
    find_frequent_kits,
    nearest_quoted_assembly,
)
from snaplake.operators.graph import connected_components
from snaplake.operators.itemsets import nearest_sets, find_wide_candidates
from snaplake.schemas import BILLS, QUOTES
from tests.support import (
    assert_rows_equal,
    make_bill,
    query_current_records,
    make_df,
    get_components_by_assembly,
    quote,
    write_archive,
)


def flood_fill(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(neighbours), set()
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) - component
            )
            component = component | frontier
        unvisited -= component
        components.add(frozenset(component))
    return components


def test_connected_components_converges_on_chain_star_and_random_graphs(
    spark, as_if_huge
):
    rng = Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(600)] * 2
    edges += [(f"r{rng.randrange(500)}", f"r{rng.randrange(500)}") for _ in range(300)]
    edges += [("alone", "alone"), ("", "管")]
    vertices_by_label = defaultdict(list)
    for vertex, label in connected_components(
        make_df(spark, edges, "src string, dst string"), 150
    ).collect():
        vertices_by_label[label].append(vertex)
    assert sorted(map(sorted, vertices_by_label.values())) == sorted(
        map(sorted, flood_fill(edges))
    )


@pytest.mark.parametrize("archive", ["medium_archive", "odd_archive"])
def test_assembly_families_matches_flood_fill(spark, any_size, request, archive):
    folder = request.getfixturevalue(archive)
    edges = [
        (("assembly", name), dst)
        for name, parts in get_components_by_assembly(folder).items()
        for dst in [("assembly", name), *[("part", part) for part in parts]]
    ]
    expected = []
    for group in flood_fill(edges):
        assemblies = [name for kind, name in group if kind == "assembly"]
        expected += [
            (name, min(assemblies), len(assemblies), len(group) - len(assemblies))
            for name in assemblies
        ]
    assert_rows_equal(assembly_families(spark, folder), expected)


@pytest.fixture(scope="module")
def wide_archive(tmp_path_factory):
    """Write assemblies of 1 to 24 components. Larger ones span multiple bills, and nearly all share one component."""
    rng, bills = Random(0), []
    for i in range(160):
        family = i % 8
        parts = [
            "common",
            *rng.sample(
                [f"C-{family}-{n}" for n in range(4 + 3 * family)], 2 + 2 * family
            ),
        ]
        parts = parts[: rng.randint(1 + family, 24)]
        bills += [
            make_bill(f"TA-{i}", *[(part, "1") for part in parts[offset : offset + 8]])
            for offset in range(0, len(parts), 8)
        ]
    quotes = [quote(f"TA-{i}") for i in range(160) if rng.random() < 0.5]
    return write_archive(
        tmp_path_factory.mktemp("wide"),
        parts=2,
        bill_of_materials=bills,
        price_quote=quotes,
    )


@pytest.mark.parametrize("archive", ["medium_archive", "odd_archive", "wide_archive"])
def test_nearest_quoted_assembly_matches_brute_force(spark, any_size, request, archive):
    folder = request.getfixturevalue(archive)
    sets = {
        name: parts
        for name, parts in get_components_by_assembly(folder).items()
        if parts
    }
    quoted_ids = {
        row["tube_assembly_id"] for row in query_current_records(folder, QUOTES)
    } & sets.keys()
    expected = []
    for name in sets.keys() - quoted_ids:
        neg_jaccard, nearest_id = min(
            (-len(sets[name] & sets[q]) / len(sets[name] | sets[q]), q)
            for q in quoted_ids
        )
        expected.append(
            (
                name,
                len(sets[name]),
                *((nearest_id, -neg_jaccard) if -neg_jaccard >= 0.5 else (None, None)),
            )
        )
    assert any(nearest_id for _, _, nearest_id, _ in expected)
    assert_rows_equal(nearest_quoted_assembly(spark, folder), expected)


def make_members_df(spark, sets):
    rows = [
        (str(set_id), f"C-{item}", set_id % 2 == 0, len(items))
        for set_id, items in enumerate(sets)
        for item in items
    ]
    return make_df(
        spark, rows, "id string, item string, is_candidate boolean, size long"
    )


def test_candidate_pairs_scale_roughly_linearly_with_wide_set_count(spark):
    def count_candidate_pairs(num_sets):
        rng, sets = Random(num_sets), []
        for _ in range(num_sets // 2):
            items = rng.sample(range(200), 14)
            sets += [items[:12], items[2:]]
        return find_wide_candidates(make_members_df(spark, sets + sets[:2] * 200), 0.5)[
            1
        ].count()

    assert (
        500 <= count_candidate_pairs(1000) < 650
        and 1000 <= count_candidate_pairs(2000) < 1500
    )


def test_nearest_sets_matches_brute_force_across_set_sizes(spark):
    rng, sets = Random(1), []
    for size in [*range(4, 40), 64, 100, 300] * 4:
        items = rng.sample(range(6 * size), 2 * size)
        offset = rng.randint(0, size // 3)
        sets += rng.sample(
            [items[:size], items[offset : offset + size + rng.randint(0, size)]], 2
        )
    expected = []
    for set_id, items in list(enumerate(map(set, sets)))[1::2]:
        candidates = (
            (str(other_id), set(sets[other_id])) for other_id in range(0, len(sets), 2)
        )
        neg_jaccard, nearest_id = min(
            (-len(items & other_items) / len(items | other_items), other_id)
            for other_id, other_items in candidates
        )
        expected.append(
            (
                str(set_id),
                len(items),
                *((nearest_id, -neg_jaccard) if -neg_jaccard >= 0.5 else (None, None)),
            )
        )
    assert_rows_equal(
        nearest_sets(make_members_df(spark, sets).drop("size"), 0.5), expected
    )


def test_frequent_kits_must_occur_in_one_bill_and_count_distinct_assemblies(spark):
    a, b, c = ("A", "1"), ("B", "1"), ("C", "1")
    bills = [
        make_bill("1", a, b),
        make_bill("1", b, a, c),
        make_bill("2", a, b, a),
        make_bill("3", a),
        make_bill("3", c),
        make_bill(None, a, c),
    ]
    assert_rows_equal(
        find_frequent_kits(make_df(spark, bills, BILLS.schema), min_support=2),
        [(["A", "B"], 2, 2)],
    )

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.llm import queries
from snaplake.llm.license_scan import (
    LicenseIndex,
    Match,
    align,
    find_license_matches,
    winnow,
)
from snaplake.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_records

LICENSE_INDEX = LicenseIndex(TEMPLATES, 0.6)
MIT = TEMPLATES[0].text
INT_LISTS = st.lists(st.integers(1, 4), max_size=12)


def scan(*texts):
    return LICENSE_INDEX.scan(pa.array(texts, pa.string()))


def test_every_template_matches_itself():
    prefix = f"😀 {generate_text(0, 30)}\n"
    matches = scan(
        *(f"{prefix}{template.text} {generate_text(1, 30)}" for template in TEMPLATES)
    )
    assert matches == [
        [Match(*template[:2], len(prefix), len(prefix + template.text), 1.0)]
        for template in TEMPLATES
    ]


def test_detects_reworded_license_in_comment():
    words = apply_random_edits(MIT, 12, 0).upper().split()
    words[60:64], words[100:100] = [], ["by", "Made", "Up", "Ltd"]
    text = "".join(
        f" * {' '.join(words[start : start + 7])}\n"
        for start in range(0, len(words), 7)
    )
    ((match,),) = scan(f"/*\n{text} */ {generate_text(0, 50)}")
    assert match.license == "MIT" and 0.85 < match.coverage < 0.95
    assert match.start < 20 and len(text) - 20 < match.end < len(text) + 3


def make_mit_with_clause(clause):
    return MIT.replace("THE SOFTWARE IS\n", f"{clause} THE SOFTWARE IS\n")


@pytest.mark.parametrize("added", [13, 20, 40, 5000])
def test_license_with_added_clause_is_single_match(added):
    text = make_mit_with_clause(generate_text(0, added))
    assert scan(text) == [[Match("MIT", "text", 0, len(text), 1.0)]]


def test_partial_matches_are_chained_in_order_per_occurrence():
    words = MIT.split()
    thirds = [" ".join(words[start : start + 54]) for start in (0, 54, 108)]
    clause = f" {generate_text(0, 30)} "
    assert [match.coverage for match in scan(clause.join(thirds))[0]] == [1.0]
    assert [match.coverage for match in scan(f"{thirds[0]} {thirds[2]}")[0]] == [
        108 / 162
    ]
    assert scan(clause.join(reversed(thirds)), clause.join([thirds[0]] * 3)) == [[], []]
    text = make_mit_with_clause(clause)
    spans = [(match.start, match.end) for match in scan(f"{text} {text}")[0]]
    assert spans == [(0, len(text)), (len(text) + 1, 2 * len(text) + 1)]


def test_detects_notice_within_added_clause():
    (matches,) = scan(
        make_mit_with_clause(
            f"{generate_text(0, 20)} All rights reserved. {generate_text(1, 20)}"
        )
    )
    assert [match.license for match in matches] == [
        "MIT",
        "LicenseRef-all-rights-reserved",
    ]


def test_detects_multiple_and_repeated_licenses_in_long_text():
    text = f"All rights reserved. {generate_text(0, 100_000)} Licensed under CC BY-NC 4.0. All rights reserved!"
    (matches,) = scan(text)
    spans = [text[match.start : match.end] for match in matches]
    assert spans == [
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "All rights reserved!",
    ]


@pytest.mark.parametrize(
    ("text", "key"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("/* SPDX-License-Identifier: LGPL-3.0-or-later */", "LGPL-3.0"),
        ("Licensed under the Apache License 2.0", "Apache-2.0"),
        ("Distributed under GNU General Public License v3", "GPL-3.0"),
        ("Licensed under CC-BY-4.0", "CC-BY-4.0"),
        ("Licensed under CC BY NC SA 4.0", "CC-BY-NC-SA-4.0"),
        ("Released under the BSD-3-Clause license", "BSD-3-Clause"),
    ],
)
def test_detects_spdx_tags_and_hyphenation_variants(text, key):
    assert [match.license for match in scan(text)[0]] == [key]


def test_reports_every_license_in_spdx_expression():
    text = "/* SPDX-License-Identifier: (Zlib OR MIT) AND GPL-3.0-only WITH GCC-exception-3.1 */ and more"
    actual = [(match.license, text[match.start : match.end]) for match in scan(text)[0]]
    assert actual == [
        ("Zlib", "SPDX-License-Identifier: (Zlib"),
        ("MIT", "MIT"),
        ("GPL-3.0", "GPL-3.0-only"),
    ]


def get_template_text(key, form):
    return next(template.text for template in TEMPLATES if template[:2] == (key, form))


@pytest.mark.parametrize("key", ["GPL-3.0", "LGPL-2.0", "LGPL-2.1", "CC0-1.0"])
def test_long_license_is_single_match_despite_edits_and_gaps(key):
    words = apply_random_edits(get_template_text(key, "text"), 50, 0).split()
    words[300:340], words[600:600] = [], generate_text(0, 80).split()
    ((match,),) = scan(text := " ".join(words))
    assert (
        match.license == key
        and 0.9 < match.coverage < 1
        and match.end - match.start > 0.99 * len(text)
    )


def test_unknown_license_header_does_not_match_known_license():
    unknown_license = get_template_text("Apache-2.0", "header").replace("pache", "cme")
    unknown_version = get_template_text("GPL-2.0", "header").replace(
        "version 2", "version 9"
    )
    assert scan(unknown_license, unknown_version) == [[], []]


def test_index_scan_matches_brute_force_alignment():
    headers = [
        template
        for template in TEMPLATES
        if 20 < len(template.text.split()) < 400 and not template.telling
    ]
    index, word_ids = LicenseIndex(headers, 0.6), {}

    def encode_words(text):
        words = re.sub(r"[^\w\s-]", "", text.lower()).replace("-", " ").split()
        return [word_ids.setdefault(word, len(word_ids)) for word in words]

    for seed, template in enumerate(headers * 3):
        text = f"{generate_text(seed, 20)} {apply_random_edits(template.text, seed, seed)} {generate_text(-seed, 20)}"
        alignments = [
            (align(encode_words(header.text), encode_words(text), -999, 999), header)
            for header in headers
        ]
        best_alignment, best_template = max(
            alignments, key=lambda candidate: candidate[0].score
        )
        (match,) = index.scan(pa.array([text]))[0]
        assert (match.license, match.coverage) == (
            best_template.license,
            best_alignment.matched / len(encode_words(best_template.text)),
        )


def test_detects_notice_with_extra_words():
    assert [
        match.license
        for match in scan("Released under the terms of the MIT License")[0]
    ] == ["MIT"]


def test_fragments_and_unknown_licenses_do_not_match():
    texts = [
        MIT[:200],
        "Licensed under the Made Up License.",
        "all rights",
        "reserved",
        "",
        None,
        "* - *",
        generate_text(0, 500),
    ]
    assert scan(*texts) == [[]] * len(texts)
    with pytest.raises(ValueError, match="3 words"):
        LicenseIndex([LicenseTemplate("X", "notice", "too short")], 0.6)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=30))
def test_every_window_contains_a_fingerprint(hashes):
    positions = winnow(hashes, 4)
    assert all(
        any(start <= pos < start + 4 for pos in positions)
        for start in range(max(len(hashes) - 3, 1))
    )


@given(INT_LISTS, INT_LISTS)
def test_wide_band_alignment_matches_unbanded_score(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            diagonal = scores[i][j] + (2 if word == template_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    assert align(template, words, -12, 12).score == max(map(max, scores))


def test_license_report_detects_notices_in_full_table(spark, medium_archive):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = collect_records(queries.read_table(spark, medium_archive, "documents"))
    expected = [
        (
            row["doc_id"],
            ",".join(key for text, key in notices.items() if text in row["text"]),
        )
        for row in rows
    ]
    assert_rows_equal(
        queries.license_report(spark, medium_archive).select("doc_id", "licenses"),
        expected,
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    match_count = F.size(find_license_matches(F.col("text")))
    assert_rows_equal(
        make_documents_df(spark, [None, MIT, MIT]).select(match_count),
        [(0,), (1,), (1,)],
    )
    assert (
        collect_records(make_df(spark, [], DOCUMENTS_SCHEMA).select(match_count)) == []
    )


def test_license_report_ignores_conflicting_input_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, [MIT]).withColumns(
        dict.fromkeys(["matches", "licenses", "coverage"], F.lit("x"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.license_report(spark, str(tmp_path)).drop("matches"),
        [(0, "MIT", 1, 1.0)],
    )

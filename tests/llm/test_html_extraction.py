import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.llm import html_extraction, queries
from snaplake.llm.html_extraction import (
    extract_text,
    extract_main_text,
    gaussian_smooth,
    upper_cluster,
)
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, make_df, collect_records

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 90).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title {FIRST} Yes. {SECOND} End."
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some section</a></li>" * 12 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>Small print</p></div>",
        f"<div><p>Sign in</p></div><div>{ARTICLE_HTML}</div><div><b>Tel</b> <i>123</i></div>",
        f"<div class='has-sidebar'><div>{ARTICLE_HTML}</div><div id='rightSidebar'><p>{OTHER}</div></div>",
        f"<main><article>{ARTICLE_HTML}<section class='comments'><article><p>{OTHER * 5}</article></section></article></main>",
        f"<div class='cookie-notice'>{OTHER}</div><article>{ARTICLE_HTML}<form>{OTHER}</form><aside>{OTHER}</aside></article>",
        f"<form><main>{ARTICLE_HTML}<div hidden>{OTHER}</div><p style='display: none'>{OTHER}</main></form>",
        f"<title>{OTHER}</title><style>p{{}}</style><script>'</p>{OTHER}'</script><!-- {OTHER} --><div>{ARTICLE_HTML}",
        f"<article><header><h1>Title</h1></header><div>{FIRST}</div><div>Yes.</div>{SECOND}<p>End.</article>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Small print</div>",
        f"<div><p>{OTHER}</p></div><article>{ARTICLE_HTML.replace('</p>', '')}</article>",
        f"<form><header>Site</header><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><form>{OTHER}</form></form>",
        f"<p>Skip</p><div class='layout sidebar-left'><div>{ARTICLE_HTML}</div><div class='sidebar'>{OTHER}</div></div>",
        f"<article class='post category-social tag-ads'>{ARTICLE_HTML}</article><div id='comments'>{OTHER * 5}</div>",
        f"<div class='banner'><h1>Site</h1></div><article>{ARTICLE_HTML}</article><div id='comments'>{OTHER * 5}</div>",
        f"<article>{ARTICLE_HTML}</article><div class='comments'><h1>Comments</h1><p>{OTHER * 5}</p></div>",
        f"<h1>Site</h1><div class='content-sidebar-wrap'><div>{ARTICLE_HTML}</div><div class='sidebar'>{OTHER}</div></div>",
        f"<h1>Site</h1><form><div>{ARTICLE_HTML}</div><div class='comment-list'>{OTHER}</div></form>",
        f"<h1>Site</h1><article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<main>{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}</main>",
        f"<div class='cookie-policy'>{OTHER}</div><div>{ARTICLE_HTML}</div><div class='privacy-notice'>{OTHER}</div>",
        f"<div>{ARTICLE_HTML}</div><div class='post-comments'>{f'<article><p>{OTHER}</article>' * 40}</div>",
        f"<div><p>{OTHER}</p></div><div class='sidebar-left'><article>{ARTICLE_HTML}</article></div>",
        f"<div><p>Sign in</p>{ARTICLE_HTML}<a class='ad' href='/'>Buy now!</a><p>© 2024 Made Up. All rights reserved.</div>",
        f"<article>{ARTICLE_HTML.replace('<p>Yes', '<div><span class=ad>Buy now!</span></div><p>Yes')}</article>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_short_sections_next_to_long_section(tag):
    sections = [
        [" ".join(generate_text((count, n), 60).split()) for n in range(count)]
        for count in (2, 30, 3)
    ]
    article_html = "".join(
        f"<{tag}><p>{'</p><p>'.join(paragraphs)}</p></{tag}>" for paragraphs in sections
    )
    page = f"<div>{NAV_LINKS_HTML}</div><div>{article_html}</div><div>{NAV_LINKS_HTML}<p>Small print</p></div>"
    assert extract_text(page) == " ".join(
        paragraph for paragraphs in sections for paragraph in paragraphs
    )


def test_ignores_boilerplate_keyword_within_longer_id_or_class():
    sections = f"<section id='related-work'><p>{OTHER}</section><section id='social-impact'><p>None.</section>"
    page = f"<article>{ARTICLE_HTML}{sections}<p>The <span class='share-price'>42 USD</span> rose.</p></article>"
    assert extract_text(page) == f"{ARTICLE_TEXT} {OTHER} None. The 42 USD rose."


def test_keeps_article_despite_dense_line_outside_page_wrapper():
    assert extract_text(
        f"<p>{OTHER}</p><form><div>{ARTICLE_HTML}</div></form>"
    ).endswith(ARTICLE_TEXT)


def test_keeps_trailing_list_in_article():
    page = f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}<h2>Parts</h2><ul><li>Two bolts<li>A nut</ul></div><div>Small print</div>"
    assert extract_text(page) == f"{ARTICLE_TEXT} Parts Two bolts A nut"


def test_falls_back_to_clustering_without_semantic_markup(monkeypatch):
    boilerplate = "<div><b>Open</b> <i>daily</i></div>" * 8
    page = f"<div><div>{boilerplate}</div>{boilerplate}{ARTICLE_HTML}{boilerplate}<div>{boilerplate}</div></div>"
    assert extract_text(page) == ARTICLE_TEXT
    monkeypatch.setattr(
        html_extraction, "upper_cluster", lambda values, eligible: eligible
    )
    assert "Open daily" in extract_text(page)


def test_keeps_headings_regardless_of_anchor_id():
    headings = "<h2 id='related-work'>Related work</h2><h2><span id='Social_life'>Social life</span></h2>"
    assert (
        extract_text(f"<article>{ARTICLE_HTML}{headings}</article>")
        == f"{ARTICLE_TEXT} Related work Social life"
    )


def test_normalizes_inline_markup_entities_and_whitespace():
    page = "<article><p> A&amp;B\n\t<b>bo</b>ld&#33;<br>next <a href=x>link</a> &lt;p&gt; <i>open<p>😀</i></article>"
    assert extract_text(page) == "A&B bold! next link <p> open 😀"


@pytest.mark.parametrize(
    "page",
    [
        None,
        "",
        "<p> </p>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        NAV_LINKS_HTML,
        "<script>never closed",
    ],
)
def test_returns_empty_string_for_pages_without_content(page):
    assert extract_text(page) == ""


def test_does_not_truncate_large_or_deeply_nested_page():
    assert extract_text("<div>" * 20_000 + f"<p>{FIRST}</p>" * 3000) == " ".join(
        [FIRST] * 3000
    )


HTML_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<a>|</a>|<nav>|<article>|</article>|<![x|&#|<|>|text ".split(
        "|"
    )
)
HTML_FRAGMENTS += [
    "<h1>",
    "</h1>",
    "<main>",
    "<form>",
    "</form>",
    "<div class=ad>",
    "<span class=ad>",
    "<li>",
    "© 1.",
    FIRST,
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_normalizes_whitespace_for_malformed_html(page):
    text = extract_text(page)
    assert text == " ".join(text.split())


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([0.5, 0.5, 0.5, 0.5, 6, 6, 1, 6, 6, 0.5, 0.5, 0.5])
    assert upper_cluster(gaussian_smooth(ratios), ratios > 0).nonzero()[0].tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_query_returns_article_text_for_each_page(spark, medium_archive):
    def get_expected_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(
            html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", markup))).split()
        )

    rows = collect_records(queries.read_table(spark, medium_archive, "pages"))
    expected = [
        (row["page_id"], row["url"], text := get_expected_text(row["html"]), len(text))
        for row in rows
    ]
    assert_rows_equal(queries.extract_page_texts(spark, medium_archive), expected)


def test_handles_nulls_duplicates_and_empty_input(spark):
    pages = make_df(spark, [(None,), (ARTICLE_HTML,), (ARTICLE_HTML,)], "html string")
    assert_rows_equal(
        pages.select(extract_main_text(F.col("html"))),
        [("",), (extract_text(ARTICLE_HTML),), (extract_text(ARTICLE_HTML),)],
    )
    assert (
        collect_records(pages.limit(0).select(extract_main_text(F.col("html")))) == []
    )


def test_query_ignores_input_columns_that_conflict_with_output_names(spark, tmp_path):
    pages = make_df(
        spark, [(1, None, ARTICLE_HTML)], "page_id long, url string, html string"
    )
    pages.withColumns(dict.fromkeys(["text", "n_chars"], F.lit("x"))).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_rows_equal(
        queries.extract_page_texts(spark, str(tmp_path)),
        [(1, None, ARTICLE_TEXT, len(ARTICLE_TEXT))],
    )

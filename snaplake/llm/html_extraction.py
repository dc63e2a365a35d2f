"""Main content extraction from web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the smoothed ratios are split into two clusters.
Lines in the upper cluster select regions of the page, and each region is kept from its first strong line (one that is
also in the upper cluster without smoothing) to its last. This preserves an article's short paragraphs while removing
the surrounding boilerplate.

Text marked up as a comment, advert or form is down-weighted, as is text outside a marked article. Weights are
relative: if all of a page's dense text is inside a form, that form is treated as the page wrapper.

Null, empty and content-free pages produce an empty string, and long pages are never truncated. Pages are processed
independently without a shuffle, so null ids, duplicate rows and other columns have no effect. Empty input gives empty
output.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplake.llm.html_lines import DOUBTFUL, HEADING_TAGS, Line, parse_lines

_SIGMA = 1.0
_KERNEL_RADIUS = 3
_KERNEL = np.exp(
    -(np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) ** 2) / (2 * _SIGMA**2)
)
# Below this fraction of the selected text, an article is treated as a teaser and a region of weak lines as boilerplate.
_MIN_WEIGHT_RATIO = 0.2
_MIN_MENU_LINES = 3
# Content extends beyond its strong lines through adjacent sentences, long lines and these block tags.
_PROSE_PATTERN = re.compile(r".{100}|.*[.!?…。][\"'”’)]?$")
_STRUCTURAL_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)
_COPYRIGHT_PATTERN = re.compile(r"©|\(c\) \d|copyright [©\d(]", re.IGNORECASE)


def extract_main_text(html: Column) -> Column:
    """Apply `extract_text` to each page in an HTML column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return extract(html.cast("string"))


def extract_text(html: str | None) -> str:
    """Return the main content blocks in page order, joined by spaces, with entities decoded and whitespace collapsed."""
    lines = parse_lines(html or "")
    ratios = np.array([text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    weights = _compute_relative_weights(lines, ratios)
    ratios *= weights
    is_selected = upper_cluster(gaussian_smooth(np.log1p(ratios)), ratios > 0)
    # A line is weak if it was selected only because of smoothing, such as boilerplate next to an article.
    is_strong = is_selected & upper_cluster(np.log1p(ratios), ratios > 0)
    candidate_indices = np.flatnonzero((weights > 0) & ~_detect_menu_lines(lines))
    return " ".join(
        lines[idx].text
        for idx in _select_content_lines(
            lines, candidate_indices, is_selected, is_strong
        )
    )


def text_to_tag_ratio(line: Line) -> float:
    return (
        max(len(line.text) - line.linked, 0) / max(line.tags, 1) if line.weight else 0.0
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalizing the kernel at the edges."""
    weighted_sums, weight_sums = (
        np.convolve(series, _KERNEL)[_KERNEL_RADIUS:-_KERNEL_RADIUS]
        for series in (values, np.ones(len(values)))
    )
    return weighted_sums / weight_sums


def upper_cluster(values: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    """Return a mask of the eligible values in the upper k-means cluster (k=2, lower centroid initialized to zero)."""
    threshold = values[eligible].max() / 2
    while True:
        in_upper = values >= threshold
        new_threshold = min(
            (
                values[in_upper].mean()
                + (0 if in_upper.all() else values[~in_upper].mean())
            )
            / 2,
            values[eligible].max(),
        )
        if ((values >= new_threshold) == in_upper).all():
            return in_upper & eligible
        threshold = new_threshold


def _compute_relative_weights(lines: Sequence[Line], ratios: np.ndarray) -> np.ndarray:
    """Normalize line weights by the highest weight of any dense line, setting those far below it to 0.

    If the lines of one weight include a title and most of the dense text, they are treated as the main content
    regardless of their wrapper element.
    """
    weights, lengths = np.array([(line.weight, len(line.text)) for line in lines]).T
    in_article, is_title = np.array(
        [(bool(line.article), line.block == "h1") for line in lines]
    ).T
    is_dense = upper_cluster(np.log1p(ratios), ratios > 0)
    # User comments are also marked up as articles, but have no title.
    effective_lengths = lengths if is_title[in_article].any() else lengths * weights
    if (
        effective_lengths[in_article & (ratios > 0)].sum()
        > _MIN_WEIGHT_RATIO * (lengths * weights)[is_dense].sum()
    ):
        weights, is_dense = np.where(in_article, weights, 0), in_article & (ratios > 0)
    title_weights = set(weights[is_title & (weights > 0)])
    wrapper_weights = [
        weight
        for weight in title_weights
        if 2 * lengths[is_dense & (weights == weight)].sum() > lengths[is_dense].sum()
    ]
    weights = np.minimum(weights / max(wrapper_weights or weights[is_dense]), 1)
    return np.where(weights > 10 * DOUBTFUL, weights, 0)


def _detect_menu_lines(lines: Sequence[Line]) -> np.ndarray:
    """Flag lines that are mostly link text. In a marked article only runs count, as a single link may be a reference."""
    is_menu = []
    for is_link, run in groupby(
        lines, lambda line: line.linked >= 0.8 * len(line.text)
    ):
        run = list(run)
        is_menu += [
            is_link and (len(run) >= _MIN_MENU_LINES or not line.article)
            for line in run
        ]
    return np.array(is_menu)


def _select_content_lines(
    lines: Sequence[Line],
    candidate_indices: np.ndarray,
    is_selected: np.ndarray,
    is_strong: np.ndarray,
) -> list[int]:
    """Return the sorted indices of the lines to keep."""
    indices_by_region = defaultdict(list)
    for idx in candidate_indices.tolist():
        indices_by_region[lines[idx].region].append(idx)
    lengths = [
        sum(len(lines[idx].text) for idx in indices if is_selected[idx])
        for indices in indices_by_region.values()
    ]
    content_indices = []
    for indices, length in zip(indices_by_region.values(), lengths):
        if (
            is_strong[indices].any()
            or is_selected[indices].sum() > 1
            or length > _MIN_WEIGHT_RATIO * max(lengths)
        ):
            core_indices = np.flatnonzero(
                (is_strong if is_strong[indices].any() else is_selected)[indices]
            )
            content_indices += indices[
                _trim_region(
                    [lines[idx] for idx in indices], core_indices[0], core_indices[-1]
                )
            ]
    return sorted(content_indices)


def _trim_region(lines: Sequence[Line], first: int, last: int) -> slice:
    """Return the slice of a region to keep: lines `first` to `last` plus adjacent content, back to the title at most.

    Trailing copyright notices are dropped. An `<article>` region is kept in full.
    """
    if lines[0].article == "article":
        return slice(None)
    is_content = [
        line.block in _STRUCTURAL_TAGS or _PROSE_PATTERN.match(line.text)
        for line in lines
    ]
    while first > 0 and is_content[first - 1] and lines[first].block != "h1":
        first -= 1
    while last + 1 < len(lines) and is_content[last + 1]:
        last += 1
    while last > first and _COPYRIGHT_PATTERN.match(lines[last].text):
        last -= 1
    return slice(first, last + 1)

"""Parse a web page into lines of visible text using the standard library's event-based parser, without a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they are handled. Tags in none of the first four sets are treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button iframe noscript object option script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _CONTAINER_TAGS | _TEXT_BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Words in a class, id or role that indicate boilerplate. The ambiguous ones can also start a content name, as in
# "share-price", so they are conclusive only at the end of a name.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "footer masthead nav navbar newsletter pagination popup promo sidebar sponsor sponsored subscribe".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert banner complementary menu modal navigation notice related replies reply share social".split()
)
# Words that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content icons inner item left links list main outer "
    "page posts primary right secondary section slot stories text tools top unit widget wrap wrapper".split()
)
# Weight multipliers for text in a form or boilerplate-named element, and in an ambiguously named one, respectively.
DOUBTFUL, _SUSPECT = 0.001, 0.5
# Names that describe a state or topic rather than the element's purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|without|is|category|tag)[-_]\S+", re.IGNORECASE
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """The text of one block. `tags` counts tags since the previous line, and `linked` counts characters in links.

    `region` is the id of the enclosing article, or else of the nearest container with multiple lines; 0 is the page.
    `article` is the enclosing article's tag, if any, and `block` is the line's own block tag. `weight` is 1 unless
    the markup suggests boilerplate.
    """

    text: str
    tags: int
    linked: int
    region: int
    article: str
    weight: float
    block: str


@dataclass(frozen=True, slots=True)
class _Scope:
    """Parser state for an open element. `aside` is set inside an inline element with a boilerplate name."""

    tag: str = ""
    region: int = 0
    article: str = ""
    unseen: bool = False
    weight: float = 1.0
    link: bool = False
    block: str = ""
    aside: bool = False


def parse_lines(html: str) -> list[Line]:
    """Parse a page into lines in document order, tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return _collapse_single_line_regions(parser.lines, parser.parents)


def _get_element_weight(names: str) -> float:
    """Return the lowest weight implied by any of an element's class, id or role names."""
    weight = 1.0
    for name in _STATE_CLASS_PATTERN.sub("", names).split():
        words = [
            word
            for word in map(str.lower, _WORD_PATTERN.findall(name))
            if word not in _LAYOUT_WORDS
        ]
        if _BOILERPLATE_WORDS.intersection(words) or _AMBIGUOUS_WORDS.intersection(
            words[-1:]
        ):
            return DOUBTFUL
        if _AMBIGUOUS_WORDS.intersection(words):
            weight = _SUSPECT
    return weight


def _collapse_single_line_regions(lines: list[Line], parents: list[int]) -> list[Line]:
    """Merge single-line containers, which are effectively paragraphs, into their parent region.

    Relies on each region having a higher id than its parent.
    """
    line_counts = Counter(line.region for line in lines)
    for region in range(len(parents) - 1, 0, -1):
        line_counts[parents[region]] += line_counts[region]
    resolved_regions = [0]
    for region in range(1, len(parents)):
        resolved_regions.append(
            region if line_counts[region] > 1 else resolved_regions[parents[region]]
        )
    return [
        line if line.article else line._replace(region=resolved_regions[line.region])
        for line in lines
    ]


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents = [0]
        self._scopes = [_Scope()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._linked = self._aside = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
        if is_block:
            self.end_line()
        self._tags += 1
        while tag in _IMPLICITLY_CLOSED_BY.get(self._scopes[-1].tag, ()):
            self._close_innermost()
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._scopes.append(self._scope_of(tag, dict(attrs), is_block))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self.end_line()
        self._tags += 1
        if not self._open[tag]:
            return
        if (
            tag in _CONTAINER_TAGS
            or tag in _TEXT_BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or self._scopes[-1].tag == tag
        ):
            while self._close_innermost() != tag:
                pass
        else:
            self._close_misnested(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if scope.link else 0
            self._aside += len(data.strip()) if scope.aside else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do. Older parser versions may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            scope = self._scopes[-1]
            weight = scope.weight * (DOUBTFUL if self._aside >= 0.8 * len(text) else 1)
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._linked,
                    scope.region,
                    scope.article,
                    weight,
                    scope.block,
                )
            )
            self._tags = 0
        self._parts, self._linked, self._aside = [], 0, 0

    def _close_innermost(self) -> str:
        tag = self._scopes.pop().tag
        self._open[tag] -= 1
        return tag

    def _close_misnested(self, tag: str) -> None:
        """Close open inline elements up to and including `tag`, stopping at any block element."""
        while (
            self._open[tag]
            and self._scopes[-1].tag not in _CONTAINER_TAGS
            and self._scopes[-1].tag not in _TEXT_BLOCK_TAGS
        ):
            if self._close_innermost() == tag:
                return

    def _scope_of(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> _Scope:
        parent = self._scopes[-1]
        region, article = parent.region, parent.article
        if (
            tag in _CONTAINER_TAGS
            and tag != "body"
            and (not article or (article, tag) == ("main", "article"))
        ):
            self.parents.append(region)
            region = len(self.parents) - 1
            article = tag if tag in _ARTICLE_TAGS else ""
        is_hidden = tag in _NON_CONTENT_TAGS
        block = tag if is_block else parent.block
        name_weight = 1.0
        if attributes and tag not in ("html", "body"):
            # Ignore ids in headings, since they are anchors generated from the heading text.
            name_attrs = (
                ("class", "role") if block in HEADING_TAGS else ("class", "id", "role")
            )
            name_weight = _get_element_weight(
                " ".join(attributes.get(attr) or "" for attr in name_attrs)
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if tag in _BOILERPLATE_TAGS or (tag == "header" and article != "article"):
            weight = 0.0
        else:
            weight = (
                1.0
                if tag == "main"
                else parent.weight
                * (DOUBTFUL if tag == "form" else name_weight if is_block else 1)
            )
        in_link = tag == "a" or (parent.link and not is_block)
        in_inline_boilerplate = not is_block and (
            parent.aside or name_weight == DOUBTFUL
        )
        return _Scope(
            tag,
            region,
            article,
            parent.unseen or is_hidden,
            weight,
            in_link,
            block,
            in_inline_boilerplate,
        )

"""Detect and redact credentials, including those nested in several layers of encoding.

A worklist is seeded with the text. Each layer is popped and scanned, and anything decodable from it is pushed,
until no new layers appear. Spans found in a layer are mapped back through its ancestors to the original text.

Input is never truncated. Texts of any length are read in full, and decompressed data is scanned in overlapping
windows, so memory usage scales with the compressed size of the largest stream rather than its decompressed size.

Spans are zero-based, end-exclusive code point offsets. A null text has no secrets and stays null. Rows are scanned
independently with no shuffle, so null ids, duplicate rows and other columns do not affect the result. Empty input
produces empty output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.decoding import Decoded, Span, decodings, iter_decompressed_windows

# Match values assigned to credential-like names, cloud access keys, and long hexadecimal keys.
_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}
_MIN_VALUE_LENGTH = 8
KINDS = tuple(_PATTERNS)

PLACEHOLDER = "[SECRET]"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, layers: string>>"


class Finding(NamedTuple):
    """A detected secret. `layers` lists the decodings applied, outermost first, joined by '>'; empty for plaintext."""

    kind: str
    start: int
    end: int
    layers: str


class _Layer:
    """The provenance of a decoded text. The text itself is not stored, so deep nesting uses little memory."""

    def __init__(self, name: str, decoded: Decoded, parent: _Layer | None) -> None:
        self.name = name
        self.source = decoded.source
        self.hold = decoded.hold
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        digest = (
            xxhash.xxh3_128_digest(decoded.text.encode(errors="surrogatepass"))
            if parent
            else b""
        )
        self.key = digest, self.in_original((0, len(decoded.text)))

    def ancestry(self) -> Iterator[_Layer]:
        """Yield this layer and its ancestors, excluding the root (the original text)."""
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent

    def names(self) -> str:
        return ">".join(reversed([layer.name for layer in self.ancestry()]))

    def in_original(self, span: Span) -> Span:
        for layer in self.ancestry():
            span = layer.source(*span)
        return span

    def contains_itself(self) -> bool:
        return sum(layer.key == self.key for layer in self.ancestry()) > 1

    def ask_for_the_rest(self) -> list[_Layer]:
        """Report this truncated stream's position to the nearest enclosing window and return the layers up to it."""
        span, path = (0, 0), []
        for layer in self.ancestry():
            path.append(layer)
            if layer.hold:
                layer.hold(*span)
                return path
            span = layer.source(*span)
        return []


def find_secrets(text: str | None) -> list[Finding]:
    """Return the secrets in a text, sorted by start offset and then kind.

    Each is reported once, at its shallowest layer. An encoded secret contained in another of the same kind is omitted.
    """
    matches: dict[tuple[str, int, int], _Layer] = {}
    for layer, content in _iter_decoded_layers(text or ""):
        for kind, span in _iter_matches(content):
            location = (kind, *layer.in_original(span))
            if location not in matches or layer.depth < matches[location].depth:
                matches[location] = layer
    findings = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for kind, start, end in sorted(
        matches, key=lambda location: (location[1], -location[2])
    ):
        if end > max_end_by_kind[kind] or not matches[kind, start, end].depth:
            findings.append(
                Finding(kind, start, end, matches[kind, start, end].names())
            )
        max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _iter_decoded_layers(text: str) -> Iterator[tuple[_Layer, str]]:
    """Yield the text and all its decoded layers depth-first, so only one window of a stream is in memory at a time."""
    min_depths: dict[tuple[bytes, Span], int] = {}
    worklist = [(None, iter([("", Decoded(text, lambda start, end: (start, end)))]))]
    while worklist:
        parent, pending = worklist.pop()
        for name, decoded in islice(pending, 1):
            layer = _Layer(name, decoded, parent)
            if decoded.hold or decoded.is_cut_off:
                worklist.append((parent, pending))
            if decoded.is_cut_off:
                # Mark these layers as unvisited, so that they request the remaining data again if they recur.
                min_depths.update(
                    (incomplete.key, math.inf)
                    for incomplete in layer.ask_for_the_rest()
                )
            # Skip repeats and cycles: different decoder orders can reach one layer, and an archive can contain itself.
            if (
                decoded.text
                and layer.depth < min_depths.get(layer.key, math.inf)
                and not layer.contains_itself()
            ):
                min_depths[layer.key] = layer.depth
                yield layer, decoded.text
                worklist.append((layer, iter_decompressed_windows(decoded.text)))
                worklist += reversed(
                    [(layer, iter([child])) for child in decodings(decoded.text)]
                )


def _iter_matches(text: str) -> Iterator[tuple[str, Span]]:
    if "=" in text or ":" in text:
        assignments = _PATTERNS["assign"].finditer(text)
        yield from (
            ("assign", match.span())
            for match in assignments
            if len(match[2]) >= _MIN_VALUE_LENGTH
        )
    for kind in ("access", "hex"):
        yield from ((kind, match.span()) for match in _PATTERNS[kind].finditer(text))


def redact_text(text: str | None) -> str | None:
    """Replace each run of overlapping secrets with a placeholder, rescanning until none remain."""
    while findings := find_secrets(text):
        parts, cursor = [], 0
        for finding in findings:
            if not parts or finding.start >= cursor:
                parts += text[cursor : finding.start], PLACEHOLDER
            cursor = max(cursor, finding.end)
        text = "".join([*parts, text[cursor:]])
    return text


def secret_spans(text: Column) -> Column:
    """Apply `find_secrets` to each text, returning an array of `kind`, `start`, `end` and `layers` structs."""

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        finding_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "layers": pa.string(),
            }
        )
        return pa.array(
            [find_secrets(text.as_py()) for text in texts], pa.list_(finding_type)
        )

    return scan(text.cast("string"))


def redact_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Redact secrets in `text_column`, preserving all rows and columns. Texts without secrets are unchanged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    return documents.withColumn(text_column, redact(column(text_column).cast("string")))

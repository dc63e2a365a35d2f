"""Detect license texts and notices, even when they are reworded, rewrapped or embedded in comments.

The templates' winnowed fingerprints (Schleimer et al., 2003) form an inverted index, in which every word trigram of
every text is looked up. Hits for one template on nearby diagonals form a candidate, and a banded local alignment
around those diagonals gives its span and its `coverage`, the fraction of the template's words matched. Where a longer
passage was inserted or deleted, the alignments on either side are chained into one match. A long template shares
trigrams with almost any prose, so it is fingerprinted with 8-grams and aligned only around its hits. For an SPDX tag,
every identifier in the expression is reported.

Words are split on ASCII whitespace and hyphens, and compared ignoring case and punctuation. Spans extend to
whitespace boundaries and are 0-based, end-exclusive code point offsets. Null and empty texts have no matches. Rows are
scanned independently with no shuffle, so null ids, duplicate rows and other columns do not affect the result. Texts
are never truncated, and an empty input gives an empty output. When overlapping matches have the same alignment score,
the earlier template takes precedence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplake.llm.batches import (
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from snaplake.llm.license_templates import TEMPLATES, LicenseTemplate

_NGRAM_SIZE = 3
# Any _NGRAM_SIZE + _WINNOW_WINDOW - 1 consecutive template words contain a fingerprint.
_WINNOW_WINDOW = 3
# An alignment may drift off its diagonal by half the template's word count, clamped to these bounds.
_LEAST_BAND, _BAND = 3, 12
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Chaining to another band at any distance costs as much as the maximum drift. Incidental phrase matches score too
# little to offset this penalty.
_MAX_JUMP = _BAND * _GAP
# Templates of up to this many words identify their license in just one or two words, so every word must match.
_SHORT_TEMPLATE_WORDS = 12
_LONG_TEMPLATE, _LONG_GRAM = 400, 8
# A long template is aligned only if the text has this fraction of its fingerprints, and only up to this many words
# beyond a hit.
_LEAST_HITS, _REACH = 0.1, 60

_SPDX_TAG_TEMPLATE = LicenseTemplate("", "tag", "SPDX-License-Identifier:")
# Matches one identifier in an SPDX expression, its optional WITH exception, and any trailing AND/OR operator.
_SPDX_OPERAND_PATTERN = re.compile(
    r"[ \t(]*([\w.+-]*[\w+])(?: +WITH +[\w.-]+)?[ )]*((?:AND|OR|and|or) )?"
)

_CHUNK_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_MATCHES_SCHEMA = "array<struct<license: string, form: string, start: int, end: int, coverage: double>>"

# A fingerprint match in a text, as (diagonal, position in the template).
Hit = tuple[int, int]


class Match(NamedTuple):
    license: str
    form: str
    start: int
    end: int
    coverage: float


class Alignment(NamedTuple):
    """A local alignment of a template to a text. `rows` is a bitmask of the matched template words.

    `start`, `end` and the `skipped` ranges between chained alignments are word positions in the text.
    """

    score: int
    rows: int
    start: int
    end: int
    skipped: tuple[range, ...] = ()

    @property
    def matched(self) -> int:
        return self.rows.bit_count()


def winnow(hashes: Sequence[int], window: int = _WINNOW_WINDOW) -> list[int]:
    """Return the position of each window's minimum hash, rightmost on ties. Shorter inputs form a single window."""
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    return sorted(
        {
            min(reversed(positions), key=hashes.__getitem__)
            for positions in windows
            if positions
        }
    )


def align(
    template: Sequence[int], words: Sequence[int], min_diagonal: int, max_diagonal: int
) -> Alignment:
    """Return the best banded local alignment (Smith-Waterman) of `template` to `words`.

    Text word j can be aligned with template word i only if `min_diagonal` <= j - i <= `max_diagonal`.
    """
    best, prev_cells = Alignment(0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        cells = {}
        for col in range(
            max(row + min_diagonal, 0), min(row + max_diagonal + 1, len(words))
        ):
            score, match_mask, start = prev_cells.get(col - 1, (0, 0, col))
            is_match = words[col] == template_word
            cell = (
                (score + _MATCH, match_mask | 1 << row, start)
                if is_match
                else (score + _MISMATCH, match_mask, start)
            )
            for neighbor in (prev_cells.get(col), cells.get(col - 1)):
                if neighbor and neighbor[0] + _GAP > cell[0]:
                    cell = (neighbor[0] + _GAP, *neighbor[1:])
            if cell[0] > 0:
                cells[col] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, col + 1)
        prev_cells = cells
    return best


class LicenseIndex:
    """Inverted index from fingerprint to (template, position), with templates encoded as 1-based word ids."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        templates = [*templates, _SPDX_TAG_TEMPLATE]
        self._templates = templates
        self._least_coverage = min_coverage
        self._vocabulary = pc.unique(
            _tokenize_chunks(split_words(_get_template_texts(templates)).distinct)[0]
        )
        word_ids, _, offsets = self._numbered(_get_template_texts(templates))
        self._words = [
            word_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, words in enumerate(self._words):
            if len(words) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template needs {_NGRAM_SIZE} words or more: {templates[template_id]}"
                )
            hashes = _hash_ngrams(
                np.array(words),
                _LONG_GRAM if len(words) > _LONG_TEMPLATE else _NGRAM_SIZE,
            )[1].tolist()
            for position in winnow(hashes):
                self._postings[hashes[position]].append((template_id, position))
        self._fingerprints = pd.Index(np.fromiter(self._postings, np.uint64))
        self._telling = [
            [
                _word_ids_to_string(self._numbered(pa.array([p]))[0])
                for p in template.telling
            ]
            for template in templates
        ]

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return each text's matches in order of position, keeping the highest-scoring of any that overlap."""
        word_ids, chunk_indices, offsets = self._numbered(texts)
        hits: dict[int, dict[int, list[Hit]]] = defaultdict(lambda: defaultdict(list))
        for ngram_size in (_NGRAM_SIZE, _LONG_GRAM):
            starts, hashes = _hash_ngrams(word_ids, ngram_size)
            is_indexed = self._fingerprints.get_indexer(hashes) >= 0
            starts = starts[is_indexed]
            hashes = hashes[is_indexed]
            rows = offsets.searchsorted(starts, "right") - 1
            for row, start, fingerprint in zip(
                rows, (starts - offsets[rows]).tolist(), hashes.tolist()
            ):
                for template_id, position in self._postings[fingerprint]:
                    hits[row][template_id].append((start - position, position))

        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for row, candidates in hits.items():
            word_slice = slice(offsets[row], offsets[row + 1])
            alignments = _remove_overlaps(
                list(self._aligned(word_ids[word_slice].tolist(), candidates))
            )
            text = texts[row].as_py() if alignments else ""
            spans = [chunk.span() for chunk in _CHUNK_PATTERN.finditer(text)]
            for alignment, template_id in alignments:
                first_span, last_span = (
                    spans[i]
                    for i in chunk_indices[word_slice][
                        [alignment.start, alignment.end - 1]
                    ]
                )
                if self._templates[template_id] == _SPDX_TAG_TEMPLATE:
                    matches[row] += _parse_spdx_expression(
                        text,
                        first_span[0],
                        text.rfind(":", *last_span) + 1 or last_span[1],
                    )
                else:
                    coverage = alignment.matched / len(self._words[template_id])
                    matches[row].append(
                        Match(
                            *self._templates[template_id][:2],
                            first_span[0],
                            last_span[1],
                            coverage,
                        )
                    )
        return matches

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word ids (0 if out of vocabulary), each word's chunk index in its text, and per-text offsets."""
        chunks = split_words(texts)
        words, word_offsets = _tokenize_chunks(chunks.distinct)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        word_counts = np.diff(word_offsets)[chunks.codes]
        chunk_indices = concat_ranges(
            np.zeros(len(texts), np.int64), np.diff(chunks.offsets)
        )
        text_offsets = lengths_to_offsets(word_counts)[chunks.offsets]
        return (
            word_ids[concat_ranges(word_offsets[chunks.codes], word_counts)],
            np.repeat(chunk_indices, word_counts),
            text_offsets,
        )

    def _aligned(
        self, words: list[int], candidates: dict[int, list[Hit]]
    ) -> Iterator[tuple[Alignment, int]]:
        for template_id, hits in candidates.items():
            template = self._words[template_id]
            min_matched = len(template) * (
                1 if len(template) <= _SHORT_TEMPLATE_WORDS else self._least_coverage
            )
            is_long = len(template) > _LONG_TEMPLATE
            for segments in (
                [_align_around_hits(template, words, hits)]
                if is_long
                else _align_in_bands(template, words, hits, min_matched)
            ):
                for chain in _chain_alignments(segments):
                    required_phrases = self._telling[template_id]
                    if chain.matched >= min_matched and all(
                        p in _word_ids_to_string(words[chain.start : chain.end])
                        for p in required_phrases
                    ):
                        yield chain, template_id


def _align_in_bands(
    template: list[int], words: list[int], hits: list[Hit], min_matched: float
) -> Iterator[list[Alignment]]:
    """Align the whole template in each band that has hits, yielding groups of alignments that may be chained."""
    band_width = min(_BAND, max(len(template) // 2, _LEAST_BAND))
    bands = list(
        _group_into_bands(sorted({diagonal for diagonal, _ in hits}), band_width)
    )
    # In a template this short, the smaller of two segments cannot score enough to offset the jump penalty.
    too_short_to_chain = len(template) // 2 * _MATCH + _MAX_JUMP <= 0
    for band_group in ([band] for band in bands) if too_short_to_chain else [bands]:
        nearby_words = set().union(
            *(
                words[max(low, 0) : max(high + len(template), 0)]
                for low, high in band_group
            )
        )
        if sum(word in nearby_words for word in template) >= min_matched:
            yield [align(template, words, *band) for band in band_group]


def _align_around_hits(
    template: list[int], words: list[int], hits: list[Hit]
) -> list[Alignment]:
    """Align a long template around each cluster of nearby hits within a band."""
    if len({position for _, position in hits}) < _LEAST_HITS * 2 * len(template) / (
        _WINNOW_WINDOW + 1
    ):
        return []
    hits, segments = sorted(hits), []
    for low, high in _group_into_bands([diagonal for diagonal, _ in hits], _BAND):
        band_hits = hits[
            bisect_left(hits, (low + _BAND,)) : bisect_left(hits, (high - _BAND + 1,))
        ]
        positions = np.sort([position for _, position in band_hits])
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > _REACH) + 1
        ):
            offset = max(int(cluster[0]) - _REACH, 0)
            segment = align(
                template[offset : cluster[-1] + _LONG_GRAM + _REACH],
                words,
                low + offset,
                high + offset,
            )
            segments.append(segment._replace(rows=segment.rows << offset))
    return segments


def _parse_spdx_expression(
    text: str, tag_start: int | None, position: int
) -> Iterator[Match]:
    """Yield a match for each identifier in the expression at `position`. The first span begins at `tag_start`."""
    while operand := _SPDX_OPERAND_PATTERN.match(text, position):
        spdx_id = re.sub(r"(-only|-or-later|\+)$", "", operand[1])
        yield Match(
            spdx_id,
            _SPDX_TAG_TEMPLATE.form,
            operand.start(1) if tag_start is None else tag_start,
            operand.end(1),
            1.0,
        )
        if not operand[2]:
            return
        tag_start, position = None, operand.end()


def _word_ids_to_string(numbers: Sequence[int]) -> str:
    """Encode word ids as a string, so that phrases can be found by substring search."""
    return "".join(map(chr, numbers))


def _chain_alignments(segments: list[Alignment]) -> Iterator[Alignment]:
    """Yield each of a template's alignments, followed by the best chain ending in it, if that scores higher."""
    open_chains: list[Alignment] = []
    for segment in sorted(
        set(segments),
        key=lambda segment: (segment.start, segment.end, segment.score, segment.rows),
    ):
        yield segment
        best = max(
            [
                segment,
                *filter(
                    None, (_merge_alignments(chain, segment) for chain in open_chains)
                ),
            ],
            key=lambda candidate: candidate.score,
        )
        if best is not segment:
            yield best
        # A segment that repeats most of a finished chain starts a new copy of the license. Drop that chain so that
        # later segments extend the new copy.
        open_chains = [
            c
            for c in open_chains
            if segment.start < c.end
            or 2 * (c.rows & segment.rows).bit_count() <= c.matched
        ]
        if best.score + _MAX_JUMP > 0:
            open_chains.append(best)


def _merge_alignments(chain: Alignment, segment: Alignment) -> Alignment | None:
    """Append `segment` to `chain`, counting no word twice.

    Return None unless most of `segment` follows `chain` in both the template and the text, and the score improves.
    """
    match_mask = segment.rows >> chain.rows.bit_length() << chain.rows.bit_length()
    while (
        match_mask
        and segment.matched - match_mask.bit_count() < chain.end - segment.start
    ):
        match_mask &= match_mask - 1
    gain = (
        segment.score - _MATCH * (segment.matched - match_mask.bit_count()) + _MAX_JUMP
    )
    if gain <= 0 or 2 * match_mask.bit_count() <= segment.matched:
        return None
    skipped = (*chain.skipped, range(chain.end, segment.start))
    return Alignment(
        chain.score + gain, chain.rows | match_mask, chain.start, segment.end, skipped
    )


def _get_template_texts(templates: Sequence[LicenseTemplate]) -> pa.Array:
    return pa.array([template.text for template in templates], pa.string())


def _tokenize_chunks(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized words of all chunks, and the offset of each chunk's first word."""
    parts = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(chunks), r"[^\pL\pN-]+", ""), "-"
    )
    is_nonempty = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def _hash_ngrams(numbers: np.ndarray, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram whose words are all in the template vocabulary."""
    known_positions = np.flatnonzero(numbers)
    starts = known_positions[: 1 - ngram_size][
        known_positions[ngram_size - 1 :] - known_positions[: 1 - ngram_size]
        == ngram_size - 1
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = splitmix64(hashes + numbers[starts + offset].astype(np.uint64))
    return starts, hashes


def _group_into_bands(
    diagonals: list[int], band_width: int
) -> Iterator[tuple[int, int]]:
    """Group sorted diagonals within `band_width` of each group's first, and yield the bounds padded by `band_width`."""
    first = last = diagonals[0]
    for diagonal in diagonals[1:]:
        if diagonal - first > band_width:
            yield first - band_width, last + band_width
            first = diagonal
        last = diagonal
    yield first - band_width, last + band_width


def _remove_overlaps(
    alignments: list[tuple[Alignment, int]],
) -> list[tuple[Alignment, int]]:
    covered_positions, selected = set(), []
    for alignment, template_id in sorted(
        alignments, key=lambda pair: (-pair[0].score, pair[1], pair[0].start)
    ):
        bounds = [
            alignment.start,
            *(bound for gap in alignment.skipped for bound in (gap.start, gap.stop)),
            alignment.end,
        ]
        positions = [
            position
            for start, end in zip(bounds[::2], bounds[1::2])
            for position in range(start, end)
        ]
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            selected.append((alignment, template_id))
    return sorted(selected, key=lambda pair: pair[0].start)


def find_license_matches(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
) -> Column:
    """Return each text's matches as an array of `license`, `form`, `start`, `end` and `coverage` structs.

    The index is built on the driver and shipped to the executors in the UDF closure.
    """
    index = LicenseIndex(templates, min_coverage)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        field_types = pa.string(), pa.string(), pa.int32(), pa.int32(), pa.float64()
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        matches_per_text = [
            matches for batch in batches for matches in index.scan(batch["text"])
        ]
        return pa.array(
            matches_per_text, pa.list_(pa.struct(zip(Match._fields, field_types)))
        )

    return scan(text.cast("string"))

"""Decoders for escaped, base64-encoded and compressed text, each mapping decoded spans back to source offsets."""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from html.entities import html5
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Form encoding writes a space as a plus sign, which matters only next to an escaped colon or equals sign. Deeply nested
# escapes are collapsed in one step, here and for HTML below, because decoding them layer by layer takes quadratic time.
_URL_ESCAPE = re.compile(
    r"%(?:(?:25){8,}(?=25))?([0-9A-Fa-f]{2})|\+(?:(?=%3[ADad])|(?<=%3[ADad]\+))"
)
# String-literal escapes and named HTML entities that decode to ASCII characters.
_NAMED_ESCAPES = {
    **{"\\" + name: character for name, character in zip("\"'/\\nrt", "\"'/\\\n\r\t")},
    **{
        f"&{name}": character
        for name, character in html5.items()
        if name.endswith(";") and character.isascii()
    },
    "&nbsp;": " ",
}
# Matches numeric escapes, named escapes, then full-width ASCII and invisible characters.
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2}))|&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));|"
    + "&(?:amp;){8,}|"
    + "|".join(map(re.escape, _NAMED_ESCAPES))
    + r"|[！-～\x00­​-‍⁠﻿]"
)
_UNICODE_HINT = re.compile(r"[\\&\uff01-\uff5e\x00\u00ad\u200b-\u200d\u2060\ufeff]")
_FULL_WIDTH_SHIFT = 0xFEE0
# Encoded content never spans a line break, unless the line could be part of multi-line base64.
_SEGMENT_END = re.compile(r"\n(?<!\S{60}\n)(?<!\S{60}\r\n)")

# 16 characters encode 12 bytes, less than the shortest secret. MIME and PEM wrap lines at 76 and 64 characters.
_BASE64_RUN = re.compile(
    r"(?:[A-Za-z0-9+/_-]{60,}+\r?\n)++[A-Za-z0-9+/_-]*+={0,2}|[A-Za-z0-9+/_-]{16,}+={0,2}"
)
_BASE64_LINE = re.compile("[A-Za-z0-9+/_-]+")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_PRINTABLE_RUN = re.compile(rb"[\x20-\x7e]{12}|(?:[\x20-\x7e]\x00){12}")

# Magic bytes for each compression format: gzip, zlib, bzip2, xz, Zstandard and zip archive members.
_ZLIB_HEADERS = (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
_ZSTANDARD = b"\x28\xb5\x2f\xfd"
_ZIP = b"PK\x03\x04"
_DECOMPRESSORS = {
    b"\x1f\x8b\x08": partial(zlib.decompressobj, 31),
    **dict.fromkeys(_ZLIB_HEADERS, zlib.decompressobj),
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    _ZSTANDARD: lambda: zstandard.ZstdDecompressor(
        max_window_size=1 << 27
    ).decompressobj(),
    _ZIP: partial(zlib.decompressobj, -15),
}
_STREAM_START = re.compile(b"|".join(map(re.escape, _DECOMPRESSORS)))
# A zip local file header ends with the lengths of the file name and extra field. The data follows those two fields.
_ZIP_HEADER, _ZIP_HEADER_BYTES = "<26xHH", 30
# Small reads preserve the output before an error. They also cap Zstandard, which has no output limit, at 8 MB per read.
_STEP_BYTES = 256
# Decompressed data is scanned in windows whose overlap is far longer than a secret's name and leading characters.
_WINDOW, _OVERLAP = 2_000_000, 64_000


class Decoded(NamedTuple):
    """Decoder output, with bytes stored as Latin-1 characters. `source` maps a decoded span to the encoded text.

    `is_cut_off` marks a truncated stream. Windows of decompressed data also have a `hold` callback: call it with the
    span of any truncated stream inside the window before requesting the next window.
    """

    text: str
    source: Callable[[int, int], Span]
    is_cut_off: bool = False
    hold: Callable[[int, int], None] | None = None


def decodings(text: str) -> Iterator[tuple[str, Decoded]]:
    """Yield (encoding name, result) for each way to decode one layer of escapes or base64. Each shrinks its input."""
    if "%" in text:
        yield from (
            ("url", layer) for layer in _unescape(text, _URL_ESCAPE, _decode_url_escape)
        )
    if _UNICODE_HINT.search(text):
        yield from (
            ("unicode", layer)
            for layer in _unescape(text, _UNICODE_ESCAPE, _decode_unicode_escape)
        )
    for match in _BASE64_RUN.finditer(text):
        yield from (("base64", layer) for layer in _decode_base64(match))


def iter_decompressed_windows(text: str) -> Iterator[tuple[str, Decoded]]:
    """Yield the content of every compressed stream in `text`, regardless of size, one window at a time."""
    data = text.encode("latin-1", "replace")
    return (
        ("compressed", window)
        for window in (_decompress(data) if _STREAM_START.search(data) else ())
    )


def _decode_url_escape(escape: re.Match) -> str:
    return chr(int(escape[1], 16)) if escape[1] else " "


def _decode_unicode_escape(escape: re.Match) -> str:
    if escape.lastindex is None:
        name = "".join(escape[0].partition(";")[:2])
        is_full_width = "！" <= escape[0] <= "～"
        return (
            chr(ord(escape[0]) - _FULL_WIDTH_SHIFT)
            if is_full_width
            else _NAMED_ESCAPES.get(name, "")
        )
    code_point = int(escape[escape.lastindex], 10 if escape.lastindex == 5 else 16)
    return chr(code_point) if code_point < 0x110000 else "�"


def _unescape(
    text: str, pattern: re.Pattern, decode_escape: Callable[[re.Match], str]
) -> Iterator[Decoded]:
    """Decode each segment that contains escapes in full, so that a partially escaped secret is not split."""
    if not pattern.search(text):
        return
    bounds = [0, *(match.end() for match in _SEGMENT_END.finditer(text)), len(text)]
    for segment_index, escapes in groupby(
        pattern.finditer(text), lambda escape: bisect_right(bounds, escape.start())
    ):
        yield _replace_escapes(
            text,
            (bounds[segment_index - 1], bounds[segment_index]),
            escapes,
            decode_escape,
        )


def _replace_escapes(
    text: str,
    segment: Span,
    escapes: Iterable[re.Match],
    decode_escape: Callable[[re.Match], str],
) -> Decoded:
    parts = []
    decoded_offsets = [0]
    shifts = [segment[0]]
    cursor = segment[0]
    for escape in escapes:
        replacement = decode_escape(escape)
        parts += text[cursor : escape.start()], replacement
        cursor = escape.end()
        shifts.append(shifts[-1] + len(escape[0]) - len(replacement))
        decoded_offsets.append(cursor - shifts[-1])

    def to_source_span(start: int, end: int) -> Span:
        end_index = bisect_left(decoded_offsets, end)
        end_index -= (
            end_index == len(decoded_offsets) or decoded_offsets[end_index] > end
        )
        return (
            start + shifts[bisect_right(decoded_offsets, start) - 1],
            end + shifts[end_index],
        )

    return Decoded("".join([*parts, text[cursor : segment[1]]]), to_source_span)


def _decode_base64(match: re.Match) -> Iterator[Decoded]:
    """Decode a base64 match at all four alignments, since its leading characters may not be part of the data."""
    digits = match[0].translate(_TO_STANDARD_BASE64)
    for alignment in range(4):
        aligned = digits[alignment : len(digits) - ((len(digits) - alignment) % 4 == 1)]
        data = binascii.a2b_base64(aligned + "==")
        if _STREAM_START.search(data) or _PRINTABLE_RUN.search(data):
            yield Decoded(
                data.decode("latin-1"),
                _make_base64_span_mapper(match, alignment, len(data)),
            )


def _make_base64_span_mapper(
    match: re.Match, alignment: int, size: int
) -> Callable[[int, int], Span]:
    line_spans = [
        line.span() for line in _BASE64_LINE.finditer(match.string, *match.span())
    ]
    match_end = match.end()
    digits_before = list(
        accumulate(
            (line_end - line_start for line_start, line_end in line_spans[:-1]),
            initial=0,
        )
    )

    def to_source_offset(digit_index: int) -> int:
        line_index = bisect_right(digits_before, digit_index) - 1
        return line_spans[line_index][0] + digit_index - digits_before[line_index]

    def to_source_span(start: int, end: int) -> Span:
        return to_source_offset(alignment + start * 4 // 3), (
            match_end
            if end == size
            else to_source_offset(alignment + (end * 4 - 1) // 3) + 1
        )

    return to_source_span


class _CompressedStream:
    """A compressed stream, read once up front to find its `end`. A corrupt stream yields the data before the error."""

    def __init__(self, data: bytes, signature: re.Match) -> None:
        self._data = data
        self._kind = signature[0]
        self.start = signature.start()
        self.end = signature.end()
        self.is_cut_off = False
        self._is_whole = False
        size = sum(map(len, self))
        # The two-byte zlib header can occur by chance, as in "x^2", so an embedded zlib stream needs a valid checksum.
        self.has_content = size > 0 and (
            self._is_whole or self._kind not in _ZLIB_HEADERS or self.start == 0
        )

    def __iter__(self) -> Iterator[bytes]:
        data = self._data
        decompressor = _DECOMPRESSORS[self._kind]()
        offset = self.start
        if self._kind == _ZIP and offset + _ZIP_HEADER_BYTES <= len(data):
            offset += _ZIP_HEADER_BYTES + sum(
                struct.unpack_from(_ZIP_HEADER, data, offset)
            )
        limit_args = [_WINDOW] if hasattr(decompressor, "needs_input") else []
        with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            while offset < len(data) and not decompressor.eof:
                chunk = data[offset : offset + _STEP_BYTES]
                yield decompressor.decompress(chunk, *limit_args)
                self.end = offset = offset + len(chunk)
                while limit_args and not (decompressor.eof or decompressor.needs_input):
                    yield decompressor.decompress(b"", *limit_args)
            self.end = min(offset, len(data)) - len(decompressor.unused_data)
        # Data truncated mid-escape ends in a few invalid bytes, so an error near the end also counts as truncation.
        self._is_whole, self.is_cut_off = (
            decompressor.eof,
            not decompressor.eof and offset + 2 * _STEP_BYTES >= len(data),
        )


def _decompress(data: bytes) -> Iterator[Decoded]:
    """Decompress all streams, concatenating adjacent ones. Any decoded span maps to the full compressed span."""
    offset = 0
    while signature := _STREAM_START.search(data, offset):
        streams = [_CompressedStream(data, signature)]
        while streams[-1].has_content and (
            signature := _STREAM_START.match(data, streams[-1].end)
        ):
            streams.append(_CompressedStream(data, signature))
        last_stream, non_empty = streams[-1], [
            stream for stream in streams if stream.has_content
        ]
        if last_stream.is_cut_off:
            yield Decoded(
                "",
                lambda *_, source_span=(last_stream.start, len(data)): source_span,
                is_cut_off=True,
            )
        if non_empty:
            yield from _iter_windows(
                chain(*non_empty), (non_empty[0].start, non_empty[-1].end)
            )
        offset = last_stream.end if last_stream.has_content else signature.end()


def _iter_windows(chunks: Iterable[bytes], source_span: Span) -> Iterator[Decoded]:
    """Yield overlapping windows. If one ends inside a nested stream, the next keeps that stream and reads as much again."""
    buffer, n_retained, held_offsets = bytearray(), 0, []

    def hold(start: int, end: int) -> None:
        if end > len(buffer) - _OVERLAP:
            held_offsets.append(start)

    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= max(_WINDOW, 2 * n_retained):
            yield Decoded(buffer.decode("latin-1"), lambda *_: source_span, hold=hold)
            del buffer[: max(min(held_offsets, default=len(buffer)) - _OVERLAP, 0)]
            n_retained, held_offsets[:] = len(buffer), []
    if len(buffer) > n_retained:
        yield Decoded(buffer.decode("latin-1"), lambda *_: source_span, hold=hold)

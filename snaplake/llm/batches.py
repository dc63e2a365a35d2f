"""Executor-side array helpers for size-bounded batching and dictionary-encoded tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text i are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = 2_000_000
) -> Batches:
    """Slice batches so that each holds about `target_size` bytes, or list elements, of `column`.

    A single value larger than the target is never split.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text produces no tokens."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly before each space that directly follows a visible character.

    Subword tokens never span such a boundary, so each distinct segment only needs to be tokenized once.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    space_positions = np.flatnonzero(data[2:] == _SPACE) + 2
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    # Printable ASCII, or a two-byte UTF-8 character from U+00C0 upwards; none of these is whitespace.
    follows_visible = ((prev_byte > _SPACE) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[follows_visible]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

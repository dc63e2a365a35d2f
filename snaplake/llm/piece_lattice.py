"""Forward filtering and backward sampling over the lattice of a text's possible SentencePiece segmentations.

No piece spans a word boundary or a character bigram that is absent from the vocabulary. In any script, a text's
lattice therefore factors into a chain of small lattices, over substrings referred to here as words. The forward pass
runs once per distinct word in a batch; all occurrences are then sampled together, each with its own random stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from snaplake.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_before_spaces,
)

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Out-of-vocabulary characters fall back to bytes, with a log probability this far below that of the rarest piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece vocabulary.

    Pieces are stored reversed in a trie. `steps[i]` is the transition into node i + 1, encoded as
    `parent_node * _NUM_CODE_POINTS + code_point`. `node_ids` maps each node to the id of the piece that ends there,
    or -1. `pairs` holds every character bigram that occurs in a piece, encoded the same way.
    """

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    node_ids: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a SentencePiece model, which must have byte fallback and no piece that spans multiple words.

        Unigram models provide log probabilities. BPE models only rank their pieces, so probabilities are derived from
        Zipf's law. The model's normaliser is not applied because it is not reversible.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        all_ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in all_ids if model.is_byte(piece_id)]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_texts = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if len(byte_ids) != 256 or any(
            " " in text.lstrip(" ") for text in piece_texts.values()
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece that spans two words"
            )

        scores = np.array([model.get_score(piece_id) for piece_id in piece_texts])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(piece_texts) + 1)
            scores = np.log(weights / weights.sum())
        log_probabilities = np.full(len(all_ids), scores.min() - _FALLBACK_PENALTY)
        log_probabilities[list(piece_texts)] = scores

        trie, terminal_nodes = {}, {}
        for piece_id, text in piece_texts.items():
            node = 0
            for character in reversed(text):
                node = trie.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(trie) + 1
                )
            terminal_nodes[node] = piece_id
        node_ids = np.full(len(trie) + 1, -1, np.int32)
        node_ids[list(terminal_nodes)] = list(terminal_nodes.values())
        bytes_by_id = {
            piece_id: text.encode() for piece_id, text in piece_texts.items()
        }
        bytes_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        piece_bytes = [bytes_by_id.get(piece_id, b"") for piece_id in all_ids]
        transitions = np.fromiter(trie, np.int64)
        bigrams = np.unique(
            [
                ord(a) * _NUM_CODE_POINTS + ord(b)
                for text in piece_texts.values()
                for a, b in zip(text, text[1:])
            ]
        )
        return PieceModel(
            piece_bytes,
            log_probabilities,
            np.array(byte_ids, np.int32),
            transitions,
            node_ids,
            bigrams,
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at every boundary that no piece can span. Only distinct space-delimited segments are scanned."""
        segments = split_before_spaces(texts)
        joined = "".join(segments.distinct.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        segment_offsets = lengths_to_offsets(
            pc.utf8_length(segments.distinct).to_numpy()
        )
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            pd.Index(self.pairs).get_indexer(
                code_points[:-1] * _NUM_CODE_POINTS + code_points[1:]
            )
            < 0
        )
        is_boundary[segment_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(
            lengths_to_offsets(_utf8_sizes(code_points))[boundaries]
        ), pa.py_buffer(joined.encode())
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        first_word_indices = np.searchsorted(boundaries, segment_offsets)
        word_counts = np.diff(first_word_indices)[segments.codes]
        codes = words.indices.to_numpy()[
            concat_ranges(first_word_indices[segments.codes], word_counts)
        ]
        return TokenizedTexts(
            words.dictionary, codes, lengths_to_offsets(word_counts)[segments.offsets]
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, in proportion to its probability raised to the power of `alpha`.

        As in SentencePiece, non-empty texts are prefixed with a space. Nulls are preserved.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        words = self.split(prefixed)
        lattice = _Lattice(self, words.distinct, alpha)
        word_counts = np.diff(words.offsets)
        word_positions = concat_ranges(np.zeros_like(word_counts), word_counts).astype(
            np.uint64
        )
        ids, lengths = lattice.sample(
            words.codes,
            splitmix64(
                np.repeat(splitmix64(seeds), word_counts)
                + word_positions * _GOLDEN_GAMMA
            ),
        )
        offsets = lengths_to_offsets(lengths)[words.offsets].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Control, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        piece_bytes = pa.array([*self.spellings, b""], pa.binary())
        parts = piece_bytes.take(
            np.where((ids >= 0) & (ids < len(self.spellings)), ids, len(self.spellings))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=id_lists.is_null()), b""
        ).to_pylist()
        texts = [
            None if data is None else data.decode(errors="replace").removeprefix(" ")
            for data in joined
        ]
        return pa.array(texts, pa.string())


class _Lattice:
    """The concatenated, forward-filtered lattices of a set of words. Position p is the boundary after character p."""

    def __init__(self, model: PieceModel, words: pa.Array, alpha: float) -> None:
        self._model = model
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._characters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        prefix_lengths = concat_ranges(np.ones_like(self._lengths), self._lengths)
        self._pieces = self._match(prefix_lengths)
        self._cumulative = self._filter(prefix_lengths, alpha)

    def _match(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return a matrix of piece ids by end position (row) and piece length (column), with -1 for no match."""
        transitions = pd.Index(self._model.steps)
        columns = []
        ends = np.arange(len(prefix_lengths))
        nodes = np.zeros(len(prefix_lengths), np.int64)
        while len(ends) or not columns:
            nodes = (
                transitions.get_indexer(
                    nodes * _NUM_CODE_POINTS + self._characters[ends - len(columns)]
                )
                + 1
            )
            columns.append(np.full(len(prefix_lengths), -1, np.int32))
            columns[-1][ends] = self._model.node_ids[nodes]
            can_extend = (nodes > 0) & (prefix_lengths[ends] > len(columns))
            ends, nodes = ends[can_extend], nodes[can_extend]
        return np.stack(columns, axis=1)

    def _filter(self, prefix_lengths: np.ndarray, alpha: float) -> np.ndarray:
        """Run the forward pass, returning for each position the CDF of the length of the piece that ends there."""
        log_weights = np.append(alpha * self._model.log_probabilities, -np.inf)
        fallback_score = log_weights[self._model.byte_ids[0]]
        cdf = np.empty(self._pieces.shape, np.float32)
        # Log of the total weight of all paths to each position. The extra last element is a sentinel for word starts.
        forward_scores = np.zeros(len(prefix_lengths) + 1)
        longest_first = np.argsort(-self._lengths, kind="stable")
        starts = self._starts[longest_first]
        negated_lengths = -self._lengths[longest_first]
        for step in range(1, self._lengths.max(initial=0) + 1):
            ends = (
                starts[: np.searchsorted(negated_lengths, -step, side="right")]
                + step
                - 1
            )
            lengths = np.arange(1, min(step, self._pieces.shape[1]) + 1)[:, None]
            scores = log_weights[self._pieces[ends, : len(lengths)].T]
            np.maximum(scores[0], fallback_score, out=scores[0])
            scores += forward_scores[np.where(lengths < step, ends - lengths, -1)]
            max_scores = scores.max(axis=0)
            cumulative_weights = np.cumsum(
                np.exp((scores - max_scores).astype(np.float32)), axis=0
            )
            forward_scores[ends] = max_scores + np.log(cumulative_weights[-1])
            cdf[ends, : len(lengths)] = (cumulative_weights / cumulative_weights[-1]).T
            cdf[ends, len(lengths) :] = 1
        return cdf

    def sample(
        self, codes: np.ndarray, rng_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample backwards from the end of each word occurrence. Return the flat ids and the count per occurrence."""
        offsets = lengths_to_offsets(self._lengths[codes])
        sampled_edges = np.full(offsets[-1], -1, np.int32)
        slots = offsets[1:] - 1
        remaining = self._lengths[codes]
        ends = self._starts[codes] + remaining - 1
        while len(ends):
            rng_states = rng_states + _GOLDEN_GAMMA
            draws = (splitmix64(rng_states) >> np.uint64(40)).astype(np.float32) / (
                1 << 24
            )
            column = (self._cumulative.take(ends, axis=0) > draws[:, None]).argmax(
                axis=1
            )
            sampled_edges[slots] = ends * self._pieces.shape[1] + column
            active = np.flatnonzero(remaining > column + 1)
            consumed = column[active] + 1
            slots = slots[active] - consumed
            ends = ends[active] - consumed
            remaining = remaining[active] - consumed
            rng_states = rng_states[active]
        slots = np.flatnonzero(sampled_edges >= 0)
        return self._spell_out(sampled_edges[slots], np.searchsorted(slots, offsets))

    def _spell_out(
        self, edges: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert sampled edges to piece ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
        ids = self._pieces.ravel()[edges]
        oov_indices = np.flatnonzero(ids < 0)
        code_points = self._characters[edges[oov_indices] // self._pieces.shape[1]]
        ids_per_edge = np.ones(len(ids), np.int64)
        ids_per_edge[oov_indices] = _utf8_sizes(code_points)
        ids = np.repeat(ids, ids_per_edge)
        ids[ids < 0] = self._model.byte_ids[
            np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return ids, np.diff(lengths_to_offsets(ids_per_edge)[offsets])


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")

"""Batch-encode texts to token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from snaplake.llm.batches import slice_batches, lengths_to_offsets, split_before_spaces

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_TEXT = 200
_BYTES_PER_CALL = 100_000


def vocabulary_path(name: str) -> str:
    """Return the path of the named file in the directory set in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (a few megabytes) to the workers. The file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(vocabulary: Broadcast) -> Encoder:
    """Return this worker's encoder, cached on the broadcast value so that it is reused across tasks."""
    if "encoder" not in vocabulary.value:
        vocabulary.value["encoder"] = Encoder(vocabulary.value["definition"])
    return vocabulary.value["encoder"]


class Encoder:
    """A batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer encodes each word independently, so ids are cached per word.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config.get("normalizer")
            and set(ByteLevel.alphabet()) <= set(config["model"]["vocab"])
            and all(map(_is_plain_token, config["added_tokens"]))
        )
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int32
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. A null text produces an empty list."""
        if not self._by_word:
            return self._tokenize(texts.fill_null(""))
        words = split_before_spaces(texts)
        ids = self._of_words(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: _REMEMBERED_WORDS // 2],
                self._ids[: _REMEMBERED_WORDS // 2],
            )
        # Build the hash table from the batch's words only, and probe it with the much larger cache.
        batch_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_indices, misses = cache_indices[:-1], np.flatnonzero(
            cache_indices[:-1] < 0
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in groups to amortize per-call overhead.

        Words are concatenated only where tokens cannot span the boundary, and the ids are split back by byte length.
        """
        if not len(words):
            return self._tokenize(words)
        is_safe_boundary = pc.and_(
            pc.match_substring_regex(words[:-1], r"[!-~]\z"),
            pc.starts_with(words[1:], " "),
        )
        joins_next = is_safe_boundary.to_numpy(zero_copy_only=False) & (
            np.arange(1, len(words)) % _WORDS_PER_TEXT > 0
        )
        group_offsets = np.flatnonzero(np.concatenate([[True], ~joins_next, [True]]))
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(group_offsets, words),
            pa.scalar("", words.type),
        )
        ids = self._tokenize(texts).values
        token_starts = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(word_starts).astype(np.int32), ids
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.int32)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)).astype(np.int32),
            np.concatenate(ids),
        )


def _is_plain_token(added: dict) -> bool:
    """Return whether an added token matches exactly its own bytes and cannot span words."""
    is_context_free = not (added["lstrip"] or added["rstrip"] or added["single_word"])
    return (
        is_context_free and added["content"].isascii() and " " not in added["content"]
    )

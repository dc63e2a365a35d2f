"""Sample SentencePiece segmentations for subword regularisation, and decode them losslessly.

Sampling is deterministic given the text, its row key and the seed; it does not depend on partitioning, other rows or
task retries. Use a different seed for each epoch. No shuffle is required.

A null text encodes to null and an empty text to an empty array; both round-trip. Null keys are treated like any other
key, and duplicate rows get the same ids. Out-of-vocabulary characters and literal U+2581 use byte fallback. Texts are
never truncated. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import Batches, slice_batches
from snaplake.llm.columns import column_ddl
from snaplake.llm.piece_lattice import PieceModel

_BYTES_PER_LATTICE = 1_000_000
_IDS_PER_DECODE_BATCH = 1_000_000


def encode_sampled(
    documents: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's key, its sampled `ids`, and a `lossless` flag for whether they decode to the original text.

    With `alpha=0` all segmentations are equally likely; large values approach the most probable segmentation.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    texts = documents.select(
        column(key_column).alias("key"),
        column(text_column).cast("string").alias("text"),
        F.xxhash64(column(key_column), F.lit(seed).cast("long")).alias("seed"),
    )
    encode = partial(_encode, model=PieceModel.load(model_path), alpha=alpha)
    encoded = texts.mapInArrow(
        encode, f"{column_ddl(texts, 'key')}, ids array<int>, lossless boolean"
    )
    return encoded.withColumnRenamed("key", key_column)


def _encode(batches: Batches, model: PieceModel, alpha: float) -> Batches:
    for batch in slice_batches(batches, "text", _BYTES_PER_LATTICE):
        ids = model.sample(
            batch["text"], batch["seed"].to_numpy().view(np.uint64), alpha
        )
        both_null = pc.and_(ids.is_null(), batch["text"].is_null())
        lossless = pc.coalesce(pc.equal(model.decode(ids), batch["text"]), both_null)
        yield pa.record_batch({"key": batch["key"], "ids": ids, "lossless": lossless})


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    key_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's key and decoded `text`. Invalid ids are tolerated; see `PieceModel.decode`."""
    id_lists = encoded.select(
        column(key_column).alias("key"),
        column(ids_column).cast("array<int>").alias("ids"),
    )
    decode = partial(_decode, model=PieceModel.load(model_path))
    return id_lists.mapInArrow(
        decode, f"{column_ddl(id_lists, 'key')}, text string"
    ).withColumnRenamed("key", key_column)


def _decode(batches: Batches, model: PieceModel) -> Batches:
    for batch in slice_batches(batches, "ids", _IDS_PER_DECODE_BATCH):
        yield pa.record_batch({"key": batch["key"], "text": model.decode(batch["ids"])})

"""Exact BM25 ranking over an inverted index stratified by document length.

A term's contribution to a score (its impact) depends on the document only through the term frequency `tf` and the
length norm `m`. The index therefore groups documents with equal `m` into a stratum, and a term's postings within a
stratum into runs of equal `tf`, in descending order. Impacts are computed once per run, and a term's first run is an
upper bound on its impact in that stratum. A query scores the strata in descending order of their upper bounds, and
terminates early at the first one that cannot reach its top k.

The index is sharded by document, and each shard is built within its input partition. No text is shuffled, and neither
frequent terms nor frequent lengths cause skew. Counts and weights are corpus-wide. A sample of pilot shards is
searched first, and a query's k-th best score there becomes the pruning threshold for the strata of all other shards.
The larger the corpus, the smaller the fraction of it that a query scans.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never truncated. With
`N` non-empty documents and `L` terms in total, using integer floor division:

    m      = 100 - b + b * n * N // L                    for a document of n terms; b is in percent
    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    score  = the sum, over a query's terms with repeats, of weight * (10**9 * tf // (1000 * tf + k1 * m))

where `k1` is in tenths. Null and empty texts have no terms: such documents never match, and such queries return no
results, as does any query on an empty table. Each row is a separate document or query, even if its id is null or
duplicated. Ties are broken by ascending id, nulls last. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.values import column
from snaplake.llm.batches import (
    Batches,
    TokenizedTexts,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    split_words,
)
from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet

# Sentinel term that cannot occur in any text. Its row holds the shard's document ids.
_DOC_LIST_TERM = ""

_BYTE_NORMALIZATION_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ") for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)

_MOST_BROADCAST_BYTES = 32 * 1024**2


def build_index(
    documents: DataFrame,
    b: int = 75,
    shard_bytes: int = 16_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build the inverted index as a table that can be persisted and searched repeatedly.

    There is one row per `shard` and `term`, with the term's document frequency in that shard in `documents`. The
    arrays `norms`, `tfs` and `sizes` describe its runs, and `members` lists their documents as indices into the
    shard's `ids`.
    """
    if not 0 <= b <= 100:
        raise ValueError("b is a percentage")
    texts_df = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "documents long, terms long"
    )
    n_documents, n_terms = counts_df.agg(F.sum("documents"), F.sum("terms")).first()
    build_shards = partial(
        _build_shards,
        b=b,
        n_documents=n_documents,
        n_terms=n_terms,
        shard_bytes=shard_bytes,
    )
    return texts_df.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        build_shards,
        "shard long, term string, documents long, norms array<long>, tfs array<int>, sizes array<int>, "
        f"members array<int>, ids array<{texts_df.schema['id'].dataType.simpleString()}>",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    k1: int = 8,
    queries_per_block: int = 2_000,
    id_column: str = "item_id",
    text_column: str = "text",
    shards_per_pilot: int = 8,
) -> DataFrame:
    """Return each query's `top` documents with a positive score, as query id, 1-based `rank`, `doc_id` and `score`.

    `index` is read more than once, so it should be materialized. Only the postings of query terms are shuffled, once
    per query block that uses them, and a task holds one shard and block in memory at a time. Neither
    `queries_per_block` nor `shards_per_pilot` affects the result.
    """
    if min(top, queries_per_block, shards_per_pilot) < 1 or k1 < 0:
        raise ValueError(
            "top, queries_per_block and shards_per_pilot must be positive, and k1 not negative"
        )
    keyed_queries_df = queries.select(
        F.monotonically_increasing_id(), column(id_column), column(text_column)
    )
    keyed_queries_df = checkpoint_to_parquet(
        keyed_queries_df.toDF("query", "query_id", "text")
    )
    query_terms_df = checkpoint_to_parquet(
        keyed_queries_df.select("query", "text").mapInArrow(
            _tokenize_queries, "query long, term string, tf long"
        )
    )
    estimated_bytes, n_queries = query_terms_df.agg(
        F.sum(F.octet_length("term") + 64), F.count_if(F.col("term") == _DOC_LIST_TERM)
    ).first()

    def join_on_term(postings_df: DataFrame, terms: DataFrame) -> DataFrame:
        if (estimated_bytes or 0) <= _MOST_BROADCAST_BYTES:
            return postings_df.join(F.broadcast(terms), "term")
        return salted_join(postings_df, terms, ["term"])

    shard_freqs_df = join_on_term(
        index.select("term", "documents"), query_terms_df.select("term").distinct()
    )
    doc_freqs_df = checkpoint_to_parquet(
        shard_freqs_df.groupBy("term").agg(F.sum("documents").alias("df"))
    )
    n_documents = doc_freqs_df.agg(F.max("df")).first()[0] or 0
    weight = F.floor(
        1000 * F.log((2 * n_documents + 2) / (2 * F.col("df") + 1))
    ) * F.col("tf")
    block = F.pmod(
        F.xxhash64("query"), F.lit(max(math.ceil(n_queries / queries_per_block), 1))
    )
    weighted_terms_df = (
        salted_join(query_terms_df, doc_freqs_df, ["term"])
        .select("query", "term", weight.alias("weight"), block.alias("block"))
        .filter((F.col("weight") > 0) | (F.col("term") == _DOC_LIST_TERM))
    )
    result_schema = f"query long, doc_id {index.schema['ids'].dataType.elementType.simpleString()}, score long"

    def search_shards(shards_df: DataFrame, terms: DataFrame) -> DataFrame:
        term_queries = F.collect_list(F.struct("query", "weight", "least")).alias(
            "askers"
        )
        postings_df = join_on_term(
            shards_df, terms.groupBy("term", "block").agg(term_queries)
        )
        return postings_df.groupBy("shard", "block").applyInArrow(
            lambda shard: _search_shard(shard, top, k1), result_schema
        )

    is_pilot = F.pmod(F.xxhash64("shard"), F.lit(shards_per_pilot)) == 0
    pilot_hits_df = checkpoint_to_parquet(
        _select_top_k(
            search_shards(
                index.filter(is_pilot), weighted_terms_df.withColumn("least", F.lit(1))
            ),
            top,
        )
    )
    thresholds_df = pilot_hits_df.filter(F.col("rank") == top).select(
        "query", F.col("score").alias("least")
    )
    other_hits_df = search_shards(
        index.filter(~is_pilot),
        weighted_terms_df.join(thresholds_df, "query", "left").fillna({"least": 1}),
    )
    ranked_df = _select_top_k(
        other_hits_df.unionByName(pilot_hits_df.drop("rank")), top
    )
    return ranked_df.join(keyed_queries_df, "query").select(
        F.col("query_id").alias(id_column), "rank", "doc_id", "score"
    )


class StratifiedPostings:
    """Postings for a subset of terms in one shard. A *cell* holds one term's runs within one stratum."""

    def __init__(self, postings: pa.RecordBatch, k1: int) -> None:
        norms, tfs, sizes = (
            postings[name].flatten().to_numpy().astype(np.int64)
            for name in ("norms", "tfs", "sizes")
        )
        terms = pc.list_parent_indices(postings["norms"]).to_numpy()
        impacts = 10**9 * tfs // (1000 * tfs + k1 * norms)
        first_runs = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(norms, prepend=-1) != 0)
        )
        self._members = postings["members"].flatten().to_numpy()
        self._impacts = np.repeat(impacts, sizes)
        self._norms, self._stratum_of_cell = np.unique(
            norms[first_runs], return_inverse=True
        )
        self._best_of_cell = impacts[first_runs]
        self._cell_starts = lengths_to_offsets(sizes)[np.append(first_runs, len(sizes))]
        self._term_cells = np.searchsorted(
            terms[first_runs], np.arange(postings.num_rows + 1)
        )
        self._n_documents = int(self._members.max(initial=-1)) + 1

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top: int, least: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the `top` documents scoring at least `least`. Lower indices win ties."""
        n_cells = self._term_cells[terms + 1] - self._term_cells[terms]
        cells = concat_ranges(self._term_cells[terms], n_cells)
        weights = np.repeat(weights, n_cells)
        strata = self._stratum_of_cell[cells]
        upper_bounds = _sum_by_group(
            strata, weights * self._best_of_cell[cells], len(self._norms)
        )
        pending = np.argsort(-upper_bounds)
        doc_indices = scores = np.empty(0, np.int64)
        # Double the batch size each iteration, so a query needs few iterations however many strata it scores.
        batch_size, threshold = 4, least
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            in_batch = np.isin(strata, pending[:batch_size], kind="table")
            new_indices, new_scores = self.visit(cells[in_batch], weights[in_batch])
            meets_threshold = new_scores >= threshold
            doc_indices = np.append(doc_indices, new_indices[meets_threshold])
            scores = np.append(scores, new_scores[meets_threshold])
            top_k = np.lexsort((doc_indices, -scores))[:top]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            threshold = scores[-1] if len(scores) == top else least
        return doc_indices, scores

    def visit(
        self, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the given cells and return the indices and scores of the documents with a positive score."""
        sizes = self._cell_starts[cells + 1] - self._cell_starts[cells]
        positions = concat_ranges(self._cell_starts[cells], sizes)
        scores = _sum_by_group(
            self._members[positions],
            np.repeat(weights, sizes) * self._impacts[positions],
            self._n_documents,
        )
        doc_indices = np.flatnonzero(scores)
        return doc_indices, scores[doc_indices]


def _select_top_k(found: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    return found.withColumn("rank", rank).filter(F.col("rank") <= top)


def _search_shard(table: pa.Table, top: int, k1: int) -> pa.Table:
    (postings,) = table.combine_chunks().to_batches()
    strata = StratifiedPostings(postings, k1)
    term_queries = postings["askers"].flatten()
    terms = pc.list_parent_indices(postings["askers"]).to_numpy()
    weights = term_queries.field("weight").to_numpy()
    order = np.argsort(term_queries.field("query").to_numpy())
    queries, starts = np.unique(
        term_queries.field("query").to_numpy()[order], return_index=True
    )
    thresholds = term_queries.field("least").to_numpy()
    rows_by_query = np.split(order, starts[1:])
    doc_indices, scores = zip(
        *[
            strata.best(terms[rows], weights[rows], top, thresholds[rows[0]])
            for rows in rows_by_query
        ]
    )
    return pa.table(
        {
            "query": np.repeat(queries, [len(indices) for indices in doc_indices]),
            "doc_id": postings["ids"].flatten().take(np.concatenate(doc_indices)),
            "score": np.concatenate(scores),
        }
    )


def _build_shards(
    batches: Batches, b: int, n_documents: int, n_terms: int, shard_bytes: int
) -> Batches:
    for shard in _group_into_shards(batches, shard_bytes):
        shard = shard.sort_by("id")
        tokens = _tokenize(shard["text"])
        lengths = np.diff(tokens.offsets)
        if lengths.any():
            ids, lengths = shard["id"].filter(lengths > 0), lengths[lengths > 0]
            norms = np.array(
                [
                    100 - b + b * length * n_documents // n_terms
                    for length in lengths.tolist()
                ]
            )
            yield _build_shard_rows(pc.min(shard["row"]), ids, tokens, lengths, norms)
        release_memory()


def _build_shard_rows(
    shard: pa.Scalar,
    ids: pa.Array,
    tokens: TokenizedTexts,
    lengths: np.ndarray,
    norms: np.ndarray,
) -> pa.RecordBatch:
    """Build one index row per term, followed by the `_DOC_LIST_TERM` row."""
    n_documents = len(ids)
    n_terms = len(tokens.distinct)
    occurrences = tokens.codes.astype(np.int64) * n_documents + np.repeat(
        np.arange(n_documents), lengths
    )
    term_doc_pairs, tfs = np.unique(occurrences, return_counts=True)
    terms, doc_indices = np.divmod(term_doc_pairs, n_documents)
    strata = np.unique(norms, return_inverse=True)[1]
    run_keys = (terms * (strata.max() + 1) + strata[doc_indices]) * (
        tfs.max() + 1
    ) - tfs
    order = np.argsort(run_keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(run_keys[order], prepend=run_keys.min() - 1))
    first_postings = order[run_starts]
    run_offsets, posting_offsets = (
        np.searchsorted(term_ids, np.arange(n_terms + 2))
        for term_ids in (terms[first_postings], terms)
    )

    def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    return pa.record_batch(
        {
            "shard": pa.repeat(shard, n_terms + 1),
            "term": pa.concat_arrays(
                [tokens.distinct.cast(pa.string()), pa.array([_DOC_LIST_TERM])]
            ),
            "documents": np.append(np.diff(posting_offsets)[:-1], n_documents),
            "norms": to_list_array(run_offsets, norms[doc_indices[first_postings]]),
            "tfs": to_list_array(run_offsets, tfs[first_postings].astype(np.int32)),
            "sizes": to_list_array(
                run_offsets, np.diff(run_starts, append=len(order)).astype(np.int32)
            ),
            "members": to_list_array(
                posting_offsets, doc_indices[order].astype(np.int32)
            ),
            "ids": to_list_array(np.append(np.zeros(n_terms + 1), n_documents), ids),
        }
    )


def _group_into_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", max(shard_bytes // 8, 1)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        lengths = np.diff(_tokenize(batch["text"]).offsets)
        yield pa.record_batch(
            {
                "documents": [int(np.count_nonzero(lengths))],
                "terms": [int(lengths.sum())],
            }
        )


def _tokenize_queries(batches: Batches) -> Batches:
    """Yield the term frequencies of each query, adding `_DOC_LIST_TERM` to every query."""
    for batch in slice_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        queries = batch["query"].to_numpy()
        terms = pa.concat_arrays(
            [
                tokens.distinct.cast(pa.string()).take(tokens.codes),
                pa.repeat(_DOC_LIST_TERM, len(queries)),
            ]
        )
        query_terms = pa.table(
            {
                "query": np.append(
                    np.repeat(queries, np.diff(tokens.offsets)), queries
                ),
                "term": terms,
            }
        )
        term_counts = query_terms.group_by(
            ["query", "term"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from term_counts.select(["query", "term", "count_all"]).rename_columns(
            ["query", "term", "tf"]
        ).to_batches()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and replace non-term characters with spaces, byte by byte, then split them into terms."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = _BYTE_NORMALIZATION_TABLE[
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    ]
    buffers = pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)
    return split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum `values` by group. Unlike `bincount`, this uses integer arithmetic."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, groups, values)
    return sums

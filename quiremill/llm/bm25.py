"""BM25 scoring within a document shard and between two blocks, using corpus-wide document frequencies."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.llm.batches import blocks, flatten_to_bytes, concat_ranges, run_starts
from quiremill.llm.tokens import Words, pretokenize

K1, B = 1.2, 0.75

_TERM_TRIM_CHARS = " \t\n\x0b\x0c\r!\"#$%&'()*,.:;<>?[]{}|"
_BATCH_BYTES = 4 * 1024 * 1024
_DENSE_TERM_FRACTION = 1 / 24
# Approximate cost of accumulating one posting, relative to one multiply-add in a matrix multiplication.
_POSTING_COST = 128
_MATRIX_CELLS = 2**24
_POSTINGS_PER_ROW = 8
_SCORE_BATCH_SIZE = 2**21


class Postings(NamedTuple):
    """Posting lists with one entry per (term, document) pair, sorted by term and document."""

    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    hash_of_term: np.ndarray


def build_postings(words: Words) -> Postings:
    """Build postings from words, normalizing them by lowercasing and trimming surrounding punctuation."""
    terms = pc.utf8_lower(
        pc.ascii_trim(words.distinct, _TERM_TRIM_CHARS)
    ).dictionary_encode()
    vocab = terms.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab)
    ).view(np.int64)

    entries = terms.indices.to_numpy().astype(np.int64)[words.which] << 32
    entries += np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    entries.sort()
    starts = run_starts(entries)
    tf = np.diff(starts, append=len(entries))
    entries = entries[starts]
    is_non_empty = (vocab != b"")[entries >> 32]
    return Postings(
        entries[is_non_empty] >> 32,
        entries[is_non_empty].astype(np.int32),
        tf[is_non_empty],
        hashes,
    )


def _iter_posting_batches(texts: pa.Array) -> Iterator[Postings]:
    """Yield postings for a few megabytes of text at a time, since peak memory is many times the input size."""
    batch_starts = run_starts(flatten_to_bytes(texts)[1][:-1] // _BATCH_BYTES).tolist()
    for start, end in pairwise([*batch_starts, len(texts)]):
        postings = build_postings(pretokenize(texts[start:end]))
        yield postings._replace(doc=postings.doc + start)
    pa.default_memory_pool().release_unused()


class IdfTable(NamedTuple):
    """Lookup table of sorted term hashes and their inverse document frequencies."""

    terms: np.ndarray = np.zeros(0, np.int64)
    idf: np.ndarray = np.zeros(0, np.float32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the IDF of each term hash, returning 0 for unknown terms."""
        positions = np.searchsorted(self.terms, hashes)
        return np.pad(self.idf, (0, 1))[positions] * (
            np.pad(self.terms, (0, 1))[positions] == hashes
        )


def term_counts(texts_df: DataFrame, key_col: str, max_bytes: int) -> DataFrame:
    """Count the `docs` containing each `term` (a 64-bit hash) per key. Partitions must be sorted by `key_col`."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, key_col, least_bytes=0, most_bytes=max_bytes):
            posting_batches = _iter_posting_batches(block["text"])
            partials = [
                (hashes, np.bincount(term, minlength=len(hashes)))
                for term, _, _, hashes in posting_batches
            ]
            hashes, freqs = map(np.concatenate, zip(*partials))
            hashes, inverse = np.unique(hashes, return_inverse=True)
            keys = np.full(len(hashes), block[key_col][0].as_py())
            freqs = np.bincount(inverse, freqs).astype(np.int64)
            yield pa.record_batch(
                {key_col: keys, "term": hashes, "docs": freqs}
            ).filter(freqs > 0)

    return texts_df.select(key_col, "text").mapInArrow(
        count_doc_freqs, f"{key_col} long, term long, docs long"
    )


def compute_idf(counts_df: DataFrame, n_docs: int) -> DataFrame:
    """Sum `term_counts` by `term` and add Robertson's `idf`, which is 0 for terms in at least half the documents."""
    odds = (n_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5)
    doc_freqs_df = counts_df.groupBy("term").agg(F.sum("docs").alias("docs"))
    return doc_freqs_df.withColumn(
        "idf", F.log(F.greatest(odds, F.lit(1.0))).cast("float")
    )


def with_idf_rows(
    texts_df: DataFrame, key_col: str, counts_df: DataFrame, idf_df: DataFrame
) -> DataFrame:
    """Append one row per key, with null text and the IDFs of that key's terms in `counts_df` stored in `rarities`."""
    idf_rows = counts_df.join(idf_df.hint("shuffle_hash"), "term").groupBy(key_col)
    idf_rows = idf_rows.agg(F.collect_list(F.struct("term", "idf")).alias("rarities"))
    return texts_df.unionByName(idf_rows, allowMissingColumns=True)


def iter_blocks_with_idf(
    batches: Iterable[pa.RecordBatch], key_col: str, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, IdfTable]]:
    """Yield (block, IDF table) pairs from `with_idf_rows` output sorted by `key_col`, with each key's IDF row first."""
    idf_by_key = {}

    def iter_text_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in pc.indices_nonzero(batch["rarities"].is_valid()).to_pylist():
                terms, idf = (
                    column.to_numpy()
                    for column in batch["rarities"][row_idx].values.flatten()
                )
                order = np.argsort(terms)
                idf_by_key[batch[key_col][row_idx].as_py()] = IdfTable(
                    terms[order], idf[order]
                )
            yield batch.drop_columns("rarities").filter(batch["rarities"].is_null())

    for block in blocks(
        iter_text_batches(), key_col, least_bytes=0, most_bytes=max_bytes
    ):
        current_key = block[key_col][0].as_py()
        for stale_key in [key for key in idf_by_key if key < current_key]:
            del idf_by_key[stale_key]
        yield block, idf_by_key.get(current_key, IdfTable())


def _bm25_weights(
    idf: np.ndarray, tf: np.ndarray, relative_lengths: np.ndarray
) -> np.ndarray:
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_lengths))


class ShardIndex:
    """Inverted index for finding similar documents within a shard.

    Postings of frequent terms are stored as dense rows with one weight per document, which are much faster to sum.
    """

    def __init__(self, words: Words, relative_lengths: np.ndarray, idf_table: IdfTable):
        term, doc, tf, hashes = build_postings(words)
        term_idf = idf_table.of(hashes)
        n_docs = len(relative_lengths)
        # Prune terms that have zero IDF or occur in only one document, as they can't affect another document's score.
        mask = ((np.bincount(term, minlength=len(hashes)) > 1) & (term_idf > 0))[term]
        term = term[mask]
        self._doc = doc[mask]
        tf = tf[mask]
        self._weight = _bm25_weights(term_idf[term], tf, relative_lengths[self._doc])

        self._term_sizes = np.bincount(term, minlength=len(hashes))
        self._term_starts = np.cumsum(self._term_sizes) - self._term_sizes
        self._is_common = self._term_sizes > n_docs * _DENSE_TERM_FRACTION
        self._row_of, is_dense = np.cumsum(self._is_common) - 1, self._is_common[term]
        self._rows = np.zeros((self._is_common.sum(), n_docs), np.float32)
        self._rows[self._row_of[term[is_dense]], self._doc[is_dense]] = self._weight[
            is_dense
        ]

        by_doc = np.sort(self._doc.astype(np.int64) << 32 | term)
        self._doc_terms = by_doc & 2**32 - 1
        self._doc_starts = np.searchsorted(by_doc >> 32, np.arange(n_docs + 1))

    def scores(self, query_doc: int) -> np.ndarray:
        """Compute each document's BM25 score, using all terms of `query_doc` as the query."""
        terms = self._doc_terms[
            self._doc_starts[query_doc] : self._doc_starts[query_doc + 1]
        ]
        dense_terms = terms[self._is_common[terms]]
        sparse_terms = terms[~self._is_common[terms]]
        scores = self._rows[self._row_of[dense_terms]].sum(axis=0)
        positions = concat_ranges(
            self._term_starts[sparse_terms], self._term_sizes[sparse_terms]
        )
        return scores + np.bincount(
            self._doc[positions], self._weight[positions], len(scores)
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class BlockIndex(NamedTuple):
    """Inverted index that can be serialized between tasks: term hashes, `idf`, and posting lists of length `sizes`.

    Each posting takes about three bytes, because weights are computed on demand.
    """

    terms: np.ndarray
    idf: np.ndarray
    sizes: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    relative_lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, relative_lengths: np.ndarray, idf_table: IdfTable
    ) -> BlockIndex:
        chunks = []
        for term, doc, tf, hashes in _iter_posting_batches(texts):
            positions, mask = (
                np.searchsorted(idf_table.terms, hashes),
                (idf_table.of(hashes) > 0)[term],
            )
            chunks.append(
                [_downcast(column[mask]) for column in (positions[term], doc, tf)]
            )
        term, doc, tf = map(np.concatenate, zip(*chunks))
        order, (vocab, sizes) = np.argsort(term, kind="stable"), np.unique(
            term, return_counts=True
        )
        lengths = relative_lengths.astype(np.float32)
        return cls(
            idf_table.terms[vocab],
            idf_table.idf[vocab],
            sizes.astype(np.int32),
            doc[order],
            tf[order],
            lengths,
        )

    def to_buffers(self) -> list[bytes]:
        buffers = [io.BytesIO() for _ in self]
        for buffer, array in zip(buffers, self):
            np.save(buffer, array)
        return [buffer.getvalue() for buffer in buffers]

    @classmethod
    def from_buffers(cls, buffers: Iterable[bytes]) -> BlockIndex:
        return cls(*(np.load(io.BytesIO(buffer)) for buffer in buffers))

    def entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings for the given terms as (position in `terms`, document, term frequency) arrays."""
        indices = concat_ranges(
            (np.cumsum(self.sizes) - self.sizes)[terms], self.sizes[terms]
        )
        return (
            np.arange(len(terms), dtype=np.int32).repeat(self.sizes[terms]),
            self.doc[indices],
            self.count[indices],
        )

    def weighted(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same postings as `entries`, with BM25 weights instead of term frequencies."""
        term, doc, tf = self.entries(terms)
        weight = _bm25_weights(
            self.idf[terms].repeat(self.sizes[terms]),
            tf,
            self.relative_lengths.take(doc),
        )
        return term, doc, weight.astype(np.float32, copy=False)


def _pad_to_rows(
    sizes: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Zero-pad each posting list to fixed-width rows for faster gathers. Return (rows per term, padded columns)."""
    n_rows = -(-sizes.astype(np.int64) // _POSTINGS_PER_ROW)
    positions = concat_ranges((np.cumsum(n_rows) - n_rows) * _POSTINGS_PER_ROW, sizes)
    padded = [
        np.zeros((n_rows.sum(), _POSTINGS_PER_ROW), column.dtype) for column in columns
    ]
    for rows, column in zip(padded, columns):
        rows.reshape(-1)[positions] = column
    return n_rows, padded


def _score_upper_bounds(
    queries: BlockIndex,
    query_terms: np.ndarray,
    index: BlockIndex,
    doc_terms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score. `query_terms` and `doc_terms` index the shared terms on each side.

    A match's score is bounded by its own total weight and by the sum of the query terms' maximum weights in `index`.
    """
    idf = np.zeros_like(index.idf)
    max_weights = np.zeros(len(queries.terms))
    idf[doc_terms] = index.idf[doc_terms]
    weight = _bm25_weights(
        idf.repeat(index.sizes), index.count, index.relative_lengths.take(index.doc)
    )
    max_weights[query_terms] = np.maximum.reduceat(
        weight, np.cumsum(index.sizes) - index.sizes
    )[doc_terms]
    query_bounds = np.bincount(
        queries.doc, max_weights.repeat(queries.sizes), len(queries.relative_lengths)
    )
    rounding_margin = 1 + len(query_terms) * float(np.finfo(np.float32).eps)
    return (
        np.minimum(query_bounds, np.bincount(index.doc, weight).max(initial=0))
        * rounding_margin
    )


def find_best_matches(
    queries: BlockIndex,
    query_ids: np.ndarray,
    index: BlockIndex,
    doc_ids: np.ndarray,
    min_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and score of each query's best match in `index`, excluding documents with the same ID.

    `doc_ids` must be sorted. Frequent terms are scored by dense matrix multiplication, the rest from posting lists.
    Queries whose score upper bound is below their threshold in `min_scores` are skipped and get a score of 0.
    """
    _, query_terms, doc_terms = np.intersect1d(
        queries.terms, index.terms, assume_unique=True, return_indices=True
    )
    active_queries = np.arange(len(query_ids))
    if min_scores is not None:
        active_queries = active_queries[
            _score_upper_bounds(queries, query_terms, index, doc_terms) >= min_scores
        ]

    pair_densities = (
        queries.sizes[query_terms]
        / len(query_ids)
        * index.sizes[doc_terms]
        / len(doc_ids)
    )
    overflow_densities = np.sort(pair_densities)[::-1][
        _MATRIX_CELLS // (len(query_ids) + len(doc_ids)) :
    ]
    is_dense = pair_densities > overflow_densities.max(initial=1 / _POSTING_COST)
    query_matrix = np.zeros((len(query_ids), is_dense.sum()), bool)
    doc_matrix = np.zeros((is_dense.sum(), len(doc_ids)), np.float32)
    term, query_doc, _ = queries.entries(query_terms[is_dense])
    query_matrix[query_doc, term] = True
    term, doc, weight = index.weighted(doc_terms[is_dense])
    doc_matrix[term, doc] = weight

    term, query_doc, _ = queries.entries(query_terms[~is_dense])
    by_query = np.sort(query_doc.astype(np.int64) << 32 | term)
    sparse_terms = by_query & 2**32 - 1
    query_offsets = np.searchsorted(by_query, np.arange(len(query_ids) + 1) << 32)
    n_rows, (doc, weight) = _pad_to_rows(
        index.sizes[doc_terms[~is_dense]], *index.weighted(doc_terms[~is_dense])[1:]
    )
    starts = (np.cumsum(n_rows) - n_rows)[sparse_terms]
    n_rows = n_rows[sparse_terms]
    offsets = np.concatenate([[0], np.cumsum(n_rows)])
    shifts = starts - offsets[:-1]
    offsets = offsets[query_offsets].tolist()
    query_offsets = query_offsets.tolist()
    same_id_starts, same_id_ends = (
        np.searchsorted(doc_ids, query_ids, side).tolist() for side in ("left", "right")
    )

    best_docs = np.zeros(len(query_ids), np.int64)
    best_scores = np.zeros(len(query_ids), np.float32)
    batch_size = max(1, _SCORE_BATCH_SIZE // len(doc_ids))
    for batch in np.split(
        active_queries, range(batch_size, len(active_queries), batch_size)
    ):
        for query_doc, scores in zip(
            batch.tolist(), query_matrix[batch].astype(np.float32) @ doc_matrix
        ):
            term_slice = slice(query_offsets[query_doc], query_offsets[query_doc + 1])
            row_indices = shifts[term_slice].repeat(n_rows[term_slice])
            row_indices += np.arange(offsets[query_doc], offsets[query_doc + 1])
            np.add.at(
                scores,
                doc.take(row_indices, 0).ravel(),
                weight.take(row_indices, 0).ravel(),
            )
            scores[same_id_starts[query_doc] : same_id_ends[query_doc]] = 0
            best_docs[query_doc] = best_doc = scores.argmax()
            best_scores[query_doc] = scores[best_doc]
    return best_docs, best_scores

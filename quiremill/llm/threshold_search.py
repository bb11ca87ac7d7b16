"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Vectors and queries are each hash-partitioned into blocks of bounded size. A task sorts its vector block once per
dimension and scans the sorted lists from both ends, scoring each vector when it is first seen. The *threshold*, the
query's inner product with the values at the current scan depth, is an upper bound on the score of any unseen vector.
A query terminates as soon as its kth score exceeds that bound. Per-block results are merged into the global top k.

Early termination is effective when a few dimensions carry most of a query's weight. With many equally weighted
dimensions, nearly every vector is scored before the bound drops far enough, and the cost is that of a full scan.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.documents import materialize_shared

BLOCK_VALUES = 1_000_000
_QUERY_BATCH_SIZE = 512
_VECTOR_BATCH_SIZE = 1_024
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x).

    Returns null if the vector is null, has a null or non-finite component, or has a norm that could overflow scores.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(squared_norm < 9.2e18, F.transform(scaled, lambda x: F.floor(x)))


class TopKResult(NamedTuple):
    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


class SortedLists:
    """An index over one block of integer vectors ordered by id, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, order, axis=0).astype(np.float64)
        # The scan direction depends on the sign of the query weight, so a batch of queries scans from both ends.
        positions = np.arange(len(ids))
        depths = np.empty_like(order)
        np.put_along_axis(
            depths, order, np.minimum(positions, positions[::-1])[:, None], axis=0
        )
        self.first_met = depths.min(axis=1)

    def thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return upper bounds on the scores of vectors not seen before `depth`, with a margin for rounding error."""
        terms = np.maximum(
            queries * self.values[depth], queries * self.values[-1 - depth]
        )
        return terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using float64 for speed when it can represent all partial sums exactly."""
        vectors = self.vectors[rows]
        upper_bound = float(np.abs(queries).sum(axis=1).max()) * float(
            np.abs(vectors).max()
        )
        dtype = np.float64 if upper_bound < 2**53 else np.int64
        return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> TopKResult:
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        depth = 0
        n_scored = 0
        while len(active):
            prev_depth, depth = depth, 2 * depth + 1
            candidates = np.flatnonzero(
                (self.first_met >= prev_depth) & (self.first_met < depth)
            )
            for start in range(0, len(candidates), _VECTOR_BATCH_SIZE):
                new_rows = candidates[start : start + _VECTOR_BATCH_SIZE]
                new_scores = self._scores(queries[active], new_rows)
                if skip_own:
                    new_scores[query_ids[active, None] == self.ids[new_rows]] = (
                        _NO_SCORE
                    )
                rows[active], scores[active] = _merge_top_k(
                    rows[active], scores[active], new_rows, new_scores
                )
                n_scored += new_scores.size
            if depth > self.first_met.max():
                break
            # Keep scanning if the bound equals the kth score: an unseen vector could tie and have a smaller id.
            active = active[
                self.thresholds(queries[active], depth) >= scores[active, -1]
            ]
        return TopKResult(rows, scores, n_scored)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple:
    """Merge `new_rows` and `new_scores` into each query's current top-k rows and scores."""
    n_queries, k = scores.shape
    query, column = np.nonzero(new_scores >= scores[:, -1:])
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query])
    rows = np.concatenate([rows.ravel(), new_rows[column]])
    scores = np.concatenate([scores.ravel(), new_scores[query, column]])
    order = np.lexsort((rows, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return rows[top_idx], scores[top_idx]


def _block_to_matrix(block: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(block), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return block["id"].to_numpy(), matrix


def _prepare_vectors(df: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Drop nulls, deduplicate by id and materialize. Return the vectors, their count and their maximum dimension."""
    df = df.select(
        F.col("id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    df = materialize_shared(
        df.groupBy("id").agg(F.min("vector").alias("vector")), label
    )
    count, dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df, count, dimensions or 1


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an `id` and a `vector` produced by `quantize`. `skip_own` excludes the vector with the same id as
    the query. `block_values` is the approximate number of values per block and does not affect the result.

    Ties are broken by the smaller id, and a query with fewer than `k` candidates returns all of them. Rows with a
    null id or vector are dropped, and rows are deduplicated by id, keeping the smallest vector. Short and empty
    vectors are zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    vectors, n_vectors, vector_dim = _prepare_vectors(vectors, "vectors")
    queries, n_queries, query_dim = _prepare_vectors(queries, "queries")
    dimensions = max(vector_dim, query_dim)
    counts = {"vector_block": n_vectors, "query_block": n_queries}
    n_blocks = {
        name: max(1, math.ceil(count * dimensions / block_values))
        for name, count in counts.items()
    }

    def group_by_blocks(df: DataFrame, block_col: str, other_col: str):
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks[block_col])).cast("int")
        )
        return df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1)))
        ).groupBy(*n_blocks)

    schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(vector_block) or not len(query_block):
            return schema.empty_table()
        index = SortedLists(*_block_to_matrix(vector_block, dimensions))
        hits = []
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            ids, query_matrix = _block_to_matrix(
                query_block.slice(start, _QUERY_BATCH_SIZE), dimensions
            )
            result = index.search(ids, query_matrix, k, skip_own)
            valid = result.scores != _NO_SCORE
            hits.append(
                pa.table(
                    [
                        ids[np.nonzero(valid)[0]],
                        index.ids[result.rows[valid]],
                        result.scores[valid],
                    ],
                    schema,
                )
            )
        return pa.concat_tables(hits)

    block_pairs = group_by_blocks(vectors, "vector_block", "query_block").cogroup(
        group_by_blocks(queries, "query_block", "vector_block")
    )
    hits = block_pairs.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

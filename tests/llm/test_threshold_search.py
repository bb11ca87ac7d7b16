from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quiremill.llm import queries
from quiremill.llm.threshold_search import SortedLists, quantize, top_k
from tests.helpers import assert_dataframes_equal
from tests.llm.corpus import to_multiset, table

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, records: list[tuple]):
    raw_df = table(spark, {"id": pa.int64(), "vector": pa.list_(pa.float64())}, records)
    return raw_df.withColumns(
        {
            "vector": quantize(F.col("vector")),
            "score": F.lit("mine"),
            "vector_block": F.lit("mine"),
        }
    )


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> Counter:
    expected = Counter()
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )
    return expected


def test_sample_embeddings_match_reference(spark, given_dir, stated):
    assert_dataframes_equal(
        queries.exact_top_k(spark, given_dir), stated("exact_top_k")
    )


def test_top_k_breaks_ties_by_smallest_id_across_blocks(spark):
    rng = random.Random(1)
    quantized = {i - 20: [rng.randint(-2, 2) for _ in range(3)] for i in range(150)}
    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, [(x + 0.5) / 256 for x in vector])
            for vec_id, vector in quantized.items()
        ],
    )
    assert to_multiset(
        top_k(vectors_df, vectors_df, 5, block_values=100), *RESULT_COLUMNS
    ) == brute_force_top_k(quantized, 5)


def test_top_k_handles_edge_case_vectors(spark):
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, [1e30]),
        (None, [1.0]),
    ]
    large = (2**30 + 1) / 256
    valid = [
        (6, []),
        (7, [1.0]),
        (8, [-0.001, 1.0]),
        (8, [-0.001, 1.0]),
        (9, [large, large]),
        (10, [large, 0.5]),
    ]
    vectors_df = make_vectors_df(spark, invalid + valid)
    quantized = {
        6: [],
        7: [256],
        8: [-1, 256],
        9: [2**30 + 1] * 2,
        10: [2**30 + 1, 128],
    }
    assert to_multiset(
        top_k(vectors_df, vectors_df, 5), *RESULT_COLUMNS
    ) == brute_force_top_k(quantized, 5)


def test_search_terminates_early_once_top_k_exceeds_threshold():
    vectors = np.random.default_rng(1).integers(-1_000, 1_000, (50_000, 2))
    result = SortedLists(np.arange(len(vectors)), vectors).search(
        np.arange(20), vectors[:20], k=5, skip_own=False
    )
    assert (
        result.rows
        == np.argsort(-vectors[:20] @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert result.n_scored < 0.2 * 20 * len(vectors)

"""BM25 nearest-neighbour search within each language, and sharding that co-locates documents with their neighbours.

The search is exact: every block of documents queries the index of every block in the same language, so runtime is
quadratic in the size of a language. A task holds only two blocks and the best matches so far, so its output grows
only linearly with the number of documents.

A document skips any block that cannot reach its current best score. Its own block is searched first, because
duplicates have a similar length and yield a score that prunes most other blocks.

A *node* represents a set of identical rows, and its `bytes` is their total size in a shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.bm25 import BlockIndex, find_best_matches
from quiremill.llm.documents import materialize_shared
from quiremill.operators.joins import lookup_join

INDEX_SCHEMA = "block long, language int, nodes array<long>, bytes array<long>, index array<binary>"

_SLICES = 16
_RUN_BITS = 8


def best_neighbours(indexes: DataFrame) -> DataFrame:
    """Return each `node` with its `language`, `bytes` and `best` neighbour.

    `indexes` must be materialized and match `INDEX_SCHEMA`. Ties are broken by the lowest node id. A node that
    shares no weighted term with any other is its own best neighbour.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_by_block = {}
        for batch in batches:
            for pair in zip(batch["asking"], batch["asked"]):
                query_nodes, index_nodes = (
                    side["nodes"].values.to_numpy() for side in pair
                )
                queries, index = (
                    BlockIndex.from_buffers(side["index"].as_py()) for side in pair
                )
                if query_nodes.tobytes() not in best_by_block:
                    positions, scores = find_best_matches(
                        queries, query_nodes, queries, query_nodes
                    )
                    best_by_block[query_nodes.tobytes()] = (
                        query_nodes[positions],
                        scores,
                    )
                if np.array_equal(query_nodes, index_nodes):
                    continue
                best_nodes, best_scores = best_by_block[query_nodes.tobytes()]
                positions, scores = find_best_matches(
                    queries, query_nodes, index, index_nodes, best_scores
                )
                matches = index_nodes[positions]
                is_better = (scores > best_scores) | (scores == best_scores) & (
                    matches < best_nodes
                )
                best_nodes[is_better], best_scores[is_better] = (
                    matches[is_better],
                    scores[is_better],
                )
        for node_buffer, (best_nodes, scores) in best_by_block.items():
            results = pa.record_batch(
                {
                    "node": np.frombuffer(node_buffer, np.int64),
                    "best": best_nodes,
                    "score": scores,
                }
            )
            yield results.filter(scores > 0)

    def cross_join_blocks(language: int) -> DataFrame:
        blocks = indexes.filter(F.col("language") == language)
        n_blocks = block_counts[language]
        query_blocks = blocks.repartitionById(
            n_blocks, F.col("block").cast("int")
        ).select(query_struct)
        # Each node emits one match per index partition, so split the indexes only enough to use idle cores.
        n_partitions = min(_SLICES, math.ceil(min_tasks * n_blocks / n_pairs))
        # The cross join rereads the materialized indexes in each task, so the pairs use no disk space.
        return (
            blocks.select(index_struct)
            .coalesce(n_partitions)
            .crossJoin(query_blocks.hint("shuffle_replicate_nl"))
        )

    query_struct, index_struct = (
        F.struct("nodes", "index").alias(name) for name in ("asking", "asked")
    )
    spark = indexes.sparkSession
    block_counts = dict(indexes.groupBy("language").count().collect())
    min_tasks = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    n_pairs = sum(n_blocks**2 for n_blocks in block_counts.values())
    # Schedule the largest language first, since its tasks take the longest.
    multi_block_langs = [
        lang
        for lang in sorted(block_counts, key=block_counts.get, reverse=True)
        if block_counts[lang] > 1
    ]
    single_block_pairs = indexes.filter(
        ~F.col("language").isin(multi_block_langs)
    ).select(query_struct, index_struct)
    pairs = reduce(
        DataFrame.unionByName,
        map(cross_join_blocks, multi_block_langs),
        single_block_pairs,
    )
    candidates = pairs.mapInArrow(search, "node long, best long, score float")
    best_matches = candidates.groupBy("node").agg(
        F.min(F.struct(-F.col("score"), "best"))["best"].alias("best")
    )

    exploded = indexes.select(
        "language", F.inline(F.arrays_zip("nodes", "bytes")).alias("node", "bytes")
    )
    nodes = exploded.groupBy("node").agg(
        F.min("language").alias("language"), F.sum("bytes").alias("bytes")
    )
    return materialize_shared(
        nodes.join(best_matches, "node", "left").withColumn(
            "best", F.coalesce("best", "node")
        ),
        "best-neighbours",
    )


def _with_paths(edges: DataFrame) -> DataFrame:
    """Add each node's `path` along best-neighbour edges to its root, the smallest node in the cycle it reaches."""
    paths = edges.withColumn("path", F.array("node"))
    is_incomplete = ~F.array_contains("path", F.col("best"))
    # Pointer jumping: `best` is always the successor of the path's last node, and each pass doubles incomplete paths.
    while not paths.filter(is_incomplete).isEmpty():
        suffixes = paths.select(
            F.col("node").alias("best"),
            F.array_append("path", F.col("best")).alias("onward"),
        )
        walks = lookup_join(paths, suffixes, "best").withColumn(
            "walk", F.concat("path", "onward")
        )
        walks = walks.withColumn(
            "path", F.array_distinct(F.slice("walk", 1, F.size("walk") - 1))
        )
        paths = materialize_shared(
            walks.withColumn("best", F.get("walk", F.size("path"))).select(
                paths.columns
            ),
            "neighbour-paths",
        )
    cycle = F.slice(
        "path", F.array_position("path", F.col("best")).cast("int"), F.size("path")
    )
    return paths.withColumn(
        "path",
        F.slice("path", 1, F.array_position("path", F.array_min(cycle)).cast("int")),
    )


def _assign_clusters(edges: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each node to a cluster (`family`), which is its whole best-neighbour tree if that fits in a shard.

    In a larger tree, each node whose subtree exceeds `shard_bytes` is the root of its own cluster. If its smaller
    subtrees together still exceed a shard, they are hashed into several clusters, keeping each subtree intact.
    """
    ancestors = _with_paths(edges).select(
        "node", "language", "bytes", F.posexplode("path").alias("height", "above")
    )
    subtrees = ancestors.groupBy("above").agg(
        (F.sum("bytes") > shard_bytes).alias("heavy")
    )
    root = F.coalesce(
        F.min_by("above", F.when(F.col("heavy"), F.col("height"))),
        F.max_by("above", "height"),
    )
    branch = F.max_by("above", F.when(~F.col("heavy"), F.col("height")))
    members = lookup_join(ancestors, subtrees, "above").groupBy(
        "node", "language", "bytes"
    )
    members = materialize_shared(
        members.agg(root.alias("head"), branch.alias("branch")), "tree-members"
    )
    bucket_counts = members.groupBy("head").agg(
        F.ceil(F.sum("bytes") / shard_bytes).alias("parts")
    )
    cluster_id = F.xxhash64("head", F.pmod(F.xxhash64("branch"), F.col("parts"))).alias(
        "family"
    )
    return materialize_shared(
        lookup_join(members, bucket_counts, "head").select(
            "node", "language", "bytes", cluster_id
        ),
        "families",
    )


def assign_shards(edges: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a `shard` to each `node` returned by `best_neighbours`.

    Clusters are laid out contiguously by language, and each goes to the shard containing its starting byte offset.
    """
    members = _assign_clusters(edges, shard_bytes)
    clusters = members.groupBy("family").agg(
        F.min("language").alias("language"), F.sum("bytes").alias("bytes")
    )
    bucket_id = F.shiftleft("language", _RUN_BITS) + F.shiftrightunsigned(
        "family", 64 - _RUN_BITS
    )
    clusters = clusters.withColumn("run", bucket_id)
    # The single-partition window only sums the totals per bucket (`run`), a fixed number of rows per language.
    buckets = clusters.groupBy("run").agg(F.sum("bytes").alias("bytes"))
    buckets = buckets.select(
        "run",
        (F.sum("bytes").over(Window.orderBy("run")) - F.col("bytes")).alias(
            "run_start"
        ),
    )
    offset = (
        F.col("run_start")
        + F.sum("bytes").over(Window.partitionBy("run").orderBy("family"))
        - F.col("bytes")
    )
    shards = clusters.join(F.broadcast(buckets), "run").select(
        "family", F.floor(offset / shard_bytes).alias("shard")
    )
    return materialize_shared(
        members.join(shards, "family").select("node", "shard"), "node-shards"
    )

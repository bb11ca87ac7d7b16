"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash. This removes a
constant fraction of the nodes regardless of graph topology, so even long chains converge in few iterations.
Once the remaining edges fit in a single task, a local union-find computes the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.operators.joins import lookup_join
from quiremill.session import materialize

MAX_TASK_EDGES = 500_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(step)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_by_hash("a"), rank_by_hash("b")).alias("best"),
    )
    return materialize(
        endpoints.groupBy("node").agg(F.min("best")["node"].alias("component")),
        "merge-targets",
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, column)
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _local_union_find(edges: pa.Table) -> pa.Table:
    """Run union-find in memory: link each edge's larger root to the smaller and compress paths until convergence."""
    nodes = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    a, b = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Given edges (`a`, `b`), map each non-isolated `node` to a representative node of its `component`."""
    edges, contractions = _normalize_edges(edges), []
    while edges.count() > max_task_edges:
        contractions.append(_merge_targets(edges, step=len(contractions)))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    # This runs in a single task, which is safe because at most `max_task_edges` edges remain.
    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy().applyInArrow(
        _local_union_find, f"node {node_type}, component {node_type}"
    )
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels.select("node", "component")

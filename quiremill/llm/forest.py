"""A binary random forest classifier, trained with Spark ML and scored with a native column expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill.llm.expressions import let

NUM_TREES = 40
MAX_DEPTH = 8

_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, share: double>>"


@dataclass(frozen=True)
class Forest:
    nodes: tuple[dict, ...]
    """The nodes of all trees. Internal nodes reference children by index. `share` is the positive-class fraction."""
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def constant(cls, probability: float) -> Forest:
        return cls(({"share": probability},), (0,), 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved `RandomForestClassificationModel` with continuous features."""
        rows = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .orderBy("treeID", "id")
            .collect()
        )
        node_index = {(row.treeID, row.id): i for i, row in enumerate(rows)}
        nodes, depths = [], [0] * len(rows)
        for i, row in enumerate(rows):
            nodes.append({"share": row.impurityStats[1] / sum(row.impurityStats)})
            if row.leftChild >= 0:
                left = node_index[row.treeID, row.leftChild]
                right = node_index[row.treeID, row.rightChild]
                threshold = row.split.leftCategoriesOrThreshold[0]
                nodes[-1] |= {
                    "feature": row.split.featureIndex,
                    "threshold": threshold,
                    "left": left,
                    "right": right,
                }
                depths[left] = depths[right] = depths[i] + 1
        return cls(
            tuple(nodes),
            tuple(i for i, row in enumerate(rows) if row.id == 0),
            max(depths),
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_SCHEMA)

        def predict(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                child = F.when(
                    values[node["feature"]] <= node["threshold"], node["left"]
                ).otherwise(node["right"])
                return F.coalesce(nodes[child], node)

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + F.aggregate(
                        F.array_repeat(F.lit(0), self.depth), nodes[root], descend
                    )["share"]
                )

            return F.aggregate(
                F.lit(list(self.roots)), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        return let(features, predict)


def fit_forest(
    examples: DataFrame,
    path: str,
    n_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 0,
) -> Forest:
    """Train on materialized rows with a `features` array and a boolean `label`, and save the model to `path`.

    `path` must not exist yet. If only one class is present, nothing is trained or saved and the forest always
    predicts that class. If the input is empty, it always predicts the positive class.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return Forest.constant(0.0 if max_label is False else 1.0)
    train_df = examples.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        train_df
    ).save(path)
    return Forest.load(examples.sparkSession, path)

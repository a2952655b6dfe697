"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the given edges and the smallest node each can reach over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes, roots = local_forest(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (long columns a and b): node, component.

    The component is named by its smallest node. Each task first shrinks its
    own edges to a forest. Then every node repeatedly takes the smallest label
    around it and the label of that label, until nothing changes.
    """
    forest = edges.where("a != b").mapInPandas(_contract, "a long, b long")
    both = stored(forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "edges")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        around = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        nearest = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        moved = stored(nearest.join(further, "near").select("node", "old", F.least("near", "far")
                                                            .alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels

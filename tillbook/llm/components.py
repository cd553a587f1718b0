"""Connected components, each labeled by its smallest node ID.

Each task first reduces its edges to at most one per node (``spanning_edges``), so it never emits
all pairs of a dense component. The remaining graph consists mostly of stars, on which hooking and
shortcutting converge in a few iterations. See Liu and Tarjan, "Simple concurrent labeling
algorithms for connected components" (2019).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage.folders import materialize


def spanning_edges(
    nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce edges ``(nodes[a], nodes[b])`` to at most one per node, preserving connectivity."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    a = inverse[a]
    b = inverse[b]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    has_parent = root != np.arange(len(nodes))
    return {"a": nodes[has_parent], "b": nodes[root[has_parent]]}


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its component's ``root``, given edges ``a``, ``b``.

    The edge count never grows, and a node's neighbors are only ever aggregated to their minimum.
    """
    edges = _orient_edges(input_edges, F.col("a"), F.col("b"), F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        edges = _orient_edges(
            joined,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
            ~is_parent_edge | F.col("above").isNotNull(),
        )
    return edges.drop("moved")


def _orient_edges(df: DataFrame, a: Column, b: Column, changed: Column) -> DataFrame:
    endpoints = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    edges = df.filter(a != b).select(*endpoints, changed.alias("moved"))
    return materialize(
        edges.groupBy("node", "root").agg(F.max("moved").alias("moved")), "links"
    )

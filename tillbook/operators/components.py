"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-hash node among itself and its neighbours.
The graph shrinks by a constant fraction each time, so even a long chain takes a logarithmic number
of iterations, each cheaper than the last. Neighbours are only aggregated to a minimum, never
collected. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that an edge (``a``, ``b``) links to another.

    Each component is labelled with one of its nodes, chosen deterministically.
    """
    mappings = []
    while not (edges := materialize(_normalize_edges(edges), "edges")).isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)), "merge")
        mappings.append(mapping)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    relabelled = df.join(targets, column, "left").withColumn(
        column, F.coalesce("_target", column)
    )
    return relabelled.select(*df.columns)

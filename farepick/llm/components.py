"""Connected components of a graph stored as an edge list with 64-bit node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farepick.llm.joins import lookup_join
from farepick.sources.workspace import ScratchTable


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest that links each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[parents[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge has a ``high`` endpoint and a smaller ``low`` endpoint. The small-star and large-star operations of
    Kiveris et al. ("Connected components in MapReduce and beyond", 2014) are repeated until the graph is a star
    forest. The number of iterations is logarithmic in the longest path, the edge count never increases, and no task
    has to hold all the edges of a large star.
    """
    current = ScratchTable(edges.select("high", "low").distinct())
    while True:
        parents = ScratchTable(
            current.rows.groupBy("high").agg(
                F.min("low").alias("parent"), count("*").alias("n")
            )
        )
        if _is_star_forest(parents.rows):
            current.discard()
            return parents.rows.selectExpr("high AS node", "parent AS root")
        # Link each node's smaller neighbours (small-star), then its larger ones (large-star), to its minimum neighbour.
        small_star = lookup_join(current.rows, parents.rows.drop("n"), "high")
        small_star = ScratchTable(
            small_star.selectExpr(
                "if(low = parent, high, low) AS high", "parent AS low"
            ).distinct()
        )
        new_parents = ScratchTable(
            small_star.rows.groupBy(col("high").alias("low")).agg(
                F.min("low").alias("parent")
            )
        )
        large_star = lookup_join(small_star.rows, new_parents.rows, "low").selectExpr(
            "high", "coalesce(parent, low) AS low"
        )
        previous = current
        current = ScratchTable(large_star.distinct())
        for table in (previous, parents, small_star, new_parents):
            table.discard()


def _is_star_forest(parents: DataFrame) -> bool:
    """Return whether every node has at most one smaller neighbour, which itself has none."""
    if not parents.filter("n > 1").isEmpty():
        return False
    return (
        parents.select(col("parent").alias("high"))
        .distinct()
        .join(parents, "high", "semi")
        .count()
        == 0
    )

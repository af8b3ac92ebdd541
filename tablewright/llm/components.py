"""Connected components of a graph of integer nodes, named by their smallest node.

Both forms hook every node to its smallest neighbour and then shorten the paths (Liu and Tarjan,
"Simple Concurrent Labeling Algorithms for Connected Components", 2019).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of a two-column table of links.

    The smallest node of each component is left out, like a node without links: both are their own
    component. Neighbours are only ever reduced with ``min`` and joined to one row per node, so a
    node with very many links is pre-aggregated, and its joins can be split.
    """
    ends = [F.col(name) for name in ("a", "b")]
    edges = materialize(
        links.toDF("a", "b")
        .filter("a != b")
        .select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
    )
    while not _is_star_forest(edges):
        edges = materialize(_hook_and_shortcut(edges))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that points to a smaller one has no other edge."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = ends.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent, and move its other edges up to the parents."""
    parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
    lifted = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    one = F.expr("IF(low = high_parent, high, high_parent)")
    other = F.coalesce("low_parent", "low")
    moved = lifted.select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    )
    return moved.filter("high != low").distinct()


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Within a task: the smallest index that each index reaches once ``left`` links to ``right``.

    ``roots`` is the result for the earlier links, at first ``arange(n)``.
    """
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(shortened := roots[roots], roots):
            roots = shortened
    return roots

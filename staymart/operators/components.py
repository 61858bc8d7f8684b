"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition. Edges are then
rewritten between the merged nodes, until none remain. Nodes are ordered by a hash that is reseeded each
iteration, so even a long chain shrinks by a constant factor each time (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns
from staymart.operators.skew import LookupTable
from staymart.sources.storage import materialized
from staymart.tasks.graphs import local_roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in the ``(node, other)`` edges with its ``component``, identified by a member node."""
    labels = None
    for seed in count():
        roots = LookupTable(_find_roots(edges, seed))
        if labels is None:
            labels = roots.table.withColumnRenamed("root", "component")
        else:
            labels = materialized(
                _replace_with_roots(labels, "component", roots, beside="node"),
                "component-labels",
            )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", roots, beside="other"),
            "other",
            roots,
            beside="node",
        )
        remaining = contracted.filter("node != other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialized(remaining.distinct(), "component-edges")
        if edges.isEmpty():
            return labels


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any single partition."""
    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .hint("rebalance", "node")
        .selectExpr(
            "*",
            f"xxhash64({seed}, node) AS node_order",
            f"xxhash64({seed}, other) AS other_order",
        )
        .mapInArrow(local_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(*named_columns(root=f"min(struct(xxhash64({seed}, root), root)).root"))
    )


def _replace_with_roots(
    df: DataFrame, node_col: str, roots: LookupTable, beside: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, if any, passing the ``beside`` column through."""
    joined = roots.attach(df, [node_col], spread_by=[beside], how="left")
    return joined.selectExpr(beside, f"coalesce(root, {node_col}) AS {node_col}")

"""Find the connected components of an arbitrary graph using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (end, is_upper)"
    )
    return (
        aggregate(endpoints, ["end"], bad="any(is_upper) AND count(*) > 1")
        .filter("bad")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node except the lowest one in each component.

    ``edges`` is a materialized DataFrame of ``node, lower`` with ``lower < node``. Each iteration
    takes a node's lowest neighbor as its parent. The parent edge is redirected to the grandparent,
    and every other edge to the parents of its endpoints, which halves path lengths. Iteration stops
    once the graph is a star forest.
    """
    while True:
        parents = aggregate(edges, ["node"], parent="min(lower)")
        joined = salted_join(edges, parents, ["node"])
        joined = salted_join(
            joined, parents.toDF("lower", "above"), ["lower"], "left", like=edges
        )
        endpoints_sql = "if(lower = parent, node, parent), coalesce(above, lower)"
        new_edges = joined.selectExpr(
            f"greatest({endpoints_sql}) AS node", f"least({endpoints_sql}) AS lower"
        )
        edges = materialize(new_edges.filter("node != lower").distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")

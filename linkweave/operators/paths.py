"""Shortest paths using breadth-first search, one level per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkweave.operators.edges import add_reverse_edges, out_degrees
from linkweave.operators.graph import Graph
from linkweave.operators.ranking import get_top_k_rows
from linkweave.sources.scratch import stored


def _build_shortest_path_trees(graph: Graph, roots: DataFrame) -> DataFrame:
    """Find the shortest path to each vertex from the smallest root that can reach it.

    Returns ``(vertex, root, depth, parent)``. Runs a multi-source breadth-first search, one level
    per step. Ties between paths of equal length are broken by the smallest parent id.
    """
    best_path = expr("""min(struct(
               root,
               if(is_own, depth, depth + 1) AS depth,
               if(is_own, parent, sender) AS parent,
               NOT is_own AS changed)) AS best""")

    def expand_frontier(state: DataFrame) -> DataFrame:
        candidates = graph.messages(state, "changed")
        return candidates.groupBy("vertex").agg(best_path).select("vertex", "best.*")

    initial_state = roots.selectExpr(
        "vertex",
        "vertex AS root",
        "0 AS depth",
        "nullif(vertex, vertex) AS parent",
        "true AS changed",
    )
    return graph.settle(initial_state, expand_frontier)


def compute_distances(edges: DataFrame, start: int | str | None = None) -> DataFrame:
    """Return ``(vertex, distance, previous_id)`` for every vertex reachable from ``start``.

    ``edges`` must be distinct. ``start`` defaults to the vertex with the highest out-degree, with
    ties broken by the smallest id.
    """
    with Graph(edges) as graph:
        if start is None:
            roots = stored(
                get_top_k_rows(out_degrees(graph.edges), 1, by="degree", ties="vertex")
            )
        else:
            roots = graph.vertices.filter(col("vertex") == start)
        tree = _build_shortest_path_trees(graph, roots)
    return tree.selectExpr("vertex", "depth AS distance", "parent AS previous_id")


def find_component_paths(pairs: DataFrame) -> DataFrame:
    """Find a shortest path from each vertex to the vertex that labels its component.

    Returns ``(vertex, component, depth, parent)``. ``pairs`` must hold each undirected edge once.
    """
    with Graph(add_reverse_edges(pairs)) as graph:
        return _build_shortest_path_trees(graph, graph.vertices).withColumnRenamed(
            "root", "component"
        )

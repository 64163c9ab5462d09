"""Basic operations on edge lists ``(src, dst)``. Ids may have any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr


def as_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Select two columns by name as ``(src, dst)``, dropping rows with a null endpoint."""
    edges = df.select(src, dst).toDF("src", "dst")
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in one pass, preserving other columns and duplicates."""
    extra_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(expr("stack(2, src, dst, dst, src) AS (src, dst)"), *extra_cols)


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Normalize edges to ``src <= dst`` and deduplicate them."""
    ordered = as_edges(edges).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return ordered.distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge once in each direction, and each self-loop once.

    Deduplicating before adding the reverse edges halves the shuffle volume.
    """
    both_directions = "stack(2, src, dst, nullif(dst, src), src) AS (src, dst)"
    return (
        canonicalize_edges(edges).selectExpr(both_directions).filter("src IS NOT NULL")
    )


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids as ``(vertex)``."""
    return as_edges(edges).selectExpr("explode(array(src, dst)) AS vertex").distinct()


def dyads(edges: DataFrame) -> DataFrame:
    """Return ``(low, high, upward, downward)`` for each pair of distinct adjacent vertices.

    ``upward`` flags an edge from ``low`` to ``high``, and ``downward`` flags the reverse. A single
    aggregation both deduplicates edges and matches each with its reverse, and its grouping key
    distributes a hub's edges evenly to avoid skew.
    """
    return (
        edges.filter("src <> dst")
        .groupBy(expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high"))
        .agg(
            expr("bool_or(src < dst) AS upward"), expr("bool_or(src > dst) AS downward")
        )
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Return one edge with ``src < dst`` for each pair of vertices linked in both directions."""
    return (
        dyads(edges)
        .filter("upward AND downward")
        .selectExpr("low AS src", "high AS dst")
    )


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges whose reverse also exists, excluding self-loops."""
    return add_reverse_edges(reciprocal_pairs(edges))


def flag_mutual(edges: DataFrame) -> DataFrame:
    """Return the distinct edges as ``(src, dst, is_mutual)``, excluding self-loops."""
    directed = dyads(edges).selectExpr(
        "stack(2, low, high, upward, high, low, downward) AS (src, dst, is_edge)",
        "upward AND downward AS is_mutual",
    )
    return directed.filter("is_edge").drop("is_edge")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Count the rows per source vertex, returning ``(vertex, degree)``."""
    return edges.groupBy(col("src").alias("vertex")).agg(count("*").alias("degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, in_degree, out_degree, mutual_degree)``.

    Duplicate edges and self-loops are not counted.
    """
    endpoints = dyads(edges).selectExpr(
        "stack(2, low, downward, upward, high, upward, downward) AS (vertex, incoming, outgoing)"
    )
    return endpoints.groupBy("vertex").agg(
        expr("count_if(incoming) AS in_degree"),
        expr("count_if(outgoing) AS out_degree"),
        expr("count_if(incoming AND outgoing) AS mutual_degree"),
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Return one row of vertex, edge, mutual pair and one-way edge counts, plus ``reciprocity``.

    ``reciprocity`` is the fraction of edges whose reverse also exists.
    """
    totals = degrees(edges).selectExpr(
        "count(*) AS n_vertices",
        "coalesce(sum(out_degree), 0) AS n_edges",
        "coalesce(sum(mutual_degree), 0) AS n_returned",
    )
    return totals.selectExpr(
        "n_vertices",
        "n_edges",
        "n_returned DIV 2 AS n_pairs",
        "n_edges - n_returned AS n_one_way",
        "try_divide(n_returned, n_edges) AS reciprocity",
    )

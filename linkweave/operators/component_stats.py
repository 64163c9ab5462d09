"""Statistics over ``(vertex, component)`` labels, which one giant component typically skews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from linkweave.operators.edges import add_reverse_edges, out_degrees
from linkweave.operators.ranking import get_top_k_rows
from linkweave.operators.skew import HotKeys, join_endpoints, skew_join
from linkweave.sources.scratch import stored

TOP_COMPONENTS = 20
PREVIEW_ROWS = 20
MEMBERS_PER_CHUNK = 10_000


def group_sizes(labels: DataFrame, label_col: str = "component") -> DataFrame:
    """Count the vertices per label, returning unordered rows ``(<label_col>, size)``."""
    return labels.groupBy(label_col).agg(count("*").alias("size"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Return ``(component, size)``, sorted by descending size, then ascending label."""
    return group_sizes(labels).orderBy(desc("size"), "component")


def with_group_sizes(labels: DataFrame, label_col: str = "component") -> DataFrame:
    """Join each vertex to its group's size, returning ``(vertex, <label_col>, size)``."""
    return skew_join(labels, group_sizes(labels, label_col), label_col).select(
        "vertex", label_col, "size"
    )


def top_components(labels: DataFrame, k: int = TOP_COMPONENTS) -> DataFrame:
    """Return ``(place, component, size)`` for the ``k`` largest components."""
    return get_top_k_rows(group_sizes(labels), k, by="size", ties="component")


def component_summary(labels: DataFrame) -> DataFrame:
    """Return one row ``(n_components, n_vertices)``, counting components by their root vertex."""
    return labels.selectExpr(
        "count_if(vertex = component) AS n_components", "count(*) AS n_vertices"
    )


def preview_labels(labels: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the labels for the ``n`` smallest vertex ids."""
    return labels.orderBy("vertex").limit(n)


def member_chunks(labels: DataFrame, chunk_size: int = MEMBERS_PER_CHUNK) -> DataFrame:
    """Return ``(component, chunk_no, members)`` with up to ``chunk_size`` sorted ids per row."""
    numbered = HotKeys.of(labels, "component").number(labels, ["vertex"])
    chunk_no = expr(f"(position - 1) DIV {chunk_size} + 1 AS chunk_no")
    members = sort_array(collect_list("vertex")).alias("members")
    return numbered.groupBy("component", chunk_no).agg(members)


def component_members(labels: DataFrame) -> DataFrame:
    """Return ``(component, size, members)`` with all members in one sorted array.

    The chunks are sorted in parallel and only concatenated here. A row cannot exceed 2 GB, or
    about 250 million ids; use :func:`member_chunks` for graphs that approach this limit.
    """
    chunks = sort_array(collect_list(struct("chunk_no", "members")))
    return (
        member_chunks(labels)
        .groupBy("component")
        .agg(
            F.sum(size("members")).alias("size"),
            flatten(chunks["members"]).alias("members"),
        )
    )


def size_distribution(labels: DataFrame) -> DataFrame:
    """Return ``(size, n_components, vertex_share, cumulative_share)`` for each distinct size.

    The unpartitioned windows run only over the histogram, which has fewer than ``sqrt(2n)`` rows
    for ``n`` vertices.
    """
    histogram = (
        group_sizes(labels).groupBy("size").agg(count("*").alias("n_components"))
    )
    n_vertices = col("size") * col("n_components")
    total = F.sum(n_vertices).over(Window.partitionBy())
    return histogram.withColumns(
        {
            "vertex_share": n_vertices / total,
            "cumulative_share": F.sum(n_vertices).over(Window.orderBy("size")) / total,
        }
    )


def with_singletons(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(vertex, component, size)``, adding unlabelled ``vertices`` as singletons."""
    all_vertices = with_group_sizes(labels).join(vertices, "vertex", "full")
    return all_vertices.selectExpr(
        "vertex",
        "coalesce(component, vertex) AS component",
        "coalesce(size, 1) AS size",
    )


def component_profiles(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(component, size, n_pairs, density, hub_id)`` for each component.

    ``pairs`` must contain each undirected edge once. The hub is the highest-degree member, with
    ties broken by smallest id.
    """
    members = labels.join(out_degrees(add_reverse_edges(pairs)), "vertex")
    return members.groupBy("component").agg(
        expr("count(*) AS size"),
        expr("sum(degree) DIV 2 AS n_pairs"),
        expr("sum(degree) / (double(count(*)) * (count(*) - 1)) AS density"),
        expr("min_by(vertex, struct(-degree, vertex)) AS hub_id"),
    )


def component_links(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Count cross-component edges as ``(from_component, to_component, n_edges, n_sources)``.

    ``edges`` must be deduplicated and materialized.
    """
    cross_edges = join_endpoints(edges, labels).filter("src_component <> dst_component")
    return cross_edges.groupBy(
        col("src_component").alias("from_component"),
        col("dst_component").alias("to_component"),
    ).agg(count("*").alias("n_edges"), count_distinct("src").alias("n_sources"))


def largest_component(labels: DataFrame) -> DataFrame:
    """Filter ``labels`` to the largest component, breaking ties by smallest label."""
    return labels.join(broadcast(top_components(labels, 1)), "component", "semi")


def compare_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return ``(vertex, old_component, new_component)``, with null for a missing label."""
    old = old_labels.selectExpr("vertex", "component AS old_component")
    new = new_labels.selectExpr("vertex", "component AS new_component")
    return old.join(new, "vertex", "full")


def component_lineage(comparison: DataFrame) -> DataFrame:
    """Compute the overlap of old and new components from the output of :func:`compare_labels`.

    Returns one row ``(old_component, new_component, n_shared, is_split, is_merge, same_members)``
    for each pair of components that share a vertex.
    """
    label_cols = ["old_component", "new_component"]
    overlaps = stored(comparison.groupBy(*label_cols).agg(count("*").alias("n_shared")))
    lineage = overlaps.dropna(subset=label_cols)
    for key_col, other_col in (label_cols, label_cols[::-1]):
        totals = overlaps.groupBy(key_col).agg(
            F.sum("n_shared").alias(f"{key_col}_size"),
            count(other_col).alias(f"{key_col}_rows"),
        )
        lineage = HotKeys.of(overlaps, key_col).join(lineage, totals)
    return lineage.selectExpr(
        *label_cols,
        "n_shared",
        "old_component_rows > 1 AS is_split",
        "new_component_rows > 1 AS is_merge",
        "n_shared = old_component_size AND n_shared = new_component_size AS same_members",
    )

"""Export the link graph as CSV vertex and edge lists for tools that need contiguous vertex ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from linkweave.operators.edges import distinct_vertices
from linkweave.operators.links import resolve_links
from linkweave.operators.ranking import add_row_numbers
from linkweave.operators.skew import HotKeys
from linkweave.session import estimate_task_count
from linkweave.sources.csv_lists import write_csv
from linkweave.sources.scratch import scratch_scope, store, stored
from linkweave.sources.tables import Dump
from linkweave.sources.workspace import Workspace

VERTICES = "graph/vertices"
EDGES = "graph/edges"


class GraphExport(NamedTuple):
    """The exported vertices ``(vertex_no, page_id, page_title)`` and edges ``(src_no, dst_no)``."""

    vertices: DataFrame
    edges: DataFrame

    def described_edges(self) -> DataFrame:
        """Join edges to vertices and return ``(src_no, dst_no, src, dst, src_title, dst_title)``.

        The title added by the first join is shuffled with the edge in the second. Targets are
        joined first because they repeat more often than sources, so their titles compress better.
        """
        edges = self.edges.toDF("src", "dst")
        n_tasks = estimate_task_count(edges.sparkSession, edges.count())
        endpoint_hot_keys = HotKeys.of_each(edges, ["dst"], ["src"])
        for endpoint, other_endpoint, hot_keys in zip(
            ("dst", "src"), ("src", "dst"), endpoint_hot_keys
        ):
            vertices = self.vertices.toDF(
                endpoint, f"{endpoint}_id", f"{endpoint}_title"
            )
            columns = [*edges.columns, *vertices.columns[1:]]
            partitioned_edges = hot_keys.partition(edges, other_endpoint, n_tasks)
            lookup = hot_keys.replicate(vertices).repartition(
                n_tasks, *hot_keys.join_keys
            )
            edges = partitioned_edges.join(
                lookup.hint("merge"), hot_keys.join_keys
            ).select(columns)
        return edges.selectExpr(
            "src AS src_no",
            "dst AS dst_no",
            "src_id AS src",
            "dst_id AS dst",
            "src_title",
            "dst_title",
        )


def _reindex_edges(
    links: DataFrame, vertex_index: DataFrame, n_tasks: int
) -> DataFrame:
    """Return distinct ``(src_no, dst_no)`` edges. Deduplication shares the second join's shuffle."""
    src_hot_keys, dst_hot_keys = HotKeys.of_each(links, ["src"], ["dst"])
    src_indexed = src_hot_keys.join(
        links, vertex_index.toDF("src", "src_no").hint("merge")
    ).drop("src")
    edges = dst_hot_keys.partition(src_indexed, "src_no", n_tasks).distinct()
    lookup = dst_hot_keys.replicate(vertex_index.toDF("dst", "dst_no"))
    lookup = lookup.repartition(n_tasks, *dst_hot_keys.join_keys).hint("merge")
    return edges.join(lookup, dst_hot_keys.join_keys).select("src_no", "dst_no")


def export_link_graph(dump: Dump, workspace: Workspace) -> GraphExport:
    """Overwrite ``graph/vertices`` and ``graph/edges`` and read them back.

    Edge endpoints are indexed from 0 in ascending id order. An id with no matching page has a null
    title.
    """
    with scratch_scope():
        links = store(resolve_links(dump))
        vertex_index = stored(
            add_row_numbers(distinct_vertices(links.rows), "vertex", "no")
        )
        titles = dump.page.selectExpr("page_id AS vertex", "page_title")
        vertices = vertex_index.join(titles, "vertex", "left").selectExpr(
            "no AS vertex_no", "vertex AS page_id", "page_title"
        )
        n_tasks = estimate_task_count(workspace.spark, links.n_rows)
        indexed_edges = _reindex_edges(links.rows, vertex_index, n_tasks)
        return GraphExport(
            write_csv(vertices, workspace.location(VERTICES)),
            write_csv(indexed_edges, workspace.location(EDGES)),
        )

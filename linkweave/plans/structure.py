"""Link graph structure: degrees, centrality, reachability, cohesion and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, when

from linkweave.operators import (
    centrality,
    cohesion,
    edges,
    links,
    paths,
    similarity,
    strong,
)
from linkweave.operators.betweenness import ERROR, betweenness
from linkweave.operators.component_stats import with_group_sizes
from linkweave.operators.ranking import get_top_k_rows
from linkweave.plans._inputs import build_mutual_pairs, read_links, read_pairs
from linkweave.sources.scratch import stored
from linkweave.sources.tables import Dump, read_dump

TOP_PAGES = 100


def _compute_page_degrees(dump: Dump) -> DataFrame:
    return edges.degrees(links.resolve_links(dump)).withColumnRenamed(
        "vertex", "page_id"
    )


def page_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Count the incoming, outgoing and mutual links of every page, including unlinked pages.

    Returns ``(page_id, in_degree, out_degree, mutual_degree)``.
    """
    dump = read_dump(spark, root)
    return (
        dump.page.select("page_id")
        .join(_compute_page_degrees(dump), "page_id", "left")
        .fillna(0)
    )


def unlinked_articles(spark: SparkSession, root: str) -> DataFrame:
    """List the articles that have no incoming links or no outgoing links.

    Returns ``(page_id, page_title, kind)``. An article is ``isolated`` if it has no edges, an
    ``orphan`` if it has only outgoing edges and a ``dead_end`` if it has only incoming edges.
    """
    dump = read_dump(spark, root)
    kind = (
        when(col("in_degree").isNull(), "isolated")
        .when(col("in_degree") == 0, "orphan")
        .when(col("out_degree") == 0, "dead_end")
    )
    articles = links.filter_articles(dump.page, dump.redirect).join(
        _compute_page_degrees(dump), "page_id", "left"
    )
    return articles.select("page_id", "page_title", kind.alias("kind")).filter(
        "kind IS NOT NULL"
    )


def most_linked_pages(spark: SparkSession, root: str, k: int = TOP_PAGES) -> DataFrame:
    """Rank pages by in-degree, counting both direct links and links through a redirect.

    Returns ``(place, page_id, page_title, in_degree)`` for the top ``k``. Ties are broken by
    ascending page id.
    """
    dump = read_dump(spark, root)
    top_pages = get_top_k_rows(
        _compute_page_degrees(dump).filter("in_degree > 0"),
        k,
        by="in_degree",
        ties="page_id",
    )
    with_titles = dump.page.join(broadcast(top_pages), "page_id")
    return with_titles.select("place", "page_id", "page_title", "in_degree")


def link_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the size of the link graph and the fraction of edges that are reciprocated.

    Returns one row ``(n_vertices, n_edges, n_pairs, n_one_way, reciprocity)``.
    """
    return edges.reciprocity(read_links(spark, root))


def one_way_links(spark: SparkSession, root: str) -> DataFrame:
    """List unreciprocated links, with a common-neighbour count for suggesting reverse links.

    Returns ``(src, dst, n_common)``, where ``n_common`` counts the neighbours that both endpoints
    share in the mutual-link graph.
    """
    flagged_edges = stored(edges.flag_mutual(read_links(spark, root)))
    one_way_edges = flagged_edges.filter("NOT is_mutual").drop("is_mutual")
    mutual_pairs = flagged_edges.filter("is_mutual AND src < dst").drop("is_mutual")
    return cohesion.common_neighbours(one_way_edges, mutual_pairs)


def mutual_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Compute triangle counts and local clustering coefficients in the mutual-link graph.

    Returns ``(vertex, degree, n_triangles, clustering)``. The last two give the mutual links among
    a page's neighbours, as a count and as a fraction of the possible links.
    """
    return cohesion.triangles(stored(read_pairs(spark, root)))


def similar_pages(spark: SparkSession, root: str) -> DataFrame:
    """Find related pages by the Jaccard similarity of their link targets.

    Returns ``(page_a, page_b, n_shared, jaccard)`` for every pair of pages with at least three
    shared targets and a similarity of at least 0.5.
    """
    similar_pairs = similarity.similar_sources(
        stored(read_links(spark, root).distinct())
    )
    return similar_pairs.toDF(*links.PAIR_COLUMNS, "n_shared", "jaccard")


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """Compute the PageRank of every page in the link graph.

    Returns ``(vertex, score)`` after 20 iterations with a damping factor of 0.85.
    """
    return centrality.page_rank(read_links(spark, root))


def strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Find the strongly connected components of the link graph.

    Returns ``(vertex, component, size)``. A page that is not on a cycle is a singleton component.
    """
    return with_group_sizes(strong.strong_components(read_links(spark, root)))


def bow_tie_regions(spark: SparkSession, root: str) -> DataFrame:
    """Classify pages into bow-tie regions by reachability to and from the graph's core.

    Returns ``(vertex, bow_tie_region)``. The ``core`` is the largest strongly connected component;
    ``in`` pages can reach it and ``out`` pages are reachable from it. Other pages are ``attached``
    if weakly connected to the core, and ``disconnected`` otherwise.
    """
    return strong.bow_tie(read_links(spark, root))


def click_distances(
    spark: SparkSession, root: str, start: int | None = None
) -> DataFrame:
    """Compute each page's shortest-path distance from a start page, and its predecessor.

    Returns ``(vertex, distance, previous_id)`` for the reachable pages. ``start`` defaults to the
    page with the highest out-degree.
    """
    return paths.compute_distances(read_links(spark, root).distinct(), start)


def core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Compute the k-core decomposition of the mutual-link graph.

    Returns ``(vertex, core_number)``: the largest ``k`` for which the page belongs to a subgraph
    in which every vertex has degree at least ``k``.
    """
    return cohesion.core_numbers(read_pairs(spark, root))


def link_communities(spark: SparkSession, root: str) -> DataFrame:
    """Split components, especially the giant component, into communities by label propagation.

    Returns ``(vertex, community, size)`` after ten iterations in which each page takes the most
    frequent label among itself and its mutual-link neighbours.
    """
    return with_group_sizes(cohesion.communities(read_pairs(spark, root)), "community")


def broker_pages(spark: SparkSession, root: str, error: float = ERROR) -> DataFrame:
    """Estimate betweenness centrality in the mutual-link graph.

    Returns ``(vertex, page_title, betweenness)`` for every page with a mutual link, highest first.
    Betweenness is the number of pairs of other pages whose shortest path passes through the page.
    As a fraction ``q`` of its component's pairs, it has a standard error of at most
    ``error * sqrt(q)``. Halving ``error`` takes four times the work.
    """
    dump = read_dump(spark, root)
    titles = dump.page.selectExpr("page_id AS vertex", "page_title")
    scores = titles.join(
        betweenness(build_mutual_pairs(dump), error), "vertex", "right"
    )
    return scores.orderBy(desc("betweenness"), "vertex")

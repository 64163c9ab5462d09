"""Resolve raw links into edges and mutual links, and report on dropped links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.jobs.components import write_mutual_links
from linkweave.jobs.export import export_link_graph
from linkweave.operators import link_reports, links
from linkweave.plans._inputs import add_page_attributes
from linkweave.sources.scratch import stored
from linkweave.sources.tables import read_dump, read_tables
from linkweave.sources.workspace import Workspace

_NAME_TABLES = ("wiki_page", "wiki_linktarget")
_LINK_TABLES = (*_NAME_TABLES, "wiki_pagelinks")


def link_target_map(spark: SparkSession, root: str) -> DataFrame:
    """Map each link target to the pages with the same namespace and title.

    Returns ``(lt_id, page_id, page_namespace)``, in all namespaces. Unmatched targets are dropped,
    and redirects are not followed.
    """
    return links.link_target_map(*read_tables(spark, root, *_NAME_TABLES))


def article_links(spark: SparkSession, root: str) -> DataFrame:
    """Convert raw links to page-to-article links, before any cleaning.

    Returns ``(src, dst)``. Duplicates, self-links and null or unknown sources are all kept.
    """
    page, linktarget, pagelinks = read_tables(spark, root, *_LINK_TABLES)
    targets = links.link_target_map(page, linktarget, links.ARTICLE_NAMESPACE)
    return links.build_page_links(pagelinks, targets)


def resolved_edges(spark: SparkSession, root: str) -> DataFrame:
    """Build the cleaned, directed link graph used by downstream queries.

    Returns ``(src, dst)``. An endpoint that is a redirect is resolved to its destination.
    The source need not be a known page.
    """
    return links.resolved_edges(read_dump(spark, root))


def link_graph_export(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Export the link graph for other graph tools, as CSV lists with vertices numbered from 0.

    Overwrites ``graph/vertices`` and ``graph/edges``, and returns the exported edges with their
    vertex attributes: ``(src_no, dst_no, src, dst, src_title, dst_title)``.
    """
    return export_link_graph(
        read_dump(spark, root), Workspace(spark, workspace)
    ).described_edges()


def mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Find all pairs of pages that link to each other, without writing them.

    Returns ``(page_a, page_b)``, the smaller id first.
    """
    return links.mutual_links(read_dump(spark, root))


def mutual_links_job(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Find and write all pairs of pages that link to each other.

    Overwrites the dataset ``mutual_links`` and returns its rows ``(page_a, page_b)``.
    """
    return write_mutual_links(read_dump(spark, root), Workspace(spark, workspace))


def mutual_links_all_namespaces(spark: SparkSession, root: str) -> DataFrame:
    """Find mutual links across all namespaces, such as between an article and its talk page.

    Returns ``(page_a, page_b, namespace_a, namespace_b)``.
    """
    dump = read_dump(spark, root)
    pairs = stored(links.pair_edges(links.mutual_links(dump, namespace=None)))
    return add_page_attributes(pairs, dump.page, "namespace")


def link_fates(spark: SparkSession, root: str) -> DataFrame:
    """Count raw links by outcome: one-way, mutual, or the reason they were dropped.

    Returns ``(fate, n_links)`` for seven outcomes, whose counts sum to the link table's row count.
    """
    return link_reports.link_fates(read_dump(spark, root))


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """List the pages that are linked to but do not exist, so that editors can write them.

    Returns ``(lt_namespace, lt_title, n_sources, place)``. ``place`` ranks a title within its
    namespace by the number of distinct linking pages, and ties share a rank.
    """
    return link_reports.wanted_pages(*read_tables(spark, root, *_LINK_TABLES))


def missing_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """Suggest existing pages for unmatched link targets that differ only in case or spacing.

    Returns ``(lt_id, page_id, lt_title, page_title)`` for every match within a namespace.
    """
    return link_reports.missing_title_matches(*read_tables(spark, root, *_NAME_TABLES))


def namespace_link_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct links, and links to missing pages, by source and target namespace.

    Returns ``(from_namespace, to_namespace, n_links, n_sources, n_missing)``. The source
    namespace comes from the page table, since the one recorded with a link may be stale.
    """
    return link_reports.namespace_link_matrix(*read_tables(spark, root, *_LINK_TABLES))

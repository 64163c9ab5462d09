"""Resolve and audit redirects, and measure their effect on mutual links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import link_reports, links, redirects
from linkweave.operators.edges import reciprocal_pairs
from linkweave.sources.scratch import stored
from linkweave.sources.tables import read_dump, read_tables

_REDIRECT_TABLES = ("wiki_page", "wiki_redirect")


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each redirect's destination name to page ids.

    Returns the distinct hops ``(from_id, to_id)``. Redirects to missing pages are dropped.
    """
    return links.redirect_map(*read_tables(spark, root, *_REDIRECT_TABLES))


def redirect_final_targets(spark: SparkSession, root: str) -> DataFrame:
    """Resolve redirect chains of any length to their final targets, and detect cycles.

    Returns ``(rd_from, status, final_id, hops)``. A redirect is ``resolved`` to its nearest final
    target, ``broken`` if it matches no page, or a ``loop`` if it leads only into cycles.
    """
    return redirects.resolve_final_targets(*read_tables(spark, root, *_REDIRECT_TABLES))


def mutual_links_full_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Find mutual links after resolving full redirect chains rather than a single hop.

    Returns ``(page_a, page_b)``. A page whose redirects lead only into cycles keeps its own id.
    """
    dump = read_dump(spark, root)
    final_targets = redirects.find_chain_ends(
        stored(links.redirect_map(dump.page, dump.redirect))
    )
    link_targets = links.link_target_map(
        dump.page, dump.linktarget, links.ARTICLE_NAMESPACE
    )
    resolver = links.LinkResolver.from_maps(link_targets, final_targets.drop("hops"))
    return reciprocal_pairs(resolver.resolve(dump.pagelinks)).toDF(*links.PAIR_COLUMNS)


def redirect_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report each redirect's status and number of linking pages, to guide fixes.

    Returns ``(rd_from, status, to_id, n_linking)``. The status is the first match among
    ``unknown_source``, ``broken``, ``ambiguous``, ``self``, ``double``, ``cross_namespace`` and
    ``ok``.
    """
    return redirects.audit_redirects(read_dump(spark, root))


def redirect_effect_on_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Compare the mutual links found with and without redirect resolution.

    Returns ``(page_a, page_b, found)``, where ``found`` is ``both``, ``resolved_only`` or
    ``direct_only``.
    """
    return link_reports.redirect_effect(read_dump(spark, root))

"""Build a directed link graph and its mutual links from the tables of a wiki dump.

A name is the composite key of namespace and title. Names match exactly, and nulls never match. No
key is assumed to be unique: a name shared by two pages resolves to both.

Joins on names are plain shuffle joins of the smaller tables, where adaptive query execution (AQE)
handles skew. Joins on the link table are salted explicitly, based on row counts: AQE detects skew
by size in bytes, and links compress too well for it to catch a hot target early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from linkweave.operators.edges import as_edges, reciprocal_pairs
from linkweave.operators.skew import HotKeys
from linkweave.sources.scratch import stored
from linkweave.sources.tables import Dump

ARTICLE_NAMESPACE = 0
NAME_COLUMNS = ["namespace", "title"]
LINK_COLUMNS = ["pl_from", "pl_target_id"]
PAIR_COLUMNS = ["page_a", "page_b"]
# Use a sort-merge join between links and lookup tables. It can spill oversized partitions, and
# never broadcasts a link table that only looks small because it compresses well.
LOOKUP_JOIN_HINT = "merge"


def page_names(page: DataFrame) -> DataFrame:
    """Return ``(page_id, namespace, title)`` for every page."""
    return page.selectExpr(
        "page_id", "page_namespace AS namespace", "page_title AS title"
    )


def target_names(linktarget: DataFrame) -> DataFrame:
    """Return ``(lt_id, namespace, title)`` for every link target."""
    return linktarget.selectExpr(
        "lt_id", "lt_namespace AS namespace", "lt_title AS title"
    )


def redirect_map(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Return distinct ``(from_id, to_id)`` hops for redirects whose target page exists."""
    targets = redirect.selectExpr(
        "rd_from", "rd_namespace AS namespace", "rd_title AS title"
    )
    hops = targets.join(page_names(page), NAME_COLUMNS)
    return hops.selectExpr("rd_from AS from_id", "page_id AS to_id").distinct()


def link_target_map(
    page: DataFrame, linktarget: DataFrame, namespace: int | None = None
) -> DataFrame:
    """Map targets to pages as ``(lt_id, page_id, page_namespace)``, in one or all namespaces."""
    targets = target_names(linktarget).join(page_names(page), NAME_COLUMNS)
    if namespace is not None:
        targets = targets.filter(col("namespace") == namespace)
    return targets.selectExpr("lt_id", "page_id", "namespace AS page_namespace")


def filter_articles(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Return the pages in the article namespace that do not redirect to an existing page."""
    redirect_ids = redirect_map(page, redirect).selectExpr("from_id AS page_id")
    article_pages = page.filter(col("page_namespace") == ARTICLE_NAMESPACE)
    return article_pages.join(redirect_ids, "page_id", "anti")


@dataclass(frozen=True)
class HotLinkKeys:
    """The hot keys of a link table: by source, by target and by source-target pair."""

    sources: HotKeys
    targets: HotKeys
    copies: HotKeys

    @classmethod
    def of(cls, links: DataFrame) -> HotLinkKeys:
        """Detect all three sets of hot keys in a single scan of two columns."""
        return cls(*HotKeys.of_each(links, ["pl_from"], ["pl_target_id"], LINK_COLUMNS))

    def without_copies(self, links: DataFrame) -> DataFrame:
        """Deduplicate only if some link has enough duplicates to justify the shuffle."""
        return links.distinct() if self.copies else links


def build_page_links(
    pagelinks: DataFrame, targets: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Convert raw links to ``(src, dst)`` page ids using a target map. Null sources are kept."""
    pages = targets.selectExpr("lt_id AS pl_target_id", "page_id AS dst").hint(
        LOOKUP_JOIN_HINT
    )
    links = pagelinks.select(LINK_COLUMNS)
    hot_keys = HotLinkKeys.of(links)
    joined = hot_keys.targets.join(
        links if keep_repeats else hot_keys.without_copies(links), pages
    )
    return joined.selectExpr("pl_from AS src", "dst")


@dataclass(frozen=True)
class LinkResolver:
    """Resolves raw links to page-to-page edges, following redirects, using two lookup tables.

    ``destinations`` is ``(pl_target_id, page_id, dst)``: the page that matches a target, and its
    destination after redirects. Resolving target redirects on the small tables means the links are
    joined twice rather than three times. ``redirects`` is ``(from_id, to_id)`` and resolves the
    source.
    """

    destinations: DataFrame
    redirects: DataFrame

    @classmethod
    def from_maps(cls, targets: DataFrame, redirects: DataFrame) -> LinkResolver:
        """Build a resolver from a target map and an arbitrary redirect map."""
        hops = redirects.withColumnRenamed("from_id", "page_id")
        resolved = targets.join(hops, "page_id", "left")
        destinations = resolved.selectExpr(
            "lt_id AS pl_target_id", "page_id", "coalesce(to_id, page_id) AS dst"
        )
        return cls(destinations, redirects)

    @classmethod
    def from_tables(
        cls,
        page: DataFrame,
        linktarget: DataFrame,
        redirect: DataFrame,
        namespace: int | None = ARTICLE_NAMESPACE,
    ) -> LinkResolver:
        """Build a resolver for links into ``namespace`` (``None``: all), following one redirect hop.

        The namespace filter applies only to the target, before its redirect is followed.
        """
        targets = link_target_map(page, linktarget, namespace)
        return cls.from_maps(targets, redirect_map(page, redirect))

    @classmethod
    def stored_for(cls, dump: Dump) -> LinkResolver:
        """Build a materialized resolver for links to articles, computing the redirect map once."""
        redirects = stored(redirect_map(dump.page, dump.redirect))
        targets = link_target_map(dump.page, dump.linktarget, ARTICLE_NAMESPACE)
        return cls(stored(cls.from_maps(targets, redirects).destinations), redirects)

    def stored(self) -> LinkResolver:
        """Return a copy with both lookup tables materialized, for reuse across batches."""
        return LinkResolver(stored(self.destinations), stored(self.redirects))

    def narrowed_to(self, links: DataFrame) -> LinkResolver:
        """Prune a materialized resolver to the keys in ``links``, so small batches shuffle less."""
        targets = stored(links.select("pl_target_id").distinct())
        sources = stored(links.selectExpr("pl_from AS from_id").distinct())
        return LinkResolver(
            self.destinations.join(targets, "pl_target_id", "semi"),
            self.redirects.join(sources, "from_id", "semi"),
        )

    def links_among(self, links: DataFrame, pages: DataFrame) -> DataFrame:
        """Return raw ``links`` whose resolved ``src`` and ``dst`` are in materialized ``pages``.

        The ids that resolve to those pages are materialized first, so Spark knows their size and,
        if they are small enough, filters the links during the scan. The same two joins resolve the
        endpoints.
        """
        target_lookup = self.destinations.join(pages.toDF("dst"), "dst", "semi").drop(
            "page_id"
        )
        hops = self.redirects.selectExpr("from_id AS pl_from", "to_id AS src")
        non_redirects = pages.toDF("pl_from").join(hops, "pl_from", "anti")
        aliases = hops.join(pages.toDF("src"), "src", "semi")
        source_lookup = non_redirects.withColumn("src", col("pl_from")).unionByName(
            aliases
        )
        hot_keys = HotLinkKeys.of(links)
        outgoing = hot_keys.sources.join(links, stored(source_lookup))
        return hot_keys.targets.join(
            hot_keys.without_copies(outgoing), stored(target_lookup)
        )

    def move_ends(self, links: DataFrame, keep_repeats: bool = False) -> DataFrame:
        """Add resolved ``src`` and ``dst``, and the pre-redirect target ``page_id``, to raw links.

        Links to missing pages and links with a null endpoint are dropped. The links are eagerly
        sampled once so that hot sources and targets can be salted. Nothing is materialized.
        """
        hot_keys = HotLinkKeys.of(links)
        links = links.filter("pl_from IS NOT NULL")
        links = links if keep_repeats else hot_keys.without_copies(links)
        with_destinations = hot_keys.targets.join(
            links, self.destinations.hint(LOOKUP_JOIN_HINT)
        )
        hops = self.redirects.selectExpr("from_id AS pl_from", "to_id AS src")
        resolved = hot_keys.sources.join(with_destinations, hops, "left")
        return resolved.withColumn("src", coalesce("src", "pl_from"))

    def resolve(self, links: DataFrame, *keep: str) -> DataFrame:
        """Resolve links to ``(src, dst, *keep)``, dropping self-loops. Duplicates may remain."""
        resolved = self.move_ends(links.select(*LINK_COLUMNS, *keep))
        return resolved.select("src", "dst", *keep).filter("src <> dst")

    def mutual_links(self, links: DataFrame) -> DataFrame:
        """Return ``(page_a, page_b)``, smaller id first, for pages linked in both directions."""
        return reciprocal_pairs(self.resolve(links)).toDF(*PAIR_COLUMNS)


def resolve_links(dump: Dump, namespace: int | None = ARTICLE_NAMESPACE) -> DataFrame:
    """Return links ``(src, dst)`` after one redirect hop per endpoint. Duplicates may remain."""
    resolver = LinkResolver.from_tables(
        dump.page, dump.linktarget, dump.redirect, namespace
    )
    return resolver.resolve(dump.pagelinks)


def resolved_edges(dump: Dump, namespace: int | None = ARTICLE_NAMESPACE) -> DataFrame:
    """Return the directed link graph ``(src, dst)`` without nulls, self-loops or duplicates."""
    return resolve_links(dump, namespace).distinct()


def mutual_links(dump: Dump, namespace: int | None = ARTICLE_NAMESPACE) -> DataFrame:
    """Return ``(page_a, page_b)``, smaller id first, for all pages that link to each other."""
    return reciprocal_pairs(resolve_links(dump, namespace)).toDF(*PAIR_COLUMNS)


def pair_edges(pairs: DataFrame) -> DataFrame:
    """Convert mutual links to an edge list ``(src, dst)`` with one edge per pair."""
    return as_edges(pairs, *PAIR_COLUMNS)

"""Reports on the resolution outcomes of a dump's raw links, and on missing target pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit, when

from linkweave.functions.titles import normalize_title
from linkweave.operators.links import (
    ARTICLE_NAMESPACE,
    LINK_COLUMNS,
    LOOKUP_JOIN_HINT,
    NAME_COLUMNS,
    HotLinkKeys,
    LinkResolver,
    link_target_map,
    page_names,
    redirect_map,
    target_names,
)
from linkweave.operators.ranking import rank_by_count
from linkweave.operators.skew import HotKeys
from linkweave.operators.tallies import sum_by_category
from linkweave.sources.scratch import stored, stores_result
from linkweave.sources.tables import Dump

# Possible outcomes of resolving a raw link, in order of precedence.
LINK_OUTCOMES = (
    "null_end",
    "unknown_target",
    "missing_page",
    "other_namespace",
    "self_loop",
    "mutual",
    "one_way",
)


def flag_existing_targets(page: DataFrame, linktarget: DataFrame) -> DataFrame:
    """Return ``(namespace, title, pl_target_id, has_page)`` for every link target."""
    targets = target_names(linktarget).withColumnRenamed("lt_id", "pl_target_id")
    pages = (
        page_names(page)
        .select(NAME_COLUMNS)
        .distinct()
        .withColumn("has_page", lit(True))
    )
    return (
        HotKeys.of(targets, *NAME_COLUMNS)
        .join(targets, pages, "left")
        .fillna({"has_page": False})
    )


def missing_targets(page: DataFrame, linktarget: DataFrame) -> DataFrame:
    """Return ``(namespace, title, pl_target_id)`` for non-null targets with no matching page."""
    return (
        flag_existing_targets(page, linktarget)
        .filter("NOT has_page")
        .drop("has_page")
        .dropna()
    )


@stores_result
def wanted_pages(
    page: DataFrame, linktarget: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Return ``(lt_namespace, lt_title, n_sources, place)`` for each linked but missing page."""
    missing = missing_targets(page, linktarget).hint(LOOKUP_JOIN_HINT)
    hot_keys = HotLinkKeys.of(pagelinks)
    source_counts = (
        hot_keys.targets.join(
            hot_keys.without_copies(pagelinks.select(LINK_COLUMNS).dropna()), missing
        )
        .groupBy(col("namespace").alias("lt_namespace"), col("title").alias("lt_title"))
        .agg(count_distinct("pl_from").alias("n_sources"))
    )
    return rank_by_count(stored(source_counts), "lt_namespace", "n_sources")


def missing_title_matches(page: DataFrame, linktarget: DataFrame) -> DataFrame:
    """Match missing targets to pages whose titles differ only in case or spacing.

    Returns ``(lt_id, page_id, lt_title, page_title)``.
    """

    def normalize(df: DataFrame, alias: str) -> DataFrame:
        return df.withColumn("folded", normalize_title("title")).withColumnRenamed(
            "title", alias
        )

    missing = normalize(missing_targets(page, linktarget), "lt_title")
    matches = missing.join(
        normalize(page_names(page), "page_title"), ["namespace", "folded"]
    )
    return matches.selectExpr(
        "pl_target_id AS lt_id", "page_id", "lt_title", "page_title"
    )


def namespace_link_matrix(
    page: DataFrame, linktarget: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Aggregate distinct links to ``(from_namespace, to_namespace, n_links, n_sources, n_missing)``.

    Links are pre-aggregated by source before the join to the source page, which keeps that join
    small and free of hot keys.
    """
    targets = (
        flag_existing_targets(page, linktarget)
        .drop("title")
        .dropna()
        .hint(LOOKUP_JOIN_HINT)
    )
    sources = page.selectExpr(
        "page_id AS pl_from", "page_namespace AS from_namespace"
    ).dropna()
    links = pagelinks.select(LINK_COLUMNS).dropna().distinct()
    counts_by_source = (
        HotKeys.of(pagelinks, "pl_target_id")
        .join(links, targets)
        .groupBy("pl_from", col("namespace").alias("to_namespace"))
        .agg(count("*").alias("n_links"), expr("count_if(NOT has_page) AS n_missing"))
    )
    return (
        counts_by_source.join(sources, "pl_from")
        .groupBy("from_namespace", "to_namespace")
        .agg(
            F.sum("n_links").alias("n_links"),
            count("*").alias("n_sources"),
            F.sum("n_missing").alias("n_missing"),
        )
    )


def _count_dropped_links(dump: Dump) -> DataFrame:
    """Count links that do not resolve to an article, as one ``(fate, n_links)`` row per target."""
    target_id = expr("if(pl_from IS NULL, NULL, pl_target_id) AS pl_target_id")
    drop_reason = (
        when(col("pl_target_id").isNull(), "null_end")
        .when(col("has_page").isNull(), "unknown_target")
        .when(~col("has_page"), "missing_page")
        .when(col("namespace") != ARTICLE_NAMESPACE, "other_namespace")
    )
    return (
        dump.pagelinks.groupBy(target_id)
        .agg(count("*").alias("n_links"))
        .join(flag_existing_targets(dump.page, dump.linktarget), "pl_target_id", "left")
        .select(drop_reason.alias("fate"), "n_links")
        .filter("fate IS NOT NULL")
    )


def _flag_ambiguous_links(links: DataFrame, resolver: LinkResolver) -> DataFrame:
    """Add ``forks``: whether the materialized ``resolver`` maps an endpoint to multiple pages."""
    hot_keys = HotLinkKeys.of(links)
    for join_key, endpoint_hot_keys, lookup in (
        (
            "pl_from",
            hot_keys.sources,
            resolver.redirects.withColumnRenamed("from_id", "pl_from"),
        ),
        ("pl_target_id", hot_keys.targets, resolver.destinations),
    ):
        flags = lookup.groupBy(join_key).agg(expr(f"count(*) > 1 AS {join_key}_forks"))
        links = endpoint_hot_keys.join(
            links, stored(flags.filter(f"{join_key}_forks")), "left"
        )
    return links.selectExpr(
        *LINK_COLUMNS, "coalesce(pl_from_forks, pl_target_id_forks, false) AS forks"
    )


@stores_result
def link_fates(dump: Dump) -> DataFrame:
    """Return ``(fate, n_links)`` for each of :data:`LINK_OUTCOMES`.

    The counts sum to the number of raw link rows. A link that resolves to a single edge is counted
    in the same aggregation that detects the reverse edge. Only ambiguous links, which resolve to
    multiple edges, need a further join.
    """
    resolver = LinkResolver.from_tables(
        dump.page, dump.linktarget, dump.redirect
    ).stored()
    links = _flag_ambiguous_links(
        dump.pagelinks.select(LINK_COLUMNS).dropna(), resolver
    )
    pair_exprs = [
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "src < dst AS is_upward",
    ]
    unambiguous = resolver.move_ends(
        links.filter("NOT forks").select(LINK_COLUMNS), keep_repeats=True
    )
    ambiguous = stored(
        links.filter("forks").groupBy(*LINK_COLUMNS).agg(count("*").alias("n_links"))
    )
    ambiguous_edges = stored(
        resolver.narrowed_to(ambiguous)
        .move_ends(ambiguous)
        .selectExpr("*", *pair_exprs)
    )
    pair_counts = stored(
        unambiguous.selectExpr(*pair_exprs, "1 AS n_links")
        .union(ambiguous_edges.selectExpr(*pair_exprs, "0"))
        .groupBy("low", "high")
        .agg(expr("min(is_upward) <> max(is_upward)"), F.sum("n_links"))
        .toDF("low", "high", "is_mutual", "n_links")
    )
    is_edge = expr("low < high")
    ambiguous_counts = (
        HotKeys.of(ambiguous_edges, "low", "high")
        .join(ambiguous_edges, pair_counts.filter("is_mutual").drop("n_links"), "left")
        .groupBy(*LINK_COLUMNS, "n_links")
        .agg(bool_or("is_mutual").alias("is_mutual"), bool_or(is_edge).alias("is_edge"))
    )
    outcome = "CASE WHEN is_mutual THEN 'mutual' WHEN is_edge THEN 'one_way' ELSE 'self_loop' END"
    outcome_counts = _count_dropped_links(dump)
    for resolved in (pair_counts.withColumn("is_edge", is_edge), ambiguous_counts):
        outcome_counts = outcome_counts.union(resolved.selectExpr(outcome, "n_links"))
    return sum_by_category(outcome_counts, "fate", LINK_OUTCOMES, "n_links")


def redirect_effect(dump: Dump) -> DataFrame:
    """Report whether each pair is mutual with redirect resolution, without it, or both.

    Returns ``(page_a, page_b, found)``. Each link yields a direct and a resolved edge, and one
    aggregation finds the mutual pairs of both kinds. If no redirect applies to a link, its two
    edges are combined before the shuffle.
    """
    targets = link_target_map(dump.page, dump.linktarget, ARTICLE_NAMESPACE)
    resolver = LinkResolver.from_maps(targets, redirect_map(dump.page, dump.redirect))
    edges = resolver.move_ends(dump.pagelinks.select(LINK_COLUMNS)).selectExpr(
        "stack(2, src, dst, false, pl_from, page_id, true) AS (src, dst, is_direct)"
    )

    def build_mutual_expr(edge_filter: str) -> str:
        return f"bool_or({edge_filter} AND src < dst) AND bool_or({edge_filter} AND src > dst)"

    pairs = (
        edges.filter("src <> dst")
        .groupBy(
            expr("least(src, dst) AS page_a"), expr("greatest(src, dst) AS page_b")
        )
        .agg(
            expr(build_mutual_expr("NOT is_direct")),
            expr(build_mutual_expr("is_direct")),
        )
        .toDF("page_a", "page_b", "resolved", "direct")
        .filter("resolved OR direct")
    )
    found_expr = (
        "if(resolved, if(direct, 'both', 'resolved_only'), 'direct_only') AS found"
    )
    return stored(pairs).selectExpr("page_a", "page_b", found_expr)

"""Resolve redirect chains and audit redirects for errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from linkweave.operators.links import link_target_map, build_page_links, redirect_map
from linkweave.operators.skew import HotKeys, skew_join
from linkweave.sources.scratch import ScratchTable, store, stored
from linkweave.sources.tables import Dump

# Hop counts in a cycle double on every iteration, so cap them at the maximum INT value.
_MAX_HOPS = 2**31 - 1


def _initialize_chains(hops: DataFrame) -> DataFrame:
    """Convert each hop to a chain ``(from_id, from_forks, to_id, to_exits, hops, is_new)``.

    ``to_exits`` is the out-degree of ``to_id``; zero means the chain has reached a terminal page.
    """
    out_degrees = hops.groupBy("from_id").agg(count("*").alias("n"))
    forks = out_degrees.filter("n > 1").select("from_id", lit(True).alias("from_forks"))
    chains = skew_join(hops, out_degrees.toDF("to_id", "to_exits"), "to_id", "left")
    return (
        HotKeys.of(hops, "from_id")
        .join(chains, forks, "left")
        .fillna({"to_exits": 0, "from_forks": False})
        .withColumns({"hops": lit(1).cast("long"), "is_new": lit(True)})
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend every unfinished chain by one pointer-jumping step.

    A chain at a page with one outgoing hop jumps to that page's current target. A chain at a fork
    (a page with multiple outgoing hops) stays there and copies only the terminal pages found from
    that fork, so forks cannot multiply the number of unfinished rows.
    """
    unfinished = chains.filter("to_exits > 0").selectExpr(
        "from_id", "from_forks", "to_id AS via", "hops AS hops_so_far"
    )
    successors = chains.filter("to_exits = 0 OR NOT from_forks").selectExpr(
        "from_id AS via", "to_id", "to_exits", "hops"
    )
    extended = skew_join(unfinished, successors, "via").withColumns(
        {"hops": expr(f"least(hops_so_far + hops, {_MAX_HOPS})"), "is_new": lit(True)}
    )
    retained = chains.filter("to_exits <> 1").withColumn("is_new", lit(False))
    return retained.unionByName(extended.select(retained.columns))


def _store_shortest_chains(chains: DataFrame, nearest_only: bool) -> ScratchTable:
    """Materialize the shortest chain for each source and target.

    With ``nearest_only``, finished chains are deduplicated to the shortest one per source.
    """
    dedup_key = expr("if(to_exits = 0, NULL, to_id)") if nearest_only else col("to_id")
    return store(
        chains.groupBy("from_id", "from_forks", dedup_key.alias("rivals"))
        .agg(F.min(struct("hops", "to_id", "is_new", "to_exits")).alias("best"))
        .select("from_id", "from_forks", "best.*"),
        n_unfinished=expr("count_if(to_exits > 0)"),
        n_found=expr("count_if(to_exits = 0 AND is_new)"),
    )


def find_chain_ends(hops: DataFrame, nearest_only: bool = False) -> DataFrame:
    """Return ``(from_id, to_id, hops)`` for each terminal page reachable from each redirect.

    ``hops`` is a materialized redirect map. A terminal page has no outgoing hop; redirects that
    only lead into cycles produce no rows. With ``nearest_only``, each redirect keeps its nearest
    terminal page, with ties broken by smallest id. Each iteration doubles the distance covered, and
    once an iteration finds no new or shorter path to a terminal page, no later one can.
    """
    table = _store_shortest_chains(_initialize_chains(hops), nearest_only)
    while table.metrics["n_unfinished"] and table.metrics["n_found"]:
        previous = table
        table = _store_shortest_chains(_extend_chains(previous.rows), nearest_only)
        previous.release()
    return table.rows.filter("to_exits = 0").selectExpr(
        "from_id", "to_id", "int(hops) AS hops"
    )


def resolve_final_targets(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Return ``(rd_from, status, final_id, hops)`` per redirect: resolved, broken or in a loop."""
    hops = stored(redirect_map(page, redirect))
    sources = redirect.selectExpr("rd_from", "false AS has_hop").unionByName(
        hops.selectExpr("from_id AS rd_from", "true AS has_hop")
    )
    final_targets = find_chain_ends(hops, nearest_only=True).toDF(
        "rd_from", "final_id", "hops"
    )
    status = (
        when(col("final_id").isNotNull(), "resolved")
        .when(col("has_hop"), "loop")
        .otherwise("broken")
    )
    return (
        sources.groupBy("rd_from")
        .agg(bool_or("has_hop").alias("has_hop"))
        .join(final_targets, "rd_from", "left")
        .select("rd_from", status.alias("status"), "final_id", "hops")
    )


def audit_redirects(dump: Dump) -> DataFrame:
    """Report each redirect's first failed check and the number of pages linking to it.

    Returns ``(rd_from, status, to_id, n_linking)``.
    """
    sources = dump.redirect.select("rd_from").distinct()
    namespaces = dump.page.select("page_id", "page_namespace")
    source_pages = namespaces.toDF("rd_from", "from_namespace").withColumn(
        "is_known", lit(True)
    )
    destinations = (
        redirect_map(dump.page, dump.redirect)
        .groupBy(col("from_id").alias("rd_from"))
        .agg(
            count("*").alias("n_hops"),
            expr("if(count(*) = 1, min(to_id), NULL) AS to_id"),
        )
    )
    link_targets = link_target_map(dump.page, dump.linktarget).join(
        sources.toDF("page_id"), "page_id", "semi"
    )
    inbound_counts = (
        build_page_links(dump.pagelinks, link_targets, keep_repeats=False)
        .groupBy(col("dst").alias("rd_from"))
        .agg(count_distinct("src").alias("n_linking"))
    )
    redirects = stored(
        sources.join(source_pages, "rd_from", "left")
        .join(destinations, "rd_from", "left")
        .join(inbound_counts, "rd_from", "left")
    )
    destination_pages = namespaces.toDF("to_id", "to_namespace").join(
        sources.selectExpr("rd_from AS to_id", "true AS redirects_again"),
        "to_id",
        "left",
    )
    status = (
        when(col("is_known").isNull(), "unknown_source")
        .when(col("n_hops").isNull(), "broken")
        .when(col("n_hops") > 1, "ambiguous")
        .when(col("to_id") == col("rd_from"), "self")
        .when(col("redirects_again"), "double")
        .when(col("from_namespace") == col("to_namespace"), "ok")
        .otherwise("cross_namespace")
    )
    return (
        skew_join(redirects, destination_pages, "to_id", "left")
        .select("rd_from", status.alias("status"), "to_id", "n_linking")
        .fillna({"n_linking": 0})
    )

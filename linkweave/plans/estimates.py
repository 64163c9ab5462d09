"""Fast estimates of a dump's size, skew and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from linkweave.operators import sketches
from linkweave.plans._inputs import read_links, read_pairs
from linkweave.sources.scratch import stored
from linkweave.sources.tables import read_table, read_tables


def approx_link_totals(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct source, target and link counts per namespace, to size a run.

    Returns ``(namespace, n_rows, n_sources, n_targets, n_links)``, with a row ``all`` for the whole
    table and ``unknown`` for a null namespace. Estimates are typically within 1%.
    """
    return sketches.estimate_link_totals(read_table(spark, root, "wiki_pagelinks"))


def approx_hot_targets(spark: SparkSession, root: str) -> DataFrame:
    """Find the hot link targets, each accounting for more than 0.1% of all raw links.

    Returns ``(pl_target_id, lt_title, lt_namespace, n_links)``, with an estimated count.
    """
    pagelinks, linktarget = read_tables(
        spark, root, "wiki_pagelinks", "wiki_linktarget"
    )
    hot_targets = stored(sketches.find_hot_targets(pagelinks))
    targets = linktarget.withColumnRenamed("lt_id", "pl_target_id")
    # The sketch reports 2,000 targets at most, so they can be broadcast.
    target_names = targets.join(broadcast(hot_targets), "pl_target_id", "semi")
    return target_names.join(hot_targets, "pl_target_id", "right")


def approx_degree_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate percentiles of page in-degree, out-degree and mutual degree.

    Returns ``(kind, percentile, degree)`` over the pages with at least one link of that kind.
    """
    return sketches.estimate_degree_percentiles(read_links(spark, root))


def approx_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimate how many pages are reachable from each page within one to four mutual-link hops.

    Returns ``(vertex, hops, n_reached)``, counting the page itself.
    """
    return sketches.estimate_reach(read_pairs(spark, root))

"""Queries that build results from the dump and then apply the ``link_changes`` change feed.

A change is valid if its type is exactly ``add`` or ``remove`` and both endpoints are non-null. A
link's latest valid change, by ``event_time`` and then ``change_id``, determines whether it exists.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkweave.jobs import archive, refresh
from linkweave.jobs.components import COMPONENTS, write_mutual_links
from linkweave.jobs.link_table import merge_change_feed
from linkweave.operators import component_stats
from linkweave.operators.components import connected_components
from linkweave.operators.history import with_daily_sizes
from linkweave.operators.links import LinkResolver, pair_edges
from linkweave.sources.snapshots import DEFAULT_FOLDER
from linkweave.sources.tables import read_dump, read_table, read_tables
from linkweave.sources.workspace import Workspace


def pagelinks_merge(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Write the dump's links, then merge the change feed into them in batches.

    Returns ``(pl_from, pl_target_id, pl_from_namespace, changed_at)`` for the links that exist
    after the merge.
    """
    pagelinks, changes = read_tables(spark, root, "wiki_pagelinks", "link_changes")
    return merge_change_feed(pagelinks, changes, Workspace(spark, workspace))


def mutual_links_refresh(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Write the dump's mutual links, then refresh them from the change feed.

    Returns ``(page_a, page_b, status)`` for ``gained`` and ``lost`` pairs. Removing a link does not
    remove the pair if another link resolves to the same edge.
    """
    dump = read_dump(spark, root)
    changes = read_table(spark, root, "link_changes")
    target = Workspace(spark, workspace)
    write_mutual_links(dump, target)
    return refresh.refresh_mutual_links(dump, changes, target)


def components_refresh(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Write the dump's components, then apply the change feed, handling merges and splits.

    Returns ``(vertex, old_component, new_component)``. A label is null if the page is not in any
    pair at that time.
    """
    dump = read_dump(spark, root)
    changes = read_table(spark, root, "link_changes")
    target = Workspace(spark, workspace)
    resolver = LinkResolver.stored_for(dump)
    pairs = write_mutual_links(dump, target, resolver)
    target.write(connected_components(pair_edges(pairs)), COMPONENTS)
    return refresh.refresh_components(dump, changes, target, resolver)


def component_lineage(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Identify components split or merged by the change feed, based on membership overlap.

    Returns ``(old_component, new_component, n_shared, is_split, is_merge, same_members)``.
    """
    return component_stats.component_lineage(components_refresh(spark, root, workspace))


def mutual_link_history(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Write the validity intervals of every mutual link.

    Overwrites the ``mutual_link_history`` dataset and returns its rows ``(page_a, page_b,
    period_no, valid_from, valid_to)``. ``valid_from`` is inclusive, and null if the interval dates
    from the dump. ``valid_to`` is exclusive, and null if the pair is still active.
    """
    dump = read_dump(spark, root)
    changes = read_table(spark, root, "link_changes")
    return archive.write_history(dump, changes, Workspace(spark, workspace))


def components_backfill_job(
    spark: SparkSession,
    root: str,
    workspace: str | None = None,
    snapshot_folder: str = DEFAULT_FOLDER,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill daily snapshots of mutual links, components and their report from the change feed.

    Returns ``(as_of_date, vertex, component, size)`` from the stored components. If ``days`` is
    given, only those dates are overwritten and returned; otherwise every date in the feed is.
    """
    dump = read_dump(spark, root)
    changes = read_table(spark, root, "link_changes")
    target = Workspace(spark, workspace)
    labels = archive.backfill_components(dump, changes, target, snapshot_folder, days)
    return with_daily_sizes(labels)

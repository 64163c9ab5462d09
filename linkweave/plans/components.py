"""Connected components of mutually linked pages: the job that writes them, and related reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from linkweave.jobs import components as job
from linkweave.operators import component_stats as stats
from linkweave.operators import links, paths
from linkweave.operators.bridges import bridges
from linkweave.operators.components import connected_components
from linkweave.operators.edges import flag_mutual
from linkweave.operators.propagation import propagate_labels
from linkweave.operators.skew import skew_join
from linkweave.plans._inputs import (
    add_page_attributes,
    build_mutual_pairs,
    read_components,
    read_links,
    read_pairs,
)
from linkweave.sources.scratch import stored
from linkweave.sources.snapshots import DEFAULT_FOLDER, Snapshots
from linkweave.sources.tables import read_dump
from linkweave.sources.workspace import Workspace


def link_components_job(
    spark: SparkSession,
    root: str,
    workspace: str | None = None,
    snapshot_folder: str = DEFAULT_FOLDER,
) -> DataFrame:
    """Run the job end to end: read the dump and write the pairs, the components and a report.

    Returns ``(vertex, component, size)`` from the stored components. Unpaired pages are excluded.
    """
    dump = read_dump(spark, root)
    ws = Workspace(spark, workspace)
    report = job.run_link_components(dump, ws, snapshot_folder=snapshot_folder)
    return stats.with_group_sizes(report.labels)


def components_restart(
    spark: SparkSession, root: str, workspace: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Stop and resume the job, to show how much progress a restart preserves.

    The first run stops after ``stop_after`` rounds. The second is given only the workspace and
    resumes from its latest snapshot. Returns ``(vertex, resumed_label, component)``: the label in
    that snapshot and the final label.
    """
    initial_ws = Workspace(spark, workspace)
    job.write_mutual_links(read_dump(spark, root), initial_ws)
    initial_run = job.label_stored_pairs(initial_ws, max_rounds=stop_after)

    resumed_ws = Workspace(spark, initial_ws.root.uri)
    report = job.finish_link_components(resumed_ws)
    # Fall back to the first run's final labels if it converged before writing any snapshot.
    resumed = initial_run.labels
    if report.resumed_after:
        resumed = Snapshots(resumed_ws).read(report.resumed_after)
    return resumed.selectExpr("vertex", "component AS resumed_label").join(
        report.labels, "vertex"
    )


def component_snapshots(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Snapshot the labels after every third round, and read this run's snapshots back.

    Returns ``(round_no, vertex, component)``: the minimum id within ``round_no`` hops.
    """
    ws = Workspace(spark, workspace)
    job.write_mutual_links(read_dump(spark, root), ws)
    job.label_stored_pairs(ws)
    return Snapshots(ws).read_all()


def convergence_log(spark: SparkSession, root: str) -> DataFrame:
    """Count label changes per round, as an indication of component depth.

    Returns ``(round_no, n_changed)``, up to and including the first round with no changes.
    """
    counts = lit(list(propagate_labels(read_pairs(spark, root)).changes.values()))
    rounds = spark.range(1).select(posexplode(counts))
    return rounds.selectExpr("pos + 1 AS round_no", "bigint(col) AS n_changed")


def component_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every paired page with its component, without persisting a workspace.

    Returns ``(vertex, component)``.
    """
    return read_components(spark, root)


def labels_preview(spark: SparkSession, root: str) -> DataFrame:
    """Preview the component labels of the 20 paired pages with the smallest ids.

    Returns ``(vertex, component)``.
    """
    return stats.preview_labels(read_components(spark, root))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """List every component with its page count, largest first.

    Returns ``(component, size)``.
    """
    return stats.component_sizes(read_components(spark, root))


def top_components(spark: SparkSession, root: str) -> DataFrame:
    """Rank the 20 largest components.

    Returns ``(place, component, size)``. Ties are broken by ascending label.
    """
    return stats.top_components(read_components(spark, root))


def component_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count the components and the pages in them.

    Returns one row ``(n_components, n_vertices)``.
    """
    return stats.component_summary(read_components(spark, root))


def component_members(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate the pages of each component into one array.

    Returns ``(component, size, members)``, with the members in ascending order.
    """
    return stats.component_members(read_components(spark, root))


def component_member_chunks(spark: SparkSession, root: str) -> DataFrame:
    """List the pages of each component in chunks of 10,000, to scale to any component size.

    Returns ``(component, chunk_no, members)``, in ascending order across the chunks.
    """
    return stats.member_chunks(read_components(spark, root))


def component_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Compute the distribution of component sizes.

    Returns ``(size, n_components, vertex_share, cumulative_share)``; shares are fractions of all
    paired pages.
    """
    return stats.size_distribution(read_components(spark, root))


def components_with_singletons(spark: SparkSession, root: str) -> DataFrame:
    """Assign every article to a component, treating unpaired articles as singletons.

    Returns ``(vertex, component, size)``, including paired pages that are not articles.
    """
    dump = read_dump(spark, root)
    articles = links.filter_articles(dump.page, dump.redirect).selectExpr(
        "page_id AS vertex"
    )
    return stats.with_singletons(
        connected_components(build_mutual_pairs(dump)), articles
    )


def component_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile each component by its size, density and highest-degree page.

    Returns ``(component, size, n_pairs, density, hub_id, hub_title)``.
    """
    dump = read_dump(spark, root)
    pairs = stored(build_mutual_pairs(dump))
    profiles = stats.component_profiles(pairs, connected_components(pairs))
    titles = dump.page.selectExpr("page_id AS hub_id", "page_title AS hub_title")
    return profiles.join(titles, "hub_id", "left").select(
        *profiles.columns, "hub_title"
    )


def component_links(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate the one-way links between components into a component-level graph.

    Returns ``(from_component, to_component, n_edges, n_sources)``.
    """
    edges = stored(flag_mutual(read_links(spark, root)))
    labels = connected_components(edges.filter("is_mutual AND src < dst"))
    return stats.component_links(
        edges.filter("NOT is_mutual").drop("is_mutual"), labels
    )


def largest_component_export(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Export the mutual links of the largest component with their page titles.

    Overwrites the dataset ``largest_component`` and returns its rows ``(page_a, page_b, title_a,
    title_b, component)``.
    """
    dump = read_dump(spark, root)
    pairs = stored(build_mutual_pairs(dump))
    members = stats.largest_component(connected_components(pairs))
    component_pairs = stored(
        skew_join(pairs, members.withColumnRenamed("vertex", "src"), "src")
    )
    pairs_with_titles = add_page_attributes(component_pairs, dump.page, "title")
    return Workspace(spark, workspace).write(pairs_with_titles, "largest_component")


def weak_components(spark: SparkSession, root: str) -> DataFrame:
    """Label the weakly connected components of the full link graph, including one-way links.

    Returns ``(vertex, component, size)``.
    """
    return stats.with_group_sizes(connected_components(read_links(spark, root)))


def component_paths(spark: SparkSession, root: str) -> DataFrame:
    """Find a shortest path of mutual links from each page to its component's root (minimum id).

    Returns ``(vertex, component, depth, parent)``. The parent is the smallest-id neighbour that is
    one hop closer to the root.
    """
    return paths.find_component_paths(read_pairs(spark, root))


def bridge_links(spark: SparkSession, root: str) -> DataFrame:
    """Find bridges: mutual links whose removal would split a component.

    Returns ``(page_a, page_b, component, n_cut_off)``, with the size of the smaller side.
    """
    return bridges(read_pairs(spark, root)).toDF(
        *links.PAIR_COLUMNS, "component", "n_cut_off"
    )

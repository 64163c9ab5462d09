"""Queries over a user-supplied graph in ``edge_list``. Rows with a null endpoint are ignored."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from linkweave.jobs.components import write_edge_components
from linkweave.operators import edges, propagation
from linkweave.sources.snapshots import DEFAULT_FOLDER, DEFAULT_INTERVAL
from linkweave.sources.tables import read_table
from linkweave.sources.workspace import Workspace


def _read_edge_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_list")


def reciprocal_edges(spark: SparkSession, root: str) -> DataFrame:
    """Keep the edges whose reverse edge also exists.

    Returns distinct rows ``(src, dst)`` in both directions, without self-loops.
    """
    return edges.reciprocal_edges(_read_edge_list(spark, root))


def undirected_edges(spark: SparkSession, root: str) -> DataFrame:
    """Symmetrize and deduplicate the edge list.

    Returns ``(src, dst)``. A self-loop is kept once.
    """
    return edges.undirected_edges(_read_edge_list(spark, root))


def seed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Initialize label propagation by labelling every vertex with its own id.

    Returns ``(vertex, component)``.
    """
    return propagation.initialize_labels(_read_edge_list(spark, root))


def label_propagation_step(spark: SparkSession, root: str) -> DataFrame:
    """Run one round of minimum-label propagation from the initial labels.

    Returns ``(vertex, component, changed)``: the minimum id among a vertex and its neighbours.
    """
    return propagation.run_first_round(_read_edge_list(spark, root))


def label_changes(spark: SparkSession, root: str) -> DataFrame:
    """List the labels changed by the first round of label propagation.

    Returns ``(vertex, old_component, new_component)``.
    """
    edge_list = _read_edge_list(spark, root)
    return propagation.diff_labels(
        propagation.initialize_labels(edge_list), propagation.run_first_round(edge_list)
    )


def components_round_cap(
    spark: SparkSession, root: str, max_rounds: int = 5, workspace: str | None = None
) -> DataFrame:
    """Run label propagation up to a round limit, and flag labels that changed in the last round.

    Returns ``(vertex, component, changed_last_round)``: the minimum id within ``max_rounds``
    hops. The log and ``labelling.json`` in the workspace record whether the run converged or
    stopped at the limit.
    """
    run = propagation.propagate_labels(_read_edge_list(spark, root), max_rounds)
    metrics = {
        "converged": run.converged,
        "outcome": run.outcome,
        "changes": run.changes,
    }
    Workspace(spark, workspace).location("labelling.json").write_note(
        json.dumps(metrics, indent=2)
    )
    return run.labels.withColumnRenamed("changed", "changed_last_round")


def edge_list_components_job(
    spark: SparkSession,
    root: str,
    workspace: str | None = None,
    snapshot_folder: str = DEFAULT_FOLDER,
    snapshot_interval: int = DEFAULT_INTERVAL,
    max_rounds: int = propagation.DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Label and write the edge list's connected components, handling degree skew and long paths.

    Overwrites the dataset ``components`` and returns its final labels ``(vertex, component)``.
    """
    return write_edge_components(
        _read_edge_list(spark, root),
        Workspace(spark, workspace),
        snapshot_folder,
        snapshot_interval,
        max_rounds,
    )

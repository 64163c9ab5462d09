"""The main job: compute mutual links, connected components and a report from a dump.

Writes ``mutual_links``, the ``checkpoint/iteration_<n>`` snapshots, ``components``,
``inputs.json`` and ``report.json`` to the workspace. Progress and the report are also logged.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit

from linkweave.operators.component_stats import (
    component_summary,
    preview_labels,
    top_components,
)
from linkweave.operators.components import complete_labels, connected_components
from linkweave.operators.links import LinkResolver, mutual_links, pair_edges
from linkweave.operators.propagation import (
    DEFAULT_MAX_ROUNDS,
    PropagationResult,
    propagate_labels,
)
from linkweave.sources import schemas
from linkweave.sources.snapshots import DEFAULT_FOLDER, DEFAULT_INTERVAL, Snapshots
from linkweave.sources.tables import Dump
from linkweave.sources.workspace import Workspace

MUTUAL_LINKS = "mutual_links"
COMPONENTS = "components"
INPUTS = "inputs.json"
REPORT = "report.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ComponentReport:
    """A run's stored outputs, convergence details and summary statistics."""

    pairs: DataFrame
    labels: DataFrame
    resumed_after: int
    changes: dict[int, int]
    outcome: str
    n_components: int
    n_vertices: int
    largest: list[Row]
    sample: list[Row]

    def to_json(self) -> str:
        """Serialize the report's statistics as JSON."""
        stats = {
            "outcome": self.outcome,
            "resumed_after": self.resumed_after,
            "changes": self.changes,
            "n_components": self.n_components,
            "n_vertices": self.n_vertices,
            "largest": [row.asDict() for row in self.largest],
            "sample": [row.asDict() for row in self.sample],
        }
        return json.dumps(stats, indent=2)

    def __str__(self) -> str:
        return "\n".join(
            [
                f"{self.n_components} components of {self.n_vertices} pages; {self.outcome}",
                "largest components:",
                *(
                    f"{row.place:>4}. {row.component}: {row.size} pages"
                    for row in self.largest
                ),
                "first labels:",
                *(f"      {row.vertex} is in {row.component}" for row in self.sample),
            ]
        )


def report_inputs(dump: Dump, workspace: Workspace) -> None:
    """Log the row count and schema of each table, and record them in ``inputs.json``."""
    tables = dump.tables()
    counts = (table.agg(lit(name), count("*")) for name, table in tables.items())
    inputs = {}
    for name, n_rows in reduce(DataFrame.union, counts).collect():
        inputs[name] = {"n_rows": n_rows, "schema": dict(tables[name].dtypes)}
        log.info(
            "%s has %d rows of %s", name, n_rows, tables[name].schema.simpleString()
        )
    workspace.location(INPUTS).write_note(json.dumps(inputs, indent=2))


def write_mutual_links(
    dump: Dump, workspace: Workspace, resolver: LinkResolver | None = None
) -> DataFrame:
    """Overwrite ``mutual_links`` with the pairs from ``dump`` and invalidate existing snapshots."""
    pairs = resolver.mutual_links(dump.pagelinks) if resolver else mutual_links(dump)
    Snapshots(workspace).begin_run()
    return workspace.write(pairs, MUTUAL_LINKS)


def label_stored_pairs(
    workspace: Workspace,
    snapshot_interval: int = DEFAULT_INTERVAL,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    snapshot_folder: str = DEFAULT_FOLDER,
) -> PropagationResult:
    """Propagate labels over the stored pairs, resuming from the latest complete snapshot if any."""
    snapshots = Snapshots(workspace, snapshot_folder, snapshot_interval)
    resume_after = max(
        (iteration for iteration in snapshots.saved() if iteration < max_rounds),
        default=0,
    )
    edges = pair_edges(workspace.read(MUTUAL_LINKS, schemas.MUTUAL_LINKS))
    return propagate_labels(edges, max_rounds, snapshots, resume_after)


def finish_link_components(
    workspace: Workspace,
    snapshot_interval: int = DEFAULT_INTERVAL,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    snapshot_folder: str = DEFAULT_FOLDER,
) -> ComponentReport:
    """Label the stored pairs, overwrite ``components`` and write the report.

    Also used to resume an interrupted run. The stored components are always final: if label
    propagation does not converge within ``max_rounds``, graph contraction completes the labels.
    """
    propagation = label_stored_pairs(
        workspace, snapshot_interval, max_rounds, snapshot_folder
    )
    pairs = workspace.read(MUTUAL_LINKS, schemas.MUTUAL_LINKS)
    final_labels = (
        propagation.labels
        if propagation.converged
        else complete_labels(propagation.labels, pair_edges(pairs))
    )
    labels = workspace.write(final_labels.select("vertex", "component"), COMPONENTS)
    report = ComponentReport(
        pairs=pairs,
        labels=labels,
        resumed_after=min(propagation.changes) - 1,
        changes=propagation.changes,
        outcome=(
            propagation.outcome
            if propagation.converged
            else f"{propagation.outcome}; completed by contraction"
        ),
        **component_summary(labels).first().asDict(),
        largest=top_components(labels).collect(),
        sample=preview_labels(labels).collect(),
    )
    workspace.location(REPORT).write_note(report.to_json())
    log.info("%s", report)
    return report


def run_link_components(
    dump: Dump,
    workspace: Workspace,
    snapshot_interval: int = DEFAULT_INTERVAL,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    snapshot_folder: str = DEFAULT_FOLDER,
) -> ComponentReport:
    """Run the job end to end, ignoring any workspace state from previous runs."""
    if snapshot_interval < 1 or max_rounds < 1:
        raise ValueError("snapshot_interval and max_rounds must be at least 1")
    report_inputs(dump, workspace)
    write_mutual_links(dump, workspace)
    return finish_link_components(
        workspace, snapshot_interval, max_rounds, snapshot_folder
    )


def write_edge_components(
    edges: DataFrame,
    workspace: Workspace,
    snapshot_folder: str = DEFAULT_FOLDER,
    snapshot_interval: int = DEFAULT_INTERVAL,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Overwrite ``components`` with the component labels of an edge list and read it back.

    If labelling does not converge within ``max_rounds``, the job fails and leaves the existing
    ``components`` unchanged.
    """
    snapshots = Snapshots(
        workspace, snapshot_folder, snapshot_interval, "edges"
    ).begin_run()
    return workspace.write(
        connected_components(edges, max_rounds, snapshots), COMPONENTS
    )

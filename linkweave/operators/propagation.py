"""Connected components by minimum-label propagation, one hop per round.

After ``n`` rounds a vertex is labelled with the smallest id within ``n`` hops. Every intermediate
state is therefore well defined, which snapshots, round limits and convergence logs rely on. The
number of rounds grows with the graph's diameter; if only the final labels matter,
:func:`linkweave.operators.components.connected_components` is faster.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from linkweave.operators.edges import (
    as_edges,
    add_reverse_edges,
    undirected_edges,
    distinct_vertices,
)
from linkweave.operators.graph import STEPS_PER_JOB, Graph, own_value
from linkweave.sources.scratch import ScratchTable
from linkweave.sources.snapshots import Snapshots

DEFAULT_MAX_ROUNDS = 1000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PropagationResult:
    """The labels ``(vertex, component, changed)`` of a run, and the change count per round."""

    labels: DataFrame
    changes: dict[int, int]

    @property
    def converged(self) -> bool:
        """Whether the labels converged within the round limit."""
        return 0 in self.changes.values()

    @property
    def outcome(self) -> str:
        """A human-readable description of why the run stopped."""
        reason = "converged" if self.converged else "stopped at the cap, not converged,"
        return f"{reason} after {max(self.changes)} rounds"


def initialize_labels(edges: DataFrame) -> DataFrame:
    """Return initial labels ``(vertex, component)``, labelling each vertex with its own id."""
    return distinct_vertices(edges).withColumn("component", col("vertex"))


def run_first_round(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component, changed)`` after the first propagation round.

    Each neighbour's label is still its id, so this needs a single aggregation and no join.
    """
    neighbours = add_reverse_edges(as_edges(edges)).groupBy(col("src").alias("vertex"))
    labels = neighbours.agg(F.min(least("src", "dst")).alias("component"))
    return labels.withColumn("changed", expr("component <> vertex"))


def diff_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(vertex, old_component, new_component)`` for vertices whose label changed."""
    old = before.selectExpr("vertex", "component AS old_component")
    new = after.selectExpr("vertex", "component AS new_component")
    return old.join(new, "vertex").filter("old_component <> new_component")


def _run_rounds(
    graph: Graph, labels: DataFrame, n_rounds: int
) -> tuple[ScratchTable, list[int]]:
    """Run ``n_rounds`` as one job; return the materialized state and the change count per round.

    Only labels that changed in the previous round are propagated. ``moves`` is a bitmask with one
    bit per round, the latest in the least significant bit. This lets all rounds be counted in the
    final stage, where a retry cannot double-count.
    """
    has_changed = F.min("component") < own_value("component")
    update_exprs = [
        F.min("component").alias("component"),
        (own_value("moves") * 2 + has_changed.cast("int")).alias("moves"),
    ]
    state = labels.selectExpr("vertex", "component", "int(changed) AS moves")
    for _ in range(n_rounds):
        state = (
            graph.messages(state, "moves % 2 = 1").groupBy("vertex").agg(*update_exprs)
        )
    change_metrics = {
        f"bit_{bit}": expr(f"count_if(bit_get(moves, {bit}) = 1)")
        for bit in reversed(range(n_rounds))
    }
    table = graph.store(state, **change_metrics)
    return table, [table.metrics[name] for name in change_metrics]


def propagate_labels(
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    snapshots: Snapshots | None = None,
    resume_after: int = 0,
) -> PropagationResult:
    """Propagate labels along ``edges``, in both directions, until convergence or ``max_rounds``.

    With ``snapshots``, the labels are checkpointed at each interval and the run continues from the
    saved copy. ``resume_after`` is the round whose snapshot replaces the initial labels.
    """
    if max_rounds <= resume_after:
        raise ValueError(f"max_rounds must be at least {resume_after + 1}")
    with Graph(undirected_edges(edges)) as graph:
        labels = graph.vertices.withColumn("component", col("vertex"))
        if resume_after:
            labels = snapshots.read(resume_after, labels.schema)
        labels = labels.withColumn("changed", lit(True))
        changes_by_round: dict[int, int] = {}
        round_no, previous = resume_after, None
        while round_no < max_rounds and changes_by_round.get(round_no) != 0:
            n_rounds = min(STEPS_PER_JOB, max_rounds - round_no)
            if snapshots:
                n_rounds = min(
                    n_rounds, snapshots.interval - round_no % snapshots.interval
                )
            table, change_counts = _run_rounds(graph, labels, n_rounds)
            for n_changed in change_counts:
                round_no += 1
                changes_by_round[round_no] = n_changed
                log.info("round %d changed %d labels", round_no, n_changed)
                if not n_changed:
                    break
            labels = table.rows.selectExpr(
                "vertex", "component", "moves % 2 = 1 AS changed"
            )
            if snapshots and snapshots.is_due(round_no):
                labels = snapshots.save(round_no, labels)
            if previous:
                previous.release()
            previous = table
    result = PropagationResult(labels, changes_by_round)
    log.log(
        logging.INFO if result.converged else logging.WARNING,
        "labelling %s",
        result.outcome,
    )
    return result

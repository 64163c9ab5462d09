"""A stored table of component labels, updated incrementally from batches of new edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkweave.operators.components import add_edges, relabel
from linkweave.operators.edges import as_edges, distinct_vertices
from linkweave.sources import schemas
from linkweave.sources.evolving import DoubleBufferedTable
from linkweave.sources.scratch import scratch_scope, store, stored
from linkweave.sources.workspace import Workspace, create_empty_df


class LabelTable:
    """Labels ``(vertex, component)`` stored as a large base (settled) and a small delta (pending).

    The delta holds the current label of each vertex in a recent edge, and of that vertex's base
    label. A single delta row can relabel an entire base component, so a batch only looks up its own
    vertices in the base table and does not rewrite it.
    """

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._nothing = create_empty_df(workspace.spark, schemas.COMPONENTS)
        self._settled = DoubleBufferedTable(
            workspace, f"{name}/settled", schemas.COMPONENTS
        )
        self._pending = DoubleBufferedTable(
            workspace, f"{name}/pending", schemas.COMPONENTS
        )

    def add(self, edges: DataFrame) -> None:
        """Add a batch of materialized edges. Idempotent and independent of batch order."""
        with scratch_scope():
            batch_vertices = store(distinct_vertices(edges))
            if not batch_vertices.n_rows:
                return
            base_labels = self._settled.read().join(
                batch_vertices.rows, "vertex", "semi"
            )
            augmented_edges = stored(
                as_edges(edges).unionByName(
                    as_edges(base_labels, "vertex", "component")
                )
            )
            self._pending.replace(add_edges(self._pending.read(), augmented_edges))
        # Compact once batches of this size have rewritten about as many rows as a compaction would.
        if (
            self._pending.read().count() ** 2
            > 2 * batch_vertices.n_rows * self._settled.read().count()
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the delta into the base table. Reapplying the same delta is a no-op."""
        self._settled.replace(self.labels())
        self._pending.replace(self._nothing)

    def labels(self) -> DataFrame:
        """Return the current label of every vertex."""
        base = self._settled.read()
        delta = self._pending.read()
        return relabel(base, delta).join(delta, "vertex", "anti").unionByName(delta)

"""Incremental connected components over a stream of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkweave.jobs.label_table import LabelTable
from linkweave.operators.edges import as_edges
from linkweave.sources import schemas
from linkweave.sources.workspace import Workspace
from linkweave.streaming.base import FileStreamJob


class ComponentStream(FileStreamJob):
    """Maintains ``(vertex, component)`` labels for all edges seen so far.

    The labels are the only state: each batch contracts just its own edges and the affected
    components, and writes only the delta. Earlier edges are never reprocessed.
    """

    name = "streamed_components"
    schema = schemas.EDGE_LIST

    def __init__(self, inbox: str, workspace: Workspace) -> None:
        super().__init__(inbox, workspace)
        self._labels = LabelTable(workspace, self.name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return as_edges(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._labels.add(batch_df)

    def result(self) -> DataFrame:
        return self._labels.labels()

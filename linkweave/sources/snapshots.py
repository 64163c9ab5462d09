"""Label snapshots for resuming an interrupted connected components run."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from linkweave.sources import schemas
from linkweave.sources.filesystem import Location
from linkweave.sources.workspace import Workspace, create_empty_df

DEFAULT_FOLDER = "checkpoint"
DEFAULT_INTERVAL = 3

_SNAPSHOT_NAME = r"iteration_(\d+)"
_RUN_MARKER = "_RUN"


class Snapshots:
    """The snapshots of one run, stored at ``<folder>/iteration_<n>`` in a workspace.

    The workspace records the current run id for each ``subject``, and a snapshot is marked with
    that id once it is complete. Partially written snapshots and those from earlier runs or other
    subjects are therefore ignored, in any directory, without having to be deleted.
    """

    def __init__(
        self,
        workspace: Workspace,
        folder: str = DEFAULT_FOLDER,
        interval: int = DEFAULT_INTERVAL,
        subject: str = "pairs",
    ) -> None:
        if interval < 1:
            raise ValueError("the snapshot interval must be at least 1")
        self.interval = interval
        self._workspace = workspace
        self._folder = folder
        self._current_run = workspace.location(f"{_RUN_MARKER}_{subject}")
        self._run_id = self._current_run.read_note()

    def begin_run(self) -> Snapshots:
        """Start a new run, invalidating the subject's snapshots before the input changes."""
        self._run_id = uuid.uuid4().hex
        self._current_run.write_note(self._run_id)
        return self

    def is_due(self, iteration: int) -> bool:
        """Return whether a snapshot should be saved after ``iteration``."""
        return iteration % self.interval == 0

    def save(self, iteration: int, labels: DataFrame) -> DataFrame:
        """Save the labels after ``iteration`` and return a DataFrame that reads them back."""
        if not self._run_id:
            self.begin_run()
        saved_labels = self._workspace.write(labels, self._name(iteration))
        self._marker(self._name(iteration)).write_note(self._run_id)
        return saved_labels

    def saved(self) -> list[int]:
        """Return the iteration numbers of this run's complete snapshots, in ascending order."""
        names = self._workspace.location(self._folder).names()
        matches = (re.fullmatch(_SNAPSHOT_NAME, name) for name in names)
        iterations = sorted(int(match[1]) for match in matches if match)
        return [
            iteration for iteration in iterations if self._is_own(self._name(iteration))
        ]

    def read(
        self, iteration: int, schema: StructType = schemas.COMPONENTS
    ) -> DataFrame:
        """Read the ``(vertex, component)`` labels of one snapshot."""
        return self._workspace.read(self._name(iteration), schema)

    def read_all(self, schema: StructType = schemas.COMPONENTS) -> DataFrame:
        """Read all of this run's snapshots in one scan as ``(round_no, vertex, component)``."""
        workspace = self._workspace
        paths = [
            workspace.location(self._name(iteration)).uri for iteration in self.saved()
        ]
        if not paths:
            return create_empty_df(workspace.spark, schema).select(
                lit(0).alias("round_no"), "*"
            )
        df = workspace.spark.read.load(
            paths, workspace.file_format, schema, **workspace.options
        )
        iteration_col = regexp_extract(
            "_metadata.file_path", f"/{_SNAPSHOT_NAME}/[^/]+$", 1
        )
        return df.select(iteration_col.cast("int").alias("round_no"), "*")

    def _name(self, iteration: int) -> str:
        return f"{self._folder}/iteration_{iteration}"

    def _marker(self, name: str) -> Location:
        return self._workspace.location(name) / _RUN_MARKER

    def _is_own(self, name: str) -> bool:
        run_id = self._marker(name).read_note()
        return bool(run_id) and run_id == self._run_id and self._workspace.has(name)

"""Streaming ingestion of the link change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkweave.functions.changes import is_valid_change, utc_date
from linkweave.sources import schemas
from linkweave.sources.evolving import DailyChangeLog
from linkweave.sources.workspace import Workspace
from linkweave.streaming.base import FileStreamJob, get_event_dates


class ChangeIngestStream(FileStreamJob):
    """Stores each change exactly once, partitioned by UTC ``event_date``.

    Valid changes go to ``changes`` and invalid ones to ``quarantined_changes``. Both tables retain
    all columns.
    """

    name = "changes"
    schema = schemas.LINK_CHANGES

    def __init__(self, inbox: str, workspace: Workspace) -> None:
        super().__init__(inbox, workspace)
        self.valid = DailyChangeLog(workspace, self.name, self.schema)
        self.quarantined = DailyChangeLog(workspace, "quarantined_changes", self.schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("event_date", utc_date("event_time"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_dates = get_event_dates(batch_df)
        self.valid.append_new(batch_df.filter(is_valid_change()), event_dates, batch_id)
        self.quarantined.append_new(
            batch_df.filter(~is_valid_change()), event_dates, batch_id
        )

    def result(self) -> DataFrame:
        """Return the ingestion status of each change as ``(change_id, status, event_date)``."""
        valid_df = self.valid.read().withColumn("status", lit("stored"))
        invalid_df = self.quarantined.read().withColumn("status", lit("quarantined"))
        return valid_df.unionByName(invalid_df).select(
            "change_id", "status", "event_date"
        )

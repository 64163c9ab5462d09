"""Base class and helpers for restartable file-source streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkweave.sources.workspace import Workspace

_POLL_SECONDS = 1


class FileStreamJob(ABC):
    """Incrementally updates a result in ``workspace`` as Parquet files arrive in ``inbox``.

    Spark checkpoints each batch's file list under ``streams/<name>`` and replays an uncommitted
    batch on restart, so every job must apply batches idempotently.
    """

    name: str
    schema: StructType

    def __init__(self, inbox: str, workspace: Workspace) -> None:
        self.inbox = inbox
        self.workspace = workspace

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery | QueryChain:
        """Start the query, reading at most ``max_files`` files per micro-batch.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        the currently available files and then terminates.
        """
        reader = self.workspace.spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(reader.parquet(self.inbox))
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option(
                "checkpointLocation",
                self.workspace.location(f"streams/{self.name}").uri,
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_files: int | None = None) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(max_files=max_files).awaitTermination()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to :meth:`apply_batch`."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""


class QueryChain:
    """A pipeline of streaming queries that can be awaited and stopped like a single query."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def processAllAvailable(self) -> None:
        """Block until all available input has been processed by every query."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until the last query terminates. If any query fails, stop the others and raise."""
        try:
            while not self.queries[-1].awaitTermination(_POLL_SECONDS):
                for error in filter(
                    None, (query.exception() for query in self.queries)
                ):
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def get_event_dates(batch_df: DataFrame) -> set[date]:
    """Return a batch's distinct ``event_date`` values, which identify the affected partitions."""
    return {
        row.event_date for row in batch_df.select("event_date").distinct().collect()
    }


def expand_dates(dates: Collection[date], by: int) -> set[date]:
    """Return the union of ``dates`` and the same dates shifted ``by`` days."""
    return {*dates, *(day + timedelta(by) for day in dates)}

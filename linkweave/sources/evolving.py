"""Workspace datasets that are updated incrementally and remain readable after a crash."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from linkweave.session import settings
from linkweave.sources.schemas import BIGINT, DATE, build_schema
from linkweave.sources.workspace import Workspace, create_empty_df

_VERSION_MARKER = "_VERSION"

_MAX_OPEN_PARTITIONS = 8
_UNSORTED_WRITE_SETTINGS = {
    # Spark falls back to sorting as soon as this many files are open.
    "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_PARTITIONS + 1,
    # Each open file buffers a row group in memory.
    "parquet.block.size": 16 * 2**20,
}


class DoubleBufferedTable:
    """A table that alternates between two directories so it can be rewritten from its own data.

    The version marker is written only after the data is complete. Until then, readers and a
    restarted writer still see the previous version intact in the other directory.
    """

    def __init__(self, workspace: Workspace, name: str, schema: StructType) -> None:
        self._workspace = workspace
        self._sides = (f"{name}/even", f"{name}/odd")
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self._version()
        if not version:
            return create_empty_df(self._workspace.spark, self._schema)
        return self._workspace.read(self._sides[version % 2], self._schema)

    def replace(self, df: DataFrame) -> None:
        """Commit ``df``, which may be derived from :meth:`read`, as the next version."""
        version = self._version() + 1
        target_buffer = self._sides[version % 2]
        self._workspace.write(df.to(self._schema), target_buffer)
        (self._workspace.location(target_buffer) / _VERSION_MARKER).write_note(
            str(version)
        )

    def _version(self) -> int:
        markers = (
            self._workspace.location(buffer) / _VERSION_MARKER for buffer in self._sides
        )
        return max(int(marker.read_note() or 0) for marker in markers)


class DatePartitionedTable:
    """A Parquet table partitioned by ``event_date``, with per-partition reads and overwrites."""

    _FOLDERS = build_schema(event_date=DATE)

    def __init__(self, workspace: Workspace, name: str, schema: StructType) -> None:
        self._spark = workspace.spark
        self._location = workspace.location(name)
        self._schema = StructType([*schema, *self._FOLDERS])

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all) without listing files in the others."""
        prefix = f"{self._FOLDERS.names[0]}="
        partitions = {
            name for name in self._location.names() if name.startswith(prefix)
        }
        if dates is not None:
            partitions &= {f"{prefix}{day}" for day in dates}
        if not partitions:
            return create_empty_df(self._spark, self._schema)
        root = self._location.uri
        paths = [f"{root}/{partition}" for partition in sorted(partitions)]
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", root)
            .parquet(*paths)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        writer = df.to(self._schema).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._location.uri, "overwrite", self._FOLDERS.names)


class DailySnapshotTable(DatePartitionedTable):
    """Daily snapshots of a dataset, partitioned by ``as_of_date``."""

    _FOLDERS = build_schema(as_of_date=DATE)

    def replace(
        self, df: DataFrame, dates: Sequence[date], empty_dates: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``dates``, writing empty partitions for ``empty_dates``.

        ``df`` must be cheap to scan and have no rows for ``empty_dates``. Dates are written in
        small batches so that each task can keep one file open per date and avoid sorting by date.
        """
        with settings(self._spark, _UNSORTED_WRITE_SETTINGS):
            for start in range(0, len(dates), _MAX_OPEN_PARTITIONS):
                batch_dates = list(dates[start : start + _MAX_OPEN_PARTITIONS])
                self.overwrite(df.filter(col("as_of_date").isin(batch_dates)))
        empty_df = create_empty_df(self._spark, self._schema).drop("as_of_date")
        for day in empty_dates:
            empty_df.write.parquet(
                (self._location / f"as_of_date={day}").uri, "overwrite"
            )


class DailyChangeLog(DatePartitionedTable):
    """A date-partitioned log that stores each change once, despite duplicate or late delivery.

    Duplicates of a change share its date, so a batch is deduplicated against only the dates it
    contains. This avoids both dropping late data with a watermark and keeping unbounded state.
    Each batch has its own subpartition within a date, which is overwritten on replay.
    """

    _FOLDERS = build_schema(event_date=DATE, batch_id=BIGINT)

    def append_new(self, df: DataFrame, dates: Collection[date], batch_id: int) -> None:
        """Append distinct rows with a new ``change_id``. All rows must fall within ``dates``."""
        existing_changes = self.read(dates).filter(col("batch_id") != batch_id)
        new_changes = df.distinct().join(existing_changes, "change_id", "anti")
        self.overwrite(new_changes.withColumn("batch_id", lit(batch_id)))

"""Storage for a job's named datasets under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkweave.errors import MissingDatasetError
from linkweave.session import settings, get_task_size_settings
from linkweave.sources.filesystem import Location
from linkweave.sources.scratch import new_scratch_path

# Reader and writer options by format. By default, JSON truncates timestamps to milliseconds
# and parses a malformed line as a row of nulls.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}
FORMATS = tuple(_FORMAT_OPTIONS)

_UPDATES = "updates"
_SUCCESS_MARKER = "_SUCCESS"
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


class Workspace:
    """Datasets stored by name under ``root``, as Parquet or JSON Lines.

    ``root`` defaults to a new directory under the session's ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.root = Location(
            spark, new_scratch_path(spark, "workspace") if root is None else root
        )
        self.file_format = file_format
        self.options = _FORMAT_OPTIONS[file_format]

    def location(self, name: str) -> Location:
        """Return the path of dataset ``name``, rejecting names that could escape the workspace."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name a dataset inside the workspace")
        return self.root / name

    def has(self, name: str) -> bool:
        """Return whether dataset ``name`` was fully written, based on its success marker."""
        return (self._current(name) / _SUCCESS_MARKER).exists()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read dataset ``name``. JSON needs ``schema`` to preserve types and all-null columns."""
        if not self.has(name):
            raise MissingDatasetError(
                f"no complete dataset {name} under {self.root.uri}"
            )
        path = self._current(name).uri
        return self.spark.read.load(path, self.file_format, schema, **self.options)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite dataset ``name`` and return the stored copy."""
        self._save(df, self.location(name))
        if self._switch(name).read_note():
            self._switch(name).write_note("")
        return self.read(name, df.schema)

    def update(self, df: DataFrame, name: str) -> DataFrame:
        """Safely replace a dataset with ``df``, which may derive from :meth:`read_for_update`.

        The new version is written to a staging directory, and a marker then redirects readers to
        it. Only then is the primary directory overwritten and the marker cleared. If the
        application stops at any point, :meth:`read` still returns a complete old or new version.
        """
        self._save(df, self.location(f"{_UPDATES}/{name}"))
        self._switch(name).write_note("current")
        return self.read_for_update(name, df.schema)

    def read_for_update(self, name: str, schema: StructType) -> DataFrame:
        """Complete any pending update, then read the dataset from its primary directory."""
        df = self.read(name, schema)
        return self.write(df, name) if self._switch(name).read_note() else df

    def _switch(self, name: str) -> Location:
        return self.location(f"{_UPDATES}/{name}/_CURRENT")

    def _current(self, name: str) -> Location:
        return self.location(
            f"{_UPDATES}/{name}" if self._switch(name).read_note() else name
        )

    def _save(self, df: DataFrame, folder: Location) -> None:
        writer = df.write.options(**self.options).option(_WRITE_SUCCESS_MARKER, True)
        with settings(df.sparkSession, get_task_size_settings(df)):
            writer.save(folder.uri, self.file_format, "overwrite")

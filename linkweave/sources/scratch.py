"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage in a way that survives executor loss.
It also gives the planner accurate size statistics, so that only small tables are broadcast. Every
table gets a new directory, which is deleted when the table is released or, at the latest, when
the application exits.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from linkweave.session import settings, get_task_size_settings
from linkweave.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Reader option that records a scratch table's row count.
_ROW_COUNT_KEY = "linkweave.rows"
_NARROW_TYPES = (NumericType, BooleanType, DateType, TimestampType)

P = ParamSpec("P")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/linkweave-{purpose}-{uuid.uuid4().hex}"


class _ScratchFolder(Location):
    """A temporary directory that is owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the qualified URI of a new shared directory, and delete it after the ``with`` block."""
    scratch_dir = _ScratchFolder(spark)
    try:
        yield scratch_dir.qualified_uri()
    finally:
        scratch_dir.remove()


@dataclass(frozen=True, eq=False)
class ScratchTable:
    """A materialized intermediate result, with the metrics collected while it was written."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    _folder: _ScratchFolder

    def release(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self._folder.remove()


_scoped_tables: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scoped_tables", default=None
)


def _add_to_scope(table: ScratchTable) -> ScratchTable:
    if (scope := _scoped_tables.get()) is not None:
        scope.append(table)
    return table


def store(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to a scratch table, computing the aggregate ``metrics`` in the same pass."""
    spark = df.sparkSession
    scratch_dir = _ScratchFolder(spark)
    observation = Observation()
    metric_exprs = [
        F.expr("count(1) AS n_rows"),
        *(expr.alias(name) for name, expr in metrics.items()),
    ]
    is_narrow = all(isinstance(field.dataType, _NARROW_TYPES) for field in df.schema)
    with settings(spark, get_task_size_settings(df) if is_narrow else {}):
        df.observe(observation, *metric_exprs).write.parquet(scratch_dir.uri)
    scratch_dir.remove_at_exit()
    observed = dict(observation.get)
    stored_df = (
        spark.read.schema(df.schema)
        .option(_ROW_COUNT_KEY, observed["n_rows"])
        .parquet(scratch_dir.uri)
    )
    return _add_to_scope(
        ScratchTable(stored_df, observed.pop("n_rows"), observed, scratch_dir)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that a plan can read it several times without recomputing it."""
    return store(df).rows


def get_row_count_upper_bound(df: DataFrame) -> float:
    """Return an upper bound on the row count of ``df``.

    The bound is infinite unless ``df`` only projects or filters a single scratch table.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return math.inf
    n_rows = plan.relation().options().get(_ROW_COUNT_KEY)
    return int(n_rows.get()) if n_rows.isDefined() else math.inf


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Release all scratch tables created in the ``with`` block when it exits.

    Streaming queries must do this for each micro-batch.
    """
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.release()


def stores_result(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``operator`` to materialize its result and release its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as tables:
            result = store(operator(*args, **kwargs))
            tables.remove(result)
        return _add_to_scope(result).rows

    return wrapper

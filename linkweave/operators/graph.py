"""A materialized edge list for iterative message passing between vertices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from linkweave.operators.edges import distinct_vertices
from linkweave.operators.skew import HotKeys
from linkweave.session import SHUFFLE_PARTITIONS, settings, estimate_task_count
from linkweave.sources.scratch import ScratchTable, store

# Number of steps run as one Spark job before the result is materialized to truncate the lineage.
STEPS_PER_JOB = 5

_STEP_SETTINGS = {
    # Partition sizes and hot keys are determined up front, so AQE would only add a job per step.
    "spark.sql.adaptive.enabled": False,
    # Lets identical steps share one generated class, which is compiled and warmed up once.
    "spark.sql.codegen.useIdInClassName": False,
    # A chain of steps has no filters to infer, and constraint propagation is slow.
    "spark.sql.constraintPropagation.enabled": False,
    # Shuffle files are not needed once the state is materialized, but would remain until a GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

Step = Callable[[DataFrame], DataFrame]


def step_settings(spark: SparkSession, n_rows: int) -> dict[str, int | bool]:
    """Return SQL settings for identical steps that each shuffle ``n_rows`` rows without skew."""
    return {
        **_STEP_SETTINGS,
        SHUFFLE_PARTITIONS: max(2, estimate_task_count(spark, n_rows)),
    }


def own_value(column: str) -> Column:
    """Return an aggregate over messages that gets the vertex's own previous ``column`` value."""
    return expr(f"max(if(is_own, {column}, NULL))")


class Graph:
    """Distinct directed edges ``(src, dst, ...)``, prepared for iterative algorithms.

    The edges are materialized, partitioned by source and cached once, with hub edges salted across
    partitions. A step then shuffles only pre-aggregated messages. Every vertex also gets a
    self-loop that carries its own state, so a step reads the previous state once and a multi-step
    query plan is a chain instead of a tree.

    ``load`` is the size of a vertex's state relative to a few numeric columns; partitions are made
    smaller by that factor. Use the graph as a context manager, and materialize any result that
    must outlive it.
    """

    def __init__(self, edges: DataFrame, load: int = 1) -> None:
        self._spark = edges.sparkSession
        self._table = store(edges)
        self.edges = self._table.rows
        self.settings = step_settings(self._spark, self._table.n_rows * load)
        n_partitions = self.settings[SHUFFLE_PARTITIONS]
        self._hubs = HotKeys.of(self.edges.selectExpr("src AS sender"), "sender")
        self_loops = distinct_vertices(self.edges).selectExpr(
            "vertex AS src", "vertex AS dst"
        )
        routes = (
            self.edges.filter("src <> dst")
            .unionByName(self_loops, allowMissingColumns=True)
            .withColumn("is_own", expr("src = dst"))
            .withColumnsRenamed({"src": "sender", "dst": "vertex"})
        )
        routes = self._hubs.scatter(routes).repartition(
            n_partitions, *self._hubs.join_keys
        )
        with settings(self._spark, self.settings):
            self._routes = routes.persist()

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *error: object) -> None:
        self._routes.unpersist()
        self._table.release()

    @property
    def vertices(self) -> DataFrame:
        """``(vertex)`` for each distinct source or destination id."""
        return self._routes.filter("is_own").selectExpr("sender AS vertex")

    @property
    def out_degrees(self) -> DataFrame:
        """``(vertex, degree)`` for every vertex, excluding self-loops."""
        counts = self._routes.groupBy("sender").count()
        return counts.selectExpr("sender AS vertex", "count - 1 AS degree")

    @property
    def has_hubs(self) -> bool:
        """Whether any vertex has too many edges for a single task."""
        return bool(self._hubs)

    def messages(
        self, state: DataFrame, send_condition: str | None = None
    ) -> DataFrame:
        """Return the messages each vertex receives from the ``state`` rows ``(vertex, ...)``.

        The result has ``vertex`` (the receiver), ``sender``, ``is_own``, the sender's state and the
        edge's other columns. A vertex always receives its own state. Messages to its neighbours
        are filtered by the SQL predicate ``send_condition``, if given.
        """
        senders = self._hubs.replicate(state.withColumnRenamed("vertex", "sender"))
        received = self._routes.join(senders.hint("shuffle_hash"), self._hubs.join_keys)
        return (
            received.filter(f"is_own OR ({send_condition})")
            if send_condition
            else received
        )

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Repartition messages ``(vertex, ...)`` by receiver without pre-aggregating them.

        Use this when a partial aggregate would be wider than the raw rows. Messages to a hub of an
        undirected graph are salted across partitions.
        """
        salted = self._hubs.scatter(messages.withColumnRenamed("vertex", "sender"))
        partitioned = salted.repartition(
            self.settings[SHUFFLE_PARTITIONS], *self._hubs.join_keys
        )
        return partitioned.withColumnRenamed("sender", "vertex").select(
            messages.columns
        )

    @contextmanager
    def beside_messages(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cache a materialized ``df``, co-partitioned for joins with messages grouped by vertex."""
        with settings(self._spark, self.settings):
            cached = df.repartition(
                self.settings[SHUFFLE_PARTITIONS], "vertex"
            ).persist()
        try:
            yield cached
        finally:
            cached.unpersist()

    def store(self, state: DataFrame, **metrics: Column) -> ScratchTable:
        """Materialize ``state``, running its steps with the partitioning of the cached edges."""
        with settings(self._spark, self.settings):
            return store(state, **metrics)

    def repeat(
        self,
        state: DataFrame,
        step: Step,
        n_steps: int,
        steps_per_job: int = STEPS_PER_JOB,
    ) -> DataFrame:
        """Run exactly ``n_steps`` in batches of ``steps_per_job`` and materialize the state."""
        table = self.advance(state, step, min(n_steps, steps_per_job))
        for n_completed in range(steps_per_job, n_steps, steps_per_job):
            previous = table
            table = self.advance(
                previous.rows, step, min(n_steps - n_completed, steps_per_job)
            )
            previous.release()
        return table.rows

    def settle(self, state: DataFrame, step: Step) -> DataFrame:
        """Iterate to convergence (no row is ``changed``) and return the materialized state."""
        n_changed = count_if("changed")
        table = self.advance(state, step, n_changed=n_changed)
        while table.metrics["n_changed"]:
            previous = table
            table = self.advance(previous.rows, step, n_changed=n_changed)
            previous.release()
        return table.rows.drop("changed")

    def advance(
        self,
        state: DataFrame,
        step: Step,
        n_steps: int = STEPS_PER_JOB,
        **metrics: Column,
    ) -> ScratchTable:
        """Run ``n_steps`` as one job and materialize the resulting state."""
        for _ in range(n_steps):
            state = step(state)
        return self.store(state, **metrics)

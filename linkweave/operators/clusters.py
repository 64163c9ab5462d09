"""Locality-aware partitioning of an undirected graph, to reduce shuffling of large vertex values.

With kilobyte-sized values, one message per edge costs far more than the graph itself. Neighbours
are therefore grouped into clusters of bounded size, and edges are partitioned by the receiver's
cluster. A value is read locally within its cluster and shuffled only once to each adjacent cluster.
Clustering affects only data placement, not results.

A hub has more edges than any cluster can hold, so its edges are colocated with their other
endpoints. Each cluster computes a partial aggregate of its value, and the merged result is
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    max_by,
    shiftleft,
    when,
)

from linkweave.operators.edges import as_edges, add_reverse_edges, out_degrees
from linkweave.operators.graph import step_settings
from linkweave.operators.skew import join_endpoints
from linkweave.session import (
    MAX_ROWS_PER_KEY,
    SHUFFLE_PARTITIONS,
    get_row_limit,
    settings,
)
from linkweave.sources.scratch import ScratchTable, scratch_scope, store, stored

# Each pointer jump doubles the maximum distance between a vertex and its cluster's root.
_POINTER_JUMPS = 3
_RECEIVER_KEYS = ["cluster", "vertex", "is_hub"]
_SENDER_KEYS = ["cluster", "sender"]
_COPARTITION_SETTINGS = {
    # Allow rows partitioned by cluster to join on cluster and vertex without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": False,
    # Cached edges are sorted by receiver, so a sort aggregate merges messages in a single pass.
    "spark.sql.execution.replaceHashWithSortAgg": True,
    # Disable the timeout because broadcasting hub values waits for all preceding steps.
    "spark.sql.broadcastTimeout": -1,
}

Merge = Callable[[str], Column]


def _assign_within_capacity(candidates: DataFrame) -> DataFrame:
    """Move vertices to their ``wanted`` cluster unless their total degree exceeds the limit."""
    limit = get_row_limit(candidates.sparkSession, MAX_ROWS_PER_KEY)
    candidates = stored(candidates)
    edge_counts = candidates.groupBy("wanted").agg(F.sum("degree").alias("n_edges"))
    oversized_clusters = broadcast(stored(edge_counts.filter(col("n_edges") > limit)))
    return candidates.join(oversized_clusters, "wanted", "left").selectExpr(
        "vertex", "degree", "if(n_edges IS NULL, wanted, cluster) AS cluster"
    )


def assign_clusters(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, cluster)`` for the materialized undirected edges ``pairs``.

    Vertices are ranked by degree, with ties broken by hash. Each vertex takes its highest-ranked
    neighbour as its parent if that neighbour outranks it, then follows the parent chain by pointer
    jumping. Neither step moves more edges into a cluster than the per-key row limit allows. Hubs
    get a null cluster.
    """

    def degree_rank(endpoint: str) -> Column:
        return shiftleft(f"{endpoint}_degree", 32) + F.hash(endpoint)

    degrees = stored(out_degrees(add_reverse_edges(pairs)))
    directed = join_endpoints(pairs, degrees).selectExpr(
        "stack(2, src, src_degree, dst, dst_degree, dst, dst_degree, src, src_degree)"
        " AS (vertex, vertex_degree, other, other_degree)"
    )
    candidates = directed.filter(degree_rank("other") > degree_rank("vertex"))
    parents = candidates.groupBy("vertex").agg(
        max_by("other", degree_rank("other")).alias("wanted")
    )
    assignments = _assign_within_capacity(
        degrees.join(parents, "vertex", "left").selectExpr(
            "vertex",
            "degree",
            "vertex AS cluster",
            "coalesce(wanted, vertex) AS wanted",
        )
    )
    for _ in range(_POINTER_JUMPS):
        parent_clusters = assignments.selectExpr(
            "vertex AS cluster", "cluster AS wanted"
        )
        assignments = _assign_within_capacity(
            assignments.join(parent_clusters, "cluster")
        )
    is_within_limit = col("degree") <= get_row_limit(
        pairs.sparkSession, MAX_ROWS_PER_KEY
    )
    return assignments.select(
        "vertex", when(is_within_limit, col("cluster")).alias("cluster")
    )


class ClusteredGraph:
    """Context manager that clusters and caches undirected edges ``(src, dst)``.

    A state has a ``value`` column, which is sent along edges and combined by the ``merge``
    aggregate. Its other columns are local to each vertex. ``load`` is the size of a value relative
    to a few numbers; partitions are made smaller by that factor.

    Each step recomputes a cluster's earlier states from their shuffled values instead of persisting
    them to disk. Its query plan therefore contains the previous plan several times, so call
    :meth:`checkpoint` every few steps.
    """

    def __init__(self, pairs: DataFrame, merge: Merge, load: int = 1) -> None:
        self._spark = pairs.sparkSession
        self._merge = merge
        edges = store(as_edges(pairs))
        with scratch_scope() as temp_tables:
            assignments = store(
                assign_clusters(edges.rows), n_hubs=expr("count_if(cluster IS NULL)")
            )
            temp_tables.remove(assignments)
        self._tables = [edges, assignments]
        self._has_hubs = bool(assignments.metrics["n_hubs"])
        self._settings = (
            step_settings(self._spark, 2 * edges.n_rows * load) | _COPARTITION_SETTINGS
        )
        directed = join_endpoints(
            edges.rows.filter("src <> dst"), assignments.rows
        ).selectExpr(
            "stack(2, src, src_cluster, dst, dst_cluster, dst, dst_cluster, src, src_cluster)"
            " AS (vertex, home, sender, sender_home)"
        )
        self_loops = assignments.rows.select("vertex", "cluster", "vertex", "cluster")
        routes = directed.union(self_loops).selectExpr(
            "coalesce(home, sender_home, sender) AS cluster",
            "vertex",
            "home IS NULL AS is_hub",
            "if(sender_home <> home, sender_home, NULL) AS borders_on",
            "sender",
        )
        routes = self._placed(routes).withColumn("is_own", expr("vertex = sender"))
        with settings(self._spark, self._settings):
            self._routes = routes.sortWithinPartitions(
                *_RECEIVER_KEYS, "sender"
            ).persist()

    def __enter__(self) -> ClusteredGraph:
        return self

    def __exit__(self, *error: object) -> None:
        self._routes.unpersist()
        for table in self._tables:
            table.release()

    def start(self, value: Column) -> DataFrame:
        """Build the initial state by aggregating ``value`` over each vertex and its neighbours.

        Their ids are available in the ``sender`` column.
        """
        return self._gathered(self._routes, value)

    def step(self, state: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the next state by merging each vertex's value with those of its neighbours.

        ``extra_aggs`` computes the other columns. These aggregates can read a vertex's previous
        state from the row where ``is_own`` is true.
        """
        local = state.drop("is_hub", "audience").withColumnRenamed("vertex", "sender")
        remote = state.selectExpr(
            "explode(audience) AS cluster", "vertex AS sender", "value AS sent"
        )
        messages = self._routes.join(local.hint("shuffle_hash"), _SENDER_KEYS, "left")
        messages = messages.join(
            self._placed(remote).hint("shuffle_hash"), _SENDER_KEYS, "left"
        )
        value = coalesce("value", "sent")
        if self._has_hubs:
            hubs = self._hubs(state).selectExpr("vertex AS sender", "value AS whole")
            messages = messages.join(broadcast(hubs), "sender", "left")
            value = coalesce("whole", value)
        return self._gathered(
            messages.withColumn("value", value), self._merge("value"), *extra_aggs
        )

    def by_vertex(self, state: DataFrame) -> DataFrame:
        """Return ``state`` as one row ``(vertex, value, ...)`` per vertex."""
        non_hubs = state.filter("NOT is_hub").drop("cluster", "is_hub", "audience")
        return non_hubs.unionByName(self._hubs(state)) if self._has_hubs else non_hubs

    def checkpoint(self, state: DataFrame) -> DataFrame:
        """Materialize ``state`` to truncate its lineage before further steps."""
        self._tables.append(self.store(state))
        return self._placed(self._tables[-1].rows)

    def store(self, df: DataFrame) -> ScratchTable:
        """Materialize ``df``, running its upstream steps co-partitioned with the cached edges."""
        with settings(self._spark, self._settings):
            return store(df)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._settings[SHUFFLE_PARTITIONS], "cluster")

    def _gathered(
        self, messages: DataFrame, value: Column, *extra_aggs: Column
    ) -> DataFrame:
        adjacent_clusters = collect_set("borders_on").alias("audience")
        return messages.groupBy(_RECEIVER_KEYS).agg(
            value.alias("value"), adjacent_clusters, *extra_aggs
        )

    def _hubs(self, state: DataFrame) -> DataFrame:
        extra_cols = state.drop(*_RECEIVER_KEYS, "value", "audience").columns
        partials = state.filter("is_hub").groupBy("vertex")
        return partials.agg(
            self._merge("value").alias("value"),
            *(F.max(c).alias(c) for c in extra_cols),
        )

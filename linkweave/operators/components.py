"""Connected components by iterative graph contraction.

Each round partitions the edges by one of their two endpoints, chosen by hash. Each task finds the
local components of its own edges and labels them with their smallest id. Local components that
share a vertex across tasks form the next, smaller graph. The edge count never grows, and each round
is expected to eliminate a constant fraction of the vertices, so even a long path needs only a
logarithmic number of rounds.

The labels are correct for any partitioning of the edges. Spark can therefore split a partition
that is skewed by a hub, which keeps the load balanced across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, first, least, lit, row_number, xxhash64

from linkweave.errors import NotConvergedError
from linkweave.operators.edges import as_edges, distinct_vertices
from linkweave.operators.propagation import DEFAULT_MAX_ROUNDS
from linkweave.operators.skew import join_endpoints, skew_join
from linkweave.session import (
    MAX_ROWS_PER_TASK,
    MIN_ROWS_PER_TASK,
    SHUFFLE_PARTITIONS,
    get_row_limit,
    settings,
    estimate_task_count,
)
from linkweave.sources.schemas import build_schema
from linkweave.sources.scratch import ScratchTable, store, stored, stores_result
from linkweave.sources.snapshots import Snapshots

# Row throughput of a local merge task relative to a join or aggregation task.
_MERGE_SPEED = 4
# Merging runs outside the JVM and cannot spill, so a full task's rows are processed in chunks.
_CHUNKS_PER_TASK = 2
_MIN_PARTITION_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

log = logging.getLogger(__name__)


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, piece)`` per partition chunk; ``piece`` is the smallest connected id in it.

    A task holds one chunk in memory at a time, regardless of partition size. Chunks are split by
    row position, so task retries are deterministic as long as the partition is sorted.
    """
    chunk_size = max(
        1, get_row_limit(edges.sparkSession, MAX_ROWS_PER_TASK) // _CHUNKS_PER_TASK
    )

    # Nested functions are serialized by value, so executors do not need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], chunk_size
        for batch in batches:
            while len(batch) >= remaining_capacity:
                yield from label_chunk([*buffer, batch[:remaining_capacity]])
                batch = batch[remaining_capacity:]
                buffer = []
                remaining_capacity = chunk_size
            buffer.append(batch)
            remaining_capacity -= len(batch)
        if remaining_capacity < chunk_size:
            yield from label_chunk(buffer)

    def encode_ids(
        batches: list[pa.RecordBatch],
    ) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
        """Return the sorted distinct ids and each edge's ``src`` and ``dst`` indices into them."""
        endpoints = pa.chunked_array(
            [batch[name] for name in ("src", "dst") for batch in batches]
        )
        # Use sort-based ranking: a hash table of ids would need many times the memory of the edges.
        indices = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int32) - 1
        id_positions = np.empty(indices.max() + 1, np.int32)
        id_positions[indices] = np.arange(len(indices), dtype=np.int32)
        return endpoints.take(id_positions), *indices.reshape(2, -1)

    def label_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, src, dst = encode_ids(batches)
        parent = np.arange(len(ids), dtype=src.dtype)
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_cross_edge = parent[src] != parent[dst]
            src = parent[src[is_cross_edge]]
            dst = parent[dst[is_cross_edge]]
        yield from pa.table({"vertex": ids, "piece": ids.take(parent)}).to_batches(
            65_536
        )

    id_type = edges.schema["src"].dataType
    return edges.mapInArrow(
        label_partition, build_schema(vertex=id_type, piece=id_type)
    )


def _contract(edges: DataFrame, round_no: int, n_tasks: int | None) -> ScratchTable:
    """Run one contraction round and return ``(vertex, piece, component, is_first)``.

    A vertex has one row for each local component (``piece``) it belongs to, and at most one per
    chunk. ``component`` is the smallest of the vertex's local component labels.
    """
    spark, seed = edges.sparkSession, lit(round_no)
    partition_key = least(xxhash64(seed, "src"), xxhash64(seed, "dst"))
    partitioned = edges.withColumn("owner", partition_key).hint("rebalance", "owner")
    partitioned = partitioned.sortWithinPartitions("owner", "src", "dst")
    vertex_window = Window.partitionBy("vertex").orderBy("piece")
    local_labels = _find_local_components(partitioned.drop("owner")).withColumns(
        {
            "component": first("piece").over(vertex_window),
            "is_first": row_number().over(vertex_window) == 1,
        }
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": True,
        # Edges compress so well that the default would coalesce a mid-sized graph into one task.
        _MIN_PARTITION_BYTES: get_row_limit(spark, MIN_ROWS_PER_TASK),
    }
    if n_tasks:
        spark_conf[SHUFFLE_PARTITIONS] = n_tasks
    with settings(spark, spark_conf):
        return store(local_labels, n_open=expr("count_if(piece <> component)"))


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the components of materialized ``labels`` using ``mapping``.

    A component that appears as a vertex in ``mapping`` takes that vertex's label. Other components
    are unchanged.
    """
    lookup = mapping.selectExpr("vertex AS component", "component AS renamed")
    joined = skew_join(labels, lookup, "component", "left")
    return joined.selectExpr("vertex", "coalesce(renamed, component) AS component")


def _compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose the labels of all contraction levels, smallest first, so each is joined only once."""
    return reduce(lambda mapping, labels: relabel(labels, mapping), reversed(levels))


@stores_result
def connected_components(
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    snapshots: Snapshots | None = None,
) -> DataFrame:
    """Return ``(vertex, component)``, labelling each vertex with the smallest id in its component.

    Edge direction, duplicates and rows with a null endpoint are ignored. A vertex with only a
    self-loop is its own component. With ``snapshots``, intermediate labels are checkpointed at each
    interval and the run continues from the saved copy. Partial results are never returned:
    :class:`NotConvergedError` is raised if the labels do not converge within ``max_rounds``.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    levels: list[DataFrame] = []
    edges, n_tasks = as_edges(edges), None
    for round_no in range(1, max_rounds + 1):
        local_labels = _contract(edges, round_no, n_tasks)
        n_remaining_edges = local_labels.metrics["n_open"]
        log.info("contraction round %d left %d edges", round_no, n_remaining_edges)
        levels.append(
            local_labels.rows.filter("is_first").select("vertex", "component")
        )
        if snapshots and snapshots.is_due(round_no):
            levels = [snapshots.save(round_no, _compose_labels(levels))]
        if not n_remaining_edges:
            return _compose_labels(levels)
        edges = (
            as_edges(local_labels.rows, "component", "piece")
            .filter("src <> dst")
            .distinct()
        )
        n_tasks = estimate_task_count(
            edges.sparkSession, n_remaining_edges, _MERGE_SPEED
        )
    raise NotConvergedError(f"components were still merging after {max_rounds} rounds")


def complete_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the final component labels for ``edges`` from partially converged ``labels``.

    Both inputs must be materialized. Vertices that share a label are known to be connected and are
    treated as a single vertex.
    """
    labels = labels.select("vertex", "component")
    component_edges = as_edges(
        join_endpoints(edges, labels), "src_component", "dst_component"
    )
    return relabel(
        labels, connected_components(component_edges.filter("src <> dst").distinct())
    )


def add_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update a graph's converged ``labels`` with new ``edges``.

    Both inputs must be materialized. The original edges are not needed: one edge from each affected
    vertex to its existing label preserves their connectivity.
    """
    affected_labels = labels.join(stored(distinct_vertices(edges)), "vertex", "semi")
    label_edges = as_edges(affected_labels, "vertex", "component")
    merged = connected_components(as_edges(edges).unionByName(label_edges))
    return relabel(labels, merged).unionByName(
        merged.join(distinct_vertices(label_edges), "vertex", "anti")
    )

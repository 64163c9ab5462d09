"""Approximate betweenness centrality for undirected graphs, with a configurable error bound.

The graph is first split at its bridges. The contribution of a vertex's incident bridges is computed
exactly from the number of vertices on each side, which fully handles trees and chains. The remaining
blocks (2-edge-connected components) are traversed by BFS from sampled sources, with each vertex
weighted to include all vertices behind its bridges (Sariyuce et al., "Shattering and compressing
networks for betweenness centrality", 2013).

Sources are indexed by ``slot`` within each block. All of a vertex's messages for one BFS level are
sent as a single row, with the slots and their ``values`` as two packed arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log,
    min_by,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkweave.functions.ids import draw
from linkweave.operators.bridges import bridge_sides
from linkweave.operators.component_stats import with_group_sizes
from linkweave.operators.components import connected_components
from linkweave.operators.edges import add_reverse_edges
from linkweave.operators.graph import Graph
from linkweave.operators.skew import skew_join
from linkweave.sources.scratch import ScratchTable, stored, stores_result

ERROR = 0.1

_MESSAGE_COLUMNS = ["vertex", "block", "mass", "is_own", "slots", "values"]
# Maximum number of cells (vertices x sources) in the matrices a task uses to aggregate messages.
_CELLS = 2**19

# Maps (masses, incoming sums, own values) to (values to propagate, optional credits).
_UpdateRule = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]
]


def _bridge_betweenness(bridges: DataFrame) -> DataFrame:
    """Return ``(vertex, mass, betweenness)`` for bridge endpoints.

    ``mass`` counts the vertex and all vertices behind its bridges. ``betweenness`` counts the pairs
    with one vertex behind a bridge and the other behind a different bridge or in the rest of the
    component.
    """
    endpoints = bridges.selectExpr(
        "stack(2, src, double(n_beyond), dst, double(size - n_beyond)) AS (vertex, beyond)",
        "size",
    )
    n_others = "max(size) - 1"
    n_remaining = "max(size) - 1 - sum(beyond)"
    n_separated_pairs = (
        f"(sum(beyond) * ({n_others} + {n_remaining}) - sum(beyond * beyond)) / 2"
    )
    return endpoints.groupBy("vertex").agg(
        expr("1 + sum(beyond) AS mass"), expr(f"{n_separated_pairs} AS betweenness")
    )


def _sample_sources(vertices: DataFrame, n_sources: int) -> DataFrame:
    """Draw a stratified sample of sources as ``(block, slot, source, weight)``.

    Each block is hashed into ``n_sources`` strata. One vertex per stratum is sampled with
    probability proportional to its mass, and weighted by the stratum's total mass. In a block with
    at most ``n_sources`` vertices, each vertex is its own stratum.
    """
    vertex_hash = xxhash64("vertex")
    stratum = when(
        col("size") > n_sources, pmod(vertex_hash, lit(n_sources))
    ).otherwise(vertex_hash)
    sampling_key = -log(draw("vertex", seed=0)) / col("mass")
    strata = vertices.groupBy("component", stratum).agg(
        min_by("vertex", sampling_key).alias("source"), F.sum("mass").alias("weight")
    )
    slot = row_number().over(Window.partitionBy("component").orderBy("source")) - 1
    return strata.select(
        col("component").alias("block"), slot.alias("slot"), "source", "weight"
    )


def _slot_dtype(n_slots: int) -> np.dtype:
    return np.min_scalar_type(n_slots - 1).newbyteorder(">")


def _aggregate_messages(
    graph: Graph, messages: DataFrame, n_slots: int, update_rule: _UpdateRule
) -> ScratchTable:
    """Sum ``messages`` by vertex and slot, apply ``update_rule`` and materialize the result.

    The result has the message columns plus the ``slot`` and ``credit`` arrays. Each task streams
    its messages in vertex order and holds only one chunk in memory at a time.
    """
    slot_dtype = _slot_dtype(n_slots)
    chunk_size = max(1, _CELLS // n_slots)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def unpack(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(
            column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
        )
        items = np.frombuffer(column.buffers()[2][offsets[0] : offsets[-1]], dtype)
        return items, np.diff(offsets) // dtype.itemsize

    def to_csr(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat_indices = np.flatnonzero(matrix != 0)
        offsets = np.searchsorted(
            flat_indices, np.arange(len(matrix) + 1) * n_slots
        ).astype(np.int32)
        return (
            offsets,
            flat_indices.astype(np.int32) % n_slots,
            matrix.ravel()[flat_indices],
        )

    def pack(
        vertices: pa.RecordBatch, is_own: bool, matrix: np.ndarray
    ) -> pa.RecordBatch:
        offsets, slots, values = to_csr(matrix)
        vertices = vertices.append_column("is_own", pa.repeat(is_own, len(vertices)))
        for name, items in (("slots", slots.astype(slot_dtype)), ("values", values)):
            buffers = [
                None,
                pa.py_buffer(offsets * items.itemsize),
                pa.py_buffer(items),
            ]
            column = pa.Array.from_buffers(pa.binary(), len(vertices), buffers)
            vertices = vertices.append_column(name, column)
        return vertices

    def drop_empty(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pc.greater(pc.binary_length(rows["slots"]), 0))

    def sum_by_vertex(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        carryover = []
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                parts = [part.cast(batch.schema) for part in carryover]
                rows = pa.Table.from_batches([*parts, batch.slice(offset, chunk_size)])
                (rows,) = rows.combine_chunks().to_batches()
                vertex_changed = pc.not_equal(rows["vertex"][1:], rows["vertex"][:-1])
                is_group_start = np.append(
                    True, vertex_changed.to_numpy(zero_copy_only=False)
                )
                starts = np.flatnonzero(is_group_start)
                is_own = rows["is_own"].to_numpy(zero_copy_only=False)
                row_indices = np.cumsum(is_group_start) - 1 + len(starts) * is_own
                slots, counts = unpack(rows["slots"], slot_dtype)
                values, _ = unpack(rows["values"], np.dtype("<f8"))
                flat_indices = np.repeat(row_indices * n_slots, counts) + slots
                sums = np.bincount(flat_indices, values, 2 * len(starts) * n_slots)
                incoming, state = sums.reshape(2, -1, n_slots)
                mass = pa.array(np.maximum.reduceat(rows["mass"].to_numpy(), starts))
                vertices = (
                    rows.select(["vertex", "block"])
                    .take(starts)
                    .append_column("mass", mass)
                )
                yield vertices[:-1], incoming[:-1], state[:-1]
                carryover = [
                    pack(vertices[-1:], False, incoming[-1:]),
                    pack(vertices[-1:], True, state[-1:]),
                ]
        if carryover:
            yield vertices[-1:], incoming[-1:], state[-1:]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vertices, incoming, state in sum_by_vertex(batches):
            yield drop_empty(pack(vertices, False, incoming))
            yield drop_empty(pack(vertices, True, state))

    def update_vertices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vertices, incoming, state in sum_by_vertex(batches):
            values, credits = update_rule(
                vertices["mass"].to_numpy()[:, None], incoming, state
            )
            rows = pack(vertices, True, values)
            offsets, *arrays = to_csr(incoming[:, :0] if credits is None else credits)
            for name, items in zip(("slot", "credit"), arrays):
                rows = rows.append_column(
                    name, pa.ListArray.from_arrays(offsets, items)
                )
            yield drop_empty(rows)

    partitioned = graph.delivered(messages)
    if graph.has_hubs:
        partial_sums = partitioned.sortWithinPartitions("vertex").mapInArrow(
            pre_aggregate, messages.schema
        )
        partitioned = partial_sums.repartition("vertex")
    credit_schema = StructType.fromDDL("slot array<int>, credit array<double>")
    schema = StructType([*messages.schema, *credit_schema])
    return graph.store(
        partitioned.sortWithinPartitions("vertex").mapInArrow(update_vertices, schema)
    )


def _build_messages(graph: Graph, level: DataFrame) -> DataFrame:
    """Build messages from each vertex in ``level`` to itself and its neighbors."""
    messages = graph.messages(level.select("vertex", "block", "slots", "values"))
    return messages.fillna({"mass": 0}).select(_MESSAGE_COLUMNS)


def _count_paths(graph: Graph, sources: DataFrame, n_slots: int) -> list[ScratchTable]:
    """Count the shortest paths to each vertex with a multi-source BFS.

    Returns one table of counts per distance, starting at 1. In an undirected graph, edges never
    skip a level, so the last two levels are enough to detect visited vertices.
    """

    def keep_unvisited(
        mass: np.ndarray, n_paths: np.ndarray, visited: np.ndarray
    ) -> tuple:
        return np.where(visited == 0, n_paths, 0), None

    frontier = sources.selectExpr(
        "source AS vertex",
        "block",
        "0D AS mass",
        "true AS is_own",
        f"unhex(lpad(hex(slot), {2 * _slot_dtype(n_slots).itemsize}, '0')) AS slots",
    ).withColumn("values", lit(np.ones(1, "<f8").tobytes()))
    levels, prev_frontier = [], frontier.limit(0)
    while (
        level := _aggregate_messages(
            graph,
            _build_messages(graph, frontier).union(prev_frontier),
            n_slots,
            keep_unvisited,
        )
    ).n_rows:
        levels.append(level)
        prev_frontier = frontier
        frontier = level.rows.select(_MESSAGE_COLUMNS)
    return levels


def _accumulate_dependencies(
    graph: Graph, levels: list[ScratchTable], n_slots: int
) -> Iterator[DataFrame]:
    """Traverse the BFS levels in reverse, yielding each vertex's dependency scores as ``credit``.

    Contributions scale linearly with distance from the source, which avoids overestimating the
    source's neighbors (Geisberger, Sanders and Schultes, "Better approximation of betweenness
    centrality", 2008). Each level is released after it is processed.
    """

    def make_update_rule(distance: int) -> _UpdateRule:
        def propagate_dependencies(
            mass: np.ndarray, contributions: np.ndarray, n_paths: np.ndarray
        ) -> tuple:
            credits = n_paths * contributions * (distance / (distance + 1))
            outgoing = np.zeros_like(credits)
            return (
                np.divide(mass + credits, n_paths, outgoing, where=n_paths > 0),
                credits,
            )

        return propagate_dependencies

    contributions = []
    for distance, level in reversed(list(enumerate(levels, start=1))):
        messages = reduce(
            DataFrame.union, [level.rows.select(_MESSAGE_COLUMNS), *contributions]
        )
        dependencies = _aggregate_messages(
            graph, messages, n_slots, make_update_rule(distance)
        ).rows
        level.release()
        contributions = [_build_messages(graph, dependencies).filter("NOT is_own")]
        yield dependencies.select("vertex", "block", "slot", "credit").filter(
            "size(slot) > 0"
        )


def _apply_source_weights(credits: DataFrame, sources: DataFrame) -> DataFrame:
    """Multiply each credit by its source's weight, returning ``(vertex, betweenness)``."""
    weights = sources.groupBy("block").agg(
        expr("sort_array(collect_list(struct(slot, weight))).weight AS weights")
    )
    return (
        skew_join(credits, weights, "block")
        .selectExpr("vertex", "weights", "credit", "posexplode(slot) AS (n, slot)")
        .selectExpr("vertex", "credit[n] * weights[slot] AS betweenness")
    )


@stores_result
def betweenness(pairs: DataFrame, error: float = ERROR) -> DataFrame:
    """Estimate unnormalized betweenness centrality, returning ``(vertex, betweenness)``.

    Betweenness counts the pairs of other vertices whose shortest path passes through a vertex, with
    ties split evenly among paths. ``pairs`` must contain each undirected edge once.

    Estimates are unbiased. For a vertex that lies between a fraction ``q`` of its component's pairs,
    the standard error of that fraction is at most ``error * sqrt(q)``, regardless of graph size.
    This requires ``2 / error ** 2`` sources per block; results are exact for blocks up to that size.
    """
    if not 0 < error <= 1:
        raise ValueError("error must be above 0 and at most 1")
    n_sources = math.ceil(2 / error**2)
    pairs = stored(pairs)
    bridges = bridge_sides(pairs)
    bridge_scores = stored(_bridge_betweenness(bridges))
    block_edges = stored(pairs.join(add_reverse_edges(bridges), ["src", "dst"], "anti"))
    blocks = with_group_sizes(connected_components(block_edges))
    vertices = stored(blocks.join(bridge_scores, "vertex", "left").fillna({"mass": 1}))
    sources = stored(_sample_sources(vertices, n_sources))

    edges_with_mass = skew_join(
        add_reverse_edges(block_edges),
        vertices.selectExpr("vertex AS dst", "mass"),
        "dst",
    )
    # A message only carries the sources at one distance, which is rarely as many as half of them.
    with Graph(edges_with_mass, load=1 + n_sources // 50) as graph:
        credits = list(
            _accumulate_dependencies(
                graph, _count_paths(graph, sources, n_sources), n_sources
            )
        )
    partial_scores = bridge_scores.drop("mass").union(
        vertices.selectExpr("vertex", "0D")
    )
    if credits:
        partial_scores = partial_scores.union(
            _apply_source_weights(reduce(DataFrame.union, credits), sources)
        )
    return partial_scores.groupBy("vertex").agg(
        F.sum("betweenness").alias("betweenness")
    )

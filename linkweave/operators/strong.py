"""Strongly connected components (SCCs) and bow-tie decomposition of a directed graph."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, xxhash64
from pyspark.sql.types import ByteType, DoubleType

from linkweave.operators.blocks import Block, BlockGraph, StepResult
from linkweave.operators.component_stats import top_components
from linkweave.operators.components import connected_components, relabel
from linkweave.operators.edges import dyads, distinct_vertices
from linkweave.operators.graph import Graph, own_value
from linkweave.operators.ranking import get_top_k_rows
from linkweave.operators.skew import join_endpoints
from linkweave.sources.scratch import ScratchTable, store, stored, stores_result

# Trimming continues while an iteration retains at most this fraction of the edges.
_TRIM_THRESHOLD = 0.9
# Reachability bit flags set on each vertex by the traversal from the core.
_FROM_CORE, _TO_CORE, _CONNECTED = 1, 2, 4


def _build_bidirectional_edges(dyad_df: DataFrame) -> DataFrame:
    """Expand each dyad into one ``(src, dst, along, against)`` row per direction.

    ``along`` means the edge from ``src`` to ``dst`` exists; ``against`` means its reverse exists.
    """
    return dyad_df.selectExpr(
        "stack(2, low, high, upward, downward, high, low, downward, upward)"
        " AS (src, dst, along, against)"
    )


def _colour_vertices(edges: DataFrame, seed: int) -> DataFrame:
    """Colour each vertex by propagating the minimum rank forwards and backwards along the edges.

    Returns ``(vertex, upstream, downstream)``. Ranks are hashes, which give a different vertex
    order for each seed and never collide for 64-bit ids.
    """
    upstream = expr("min(if(is_own OR along, upstream, NULL))")
    downstream = expr("min(if(is_own OR against, downstream, NULL))")
    changed = (upstream < own_value("upstream")) | (
        downstream < own_value("downstream")
    )
    agg_exprs = [
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        changed.alias("changed"),
    ]
    rank = xxhash64(lit(seed), "vertex")
    with Graph(_build_bidirectional_edges(dyads(edges))) as graph:
        initial_state = {"upstream": rank, "downstream": rank, "changed": lit(True)}
        return graph.settle(
            graph.vertices.withColumns(initial_state),
            lambda state: graph.messages(state, "changed")
            .groupBy("vertex")
            .agg(*agg_exprs),
        )


def _trim_edges(edges: ScratchTable) -> ScratchTable:
    """Iteratively drop edges of vertices with zero in- or out-degree, until few are removed.

    A long path loses only its endpoints per iteration, so it is left to colouring, which halves it.
    """
    while edges.n_rows:
        endpoints = edges.rows.selectExpr(
            "stack(2, src, true, dst, false) AS (vertex, is_source)"
        )
        internal_vertices = (
            endpoints.groupBy("vertex")
            .agg(expr("bool_or(is_source) AND NOT bool_and(is_source) AS is_passable"))
            .filter("is_passable")
        )
        previous = edges
        edges = store(
            join_endpoints(edges.rows, internal_vertices.select("vertex"), "semi")
        )
        previous.release()
        if edges.n_rows > _TRIM_THRESHOLD * previous.n_rows:
            break
    return edges


def _label_cyclic_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for every vertex on a cycle, and possibly others.

    A vertex whose two colours match belongs to the SCC of the vertex with that rank. No cycle spans
    different colours, so the remaining vertices form independent subgraphs, which are trimmed and
    recoloured in parallel.
    """
    labels = [edges.toDF("vertex", "component").limit(0)]
    for seed in itertools.count():
        remaining = _trim_edges(store(edges))
        if not remaining.n_rows:
            return reduce(DataFrame.unionByName, labels)
        colours = _colour_vertices(remaining.rows, seed)
        assigned = colours.filter("upstream = downstream").selectExpr(
            "vertex", "upstream AS component"
        )
        min_ids = (
            assigned.groupBy("component")
            .agg(F.min("vertex"))
            .toDF("vertex", "component")
        )
        labels.append(relabel(assigned, min_ids))
        edges = (
            join_endpoints(remaining.rows, colours.filter("upstream <> downstream"))
            .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
            .select("src", "dst")
        )


@stores_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)``, labelling each SCC by its smallest vertex id.

    Mutual edges are contracted first. This takes few iterations regardless of diameter and leaves
    a much smaller and shallower graph for the directed search. Self-loops are ignored.
    """
    dyad_df = stored(dyads(edges))
    mutual = dyad_df.filter("upward AND downward").selectExpr(
        "low AS src", "high AS dst"
    )
    one_way = dyad_df.filter("upward <> downward").selectExpr(
        "if(upward, low, high) AS src", "if(upward, high, low) AS dst"
    )
    labels = stored(
        distinct_vertices(one_way)
        .join(connected_components(mutual), "vertex", "full")
        .selectExpr("vertex", "coalesce(component, vertex) AS component")
    )
    contracted = join_endpoints(one_way, labels).selectExpr(
        "src_component AS src", "dst_component AS dst"
    )
    return relabel(
        labels,
        _label_cyclic_vertices(stored(contracted.filter("src <> dst").distinct())),
    )


def _compute_min_degrees(graph: BlockGraph) -> DataFrame:
    """Return ``(vertex, through)``, where ``through`` is the minimum of in-degree and out-degree."""
    direction_bits = {"n_in": _FROM_CORE, "n_out": _TO_CORE}

    def count_partial_degrees(block: Block) -> StepResult:
        if not block.edges:
            return StepResult()
        slot, edge_masks = (block.edges[name].to_numpy() for name in ("slot", "passes"))
        counts = {
            name: np.bincount(slot, edge_masks & bit > 0)
            for name, bit in direction_bits.items()
        }
        return StepResult(pa.table({"slot": np.arange(slot[-1] + 1), **counts}))

    def aggregate_degrees(block: Block) -> dict:
        vertex = block.heard["vertex"].to_numpy()
        totals = (
            np.bincount(vertex, block.heard[name].to_numpy()) for name in direction_bits
        )
        return {"through": np.minimum(*totals)}

    return graph.finish(
        graph.advance(None, count_partial_degrees),
        aggregate_degrees,
        through=DoubleType(),
    ).rows


def _classify_bow_tie_regions(graph: BlockGraph, pivot: DataFrame) -> DataFrame:
    """Return ``(vertex, bow_tie_region)`` for every vertex, using the SCC of ``pivot`` as the core."""

    def propagate_flags(block: Block) -> StepResult:
        old_bits = (
            block.kept["bits"].to_numpy()
            if block.kept
            else np.zeros(len(block.ids), np.int8)
        )
        bits = old_bits.copy()
        if incoming := block.heard or block.marks:
            np.bitwise_or.at(
                bits, incoming["vertex"].to_numpy(), incoming["bits"].to_numpy()
            )
        state = pa.table({"bits": bits})
        changed_bits = bits ^ old_bits
        if not (block.edges and changed_bits.any()):
            return StepResult(kept=state)
        outgoing = (
            changed_bits[block.edges["sender"].to_numpy()]
            & block.edges["passes"].to_numpy()
        )
        slot = block.edges["slot"].to_numpy()[outgoing > 0]
        outgoing = outgoing[outgoing > 0]
        offsets = np.flatnonzero(np.diff(slot, prepend=-1))
        messages = {
            "slot": slot[offsets],
            "bits": np.bitwise_or.reduceat(outgoing, offsets),
        }
        return StepResult(pa.table(messages), state)

    all_flags = _FROM_CORE | _TO_CORE | _CONNECTED
    initial_state = graph.marking(
        pivot.selectExpr("vertex", f"tinyint({all_flags}) AS bits")
    )
    converged = graph.settle(initial_state, propagate_flags)
    reachability = graph.finish(
        converged, lambda block: {"bits": block.kept["bits"]}, bits=ByteType()
    )
    region = (
        when(col("bits") == all_flags, "core")
        .when(col("bits") == _CONNECTED | _TO_CORE, "in")
        .when(col("bits") == _CONNECTED | _FROM_CORE, "out")
        .when(col("bits") == _CONNECTED, "attached")
        .otherwise("disconnected")
    )
    return reachability.rows.select("vertex", region.alias("bow_tie_region"))


@stores_result
def bow_tie(edges: DataFrame) -> DataFrame:
    """Classify each vertex as core, in, out, attached or disconnected.

    Returns ``(vertex, bow_tie_region)``. The core is the largest SCC, which almost always contains
    the vertex with the highest minimum of in- and out-degree. A traversal from that pivot confirms
    this if its SCC is larger than every other region, because no SCC spans two regions. The full
    SCC decomposition is computed only as a fallback.
    """
    dyad_table = store(dyads(edges))
    adjacency = _build_bidirectional_edges(dyad_table.rows)
    mask = (
        f"tinyint({_CONNECTED} + {_FROM_CORE} * int(along) + {_TO_CORE} * int(against))"
    )
    with BlockGraph(
        adjacency.selectExpr("src", "dst", f"{mask} AS passes"), dyad_table.n_rows
    ) as graph:
        min_degrees = _compute_min_degrees(graph)

        def classify(pivot: DataFrame) -> DataFrame:
            return _classify_bow_tie_regions(graph, stored(pivot))

        sizes = {
            name: count_if(col("bow_tie_region") == name)
            for name in ("core", "in", "out", "attached", "disconnected")
        }
        candidate = store(
            classify(get_top_k_rows(min_degrees, 1, by="through", ties="vertex")),
            **sizes,
        )
        if all(
            candidate.metrics["core"] > candidate.metrics[name]
            for name in sizes
            if name != "core"
        ):
            return candidate.rows
        labels = strong_components(adjacency.filter("along"))
        return classify(top_components(labels, 1).selectExpr("component AS vertex"))

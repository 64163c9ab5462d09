"""Bridge detection in a number of steps that is logarithmic in the graph size.

A bridge is an edge whose removal splits a component. A spanning forest is built by contraction.
An Euler tour of each tree traverses every tree edge once in each direction, and visits exactly
that edge's subtree in between. Pointer jumping along the tour therefore aggregates all subtrees,
regardless of tree depth. Long tours are contracted first, which keeps the shuffle volume
proportional to the graph size.

Every edge gets a 128-bit fingerprint. In the XOR over all edge endpoints in a subtree, internal
edges cancel and only cut edges remain. A tree edge is thus a bridge when that XOR equals its own
fingerprint, barring a 128-bit collision (Pritchard and Thurimella, "Fast computation of small cuts
via cycle space sampling", 2011).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from linkweave.operators.components import connected_components
from linkweave.operators.edges import add_reverse_edges
from linkweave.operators.graph import step_settings
from linkweave.operators.skew import HotKeys, join_endpoints, skew_join
from linkweave.session import MIN_ROWS_PER_TASK, get_row_limit, settings
from linkweave.sources.scratch import ScratchTable, store, stored, stores_result

# Column names and hash seeds for the two 64-bit halves of an edge fingerprint.
_FINGERPRINT_SEEDS = {"cut_high": 1, "cut_low": 2}


def _edge_fingerprint(src_col: str, dst_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), least(src_col, dst_col), greatest(src_col, dst_col))


@stores_result
def spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return the edges ``(src, dst)`` of a spanning forest of ``pairs``.

    In each round, every vertex selects the edge to its lowest-ranked neighbour. The resulting trees
    are contracted into the vertices of a graph at most half the size.
    """
    remaining = store(
        pairs.selectExpr("src", "dst", "src AS pair_src", "dst AS pair_dst")
    )
    forest = [pairs.select("src", "dst").limit(0)]
    while remaining.n_rows:
        rank = xxhash64(lit(len(forest)), "dst")
        selected_edges = stored(
            add_reverse_edges(remaining.rows)
            .groupBy("src")
            .agg(F.min(struct(rank, "dst", "pair_src", "pair_dst")).alias("hook"))
            .select("src", "hook.dst", "hook.pair_src", "hook.pair_dst")
        )
        forest.append(selected_edges.select("pair_src", "pair_dst"))
        label_cols = ("src_component", "dst_component")
        cross_edges = (
            join_endpoints(remaining.rows, connected_components(selected_edges))
            .filter("src_component <> dst_component")
            .groupBy(
                least(*label_cols).alias("src"), greatest(*label_cols).alias("dst")
            )
            .agg(F.min(struct("pair_src", "pair_dst")).alias("pair"))
        )
        previous = remaining
        remaining = store(cross_edges.select("src", "dst", "pair.*"))
        previous.release()
    return reduce(DataFrame.union, forest).distinct()


def _build_euler_tours(forest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the arcs ``(src, dst)`` of each tree's Euler tour, with pointers to their successors.

    A tour that enters a vertex from one neighbour exits to the next neighbour in order, and ends at
    the tree's smallest id. One incoming arc per vertex holds the XOR of the fingerprints of that
    vertex's edges in ``pairs``.
    """
    arcs = add_reverse_edges(forest)
    numbered = stored(HotKeys.of(arcs, "dst").number(arcs, ["src"]))
    incident_edges = add_reverse_edges(pairs).groupBy(col("dst").alias("vertex"))
    xor_aggs = [
        bit_xor(_edge_fingerprint("src", "dst", seed)).alias(name)
        for name, seed in _FINGERPRINT_SEEDS.items()
    ]
    vertices = (
        numbered.filter("position = 1")
        .selectExpr("dst AS vertex", "src AS first")
        .join(incident_edges.agg(*xor_aggs), "vertex")
        .join(connected_components(forest), "vertex")
        .withColumnRenamed("vertex", "dst")
    )
    successors = numbered.selectExpr(
        "dst", "position - 1 AS position", "src AS following"
    )
    return (
        skew_join(numbered, vertices, "dst")
        .join(successors, ["dst", "position"], "left")
        .selectExpr(
            "src",
            "dst",
            "component",
            "dst AS next_src",
            "coalesce(following, if(dst = component, NULL, first)) AS next_dst",
            "1L AS n_arcs",
            *(f"if(position = 1, {name}, 0) AS {name}" for name in _FINGERPRINT_SEEDS),
        )
    )


def _pointer_jump(arcs: DataFrame) -> DataFrame:
    """Merge each arc's totals with its successor's and double the distance its pointer spans."""
    successors = arcs.toDF(*(f"ahead_{name}" for name in arcs.columns))
    # An arc with no successor joins to itself, which avoids hot join keys.
    join_condition = expr(
        "if(next_dst IS NULL, src, next_src) = ahead_src AND coalesce(next_dst, dst) = ahead_dst"
    )
    return arcs.join(successors.hint("shuffle_hash"), join_condition).selectExpr(
        "src",
        "dst",
        "component",
        "ahead_next_src AS next_src",
        "ahead_next_dst AS next_dst",
        "n_arcs + if(next_dst IS NULL, 0, ahead_n_arcs) AS n_arcs",
        *(
            f"{name} ^ if(next_dst IS NULL, 0, ahead_{name}) AS {name}"
            for name in _FINGERPRINT_SEEDS
        ),
    )


def _coin_flip(round_no: int, src: str = "src", dst: str = "dst") -> Column:
    """Return a hash-based random flag per arc and round, always false for a null ``dst``."""
    return col(dst).isNotNull() & (xxhash64(lit(round_no), src, dst) < 0)


def _merge_successors(arcs: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each arc with a successor in ``candidates``, merge in its totals and point past it."""
    successors = candidates.toDF(*(f"ahead_{name}" for name in candidates.columns))
    join_condition = expr("next_src = ahead_src AND next_dst = ahead_dst")
    return arcs.join(
        successors.hint("shuffle_hash"), join_condition, "left"
    ).selectExpr(
        "src",
        "dst",
        "component",
        "if(ahead_dst IS NULL, next_src, ahead_next_src) AS next_src",
        "if(ahead_dst IS NULL, next_dst, ahead_next_dst) AS next_dst",
        "n_arcs + coalesce(ahead_n_arcs, 0) AS n_arcs",
        *(
            f"{name} ^ coalesce(ahead_{name}, 0) AS {name}"
            for name in _FINGERPRINT_SEEDS
        ),
    )


def _compute_suffix_totals(arcs: DataFrame) -> DataFrame:
    """Compute the arc count and fingerprint XOR from each arc to the end of its tour.

    Pointer jumping shuffles every arc once per doubling, so the tours are contracted first. Each
    round removes the randomly flagged arcs whose successor is not flagged: about a quarter of all
    arcs, and never two consecutive ones. This repeats until all jumps combined cost as much as one
    jump over the full tours. Totals for removed arcs are then backfilled from their successors.
    """
    spark = arcs.sparkSession
    n_open = count("next_dst")

    def store_step(df: DataFrame, n_rows: int) -> ScratchTable:
        with settings(spark, step_settings(spark, n_rows)):
            return store(df, n_open=n_open)

    table, levels = store(arcs, n_open=n_open), []
    target_rows = max(
        get_row_limit(spark, MIN_ROWS_PER_TASK),
        table.n_rows / (table.n_rows.bit_length() or 1),
    )
    while table.metrics["n_open"] and table.n_rows > target_rows:
        flag = _coin_flip(len(levels))
        next_flag = _coin_flip(len(levels), "next_src", "next_dst")
        removed_arcs = table.rows.filter(flag & ~next_flag)
        levels.append((table, removed_arcs, flag))
        contracted = _merge_successors(table.rows.filter(next_flag), removed_arcs)
        table = store_step(
            contracted.union(table.rows.filter(~flag & ~next_flag)), table.n_rows
        )
    while table.metrics["n_open"]:
        previous = table
        table = store_step(_pointer_jump(table.rows), table.n_rows)
        previous.release()
    totals = table.rows
    for previous, removed_arcs, flag in reversed(levels):
        successors = totals.filter(~flag).withColumn("next_src", lit(None))
        totals = totals.union(
            store_step(
                _merge_successors(removed_arcs, successors), previous.n_rows
            ).rows
        )
        previous.release()
    return totals


@stores_result
def bridge_sides(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, component, n_beyond, size)`` for each bridge, in one direction only.

    ``pairs`` must be materialized and contain each undirected edge once. ``size`` is the
    component's vertex count, and ``n_beyond`` is the vertex count on the ``dst`` side.
    """
    arcs = _compute_suffix_totals(_build_euler_tours(spanning_forest(pairs), pairs))
    subtrees = arcs.groupBy(
        least("src", "dst"), greatest("src", "dst"), "component"
    ).agg(
        max_by("src", "n_arcs").alias("src"),
        max_by("dst", "n_arcs").alias("dst"),
        expr("(max(n_arcs) - min(n_arcs) + 1) DIV 2 AS n_beyond"),
        *(bit_xor(name).alias(name) for name in _FINGERPRINT_SEEDS),
    )
    for name, seed in _FINGERPRINT_SEEDS.items():
        subtrees = subtrees.filter(col(name) == _edge_fingerprint("src", "dst", seed))
    bridge_edges = stored(subtrees.select("src", "dst", "component", "n_beyond"))
    sizes = arcs.groupBy("component").agg(expr("count(*) DIV 2 + 1 AS size"))
    return skew_join(bridge_edges, sizes, "component").select(
        *bridge_edges.columns, "size"
    )


@stores_result
def bridges(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, component, n_cut_off)``: each bridge and the size of its smaller side.

    ``pairs`` must contain each undirected edge once.
    """
    return bridge_sides(stored(pairs)).selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "component",
        "least(n_beyond, size - n_beyond) AS n_cut_off",
    )

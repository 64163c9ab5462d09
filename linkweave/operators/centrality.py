"""PageRank centrality for directed graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType

from linkweave.operators.blocks import Block, BlockGraph, StepResult
from linkweave.operators.edges import as_edges
from linkweave.operators.skew import HotKeys
from linkweave.sources.scratch import store, stores_result

DAMPING = 0.85
PAGE_RANK_ROUNDS = 20


@stores_result
def page_rank(
    edges: DataFrame, rounds: int = PAGE_RANK_ROUNDS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(vertex, score)`` after exactly ``rounds`` PageRank iterations. Scores sum to 1.

    Each iteration shuffles one value per block and destination vertex. Dangling vertices (those
    with no outgoing edges) distribute their score evenly across all vertices, using per-block
    totals sent with the messages. Scores average 1 until they are normalized at the end, when the
    vertex count is known. Duplicate edges and self-loops do not contribute.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")

    def compute_scores(block: Block) -> np.ndarray:
        scores = np.ones(len(block.ids))
        if block.shared:
            dangling_mass, n_vertices = (
                column.to_numpy().sum() for column in block.shared.columns
            )
            scores *= 1 - damping + damping * dangling_mass / n_vertices
        if block.heard:
            vertex, contributions = (
                block.heard[name].to_numpy() for name in ("vertex", "part")
            )
            scores += damping * np.bincount(vertex, contributions, len(scores))
        return scores

    def run_superstep(block: Block) -> StepResult:
        scores = compute_scores(block)
        dangling_mass = scores[block.is_own & (block.degree == 0)].sum()
        totals = pa.table(
            {"stranded": [dangling_mass], "n_vertices": [block.is_own.sum()]}
        )
        if not block.edges:
            return StepResult(shared=totals)
        slot, sender, weight = (
            block.edges[n].to_numpy() for n in ("slot", "sender", "weight")
        )
        contributions = np.bincount(
            slot, (scores / np.maximum(block.degree, 1))[sender] * weight
        )
        return StepResult(
            pa.table({"slot": np.arange(len(contributions)), "part": contributions}),
            shared=totals,
        )

    edge_table = store(as_edges(edges))
    if HotKeys.of(edge_table.rows, "src", "dst"):
        # Deduplicate to avoid skew: all copies of an edge would go to the same block.
        edge_table = store(edge_table.rows.distinct())
    weighted_edges = edge_table.rows.withColumn("weight", expr("tinyint(src <> dst)"))
    with BlockGraph(weighted_edges, edge_table.n_rows // 2) as graph:
        messages = graph.advance(None, run_superstep, rounds)
        result = graph.finish(
            messages, lambda block: {"score": compute_scores(block)}, score=DoubleType()
        )
    return result.rows.withColumn("score", col("score") / max(result.n_rows, 1))

"""Topic classification for all articles by label propagation from editor-labelled articles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_type

from linkweave.functions.ids import is_held_out
from linkweave.learning.evaluation import Evaluated
from linkweave.operators.blocks import Block, BlockGraph, StepResult
from linkweave.operators.edges import add_reverse_edges, dyads
from linkweave.operators.skew import skew_join
from linkweave.sources.scratch import store, stored

PROPAGATION_ROUNDS = 5
# A reciprocal link is much stronger evidence of a shared topic than a one-way link.
MUTUAL_WEIGHT = 4.0
# Fraction of a topic's confidence retained at each hop.
RETENTION = 0.9

# Fixed-point scale for votes, so that ties do not depend on summation order.
_VOTE_SCALE = 2**40


def propagate_topics(
    edges: DataFrame, seeds: DataFrame, rounds: int = PROPAGATION_ROUNDS
) -> DataFrame:
    """Propagate ``(vertex, topic, confidence)`` seeds and return ``(vertex, topic)``.

    The topic is null if no seed is within reach. In each round a vertex adopts the topic with the
    highest total confidence from its own seed and its neighbours. Each edge weight is divided by
    the square roots of both endpoints' weighted degrees, so hubs do not dominate (Zhou et al.,
    "Learning with local and global consistency", 2003). A vertex propagates only its top topic, so
    the cost does not grow with the number of topics.
    """
    topic_type = seeds.schema["topic"].dataType
    columns = {
        "vertex": pa.int32(),
        "topic": to_arrow_type(topic_type),
        "confidence": pa.float64(),
    }
    empty_labels = pa.schema(columns).empty_table()

    def to_fixed_point(votes: np.ndarray) -> np.ndarray:
        return np.rint(votes * _VOTE_SCALE)

    def sum_votes(votes: pa.Table, key: str) -> pa.Table:
        totals = votes.group_by([key, "topic"], use_threads=False).aggregate(
            [("votes", "sum")]
        )
        return totals.select([key, "topic", "votes_sum"]).rename_columns(
            [key, "topic", "votes"]
        )

    def select_top_topics(block: Block) -> pa.Table:
        """Return each vertex's current top topic as ``(vertex, topic, confidence)``."""
        labels = block.marks or empty_labels
        scale = 1 / np.sqrt(block.degree)
        if not block.kept:
            return labels
        if block.kept["is_later"][0].as_py():
            max_aggs = [("topic", "max"), ("confidence", "max")]
            labels = labels.group_by("vertex", use_threads=False).aggregate(max_aggs)
            labels = labels.select(["vertex", "topic_max", "confidence_max"])
            labels = labels.rename_columns(empty_labels.column_names)
        seed_votes = to_fixed_point(
            labels["confidence"].to_numpy() / scale[labels["vertex"].to_numpy()]
        )
        votes = pa.table(
            {"vertex": labels["vertex"], "topic": labels["topic"], "votes": seed_votes}
        )
        if block.heard:
            votes = pa.concat_tables([votes, block.heard.select(votes.column_names)])
        sort_keys = [(name, "descending") for name in ("vertex", "votes", "topic")]
        ranked = sum_votes(votes, "vertex").sort_by(sort_keys)
        best = ranked.filter(np.diff(ranked["vertex"].to_numpy(), prepend=-1) != 0)
        # Votes already include the sender's scale; apply the receiver's to the winning total.
        confidence = (
            best["votes"].to_numpy() / _VOTE_SCALE * scale[best["vertex"].to_numpy()]
        )
        return best.drop_columns("votes").append_column(
            "confidence", pa.array(confidence)
        )

    def send_votes(block: Block) -> StepResult:
        state = pa.table({"is_later": [block.kept is not None]})
        if not block.edges:
            return StepResult(kept=state)
        messages = block.edges.join(
            select_top_topics(block), "sender", "vertex", "inner", use_threads=False
        )
        scale = 1 / np.sqrt(block.degree[messages["sender"].to_numpy()])
        votes = (
            RETENTION
            * messages["weight"].to_numpy()
            * scale
            * messages["confidence"].to_numpy()
        )
        votes = pa.table(
            {
                "slot": messages["slot"],
                "topic": messages["topic"],
                "votes": to_fixed_point(votes),
            }
        )
        return StepResult(sum_votes(votes, "slot").sort_by("slot"), state)

    def finalize_topics(block: Block) -> dict:
        best = select_top_topics(block)
        row_idx = np.full(len(block.ids), -1)
        row_idx[best["vertex"].to_numpy()] = np.arange(len(best))
        return {"topic": best["topic"].take(pa.array(row_idx, mask=row_idx < 0))}

    weight_expr = f"if(upward AND downward, {MUTUAL_WEIGHT}D, 1D) AS weight"
    weighted_edges = store(
        dyads(edges).selectExpr("low AS src", "high AS dst", weight_expr)
    )
    seeds = seeds.selectExpr(
        "vertex", "topic", "double(confidence) AS confidence"
    ).dropna()
    with BlockGraph(
        add_reverse_edges(weighted_edges.rows), 2 * weighted_edges.n_rows, seeds
    ) as graph:
        result = graph.finish(
            graph.advance(None, send_votes, rounds), finalize_topics, topic=topic_type
        )
    weighted_edges.release()
    return result.rows


def classify_topics(
    articles: DataFrame, edges: DataFrame, page_topics: DataFrame
) -> Evaluated:
    """Return ``(page_id, label_use, predicted_topic)`` per article, and the held-out accuracy.

    Held-out labels are used only for evaluation. Articles that no label reaches fall back to the
    most common training topic.
    """
    label_use = (
        when(col("topic").isNull(), "none")
        .when(is_held_out("page_id"), "test")
        .otherwise("train")
    )
    labelled = articles.select("page_id").join(page_topics, "page_id", "left")
    labelled = stored(labelled.withColumn("label_use", label_use))
    training = labelled.where("label_use = 'train'").select("page_id", "topic")
    # Encode each topic as its smallest training page id: integers aggregate faster than strings.
    topic_code = F.min("page_id").alias("code")
    topics = stored(
        training.groupBy("topic").agg(count("*").alias("n_labels"), topic_code)
    )
    most_common_code = topics.selectExpr(
        "min_by(code, struct(-n_labels, topic))"
    ).first()[0]
    seeds = skew_join(training, topics, "topic").selectExpr(
        "page_id AS vertex", "code AS topic", "1 / sqrt(n_labels) AS confidence"
    )
    encoded = labelled.join(
        propagate_topics(edges, seeds).toDF("page_id", "code"), "page_id", "left"
    )
    encoded = stored(
        encoded.withColumn("code", coalesce("code", lit(most_common_code)))
    )
    predictions = store(
        skew_join(
            encoded,
            topics.selectExpr("code", "topic AS predicted_topic"),
            "code",
            "left",
        ),
        accuracy=expr(
            "avg(if(label_use = 'test', int(predicted_topic <=> topic), NULL))"
        ),
    )
    rows = predictions.rows.select("page_id", "label_use", "predicted_topic")
    return Evaluated(
        rows, "accuracy on held-out topics", predictions.metrics["accuracy"]
    )

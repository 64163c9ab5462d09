"""Suggestions of new partners, from the partners that two vertices already share.

The fewer partners a shared partner has, the more it says about the two. Candidates are therefore
ranked by the degree of their most exclusive shared partner. Ties go to the better connected
candidate, then to the smaller id. Under that one rule the suggestions are exact at every degree,
although the partners of a hub are never paired with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, inline, row_number

from linkweave.functions.ids import is_held_out
from linkweave.learning.evaluation import Evaluated
from linkweave.operators.edges import add_reverse_edges, out_degrees, distinct_vertices
from linkweave.operators.skew import HotKeys, join_endpoints
from linkweave.session import estimate_task_count
from linkweave.sources.scratch import store, stores_result

SUGGESTIONS_PER_VERTEX = 10

# A vertex offers its ranked partners in arrays of this length.
_CHUNK_SIZE = 32


def _max_position_sql(k: int) -> str:
    """SQL for how far down the partners of ``src`` the vertex ``dst`` has to look."""
    return f"least(dst_degree + {k}, src_degree)"


def _generate_candidates(partners: DataFrame, k: int) -> DataFrame:
    """``(vertex, suggested_id, degree, shared_degree)``: what could place through each partner.

    Through one partner all candidates tie, so they rank in the same order for everyone. A vertex of
    degree ``d`` has to skip at most ``d`` of them, and nothing past position ``d + k`` can reach
    its top ``k`` that way.
    """
    ranked = HotKeys.of(partners, "src").number(partners, [desc("dst_degree"), "dst"])
    offer = expr("struct(position, dst AS suggested_id, dst_degree AS degree)")
    chunks = ranked.groupBy("src", expr(f"(position - 1) DIV {_CHUNK_SIZE} AS chunk"))
    offers = chunks.agg(collect_list(offer).alias("offers"))
    requests = partners.selectExpr(
        "dst AS vertex",
        "src",
        "src_degree AS shared_degree",
        f"{_max_position_sql(k)} AS last_position",
        f"explode(sequence(0, ({_max_position_sql(k)} - 1) DIV {_CHUNK_SIZE})) AS chunk",
    )
    found = HotKeys.of(requests, "src", "chunk").join(requests, offers.hint("merge"))
    return (
        found.select("vertex", "shared_degree", "last_position", inline("offers"))
        .filter("position <= last_position")
        .select("vertex", "suggested_id", "degree", "shared_degree")
    )


@stores_result
def suggest_partners(pairs: DataFrame, k: int = SUGGESTIONS_PER_VERTEX) -> DataFrame:
    """``(vertex, suggested_id, place)``: up to ``k`` partners of partners for each vertex.

    ``pairs`` is stored and holds each undirected edge once.
    """
    edges = add_reverse_edges(pairs)
    n_offered = expr(f"coalesce(sum({_max_position_sql(k)}), 0)")
    table = store(join_endpoints(edges, out_degrees(edges)), n_offered=n_offered)
    partners = table.rows
    n_tasks = estimate_task_count(pairs.sparkSession, table.metrics["n_offered"])
    taken = partners.selectExpr(
        "src AS vertex",
        "dst AS suggested_id",
        "dst_degree AS degree",
        "0L AS shared_degree",
    )
    offered = (
        _generate_candidates(partners, k)
        .filter("vertex <> suggested_id")
        .unionByName(taken)
    )
    receivers = partners.selectExpr(
        "dst AS vertex", f"explode(sequence(1, {_max_position_sql(k)}))"
    )
    crowded = HotKeys.of(receivers, "vertex")

    def leading(rows: DataFrame, *group: str) -> DataFrame:
        order = ["shared_degree", desc("degree"), "suggested_id"]
        place = row_number().over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn("place", place).filter(col("place") <= k)

    # One shuffle serves both to drop repeats and to rank. A crowded vertex is ranked in parts.
    distinct = (
        crowded.partition(offered, "suggested_id", n_tasks)
        .groupBy(*crowded.join_keys, "suggested_id", "degree")
        .agg(F.min("shared_degree").alias("shared_degree"))
    )
    best = leading(distinct.filter("shared_degree > 0"), *crowded.join_keys)
    return (leading(best, "vertex") if crowded else best).select(
        "vertex", "suggested_id", "place"
    )


def evaluate_link_suggestions(pairs: DataFrame) -> Evaluated:
    """Suggestions made without the held-out stored ``pairs``, and the share of those they find.

    Only hidden pairs whose two vertices both occur in a visible pair count, once per direction.
    """
    is_hidden = is_held_out("src", "dst")
    suggestions = suggest_partners(pairs.filter(~is_hidden))
    findable = join_endpoints(
        pairs.filter(is_hidden), distinct_vertices(pairs.filter(~is_hidden))
    )
    wanted = add_reverse_edges(findable).toDF("vertex", "suggested_id")
    outcome = wanted.join(suggestions, ["vertex", "suggested_id"], "left")
    share = outcome.selectExpr("try_divide(count(place), count(*))").first()[0]
    return Evaluated(suggestions, "share of hidden pairs suggested", share)

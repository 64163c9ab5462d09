"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from linkweave.operators.clusters import ClusteredGraph
from linkweave.operators.edges import degrees
from linkweave.operators.graph import own_value
from linkweave.operators.links import LINK_COLUMNS
from linkweave.sources.scratch import stored

HOT_TARGET_SHARE = 0.001
PERCENTILES = (25, 50, 75, 90, 99)
REACH_HOPS = 4

# Log2 of the HyperLogLog bucket counts. The standard errors are about 0.8% and 3.3%.
_TOTALS_PRECISION = 14
_REACH_PRECISION = 10
# Size of a full reachability sketch, as an equivalent number of narrow rows.
_REACH_ROW_WEIGHT = 16
# Number of hops per Spark job before the sketches are checkpointed to truncate the lineage.
_HOPS_PER_JOB = 4
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Number of intermediate groups in the two-stage merge of per-task sketches.
_MERGE_GROUPS = 64


def estimate_link_totals(pagelinks: DataFrame) -> DataFrame:
    """Estimate link totals per source namespace, plus an overall ``all`` row.

    Returns ``(namespace, n_rows, n_sources, n_targets, n_links)``. ``n_rows`` is exact and the
    distinct counts are approximate. The links are scanned once and only sketches are shuffled.
    """
    inputs = {
        "n_sources": "pl_from",
        "n_targets": "pl_target_id",
        "n_links": xxhash64(*LINK_COLUMNS),
    }
    namespace = expr("coalesce(string(pl_from_namespace), 'unknown') AS namespace")
    sketches = stored(
        pagelinks.dropna(subset=LINK_COLUMNS)
        .groupBy(namespace, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(inputs[name], _TOTALS_PRECISION).alias(name)
                for name in inputs
            ),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in inputs),
    ]
    overall = sketches.agg(lit("all").alias("namespace"), *agg_exprs)
    return sketches.groupBy("namespace").agg(*agg_exprs).unionByName(overall)


def find_hot_targets(
    pagelinks: DataFrame, min_share: float = HOT_TARGET_SHARE
) -> DataFrame:
    """Return ``(pl_target_id, n_links)`` for targets with more than ``min_share`` of the raw links.

    The frequent-items sketch never underestimates, and at this size overestimates by less than a
    third of ``min_share``. There are no false negatives, and false positives are near the threshold.
    """
    n_reported = round(2 / min_share)
    n_tracked = round(16 / min_share)
    sketches = (
        pagelinks.filter("pl_target_id IS NOT NULL")
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(pl_target_id, {n_tracked}) AS sketch"),
        )
    )
    merged = sketches.groupBy(lit(True).alias("has_rows")).agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
    )
    top_targets = merged.selectExpr(
        "n_rows",
        f"inline(approx_top_k_estimate(sketch, {n_reported})) AS (pl_target_id, n_links)",
    )
    return top_targets.filter(col("n_links") > col("n_rows") * min_share).drop("n_rows")


def estimate_degree_percentiles(
    edges: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate ``(kind, percentile, degree)`` over the non-zero in, out and mutual degrees."""
    vertex_degrees = stored(degrees(edges)).toDF("vertex", "in", "out", "mutual")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("degree", fractions, _PERCENTILE_ACCURACY)
    return (
        vertex_degrees.unpivot("vertex", None, "kind", "degree")
        .filter("degree > 0")
        .groupBy("kind")
        .agg(lit(list(percentiles)).alias("percentile"), estimates.alias("degree"))
        .select("kind", inline(arrays_zip("percentile", "degree")))
    )


def estimate_reach(pairs: DataFrame, max_hops: int = REACH_HOPS) -> DataFrame:
    """Estimate the number of vertices within 1 to ``max_hops`` hops of each vertex.

    Returns ``(vertex, hops, n_reached)``. ``pairs`` must contain each undirected edge once. Each
    vertex keeps a sketch of its reachable set, at most about a kilobyte, and merges in its
    neighbours' sketches once per hop (Boldi, Rosa and Vigna, "HyperANF", 2011). Sketches are
    shuffled only between clusters of neighbours.
    """
    with ClusteredGraph(pairs, hll_union_agg, load=_REACH_ROW_WEIGHT) as graph:
        state = graph.start(hll_sketch_agg("sender", _REACH_PRECISION))
        estimate_expr = "hll_sketch_estimate(value)"
        count_cols = [f"within_{hops}" for hops in range(1, max_hops + 1)]
        for hops in range(1, max_hops):
            if not hops % _HOPS_PER_JOB:
                state = graph.checkpoint(state)
            *previous_cols, current_col = count_cols[:hops]
            previous_counts = (own_value(name).alias(name) for name in previous_cols)
            state = graph.step(
                state, *previous_counts, own_value(estimate_expr).alias(current_col)
            )
        estimates = graph.by_vertex(state).withColumn(
            count_cols[-1], expr(estimate_expr)
        )
        running_max = (
            greatest(lit(1), *count_cols[: index + 1]) for index in range(max_hops)
        )
        table = graph.store(
            estimates.select("vertex", array(*running_max).alias("counts"))
        )
    by_hops = table.rows.selectExpr(
        "vertex", "posexplode(counts) AS (index, n_reached)"
    )
    return by_hops.selectExpr("vertex", "index + 1 AS hops", "n_reached")

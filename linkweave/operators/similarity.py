"""Exact set-similarity join of vertices on their out-neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from linkweave.operators.skew import HotKeys, join_endpoints, skew_join
from linkweave.session import MAX_ROWS_PER_KEY, get_row_limit
from linkweave.sources.scratch import store, stored, stores_result

MIN_SHARED = 3
MIN_JACCARD = 0.5

# Subtracted from a bound before rounding up, so floating-point error cannot prune a valid pair.
_FLOAT_TOLERANCE = 1e-6
# Maximum targets per source to collect into an array. Longer lists are compared row by row.
_MAX_ARRAY_LENGTH = 1000


def _build_target_lists(edges: DataFrame, min_size: int) -> DataFrame:
    """Rank each source's targets by ascending in-degree, keeping those with multiple sources.

    Returns ``(src, dst, size, bits, n_left)``. ``n_left`` counts the current and subsequent targets,
    an upper bound on the overlap if the first match is at this position. ``bits`` is a 64-bit
    signature of the source, with each of its targets hashed to one bit.
    """
    hot_sources, hot_targets = HotKeys.of_each(edges, ["src"], ["dst"])
    in_degrees = edges.groupBy("dst").agg(count("*").alias("popularity"))
    entries = hot_targets.join(edges.select("src", "dst").dropna(), in_degrees)
    signature = expr("bit_or(shiftleft(1L, pmod(hash(dst), 64)))")
    return (
        hot_sources.number(
            entries, ["popularity", "dst"], size=count("*"), bits=signature
        )
        .filter((col("size") >= min_size) & (col("popularity") > 1))
        .selectExpr("src", "dst", "size", "bits", "size - position + 1 AS n_left")
    )


def _count_shared_by_arrays(adjacency: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count shared targets by array intersection, for candidate pairs with short target lists.

    Returns ``(src, other, total_size, n_shared)``.
    """
    arrays = adjacency.groupBy(col("src").alias("vertex")).agg(
        collect_list("dst").alias("targets")
    )
    return join_endpoints(
        candidates.withColumnRenamed("other", "dst"), arrays
    ).selectExpr(
        "src",
        "dst AS other",
        "total_size",
        "bigint(size(array_intersect(src_targets, dst_targets))) AS n_shared",
    )


def _count_shared_by_rows(adjacency: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count shared targets with row-level joins, for target lists of any length.

    Returns ``(src, other, total_size, n_shared)``, omitting candidate pairs with no overlap.
    """
    targets = adjacency.select("src", "dst")
    return (
        skew_join(targets, candidates, "src")
        .join(targets.toDF("other", "dst"), ["other", "dst"], "semi")
        .groupBy("src", "other", "total_size")
        .agg(count("*").alias("n_shared"))
    )


@stores_result
def similar_sources(
    edges: DataFrame, min_shared: int = MIN_SHARED, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Return ``(src, dst, n_shared, jaccard)`` for all sources ``src < dst`` with similar targets.

    ``edges`` must be deduplicated and materialized. Candidates come from prefix filtering: with
    targets sorted by ascending frequency, two similar sources must share one of their first few
    targets. Frequent targets therefore count towards the overlap without generating a candidate for
    every pair of their sources (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). Upper bounds on the overlap prune more candidates, and the rest are verified
    exactly. None of the filters produces false negatives.
    """
    if min_shared < 1 or not 0 < min_jaccard <= 1:
        raise ValueError("min_shared must be at least 1 and min_jaccard in (0, 1]")

    def get_min_overlap(total_size: Column) -> Column:
        overlap = total_size * (min_jaccard / (1 + min_jaccard))
        return greatest(ceil(overlap - _FLOAT_TOLERANCE), lit(min_shared))

    adjacency = stored(_build_target_lists(edges, min_shared))
    size = col("size")
    index_prefixes = adjacency.filter(col("n_left") >= get_min_overlap(size * 2))
    probe_prefixes = adjacency.filter(
        col("n_left") >= get_min_overlap(size * (1 + min_jaccard))
    )
    probe_prefixes = probe_prefixes.toDF(
        "other", "dst", "other_size", "other_bits", "other_left"
    )
    total_size = size + col("other_size")
    # Each bit that differs between two signatures implies at least one unshared target.
    signature_bound = (total_size - expr("bit_count(bits ^ other_bits)")) / 2
    max_length = min(
        _MAX_ARRAY_LENGTH, get_row_limit(edges.sparkSession, MAX_ROWS_PER_KEY)
    )
    candidates = store(
        skew_join(probe_prefixes, index_prefixes, "dst")
        .filter("size < other_size OR (size = other_size AND src < other)")
        .filter(
            least("n_left", "other_left", signature_bound)
            >= get_min_overlap(total_size)
        )
        .withColumns(
            {"total_size": total_size, "is_long": col("other_size") > max_length}
        )
        .select("src", "other", "total_size", "is_long")
        .distinct(),
        n_long=count_if("is_long"),
    )

    overlaps = _count_shared_by_arrays(
        adjacency.filter(size <= max_length), candidates.rows.filter("NOT is_long")
    )
    if candidates.metrics["n_long"]:
        long_lists = adjacency.filter(size >= int(max_length * min_jaccard))
        overlaps = overlaps.union(
            _count_shared_by_rows(long_lists, candidates.rows.filter("is_long"))
        )
    return overlaps.selectExpr(
        "least(src, other) AS src",
        "greatest(src, other) AS dst",
        "n_shared",
        "n_shared / (total_size - n_shared) AS jaccard",
    ).filter((col("n_shared") >= min_shared) & (col("jaccard") >= min_jaccard))

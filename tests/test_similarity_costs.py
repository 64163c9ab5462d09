"""Similarity candidates are compared as arrays, and long adjacency lists are not truncated."""

from linkweave.operators.similarity import similar_sources
from linkweave.session import settings
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.event_log import watching
from tests.support import create_edges_df, rows


def test_candidate_comparison_does_not_shuffle_one_row_per_target(spark):
    edges = [
        (src, 1000 * (src // 20) + n) for src in range(100) for n in range(100, 160)
    ]
    edges_df = stored(create_edges_df(spark, edges))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watching(
        spark
    ) as metrics:
        actual = rows(similar_sources(edges_df))
    assert actual == brute_force.similar_sources(edges, 3, 0.5)
    assert sum(metrics.shuffled_by_job) < 5 * len(edges)


def test_similarity_matches_reference_with_mixed_degrees_and_hubs(spark, at_scale):
    edges = [
        (degree, 100 + n) for degree in (*range(1, 20), 30, 55) for n in range(degree)
    ]
    actual = similar_sources(stored(create_edges_df(spark, edges)))
    assert rows(actual) == brute_force.similar_sources(edges, 3, 0.5)

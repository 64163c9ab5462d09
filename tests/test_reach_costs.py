"""Reach sketches are shuffled only between clusters, and clustering preserves all paths."""

from collections import Counter

import pytest

from linkweave.operators.clusters import assign_clusters
from linkweave.operators.sketches import estimate_reach
from linkweave.session import MAX_ROWS_PER_KEY, MAX_ROWS_PER_TASK, settings
from tests import brute_force
from tests.event_log import watching
from tests.support import (
    create_edges_df,
    create_df,
    collect_by_key,
    make_path_edges,
    rows,
)


def make_star_chain(n_stars, n_leaves):
    leaves = range(n_stars, n_stars * (n_leaves + 1))
    return make_path_edges(range(n_stars)) + [(leaf % n_stars, leaf) for leaf in leaves]


def compute_exact_reach(pairs, max_hops):
    graph = brute_force.neighbours(pairs)
    reach_counts = []
    reachable = {vertex: {vertex} for vertex in graph}
    for hops in range(1, max_hops + 1):
        reachable = {
            v: reachable[v].union(*(reachable[u] for u in graph[v])) for v in graph
        }
        reach_counts += [
            (vertex, hops, len(reached)) for vertex, reached in reachable.items()
        ]
    return sorted(reach_counts)


def test_additional_hops_shuffle_far_fewer_sketches_than_vertices(spark):
    pairs = make_star_chain(n_stars=20, n_leaves=100)
    shuffled_rows = {}
    for max_hops in (1, 4):
        with watching(spark) as metrics:
            estimate_reach(create_edges_df(spark, pairs), max_hops)
        shuffled_rows[max_hops] = sum(metrics.shuffled_by_job)
    assert (shuffled_rows[4] - shuffled_rows[1]) / 3 < len(pairs) / 10


def test_estimates_are_independent_of_task_count(spark):
    pairs = create_edges_df(spark, make_star_chain(n_stars=6, n_leaves=300))
    with settings(spark, {MAX_ROWS_PER_TASK: 5000}):
        small_task_estimates = rows(estimate_reach(pairs))
    assert small_task_estimates == rows(estimate_reach(pairs))


@pytest.mark.parametrize("max_hops", [1, 6])
def test_small_counts_are_exact_with_hubs_duplicates_and_string_ids(
    spark, at_scale, max_hops
):
    pairs = (
        make_star_chain(n_stars=3, n_leaves=12)
        + make_path_edges(range(30, 60))
        + [(0, 1), (70, 71)]
    )
    pairs = [(f"page {src}", f"page {dst}") for src, dst in pairs]
    invalid_pairs = [("page 5", "page 5"), ("page 80", None)]
    actual = estimate_reach(
        create_df(spark, pairs + invalid_pairs, "src string, dst string"), max_hops
    )
    assert rows(actual) == compute_exact_reach(pairs, max_hops)


def test_tree_rooted_at_hub_is_split_into_small_clusters(spark):
    pairs = [(0, n) for n in range(10, 100)] + [(n // 10, n) for n in range(100, 1000)]
    with settings(spark, {MAX_ROWS_PER_KEY: 50}):
        cluster_by_vertex = collect_by_key(
            assign_clusters(create_edges_df(spark, pairs))
        )
    assert cluster_by_vertex.pop(0) is None
    assert Counter(cluster_by_vertex.values()) == dict.fromkeys(range(10, 100), 11)

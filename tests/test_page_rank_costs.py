"""Tests for PageRank correctness on graphs with hubs and for shuffle size per iteration."""

from collections import Counter

import pytest

from linkweave.operators.centrality import page_rank
from tests import brute_force
from tests.event_log import watching
from tests.support import create_edges_df, create_df, collect_by_key


def compute_reference_page_rank(edges, iterations):
    vertices = {vertex for edge in edges for vertex in edge}
    edges = {(src, dst) for src, dst in edges if src != dst}
    out_degree, scores = Counter(src for src, _ in edges), dict.fromkeys(
        vertices, 1 / len(vertices)
    )
    for _ in range(iterations):
        dangling_mass = sum(
            scores[vertex] for vertex in vertices if not out_degree[vertex]
        )
        prev_scores, scores = scores, dict.fromkeys(
            vertices, (0.15 + 0.85 * dangling_mass) / len(vertices)
        )
        for src, dst in edges:
            scores[dst] += 0.85 * prev_scores[src] / out_degree[src]
    return scores


def test_iteration_shuffles_one_packed_value_per_block_and_vertex(spark):
    n_vertices, n_blocks, shuffle_bytes = 4000, 2, {}
    edges = {
        (n, (n * n + offset) % n_vertices)
        for n in range(n_vertices)
        for offset in range(9)
    }
    for iterations in (1, 3):
        with watching(spark) as metrics:
            page_rank(create_edges_df(spark, edges), iterations)
        shuffle_bytes[iterations] = metrics.n_bytes_shuffled
    assert (shuffle_bytes[3] - shuffle_bytes[1]) / 2 < 9 * n_blocks * n_vertices


def test_scores_match_reference_with_hubs_duplicates_and_string_ids(spark, at_scale):
    edges = brute_force.random_pairs(seed=3) + [(7, 7), (-1, -1)] + [(1, 2)] * 30
    edges += [(hub, n) for hub in (1, 2) for n in range(60)]
    edges = [(f"page {src}", f"page {dst}") for src, dst in edges]
    actual = page_rank(create_df(spark, edges, "src string, dst string"), rounds=3)
    assert collect_by_key(actual) == pytest.approx(
        compute_reference_page_rank(edges, 3), rel=1e-12
    )

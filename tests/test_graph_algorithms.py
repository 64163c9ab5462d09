"""Tests that compare graph operators with brute-force reference implementations."""

import math
import random
from collections import Counter

import pytest

from linkweave.operators import paths, similarity, strong
from linkweave.operators.betweenness import ERROR, betweenness
from linkweave.operators.bridges import bridges
from linkweave.plans import components, links_sql, structure
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.event_log import watching
from tests.support import (
    parse_edges,
    create_edges_df,
    collect_by_key,
    make_path_edges,
    rows,
    parametrize_queries,
    fetch_sql_rows,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@parametrize_queries(components.bridge_links)
def test_bridge_links(result, root):
    expected = brute_force.bridges(fetch_sql_rows(links_sql.MUTUAL_LINKS, root))
    assert rows(result) == expected


@parametrize_queries(structure.strong_components)
def test_strong_components(result, root):
    labels = brute_force.strong_components(
        fetch_sql_rows(links_sql.RESOLVED_EDGES, root)
    )
    sizes = Counter(labels.values())
    expected = {vertex: (label, sizes[label]) for vertex, label in labels.items()}
    assert collect_by_key(result) == expected


@parametrize_queries(structure.bow_tie_regions)
def test_bow_tie_regions(result, root):
    expected = brute_force.bow_tie(fetch_sql_rows(links_sql.RESOLVED_EDGES, root))
    assert collect_by_key(result) == expected


@parametrize_queries(structure.core_numbers)
def test_core_numbers(result, root):
    expected = brute_force.core_numbers(fetch_sql_rows(links_sql.MUTUAL_LINKS, root))
    assert collect_by_key(result) == expected


@parametrize_queries(structure.broker_pages, typical="medium")
def test_broker_pages_approximates_exact_betweenness(result, root):
    pairs = fetch_sql_rows(links_sql.MUTUAL_LINKS, root)
    exact = brute_force.brandes_betweenness(pairs)
    estimated = collect_by_key(result.drop("page_title"))
    assert estimated.keys() == exact.keys()
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimated[vertex] == 0 for vertex in exact if exact[vertex] == 0)
    exact_top, estimated_top = (
        dict(Counter(scores).most_common(20)).keys() for scores in (exact, estimated)
    )
    assert len(exact_top & estimated_top) >= 0.85 * len(exact_top)

    labels = brute_force.components(pairs)
    sizes = Counter(labels.values())
    for vertex, score in exact.items():
        n_pairs = sizes[labels[vertex]] ** 2 / 2
        assert abs(estimated[vertex] - score) <= 3 * ERROR * math.sqrt(score * n_pairs)


def test_bridges_with_hub(spark, at_scale):
    pairs = brute_force.random_pairs(seed=4)
    assert rows(bridges(create_edges_df(spark, pairs))) == brute_force.bridges(pairs)


@pytest.mark.alone
def test_bridges_job_count_is_logarithmic_in_path_length(spark):
    ids = random.Random(0).sample(range(5000), 5000)
    with watching(spark) as metrics:
        actual = rows(bridges(create_edges_df(spark, make_path_edges(ids))))
    assert actual == sorted(
        (*sorted(edge), 0, min(n, 5000 - n))
        for n, edge in enumerate(make_path_edges(ids), start=1)
    )
    assert len(metrics.shuffled_by_job) < 15 * math.log2(5000)


def test_betweenness_is_exact_when_every_vertex_is_a_source(spark, at_scale):
    pairs = brute_force.random_pairs(seed=6)
    pairs += [(pairs[0][0], 2000), *make_path_edges(range(2000, 2012)), (2001, 2009)]
    expected = pytest.approx(brute_force.betweenness(pairs))
    assert collect_by_key(betweenness(create_edges_df(spark, pairs))) == expected
    assert brute_force.brandes_betweenness(pairs) == expected


DIRECTED_GRAPHS = {
    "random": brute_force.random_edges(seed=7, n_edges=90),
    "cycles of equal size in a row": parse_edges(
        "7>8 8>9 9>7 9>1 1>2 2>3 3>1 3>4 4>5 5>6 6>4 20>21"
    ),
    "busiest vertex outside the core": parse_edges(
        "1>9 2>9 3>9 9>4 9>5 9>6 6>7 7>8 8>6 10>4"
    ),
}


@pytest.mark.parametrize("shape", DIRECTED_GRAPHS)
def test_strong_components_and_bow_tie(spark, shape):
    edges = DIRECTED_GRAPHS[shape]
    edges_df = create_edges_df(spark, edges + edges[:3])
    assert collect_by_key(
        strong.strong_components(edges_df)
    ) == brute_force.strong_components(edges)
    assert collect_by_key(strong.bow_tie(edges_df)) == brute_force.bow_tie(edges)


def test_strong_components_with_hub_and_dense_rings(spark, at_scale):
    edges = brute_force.random_edges(seed=8, n_edges=120)
    for start in range(2000, 2060, 10):
        ring_edges = [
            (start + n, start + (n + step) % 7) for n in range(7) for step in (1, 2, 3)
        ]
        edges += [*ring_edges, (start, start + 10)]
    labels = strong.strong_components(create_edges_df(spark, edges))
    assert collect_by_key(labels) == brute_force.strong_components(edges)


def test_strong_components_with_long_chain_of_cycles(spark):
    edges = make_path_edges(range(90)) + [
        (start + 2, start) for start in range(0, 90, 3)
    ]
    labels = strong.strong_components(create_edges_df(spark, edges))
    assert collect_by_key(labels) == {
        vertex: vertex - vertex % 3 for vertex in range(90)
    }


def test_distances_from_explicit_start_vertex(spark):
    edges = create_edges_df(spark, parse_edges("5>3 5>2 3>9 2>9 9>5 7>5 7>8 7>6"))
    expected = {5: (0, None), 2: (1, 5), 3: (1, 5), 9: (2, 2)}
    assert collect_by_key(paths.compute_distances(edges, start=5)) == expected


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(3, 0.5), (1, 0.2), (2, 2 / 3), (1, 1.0)]
)
def test_similar_sources_has_no_false_negatives(spark, min_shared, min_jaccard):
    edges = [(s, 100 + t) for s in range(1, 64) for t in range(6) if s >> t & 1]
    edges += [(s, 200) for s in range(70)] + [(s, 300 + s) for s in range(0, 64, 3)]
    actual = similarity.similar_sources(
        stored(create_edges_df(spark, edges)), min_shared, min_jaccard
    )
    assert (
        rows(actual)
        == brute_force.similar_sources(edges, min_shared, min_jaccard)
        != []
    )

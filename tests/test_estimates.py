"""Tests that approximate queries match the exact results within their error bounds."""

from collections import Counter, defaultdict

import pytest

from linkweave.operators import sketches
from linkweave.plans import estimates, links_sql
from tests import brute_force
from tests.support import collect_by_key, rows, parametrize_queries, fetch_sql_rows


@parametrize_queries(estimates.approx_link_totals, typical="medium")
def test_link_totals(result, root):
    groups = defaultdict(list, all=[])
    for source, namespace, target in fetch_sql_rows("FROM wiki_pagelinks", root):
        if source is not None and target is not None:
            for group in ("all", "unknown" if namespace is None else str(namespace)):
                groups[group].append((source, target))
    actual = collect_by_key(result)
    assert actual.keys() == groups.keys()
    for group, links in groups.items():
        distinct_values = (
            {source for source, _ in links},
            {target for _, target in links},
            set(links),
        )
        assert actual[group][0] == len(links)
        assert actual[group][1:] == pytest.approx(
            tuple(map(len, distinct_values)), rel=0.05, abs=2
        )


@parametrize_queries(estimates.approx_hot_targets, typical="medium")
def test_hot_targets(result, root):
    targets = fetch_sql_rows(
        "SELECT pl_target_id FROM wiki_pagelinks WHERE pl_target_id NOTNULL", root
    )
    counts = Counter(target for (target,) in targets)
    total = len(targets)
    target_lookup = {
        row[0]: row[1:] for row in fetch_sql_rows("FROM wiki_linktarget", root)
    }
    actual = collect_by_key(result)
    assert {
        target for target in counts if counts[target] > total / 1000
    } <= actual.keys()
    for target, (title, namespace, n_links) in actual.items():
        assert counts[target] >= total / 2000 >= abs(n_links - counts[target])
        assert (title, namespace) == target_lookup.get(target, (None, None))


def test_hot_targets_when_cardinality_exceeds_sketch_capacity(spark):
    target_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 900 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3"
    links = spark.range(1_260_000).selectExpr(
        f"{target_expr} ELSE id END AS pl_target_id"
    )
    assert collect_by_key(sketches.find_hot_targets(links)) == pytest.approx(
        {-1: 420_000, -2: 1400}, abs=630
    )


@parametrize_queries(estimates.approx_degree_percentiles, typical="medium")
def test_degree_percentiles(result, root):
    edges = set(fetch_sql_rows(links_sql.RESOLVED_EDGES, root))
    degrees = {
        "in": Counter(dst for _, dst in edges).values(),
        "out": Counter(src for src, _ in edges).values(),
        "mutual": Counter(src for src, dst in edges if (dst, src) in edges).values(),
    }
    actual = rows(result)
    expected = [
        (kind, p) for kind in degrees if degrees[kind] for p in (25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in actual] == sorted(expected)
    for kind, percentile, degree in actual:
        values = degrees[kind]
        assert degree in values
        assert (
            100 * sum(value <= degree for value in values) / len(values)
            >= percentile - 0.1
        )
        assert (
            100 * sum(value < degree for value in values) / len(values)
            <= percentile + 0.1
        )


@parametrize_queries(estimates.approx_reach, typical="medium")
def test_reach(result, root):
    graph = brute_force.neighbours(fetch_sql_rows(links_sql.MUTUAL_LINKS, root))
    actual = {row[:2]: row[2] for row in rows(result)}
    assert len(actual) == 4 * len(graph)
    reachable = {vertex: {vertex} for vertex in graph}
    for hops in range(1, 5):
        reachable = {
            v: reachable[v].union(*(reachable[neighbour] for neighbour in graph[v]))
            for v in graph
        }
        errors = [
            (abs(actual[v, hops] - len(vertices)), len(vertices))
            for v, vertices in reachable.items()
        ]
        assert all(error <= max(2, 0.5 * size) for error, size in errors)
        assert sum(error <= max(2, 0.15 * size) for error, size in errors) >= 0.9 * len(
            graph
        )
        assert all(actual[v, hops] >= actual.get((v, hops - 1), 1) for v in graph)

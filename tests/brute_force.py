"""Brute-force reference implementations of the graph algorithms, for small graphs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np


def random_edges(
    seed: int, n_vertices: int = 70, n_edges: int = 70
) -> list[tuple[int, int]]:
    """Generate distinct directed edges without self-loops.

    The graph contains a sparse subgraph, a hub, a dense core and a path.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 1000), n_vertices + 9)]
    rng.shuffle(ids)
    sparse_ids = ids[:n_vertices]
    path_ids = ids[n_vertices:]
    edges = {tuple(rng.sample(sparse_ids, 2)) for _ in range(n_edges)}
    edges |= {(vertex, sparse_ids[0]) for vertex in sparse_ids[1:20]}
    edges |= {
        edge
        for edge in itertools.permutations(sparse_ids[20:26], 2)
        if rng.random() < 0.6
    }
    return sorted(edges | set(zip(path_ids, path_ids[1:])))


def random_pairs(seed: int, **sizes: int) -> list[tuple[int, int]]:
    return sorted({(min(edge), max(edge)) for edge in random_edges(seed, **sizes)})


def successors(edges) -> dict:
    adjacency = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def neighbours(edges) -> dict:
    non_null_edges = [edge for edge in edges if None not in edge]
    return successors(non_null_edges + [edge[::-1] for edge in non_null_edges])


def distances(graph: dict, source) -> dict:
    dist, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph[vertex] - dist.keys():
            dist[neighbour] = dist[vertex] + 1
            queue.append(neighbour)
    return dist


def components(edges) -> dict:
    graph, labels = neighbours(edges), {}
    for vertex in sorted(graph):
        if vertex not in labels:
            labels |= dict.fromkeys(distances(graph, vertex), vertex)
    return labels


def min_vertex_within_hops(edges, max_hops: int) -> dict:
    graph = neighbours(edges)
    return {
        v: min(u for u, d in distances(graph, v).items() if d <= max_hops)
        for v in graph
    }


def bridges(pairs) -> list[tuple]:
    graph = neighbours(pairs)
    labels = components(pairs)
    results = []
    for a, b in sorted(pairs):
        cut_graph = graph | {a: graph[a] - {b}, b: graph[b] - {a}}
        reachable = distances(cut_graph, a)
        if b not in reachable:
            results.append(
                (a, b, labels[a], min(len(reachable), len(distances(cut_graph, b))))
            )
    return results


def strong_components(edges) -> dict:
    graph = successors(edges)
    reachable = {vertex: distances(graph, vertex) for vertex in graph}
    return {v: min(u for u in reachable[v] if v in reachable[u]) for v in graph}


def bow_tie(edges) -> dict:
    labels = strong_components(edges)
    if not labels:
        return {}
    sizes = Counter(labels.values())
    core = min(sizes, key=lambda label: (-sizes[label], label))
    regions = dict.fromkeys(labels, "disconnected")
    regions |= dict.fromkeys(distances(neighbours(edges), core), "attached")
    regions |= dict.fromkeys(distances(successors(edges), core), "out")
    regions |= dict.fromkeys(
        distances(successors([edge[::-1] for edge in edges]), core), "in"
    )
    return regions | {vertex: "core" for vertex in labels if labels[vertex] == core}


def core_numbers(pairs) -> dict:
    graph, coreness = neighbours(pairs), {}
    remaining = set(graph)
    for k in itertools.count(1):
        while low_degree := {
            vertex for vertex in remaining if len(graph[vertex] & remaining) < k
        }:
            remaining -= low_degree
        if not remaining:
            return coreness
        coreness |= dict.fromkeys(remaining, k)


def betweenness(pairs) -> dict:
    graph = neighbours(pairs)
    dist = {vertex: distances(graph, vertex) for vertex in graph}
    n_paths = {}
    for source, depths in dist.items():
        n_paths[source] = {}
        for vertex, depth in depths.items():
            predecessors = (u for u in graph[vertex] if depths[u] == depth - 1)
            n_paths[source][vertex] = sum(n_paths[source][u] for u in predecessors) or 1
    return {
        v: sum(
            n_paths[v][s] * n_paths[v][t] / n_paths[s][t]
            for s, t in itertools.combinations(dist[v].keys() - {v}, 2)
            if dist[v][s] + dist[v][t] == dist[s][t]
        )
        for v in graph
    }


def brandes_betweenness(pairs) -> dict:
    """Compute :func:`betweenness` with Brandes' algorithm, for up to a few thousand vertices."""
    ids, endpoints = np.unique(np.array(pairs, np.int64), return_inverse=True)
    src, dst = np.concatenate(
        [endpoints.reshape(-1, 2), endpoints.reshape(-1, 2)[:, ::-1]]
    ).T
    centrality = np.zeros(len(ids))
    for source in range(len(ids)):
        n_paths = np.zeros(len(ids))
        dependency = np.zeros(len(ids))
        levels = []
        n_paths[source] = 1
        while len(
            frontier_edges := np.flatnonzero((n_paths > 0)[src] & (n_paths == 0)[dst])
        ):
            n_paths += np.bincount(
                dst[frontier_edges], n_paths[src[frontier_edges]], len(ids)
            )
            levels.append((src[frontier_edges], dst[frontier_edges]))
        for pred, succ in reversed(levels[1:]):
            dependency += np.bincount(
                pred, (1 + dependency[succ]) * n_paths[pred] / n_paths[succ], len(ids)
            )
        centrality += dependency / 2
    return dict(zip(ids.tolist(), centrality))


def similar_sources(edges, min_shared: int, min_jaccard: float) -> list[tuple]:
    targets = successors(edges)
    overlaps = (
        (a, b, len(targets[a] & targets[b]), len(targets[a] | targets[b]))
        for a, b in itertools.combinations(sorted(targets), 2)
    )
    return [
        (a, b, n_shared, n_shared / union_size)
        for a, b, n_shared, union_size in overlaps
        if n_shared >= min_shared and n_shared / union_size >= min_jaccard
    ]


def suggestions(pairs, k: int) -> list[tuple]:
    graph, results = neighbours(pairs), []
    ids = np.array(sorted(graph, key=lambda vertex: (-len(graph[vertex]), vertex)))
    vertex_index = {vertex: i for i, vertex in enumerate(ids.tolist())}
    adjacency = {
        vertex: np.array([vertex_index[u] for u in graph[vertex]]) for vertex in graph
    }
    for vertex, neighbour_ids in graph.items():
        min_shared_degree = np.full(len(ids), np.inf)
        for neighbour in neighbour_ids:
            np.minimum.at(
                min_shared_degree, adjacency[neighbour], float(len(graph[neighbour]))
            )
        min_shared_degree[[vertex_index[vertex], *adjacency[vertex]]] = np.inf
        top_k = np.argsort(min_shared_degree, kind="stable")[:k]
        ranked = ids[top_k[np.isfinite(min_shared_degree[top_k])]].tolist()
        results += [
            (vertex, candidate, rank) for rank, candidate in enumerate(ranked, start=1)
        ]
    return sorted(results)


def chain_ends(edges) -> list[tuple]:
    graph = successors(edges)
    reachable = (
        (start, *entry) for start in graph for entry in distances(graph, start).items()
    )
    return sorted(
        (start, end, n_hops)
        for start, end, n_hops in reachable
        if n_hops and not graph[end]
    )


def pairwise_auc(positive_scores: list[float], negative_scores: list[float]) -> float:
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))

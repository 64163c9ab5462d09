"""Test the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from linkweave.llm.neighbours import SearchParams, PermutationIndex, nearest_neighbours
from tests.llm.made_up_corpus import with_clashing_columns
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    return neighbours


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = [
        {(query_id, n, score) for query_id, _, n, score in results}
        for results in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_clustered_vectors_need_few_cells_and_candidates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    vectors += rng.normal(0, 0.4, vectors.shape)
    vectors_df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_size=200)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    search_params = index.effort_for_recall(queries_df, 10, recall=0.96, n_queries=100)
    probed_fraction = search_params.n_cells / index.pivots.n_cells
    assert probed_fraction < 0.1 and probed_fraction * search_params.share < 0.03
    actual = rows(index.search(queries_df, 10, search_params))
    assert (
        compute_recall(actual, find_exact_neighbours(vectors, range(0, 3000, 10), 10))
        > 0.95
    )

    # No cell holds 1,000 vectors, so the search must probe more cells than requested.
    actual = rows(
        index.search(
            vectors_df.filter("vec_id < 3"), 1000, SearchParams(n_cells=1, share=0)
        )
    )
    assert actual == find_exact_neighbours(vectors, range(3), 1000)


@pytest.mark.parametrize("spread", [0, 1])
def test_recall_holds_for_unclustered_vectors_and_varying_norms(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2500, 48)) * rng.lognormal(0, spread, (2500, 1))
    vectors_df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10)
    )
    assert (
        len(actual) == 5000
        and compute_recall(
            actual, find_exact_neighbours(vectors, range(0, 2500, 5), 10)
        )
        > 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = np.array([[1.0, 0], [2, 1], [2, 1], [2, -1], [-3, 0], [0, 1]])
    invalid_vectors = [None, [], [0, 0], [9, None], [np.nan, 9], [np.inf, 0], [9, 9, 9]]
    input_rows = [
        *enumerate(vectors),
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        (1, [2, 1]),
        (2, [9, 9]),
    ]
    vectors_df = with_clashing_columns(create_df(spark, input_rows, VECTORS_SCHEMA))
    assert rows(
        nearest_neighbours(vectors_df, vectors_df, 20)
    ) == find_exact_neighbours(vectors, range(6), 20)


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, given):
    vectors_df = create_df(spark, given, VECTORS_SCHEMA)
    assert rows(nearest_neighbours(vectors_df, vectors_df, 3)) == []

"""Tests that traversal from the bow-tie core does not shuffle every vertex in each iteration."""

from linkweave.operators.strong import bow_tie
from tests.event_log import watching
from tests.support import create_edges_df, collect_by_key, make_path_edges

N_CORE = 2000


def test_long_outgoing_path_does_not_reshuffle_core(spark):
    core_edges = [edge for n in range(1, N_CORE) for edge in ((0, n), (n, 0))]
    with watching(spark) as metrics:
        actual = collect_by_key(
            bow_tie(
                create_edges_df(spark, core_edges + make_path_edges(range(0, -13, -1)))
            )
        )
    assert actual == dict.fromkeys(range(N_CORE), "core") | dict.fromkeys(
        range(-12, 0), "out"
    )
    assert sum(metrics.shuffled_by_job) < 5 * N_CORE

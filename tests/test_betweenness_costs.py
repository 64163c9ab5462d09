"""Tests that betweenness batches messages across the searches from all source vertices."""

import random

import pytest

from linkweave.operators.betweenness import betweenness
from linkweave.session import settings
from tests import brute_force
from tests.event_log import watching
from tests.support import create_edges_df, collect_by_key


def test_betweenness_does_not_shuffle_one_row_per_edge_and_source(spark):
    rng = random.Random(0)
    pairs = sorted({tuple(sorted(rng.sample(range(300), 2))) for _ in range(3000)})
    # Small Arrow batches split a vertex's messages, and 300 slots cannot be indexed with one byte.
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    with settings(spark, small_batch_conf), watching(spark) as metrics:
        actual = collect_by_key(betweenness(create_edges_df(spark, pairs), error=0.08))
    assert actual == pytest.approx(brute_force.brandes_betweenness(pairs))
    assert sum(metrics.shuffled_by_job) < 50 * len(pairs)

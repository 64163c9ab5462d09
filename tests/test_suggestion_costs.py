"""Each link suggestion candidate is shuffled only once."""

from linkweave.learning.suggestions import suggest_partners
from linkweave.session import settings
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.event_log import watching
from tests.support import create_edges_df, rows

N_VERTICES, DEGREE = 200, 30


def test_candidates_are_shuffled_once(spark):
    offsets = range(1, 3 * DEGREE // 2, 3)
    pairs = [
        (n, (n + offset) % N_VERTICES) for n in range(N_VERTICES) for offset in offsets
    ]
    pairs_df = stored(create_edges_df(spark, pairs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watching(
        spark
    ) as metrics:
        actual = rows(suggest_partners(pairs_df))
    assert actual == brute_force.suggestions(pairs, k=10)
    assert sum(metrics.shuffled_by_job) < 1.3 * N_VERTICES * DEGREE**2

"""Topic votes are shuffled in packed batches, so additional iterations add few shuffled rows."""

from linkweave.learning.topics import propagate_topics
from tests.event_log import watching
from tests.support import create_edges_df, create_df, collect_by_key, make_path_edges

N_VERTICES = 2000


def test_topic_propagation_shuffles_votes_in_batches(spark):
    seeds = [(10, "art", 1.0), (16, "law", 1.0), (-5, "unlinked", 1.0)]
    seeds = create_df(spark, seeds, "vertex long, topic string, confidence double")
    with watching(spark) as metrics:
        actual = collect_by_key(
            propagate_topics(
                create_edges_df(spark, make_path_edges(range(N_VERTICES))),
                seeds,
                rounds=3,
            )
        )
    # The tie at vertex 13 goes to the topic that sorts last.
    expected_topics = dict.fromkeys(range(7, 13), "art") | dict.fromkeys(
        range(13, 20), "law"
    )
    assert actual == dict.fromkeys(range(N_VERTICES)) | expected_topics
    assert sum(metrics.shuffled_by_job) < 4 * N_VERTICES

"""Tests that the export deduplicates edges without an extra shuffle."""

from linkweave.jobs.export import export_link_graph
from linkweave.session import settings
from tests.event_log import watching
from tests.support import rows, make_tiny_dump


def test_links_are_shuffled_twice_for_resolution_and_twice_for_indexing(
    spark, workspace
):
    links = [(a, b) for a in range(150) for b in range(150) if a != b]
    dump = make_tiny_dump(spark, links + links[:50])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watching(
        spark
    ) as metrics:
        exported_graph = export_link_graph(dump, workspace)
    assert rows(exported_graph.described_edges()) == [
        (a, b, a, b, f"P{a}", f"P{b}") for a, b in links
    ]
    assert sum(metrics.shuffled_by_job) < 4.5 * len(links)

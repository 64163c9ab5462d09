"""Tests that link outcomes are counted in the same aggregation that groups links into pairs."""

from linkweave.operators.link_reports import LINK_OUTCOMES, link_fates
from tests.event_log import watching
from tests.support import parse_edges, collect_by_key, make_tiny_dump


def test_only_links_with_multiple_resolutions_are_reaggregated(spark):
    one_way_links = [(a, b) for a in range(100, 250) for b in range(a + 1, 250)]
    links = one_way_links + parse_edges("1>9 1>9 2>1 9>4 9>9 4>4 5>6 5>6 6>5 null>1")
    dump = make_tiny_dump(spark, links, redirects=parse_edges("9>2 9>3"))
    with watching(spark) as metrics:
        actual = collect_by_key(link_fates(dump))
    expected = {
        "null_end": 1,
        "self_loop": 1,
        "mutual": 7,
        "one_way": len(one_way_links) + 1,
    }
    assert actual == dict.fromkeys(LINK_OUTCOMES, 0) | expected
    assert sum(metrics.shuffled_by_job) + metrics.n_written < 4.5 * len(links)

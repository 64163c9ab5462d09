"""Tests that computing link history does not materialize unchanged one-way links."""

from linkweave.operators.history import pair_periods
from linkweave.sources import schemas
from tests.event_log import watching
from tests.made_up_wiki import START
from tests.support import TARGET_OFFSET, create_df, rows, make_tiny_dump


def test_one_way_links_are_not_materialized_and_changes_apply_to_all_duplicates(spark):
    links = [(a, b) for b in range(150) for a in range(b)] + [
        (1, 0),
        (3, 2),
        (5, 4),
    ] * 3
    changes = [(1, "remove", 1, 0), (2, "add", 3, 2), (3, "add", 7, 6)]
    feed = [
        (n, START, START, change_type, src, 0, dst + TARGET_OFFSET)
        for n, change_type, src, dst in changes
    ]
    feed = create_df(spark, feed, schemas.INPUT_TABLES["link_changes"])
    with watching(spark) as metrics:
        periods = pair_periods(make_tiny_dump(spark, links), feed)
    boundary_flags = periods.selectExpr(
        "page_a", "page_b", "isnotnull(valid_from)", "isnotnull(valid_to)"
    )
    assert rows(boundary_flags) == [
        (0, 1, False, True),
        (2, 3, False, False),
        (4, 5, False, False),
        (6, 7, True, False),
    ]
    assert metrics.n_written < len(links) / 10

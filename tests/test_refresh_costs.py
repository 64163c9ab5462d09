"""A refresh does not materialize and resolve all links again, even if changes touch every page."""

from dataclasses import replace

from linkweave.operators.changes import pair_changes
from linkweave.operators.links import mutual_links
from linkweave.session import settings
from linkweave.sources import schemas
from linkweave.sources.scratch import stored
from tests.event_log import watching
from tests.made_up_wiki import START
from tests.support import TARGET_OFFSET, create_df, rows, make_tiny_dump

N_PAGES = 200


def test_refresh_materializes_only_links_of_affected_pairs(spark):
    links = [(a, b) for b in range(N_PAGES) for a in range(b)]
    dump = make_tiny_dump(spark, links)
    dump = replace(dump, pagelinks=stored(dump.pagelinks))
    pairs = stored(mutual_links(dump))
    even_ids = range(0, N_PAGES, 2)
    changes = [(n, START, START, "add", n + 1, 0, n + TARGET_OFFSET) for n in even_ids]
    changes = create_df(spark, changes, schemas.INPUT_TABLES["link_changes"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watching(
        spark
    ) as metrics:
        delta = pair_changes(dump, pairs, changes)
    assert rows(delta) == [(n, n + 1, "gained") for n in even_ids]
    assert metrics.n_written < len(links) / 4
    assert sum(metrics.shuffled_by_job) < 4 * len(links)

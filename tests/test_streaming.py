"""Streaming jobs match batch results despite late files, redeliveries, restarts and crashes."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkweave.operators.links import LinkResolver
from linkweave.session import MAX_ROWS_PER_KEY, settings
from linkweave.streaming.answered_links import AnsweredLinkStream
from linkweave.streaming.change_ingest import ChangeIngestStream
from linkweave.streaming.components import ComponentStream
from linkweave.streaming.mutual_links import MutualLinkStream, PairingStream
from linkweave.streaming.trending import TrendingTargetStream
from tests import brute_force, made_up_wiki
from tests.event_log import watching
from tests.made_up_wiki import START
from tests.support import (
    TARGET_OFFSET,
    parse_edges,
    collect_by_key,
    rows,
    make_tiny_dump,
)

DAY = timedelta(days=1)
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def resolver(spark):
    """Return a resolver for articles 1 to 5 and a redirect from page 9 to page 2."""
    dump = make_tiny_dump(spark, parse_edges("1>2 3>4 4>5"), redirects=[(9, 2)])
    return LinkResolver.from_tables(dump.page, dump.linktarget, dump.redirect)


def write_to_inbox(job, records):
    inbox_dir = Path(job.inbox)
    made_up_wiki.write_rows(
        staging_path := inbox_dir / "_unfinished", job.schema, records
    )
    staging_path.rename(inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet")


def crash_after_writing(job):
    """Process a micro-batch, then fail before Spark commits it to the checkpoint."""
    apply_batch = job.apply_batch

    def apply_and_fail(batch, batch_id):
        apply_batch(batch, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "apply_batch", apply_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.catch_up()


def run_with_faults(job, records):
    """Run the job on ``records`` out of order, injecting duplicates, a crash and an empty file."""
    records = random.Random(0).sample(records, len(records))
    assert rows(job.result()) == []
    write_to_inbox(job, records[0::3])
    job.catch_up()
    write_to_inbox(job, records[1::3])
    crash_after_writing(job)
    write_to_inbox(job, records[2::3] + records[::7])
    write_to_inbox(job, [])
    job.catch_up(max_files=1)
    return rows(job.result())


def make_link(src, dst):
    return (src, 0, None if dst is None else dst + TARGET_OFFSET)


def make_change(change_id, hours, change_type, src, dst):
    return (
        change_id,
        START + timedelta(hours=hours),
        START,
        change_type,
        *make_link(src, dst),
    )


def make_random_changes(page_ids):
    rng = random.Random(1)
    change_types = ["add"] * 6 + ["remove"] * 2 + ["ADD", None]
    endpoints = [*page_ids, None]
    changes = []
    for change_id in rng.sample(range(1000), 400):
        hours = 6 * rng.randrange(24) + rng.choice([0, 0, 1])
        changes.append(
            make_change(
                change_id, hours, rng.choice(change_types), *rng.sample(endpoints, 2)
            )
        )
    return changes


def is_valid(row):
    return row[3] in ("add", "remove") and row[4] is not None and row[6] is not None


def test_each_pair_is_emitted_once_when_both_directions_arrive(
    inbox, workspace, resolver, at_scale
):
    job = MutualLinkStream(inbox, workspace, resolver)
    assert rows(job.result()) == []
    write_to_inbox(
        job,
        [
            make_link(*edge)
            for edge in parse_edges("1>2 1>9 3>4 4>3 4>5 null>4 5>null") * 20
        ],
    )
    job.catch_up()
    assert rows(job.result()) == [(3, 4)]
    write_to_inbox(job, [make_link(9, 1), make_link(4, 3), make_link(4, 5)])
    crash_after_writing(job)
    crash_after_writing(job.pairing)
    write_to_inbox(job, [make_link(2, 1)])
    restarted = MutualLinkStream(inbox, workspace, resolver)
    restarted.catch_up()
    assert rows(restarted.result()) == [(1, 2), (3, 4)]


def test_target_that_becomes_hot_key_mid_stream_is_salted(
    spark, inbox, workspace, at_scale
):
    dump = make_tiny_dump(spark, [(0, 1)])
    job = MutualLinkStream(
        inbox,
        workspace,
        LinkResolver.from_tables(dump.page, dump.linktarget, dump.redirect),
    )
    with settings(spark, {MAX_ROWS_PER_KEY: 100, COALESCE_PARTITIONS: False}):
        query = job.start(every="100 milliseconds")
        try:
            write_to_inbox(job, [make_link(0, 1)])
            query.processAllAvailable()
            with watching(spark) as metrics:
                write_to_inbox(job, [make_link(source, 0) for source in range(1, 6001)])
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows(job.result()) == [(0, 1)]
    assert sum(metrics.fetched_by_task) > 6000 > 2 * max(metrics.fetched_by_task)


def test_small_batch_does_not_read_existing_pairs(spark, inbox, workspace):
    job = PairingStream(inbox, workspace)
    write_to_inbox(job, [(n, n ^ 1) for n in range(2000)] + [(0, 5)])
    job.catch_up()
    write_to_inbox(job, [(0, 1), (5, 0)])
    with watching(spark) as metrics:
        job.catch_up()
    assert (metrics.n_read, metrics.n_written, job.result().count()) == (2, 1, 1001)


def test_small_batch_does_not_rewrite_all_labels(spark, inbox, workspace):
    job = ComponentStream(inbox, workspace)
    edges = [(n, n + 3) for n in range(3000)]
    write_to_inbox(job, edges)
    job.catch_up()
    for batch in ([(2000, 2002), (5000, 5001)], [(-1, 17)]):
        write_to_inbox(job, batch)
        with watching(spark) as metrics:
            job.catch_up()
        edges += batch
        assert collect_by_key(job.result()) == brute_force.components(edges)
        assert metrics.n_written < 100 and sum(metrics.shuffled_by_job) < 100


def test_components_merge_across_batches(inbox, workspace):
    edges = [*brute_force.random_edges(seed=9), (5000, 5000), (6000, None)]
    actual = run_with_faults(ComponentStream(inbox, workspace), edges)
    assert actual == sorted(brute_force.components(edges).items())


def test_each_change_is_written_once_to_its_date_partition(inbox, workspace):
    changes = make_random_changes(range(1, 9))
    job = ChangeIngestStream(inbox, workspace)
    assert run_with_faults(job, changes) == sorted(
        (row[0], "stored" if is_valid(row) else "quarantined", row[1].date())
        for row in changes
    )
    ingested = job.valid.read().unionByName(job.quarantined.read())
    assert rows(ingested.select(job.schema.names)) == sorted(changes)
    assert "event_date=2025-03-01" in workspace.location("changes").names()


def test_trending_targets_match_reference(spark, inbox, workspace):
    changes = make_random_changes(range(1, 25))
    expected = []
    for window_start in (START + timedelta(hours=6 * step) for step in range(-4, 25)):
        net_gains = Counter()
        for row in filter(is_valid, changes):
            if window_start <= row[1] < window_start + DAY:
                net_gains[row[6]] += 1 if row[3] == "add" else -1
        top_targets = sorted(
            +net_gains, key=lambda target: (-net_gains[target], target)
        )[:10]
        for rank, target in enumerate(top_targets, start=1):
            title = {1001: "P1", 1002: "P2"}.get(target)
            expected.append((window_start, target, title, net_gains[target], rank))
    job = TrendingTargetStream(
        inbox, workspace, make_tiny_dump(spark, [(1, 2)]).linktarget
    )
    assert run_with_faults(job, changes) == sorted(expected)


def test_late_removal_empties_window(spark, inbox, workspace):
    job = TrendingTargetStream(
        inbox, workspace, make_tiny_dump(spark, [(1, 2)]).linktarget
    )
    write_to_inbox(
        job, [make_change(1, 0, "add", 1, 2), make_change(2, 240, "add", 2, 1)]
    )
    job.catch_up()
    assert collect_by_key(job.result().groupBy("lt_title").count()) == {
        "P1": 4,
        "P2": 4,
    }
    write_to_inbox(job, [make_change(3, 1, "remove", 1, 2)])
    job.catch_up()
    assert collect_by_key(job.result().groupBy("lt_title").count()) == {"P1": 4}


def test_answered_links_match_brute_force_search(inbox, workspace, resolver):
    changes = make_random_changes([1, 2, 3, 4, 5, 9])
    added_links = [
        (
            row[0],
            row[1],
            *(
                {9: 2}.get(page_id, page_id)
                for page_id in (row[4], row[6] - TARGET_OFFSET)
            ),
        )
        for row in changes
        if is_valid(row) and row[3] == "add"
    ]
    expected = []
    for change_id, added_at, src, dst in added_links:
        answers = [
            (answered_at, answer_id)
            for answer_id, answered_at, *edge in added_links
            if src != dst
            and edge == [dst, src]
            and added_at <= answered_at <= added_at + DAY
        ]
        if answers:
            expected.append((change_id, src, dst, *min(answers)[::-1]))
    assert run_with_faults(
        AnsweredLinkStream(inbox, workspace, resolver), changes
    ) == sorted(expected)


def test_late_answer_with_earlier_event_time_replaces_stored_answer(
    inbox, workspace, resolver
):
    job = AnsweredLinkStream(inbox, workspace, resolver)
    write_to_inbox(
        job, [make_change(1, 20, "add", 1, 2), make_change(2, 44, "add", 2, 1)]
    )
    job.catch_up()
    assert rows(job.result()) == [(1, 1, 2, 2, START + timedelta(hours=44))]
    write_to_inbox(job, [make_change(3, 30, "add", 9, 1)])
    job.catch_up()
    assert rows(job.result()) == [(1, 1, 2, 3, START + timedelta(hours=30))]


def test_change_resolving_to_both_directions_does_not_match_itself(
    spark, inbox, workspace
):
    dump = make_tiny_dump(spark, [], redirects=parse_edges("9>1 9>2"))
    multi_target_resolver = LinkResolver.from_tables(
        dump.page, dump.linktarget, dump.redirect
    )
    job = AnsweredLinkStream(inbox, workspace, multi_target_resolver)
    hours = {1: 0, 2: 0, 3: 0, 4: 30, 5: 40}
    write_to_inbox(
        job,
        [make_change(change_id, hours[change_id], "add", 9, 9) for change_id in hours],
    )
    job.catch_up()
    answers = job.result().filter("src = 1").select("change_id", "answer_id")
    assert collect_by_key(answers) == {1: 2, 2: 1, 3: 1, 4: 5}

"""Tests for batch job outputs, reports and restart behaviour."""

import json
import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkweave import (
    NotConvergedError,
    Snapshots,
    finish_link_components,
    read_dump,
    read_table,
    run_link_components,
)
from linkweave.jobs import components as job
from linkweave.jobs import dumps, refresh
from linkweave.jobs.link_table import LinkTable
from linkweave.operators.component_stats import component_members
from linkweave.plans import components, edge_lists
from linkweave.sources import schemas
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.event_log import watching
from tests.made_up_wiki import START
from tests.support import (
    TARGET_OFFSET,
    parse_edges,
    create_edges_df,
    create_df,
    collect_by_key,
    make_path_edges,
    rows,
    make_tiny_dump,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def symmetrize_edges(pairs):
    return [*pairs, *(pair[::-1] for pair in pairs)]


def make_change_feed(spark, *changes):
    """Build a change feed from ``(change_id, hour, change_type, src, dst)`` tuples."""
    values = [
        (
            change_id,
            START + timedelta(hours=hour),
            START,
            change_type,
            src,
            0,
            dst + TARGET_OFFSET,
        )
        for change_id, hour, change_type, src, dst in changes
    ]
    return create_df(spark, values, schemas.LINK_CHANGES)


WIKI_PAIRS = parse_edges("1>2 1>13 2>23 5>9 15>17 16>17 17>25 23>32 27>31 32>33")


@pytest.fixture
def wiki(spark):
    """Return a small four-component wiki dump with mutual links, one-way links and redirects."""
    one_way_links = parse_edges("1>1 3>1 5>7 5>10 10>11 27>29 29>31")
    redirects = parse_edges("6>7 8>9 14>1 19>20 24>25 28>29 30>31")
    return make_tiny_dump(
        spark,
        symmetrize_edges(WIKI_PAIRS) + one_way_links,
        redirects,
        without_page=[20],
    )


def test_link_components_end_to_end(wiki, workspace, caplog):
    with caplog.at_level(logging.INFO, "linkweave"):
        report = run_link_components(wiki, workspace)

    assert rows(workspace.read("mutual_links")) == WIKI_PAIRS
    assert rows(component_members(workspace.read("components"))) == [
        (1, 6, [1, 2, 13, 23, 32, 33]),
        (5, 2, [5, 9]),
        (15, 4, [15, 16, 17, 25]),
        (27, 2, [27, 31]),
    ]
    assert Snapshots(workspace).saved() == [3]
    assert report.changes == {1: 9, 2: 5, 3: 2, 4: 1, 5: 0}
    assert (report.n_components, report.n_vertices, len(report.sample)) == (4, 14, 14)
    assert [row.component for row in report.largest] == [1, 15, 5, 27]
    for message in (
        "wiki_pagelinks has 27 rows",
        "changed 9 labels",
        "converged after 5 rounds",
    ):
        assert message in caplog.text
    stored_report = json.loads(workspace.location("report.json").read_note())
    assert stored_report["largest"][0] == {"place": 1, "component": 1, "size": 6}
    assert json.loads(workspace.location("inputs.json").read_note()) == {
        name: {"n_rows": len(rows(table)), "schema": dict(table.dtypes)}
        for name, table in wiki.tables().items()
    }


def test_link_components_end_to_end_from_json_to_json_lines(spark, wiki, tmp_path):
    for name, table in wiki.tables().items():
        records_json = json.dumps(table.toArrow().to_pylist(), indent=2)
        (tmp_path / f"{name.removeprefix('wiki_')}.jsonl").write_text(records_json)
    labelled_pairs = dumps.run_json_components(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    labels = brute_force.components(WIKI_PAIRS)
    assert rows(labelled_pairs) == [(*pair, labels[pair[0]]) for pair in WIKI_PAIRS]

    files = (tmp_path / "out/checkpoint/iteration_3").glob("part-*.json")
    snapshot = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted((row["vertex"], row["component"]) for row in snapshot) == sorted(
        brute_force.min_vertex_within_hops(WIKI_PAIRS, 3).items()
    )


def test_component_sizes_are_sorted_descending(spark, roots):
    actual = components.component_sizes(spark, roots["small"]).collect()
    assert len({row.size for row in actual}) > 2
    assert actual == sorted(actual, key=lambda row: (-row.size, row.component))


@pytest.mark.parametrize(("tables", "converged"), [("small", False), ("empty", True)])
def test_labelling_with_round_limit_records_convergence_status(
    spark, root, workspace, converged
):
    edge_lists.components_round_cap(spark, root, workspace=workspace.root.uri)
    assert (
        json.loads(workspace.location("labelling.json").read_note())["converged"]
        is converged
    )


def test_snapshots_use_custom_folder_and_are_invalidated_when_pairs_are_rewritten(
    wiki, workspace
):
    run_link_components(wiki, workspace, snapshot_folder="elsewhere")
    assert Snapshots(workspace, "elsewhere").saved() == [3]
    assert not workspace.location("checkpoint").exists()
    job.write_mutual_links(wiki, workspace)
    assert Snapshots(workspace, "elsewhere").saved() == []


def test_rerun_overwrites_outputs_and_clears_stale_snapshots(spark, workspace):
    run_link_components(
        make_tiny_dump(spark, symmetrize_edges(make_path_edges(range(1, 8)))), workspace
    )
    assert Snapshots(workspace).saved() == [3, 6]
    report = run_link_components(
        make_tiny_dump(spark, symmetrize_edges([(5, 6)])), workspace
    )
    assert (rows(report.pairs), collect_by_key(report.labels)) == (
        [(5, 6)],
        {5: 5, 6: 5},
    )
    assert rows(Snapshots(workspace).read_all()) == []


def test_components_are_final_even_when_max_rounds_is_reached(spark, workspace):
    dump = make_tiny_dump(spark, symmetrize_edges(make_path_edges(range(1, 9))))
    report = run_link_components(dump, workspace, max_rounds=2)
    assert "stopped at the cap" in report.outcome
    assert collect_by_key(report.labels) == dict.fromkeys(range(1, 9), 1)


@pytest.mark.parametrize(("stop_after", "resumed_after"), [(2, 0), (7, 6)])
def test_restart_resumes_from_latest_complete_snapshot(
    spark, workspace, stop_after, resumed_after
):
    job.write_mutual_links(
        make_tiny_dump(spark, symmetrize_edges(make_path_edges(range(10)))), workspace
    )
    job.label_stored_pairs(workspace, max_rounds=stop_after)
    # Simulate a partially written snapshot.
    partial_snapshot = Path(workspace.location("checkpoint/iteration_9").uri)
    partial_snapshot.mkdir(parents=True)
    (partial_snapshot / "part-0.parquet").write_bytes(b"PAR1")

    report = finish_link_components(workspace)
    assert report.resumed_after == resumed_after
    assert report.changes == {
        iteration: 10 - iteration for iteration in range(resumed_after + 1, 11)
    }
    assert collect_by_key(workspace.read("components")) == dict.fromkeys(range(10), 0)
    assert Snapshots(workspace).saved() == [3, 6, 9]


def test_resuming_link_components_ignores_edge_list_snapshots(spark, workspace):
    job.write_mutual_links(make_tiny_dump(spark, symmetrize_edges([(5, 6)])), workspace)
    job.write_edge_components(
        create_edges_df(spark, [(1, 5)]), workspace, snapshot_interval=1
    )
    assert collect_by_key(finish_link_components(workspace).labels) == {5: 5, 6: 5}


def test_failed_edge_job_preserves_previous_components(spark, at_scale, workspace):
    job.write_edge_components(create_edges_df(spark, [(2, 1)]), workspace)
    with pytest.raises(NotConvergedError):
        job.write_edge_components(
            create_edges_df(spark, make_path_edges(range(500))), workspace, max_rounds=1
        )
    assert collect_by_key(workspace.read("components")) == {1: 1, 2: 1}


def test_refresh_mutual_links_applies_changes_incrementally(spark, workspace):
    dump = make_tiny_dump(
        spark, parse_edges("1>2 2>1 1>9 3>4 4>3 5>6"), redirects=[(9, 2)]
    )
    job.write_mutual_links(dump, workspace)
    changes = [(1, 0, "remove", 1, 2), (2, 0, "remove", 3, 4), (3, 0, "add", 6, 5)]
    delta = refresh.refresh_mutual_links(
        dump, make_change_feed(spark, *changes), workspace
    )
    assert rows(delta) == [(3, 4, "lost"), (5, 6, "gained")]
    assert (
        rows(
            refresh.refresh_mutual_links(
                dump, make_change_feed(spark, *changes), workspace
            )
        )
        == []
    )
    assert rows(workspace.read("mutual_links")) == [(1, 2), (5, 6)]

    changes += [(4, 1, "add", 3, 4), (5, 1, "remove", 1, 9)]
    refresh.refresh_mutual_links(dump, make_change_feed(spark, *changes), workspace)
    assert rows(workspace.read("mutual_links")) == [(3, 4), (5, 6)]


def test_refresh_components_handles_splits_merges_and_replays(spark, workspace):
    pairs = parse_edges("1>2 2>3 3>4 5>6 7>8 10>11")
    dump = make_tiny_dump(spark, [*symmetrize_edges(pairs), (9, 7)])
    run_link_components(dump, workspace)
    changes = make_change_feed(
        spark,
        (1, 0, "remove", 2, 3),
        (2, 0, "add", 4, 5),
        (3, 0, "add", 5, 4),
        (4, 0, "add", 7, 9),
        (5, 0, "remove", 10, 11),
    )
    expected = {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 3, 7: 7, 8: 7, 9: 7}
    label_comparison = collect_by_key(
        refresh.refresh_components(dump, changes, workspace)
    )
    assert [label_comparison[vertex] for vertex in (4, 9, 10)] == [
        (1, 3),
        (None, 7),
        (10, None),
    ]
    assert collect_by_key(workspace.read("components")) == expected

    # Restore the old pairs to simulate a run that failed between its two writes.
    workspace.write(create_df(spark, pairs, schemas.MUTUAL_LINKS), "mutual_links")
    for _ in range(2):
        refresh.refresh_components(dump, changes, workspace)
        assert collect_by_key(workspace.read("components")) == expected
    assert rows(workspace.read("mutual_links")) == parse_edges(
        "1>2 3>4 4>5 5>6 7>8 7>9"
    )


@pytest.mark.alone
def test_small_change_feed_shuffles_only_links_between_affected_pages(spark, workspace):
    dump = make_tiny_dump(spark, make_path_edges(range(400)))
    all_links = spark.range(400 * 400).selectExpr(
        "id DIV 400 AS pl_from",
        "0L AS pl_from_namespace",
        f"id % 400 + {TARGET_OFFSET} AS target",
    )
    dump = replace(dump, pagelinks=stored(all_links.toDF(*schemas.PAGELINKS.names)))
    job.write_mutual_links(dump, workspace)
    changes = make_change_feed(spark, *((n, 0, "remove", n, n + 10) for n in range(5)))
    with watching(spark) as metrics:
        delta = refresh.refresh_mutual_links(dump, changes, workspace)
    assert rows(delta) == [(n, n + 10, "lost") for n in range(5)]
    assert sum(metrics.shuffled_by_job) < 10 * 400


@pytest.mark.parametrize("n_writes_done", [0, 1])
def test_refresh_recovers_from_write_failure_without_data_loss(
    spark, workspace, n_writes_done
):
    dump = make_tiny_dump(spark, parse_edges("1>2 2>1 3>4"))
    changes = make_change_feed(spark, (1, 0, "add", 4, 3))
    versions = [[(1, 2)], [(1, 2), (3, 4)]]
    job.write_mutual_links(dump, workspace)
    original_save = workspace._save
    conditions = ["true"] * n_writes_done + ["isnull(raise_error('stop'))"]

    def save_or_fail(df, folder):
        original_save(df.filter(conditions.pop(0)), folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="stop"
    ):
        patch.setattr(workspace, "_save", save_or_fail)
        refresh.refresh_mutual_links(dump, changes, workspace)
    assert rows(workspace.read("mutual_links")) == versions[n_writes_done]
    refresh.refresh_mutual_links(dump, changes, workspace)
    assert (
        rows(spark.read.parquet(workspace.location("mutual_links").uri)) == versions[1]
    )


def test_late_or_replayed_changes_do_not_overwrite_newer_changes(spark, workspace):
    table = LinkTable(workspace)
    table.load(make_tiny_dump(spark, parse_edges("1>2 1>2 3>4 null>4")).pagelinks)
    newer_batch = make_change_feed(spark, (7, 5, "remove", 1, 2), (8, 5, "add", 5, 6))
    older_batch = make_change_feed(
        spark, (9, 4, "add", 1, 2), (6, 5, "remove", 5, 6), (10, 9, "purge", 3, 4)
    )
    expected = [(3, 1004, 0, None), (5, 1006, 0, START + timedelta(hours=5))]
    for batch in (newer_batch, older_batch, newer_batch):
        table.merge(batch)
        assert rows(table.links()) == expected
        table.compact()
    assert rows(LinkTable(workspace).links()) == expected


def test_ingest_writes_readable_dump_and_quarantines_invalid_files(
    spark, workspace, roots
):
    root = roots["odd"]
    files = read_table(spark, root, "json_dump")
    ingest_results = dumps.ingest_json_dump(files, workspace)
    n_records = collect_by_key(ingest_results.groupBy("dump_table").sum("n_records"))
    for name, table in read_dump(spark, workspace.root.uri).tables().items():
        assert table.count() == n_records[name.removeprefix("wiki_")] > 0
    rejected_files = files.join(
        ingest_results.filter("status = 'rejected'"), "file_name", "semi"
    )
    assert rows(workspace.read(dumps.QUARANTINE)) == rows(rejected_files) != []


def test_validation_writes_violating_rows(spark, workspace):
    dumps.validate_dump(
        make_tiny_dump(spark, parse_edges("1>2 1>2 1>2 2>1 2>null")), workspace
    )
    actual = [
        (rule, table, json.loads(row)["pl_target_id"], n_rows)
        for rule, table, row, n_rows in rows(workspace.read(dumps.VIOLATIONS))
    ]
    assert actual == [
        ("link_null_end", "wiki_pagelinks", None, 1),
        ("link_repeated", "wiki_pagelinks", 1002, 2),
    ]

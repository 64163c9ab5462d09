"""Tests for the command-line interface."""

import json

import pytest

from linkweave import Workspace
from linkweave.cli import QUERIES, main
from linkweave.jobs.label_table import LabelTable
from linkweave.jobs.link_table import LinkTable
from linkweave.plans import changes_sql, edge_lists_sql, redirects_sql
from linkweave.sources import schemas
from tests import made_up_wiki
from tests.support import (
    parse_edges,
    assert_matches_sql,
    collect_by_key,
    fetch_sql_rows,
    make_tiny_dump,
)


@pytest.fixture
def run(workspace):
    return lambda *args: main([*args, "--workspace", workspace.root.uri])


@pytest.fixture
def json_root(spark, tmp_path):
    for name, table in (
        make_tiny_dump(spark, parse_edges("1>3 2>1"), [(3, 2)]).tables().items()
    ):
        records = [row.asDict() for row in table.collect()]
        (tmp_path / f"{name.removeprefix('wiki_')}.jsonl").write_text(
            json.dumps(records, indent=2)
        )
    return str(tmp_path)


def test_queries_command_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
    assert "link_components_job" in QUERIES and "read_dump" not in QUERIES


def test_query_command_writes_result(run, workspace, roots):
    root = roots["odd"]
    assert run("query", "redirect_map", "--input", root) == 0
    assert_matches_sql(
        workspace.read("results/redirect_map"), redirects_sql.REDIRECT_MAP, root
    )


def test_run_resume_and_refresh(run, workspace, roots):
    root = roots["odd"]
    assert run("link-components", "--input", root) == 0
    assert run("resume") == 0
    assert run("refresh", "--input", root) == 0
    label_comparison = fetch_sql_rows(changes_sql.OLD_AND_NEW_LABELS, root)
    expected = {
        vertex: new_label
        for vertex, _, new_label in label_comparison
        if new_label is not None
    }
    assert collect_by_key(workspace.read("components")) == expected


def test_merge_links_is_idempotent(run, workspace, roots):
    root = roots["odd"]
    for options in ([], ["--compact"]):
        assert run("merge-links", "--input", root, *options) == 0
        assert_matches_sql(LinkTable(workspace).links(), changes_sql.MERGED_LINKS, root)


def test_edge_components(run, workspace, roots):
    root = roots["odd"]
    assert run("edge-components", "--input", root, "--snapshot-interval", "1") == 0
    assert workspace.has("checkpoint/iteration_1")
    assert_matches_sql(
        workspace.read("components"), edge_lists_sql.EDGE_LIST_COMPONENTS, root
    )


def test_json_input_and_output_formats(spark, run, workspace, json_root):
    options = ["--input", json_root, "--input-format", "json", "--format", "json"]
    assert run("link-components", *options) == 0
    labels = Workspace(spark, workspace.root.uri, "json").read(
        "components", schemas.COMPONENTS
    )
    assert collect_by_key(labels) == {1: 1, 2: 1}


def test_ingest_json(run, workspace, json_root):
    assert run("ingest-json", "--input", json_root) == 0
    assert workspace.read("wiki_page").count() == 3


def test_stream_processes_available_data_and_stops(run, workspace, tmp_path):
    (tmp_path / "inbox").mkdir()
    made_up_wiki.write_rows(
        tmp_path / "inbox" / "0.parquet", schemas.EDGE_LIST, [(2, 1)]
    )
    assert run("stream", "components", "--inbox", str(tmp_path / "inbox")) == 0
    assert collect_by_key(LabelTable(workspace, "streamed_components").labels()) == {
        1: 1,
        2: 1,
    }


def test_missing_table_fails_before_any_write(run, workspace, tmp_path, caplog):
    assert run("link-components", "--input", str(tmp_path)) == 1
    assert "no table wiki_page" in caplog.text
    assert not workspace.root.exists()

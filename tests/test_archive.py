"""Tests for mutual link history, the daily archive backfill and the CSV export."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from linkweave.jobs.archive import backfill_components, report_location, write_history
from linkweave.jobs.export import EDGES, VERTICES, export_link_graph
from linkweave.session import settings
from linkweave.sources import schemas
from linkweave.sources.csv_lists import write_csv
from tests.made_up_wiki import START
from tests.support import (
    TARGET_OFFSET,
    parse_edges,
    create_df,
    make_path_edges,
    rows,
    make_tiny_dump,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FIRST = START.date()
SECOND = START.date() + timedelta(days=1)
# Synthetic edge cases for CSV writers and readers.
TITLES = [
    None,
    "",
    " ",
    " a\t",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "𐌰é",
]
TITLES += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "﻿", "x" * 100_000]


def timestamp_at(hour):
    return START + timedelta(hours=hour)


def make_change_feed(spark, *changes):
    """Build a change feed from ``(hour, type, "1>2")`` tuples, assigning increasing change IDs."""
    values = [
        (
            change_id,
            timestamp_at(hour),
            timestamp_at(hour),
            change_type,
            source,
            0,
            target + TARGET_OFFSET,
        )
        for change_id, (hour, change_type, link) in enumerate(changes)
        for source, target in parse_edges(link)
    ]
    return create_df(spark, values[::-1], schemas.LINK_CHANGES)


def read_csv_records(location):
    records = []
    for path in Path(location.uri).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_validity_periods_are_never_empty_or_adjacent(spark, workspace):
    dump = make_tiny_dump(spark, parse_edges("1>2 2>1 4>5 5>4"), [(3, 2)])
    changes = make_change_feed(
        spark,
        (1, "remove", "1>2"),
        (1, "add", "1>3"),
        (2, "remove", "2>1"),
        (2, "add", "2>1"),
        (30, "remove", "1>3"),
        (31, "remove", "1>3"),
        (80, "add", "1>2"),
        (81, "ADD", "1>3"),
    )
    assert rows(write_history(dump, changes.union(changes), workspace)) == [
        (1, 2, 1, None, timestamp_at(30)),
        (1, 2, 2, timestamp_at(80), None),
        (4, 5, 1, None, None),
    ]


def test_history_records_every_period_of_repeatedly_toggled_link(
    spark, workspace, at_scale
):
    changes = make_change_feed(
        spark, *((hour, ("add", "remove")[hour % 2], "1>2") for hour in range(200))
    )
    periods = write_history(
        make_tiny_dump(spark, parse_edges("2>1")), changes, workspace
    )
    assert rows(periods) == [
        (1, 2, n + 1, timestamp_at(2 * n), timestamp_at(2 * n + 1)) for n in range(100)
    ]


def test_backfill_overwrites_only_requested_partition_even_with_empty_result(
    spark, workspace
):
    def get_partition_mtimes(day):
        paths = Path(workspace.root.uri).glob(f"*/as_of_date={day}/*")
        return {path: path.stat().st_mtime_ns for path in paths}

    def read_report(day):
        return json.loads(report_location(workspace, day).read_note())

    dump = make_tiny_dump(spark, parse_edges("1>2 2>3"))
    first_change = (1, "add", "2>1")
    backfill_components(
        dump, make_change_feed(spark, first_change, (24, "add", "3>2")), workspace
    )
    largest = [{"place": 1, "component": 1, "size": 3}]
    assert read_report(SECOND) == {
        "n_components": 1,
        "n_vertices": 3,
        "largest": largest,
    }

    mtimes_before = get_partition_mtimes(FIRST)
    corrected_feed = make_change_feed(spark, first_change, (24, "remove", "1>2"))
    assert (
        rows(backfill_components(dump, corrected_feed, workspace, days=[SECOND])) == []
    )
    assert mtimes_before and get_partition_mtimes(FIRST) == mtimes_before
    assert read_report(SECOND) == {"n_components": 0, "n_vertices": 0, "largest": []}
    pairs_uri, labels_uri = (
        workspace.location(name).uri for name in ("mutual_links", "components")
    )
    assert rows(spark.read.parquet(pairs_uri)) == [(1, 2, FIRST)]
    assert rows(spark.read.parquet(labels_uri)) == [(1, 1, FIRST), (2, 1, FIRST)]


def test_backfill_fully_labels_long_new_chain_by_utc_date(spark, workspace):
    chain = make_path_edges(range(-10, 20))
    changes = make_change_feed(
        spark, (0, "add", "1>0"), *((24, "add", f"{b}>{a}") for a, b in chain)
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        labels = rows(
            backfill_components(
                make_tiny_dump(spark, chain), changes, workspace, "saved"
            )
        )
    expected = [
        (0, 0, FIRST),
        (1, 0, FIRST),
        *((n, -10, SECOND) for n in range(-10, 20)),
    ]
    assert labels == sorted(expected)
    snapshots = workspace.location(f"saved/{FIRST}_{SECOND}").names()
    assert sorted(snapshots) == ["iteration_3", "iteration_6"]


def test_csv_round_trips_strings_with_spark_and_python_readers(spark, workspace):
    values = list(enumerate(TITLES))
    output_dir = workspace.location("titles")
    assert (
        rows(write_csv(create_df(spark, values, "no long, title string"), output_dir))
        == values
    )
    actual = {
        int(record["no"]): record["title"] for record in read_csv_records(output_dir)
    }
    assert actual == {index: title or "" for index, title in values}


def test_export_overwrites_previous_output_and_assigns_contiguous_indices(
    spark, workspace, at_scale
):
    export_link_graph(make_tiny_dump(spark, parse_edges("1>2")), workspace)
    page_ids = [-(2**63), *range(5, 900, 7), 2**62 + 1]
    export_link_graph(
        make_tiny_dump(spark, [(page_id, 5) for page_id in page_ids] * 2), workspace
    )
    vertices, edges = (
        read_csv_records(workspace.location(name)) for name in (VERTICES, EDGES)
    )
    indexed_pages = sorted(
        (int(vertex["vertex_no"]), int(vertex["page_id"])) for vertex in vertices
    )
    assert indexed_pages == list(enumerate(page_ids))
    endpoints = sorted((int(edge["src_no"]), int(edge["dst_no"])) for edge in edges)
    assert endpoints == [(index, 1) for index in range(len(page_ids)) if index != 1]

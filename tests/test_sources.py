"""Tests for input tables, JSON files, workspaces and scratch tables."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from linkweave import MissingDatasetError, SchemaError, Workspace, read_dump, read_table
from linkweave.plans import dumps
from linkweave.session import settings
from linkweave.sources import json_arrays, schemas, scratch
from linkweave.sources.evolving import DoubleBufferedTable
from tests.support import create_edges_df, create_df, collect_by_key, rows


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingDatasetError, match="wiki_page"):
        read_dump(spark, str(tmp_path))


@pytest.mark.parametrize("columns", ["src long", "src long, dst string"])
def test_missing_column_or_type_mismatch_raises(spark, tmp_path, columns):
    create_df(spark, [], columns).write.parquet(str(tmp_path / "edge_list"))
    with pytest.raises(SchemaError, match="dst"):
        read_table(spark, str(tmp_path), "edge_list")


def test_read_table_accepts_unprefixed_directory_narrow_types_and_extra_columns(
    spark, tmp_path
):
    schema = "lt_title string, note string, lt_namespace short, lt_id int"
    create_df(spark, [("A", "x", 0, 7)], schema).write.parquet(
        str(tmp_path / "linktarget")
    )
    df = read_table(spark, str(tmp_path), "wiki_linktarget")
    assert (df.schema, rows(df)) == (schemas.LINKTARGET, [(7, "A", 0)])
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "wiki_linktarget", widen=False)


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    schema = schemas.LINK_CHANGES.toDDL().replace("TIMESTAMP", "TIMESTAMP_NTZ")
    changes = create_df(spark, [(1, noon, noon, "add", 1, 0, 2)], schema)
    changes.write.parquet(str(tmp_path / "link_changes"))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        event_times = read_table(spark, str(tmp_path), "link_changes").select(
            "event_time"
        )
        assert rows(event_times) == [(noon.replace(tzinfo=timezone.utc),)]


def test_loaded_tables_are_registered_as_cached_temp_views(spark, roots):
    root = roots["small"]
    profile = dumps.dump_load_profile(spark, root, cache=True)
    for name, n_rows in collect_by_key(
        profile.select("table_name", "n_rows").distinct()
    ).items():
        assert spark.catalog.isCached(name)
        assert spark.table(name).count() == n_rows
        spark.catalog.dropTempView(name)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_datasets_round_trip_and_are_fully_overwritten(spark, tmp_path, file_format):
    timestamp = datetime(2025, 3, 1, 1, 2, 3, 456789, timezone.utc)
    records = [(2**63 - 1, ' "\\\n 𐌰\0 ', None, timestamp), (-(2**63), "", None, None)]
    schema = "id long, text string, gap string, at timestamp"
    df = create_df(spark, [*records * 2, (None,) * 4], schema)
    workspace = Workspace(spark, str(tmp_path), file_format)
    assert rows(workspace.write(df, "data")) == rows(df)
    overwritten_df = workspace.write(df.limit(0), "data")
    assert (overwritten_df.dtypes, rows(overwritten_df)) == (df.dtypes, [])


def test_missing_or_partially_written_dataset_raises(spark, workspace):
    workspace.write(spark.range(3), "half")
    Path(workspace.location("half").uri, "_SUCCESS").unlink()
    for name in ("half", "absent"):
        with pytest.raises(MissingDatasetError):
            workspace.read(name)


def test_malformed_json_line_raises(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "json")
    workspace.write(spark.range(3), "data")
    # The truncated line is synthetic test data.
    (tmp_path / "data" / "part-9.json").write_text('{"id": 4')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        workspace.read("data", "id long").collect()


@pytest.mark.parametrize("name", ["", "..", "/absolute", "a/../.."])
def test_dataset_path_outside_workspace_is_rejected(workspace, name):
    with pytest.raises(ValueError):
        workspace.location(name)


def test_double_buffered_table_preserves_data_after_failed_update(spark, workspace):
    table = DoubleBufferedTable(workspace, "edges", schemas.EDGE_LIST)
    for i in range(3):
        table.replace(table.read().unionByName(create_edges_df(spark, [(i, i)])))
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().filter("raise_error('stopped') IS NULL"))
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2)]


def test_scratch_tables_remain_in_checkpoint_dir_until_released(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "other").write_text("not ours")
    monkeypatch.setattr(spark.conf, "get", {scratch.CHECKPOINT_DIR: str(tmp_path)}.get)
    outer_table = scratch.store(spark.range(5))
    with scratch.scratch_scope():
        scratch.store(spark.range(5))
        assert len(list(tmp_path.iterdir())) == 3
    assert outer_table.n_rows == outer_table.rows.count() == 5
    outer_table.release()
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_folder(spark)


# These file bodies, including the malformed ones, are synthetic test data.
VALID_BODIES = {
    "[]": [],
    ' \r\n[ {"page_id" : 1 ,\r\n"extra":{"page_id":"x"}} ,{}]\n': [
        (1, None),
        (None, None),
    ],
    '[{"page_title":"\\ud800\\udf30\\"\\\\ 12","page_id":-9223372036854775808}]': [
        (-(2**63), '𐌰"\\ 12')
    ],
    '[{"page_title":"null","PAGE_ID":"x"},{"page_title":"","damage":"x"},{"page_title":null}]': [
        (None, ""),
        (None, "null"),
        (None, None),
    ],
}
INVALID_BODIES = [
    None,
    "",
    "null",
    '{"page_id":1}',
    '[{"page_id":1}',
    '[{"page_id":1}] and more',
    '[{"page_id":1}][]',
    '[{"page_id":1}]]',
    '[{"page_id":1}],"extra":[]',
    '[{"page_id":1}],"closed":true}',
    '[{"page_id":1},]',
    '[{"page_id":1},null]',
    '[{"page_id":1},2]',
    '[[{"page_id":1}]]',
    "[{'page_id':1}]",
    '[{"page_id":1},{"page_id":"2"}]',
    '[{"page_id":""}]',
    '[{"page_id":1.5}]',
    '[{"page_id":true}]',
    '[{"page_id":9223372036854775808}]',
    '[{"page_title":12}]',
    '[{"page_title":["A"]}]',
    '[{"page_is_redirect":"true"}]',
    '[{"page_is_redirect":1}]',
    '[{"extra":NaN}]',
]


def test_json_file_load_is_all_or_nothing(spark):
    bodies = [*VALID_BODIES, *INVALID_BODIES]
    files = create_df(
        spark, [(repr(body), "page", body) for body in bodies], schemas.JSON_DUMP
    )
    load_status = collect_by_key(
        json_arrays.parse_dump_files(files).select("file_name", "is_loaded")
    )
    assert load_status == {repr(body): body in VALID_BODIES for body in bodies}
    records = json_arrays.parse_json_arrays(files, schemas.PAGE)
    expected = [
        (repr(body), *row)
        for body in sorted(VALID_BODIES, key=repr)
        for row in VALID_BODIES[body]
    ]
    assert rows(records.select("file_name", "page_id", "page_title")) == expected


def test_reads_json_arrays_from_directory_with_file_names(spark, tmp_path):
    (tmp_path / "a+b %20é.json").write_text('[{"src":1,"dst":2},\n{"src":1,"dst":2}]')
    (tmp_path / "empty.json").write_text("")
    actual = json_arrays.read_json_arrays(spark, str(tmp_path), schemas.EDGE_LIST)
    assert rows(actual) == [("a+b %20é.json", 1, 2)] * 2

"""Tests for connected components (contraction and label propagation) and component statistics."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkweave import (
    NotConvergedError,
    Snapshots,
    Workspace,
    connected_components,
    propagate_labels,
)
from linkweave.operators import component_stats
from linkweave.operators.components import add_edges
from linkweave.operators.edges import undirected_edges
from linkweave.sources import schemas
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.support import (
    parse_edges,
    create_edges_df,
    create_df,
    collect_by_key,
    make_path_edges,
    rows,
)


def by_label_passing(edges):
    return propagate_labels(edges).labels.drop("changed")


parametrize_methods = pytest.mark.parametrize(
    "label", [connected_components, by_label_passing]
)


@parametrize_methods
@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ("", {}),
        ("2>1 2>1 2>3", {1: 1, 2: 1, 3: 1}),
        ("7>7", {7: 7}),
        ("1>2 3>null null>4 null>null", {1: 1, 2: 1}),
    ],
    ids=["no edges", "direction and repeats", "self-loop", "null ends"],
)
def test_small_graphs(spark, label, edges, expected):
    labels = label(create_edges_df(spark, parse_edges(edges)))
    assert labels.dtypes == [("vertex", "bigint"), ("component", "bigint")]
    assert collect_by_key(labels) == expected


@parametrize_methods
def test_resolves_columns_by_name_and_supports_string_ids(spark, label):
    values = [("b", 0.5, "é"), ("b", 1.0, "Z"), ("y", None, "x")]
    edges = create_df(spark, values, "dst string, weight double, src string")
    assert collect_by_key(label(edges)) == {
        "Z": "Z",
        "b": "Z",
        "é": "Z",
        "x": "x",
        "y": "x",
    }


VERTICES = st.one_of(
    st.none(), st.integers(0, 25), st.sampled_from([-(2**63), 2**63 - 1])
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(VERTICES, VERTICES), min_size=10, max_size=40), st.integers(1, 5)
)
def test_components_match_brute_force_for_any_graph_and_partitioning(
    spark, edges, n_partitions
):
    repartitioned_df = create_edges_df(spark, edges).repartition(n_partitions)
    assert collect_by_key(
        connected_components(repartitioned_df)
    ) == brute_force.components(edges)


def test_contraction_converges_quickly_on_long_paths_grid_and_hub(spark, at_scale):
    permuted_ids = random.Random(0).sample(range(10_000, 15_000), 5000)
    grid_edges = [(v, v + step) for v in range(20_000, 22_500) for step in (1, 50)]
    hub_edges = [(99_999, leaf) for leaf in range(30_000, 38_000)]
    edges = (
        make_path_edges(range(5000))
        + make_path_edges(permuted_ids)
        + grid_edges
        + hub_edges
    )
    labels = connected_components(create_edges_df(spark, edges), max_rounds=15)
    assert collect_by_key(labels) == brute_force.components(edges)


def test_contraction_raises_when_not_converged(spark, at_scale):
    with pytest.raises(NotConvergedError):
        connected_components(
            create_edges_df(spark, make_path_edges(range(2000))), max_rounds=2
        )


def test_contraction_continues_from_snapshots(spark, at_scale, workspace):
    snapshots = Snapshots(workspace, "elsewhere", interval=2)
    labels = connected_components(
        create_edges_df(spark, make_path_edges(range(1000))), snapshots=snapshots
    )
    assert collect_by_key(labels) == dict.fromkeys(range(1000), 0)
    assert snapshots.saved()[:2] == [2, 4]
    earlier_labels, later_labels = (
        collect_by_key(snapshots.read(iteration)) for iteration in (2, 4)
    )
    assert all(
        later_labels[vertex] <= earlier_labels[vertex] <= vertex
        for vertex in range(1000)
    )


def test_labels_propagate_one_hop_per_round(spark):
    result = propagate_labels(create_edges_df(spark, make_path_edges(range(1, 6))))
    assert result.changes == {1: 4, 2: 3, 3: 2, 4: 1, 5: 0}
    assert result.converged


@pytest.mark.parametrize("cap", [1, 2, 6])
def test_reaching_max_rounds_logs_non_convergence_and_flags_changed_labels(
    spark, caplog, cap
):
    edges = brute_force.random_edges(seed=1) + make_path_edges(range(2000, 2010))
    result = propagate_labels(create_edges_df(spark, edges), max_rounds=cap)
    before, after = (
        brute_force.min_vertex_within_hops(edges, hops) for hops in (cap - 1, cap)
    )
    assert collect_by_key(result.labels) == {
        v: (after[v], after[v] != before[v]) for v in after
    }
    assert not result.converged
    assert "stopped at the cap" in caplog.text


@pytest.mark.parametrize(
    ("file_format", "interval", "expected"),
    [("parquet", 2, [2, 4]), ("json", 3, [3]), ("parquet", 5, [5]), ("parquet", 6, [])],
)
def test_snapshots_are_taken_at_each_interval(
    spark, tmp_path, file_format, interval, expected
):
    edges = make_path_edges(range(1, 6))
    snapshots = Snapshots(
        Workspace(spark, str(tmp_path), file_format), interval=interval
    )
    result = propagate_labels(create_edges_df(spark, edges), snapshots=snapshots)
    assert collect_by_key(result.labels.drop("changed")) == dict.fromkeys(
        range(1, 6), 1
    )
    assert len(list(tmp_path.glob("checkpoint/iteration_*"))) == len(expected)
    assert rows(snapshots.read_all()) == sorted(
        (n, *label)
        for n in expected
        for label in brute_force.min_vertex_within_hops(edges, n).items()
    )


def test_rejects_snapshot_interval_and_max_rounds_below_one(spark, workspace):
    with pytest.raises(ValueError):
        Snapshots(workspace, interval=0)
    for algorithm in (connected_components, propagate_labels):
        with pytest.raises(ValueError):
            algorithm(create_edges_df(spark, []), max_rounds=0)


def test_new_edges_merge_existing_components(spark, at_scale):
    edges = brute_force.random_edges(seed=2)
    existing_labels = create_df(
        spark, brute_force.components(edges[::2]).items(), schemas.COMPONENTS
    )
    assert collect_by_key(
        add_edges(existing_labels, create_edges_df(spark, edges[1::2]))
    ) == brute_force.components(edges)


def test_undirected_edges_is_idempotent(spark):
    undirected_df = undirected_edges(
        create_edges_df(spark, parse_edges("1>2 2>1 1>2 3>3 3>3 4>null 5>1"))
    )
    assert (
        rows(undirected_df)
        == rows(undirected_edges(undirected_df))
        == parse_edges("1>2 1>5 2>1 3>3 5>1")
    )


def test_giant_component_members_are_split_into_sorted_chunks(spark, at_scale):
    labels = [(vertex, 0) for vertex in random.Random(0).sample(range(250), 250)] + [
        (900, 900)
    ]
    chunks = component_stats.member_chunks(
        stored(create_df(spark, labels, schemas.COMPONENTS)), 100
    )
    assert rows(chunks) == [
        (0, 1, list(range(100))),
        (0, 2, list(range(100, 200))),
        (0, 3, list(range(200, 250))),
        (900, 1, [900]),
    ]


def test_top_components_breaks_ties_by_smallest_label(spark):
    labels = create_df(
        spark, parse_edges("9>9 10>9 5>5 6>5 1>1 7>7 8>7"), schemas.COMPONENTS
    )
    assert rows(component_stats.top_components(labels, 2)) == [(1, 5, 2), (2, 7, 2)]

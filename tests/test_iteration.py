"""Tests for shuffle cost, fault tolerance and session cleanup in iterative operators."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from linkweave import connected_components, propagate_labels, session
from linkweave.operators.graph import Graph
from linkweave.sources import scratch
from tests import brute_force
from tests.support import create_edges_df, collect_by_key, get_physical_plan

EDGES = brute_force.random_edges(seed=12)


@contextmanager
def executor_lost_after_every_write(spark):
    """Simulate losing the only executor: drop cached blocks and shuffle output after each write."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer: DataFrameWriter, *args):
        original_write(writer, *args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
        yield


def test_labelling_tolerates_executor_loss(spark, at_scale):
    with executor_lost_after_every_write(spark):
        contraction_labels = connected_components(create_edges_df(spark, EDGES))
        propagation_labels = propagate_labels(
            create_edges_df(spark, EDGES)
        ).labels.drop("changed")
    assert (
        collect_by_key(contraction_labels)
        == collect_by_key(propagation_labels)
        == brute_force.components(EDGES)
    )


def test_each_iteration_adds_one_shuffle_and_no_sort(spark):
    with Graph(create_edges_df(spark, EDGES)) as graph, session.settings(
        spark, graph.settings
    ):
        state = graph.vertices.selectExpr("vertex", "vertex AS label")
        for _ in range(3):
            state = (
                graph.messages(state)
                .groupBy("vertex")
                .min("label")
                .toDF("vertex", "label")
            )
        plan = get_physical_plan(state)
    # Each scan of the cached edges also lists the two shuffles that populated the cache.
    assert plan.count("Exchange") - 2 * plan.count("InMemoryTableScan") == 3
    assert "Sort" not in plan


def test_salted_edges_are_cached(spark, at_scale):
    with Graph(create_edges_df(spark, [edge[::-1] for edge in EDGES])) as graph:
        plan = get_physical_plan(graph.messages(spark.range(3).toDF("vertex")))
    assert "InMemoryTableScan" in plan and "_salt" in plan


def test_contraction_cleans_up_intermediate_files(
    spark, at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    labels = connected_components(create_edges_df(spark, EDGES))
    assert len(list(tmp_path.iterdir())) == 1
    assert collect_by_key(labels) == brute_force.components(EDGES)


def test_session_config_and_cache_are_restored(spark):
    def get_session_state():
        return spark.conf.getAll, set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_state = get_session_state()
    propagate_labels(create_edges_df(spark, EDGES), max_rounds=1)
    connected_components(create_edges_df(spark, EDGES))
    assert get_session_state() == initial_state


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.SHUFFLE_PARTITIONS, 7)
    session.tune_shuffle_partitions(new_session, 12 * 10**12)
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "7"
    new_session.conf.unset(session.SHUFFLE_PARTITIONS)
    session.tune_shuffle_partitions(new_session, 12 * 10**12)
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "1000000"

"""Task sizes stay bounded regardless of the session's shuffle partition count."""

from linkweave.operators.sketches import estimate_degree_percentiles
from linkweave.session import MAX_ROWS_PER_TASK, SHUFFLE_PARTITIONS, settings
from linkweave.sources.scratch import stored
from tests.event_log import watching
from tests.support import rows

N_EDGES = 60_000
ONE_PARTITION = {
    SHUFFLE_PARTITIONS: 1,
    MAX_ROWS_PER_TASK: 3000,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}


def make_random_edges(spark):
    edge_exprs = (
        f"pmod(xxhash64('{column}', id), 2000) AS {column}" for column in ("src", "dst")
    )
    return stored(spark.range(N_EDGES).selectExpr(*edge_exprs))


def measure_max_task_rows(spark, action):
    with settings(spark, ONE_PARTITION), watching(spark) as metrics:
        action()
    return max(metrics.fetched_by_task)


def test_scratch_table_task_count_scales_with_input_size(spark):
    distinct_edges = make_random_edges(spark).distinct()
    assert measure_max_task_rows(spark, lambda: stored(distinct_edges)) < N_EDGES / 4


def test_degrees_are_counted_in_small_tasks(spark):
    edges = make_random_edges(spark)
    assert (
        measure_max_task_rows(spark, lambda: rows(estimate_degree_percentiles(edges)))
        < N_EDGES / 4
    )


def test_dataset_write_task_count_scales_with_input_size(spark, workspace):
    distinct_edges = make_random_edges(spark).distinct()
    assert (
        measure_max_task_rows(spark, lambda: workspace.write(distinct_edges, "edges"))
        < N_EDGES / 4
    )

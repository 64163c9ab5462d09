"""Spark session setup, and settings for sizing tasks and shuffle partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Library-specific session settings and their defaults.
MIN_ROWS_PER_TASK = "spark.linkweave.minRowsPerTask"
MAX_ROWS_PER_TASK = "spark.linkweave.maxRowsPerTask"
MAX_ROWS_PER_KEY = "spark.linkweave.maxRowsPerKey"
_DEFAULTS = {
    MIN_ROWS_PER_TASK: 25_000,
    MAX_ROWS_PER_TASK: 2_000_000,
    MAX_ROWS_PER_KEY: 100_000,
}

_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs repeat their stages, so cache generated code for reuse by identical stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Approximate size of a link table row in Parquet.
_STORED_BYTES_PER_LINK = 6
# Approximate minimum size of a row of two ids in a shuffle file.
_SHUFFLED_BYTES_PER_LINK = 8
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    options = {**_SESSION_OPTIONS, **(conf or {})}
    builder = SparkSession.builder.appName("linkweave").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        n_tasks = estimate_task_count(spark, input_bytes // _STORED_BYTES_PER_LINK)
        spark.conf.set(
            SHUFFLE_PARTITIONS, max(n_tasks, spark.sparkContext.defaultParallelism)
        )


def get_row_limit(spark: SparkSession, conf_key: str) -> int:
    """Return the row limit configured under ``conf_key``, or its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def estimate_task_count(
    spark: SparkSession, n_rows: int, relative_throughput: int = 1
) -> int:
    """Estimate a task count that fits ``n_rows`` rows in memory and uses all cores if worthwhile.

    ``relative_throughput`` is the processing rate as a multiple of the usual rate. Faster work
    justifies fewer tasks.
    """
    min_tasks = math.ceil(n_rows / get_row_limit(spark, MAX_ROWS_PER_TASK))
    max_useful_tasks = math.ceil(
        n_rows / relative_throughput / get_row_limit(spark, MIN_ROWS_PER_TASK)
    )
    return max(
        1, min_tasks, min(max_useful_tasks, spark.sparkContext.defaultParallelism)
    )


def get_task_size_settings(df: DataFrame) -> dict[str, int]:
    """Return SQL settings that keep the tasks computing ``df`` near the per-task row limit.

    Adaptive execution coalesces partitions by compressed size, and rows of ids compress so well
    that a partition could exceed a task's memory. Session settings that already produce smaller
    partitions are not overridden.
    """
    spark, overrides = df.sparkSession, {}
    if str(spark.conf.get("spark.sql.adaptive.enabled")).lower() != "true":
        return overrides
    max_partition_bytes = (
        get_row_limit(spark, MAX_ROWS_PER_TASK) * _SHUFFLED_BYTES_PER_LINK
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(_PARTITION_BYTES)) > max_partition_bytes:
        overrides[_PARTITION_BYTES] = max_partition_bytes
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        leaf.relation() for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation"
    )
    n_rows = (
        sum(relation.sizeInBytes() for relation in relations) // _STORED_BYTES_PER_LINK
    )
    n_tasks = math.ceil(n_rows / get_row_limit(spark, MAX_ROWS_PER_TASK))
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        SHUFFLE_PARTITIONS
    )
    if n_tasks > int(configured_partitions):
        overrides[_INITIAL_PARTITIONS] = n_tasks
    return overrides


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply SQL settings to the actions in a ``with`` block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Capture execution metrics for a block of test code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Shuffle and I/O metrics for jobs and tasks, populated when :func:`watching` exits."""

    shuffled_by_job: list[int] = field(default_factory=list)
    fetched_by_task: list[int] = field(default_factory=list)
    n_read: int = 0
    n_written: int = 0
    n_bytes_shuffled: int = 0

    def record(self, event: dict) -> None:
        if event["Event"] == "SparkListenerJobStart":
            self.shuffled_by_job.append(0)
        elif event["Event"] == "SparkListenerTaskEnd" and (
            metrics := event.get("Task Metrics")
        ):
            self.shuffled_by_job[-1] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.n_bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.fetched_by_task.append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            self.n_read += metrics["Input Metrics"]["Records Read"]
            self.n_written += metrics["Output Metrics"]["Records Written"]


@contextmanager
def watching(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            metrics.record(json.loads(line))

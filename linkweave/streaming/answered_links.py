"""Streaming detection of new links that are answered (reciprocated) within 24 hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    row_number,
    struct,
    unix_micros,
    when,
)

from linkweave.functions.changes import ADD, SECONDS_PER_DAY, utc_date
from linkweave.operators.links import LinkResolver
from linkweave.operators.skew import HotKeys
from linkweave.sources.evolving import DailyChangeLog, DatePartitionedTable
from linkweave.sources.schemas import BIGINT, LINK_CHANGES, TIMESTAMP, build_schema
from linkweave.sources.scratch import scratch_scope
from linkweave.sources.workspace import Workspace
from linkweave.streaming.base import FileStreamJob, get_event_dates, expand_dates

_EDGE_EVENT_KEY = ["src", "dst", "event_date", "event_time"]
_ADDED_EDGES_SCHEMA = build_schema(
    src=BIGINT, dst=BIGINT, change_id=BIGINT, event_time=TIMESTAMP
)
_ANSWERS_SCHEMA = build_schema(
    change_id=BIGINT, src=BIGINT, dst=BIGINT, answer_id=BIGINT, answered_at=TIMESTAMP
)


def _build_answer_timeline(added_edges: DataFrame) -> DataFrame:
    """Build a lookup table of candidate answers by edge and event time.

    ``first_id`` and ``second_id`` are the two lowest IDs of changes that add the reverse edge at
    that timestamp, and ``later`` is the next such change after it. The timeline is partitioned by
    edge and date, with one row per timestamp, so even a hot edge costs only one sort per date.
    """
    same_time_window = Window.partitionBy("src", "dst", "event_time").orderBy(
        "change_id"
    )
    candidate_answers = (
        added_edges.withColumn("position", row_number().over(same_time_window))
        .filter("position <= 2")
        .selectExpr(
            "dst AS src",
            "src AS dst",
            "explode(array(event_date, date_sub(event_date, 1))) AS event_date",
            "event_time",
            "change_id",
        )
    )
    later_events_window = (
        Window.partitionBy("src", "dst", "event_date")
        .orderBy(desc("event_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidate_answers.unionByName(
            added_edges.select(_EDGE_EVENT_KEY), allowMissingColumns=True
        )
        .groupBy(_EDGE_EVENT_KEY)
        .agg(
            F.min("change_id").alias("first_id"), F.max("change_id").alias("second_id")
        )
        .withColumn(
            "later",
            F.min(_build_answer_column(col("first_id"))).over(later_events_window),
        )
        .filter("first_id IS NOT NULL OR later IS NOT NULL")
    )


def _build_answer_column(change_id: Column) -> Column:
    answer = struct(
        col("event_time").alias("answered_at"), change_id.alias("answer_id")
    )
    return when(change_id.isNotNull(), answer)


def find_earliest_answers(added_edges: DataFrame) -> DataFrame:
    """Match each edge addition to the earliest other change that adds its reverse within 24 hours.

    Each addition joins to a single timeline row, which avoids a many-to-many join with the answers.
    A change can add both directions through multi-target redirects, but cannot answer itself.
    """
    same_time_id = expr(
        "coalesce(nullif(first_id, change_id), nullif(second_id, change_id))"
    )
    delay_micros = unix_micros("answered_at") - unix_micros("event_time")
    return (
        HotKeys.of(added_edges, *_EDGE_EVENT_KEY)
        .join(added_edges, _build_answer_timeline(added_edges))
        .withColumn("answer", coalesce(_build_answer_column(same_time_id), "later"))
        .select(*added_edges.columns, "answer.*")
        .filter(delay_micros <= SECONDS_PER_DAY * 1_000_000)
    )


class AnsweredLinkStream(FileStreamJob):
    """Maintains the earliest answer for every added link that is answered within 24 hours.

    A link and its answer may arrive out of order and arbitrarily late. Each batch recomputes the
    date partitions it can affect, so a late-arriving earlier answer replaces the stored one.
    """

    name = "answered_links"
    schema = LINK_CHANGES

    def __init__(
        self, inbox: str, workspace: Workspace, resolver: LinkResolver
    ) -> None:
        super().__init__(inbox, workspace)
        self._resolver = resolver.stored()
        self._added = DailyChangeLog(workspace, "added_edges", _ADDED_EDGES_SCHEMA)
        self._answers = DatePartitionedTable(workspace, self.name, _ANSWERS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        additions = stream_df.filter(col("change_type") == ADD)
        return additions.withColumn("event_date", utc_date("event_time"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_dates = get_event_dates(batch_df)
        if not event_dates:
            return
        with scratch_scope():
            edges = self._resolver.resolve(
                batch_df, "change_id", "event_time", "event_date"
            )
            self._added.append_new(edges, event_dates, batch_id)
            # A change can answer links added on the same day or the previous day.
            affected_dates = expand_dates(event_dates, by=-1)
            answers = find_earliest_answers(
                self._added.read(expand_dates(affected_dates, by=1))
            )
            self._answers.overwrite(
                answers.filter(col("event_date").isin(affected_dates))
            )

    def result(self) -> DataFrame:
        """Return the answered links as ``(change_id, src, dst, answer_id, answered_at)``."""
        return self._answers.read().drop("event_date")

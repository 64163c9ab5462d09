"""Top link targets by net link gain over a sliding 24-hour window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, when, window

from linkweave.functions.changes import ADD, is_valid_change, utc_date
from linkweave.sources.evolving import DoubleBufferedTable, DailyChangeLog
from linkweave.sources.schemas import (
    BIGINT,
    INT,
    LINK_CHANGES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from linkweave.sources.workspace import Workspace
from linkweave.streaming.base import FileStreamJob, get_event_dates, expand_dates

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
TOP_TARGETS = 10

_GAINS_SCHEMA = build_schema(
    change_id=BIGINT, event_time=TIMESTAMP, pl_target_id=BIGINT, gain=BIGINT
)
_RANKINGS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    pl_target_id=BIGINT,
    lt_title=STRING,
    net_gain=BIGINT,
    place=INT,
)


def rank_top_targets(gains: DataFrame, k: int = TOP_TARGETS) -> DataFrame:
    """Return the top ``k`` targets per window as ``(window_start, pl_target_id, net_gain, place)``.

    Each task keeps only its local top ``k`` per window before the rows are shuffled by window.
    """
    window_start = window("event_time", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
        "window_start"
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("net_gain"), "pl_target_id"
    )
    return (
        gains.groupBy(window_start, "pl_target_id")
        .agg(F.sum("gain").alias("net_gain"))
        .filter("net_gain > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )


class TrendingTargetStream(FileStreamJob):
    """Maintains the top ten targets by net link gain in each sliding 24-hour window.

    Late data is never dropped: each batch re-ranks the windows it can affect and preserves the
    stored rankings of all other windows.
    """

    name = "trending_targets"
    schema = LINK_CHANGES

    def __init__(self, inbox: str, workspace: Workspace, linktarget: DataFrame) -> None:
        super().__init__(inbox, workspace)
        self._titles = linktarget.selectExpr("lt_id AS pl_target_id", "lt_title")
        self._gains = DailyChangeLog(workspace, "target_gains", _GAINS_SCHEMA)
        self._rankings = DoubleBufferedTable(workspace, self.name, _RANKINGS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_change()).select(
            "change_id",
            "event_time",
            "pl_target_id",
            when(col("change_type") == ADD, 1).otherwise(-1).alias("gain"),
            utc_date("event_time").alias("event_date"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_dates = get_event_dates(batch_df)
        if not event_dates:
            return
        self._gains.append_new(batch_df, event_dates, batch_id)
        # A change falls into windows that start on the same day or the previous day.
        start_dates = expand_dates(event_dates, by=-1)
        is_affected = utc_date("window_start").isin(start_dates)
        top_targets = rank_top_targets(
            self._gains.read(expand_dates(start_dates, by=1))
        ).filter(is_affected)
        # Filter the titles with a broadcast semi join first to avoid shuffling the full table.
        titles = self._titles.join(broadcast(top_targets), "pl_target_id", "semi")
        new_rankings = top_targets.join(titles, "pl_target_id", "left")
        self._rankings.replace(
            self._rankings.read().filter(~is_affected).unionByName(new_rankings)
        )

    def result(self) -> DataFrame:
        """Return the rankings as ``(window_start, pl_target_id, lt_title, net_gain, place)``."""
        return self._rankings.read()

"""Jobs that write historical data: mutual link validity periods and a daily archive.

The archive needs a dedicated workspace, in which ``mutual_links``, ``components`` and ``reports``
have one ``as_of_date=<day>`` partition per day holding the state at the end of that UTC day.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from linkweave.functions.changes import is_valid_change, utc_date
from linkweave.jobs.components import COMPONENTS, MUTUAL_LINKS, REPORT
from linkweave.operators import history
from linkweave.operators.component_stats import TOP_COMPONENTS
from linkweave.sources import schemas
from linkweave.sources.evolving import DailySnapshotTable
from linkweave.sources.filesystem import Location
from linkweave.sources.scratch import scratch_scope, stored
from linkweave.sources.snapshots import DEFAULT_FOLDER, Snapshots
from linkweave.sources.tables import Dump
from linkweave.sources.workspace import Workspace

HISTORY = "mutual_link_history"
REPORTS = "reports"
# Number of days labelled per batch. Bounds scratch space and the report data collected to the driver.
DAYS_PER_BATCH = 32


def write_history(dump: Dump, changes: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``mutual_link_history`` with every pair's validity periods and read it back."""
    with scratch_scope():
        return workspace.write(history.pair_periods(dump, changes), HISTORY)


def get_change_dates(changes: DataFrame) -> list[date]:
    """Return the distinct UTC dates of valid changes in ascending order."""
    days = (
        changes.filter(is_valid_change())
        .select(utc_date("event_time"))
        .dropna()
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def report_location(workspace: Workspace, day: date) -> Location:
    """Return a day's report path. The file is empty or missing until the day is fully archived."""
    return workspace.location(f"{REPORTS}/as_of_date={day}/{REPORT}")


def _build_daily_reports(labels: DataFrame, days: Sequence[date]) -> dict[date, dict]:
    sizes = stored(history.sizes_by_day(labels))
    reports = {day: {"n_components": 0, "n_vertices": 0, "largest": []} for day in days}
    totals = sizes.groupBy("as_of_date").agg(count("*"), F.sum("size"))
    for day, n_components, n_vertices in totals.collect():
        reports[day].update(n_components=n_components, n_vertices=n_vertices)
    # Spark pushes the rank limit down into each task before shuffling the sizes by day.
    size_window = Window.partitionBy("as_of_date").orderBy(desc("size"), "component")
    ranked = sizes.withColumn("place", row_number().over(size_window))
    largest = ranked.filter(col("place") <= TOP_COMPONENTS).collect()
    for day, component, size, rank in sorted(largest, key=lambda row: row.place):
        reports[day]["largest"].append(
            {"place": rank, "component": component, "size": size}
        )
    return reports


def _archive_days(
    periods: DataFrame, days: Sequence[date], workspace: Workspace, snapshot_folder: str
) -> None:
    snapshots = Snapshots(
        workspace, f"{snapshot_folder}/{days[0]}_{days[-1]}", subject="archive"
    )
    labels = history.components_by_day(periods, days, snapshots.begin_run())
    reports = _build_daily_reports(labels, days)
    empty_days = [day for day in days if not reports[day]["n_vertices"]]
    for day in days:
        report_location(workspace, day).write_note("")
    pairs = history.pairs_by_day(periods, days)
    DailySnapshotTable(workspace, MUTUAL_LINKS, schemas.MUTUAL_LINKS).replace(
        pairs, days, empty_days
    )
    DailySnapshotTable(workspace, COMPONENTS, schemas.COMPONENTS).replace(
        labels, days, empty_days
    )
    for day in days:
        report_location(workspace, day).write_note(json.dumps(reports[day], indent=2))


def backfill_components(
    dump: Dump,
    changes: DataFrame,
    workspace: Workspace,
    snapshot_folder: str = DEFAULT_FOLDER,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill ``days`` (default: all dates in the change feed), leaving other partitions intact.

    Returns the stored labels ``(vertex, component, as_of_date)`` for those days. Each day depends
    only on the dump and the change feed, not on the archive, so days can be run or rerun
    independently and in any order.
    """
    days = get_change_dates(changes) if days is None else sorted(set(days))
    if days:
        with scratch_scope():
            periods = history.pair_periods(
                dump, changes.filter(utc_date("event_time") <= days[-1])
            )
            for start in range(0, len(days), DAYS_PER_BATCH):
                with scratch_scope():
                    batch_days = days[start : start + DAYS_PER_BATCH]
                    _archive_days(periods, batch_days, workspace, snapshot_folder)
    return DailySnapshotTable(workspace, COMPONENTS, schemas.COMPONENTS).read(days)

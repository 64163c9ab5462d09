"""Tests that the backfill does not reshuffle unchanged labels for each day."""

from datetime import date, timedelta

from linkweave.operators.history import components_by_day, with_daily_sizes
from linkweave.session import MAX_ROWS_PER_KEY, settings
from linkweave.sources import schemas
from linkweave.sources.evolving import DailySnapshotTable
from linkweave.sources.scratch import stored
from tests.event_log import watching
from tests.support import create_df, rows

N_VERTICES = 1000
DAYS = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
PERIODS_SCHEMA = "page_a long, page_b long, valid_from timestamp, valid_to timestamp"


def test_giant_component_is_archived_without_per_day_shuffle(spark, workspace):
    periods = stored(
        create_df(
            spark, [(0, n, None, None) for n in range(1, N_VERTICES)], PERIODS_SCHEMA
        )
    )
    archive = DailySnapshotTable(workspace, "components", schemas.COMPONENTS)
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        MAX_ROWS_PER_KEY: 400,
    }
    with settings(spark, large_scale_conf), watching(spark) as metrics:
        archive.replace(components_by_day(periods, DAYS), DAYS, [])
        actual = rows(with_daily_sizes(archive.read(DAYS)))
    assert actual == [
        (day, n, 0, N_VERTICES) for day in DAYS for n in range(N_VERTICES)
    ]
    assert sum(metrics.shuffled_by_job) < len(DAYS) * N_VERTICES / 2

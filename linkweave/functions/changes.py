"""Column expressions for the link change feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)

ADD, REMOVE = "add", "remove"
SECONDS_PER_DAY = 24 * 60 * 60


def is_valid_change() -> Column:
    """Return whether a change is an add or remove with both endpoints non-null. Never null."""
    has_valid_type = coalesce(col("change_type").isin(ADD, REMOVE), lit(False))
    return has_valid_type & col("pl_from").isNotNull() & col("pl_target_id").isNotNull()


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))

"""A stored link table, updated incrementally from a change feed of added and removed links."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from linkweave.operators.changes import get_latest_versions, to_link_versions
from linkweave.operators.links import LINK_COLUMNS
from linkweave.sources.evolving import DoubleBufferedTable
from linkweave.sources.schemas import BIGINT, BOOLEAN, TIMESTAMP, build_schema
from linkweave.sources.workspace import Workspace, create_empty_df

FEED_BATCHES = 4

_VERSION_SCHEMA = build_schema(
    pl_from=BIGINT,
    pl_target_id=BIGINT,
    pl_from_namespace=BIGINT,
    changed_at=TIMESTAMP,
    change_id=BIGINT,
    is_present=BOOLEAN,
)


class LinkTable:
    """The latest version of each link, stored as a large base (settled) and a small delta (pending).

    A batch rewrites only the delta, so its cost scales with the change feed rather than the table.
    Removed links are kept as tombstones so that a late-arriving older change cannot restore them.
    """

    def __init__(self, workspace: Workspace, name: str = "link_table") -> None:
        self._nothing = create_empty_df(workspace.spark, _VERSION_SCHEMA)
        self._settled = DoubleBufferedTable(
            workspace, f"{name}/settled", _VERSION_SCHEMA
        )
        self._pending = DoubleBufferedTable(
            workspace, f"{name}/pending", _VERSION_SCHEMA
        )

    def is_loaded(self) -> bool:
        """Return whether the table has been initialized from a dump."""
        return self._settled.exists()

    def load(self, pagelinks: DataFrame) -> None:
        """Reset the table to a dump's links, keeping the minimum namespace for each link."""
        min_namespace = F.min("pl_from_namespace").alias("pl_from_namespace")
        links = (
            pagelinks.dropna(subset=LINK_COLUMNS)
            .groupBy(LINK_COLUMNS)
            .agg(min_namespace)
        )
        self._pending.replace(self._nothing)
        self._settled.replace(links.withColumn("is_present", lit(True)))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. Idempotent and independent of batch order."""
        versions = self._pending.read().unionByName(to_link_versions(changes))
        self._pending.replace(get_latest_versions(versions))

    def compact(self) -> None:
        """Merge the delta into the base table so that reads become a plain scan."""
        self._settled.replace(self._versions())
        self._pending.replace(self._nothing)

    def links(self) -> DataFrame:
        """Return the active links as ``(pl_from, pl_target_id, pl_from_namespace, changed_at)``."""
        return self._versions().filter("is_present").drop("change_id", "is_present")

    def _versions(self) -> DataFrame:
        base = self._settled.read()
        delta = self._pending.read()
        candidate_versions = base.join(delta, LINK_COLUMNS, "semi").unionByName(delta)
        return base.join(delta, LINK_COLUMNS, "anti").unionByName(
            get_latest_versions(candidate_versions)
        )


def split_change_feed(
    changes: DataFrame, n_batches: int = FEED_BATCHES
) -> Iterator[DataFrame]:
    """Split the change feed into ``n_batches`` equal ``logged_time`` intervals, earliest first."""
    logged_time = col("logged_time")
    min_micros, max_micros = changes.agg(
        unix_micros(F.min(logged_time)), unix_micros(F.max(logged_time))
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield changes.filter(logged_time.between(*bounds))


def merge_change_feed(
    pagelinks: DataFrame,
    changes: DataFrame,
    workspace: Workspace,
    n_batches: int = FEED_BATCHES,
) -> DataFrame:
    """Build ``link_table`` from a dump's links and a backlog of changes; return the active links."""
    table = LinkTable(workspace)
    table.load(pagelinks)
    for batch in split_change_feed(changes, n_batches):
        table.merge(batch)
    table.compact()
    return table.links()

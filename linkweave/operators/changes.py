"""Incremental updates to links, mutual links and components from a link change feed.

Each operator recomputes only the part of its result that the added and removed links can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from linkweave.functions.changes import ADD, is_valid_change
from linkweave.operators.components import add_edges
from linkweave.operators.edges import (
    as_edges,
    reciprocal_pairs,
    canonicalize_edges,
    distinct_vertices,
)
from linkweave.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    LinkResolver,
    pair_edges,
)
from linkweave.operators.skew import HotKeys
from linkweave.sources.scratch import stored, stores_result
from linkweave.sources.tables import Dump

GAINED, LOST = "gained", "lost"


def to_link_versions(changes: DataFrame) -> DataFrame:
    """Convert valid change events to link versions with an ``is_present`` flag."""
    return changes.filter(is_valid_change()).select(
        *LINK_COLUMNS,
        col("event_time").alias("changed_at"),
        "change_id",
        (col("change_type") == ADD).alias("is_present"),
        "pl_from_namespace",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each link's latest version by time, then change id. Null times count as oldest."""
    latest = F.max(struct("changed_at", "change_id", "is_present", "pl_from_namespace"))
    return (
        versions.groupBy(*LINK_COLUMNS)
        .agg(latest.alias("latest"))
        .select(*LINK_COLUMNS, "latest.*")
    )


@stores_result
def pair_changes(
    dump: Dump,
    pairs: DataFrame,
    changes: DataFrame,
    resolver: LinkResolver | None = None,
) -> DataFrame:
    """Return the inserts and deletes ``(page_a, page_b, status)`` for materialized ``pairs``.

    ``changes`` is the full feed since the dump; ``pairs`` may already reflect any part of it. Only
    pairs that a changed link could affect are checked, and a small feed shuffles only the links
    among the pages it references. Pass the dump's materialized ``resolver`` to reuse it.
    """
    resolver = resolver or LinkResolver.stored_for(dump)
    latest = stored(
        get_latest_versions(to_link_versions(changes)).select(
            *LINK_COLUMNS, "is_present"
        )
    )
    changed = stored(resolver.narrowed_to(latest).resolve(latest, "is_present"))
    affected_pairs = stored(canonicalize_edges(changed).toDF(*PAIR_COLUMNS))
    candidates = resolver.links_among(
        dump.pagelinks.select(LINK_COLUMNS), stored(distinct_vertices(changed))
    )
    join_keys = dict(zip(PAIR_COLUMNS, (least("src", "dst"), greatest("src", "dst"))))
    dump_links = stored(
        candidates.withColumns(join_keys)
        .join(affected_pairs, PAIR_COLUMNS, "semi")
        .drop(*PAIR_COLUMNS)
    )
    edges = as_edges(dump_links.join(latest, LINK_COLUMNS, "anti"))
    edges = edges.unionByName(as_edges(changed.filter("is_present")))
    new_pairs = (
        reciprocal_pairs(edges).toDF(*PAIR_COLUMNS).withColumn("status", lit(GAINED))
    )
    old_pairs = pairs.join(affected_pairs, PAIR_COLUMNS, "semi").withColumn(
        "status", lit(LOST)
    )
    return (
        new_pairs.unionByName(old_pairs)
        .groupBy(PAIR_COLUMNS)
        .agg(expr("if(count(*) = 1, min(status), NULL) AS status"))
        .dropna()
    )


def _filter_by_status(delta: DataFrame, status: str) -> DataFrame:
    return delta.filter(col("status") == status).select(PAIR_COLUMNS)


def apply_pair_changes(pairs: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply the inserts and deletes from :func:`pair_changes` to ``pairs``."""
    return pairs.join(delta, PAIR_COLUMNS, "anti").unionByName(
        _filter_by_status(delta, GAINED)
    )


@stores_result
def refresh_components(
    labels: DataFrame, new_pairs: DataFrame, delta: DataFrame
) -> DataFrame:
    """Compute labels for ``new_pairs`` from the materialized ``labels`` that precede ``delta``.

    A component with a deleted pair may have split, so its labels are recomputed. Every other
    component can only merge, and is treated as a single vertex.
    """
    deleted_pair_vertices = _filter_by_status(delta, LOST).selectExpr(
        "page_a AS vertex"
    )
    stale_components = stored(
        labels.join(deleted_pair_vertices, "vertex", "semi")
        .select("component")
        .distinct()
    )
    hot_keys = HotKeys.of(labels, "component")
    valid_labels = stored(hot_keys.join(labels, stale_components, "anti"))
    stale_vertices = stored(
        hot_keys.join(labels, stale_components, "semi").selectExpr("vertex AS src")
    )
    unlabelled_edges = pair_edges(new_pairs).join(stale_vertices, "src", "semi")
    inserted_edges = pair_edges(_filter_by_status(delta, GAINED))
    return add_edges(valid_labels, stored(unlabelled_edges.unionByName(inserted_edges)))

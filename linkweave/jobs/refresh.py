"""Jobs that incrementally refresh the main job's outputs from a link change feed.

Both take the dump and the full change feed since the dump, and can be rerun as the feed grows. An
interrupted run always leaves every dataset readable, and rerunning on the same feed completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkweave.jobs.components import COMPONENTS, MUTUAL_LINKS
from linkweave.operators import changes as incremental
from linkweave.operators.component_stats import compare_labels
from linkweave.operators.links import LinkResolver
from linkweave.sources import schemas
from linkweave.sources.scratch import stored, stores_result
from linkweave.sources.snapshots import Snapshots
from linkweave.sources.tables import Dump
from linkweave.sources.workspace import Workspace


def _update_pairs(pairs: DataFrame, workspace: Workspace) -> None:
    # Invalidate snapshots computed from the old pairs so that no run resumes from them.
    Snapshots(workspace).begin_run()
    workspace.update(pairs, MUTUAL_LINKS)


def refresh_mutual_links(
    dump: Dump, changes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update ``mutual_links`` and return the delta as ``(page_a, page_b, status)``.

    Use :func:`refresh_components` instead if the workspace's ``components`` must stay in sync.
    """
    pairs = workspace.read_for_update(MUTUAL_LINKS, schemas.MUTUAL_LINKS)
    delta = incremental.pair_changes(dump, pairs, changes)
    if not delta.isEmpty():
        _update_pairs(incremental.apply_pair_changes(pairs, delta), workspace)
    return delta


@stores_result
def refresh_components(
    dump: Dump,
    changes: DataFrame,
    workspace: Workspace,
    resolver: LinkResolver | None = None,
) -> DataFrame:
    """Update ``components`` and ``mutual_links``, and return the old and new label of each vertex.

    The pairs are written last. If a run fails before then, a retry computes the same delta, and
    reapplying it to already updated labels is idempotent. A materialized ``resolver`` is built from
    the dump if none is provided.
    """
    pairs = workspace.read_for_update(MUTUAL_LINKS, schemas.MUTUAL_LINKS)
    labels = workspace.read_for_update(COMPONENTS, schemas.COMPONENTS)
    delta = incremental.pair_changes(dump, pairs, changes, resolver)
    if delta.isEmpty():
        return compare_labels(labels, labels)
    new_pairs = incremental.apply_pair_changes(pairs, delta)
    new_labels = incremental.refresh_components(labels, new_pairs, delta)
    label_comparison = stored(compare_labels(labels, new_labels))
    workspace.update(new_labels, COMPONENTS)
    _update_pairs(new_pairs, workspace)
    return label_comparison

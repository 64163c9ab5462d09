"""Link-graph analytics on Spark: mutual links, connected components and derived analyses.

This module exports the API for the main job. The rest is in subpackages: ``sources`` handles I/O,
``operators`` and ``learning`` provide transformations and models, ``jobs`` and ``streaming``
maintain datasets, and ``plans`` combines them into predefined queries.
"""

from linkweave.errors import MissingDatasetError, NotConvergedError, SchemaError
from linkweave.jobs.components import finish_link_components, run_link_components
from linkweave.operators.components import connected_components
from linkweave.operators.edges import as_edges
from linkweave.operators.links import mutual_links, pair_edges, resolved_edges
from linkweave.operators.propagation import propagate_labels
from linkweave.sources.snapshots import Snapshots
from linkweave.sources.tables import Dump, read_dump, read_table
from linkweave.sources.workspace import Workspace

__all__ = [
    "Dump",
    "MissingDatasetError",
    "NotConvergedError",
    "SchemaError",
    "Snapshots",
    "Workspace",
    "as_edges",
    "connected_components",
    "finish_link_components",
    "mutual_links",
    "pair_edges",
    "propagate_labels",
    "read_dump",
    "read_table",
    "resolved_edges",
    "run_link_components",
]

"""Common table expressions (CTEs) in DuckDB SQL, shared by the ``*_sql`` reference queries.

They implement the definitions directly and share no optimizations with the Spark code.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


HOP = """
hop AS (
  SELECT DISTINCT rd_from AS from_id, page_id AS to_id
  FROM wiki_redirect JOIN wiki_page ON rd_namespace = page_namespace AND rd_title = page_title)"""

TARGET = """
target AS (
  SELECT lt_id, page_id, page_namespace
  FROM wiki_linktarget JOIN wiki_page ON lt_namespace = page_namespace AND lt_title = page_title)"""

ARTICLE = """
article AS (
  SELECT * FROM wiki_page ANTI JOIN hop ON from_id = page_id WHERE page_namespace = 0)"""

VALID_CHANGE = """
valid_change AS (
  SELECT DISTINCT * FROM link_changes
  WHERE change_type IN ('add', 'remove') AND pl_from IS NOT NULL AND pl_target_id IS NOT NULL)"""


def edges(
    name: str = "edge",
    links: str = "wiki_pagelinks",
    hops: str = "hop",
    where: str = "page_namespace = 0",
    keep: str = "",
) -> str:
    """Build the CTE ``name(src, dst)``: distinct ``links`` with endpoints resolved via ``hops``."""
    return f"""
{name} AS (
  SELECT DISTINCT coalesce(s.to_id, pl_from) AS src, coalesce(d.to_id, page_id) AS dst, {keep}
  FROM {links} JOIN target ON lt_id = pl_target_id
  LEFT JOIN {hops} s ON s.from_id = pl_from
  LEFT JOIN {hops} d ON d.from_id = page_id
  WHERE {where} AND src <> dst)"""


def pairs(name: str = "pair", of: str = "edge") -> str:
    """Build the CTE ``name(page_a, page_b)``: id pairs with reciprocal edges in ``of``."""
    return f"""
{name}(page_a, page_b) AS (
  SELECT src, dst FROM {of} WHERE src < dst INTERSECT SELECT dst, src FROM {of})"""


def symmetric_cte(name: str = "partner", of: str = "pair") -> str:
    """Build the CTE ``name(src, dst)``: non-null rows of two-column ``of``, in both directions."""
    return f"""
{name}(src, dst) AS (
  SELECT DISTINCT unnest([a, b]), unnest([b, a]) FROM {of} AS t(a, b)
  WHERE a IS NOT NULL AND b IS NOT NULL)"""


def components_cte(name: str = "label", of: str = "partner") -> str:
    """Build the CTE ``name(vertex, component)``: min id reachable over symmetric edges ``of``."""
    return f"""
{name}(vertex, component) USING KEY (vertex) AS (
  SELECT DISTINCT src, src FROM {of}
  UNION ALL
  SELECT dst, min(sent.component)
  FROM {name} sent JOIN {of} ON src = sent.vertex JOIN recurring.{name} held ON held.vertex = dst
  WHERE sent.component < held.component
  GROUP BY dst)"""


EDGES = ",".join([HOP, TARGET, edges()])
PAIRS = ",".join([EDGES, pairs(), symmetric_cte()])
LABELS = ",".join([PAIRS, components_cte()])

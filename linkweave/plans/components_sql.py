"""DuckDB reference queries for :mod:`linkweave.plans.components`."""

from linkweave.plans.common_sql import (
    ARTICLE,
    EDGES,
    LABELS,
    PAIRS,
    components_cte,
    build_statement,
    symmetric_cte,
)

_SIZES = f"{LABELS}, sizes AS (SELECT component, count(*) AS size FROM label GROUP BY component)"

_HISTORY = """
nearby AS (SELECT src, dst FROM partner UNION SELECT src, src FROM partner),
history(round_no, vertex, component, changed) AS (
  SELECT DISTINCT 0, src, src, true FROM partner
  UNION ALL
  SELECT round_no + 1, dst, min(component), min(component) < min(component) FILTER (src = dst)
  FROM (SELECT * FROM history QUALIFY bool_or(changed) OVER ()) JOIN nearby ON src = vertex
  WHERE round_no < 1000 GROUP BY round_no, dst)"""

COMPONENT_LABELS = build_statement(LABELS, "SELECT * FROM label")

LABELS_PREVIEW = build_statement(LABELS, "SELECT * FROM label ORDER BY vertex LIMIT 20")

LABELS_WITH_SIZES = build_statement(
    _SIZES, "SELECT vertex, component, size FROM label JOIN sizes USING (component)"
)

RESUMED_LABELS = build_statement(
    PAIRS,
    _HISTORY,
    """SELECT vertex, min(component) FILTER (round_no <= 3) AS resumed_label,
              min(component) AS component
    FROM history GROUP BY vertex""",
)

COMPONENT_SNAPSHOTS = build_statement(
    PAIRS,
    _HISTORY,
    "SELECT round_no, vertex, component FROM history WHERE round_no > 0 AND round_no % 3 = 0",
)

CONVERGENCE_LOG = build_statement(
    PAIRS,
    _HISTORY,
    """SELECT round_no, count(*) FILTER (changed) AS n_changed
    FROM (SELECT round_no, changed FROM history UNION ALL SELECT 1, false)
    WHERE round_no > 0 GROUP BY round_no""",
)

COMPONENT_SIZES = build_statement(
    _SIZES, "SELECT * FROM sizes ORDER BY size DESC, component"
)

TOP_COMPONENTS = build_statement(
    _SIZES,
    """SELECT (row_number() OVER (ORDER BY size DESC, component))::INT AS place, component, size
    FROM sizes QUALIFY place <= 20""",
)

COMPONENT_SUMMARY = build_statement(
    LABELS,
    "SELECT count(DISTINCT component) AS n_components, count(*) AS n_vertices FROM label",
)

COMPONENT_MEMBERS = build_statement(
    LABELS,
    """SELECT component, count(*) AS size, list(vertex ORDER BY vertex) AS members
    FROM label GROUP BY component""",
)

COMPONENT_MEMBER_CHUNKS = build_statement(
    LABELS,
    """
    numbered AS (
      SELECT *, row_number() OVER (PARTITION BY component ORDER BY vertex) AS n FROM label)""",
    """SELECT component, (n + 9999) // 10000 AS chunk_no, list(vertex ORDER BY vertex) AS members
    FROM numbered GROUP BY ALL""",
)

COMPONENT_SIZE_DISTRIBUTION = build_statement(
    _SIZES,
    """SELECT size, count(*) AS n_components,
              sum(size) / (SELECT count(*) FROM label) AS vertex_share,
              sum(sum(size)) OVER (ORDER BY size) / (SELECT count(*) FROM label) AS cumulative_share
    FROM sizes GROUP BY size""",
)

COMPONENTS_WITH_SINGLETONS = build_statement(
    LABELS,
    ARTICLE,
    """SELECT *, count(*) OVER (PARTITION BY component) AS size
    FROM (SELECT * FROM label
          UNION ALL SELECT page_id, page_id FROM article ANTI JOIN label ON vertex = page_id)""",
)

COMPONENT_PROFILES = build_statement(
    _SIZES,
    """
    inside AS (
      SELECT component, count(*) AS n_pairs FROM pair JOIN label ON vertex = page_a GROUP BY ALL),
    hub AS (
      SELECT component, vertex AS hub_id FROM partner JOIN label ON vertex = src
      GROUP BY component, vertex
      QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, vertex) = 1)""",
    """SELECT component, size, n_pairs, n_pairs / (size * (size - 1) / 2) AS density,
              hub_id, page_title AS hub_title
    FROM sizes JOIN inside USING (component) JOIN hub USING (component)
    JOIN wiki_page ON page_id = hub_id""",
)

COMPONENT_LINKS = build_statement(
    LABELS,
    """SELECT a.component AS from_component, b.component AS to_component,
              count(*) AS n_edges, count(DISTINCT src) AS n_sources
    FROM edge JOIN label a ON a.vertex = src JOIN label b ON b.vertex = dst
    GROUP BY ALL HAVING min(a.component) <> min(b.component)""",
)

LARGEST_COMPONENT_PAIRS = build_statement(
    _SIZES,
    """SELECT page_a, page_b, a.page_title AS title_a, b.page_title AS title_b, component
    FROM pair JOIN label ON vertex = page_a
    JOIN wiki_page a ON a.page_id = page_a JOIN wiki_page b ON b.page_id = page_b
    WHERE component = (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1)""",
)

WEAK_COMPONENTS = build_statement(
    EDGES,
    symmetric_cte("neighbour", of="edge"),
    components_cte(of="neighbour"),
    "SELECT *, count(*) OVER (PARTITION BY component) AS size FROM label",
)

COMPONENT_PATHS = build_statement(
    LABELS,
    """
    tree(vertex, component, depth, parent) USING KEY (vertex) AS (
      SELECT vertex, component, 0, NULL::BIGINT FROM label WHERE vertex = component
      UNION ALL
      SELECT dst, t.component, t.depth + 1, min(src)
      FROM tree t JOIN partner ON src = t.vertex ANTI JOIN recurring.tree seen ON seen.vertex = dst
      GROUP BY ALL)""",
    "SELECT * FROM tree",
)

"""DuckDB reference queries for :mod:`linkweave.plans.edge_lists`."""

from linkweave.plans.common_sql import components_cte, build_statement, symmetric_cte

_NEIGHBOUR = symmetric_cte("neighbour", of="edge_list")

RECIPROCAL_EDGES = """
SELECT src, dst FROM edge_list WHERE src <> dst INTERSECT SELECT dst, src FROM edge_list"""

UNDIRECTED_EDGES = build_statement(_NEIGHBOUR, "SELECT * FROM neighbour")

SEED_LABELS = build_statement(
    _NEIGHBOUR, "SELECT DISTINCT src AS vertex, src AS component FROM neighbour"
)

LABELS_AFTER_ONE_STEP = build_statement(
    _NEIGHBOUR,
    """SELECT src AS vertex, least(src, min(dst)) AS component, min(dst) < src AS changed
    FROM neighbour GROUP BY src""",
)

LABEL_CHANGES = build_statement(
    _NEIGHBOUR,
    """SELECT src AS vertex, src AS old_component, min(dst) AS new_component
    FROM neighbour WHERE dst < src GROUP BY src""",
)

LABELS_AFTER_FIVE_STEPS = build_statement(
    _NEIGHBOUR,
    """
    nearby AS (SELECT src, dst FROM neighbour UNION SELECT src, src FROM neighbour),
    smallest(steps, vertex, id) AS (
      SELECT DISTINCT 0, src, src FROM neighbour
      UNION ALL
      SELECT steps + 1, dst, min(id) FROM smallest JOIN nearby ON src = vertex
      WHERE steps < 5 GROUP BY ALL)""",
    """SELECT vertex, min(id) AS component, min(id) <> max(id) AS changed_last_round
    FROM smallest WHERE steps >= 4 GROUP BY vertex""",
)

EDGE_LIST_COMPONENTS = build_statement(
    _NEIGHBOUR, components_cte(of="neighbour"), "SELECT * FROM label"
)

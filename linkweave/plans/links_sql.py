"""DuckDB reference queries for :mod:`linkweave.plans.links`."""

from linkweave.plans.common_sql import (
    EDGES,
    HOP,
    PAIRS,
    TARGET,
    edges,
    pairs,
    build_statement,
)

LINK_TARGET_MAP = build_statement(TARGET, "SELECT * FROM target")

ARTICLE_LINKS = build_statement(
    TARGET,
    """SELECT pl_from AS src, page_id AS dst
    FROM wiki_pagelinks JOIN target ON lt_id = pl_target_id WHERE page_namespace = 0""",
)

RESOLVED_EDGES = build_statement(EDGES, "SELECT * FROM edge")

NUMBERED_EDGES = build_statement(
    EDGES,
    """
    numbered AS (
      SELECT id, row_number() OVER (ORDER BY id) - 1 AS number, page_title
      FROM (SELECT src AS id FROM edge UNION SELECT dst FROM edge)
      LEFT JOIN wiki_page ON page_id = id)""",
    """SELECT s.number AS src_no, d.number AS dst_no, src, dst,
              s.page_title AS src_title, d.page_title AS dst_title
    FROM edge JOIN numbered s ON s.id = src JOIN numbered d ON d.id = dst""",
)

MUTUAL_LINKS = build_statement(PAIRS, "SELECT * FROM pair")

MUTUAL_LINKS_ALL_NAMESPACES = build_statement(
    HOP,
    TARGET,
    edges(where="true"),
    pairs(),
    """SELECT page_a, page_b, a.page_namespace AS namespace_a, b.page_namespace AS namespace_b
    FROM pair JOIN wiki_page a ON a.page_id = page_a JOIN wiki_page b ON b.page_id = page_b""",
)

LINK_FATES = build_statement(
    EDGES,
    edges("yielded", keep="pl_from, pl_target_id"),
    """
    outcome AS (
      SELECT pl_from, pl_target_id, count(back.src) > 0 AS is_mutual
      FROM yielded y LEFT JOIN edge back ON back.src = y.dst AND back.dst = y.src GROUP BY ALL),
    fated AS (
      SELECT CASE WHEN pl_from IS NULL OR pl_target_id IS NULL THEN 'null_end'
                  WHEN lt_id IS NULL THEN 'unknown_target'
                  WHEN lt_id NOT IN (SELECT lt_id FROM target) THEN 'missing_page'
                  WHEN lt_namespace <> 0 THEN 'other_namespace'
                  WHEN is_mutual IS NULL THEN 'self_loop'
                  WHEN is_mutual THEN 'mutual'
                  ELSE 'one_way' END AS fate
      FROM wiki_pagelinks
      LEFT JOIN wiki_linktarget ON lt_id = pl_target_id
      LEFT JOIN outcome USING (pl_from, pl_target_id))""",
    """SELECT fate, count(fated.fate) AS n_links
    FROM unnest(['null_end', 'unknown_target', 'missing_page', 'other_namespace', 'self_loop',
                 'mutual', 'one_way']) AS fates(fate)
    LEFT JOIN fated USING (fate) GROUP BY fate""",
)

_MISSING = """
missing AS (
  SELECT * FROM wiki_linktarget ANTI JOIN target USING (lt_id)
  WHERE lt_namespace IS NOT NULL AND lt_title IS NOT NULL)"""

WANTED_PAGES = build_statement(
    TARGET,
    _MISSING,
    """SELECT lt_namespace, lt_title, count(DISTINCT pl_from) AS n_sources,
              rank() OVER (PARTITION BY lt_namespace ORDER BY n_sources DESC) AS place
    FROM missing JOIN wiki_pagelinks ON pl_target_id = lt_id
    WHERE pl_from IS NOT NULL GROUP BY lt_namespace, lt_title""",
)

MISSING_TITLE_MATCHES = build_statement(
    TARGET,
    _MISSING,
    """SELECT lt_id, page_id, lt_title, page_title
    FROM missing JOIN wiki_page ON page_namespace = lt_namespace
     AND trim(replace(lower(page_title), ' ', '_'), '_')
       = trim(replace(lower(lt_title), ' ', '_'), '_')""",
)

NAMESPACE_LINK_MATRIX = build_statement(
    TARGET,
    """SELECT page_namespace AS from_namespace, lt_namespace AS to_namespace, count(*) AS n_links,
              count(DISTINCT pl_from) AS n_sources,
              count(*) FILTER (lt_id NOT IN (SELECT lt_id FROM target)) AS n_missing
    FROM (SELECT DISTINCT pl_from, pl_target_id FROM wiki_pagelinks)
    JOIN wiki_page ON page_id = pl_from JOIN wiki_linktarget ON lt_id = pl_target_id
    WHERE page_namespace IS NOT NULL AND lt_namespace IS NOT NULL
    GROUP BY page_namespace, lt_namespace""",
)

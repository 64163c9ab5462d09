"""DuckDB reference queries for :mod:`linkweave.plans.redirects`."""

from linkweave.plans.common_sql import HOP, PAIRS, TARGET, edges, pairs, build_statement

_CHAIN_END = """
chain(from_id, to_id, hops) USING KEY (from_id, to_id) AS (
  SELECT from_id, to_id, 1 FROM hop
  UNION ALL
  SELECT DISTINCT c.from_id, hop.to_id, c.hops + 1
  FROM chain c JOIN hop ON hop.from_id = c.to_id
  ANTI JOIN recurring.chain seen ON seen.from_id = c.from_id AND seen.to_id = hop.to_id),
chain_end AS (SELECT * FROM chain WHERE to_id NOT IN (SELECT from_id FROM hop))"""

REDIRECT_MAP = build_statement(HOP, "SELECT * FROM hop")

REDIRECT_FINAL_TARGETS = build_statement(
    HOP,
    _CHAIN_END,
    """SELECT DISTINCT ON (rd_from) rd_from,
              CASE WHEN to_id IS NOT NULL THEN 'resolved'
                   WHEN rd_from IN (SELECT from_id FROM hop) THEN 'loop'
                   ELSE 'broken' END AS status,
              to_id AS final_id, hops
    FROM wiki_redirect LEFT JOIN chain_end ON from_id = rd_from ORDER BY rd_from, hops, to_id""",
)

MUTUAL_LINKS_FULL_REDIRECTS = build_statement(
    HOP, TARGET, _CHAIN_END, edges(hops="chain_end"), pairs(), "SELECT * FROM pair"
)

REDIRECT_AUDIT = build_statement(
    HOP,
    TARGET,
    """
    source AS (
      SELECT rd_from, count(DISTINCT to_id) AS n_hops, min(to_id) AS first_id
      FROM wiki_redirect LEFT JOIN hop ON from_id = rd_from GROUP BY rd_from),
    demand AS (
      SELECT page_id AS rd_from, count(DISTINCT pl_from) AS n
      FROM wiki_pagelinks JOIN target ON lt_id = pl_target_id GROUP BY page_id)""",
    """SELECT rd_from,
              CASE WHEN a.page_id IS NULL THEN 'unknown_source'
                   WHEN n_hops = 0 THEN 'broken'
                   WHEN n_hops > 1 THEN 'ambiguous'
                   WHEN first_id = rd_from THEN 'self'
                   WHEN first_id IN (SELECT rd_from FROM wiki_redirect) THEN 'double'
                   WHEN (a.page_namespace = b.page_namespace) IS NOT TRUE THEN 'cross_namespace'
                   ELSE 'ok' END AS status,
              CASE WHEN n_hops = 1 THEN first_id END AS to_id,
              coalesce(n, 0) AS n_linking
    FROM source LEFT JOIN demand USING (rd_from)
    LEFT JOIN wiki_page a ON a.page_id = rd_from LEFT JOIN wiki_page b ON b.page_id = first_id""",
)

REDIRECT_EFFECT_ON_PAIRS = build_statement(
    PAIRS,
    "no_hop AS (SELECT * FROM hop WHERE false)",
    edges("direct_edge", hops="no_hop"),
    pairs("direct", of="direct_edge"),
    """SELECT page_a, page_b,
              CASE WHEN direct.page_a IS NULL THEN 'resolved_only'
                   WHEN pair.page_a IS NULL THEN 'direct_only'
                   ELSE 'both' END AS found
    FROM pair FULL JOIN direct USING (page_a, page_b)""",
)

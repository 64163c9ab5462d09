"""DuckDB SQL equivalents of the queries in :mod:`linkweave.plans.structure`."""

from linkweave.plans.common_sql import ARTICLE, EDGES, PAIRS, build_statement

_DEGREES = f"""{PAIRS},
degrees AS (
  SELECT page_id,
         (SELECT count(*) FROM edge WHERE dst = page_id) AS in_degree,
         (SELECT count(*) FROM edge WHERE src = page_id) AS out_degree,
         (SELECT count(*) FROM partner WHERE src = page_id) AS mutual_degree
  FROM wiki_page)"""

_VERTICES = "vertices(vertex) AS (SELECT src FROM edge UNION SELECT dst FROM edge)"
_FAN_OUT = "fan_out(vertex, degree) AS (SELECT src, count(*) FROM edge GROUP BY src)"

PAGE_DEGREES = build_statement(_DEGREES, "SELECT * FROM degrees")

UNLINKED_ARTICLES = build_statement(
    _DEGREES,
    ARTICLE,
    """SELECT page_id, page_title,
              CASE WHEN in_degree + out_degree = 0 THEN 'isolated'
                   WHEN in_degree = 0 THEN 'orphan'
                   ELSE 'dead_end' END AS kind
    FROM article JOIN degrees USING (page_id) WHERE in_degree = 0 OR out_degree = 0""",
)

MOST_LINKED_PAGES = build_statement(
    _DEGREES,
    """SELECT (row_number() OVER (ORDER BY in_degree DESC, page_id))::INT AS place,
              page_id, page_title, in_degree
    FROM degrees JOIN wiki_page USING (page_id) WHERE in_degree > 0 QUALIFY place <= 100""",
)

LINK_RECIPROCITY = build_statement(
    PAIRS,
    _VERTICES,
    """SELECT *, n_edges - 2 * n_pairs AS n_one_way, 2 * n_pairs / nullif(n_edges, 0) AS reciprocity
    FROM (SELECT (SELECT count(*) FROM vertices) AS n_vertices,
                 (SELECT count(*) FROM edge) AS n_edges,
                 (SELECT count(*) FROM pair) AS n_pairs)""",
)

_SHARED_PARTNERS = """
shared(src, dst, n) AS (
  SELECT a.dst, b.dst, count(*) FROM partner a JOIN partner b ON a.src = b.src GROUP BY ALL)"""

ONE_WAY_LINKS = build_statement(
    PAIRS,
    _SHARED_PARTNERS,
    """SELECT src, dst, coalesce(n, 0) AS n_common
    FROM (SELECT * FROM edge EXCEPT SELECT * FROM partner) LEFT JOIN shared USING (src, dst)""",
)

MUTUAL_TRIANGLES = build_statement(
    PAIRS,
    _SHARED_PARTNERS,
    """SELECT src AS vertex, count(*) AS degree, (coalesce(sum(n), 0) // 2)::BIGINT AS n_triangles,
              if(degree = 1, 0, n_triangles / (degree * (degree - 1) / 2)) AS clustering
    FROM partner LEFT JOIN shared USING (src, dst) GROUP BY src""",
)

# Candidate generation can skip the two most linked targets: any pair of pages with three shared
# targets must also share some other target.
SIMILAR_PAGES = build_statement(
    EDGES,
    """
    targets AS (SELECT src, list(dst) AS ids FROM edge GROUP BY src),
    plain AS (
      SELECT * FROM edge
      WHERE dst NOT IN (SELECT dst FROM edge GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 2)),
    touching AS (
      SELECT DISTINCT a.src AS page_a, b.src AS page_b
      FROM plain a JOIN plain b ON a.dst = b.dst AND a.src < b.src)""",
    """SELECT page_a, page_b, any_value(len(list_intersect(a.ids, b.ids))) AS n_shared,
              n_shared / (any_value(len(a.ids) + len(b.ids)) - n_shared) AS jaccard
    FROM touching JOIN targets a ON a.src = page_a JOIN targets b ON b.src = page_b
    GROUP BY page_a, page_b HAVING n_shared >= 3 AND jaccard >= 0.5""",
)

PAGE_RANK = build_statement(
    EDGES,
    _VERTICES,
    _FAN_OUT,
    """
    ranks(round_no, vertex, score) AS (
      SELECT 0, vertex, 1 / count(*) OVER () FROM vertices
      UNION ALL
      SELECT round_no + 1, vertex,
             0.15 / count(*) OVER ()
             + 0.85 * (coalesce(inflow, 0) + avg(if(degree IS NULL, score, 0)) OVER ())
      FROM ranks LEFT JOIN fan_out USING (vertex)
      LEFT JOIN (SELECT dst AS vertex, sum(score / degree) AS inflow
                 FROM ranks JOIN fan_out USING (vertex) JOIN edge ON src = vertex
                 GROUP BY dst) USING (vertex)
      WHERE round_no < 20)""",
    "SELECT vertex, score FROM ranks WHERE round_no = 20",
)

CLICK_DISTANCES = build_statement(
    EDGES,
    _FAN_OUT,
    """
    origin AS (SELECT vertex FROM fan_out ORDER BY degree DESC, vertex LIMIT 1),
    tree(vertex, distance, previous_id) USING KEY (vertex) AS (
      SELECT vertex, 0, NULL::BIGINT FROM origin
      UNION ALL
      SELECT dst, t.distance + 1, min(src)
      FROM tree t JOIN edge ON src = t.vertex ANTI JOIN recurring.tree seen ON seen.vertex = dst
      GROUP BY ALL)""",
    "SELECT * FROM tree",
)

LINK_COMMUNITIES = build_statement(
    PAIRS,
    """
    voter AS (SELECT src, dst FROM partner UNION SELECT src, src FROM partner),
    elected(round_no, vertex, community) AS (
      SELECT DISTINCT 0, src, src FROM partner
      UNION ALL
      SELECT round_no + 1, dst, community FROM elected JOIN voter ON src = vertex
      WHERE round_no < 10 GROUP BY round_no, dst, community
      QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)""",
    """SELECT vertex, community, count(*) OVER (PARTITION BY community) AS size
    FROM elected WHERE round_no = 10""",
)

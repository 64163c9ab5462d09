"""DuckDB reference queries for :mod:`linkweave.plans.changes`, using full recomputation."""

from linkweave.plans.common_sql import (
    HOP,
    LABELS,
    TARGET,
    VALID_CHANGE,
    components_cte,
    edges,
    pairs,
    build_statement,
    symmetric_cte,
)

_MERGED = f"""{VALID_CHANGE},
deciding AS (
  SELECT * FROM valid_change
  QUALIFY row_number() OVER (
    PARTITION BY pl_from, pl_target_id ORDER BY event_time DESC, change_id DESC) = 1),
merged AS (
  SELECT pl_from, pl_target_id, pl_from_namespace, event_time AS changed_at
  FROM deciding WHERE change_type = 'add'
  UNION ALL
  SELECT pl_from, pl_target_id, min(pl_from_namespace), NULL
  FROM wiki_pagelinks ANTI JOIN deciding USING (pl_from, pl_target_id)
  WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL GROUP BY pl_from, pl_target_id)"""

_BEFORE_AND_AFTER = ",".join(
    [
        LABELS,
        _MERGED,
        edges("new_edge", links="merged"),
        pairs("new_pair", of="new_edge"),
        symmetric_cte("new_partner", of="new_pair"),
        components_cte("new_label", of="new_partner"),
        """
        compared AS (
          SELECT vertex, label.component AS old_component, new_label.component AS new_component
          FROM label FULL JOIN new_label USING (vertex))""",
    ]
)

MERGED_LINKS = build_statement(_MERGED, "SELECT * FROM merged")

PAIR_CHANGES = build_statement(
    _BEFORE_AND_AFTER,
    """SELECT *, 'lost' AS status FROM (SELECT * FROM pair EXCEPT SELECT * FROM new_pair)
    UNION ALL SELECT *, 'gained' FROM (SELECT * FROM new_pair EXCEPT SELECT * FROM pair)""",
)

OLD_AND_NEW_LABELS = build_statement(_BEFORE_AND_AFTER, "SELECT * FROM compared")

COMPONENT_LINEAGE = build_statement(
    _BEFORE_AND_AFTER,
    """SELECT old_component, new_component, count(*) AS n_shared,
              count(*) OVER (PARTITION BY old_component) > 1 AS is_split,
              count(*) OVER (PARTITION BY new_component) > 1 AS is_merge,
              count(*) = (SELECT count(*) FROM label WHERE component = old_component)
              AND count(*) = (SELECT count(*) FROM new_label WHERE component = new_component)
                AS same_members
    FROM compared WHERE old_component IS NOT NULL AND new_component IS NOT NULL
    GROUP BY old_component, new_component""",
)

# The version history of each link, starting from the dump, and the edges those links resolve to.
_VERSIONS = f"""{HOP}, {TARGET}, {VALID_CHANGE},
version AS (
  SELECT pl_from, pl_target_id, event_time AS since, change_id,
         change_type = 'add' AS is_present
  FROM valid_change
  UNION ALL
  SELECT DISTINCT pl_from, pl_target_id, TIMESTAMPTZ '-infinity', 0, true FROM wiki_pagelinks),
{edges("yielded", links="version", keep="pl_from, pl_target_id")}"""

PAIR_PERIODS = build_statement(
    _VERSIONS,
    """
    edge_version AS (
      SELECT least(src, dst) AS page_a, greatest(src, dst) AS page_b, *
      FROM yielded JOIN version USING (pl_from, pl_target_id)),
    moment AS (SELECT DISTINCT page_a, page_b, since AS instant FROM edge_version),
    in_force AS (
      SELECT * FROM moment JOIN edge_version USING (page_a, page_b) WHERE since <= instant
      QUALIFY row_number() OVER (
        PARTITION BY src, dst, instant, pl_from, pl_target_id
        ORDER BY since DESC, change_id DESC) = 1),
    state AS (
      SELECT page_a, page_b, instant, count(DISTINCT src) FILTER (is_present) = 2 AS is_mutual
      FROM in_force GROUP BY ALL),
    turn AS (
      SELECT * FROM state
      QUALIFY is_mutual <> lag(is_mutual, 1, false) OVER (
        PARTITION BY page_a, page_b ORDER BY instant))""",
    """SELECT page_a, page_b, ((row_number() OVER in_time + 1) // 2)::INT AS period_no,
              nullif(instant, TIMESTAMPTZ '-infinity') AS valid_from,
              lead(instant) OVER in_time AS valid_to
    FROM turn WINDOW in_time AS (PARTITION BY page_a, page_b ORDER BY instant)
    QUALIFY is_mutual""",
)

DAILY_LABELS = build_statement(
    _VERSIONS,
    """
    feed_day AS (
      SELECT DISTINCT make_timestamp(epoch_us(event_time))::DATE AS as_of_date FROM valid_change),
    in_force AS (
      SELECT * FROM feed_day JOIN version
        ON NOT isfinite(since) OR epoch_us(since) < epoch_us(as_of_date + 1)
      QUALIFY row_number() OVER (
        PARTITION BY as_of_date, pl_from, pl_target_id ORDER BY since DESC, change_id DESC) = 1),
    edge AS (
      SELECT as_of_date, src, dst FROM in_force JOIN yielded USING (pl_from, pl_target_id)
      WHERE is_present),
    partner AS (SELECT * FROM (FROM edge INTERSECT SELECT as_of_date, dst, src FROM edge)),
    label(as_of_date, vertex, component) USING KEY (as_of_date, vertex) AS (
      SELECT DISTINCT as_of_date, src, src FROM partner
      UNION ALL
      SELECT sent.as_of_date, dst, min(sent.component)
      FROM label sent JOIN partner p ON p.as_of_date = sent.as_of_date AND src = sent.vertex
      JOIN recurring.label held ON held.as_of_date = sent.as_of_date AND held.vertex = dst
      WHERE sent.component < held.component
      GROUP BY sent.as_of_date, dst)""",
    "SELECT *, count(*) OVER (PARTITION BY as_of_date, component) AS size FROM label",
)

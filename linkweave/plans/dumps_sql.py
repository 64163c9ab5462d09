"""DuckDB reference queries for :mod:`linkweave.plans.dumps`."""

from linkweave.plans.common_sql import build_statement
from linkweave.sources.schemas import DUMP_KINDS

_COLUMNS = [
    (kind, field.name, position, field.dataType.simpleString())
    for kind, schema in DUMP_KINDS.items()
    for position, field in enumerate(schema, start=1)
]

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT 'wiki_{kind}' AS table_name, '{name}' AS column_name, {position} AS column_no,
       '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({name}) AS n_nulls
    FROM wiki_{kind}"""
    for kind, name, position, data_type in _COLUMNS
)

VIOLATION_COUNTS = """
SELECT 'page_null_name' AS rule, count(*) AS n_rows FROM wiki_page
WHERE page_namespace IS NULL OR page_title IS NULL
UNION ALL SELECT 'page_shared_name', count(*) FROM wiki_page a SEMI JOIN wiki_page b
ON a.page_namespace = b.page_namespace AND a.page_title = b.page_title AND a.page_id <> b.page_id
UNION ALL SELECT 'page_flag_mismatch', count(*) FROM wiki_page
WHERE coalesce(page_is_redirect, false) <> (page_id IN (SELECT rd_from FROM wiki_redirect))
UNION ALL SELECT 'target_null_name', count(*) FROM wiki_linktarget
WHERE lt_namespace IS NULL OR lt_title IS NULL
UNION ALL SELECT 'redirect_unknown_source', count(*)
FROM wiki_redirect ANTI JOIN wiki_page ON page_id = rd_from
UNION ALL SELECT 'redirect_repeated_source', count(*) FROM wiki_redirect
WHERE rd_from IN (SELECT rd_from FROM wiki_redirect GROUP BY rd_from HAVING count(*) > 1)
UNION ALL SELECT 'link_null_end', count(*) FROM wiki_pagelinks
WHERE pl_from IS NULL OR pl_target_id IS NULL
UNION ALL SELECT 'link_unknown_source', count(pl_from)
FROM wiki_pagelinks ANTI JOIN wiki_page ON page_id = pl_from
UNION ALL SELECT 'link_unknown_target', count(pl_target_id)
FROM wiki_pagelinks ANTI JOIN wiki_linktarget ON lt_id = pl_target_id
UNION ALL SELECT 'link_repeated', count(*) - count(DISTINCT (pl_from, pl_target_id))
FROM wiki_pagelinks WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL"""

_DECLARED = ", ".join(
    str((kind, name, data_type)) for kind, name, _, data_type in _COLUMNS
)

# good_file: files that match their schema. record and field: the parsed contents of those files.
JSON_RECORDS = f"""
declared(dump_table, name, data_type) AS (VALUES {_DECLARED}),
array_file AS (
  SELECT file_name, dump_table, if(json_valid(body), body, 'null')::JSON AS document
  FROM json_dump SEMI JOIN declared USING (dump_table) WHERE json_type(document) = 'ARRAY'),
element AS (SELECT file_name, dump_table, unnest(document -> '$[*]') AS item FROM array_file),
any_field AS (
  SELECT *, coalesce(json_type(item, '$.' || name), 'NULL') AS found
  FROM element JOIN declared USING (dump_table)),
good_file AS (
  SELECT file_name FROM array_file
  EXCEPT
  SELECT file_name FROM any_field
  WHERE json_type(item) IS DISTINCT FROM 'OBJECT' OR NOT (
    found = 'NULL' OR (data_type, found) IN (('string', 'VARCHAR'), ('boolean', 'BOOLEAN'))
    OR data_type = 'bigint' AND found LIKE '%BIGINT'
       AND TRY_CAST(item ->> name AS BIGINT) IS NOT NULL)),
record AS (SELECT * FROM element SEMI JOIN good_file USING (file_name)),
field AS (SELECT * FROM any_field SEMI JOIN good_file USING (file_name))"""

JSON_FILE_OUTCOMES = build_statement(
    JSON_RECORDS,
    """SELECT file_name, dump_table,
              if(file_name IN (SELECT * FROM good_file), 'loaded', 'rejected') AS status,
              (SELECT count(*) FROM record WHERE file_name = f.file_name) AS n_records,
              (SELECT count(*) FROM field WHERE file_name = f.file_name AND found = 'NULL')
                AS n_nulls
    FROM json_dump f""",
)

REDIRECT_ROWS = "SELECT * FROM wiki_redirect"

PAGELINK_ROWS = "SELECT * FROM wiki_pagelinks"

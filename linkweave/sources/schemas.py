"""Declared schemas of the input tables and of the stored results. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAGE = build_schema(
    page_id=BIGINT,
    page_title=STRING,
    page_namespace=BIGINT,
    page_content_model=STRING,
    page_is_redirect=BOOLEAN,
)
LINKTARGET = build_schema(lt_id=BIGINT, lt_title=STRING, lt_namespace=BIGINT)
REDIRECT = build_schema(
    rd_from=BIGINT, rd_namespace=BIGINT, rd_title=STRING, rd_fragment=STRING
)
PAGELINKS = build_schema(pl_from=BIGINT, pl_from_namespace=BIGINT, pl_target_id=BIGINT)
LINK_CHANGES = build_schema(
    change_id=BIGINT,
    event_time=TIMESTAMP,
    logged_time=TIMESTAMP,
    change_type=STRING,
    pl_from=BIGINT,
    pl_from_namespace=BIGINT,
    pl_target_id=BIGINT,
)
EDGE_LIST = build_schema(src=BIGINT, dst=BIGINT)
JSON_DUMP = build_schema(file_name=STRING, dump_table=STRING, body=STRING)
PAGE_TOPICS = build_schema(page_id=BIGINT, topic=STRING)

MUTUAL_LINKS = build_schema(page_a=BIGINT, page_b=BIGINT)
COMPONENTS = build_schema(vertex=BIGINT, component=BIGINT)

# The four kinds of table in a wiki dump, and the prefix of their table names.
DUMP_KINDS = {
    "page": PAGE,
    "linktarget": LINKTARGET,
    "redirect": REDIRECT,
    "pagelinks": PAGELINKS,
}
DUMP_PREFIX = "wiki_"

INPUT_TABLES = {
    **{DUMP_PREFIX + kind: schema for kind, schema in DUMP_KINDS.items()},
    "link_changes": LINK_CHANGES,
    "edge_list": EDGE_LIST,
    "json_dump": JSON_DUMP,
    "page_topics": PAGE_TOPICS,
}

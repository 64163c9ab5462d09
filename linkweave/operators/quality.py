"""Input table profiling, and data quality checks for defects the link job silently ignores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct, to_json

from linkweave.operators.links import LINK_COLUMNS
from linkweave.operators.skew import HotKeys
from linkweave.operators.tallies import sum_by_category
from linkweave.sources.schemas import DUMP_KINDS, DUMP_PREFIX
from linkweave.sources.tables import Dump

# Rules by table kind. Each SQL expression gives the violation count for a distinct, annotated row.
_RULES = {
    "page": {
        "page_null_name": "if(page_namespace IS NULL OR page_title IS NULL, 1, 0)",
        "page_shared_name": "if(n_namesakes > 1, 1, 0)",
        "page_flag_mismatch": "if((page_is_redirect IS TRUE) <> (redirects IS TRUE), 1, 0)",
    },
    "linktarget": {
        "target_null_name": "if(lt_namespace IS NULL OR lt_title IS NULL, 1, 0)",
    },
    "redirect": {
        "redirect_unknown_source": "if(is_page, 0, copies)",
        "redirect_repeated_source": "if(n_of_source > 1, copies, 0)",
    },
    "pagelinks": {
        "link_null_end": "if(pl_from IS NULL OR pl_target_id IS NULL, copies, 0)",
        "link_unknown_source": "if(pl_from IS NULL OR is_page, 0, copies)",
        "link_unknown_target": "if(pl_target_id IS NULL OR is_target, 0, copies)",
        "link_repeated": "if(pl_from IS NULL OR pl_target_id IS NULL, 0, copies - int(is_first))",
    },
}
RULES = tuple(rule for rules in _RULES.values() for rule in rules)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            (count("*") - count(field.name)).alias("n_nulls"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column, scanning each table once.

    Returns ``(table_name, column_name, column_no, data_type, n_rows, n_nulls)``.
    """
    return reduce(
        DataFrame.unionByName, (_profile_table(*item) for item in tables.items())
    )


def _annotate_pages(dump: Dump) -> DataFrame:
    keys = ["page_namespace", "page_title"]
    name_counts = dump.page.groupBy(*keys).agg(count("*").alias("n_namesakes"))
    redirect_flags = dump.redirect.selectExpr(
        "rd_from AS page_id", "true AS redirects"
    ).distinct()
    pages = HotKeys.of(dump.page, *keys).join(
        dump.page, name_counts.filter("n_namesakes > 1"), "left"
    )
    return pages.join(redirect_flags, "page_id", "left")


def _annotate_redirects(dump: Dump) -> DataFrame:
    row_counts = dump.redirect.groupBy(*dump.redirect.columns).agg(
        count("*").alias("copies")
    )
    sources = (
        dump.redirect.groupBy("rd_from")
        .agg(count("*").alias("n_of_source"))
        .join(
            dump.page.selectExpr("page_id AS rd_from", "true AS is_page"),
            "rd_from",
            "left",
        )
    )
    return HotKeys.of(dump.redirect, "rd_from").join(row_counts, sources)


def _annotate_links(dump: Dump) -> DataFrame:
    links = dump.pagelinks
    # Duplicates are aggregated first, so the window sees one row per link and source namespace.
    is_first = f"row_number() OVER (PARTITION BY {', '.join(LINK_COLUMNS)} ORDER BY pl_from_namespace) = 1"
    row_counts = links.groupBy(*links.columns).agg(count("*").alias("copies"))
    row_counts = row_counts.withColumn("is_first", expr(is_first))
    pages = dump.page.selectExpr("page_id AS pl_from", "true AS is_page")
    targets = dump.linktarget.selectExpr("lt_id AS pl_target_id", "true AS is_target")
    hot_sources, hot_targets = HotKeys.of_each(links, ["pl_from"], ["pl_target_id"])
    return hot_targets.join(
        hot_sources.join(row_counts, pages, "left"), targets, "left"
    )


def _find_table_violations(kind: str, annotated: DataFrame) -> DataFrame:
    counts = {
        rule: expr(count_expr).cast("long") for rule, count_expr in _RULES[kind].items()
    }
    row_json = to_json(struct(*DUMP_KINDS[kind].names), {"ignoreNullFields": "false"})
    return (
        annotated.filter(sum(counts.values()) > 0)
        .withColumns({"table_name": lit(DUMP_PREFIX + kind), "row": row_json, **counts})
        .unpivot(["table_name", "row"], list(counts), "rule", "n_rows")
        .filter("n_rows > 0")
        .select("rule", "table_name", "row", "n_rows")
    )


def find_violations(dump: Dump) -> DataFrame:
    """Return ``(rule, table_name, row, n_rows)`` for each distinct row and rule it violates.

    ``row`` is serialized as JSON, and ``n_rows`` counts its occurrences that violate the rule.
    """
    annotated = {
        "page": _annotate_pages(dump),
        "linktarget": dump.linktarget,
        "redirect": _annotate_redirects(dump),
        "pagelinks": _annotate_links(dump),
    }
    return reduce(
        DataFrame.unionByName,
        (_find_table_violations(*item) for item in annotated.items()),
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Aggregate :func:`find_violations` output to ``(rule, n_rows)`` for each of :data:`RULES`."""
    return sum_by_category(violations, "rule", RULES, "n_rows")

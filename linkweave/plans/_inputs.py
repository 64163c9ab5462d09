"""Input loading and output enrichment helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import links
from linkweave.operators.components import connected_components
from linkweave.operators.edges import reciprocal_pairs
from linkweave.operators.skew import join_endpoints
from linkweave.sources.tables import Dump, read_dump


def build_mutual_pairs(dump: Dump) -> DataFrame:
    """Return the dump's mutual links as an edge list, with one edge ``src < dst`` per pair."""
    return reciprocal_pairs(links.resolve_links(dump))


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """Read the edges of the dump under ``root``, leaving deduplication to downstream operators."""
    return links.resolve_links(read_dump(spark, root))


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read the dump under ``root`` and return its mutual links as an edge list."""
    return build_mutual_pairs(read_dump(spark, root))


def read_components(spark: SparkSession, root: str) -> DataFrame:
    """Read the dump under ``root`` and compute its connected component labels."""
    return connected_components(read_pairs(spark, root))


def add_page_attributes(pairs: DataFrame, page: DataFrame, attribute: str) -> DataFrame:
    """Join a page attribute to both endpoints of the materialized ``pairs``.

    Returns ``(page_a, page_b, <attribute>_a, <attribute>_b, ...)``.
    """
    extra_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    pages = page.selectExpr("page_id AS vertex", f"page_{attribute} AS value")
    return join_endpoints(pairs, pages, "left").selectExpr(
        "src AS page_a",
        "dst AS page_b",
        f"src_value AS {attribute}_a",
        f"dst_value AS {attribute}_b",
        *extra_cols,
    )

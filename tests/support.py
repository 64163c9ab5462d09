"""Test helpers for building small input DataFrames and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkweave.sources import schemas
from linkweave.sources.tables import Dump

TARGET_OFFSET = 1000


def parametrize_queries(
    *queries: Callable, typical: str = "small"
) -> pytest.MarkDecorator:
    """Parametrize a test with each query's ``result`` on typical, edge-case and empty tables."""
    cases = [
        pytest.param(query, dataset, id=f"{query.__name__}-{dataset}")
        for query in queries
        for dataset in (typical, "odd", "empty")
    ]
    return pytest.mark.parametrize(("query", "tables"), cases)


def create_df(
    spark: SparkSession, data: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_edges_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return create_df(spark, edges, schemas.EDGE_LIST)


def parse_edges(text: str) -> list[tuple]:
    """Parse an edge list such as ``"1>2 3>null"`` into ``[(1, 2), (3, None)]``."""
    edges = (token.split(">") for token in text.split())
    return [
        tuple(None if vertex == "null" else int(vertex) for vertex in edge)
        for edge in edges
    ]


def make_path_edges(vertices: Iterable[int]) -> list[tuple[int, int]]:
    vertices = list(vertices)
    return list(zip(vertices, vertices[1:]))


def make_tiny_dump(
    spark: SparkSession,
    links: Iterable[tuple],
    redirects: Iterable[tuple] = (),
    names: dict[int, tuple[str, int]] | None = None,
    without_page: Iterable[int] = (),
    target_names: dict[int, tuple[str, int] | None] | None = None,
) -> Dump:
    """Build a dump where page ID ``n`` defaults to article ``Pn``, with link target ID ``n + 1000``."""
    links, redirects = list(links), list(redirects)
    page_ids = {vertex for edge in links + redirects for vertex in edge} - {None}
    names = {n: (f"P{n}", 0) for n in page_ids} | (names or {})
    targets = names | (target_names or {})
    tables = (
        [(n, *names[n], "wikitext", False) for n in page_ids - set(without_page)],
        [(n + TARGET_OFFSET, *name) for n, name in targets.items() if name],
        [(src, names[dst][1], names[dst][0], None) for src, dst in redirects],
        [(src, 0, None if dst is None else dst + TARGET_OFFSET) for src, dst in links],
    )
    return Dump(
        *(
            create_df(spark, *table)
            for table in zip(tables, schemas.DUMP_KINDS.values())
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with nulls last."""
    return _sorted_rows(df.toArrow())


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    records = rows(df)
    by_key = {key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in records}
    assert len(by_key) == len(records)
    return by_key


def _run_sql(sql: str, root: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in schemas.INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{root}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql: str, root: str) -> list[tuple]:
    """Run a DuckDB query on the tables under ``root`` and return the sorted rows."""
    return _sorted_rows(_run_sql(sql, root))


def assert_matches_sql(df: DataFrame, sql: str, root: str) -> None:
    expected = _run_sql(sql, root)
    assert df.columns == expected.column_names
    assert rows(df) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sorted_rows(expected)
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

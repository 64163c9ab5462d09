"""Load, validate, convert and write the tables of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.jobs.dumps import ingest_json_dump, validate_dump
from linkweave.operators.quality import profile_tables
from linkweave.sources.tables import read_dump, read_table
from linkweave.sources.workspace import Workspace


def dump_load_profile(spark: SparkSession, root: str, cache: bool = False) -> DataFrame:
    """Register the four dump tables as views and profile their columns.

    Returns ``(table_name, column_name, column_no, data_type, n_rows, n_nulls)``.
    """
    dump = read_dump(spark, root)
    dump.register(cache)
    return profile_tables(dump.tables())


def dump_validation(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Check a dump for the null names, duplicate keys and dangling ids that the link job ignores.

    Overwrites the dataset ``violations`` with the offending rows and returns ``(rule, n_rows)`` for
    each of ten rules. Column types must match the declared schema exactly.
    """
    return validate_dump(
        read_dump(spark, root, widen=False), Workspace(spark, workspace)
    )


def json_dump_ingest(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the JSON files in ``json_dump`` into four typed tables, rejecting invalid files.

    Returns ``(file_name, dump_table, status, n_records, n_nulls)``. A file is ``loaded`` in full,
    or ``rejected`` if it is not one complete array of objects with the declared types.
    """
    return ingest_json_dump(
        read_table(spark, root, "json_dump"), Workspace(spark, workspace)
    )


def json_lines_store(
    spark: SparkSession,
    root: str,
    workspace: str | None = None,
    table: str = "wiki_redirect",
) -> DataFrame:
    """Write an input table as JSON Lines and read it back with its declared schema."""
    return Workspace(spark, workspace, "json").write(
        read_table(spark, root, table), table
    )


def parquet_store(
    spark: SparkSession,
    root: str,
    workspace: str | None = None,
    table: str = "wiki_pagelinks",
) -> DataFrame:
    """Write an input table to the workspace as a Parquet dataset and read it back."""
    return Workspace(spark, workspace).write(read_table(spark, root, table), table)

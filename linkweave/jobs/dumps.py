"""Dump ingestion jobs: conversion from JSON and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, coalesce, col, lit, when

from linkweave.jobs.components import run_link_components
from linkweave.operators.quality import count_violations, find_violations
from linkweave.operators.skew import skew_join
from linkweave.sources.json_arrays import extract_dump, parse_dump_files, read_json_dump
from linkweave.sources.schemas import DUMP_KINDS
from linkweave.sources.scratch import stored
from linkweave.sources.tables import Dump
from linkweave.sources.workspace import Workspace

QUARANTINE = "quarantined_files"
VIOLATIONS = "violations"


def _count_null_fields(kind: str) -> Column:
    """Count the null fields across a file's records of type ``kind``."""
    fields = DUMP_KINDS[kind].names
    return aggregate(
        kind,
        lit(0).cast("long"),
        lambda acc, record: sum(
            (record[name].isNull().cast("int") for name in fields), acc
        ),
    )


def ingest_json_dump(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse ``(file_name, dump_table, body)`` files and write the four typed dump tables.

    The workspace can then be used as the input root of any other job. Malformed files are written
    in full to ``quarantined_files``. Returns ``(file_name, dump_table, status, n_records, n_nulls)``.
    """
    parsed = stored(parse_dump_files(files))
    for name, table in extract_dump(parsed).tables().items():
        workspace.write(table, name)
    workspace.write(parsed.filter("NOT is_loaded").select(files.columns), QUARANTINE)
    zero = lit(0).cast("long")
    return parsed.select(
        "file_name",
        "dump_table",
        when(col("is_loaded"), "loaded").otherwise("rejected").alias("status"),
        coalesce(*(array_size(kind) for kind in DUMP_KINDS), zero).alias("n_records"),
        coalesce(*(_count_null_fields(kind) for kind in DUMP_KINDS), zero).alias(
            "n_nulls"
        ),
    )


def run_json_components(
    spark: SparkSession, root: str, workspace: str | None = None
) -> DataFrame:
    """Run the main job on the JSON dump under ``root``, writing all datasets as JSON Lines.

    Returns the stored pairs joined to their component labels: ``(page_a, page_b, component)``.
    """
    report = run_link_components(
        read_json_dump(spark, root), Workspace(spark, workspace, "json")
    )
    labelled_pairs = skew_join(
        report.pairs, report.labels.toDF("page_a", "component"), "page_a"
    )
    return labelled_pairs.select("page_a", "page_b", "component")


def validate_dump(dump: Dump, workspace: Workspace) -> DataFrame:
    """Overwrite ``violations`` with rows that fail data quality rules; return ``(rule, n_rows)``."""
    return count_violations(workspace.write(find_violations(dump), VIOLATIONS))

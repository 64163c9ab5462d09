"""Strict parsing of dump files that each contain one JSON array of records.

Spark's JSON reader is too permissive for a dump: it accepts a bare object or trailing text, and
coerces numbers in string fields such as titles. Here a file either matches its schema entirely or
yields no records. All parsing runs in the JVM, and files are distributed across tasks as rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    forall,
    from_json,
    greatest,
    inline,
    json_array_length,
    lit,
    replace,
    schema_of_variant,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from linkweave.errors import MissingDatasetError
from linkweave.sources.filesystem import Location
from linkweave.sources.schemas import BOOLEAN, DUMP_KINDS, STRING, build_schema
from linkweave.sources.scratch import store
from linkweave.sources.tables import Dump

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_FILE_SUFFIXES = ("", ".json", ".jsonl")

log = logging.getLogger(__name__)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file at or under ``path`` as one ``(file_name, body)`` row."""
    # Spark reports the name URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(file_name.alias("file_name"), col("value").alias("body"))


def read_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files of a JSON dump as ``(file_name, dump_table, body)`` rows.

    Each table is a directory such as ``page/`` or a single file, ``page.json`` or ``page.jsonl``.
    """
    root_dir = Location(spark, root)
    entries = set(root_dir.names())
    table_dfs = []
    for kind in DUMP_KINDS:
        name = next(
            (kind + suffix for suffix in _FILE_SUFFIXES if kind + suffix in entries),
            None,
        )
        if name is None:
            raise MissingDatasetError(f"no {kind} files under {root}")
        files = read_text_files(spark, (root_dir / name).uri)
        table_dfs.append(
            files.select("file_name", lit(kind).alias("dump_table"), "body")
        )
    return reduce(DataFrame.unionByName, table_dfs)


def _with_parsed_records(
    files: DataFrame, output_col: str, body: Column, schema: StructType
) -> DataFrame:
    """Add ``output_col`` with the typed records parsed from ``body``, or null if it is invalid."""
    # Parse string fields as variants, which preserve the original JSON type for validation.
    string_fields = [field.name for field in schema if field.dataType == STRING]
    variant_schema = build_schema(
        **{
            field.name: VariantType() if field.name in string_fields else field.dataType
            for field in schema
        }
    )
    envelope_schema = build_schema(
        records=ArrayType(variant_schema), closed=BOOLEAN, damage=STRING
    )
    wrapped = concat(lit('{"records":'), body, lit(',"closed":true}'))

    def is_valid_record(record: Column) -> Column:
        dtypes = (
            coalesce(schema_of_variant(record[name]), lit("VOID"))
            for name in string_fields
        )
        return reduce(
            lambda acc, dtype: acc & dtype.isin("STRING", "VOID"),
            dtypes,
            record.isNotNull(),
        )

    # Text that is valid both as a member of an object and as the only element of an array is
    # exactly one JSON value, with no trailing content.
    parsed = col(output_col)
    is_single_value = parsed["closed"] & (
        json_array_length(concat(lit("["), body, lit("]"))) == 1
    )
    is_valid_file = (
        parsed["damage"].isNull()
        & is_single_value
        & forall(parsed["records"], is_valid_record)
    )
    return files.withColumn(
        output_col, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(
        output_col, when(is_valid_file, parsed["records"].cast(ArrayType(schema)))
    )


def parse_json_arrays(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid ``(file_name, body)`` files into one row per record, with its ``file_name``."""
    parsed = _with_parsed_records(files, "records", col("body"), schema)
    # An outer explode stops the optimizer from inferring a filter that would reparse every file.
    records = parsed.select("file_name", explode_outer("records").alias("record"))
    return records.filter(col("record").isNotNull()).select("file_name", "record.*")


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the records of the JSON array files at or under ``path``, with their ``file_name``."""
    return parse_json_arrays(read_text_files(spark, path), schema)


def parse_dump_files(files: DataFrame) -> DataFrame:
    """Parse each ``(file_name, dump_table, body)`` file with the schema of its table.

    A valid file has ``is_loaded`` set and its records in the column named after its table. Only
    invalid files retain their ``body``.
    """
    for kind, schema in DUMP_KINDS.items():
        body = when(col("dump_table") == kind, col("body"))
        files = _with_parsed_records(files, kind, body, schema)
    is_loaded = greatest(*(col(kind).isNotNull() for kind in DUMP_KINDS))
    return files.withColumns(
        {"is_loaded": is_loaded, "body": when(~is_loaded, col("body"))}
    )


def extract_dump(parsed_files: DataFrame) -> Dump:
    """Extract the four dump tables from the result of :func:`parse_dump_files`."""
    return Dump(*(parsed_files.select(inline(kind)) for kind in DUMP_KINDS))


def read_json_dump(spark: SparkSession, root: str) -> Dump:
    """Read the JSON dump under ``root``, parsing it once and skipping invalid files."""
    parsed = parse_dump_files(read_dump_files(spark, root))
    table = store(parsed.drop("body"), n_bad=expr("count_if(NOT is_loaded)"))
    if table.metrics["n_bad"]:
        log.warning("skipped %d bad files of %d", table.metrics["n_bad"], table.n_rows)
    return extract_dump(table.rows)

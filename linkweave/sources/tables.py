"""Parquet input tables, resolved by name under a root directory and validated against schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkweave.errors import MissingDatasetError, SchemaError
from linkweave.sources.filesystem import Location
from linkweave.sources.schemas import DUMP_KINDS, DUMP_PREFIX, INPUT_TABLES

# Allowed widenings from stored to declared types. Timestamps without a time zone are read as UTC.
_TYPE_WIDENINGS = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "timestamp_ntz": "timestamp",
}


@dataclass(frozen=True)
class Dump:
    """The four tables of one wiki dump."""

    page: DataFrame
    linktarget: DataFrame
    redirect: DataFrame
    pagelinks: DataFrame

    def __post_init__(self) -> None:
        missing_tables = [name for name, df in self.tables().items() if df is None]
        if missing_tables:
            raise ValueError(f"the dump lacks {', '.join(missing_tables)}")

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, such as ``wiki_page``."""
        return {DUMP_PREFIX + kind: getattr(self, kind) for kind in DUMP_KINDS}

    def register(self, cache: bool = False) -> None:
        """Register each table as a temporary view under its name.

        Caching is opt-in because it prevents column pruning in the file scan.
        """
        for name, df in self.tables().items():
            (df.persist() if cache else df).createOrReplaceTempView(name)


def _validate_schema(name: str, actual_schema: StructType, widen: bool) -> None:
    for field in INPUT_TABLES[name]:
        if field.name not in actual_schema.names:
            raise SchemaError(f"{name} has no column {field.name}")
        actual = actual_schema[field.name].dataType.simpleString()
        declared = field.dataType.simpleString()
        if actual != declared and not (
            widen and _TYPE_WIDENINGS.get(actual) == declared
        ):
            raise SchemaError(f"{name}.{field.name} is {actual}, not {declared}")


def resolve_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Return the path of table ``name`` under ``root``.

    The ``wiki_`` prefix and ``.parquet`` suffix are optional in the path.
    """
    root_dir = Location(spark, root)
    for stem in (name, name.removeprefix(DUMP_PREFIX)):
        for suffix in (".parquet", ""):
            location = root_dir / (stem + suffix)
            if location.exists():
                return location.uri
    raise MissingDatasetError(f"no table {name} under {root}")


def read_table(
    spark: SparkSession, root: str, name: str, widen: bool = True
) -> DataFrame:
    """Read one input table with its declared schema.

    Fails fast on a missing table, a missing column or a type mismatch. If ``widen`` is set,
    lossless type widening is allowed.
    """
    path = resolve_table_path(spark, root, name)
    schema = INPUT_TABLES[name]
    df = spark.read.parquet(path)
    _validate_schema(name, df.schema, widen)
    if df.schema == schema:
        return df
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_tables(
    spark: SparkSession, root: str, *names: str, widen: bool = True
) -> list[DataFrame]:
    """Read several input tables, listing their files and validating their schemas concurrently."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(read_table), spark, root, name, widen
            )
            for name in names
        ]
        return [future.result() for future in futures]


def read_dump(spark: SparkSession, root: str, widen: bool = True) -> Dump:
    """Read the four dump tables under ``root``."""
    names = [DUMP_PREFIX + kind for kind in DUMP_KINDS]
    return Dump(*read_tables(spark, root, *names, widen=widen))

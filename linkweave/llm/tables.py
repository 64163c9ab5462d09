"""Helpers for reading corpus tables, building row keys and materializing intermediate tables."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from linkweave.session import settings
from linkweave.sources.scratch import ScratchTable, store
from linkweave.sources.tables import resolve_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

T = TypeVar("T")


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` without enforcing a schema."""
    return spark.read.parquet(resolve_table_path(spark, root, name))


def save(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to the shared scratch directory and clean up its shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return store(df, **metrics)


def sample_rows_by_hash(
    df: DataFrame, n_rows: int, hash_col: Column, n_samples: int
) -> DataFrame:
    """Return the ``n_samples`` rows with the smallest ``hash_col``, a 64-bit hash.

    ``n_rows`` is the row count of ``df``. Hashes far above the expected cutoff are filtered out
    first, so that tasks do not each send ``n_samples`` rows.
    """
    fraction = (2 * n_samples + 100) / max(n_rows, 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_col)
        .limit(n_samples)
    )


class _PickledByValue:
    """A wrapper that unpickles as ``value``, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size to the workers, along with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_version() -> Column:
    """Return a text hash that distinguishes rows with the same id. Never compared across ids."""
    return xxhash64(text_or_empty()).alias("version")


def row_key() -> Column:
    """Return ``key``, a null-safe join key made of the document id and text version."""
    return struct(doc_id(), text_version()).alias("key")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` in ``keys``."""
    unique_docs = docs.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return unique_docs.join(keys.select("key"), "key", "semi").select("row.*")

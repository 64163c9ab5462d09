"""Exact deduplication using content-defined chunking. No Python runs on executors.

Each text is split into chunks at content-defined boundaries. The chunks are deduplicated map-side
and shuffled once to detect fingerprint collisions. A document is then represented by its manifest
(the ``recipe`` column), the ordered list of its chunk ids, and only manifests are grouped and
joined. Equal manifests imply equal texts even when fingerprints collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from linkweave.llm.tables import select_rows_by_key, row_key, save, text_or_empty
from linkweave.sources.scratch import stores_result

CHUNK_BYTES = 2048
# Matches up to the end of a sentence or line, capped at 256 characters.
_PHRASE_PATTERN = r"(?s)[^.\n]{0,255}."


def chunk_by_content(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each text into ``(key, position, chunk)`` rows averaging ``chunk_bytes`` per chunk.

    Whether a phrase ends a chunk depends only on its own hash and length, so an edit changes only
    the surrounding chunks. An empty text produces one empty chunk.
    """
    phrases = regexp_extract_all(text_or_empty(), lit(_PHRASE_PATTERN), 0)
    is_boundary = f"pmod(xxhash64(phrase), {chunk_bytes}) < octet_length(phrase)"
    boundaries = f"array_compact(transform(phrases, (phrase, n) -> if({is_boundary}, n + 1, NULL)))"
    return (
        docs.select(row_key(), phrases.alias("phrases"))
        .selectExpr("*", f"array_union({boundaries}, array(size(phrases))) AS ends")
        # An inner explode would add a filter on ends, which would chunk every text twice.
        .selectExpr("*", "posexplode_outer(ends) AS (position, end)")
        .withColumn("start", expr("coalesce(get(ends, position - 1), 0)"))
        .selectExpr(
            "key",
            "position",
            "array_join(slice(phrases, start + 1, end - start), '') AS chunk",
        )
    )


def _build_chunk_manifests(chunks: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return ``(key, recipe, n_rows)``, identifying each chunk by fingerprint and ``variant``.

    The variant distinguishes different chunks that share a fingerprint. Collisions are rare, so
    the materialised collision table is small enough for Spark to broadcast.
    """
    fingerprint = shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    chunks = chunks.withColumn("fingerprint", fingerprint)
    collisions = save(
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("chunks"))
        .filter("size(chunks) > 1")
        .selectExpr("fingerprint", "posexplode(sort_array(chunks)) AS (variant, chunk)")
    )
    manifest_entry = "struct(position, fingerprint, coalesce(variant, 0) AS variant)"
    return (
        chunks.join(collisions.rows, ["fingerprint", "chunk"], "left")
        .groupBy("key")
        .agg(
            expr(f"sort_array(collect_set({manifest_entry})) AS recipe"),
            expr("count_if(position = 0) AS n_rows"),
        )
    )


@stores_result
def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fingerprint_bits: int = 64
) -> DataFrame:
    """Return ``(key, doc_id, keep_id, group_size, kept)`` for each distinct id and text.

    Texts are compared byte for byte, with null treated as empty. ``keep_id`` is the largest id in
    a duplicate group; a null id is kept only if the text has no other id. Duplicate input rows
    share one result row, joinable on ``key``, and all count towards ``group_size``. An id with two
    texts gets a row for each. The two tuning parameters affect performance but never the result.
    """
    if chunk_bytes < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "chunk_bytes must be positive and fingerprint_bits from 1 to 64"
        )
    manifests = save(
        _build_chunk_manifests(chunk_by_content(docs, chunk_bytes), fingerprint_bits)
    ).rows
    # Materialise the groups so that AQE can split a join skewed by heavily duplicated texts.
    duplicate_groups = save(
        manifests.groupBy("recipe")
        .agg(F.max("key.doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
        .filter("group_size > 1")
    )
    assignments = manifests.join(duplicate_groups.rows, "recipe", "left").selectExpr(
        "key",
        "key.doc_id",
        "coalesce(keep_id, key.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
    )
    return assignments.selectExpr("*", "doc_id <=> keep_id AS kept")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one row with the largest id for each text."""
    return select_rows_by_key(docs, exact_duplicates(docs).filter("kept"))

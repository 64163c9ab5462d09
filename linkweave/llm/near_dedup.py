"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, and one representative is indexed under
   each coordinate-value pair of its signature.
2. A candidate pair must collide in ``T`` posting lists. Each document can therefore skip its
   ``T - 1`` longest lists: the pair still collides in the remainder, its *prefix*. Boilerplate thus
   adds no cost, and documents with fewer than ``T`` shared values are pruned.
3. Each list's leader is its most typical document (largest total posting list length), and lists
   with the same leader form a *candidate group*. A group is joined in tiles of bounded size that
   all include the leader, so a text is shuffled once per group rather than once per pair. Tasks
   count collisions, verify candidates against the full sets and return only edges that merge
   components (see ``minhash``).
4. In groups with multiple tiles, documents outside the largest component are compared with all
   other tiles.

A large cluster of near duplicates is connected through its leader in linear time. No posting list
is truncated or dropped.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from linkweave.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    split_by_text_size,
    flatten_values,
    find_run_offsets,
    rebatch_by_key,
)
from linkweave.llm.minhash import (
    HashSets,
    SimilarityConfig,
    compute_set_digests,
    build_shingle_sets,
    compute_signatures,
    find_spanning_links,
)
from linkweave.llm.tables import select_rows_by_key, row_key, save, text_or_empty
from linkweave.operators.components import add_edges, connected_components
from linkweave.sources.scratch import stores_result

TILE_BYTES = 1 << 20

# Per-document overhead on top of the text size. Also bounds the number of documents per tile.
_OVERHEAD_BYTES = 2048
_BATCH_BYTES = 256 << 10
_ROWS_PER_BATCH = 128
_DEFAULT_SIMILARITY = SimilarityConfig()


def _compute_doc_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, size, n_shingles, digest, signature)`` for each row."""
    n_hashes = similarity.n_hashes

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches, _BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            n_shingles = np.diff(sets.bounds)
            offsets = lengths_to_offsets(n_hashes * (n_shingles > 0)).astype(np.int32)
            values = compute_signatures(sets, n_hashes).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": batch["size"],
                    "n_shingles": n_shingles,
                    "digest": as_binary(
                        compute_set_digests(sets).ravel(), 2 * np.arange(len(batch) + 1)
                    ),
                    "signature": pa.ListArray.from_arrays(offsets, values),
                }
            )

    size = octet_length(text_or_empty()).cast("long") + _OVERHEAD_BYTES
    return docs.select(row_key(), size.alias("size"), text_or_empty()).mapInArrow(
        compute_batch_signatures,
        "key struct<doc_id: long, version: long>, size long, n_shingles long, digest binary, "
        "signature array<long>",
    )


@stores_result
def _find_candidates(
    docs: DataFrame, distinct: DataFrame, min_matches: int
) -> DataFrame:
    """Return ``(node, doc_id, size, typicality, prefix, signature, text)`` per candidate set."""
    postings = distinct.select("node", explode("signature").alias("value"))
    list_lengths = save(
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    prefixes = save(
        postings.join(list_lengths.rows, "value")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("length", "value"))).alias("shared"),
            F.sum("length").alias("typicality"),
        )
        .filter(F.size("shared") >= min_matches)
        .withColumn(
            "prefix", F.slice("shared.value", 1, F.size("shared") - (min_matches - 1))
        )
        .drop("shared")
    )
    list_lengths.release()
    texts = docs.select(row_key(), text_or_empty())
    candidates = (
        prefixes.rows.join(distinct, "node").join(texts, "key").dropDuplicates(["key"])
    )
    return candidates.select(
        "node", "key.doc_id", "size", "typicality", "prefix", "signature", "text"
    )


@stores_result
def _build_candidate_groups(suspects: DataFrame) -> DataFrame:
    """Group candidates by posting list leader, returning ``(leader, node, doc_id, size)``."""
    postings = suspects.withColumn("value", explode("prefix"))
    leaders = save(
        postings.groupBy("value")
        .agg(
            expr("max(struct(typicality, node)).node AS leader"),
            count("*").alias("length"),
        )
        .filter("length > 1")
    )
    postings_with_leader = postings.join(leaders.rows, "value")
    return postings_with_leader.select("leader", "node", "doc_id", "size").distinct()


def _join_cells(
    assignments: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(src, dst)`` within each cell, given ``(cell, node, component)`` rows."""
    min_matches = similarity.min_matches()

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell", _ROWS_PER_BATCH):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            prefixes = HashSets(*flatten_values(batch["prefix"]))
            signatures = flatten_values(batch["signature"])[0].reshape(len(batch), -1)
            components = batch["component"].to_numpy()
            edges = []
            for start, stop in pairwise(find_run_offsets(batch["cell"].to_numpy())):
                cell_edges = find_spanning_links(
                    signatures[start:stop],
                    prefixes.slice(start, stop),
                    sets.slice(start, stop),
                    components[start:stop],
                    min_matches,
                    similarity.threshold,
                )
                edges += [(start + src, start + dst) for src, dst in cell_edges]
            endpoints = batch["doc_id"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2)
            ]
            yield pa.record_batch({"src": endpoints[:, 0], "dst": endpoints[:, 1]})

    return (
        assignments.join(suspects, "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_outside", desc("typicality"), "node")
        .select("cell", "doc_id", "component", "prefix", "signature", "text")
        .mapInArrow(find_edges, "src long, dst long")
    )


def _assign_within_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into ``n_tiles`` cells, replicating the leader to all of them."""
    tiles_sql = "if(node = leader, sequence(0, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))"
    return members.selectExpr("*", f"explode({tiles_sql}) AS tile").selectExpr(
        "xxhash64(leader, tile) AS cell",
        "node",
        "doc_id AS component",
        "true AS is_outside",
    )


def _assign_across_tiles(
    members: DataFrame, labels: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign a cell to each pair of tiles in a group, unless both are in its largest component."""
    labelled = save(
        members.join(
            labels.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "leader", "node", "size", "coalesce(component, doc_id) AS component"
        )
    )
    unresolved_groups = save(
        labelled.rows.groupBy("leader", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("leader")
        .agg(
            expr("max(struct(size, component)).component AS largest"),
            expr(f"ceil((sum(size) - max(size)) / {tile_bytes}) AS n_outer"),
            expr(f"ceil(max(size) / {tile_bytes}) AS n_inner"),
        )
        .filter("n_outer > 0")
    )
    tile_sql = "if(is_outside, pmod(xxhash64(node), n_outer), n_outer + pmod(xxhash64(node), n_inner))"
    return (
        labelled.rows.join(unresolved_groups.rows, "leader")
        .selectExpr("*", "component <> largest AS is_outside")
        .selectExpr(
            "*",
            f"{tile_sql} AS tile",
            "explode(sequence(0, n_outer + if(is_outside, n_inner, 0) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(leader, least(tile, other), greatest(tile, other)) AS cell",
            "node",
            "component",
            "is_outside",
        )
    )


@stores_result
def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = _DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``(key, doc_id, n_shingles, component_id, kept)`` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the smallest id in
    a connected component of near duplicates, and that document is marked ``kept``. Every edge is
    verified against the full shingle sets.

    A text shorter than a shingle counts as one shingle. Null text or text with no words has no
    shingles and matches nothing. Rows that share an id are one document, linked through any of
    their texts. A row with a null id matches nothing and is kept, with a null component.
    """
    signatures = save(_compute_doc_signatures(docs, similarity)).rows
    valid_signatures = signatures.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
    distinct_sets = save(
        valid_signatures.groupBy("digest")
        .agg(
            expr("min(struct(key, size, signature)) AS first"),
            count("*").alias("n_rows"),
        )
        .select(
            "digest", "first.*", "n_rows", monotonically_increasing_id().alias("node")
        )
    ).rows
    representatives = distinct_sets.filter("n_rows > 1").selectExpr(
        "digest", "key.doc_id AS dst"
    )
    exact_edges = valid_signatures.join(representatives, "digest").selectExpr(
        "key.doc_id AS src", "dst"
    )

    candidates = _find_candidates(docs, distinct_sets, similarity.min_matches())
    members = _build_candidate_groups(candidates)
    n_tiles = ceil(F.sum("size") / tile_bytes).alias("n_tiles")
    groups = save(
        members.groupBy("leader").agg(n_tiles), n_large=expr("count_if(n_tiles > 1)")
    )
    members = members.join(groups.rows, "leader")
    edges = _join_cells(_assign_within_tiles(members), candidates, similarity)
    labels = connected_components(save(edges.unionByName(exact_edges)).rows)
    if groups.metrics["n_large"]:
        assignments = _assign_across_tiles(
            members.filter("n_tiles > 1"), labels, tile_bytes
        )
        cross_tile_edges = save(_join_cells(assignments, candidates, similarity))
        labels = (
            add_edges(labels, cross_tile_edges.rows)
            if cross_tile_edges.n_rows
            else labels
        )

    return (
        signatures.join(labels, col("key.doc_id") == col("vertex"), "left")
        .selectExpr(
            "key",
            "key.doc_id",
            "n_shingles",
            "coalesce(component, key.doc_id) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = _DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id per cluster. Repeated rows are kept once."""
    return select_rows_by_key(docs, near_duplicates(docs, similarity).filter("kept"))

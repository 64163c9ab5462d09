"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is encoded as an ordered list of its nearest pivots, and added to each pivot's inverted
list along with that pivot's position. A query reads the lists of its own nearest pivots to compute
Spearman's footrule distance between its permutation and every other. The closest candidates are
reranked by exact inner product (Amato, Gennaro and Savino, "MI-File", 2014).

Spark partitions the index into cells, one per cluster of pivots, and a query probes only its
nearest cells. Large cells are split into shards, and their queries into blocks, to bound the size
of every task. The number of cells to probe and candidates to rerank depends on the data, so both
are tuned against brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    percentile,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from linkweave.llm.arrays import (
    Batches,
    lengths_to_offsets,
    flatten_values,
    list_parent_indices,
)
from linkweave.llm.tables import broadcast_object, sample_rows_by_hash, save
from linkweave.sources.scratch import ScratchTable, scratch_scope, stores_result

RECALL = 0.96
PREFIX_LENGTH = 64
SAMPLE_QUERIES = 200

# The pivots and the list of cells are broadcast, so their number and total size are bounded.
_MAX_PIVOTS, _MAX_PIVOT_VALUES = 1 << 14, 1 << 23
_VALUES_PER_SHARD = 1 << 20
_CELLS_PER_FULL_SHARD = 2
_KMEANS_ITERATIONS = 5
_DISTANCES_PER_BATCH = 1 << 21
_SEARCH_GROUP_KEYS = ("cell", "shard", "block")

log = logging.getLogger(__name__)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` for rows with an id and a finite, non-zero vector, as doubles."""
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return typed_vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _deduplicate_by_id(valid_vectors: DataFrame, n_dimensions: int) -> DataFrame:
    matching_vectors = valid_vectors.where(size("vector") == n_dimensions)
    return matching_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return flatten_values(rows[column])[0].reshape(len(rows), -1)


def _project_to_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Map to unit vectors with one extra dimension, so a larger inner product is a smaller angle.

    Indexed vectors are divided by ``radius``, their maximum norm, and the extra coordinate brings
    them to unit length. Queries pass no radius and are normalized, so their extra coordinate is 0.
    """
    scaled = vectors / (radius or np.linalg.norm(vectors, axis=1, keepdims=True))
    extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
    return np.column_stack([scaled, extra_coordinate])


class _Shard:
    """A subset of the indexed vectors, sorted by id, with an inverted list for each pivot."""

    def __init__(self, rows: pa.Table, n_pivots: int) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows, "vector")
        pivots = _to_matrix(rows, "pivots")
        self._prefix_length = pivots.shape[1]
        members, positions = np.divmod(
            np.argsort(pivots, axis=None, kind="stable"), pivots.shape[1]
        )
        self._lengths = np.bincount(pivots.ravel(), minlength=n_pivots)
        split_offsets = lengths_to_offsets(self._lengths)[1:-1]
        self._members = np.split(members, split_offsets)
        self._positions = np.split(positions.astype(np.int16), split_offsets)

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``pivots``. Missing pivots rank last."""
        length = self._prefix_length
        pivot_ids = pivots.tolist()
        members = np.concatenate([self._members[pivot] for pivot in pivot_ids])
        member_ranks = np.concatenate([self._positions[pivot] for pivot in pivot_ids])
        query_ranks = np.repeat(
            np.arange(length, dtype=np.int16), self._lengths[pivots]
        )
        overlap = np.bincount(
            members, length - np.maximum(query_ranks, member_ranks), len(self.ids)
        )
        return length * (length + 1) - 2 * overlap.astype(np.int64)

    def queue(self, pivots: np.ndarray) -> np.ndarray:
        """Return a unique sort key per vector, ordering by footrule distance and then by id."""
        return self.footrule(pivots) * len(self.ids) + np.arange(len(self.ids))

    def rerank(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the sorted ``candidates`` with scores, excluding the query."""
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike a matrix product, this gives equal vectors equal scores regardless of row position.
        scores = (self._vectors[candidates] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]


Probe = Callable[[_Shard, int, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


class SearchParams(NamedTuple):
    """The number of cells to probe per query, and the fraction of their vectors to rerank."""

    n_cells: int
    share: float


def _sample_vectors(vectors: ScratchTable, n_rows: int) -> DataFrame:
    return sample_rows_by_hash(vectors.rows, vectors.n_rows, xxhash64("vec_id"), n_rows)


def _nearest_indices(distances: np.ndarray, n: int) -> pa.Array:
    """Return the indices of the ``n`` smallest distances in each row, nearest first."""
    nearest = np.argpartition(distances, n - 1, axis=1)[:, :n]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    ordered = np.take_along_axis(nearest, order, axis=1).astype(np.int16).ravel()
    return pa.ListArray.from_arrays(
        n * np.arange(len(distances) + 1, dtype=np.int32), ordered
    )


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to ``n_centroids`` unit-length centroids to the sample using spherical k-means."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = unit_vectors[:n_centroids].copy()
    batches = np.array_split(
        unit_vectors, 1 + len(sample) * len(centroids) // _DISTANCES_PER_BATCH
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        # Half weight preserves an empty cell's centroid, and no single unit vector can cancel it.
        centroids /= 2
        np.add.at(centroids, nearest, unit_vectors)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class Pivots:
    """The unit-length pivots used to encode vectors, and the cell centroids."""

    points: np.ndarray
    prefix_length: int
    centres: np.ndarray

    @property
    def n_cells(self) -> int:
        """The number of cells."""
        return len(self.centres)

    def describe(
        self, vectors: DataFrame, n_cells: int, radius: float | None = None
    ) -> DataFrame:
        """Add each vector's ordered nearest ``pivots``, with a row per ``nth`` nearest ``cell``."""
        broadcast_pivots = broadcast_object(vectors.sparkSession, self)
        chunk_size = max(1, _DISTANCES_PER_BATCH // len(self.points))

        def encode(batches: Batches) -> Batches:
            pivots = broadcast_pivots.value
            chunks = (
                batch.slice(i, chunk_size)
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            )
            for rows in chunks:
                matrix = _to_matrix(rows, "vector")
                distances = -_project_to_sphere(matrix, radius) @ pivots.points.T
                rows = rows.append_column(
                    "pivots", _nearest_indices(distances, pivots.prefix_length)
                )
                yield rows.append_column(
                    "cells", _nearest_indices(-matrix @ pivots.centres.T, n_cells)
                )

        schema = (
            "vec_id long, vector array<double>, pivots array<short>, cells array<short>"
        )
        return vectors.mapInArrow(encode, schema).selectExpr(
            "vec_id", "vector", "pivots", "posexplode(cells) AS (nth, cell)"
        )


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized vectors encoded by their nearest ``pivots``, and the shard count per cell."""

    vectors: DataFrame
    cells: DataFrame
    pivots: Pivots
    shard_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int | None = None,
        prefix_length: int = PREFIX_LENGTH,
        shard_size: int | None = None,
    ) -> PermutationIndex:
        """Build an index of ``(vec_id, embedding)`` rows, sampling ``n_pivots`` of them as pivots.

        ``n_pivots`` defaults to eight times the square root of the row count, and is capped at
        16,384. Rows with a null id are excluded, as are vectors that are null, zero, not of the
        most common length, or contain a null or non-finite value. If several vectors share an id,
        the smallest is kept.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        by_length = valid_vectors.groupBy(size("vector").alias("n"))
        length_stats = by_length.agg(count("*").alias("rows"), F.max(norm))
        n_dimensions, n_rows, radius = length_stats.orderBy(
            desc("rows"), "n"
        ).first() or (1, 0, 1.0)
        deduplicated = save(_deduplicate_by_id(valid_vectors, n_dimensions))

        n_pivots = n_pivots or math.ceil(8 * math.sqrt(n_rows))
        n_pivots = max(1, min(n_pivots, _MAX_PIVOTS, _MAX_PIVOT_VALUES // n_dimensions))
        sample = _sample_vectors(deduplicated, n_pivots).toArrow()
        pivot_vectors = (
            _to_matrix(sample, "vector") if n_rows else np.ones((1, n_dimensions))
        )
        pivot_vectors = np.random.default_rng(0).permutation(
            np.unique(pivot_vectors, axis=0)
        )
        shard_size = shard_size or math.ceil(_VALUES_PER_SHARD / n_dimensions)
        centroids = _fit_centroids(
            pivot_vectors, 1 + _CELLS_PER_FULL_SHARD * n_rows // shard_size
        )
        pivots = Pivots(
            _project_to_sphere(pivot_vectors, radius),
            min(prefix_length, len(pivot_vectors)),
            centroids,
        )

        encoded = save(pivots.describe(deduplicated.rows, 1, radius)).rows
        deduplicated.release()
        cells = encoded.groupBy("cell").agg(
            ceil(count("*") / shard_size).alias("n_shards")
        )
        return cls(encoded, save(cells).rows, pivots, shard_size)

    @stores_result
    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

        The query's own id is excluded. In each probed shard, the vectors closest by footrule
        distance are reranked by inner product, with ties going to the smaller id. A query whose
        cells hold too few vectors falls back to probing every cell. Queries have the same schema
        and validation rules as indexed rows.
        """

        def probe(
            shard: _Shard, query_id: int, query: np.ndarray, pivots: np.ndarray
        ) -> tuple:
            n_candidates = min(
                len(shard.ids), k + 1 + math.ceil(params.share * len(shard.ids))
            )
            candidates = np.argpartition(shard.queue(pivots), n_candidates - 1)[
                :n_candidates
            ]
            return shard.rerank(query_id, query, np.sort(candidates), k)

        queries = self._fitting(queries)
        results = self._best(queries, k, params.n_cells, probe, "score")
        if params.n_cells < self.pivots.n_cells:
            results = save(results).rows
            complete_ids = results.where(col("rank") == k).select("query_id")
            incomplete_queries = queries.join(
                complete_ids.toDF("vec_id"), "vec_id", "anti"
            )
            fallback = self._best(
                incomplete_queries, k, self.pivots.n_cells, probe, "score"
            )
            results = results.join(complete_ids, "query_id", "semi").unionByName(
                fallback
            )
        return results.drop("nth")

    def effort_for_recall(
        self, queries: DataFrame, k: int, recall: float, n_queries: int = SAMPLE_QUERIES
    ) -> SearchParams:
        """Return search parameters that reach ``recall`` at ``k`` on a sample of the queries.

        The allowed misses are split evenly between unprobed cells and the footrule distance cutoff.
        """

        def probe(
            shard: _Shard, query_id: int, query: np.ndarray, pivots: np.ndarray
        ) -> tuple:
            top_k, scores = shard.rerank(query_id, query, np.arange(len(shard.ids)), k)
            sort_keys = shard.queue(pivots)
            return (
                top_k,
                scores,
                np.searchsorted(np.sort(sort_keys), sort_keys[top_k]) / len(sort_keys),
            )

        with scratch_scope():
            sample = _sample_vectors(save(self._fitting(queries)), n_queries)
            quantile = (1 + recall) / 2
            exact_neighbours = self._best(
                sample, k, self.pivots.n_cells, probe, "score", "share"
            )
            percentiles = (percentile(column, quantile) for column in ("nth", "share"))
            cell_rank, rerank_fraction = exact_neighbours.agg(*percentiles).first()
        return SearchParams(math.ceil(cell_rank or 0) + 1, rerank_fraction or 0.0)

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _filter_valid_vectors(queries), self.pivots.points.shape[1] - 1
        )

    def _meetings(self, query_cells: ScratchTable) -> PandasCogroupedOps:
        """Cogroup each block of a cell's queries with each shard of its vectors."""
        n_cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        block_size = min(self.shard_size, 1 + query_cells.n_rows // n_cores)
        n_blocks = ceil(count("*") / block_size).alias("n_blocks")
        grid = save(
            query_cells.rows.groupBy("cell").agg(n_blocks).join(self.cells, "cell"),
            n_meetings=expr("sum(n_blocks * n_shards)"),
        )

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = df.join(broadcast(grid.rows), "cell").selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), n_{salt_col}s) AS {salt_col}",
                f"explode(sequence(0, n_{replica_col}s - 1)) AS {replica_col}",
            )
            return salted.repartition(
                grid.metrics["n_meetings"] or 1, *_SEARCH_GROUP_KEYS
            ).groupBy(*_SEARCH_GROUP_KEYS)

        return salt_and_group(query_cells.rows, "block", "shard").cogroup(
            salt_and_group(self.vectors, "shard", "block")
        )

    def _best(
        self, queries: DataFrame, k: int, n_cells: int, probe: Probe, *metric_cols: str
    ) -> DataFrame:
        """Probe the shards of each query's nearest cells, and keep its ``k`` highest scores."""
        if k < 1 or n_cells < 1:
            raise ValueError("a query must ask for a neighbour and visit a cell")
        n_pivots = len(self.pivots.points)

        def search_shard(block: pa.Table, shard_rows: pa.Table) -> pa.Table:
            if not len(block) or not len(shard_rows):
                return pa.table({})
            shard = _Shard(shard_rows, n_pivots)
            query_ids = block["vec_id"].to_numpy()
            probe_args = zip(
                query_ids, _to_matrix(block, "vector"), _to_matrix(block, "pivots")
            )
            neighbour_indices, *metric_values = zip(
                *(probe(shard, *args) for args in probe_args)
            )
            query_indices = list_parent_indices(
                np.array(list(map(len, neighbour_indices)))
            )
            return pa.table(
                {
                    "query_id": query_ids[query_indices],
                    "nth": block["nth"].take(query_indices),
                    "vec_id": shard.ids[np.concatenate(neighbour_indices)],
                    **dict(zip(metric_cols, map(np.concatenate, metric_values))),
                }
            )

        query_cells = save(
            self.pivots.describe(queries, min(n_cells, self.pivots.n_cells))
        )
        columns = [
            "query_id long, nth int, vec_id long",
            *(f"{name} double" for name in metric_cols),
        ]
        results = self._meetings(query_cells).applyInArrow(
            search_shard, ", ".join(columns)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return results.select("query_id", rank, "vec_id", "nth", *metric_cols).where(
            col("rank") <= k
        )


@stores_result
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """Index ``vectors``, tune the search to ``recall``, and return ``k`` neighbours per query.

    The result is ``(query_id, rank, vec_id, score)``. See :meth:`PermutationIndex.build` for which
    rows are included. A query returns all other rows if there are fewer than ``k``, and nothing if
    there are none.
    """
    index = PermutationIndex.build(vectors)
    params = index.effort_for_recall(queries, k, recall)
    log.info(
        "a recall of %.2f takes %s of %d cells", recall, params, index.pivots.n_cells
    )
    return index.search(queries, k, params)

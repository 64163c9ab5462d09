"""Pack documents into fixed-length sequences using best-two-fit bin packing.

Each sequence is filled with the longest pieces that fit. If space remains, its shortest piece is
swapped for the pair of pending pieces that best fills the resulting gap (Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm", 1991). Pieces are hash-partitioned into shards of
bounded size. Each shard has the same length distribution as the full corpus, so the overhead of
sharding is about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from linkweave.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    split_by_text_size,
    list_parent_indices,
    concat_ranges,
)
from linkweave.llm.tables import broadcast_object, doc_id, save, text_or_empty
from linkweave.llm.tokenizing import BATCH_BYTES, Encoder
from linkweave.sources.scratch import stores_result

SEQUENCE_LENGTH = 2048
SHARD_PIECES = 30_000


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Every piece of a document except the last has
    exactly ``max_length`` tokens. ``ids`` holds little-endian 32-bit token ids. A null or empty
    text yields one piece containing only the end-of-document token. Document ids are passed
    through and may be null, and duplicate rows are split independently.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches, BATCH_BYTES):
            ids, doc_offsets = broadcast_encoder.value(batch["text"])
            n_pieces = -(-np.diff(doc_offsets) // max_length)
            row_idx = list_parent_indices(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            piece_offsets = np.append(
                doc_offsets[row_idx] + piece_idx * max_length, doc_offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": np.diff(piece_offsets),
                    "ids": as_binary(ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_and_split, schema)


class _PendingPieces:
    """A multiset of the lengths of pieces not yet assigned to a sequence."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._present = np.flatnonzero(self._counts).tolist()

    def __bool__(self) -> bool:
        return bool(self._present)

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._present[bisect_left(self._present, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._present, length)
        self._counts[length] += 1

    def longest(self, gap: int) -> int | None:
        """Return the largest pending length that fits in ``gap``, or None if none fits."""
        n_fitting = bisect_right(self._present, gap)
        return self._present[n_fitting - 1] if n_fitting else None

    def tightest_two(self, gap: int) -> tuple[int, ...]:
        """Return the pair of lengths with the largest sum up to ``gap``, or ``()`` if none fits."""
        lengths = np.flatnonzero(self._counts[: gap + 1])
        shorter = lengths[2 * lengths <= gap]
        longer = lengths[np.searchsorted(lengths, gap - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        # Break ties with the most balanced pair, which saves short pieces for later gaps.
        best_idx = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best_idx]), int(shorter[best_idx])


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into sequences and yield the piece lengths of each sequence."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must be from 0 to {capacity} tokens long")
    pending = _PendingPieces(lengths, capacity)
    while pending:
        packed, gap = [], capacity
        while (length := pending.longest(gap)) is not None:
            packed.append(pending.take(length))
            gap -= length
        if (
            gap
            and sum(best_pair := pending.tightest_two(gap + packed[-1])) > packed[-1]
        ):
            pending.put_back(packed.pop())
            packed.extend(map(pending.take, best_pair))
        yield packed


@stores_result
def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to ``pieces``, replacing them if they exist.

    The pieces of a sequence are contiguous from offset 0, and their total ``length`` is at most
    ``capacity``. Every row, including duplicates, is assigned exactly once. A null length counts
    as zero. Ties between pieces of equal length are broken arbitrarily.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    # Materialize the generated row ids so they stay stable across task retries.
    row_id = monotonically_increasing_id().alias("serial")
    table = save(pieces.select(struct("*").alias("row"), length, row_id))
    n_shards = max(1, math.ceil(table.n_rows / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        sequences = list(best_two_fit(shard["length"].to_numpy(), capacity))
        n_pieces = np.array(list(map(len, sequences)))
        lengths = np.concatenate(sequences)
        sequence_idx = list_parent_indices(n_pieces)
        piece_starts = lengths_to_offsets(lengths)[:-1]
        offset = piece_starts - piece_starts[lengths_to_offsets(n_pieces)[sequence_idx]]
        order = np.argsort(lengths, kind="stable")
        sequence_id = sequence_idx[order] * n_shards + key[0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_id, "offset": offset[order]}
        )

    schema = table.rows.selectExpr(
        "row", "serial AS sequence_id", "serial AS offset"
    ).schema
    shards = table.rows.withColumn("shard", pmod(F.hash("serial"), lit(n_shards)))
    packed = (
        shards.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")

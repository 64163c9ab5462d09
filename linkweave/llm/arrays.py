"""Vectorised NumPy and Arrow helpers that the text operators run on executors.

A list of lists is stored as flat values and offsets (also called ``bounds``): list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The 64-bit golden ratio and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal on all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MULTIPLIERS[0])
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MULTIPLIERS[1])
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` symbols in O(log length) passes."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    width = 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(GOLDEN_RATIO_64, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + symbols[width:]
            width += 1
    return mix64(hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        lanes = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(lanes + remaining.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_lanes)
    lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
    extra_hashes = hash_lanes(
        starts[span_idx] + lane_offsets, lengths[span_idx] - lane_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_lanes)[:-1]
    )
    return hashes


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = _combine_chunks(texts.cast(pa.large_binary())).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating nulls as empty."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of ``values`` into a binary value, which Spark moves without decoding."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Words(NamedTuple):
    """Tokenised texts: each word's byte range in ``data``, and each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split each text into words on ASCII whitespace."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_by_text_size(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text``. Longer texts stay whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    n_buffered, last_key = 0, None
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        starts = find_run_offsets(keys)[int(keys[0] == last_key) : -1]
        while (
            split_idx := np.searchsorted(starts, offset + target_rows - n_buffered)
        ) < len(starts):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(offset, starts[split_idx] - offset)]
            )
            buffered = []
            n_buffered = 0
            offset = starts[split_idx]
        buffered.append(batch.slice(offset))
        n_buffered = n_buffered + len(keys) - offset
        last_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)

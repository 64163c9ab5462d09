"""External-memory Burrows-Wheeler transform (BWT), LCP and suffix arrays of a string collection.

The arrays are built column by column from the ends of the strings: each step inserts one more
suffix of every string (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets", 2012). They are stored in a file. Each step scans it once and
writes the next file, so memory holds only one page and a few numbers per string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkweave.llm.arrays import lengths_to_offsets
from linkweave.llm.files import resolve

# One sorted suffix: its preceding byte (BWT symbol), the length of its longest common prefix (LCP)
# with the previous suffix, and its start offset.
ENTRY_DTYPE = np.dtype([("symbol", "<u2"), ("lcp", "<u2"), ("suffix", "<u4")])
# The BWT symbol of a suffix that is a whole string.
SENTINEL = 256
PAGE_ENTRIES = 1 << 16


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[left + 1 : right + 1]``, for ranges in ascending order."""
    # In descending order, reduceat does not scan the gaps between the ranges.
    limits = np.column_stack([left, right])[::-1].ravel() + 1
    return np.minimum.reduceat(values, limits)[-2::-2]


class _Lookahead:
    """Computes the ranks and LCP values of the next step's suffixes from the current step's pages.

    Prepending the same byte to suffixes preserves their relative order. An extended suffix's LCP
    with each new neighbour is one more than the minimum LCP over the range to the previous or next
    entry with that byte. The last entry for each byte is carried across pages, so these ranges may
    be of any length.
    """

    def __init__(self, n_strings: int) -> None:
        self.rank = np.zeros(n_strings, np.int64)
        self.above, self.below = np.zeros((2, n_strings), np.uint16)
        self._n_passed = np.zeros(SENTINEL + 1, np.int64)
        self._symbols = self._lcp = np.empty(0, np.uint16)
        self._waiting_at = self._waiting = np.empty(0, np.int64)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each symbol so far."""
        return self._n_passed + np.bincount(self._symbols, minlength=SENTINEL + 1)

    def scan(
        self, page: np.ndarray, positions: np.ndarray, string_ids: np.ndarray
    ) -> None:
        """Process the next page, where the latest suffixes of ``string_ids`` are at ``positions``."""
        symbols = np.concatenate([self._symbols, page["symbol"]])
        lcp = np.concatenate([self._lcp, page["lcp"], np.zeros(1, np.uint16)])
        positions = np.concatenate([self._waiting_at, positions + len(self._symbols)])
        string_ids = np.concatenate([self._waiting, string_ids])

        order = np.argsort(symbols, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        bucket_starts = np.searchsorted(
            symbols, np.arange(SENTINEL + 2, dtype=np.uint16), sorter=order
        )
        symbol = symbols[positions]
        ranks = ranks[positions]
        self.rank[string_ids] = self._n_passed[symbol] + ranks - bucket_starts[symbol]
        mask = ranks > bucket_starts[symbol]
        self.above[string_ids[mask]] = 1 + _range_minima(
            lcp, order[ranks[mask] - 1], positions[mask]
        )
        mask = ranks + 1 < bucket_starts[symbol + 1]
        self.below[string_ids[mask]] = 1 + _range_minima(
            lcp, positions[mask], order[ranks[mask] + 1]
        )

        counts = np.diff(bucket_starts)
        last_idx = np.sort(order[bucket_starts[1:][counts > 0] - 1])
        self._n_passed += np.maximum(counts - 1, 0)
        self._symbols, self._lcp = symbols[last_idx], _range_minima(
            lcp, np.append(-1, last_idx[:-1]), last_idx
        )
        self._waiting_at, self._waiting = (
            np.searchsorted(last_idx, positions[~mask]),
            string_ids[~mask],
        )


class _Column(NamedTuple):
    """One step's new entries, their ascending positions, and each one's LCP with its successor."""

    entries: np.ndarray
    positions: np.ndarray
    below: np.ndarray


def _insert_column(
    column: _Column, size: int, source: pa.NativeFile, sink: pa.NativeFile
) -> _Lookahead:
    """Merge the column's entries with ``source``, writing ``size`` entries in total to ``sink``."""
    lookahead = _Lookahead(len(column.positions))
    for start in range(0, size, PAGE_ENTRIES):
        end = min(start + PAGE_ENTRIES, size)
        low, high = np.searchsorted(column.positions, [start, end])
        positions = column.positions[low:high] - start
        is_existing = np.ones(end - start, bool)
        is_existing[positions] = False
        raw = np.empty(end - start, np.uint64)
        raw[positions] = column.entries[low:high].view(np.uint64)
        raw[is_existing] = np.frombuffer(
            source.read((len(raw) - len(positions)) * ENTRY_DTYPE.itemsize), np.uint64
        )
        page = raw.view(ENTRY_DTYPE)
        predecessors = slice(*np.searchsorted(column.positions, [start - 1, end - 1]))
        page["lcp"][column.positions[predecessors] + 1 - start] = column.below[
            predecessors
        ]
        sink.write(raw)
        lookahead.scan(page, positions, np.arange(low, high))
    return lookahead


def sort_suffixes(
    data: np.ndarray, bounds: np.ndarray, folder: str
) -> Iterator[np.ndarray]:
    """Yield all suffixes in sorted order as pages of ``ENTRY_DTYPE``, empty suffixes first.

    Ties are broken by string order. Temporary files are created in a unique subdirectory of
    ``folder``, and each is deleted once it has been read.
    """
    if len(data) > np.iinfo(np.uint32).max or np.diff(bounds).max(initial=0) >= 1 << 16:
        raise ValueError("the collection or one of its strings is too long")
    filesystem, root = resolve(folder)
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        n_strings, size = len(bounds) - 1, 0
        starts, suffix, positions = bounds[:-1], bounds[1:], np.arange(n_strings)
        lcp_prev = lcp_next = np.zeros(n_strings, np.uint16)
        prev_symbols = np.append(SENTINEL, data).astype(np.uint16)
        filesystem.open_output_stream(f"{temp_dir}/{size}").close()
        while len(suffix):
            entries = np.empty(len(suffix), ENTRY_DTYPE)
            symbol = np.where(
                suffix > starts, prev_symbols[suffix], np.uint16(SENTINEL)
            )
            entries["symbol"], entries["lcp"], entries["suffix"] = (
                symbol,
                lcp_prev,
                suffix,
            )
            input_path, size = f"{temp_dir}/{size}", size + len(suffix)
            with (
                filesystem.open_input_stream(input_path) as source,
                filesystem.open_output_stream(f"{temp_dir}/{size}") as sink,
            ):
                lookahead = _insert_column(
                    _Column(entries, positions, lcp_next), size, source, sink
                )
            filesystem.delete_file(input_path)

            active = np.argsort(symbol, kind="stable")[
                : np.count_nonzero(suffix > starts)
            ]
            positions = (
                n_strings
                + lengths_to_offsets(lookahead.counts())[symbol[active]]
                + lookahead.rank[active]
            )
            starts, suffix = starts[active], suffix[active] - 1
            lcp_prev, lcp_next = lookahead.above[active], lookahead.below[active]
        with filesystem.open_input_stream(f"{temp_dir}/{size}") as result_file:
            while page := result_file.read(PAGE_ENTRIES * ENTRY_DTYPE.itemsize):
                yield np.frombuffer(page, ENTRY_DTYPE)
    finally:
        filesystem.delete_dir(temp_dir)

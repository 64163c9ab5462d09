"""Byte-level substring deduplication using suffix arrays built column by column.

Construction (see ``column_bwt``) takes one pass per byte of the longest string, so it suits many
short strings rather than long documents. Spark therefore splits documents into short, overlapping
excerpts, grouped so that identical substrings land in the same collection (see ``excerpts``).
Within a collection, suffixes that start with the same minimum-length window are adjacent and have
long common prefixes. All except those from the earliest document are duplicates.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkweave.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    split_by_text_size,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
)
from linkweave.llm.column_bwt import ENTRY_DTYPE, sort_suffixes
from linkweave.llm.excerpts import (
    Excerpts,
    RepeatSearch,
    Symbols,
    merge_spans,
    with_repeated_spans,
)
from linkweave.sources.scratch import scratch_folder

MIN_BYTES = 50
# Gives groups of roughly 250 KB for byte-level excerpts.
DOCUMENTS_PER_GROUP = 4096

_EXCERPTS_PER_BATCH = 1 << 16
_COLLECTION_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20


def _group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, window: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts in suffix order, and the offsets of each run of identical windows."""
    is_window_start = np.zeros(len(data) + 1, bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    pages = [np.empty(0, ENTRY_DTYPE)]
    n_empty = len(offsets) - 1
    for page in sort_suffixes(data, offsets, folder):
        page, n_empty = page[n_empty:], max(0, n_empty - len(page))
        pages.append(page[is_window_start[page["suffix"]]])
    entries = np.concatenate(pages)
    return entries["suffix"], np.append(
        np.flatnonzero(entries["lcp"] < window), len(entries)
    )


def match_by_suffixes(excerpts: Excerpts, window: int, folder: str) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    window_offsets = lengths_to_offsets(excerpts.n_windows)
    min_doc_ids = np.repeat(excerpts.owners, excerpts.n_windows)

    # Single-excerpt groups share no windows with other excerpts, so they need no suffix array.
    group_order = np.argsort(excerpts.groups, kind="stable")
    sizes = np.diff(find_run_offsets(excerpts.groups[group_order]))
    candidates = group_order[np.repeat(sizes > 1, sizes)]
    group_offsets = lengths_to_offsets(sizes[sizes > 1])
    byte_offsets = lengths_to_offsets(excerpts.n_windows[candidates] + window)[
        group_offsets[:-1]
    ]
    for low, high in pairwise(
        group_offsets[find_run_offsets(byte_offsets // _COLLECTION_BYTES)]
    ):
        excerpt_indices = candidates[low:high]
        data, text_offsets = flatten_bytes(excerpts.texts.take(excerpt_indices))
        starts, run_offsets = _group_equal_windows(data, text_offsets, window, folder)
        text_idx = np.searchsorted(text_offsets, starts, "right") - 1
        window_indices = (
            window_offsets[excerpt_indices[text_idx]] + starts - text_offsets[text_idx]
        )
        run_min_ids = np.minimum.reduceat(min_doc_ids[window_indices], run_offsets[:-1])
        min_doc_ids[window_indices] = np.repeat(run_min_ids, np.diff(run_offsets))

    n_windows = excerpts.n_windows[excerpts.which]
    occurrence_windows = concat_ranges(window_offsets[excerpts.which], n_windows)
    return min_doc_ids[occurrence_windows] < np.repeat(excerpts.docs, n_windows)


def _remove_bytes(batches: Batches) -> Batches:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        removal = merge_spans(batch, offsets)
        kept_offsets = offsets - lengths_to_offsets(removal.n_removed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removal.n_removed,
                "spans": removal.spans,
                "kept_bytes": as_binary(data[removal.is_kept], kept_offsets),
            }
        )


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Remove byte substrings that also occur in a document with a smaller id.

    Returns ``(doc_id, n_bytes, n_removed, spans, kept_bytes)`` for each input row. A byte of the
    UTF-8 text is removed if it falls in a window of ``min_bytes`` bytes that also occurs in the
    original text of a document with a smaller id. ``spans`` lists the maximal removed ranges as
    ``(start, end)``. ``kept_bytes`` is binary because a span may split a multi-byte character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and each gets its own result. Rows with a null id have no bytes removed and cause no removals
    from other rows.
    """
    with scratch_folder(docs.sparkSession) as folder:
        search = RepeatSearch(
            window=min_bytes,
            gram=max(1, min_bytes // 2 - 1),
            symbol_bytes=1,
            symbols=Symbols,
            match=partial(match_by_suffixes, folder=folder),
            batch_size=_EXCERPTS_PER_BATCH,
            documents_per_group=documents_per_group,
        )
        docs_with_spans = with_repeated_spans(docs, search)
    return docs_with_spans.mapInArrow(
        _remove_bytes,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
        "kept_bytes binary",
    )

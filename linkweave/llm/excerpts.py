"""Finds repeated spans by partitioning candidate matches into groups of bounded size.

A *window* is a fixed number of consecutive symbols (words or bytes). Its *anchor* is its minimizer,
the smallest hash of the n-grams within it, so equal windows have equal anchors. Adjacent windows
usually share an anchor, and such a run forms an *excerpt*. An exact matcher that sees all excerpts
of an anchor therefore finds every match without needing the whole corpus.

1. Count documents per anchor. Most anchors occur in one document, and their text needs no matching.
2. Group the remaining excerpts by anchor and pass them to the matcher. Excerpts overlap, so they
   may exceed the corpus size. They are then shuffled in several rounds to bound disk usage.
3. Salt hot anchors into several groups. Repeats found within a group are resolved. The rest goes
   through all steps again, with each window's full hash as its anchor.

Hashes are used only for partitioning. Repeats are verified against the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from linkweave.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    split_by_text_size,
    flatten_bytes,
    flatten_values,
    hash_ngrams,
    list_parent_indices,
    mix64,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from linkweave.llm.tables import doc_id, save, text_version, text_or_empty
from linkweave.sources.scratch import ScratchTable, stores_result

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_TASK = 4
_BATCH_BYTES = 512 << 10
_SYMBOLS_IN_CACHE = 1 << 15
_EXCERPTS_PER_BATCH = 1 << 14
# Shuffle size of an excerpt, excluding one window of text.
_OVERHEAD_BYTES = 40
_EXCERPT_SCHEMA = (
    "group long, is_split boolean, doc_id long, version long, text binary, n_windows int, "
    "starts array<long>"
)
_MATCH_SCHEMA = "doc_id long, version long, start long, end long, text binary"


class Symbols(NamedTuple):
    """Tokenised texts: an integer for each symbol, and each text's symbol offsets.

    ``starts`` and ``ends`` give each symbol's byte range, or are None if the symbols are bytes.
    """

    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


class Excerpts(NamedTuple):
    """Matcher input: the distinct excerpts of a batch of complete groups, and their occurrences.

    Excerpt ``i`` is ``texts[i]``, has ``n_windows[i]`` windows, belongs to ``groups[i]`` and first
    occurs in document ``owners[i]``. Occurrence ``j`` is excerpt ``which[j]`` in document
    ``docs[j]``. Documents are indexed in id order.
    """

    texts: pa.Array
    n_windows: np.ndarray
    groups: np.ndarray
    owners: np.ndarray
    which: np.ndarray
    docs: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a repeated-window search.

    ``match`` returns, for each window of each occurrence in order, whether an earlier document
    contains it. It receives about ``batch_size`` occurrences per call. ``symbol_bytes`` is the
    typical size of a symbol.
    """

    window: int
    gram: int
    symbol_bytes: int
    symbols: Callable[[np.ndarray, np.ndarray], Symbols]
    match: Callable[[Excerpts, int], np.ndarray]
    batch_size: int
    documents_per_group: int

    def __post_init__(self) -> None:
        if self.window < 1 or self.documents_per_group < 2:
            raise ValueError(
                "a window needs at least one symbol, and a group two documents"
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class _Runs(NamedTuple):
    """The text index, first symbol offset, window count and anchor of each excerpt."""

    row: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(symbols: Symbols, window: int, gram: int) -> _Runs:
    """Split the windows of each text into runs that share an anchor."""
    values = symbols.values
    bounds = symbols.bounds
    width = window - gram + 1
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(values) - window + 1, _SYMBOLS_IN_CACHE):
        ngram_hashes = hash_ngrams(
            values[offset : offset + _SYMBOLS_IN_CACHE + window], gram
        )
        minimizers = _sliding_minimum(ngram_hashes, width)
        # Chunks overlap by one window so that runs are not split at chunk boundaries.
        local_starts = find_run_offsets(minimizers)[int(offset > 0) : -1]
        run_starts.append(offset + local_starts)
        anchors.append(minimizers[local_starts])
    run_offsets = np.concatenate([*run_starts, [len(values)]])
    anchor = mix64(np.concatenate(anchors))

    rows = np.flatnonzero(np.diff(bounds) >= window)
    low = bounds[rows]
    high = bounds[rows + 1] - window + 1
    first_run = np.searchsorted(run_offsets, low, "right") - 1
    n_runs = np.searchsorted(run_offsets, high) - first_run
    run_idx = concat_ranges(first_run, n_runs)
    text_idx = list_parent_indices(n_runs)
    start = np.maximum(run_offsets[run_idx], low[text_idx])
    end = np.minimum(run_offsets[run_idx + 1], high[text_idx])

    # Periodic text can keep one anchor indefinitely, so split runs longer than ``width`` windows.
    n_segments = -((start - end) // width)
    parent_idx = list_parent_indices(n_segments)
    segment_starts = start[parent_idx] + width * concat_ranges(0, n_segments)
    n_windows = np.minimum(width, end[parent_idx] - segment_starts)
    return _Runs(
        rows[text_idx[parent_idx]],
        segment_starts,
        n_windows,
        anchor[run_idx[parent_idx]],
    )


def _pack_by_key(
    key: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct keys, and each column packed into one binary value per key."""
    order = np.argsort(
        key.astype(np.min_scalar_type(key.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(key[order])
    packed = {
        name: as_binary(values[order], offsets) for name, values in columns.items()
    }
    return key[order[offsets[:-1]]].astype(np.int64), packed


def _unpack_column(
    table: pa.Table | pa.RecordBatch, name: str, dtype: type
) -> np.ndarray:
    return flatten_bytes(table[name])[0].view(dtype)


def _find_shared_anchors(
    blocks: DataFrame, search: RepeatSearch, n_buckets: int, n_tasks: int
) -> DataFrame:
    """Find the ``anchors`` that occur in multiple documents, and their salt counts (``parts``).

    Document counts are pre-aggregated per block, so no anchor becomes a hot key. The result has
    one row per ``block`` and anchor ``bucket``, with its excerpt count.
    """

    def count_anchors(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        anchors, doc_ids = [], []
        for batch in split_by_text_size(block.to_batches(), _BATCH_BYTES):
            symbols = search.symbols(*flatten_bytes(batch["text"]))
            runs = _find_anchor_runs(symbols, search.window, search.gram)
            anchors.append(runs.anchor)
            doc_ids.append(batch["doc_id"].to_numpy()[runs.row])
        anchor_idx, unique_anchors = pd.factorize(np.concatenate(anchors))
        doc_idx = pd.factorize(np.concatenate(doc_ids))[0]
        pairs = np.sort(anchor_idx << 32 | doc_idx)
        n_docs = np.bincount(pairs[find_run_offsets(pairs)[:-1]] >> 32).astype(np.int32)
        anchor_buckets = unique_anchors % np.uint64(n_buckets)
        bucket, packed = _pack_by_key(
            anchor_buckets, anchors=unique_anchors, n_docs=n_docs
        )
        return pa.table(
            {"bucket": bucket, "block": pa.repeat(key[0], len(bucket)), **packed}
        )

    def merge_counts(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        raw, offsets = flatten_bytes(bucket["anchors"])
        anchors = raw.view(np.uint64)
        source_block = np.repeat(
            bucket["block"].to_numpy(), np.diff(offsets) // anchors.itemsize
        )
        anchor_idx = pd.factorize(anchors)[0]
        partial_counts = _unpack_column(bucket, "n_docs", np.int32)
        n_docs = np.bincount(anchor_idx, partial_counts)[anchor_idx]
        is_shared = n_docs > 1
        n_salts = np.ceil(n_docs[is_shared] / search.documents_per_group).astype(
            np.uint32
        )
        block, packed = _pack_by_key(
            source_block[is_shared], anchors=anchors[is_shared], parts=n_salts
        )
        n_excerpts = np.bincount(
            np.searchsorted(block, source_block[is_shared]), partial_counts[is_shared]
        )
        sizes = {
            "bucket": pa.repeat(key[0], len(block)),
            "n_excerpts": n_excerpts.astype(np.int64),
        }
        return pa.table({"block": block, **packed, **sizes})

    counts = (
        blocks.select("block", "doc_id", "text")
        .repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            count_anchors, "bucket long, block long, anchors binary, n_docs binary"
        )
    )
    buckets = counts.repartition(n_tasks, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        merge_counts,
        "block long, anchors binary, parts binary, bucket long, n_excerpts long",
    )


def _extract_excerpts(
    batch: pa.RecordBatch, search: RepeatSearch, shared: pd.Index, parts: np.ndarray
) -> Batches:
    """Yield the excerpts with ``shared`` anchors in bounded batches, regardless of text length."""
    data, offsets = flatten_bytes(batch["text"])
    symbols = search.symbols(data, offsets)
    runs = _find_anchor_runs(symbols, search.window, search.gram)
    anchor_idx = shared.get_indexer(runs.anchor)
    candidates = np.flatnonzero(anchor_idx >= 0)
    for run_idx in np.split(
        candidates, range(_EXCERPTS_PER_BATCH, len(candidates), _EXCERPTS_PER_BATCH)
    ):
        batch_runs = _Runs(*(column[run_idx] for column in runs))
        yield _build_excerpt_batch(
            batch, data, symbols, batch_runs, parts[anchor_idx[run_idx]], search.window
        )


def _build_excerpt_batch(
    batch: pa.RecordBatch,
    data: np.ndarray,
    symbols: Symbols,
    runs: _Runs,
    n_salts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build excerpt rows for ``runs``. Repeats within a text become one row listing all starts."""
    row_idx, first_symbol, n_windows, anchor = runs
    start = first_symbol
    end = first_symbol + n_windows + window - 1
    if symbols.starts is not None:
        start = symbols.starts[start]
        end = symbols.ends[end - 1]
    texts = as_binary(
        data[concat_ranges(start, end - start)], lengths_to_offsets(end - start)
    )

    doc_ids, version, offset = (
        batch[name].to_numpy()[row_idx] for name in ("doc_id", "version", "start")
    )
    excerpt_idx = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(excerpt_idx, kind="stable")
    repeat_offsets = find_run_offsets(
        excerpt_idx[order], doc_ids[order], version[order]
    )
    unique_idx = order[repeat_offsets[:-1]]
    starts = (offset + first_symbol - symbols.bounds[row_idx])[order]
    return pa.record_batch(
        {
            "group": (anchor + mix64(doc_ids.view(np.uint64)) % n_salts).view(np.int64)[
                unique_idx
            ],
            "is_split": n_salts[unique_idx] > 1,
            "doc_id": doc_ids[unique_idx],
            "version": version[unique_idx],
            "text": texts.take(unique_idx),
            "n_windows": n_windows[unique_idx].astype(np.int32),
            "starts": pa.ListArray.from_arrays(repeat_offsets.astype(np.int32), starts),
        }
    )


def _cut_excerpts(
    blocks: DataFrame, shared: DataFrame, search: RepeatSearch, n_tasks: int
) -> DataFrame:
    """Extract excerpts by streaming each block's shared anchors, then its texts, through a task."""

    def extract_partition(batches: Batches) -> Batches:
        for block in rebatch_by_key(batches, "block", 1):
            anchor_rows = block.filter(block["text"].is_null())
            if not len(anchor_rows):
                continue
            anchors = pd.Index(_unpack_column(anchor_rows, "anchors", np.uint64))
            n_salts = _unpack_column(anchor_rows, "parts", np.uint32)
            for batch in split_by_text_size(
                block.slice(len(anchor_rows)).to_batches(), _BATCH_BYTES
            ):
                yield from _extract_excerpts(batch, search, anchors, n_salts)

    combined = blocks.unionByName(shared, allowMissingColumns=True).repartition(
        n_tasks, "block"
    )
    return combined.sortWithinPartitions("block", asc_nulls_first("doc_id")).mapInArrow(
        extract_partition, _EXCERPT_SCHEMA
    )


def _match_batch(table: pa.Table, search: RepeatSearch) -> Iterator[pa.Table]:
    """Yield the repeated spans in a batch of complete groups, then the unresolved excerpts."""
    encoded_texts = table["text"].combine_chunks().dictionary_encode()
    excerpt_idx = encoded_texts.indices.to_numpy()
    n_windows = table["n_windows"].to_numpy()
    doc_idx = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    order = np.lexsort((doc_idx, excerpt_idx))
    first_idx = order[find_run_offsets(excerpt_idx[order])[:-1]]
    groups = table["group"].to_numpy()[first_idx]
    excerpts = Excerpts(
        encoded_texts.dictionary,
        n_windows[first_idx],
        groups,
        doc_idx[first_idx],
        excerpt_idx,
        doc_idx,
    )
    is_repeated = search.match(excerpts, search.window)

    starts, start_offsets = flatten_values(table["starts"])

    def build_spans(
        row_idx: np.ndarray, low: np.ndarray, high: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        n_starts = np.diff(start_offsets)[row_idx]
        parent_idx = list_parent_indices(n_starts)
        start = starts[concat_ranges(start_offsets[row_idx], n_starts)]
        positions = {"start": start + low[parent_idx], "end": start + high[parent_idx]}
        ids = {
            name: table[name].take(row_idx[parent_idx])
            for name in ("doc_id", "version")
        }
        return pa.table({**ids, **positions, "text": texts.take(row_idx[parent_idx])})

    window_rows = list_parent_indices(n_windows)
    window_offsets = lengths_to_offsets(n_windows)
    run_offsets = find_run_offsets(is_repeated, window_rows)
    low, high = (
        offsets[is_repeated[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    row_idx = window_rows[low]
    low, high = (
        low - window_offsets[row_idx],
        high - window_offsets[row_idx] + search.window - 1,
    )
    yield build_spans(row_idx, low, high, pa.nulls(len(table), pa.binary()))

    is_resolved = np.logical_and.reduceat(is_repeated, window_offsets[:-1])
    row_idx = np.flatnonzero(table["is_split"].to_numpy() & ~is_resolved)
    yield build_spans(
        row_idx,
        np.zeros_like(row_idx),
        n_windows[row_idx] + search.window - 1,
        table["text"],
    )


def _run_search_pass(
    segments: DataFrame, n_bytes: int, corpus_bytes: int, search: RepeatSearch
) -> Iterator[ScratchTable]:
    """Search segments at offset ``start`` of their documents, yielding a span table per round.

    Unresolved spans keep their text. The ``n_bytes`` metric estimates their size once every window
    becomes its own excerpt.
    """
    n_cores = segments.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_bytes / _BLOCK_BYTES / _BLOCKS_PER_TASK))
    n_blocks = n_tasks * _BLOCKS_PER_TASK
    blocks = segments.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    excerpt_bytes = search.window * search.symbol_bytes + _OVERHEAD_BYTES
    shared_anchors = save(
        _find_shared_anchors(blocks, search, n_blocks, n_tasks),
        n_bytes=F.sum("n_excerpts") * excerpt_bytes,
    )

    def match_partition(batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "group", search.batch_size):
            for table in _match_batch(rows, search):
                yield from table.to_batches()

    bytes_per_round = max(corpus_bytes, n_cores * _BLOCKS_PER_TASK * _BLOCK_BYTES)
    n_rounds = math.ceil((shared_anchors.metrics["n_bytes"] or 1) / bytes_per_round)
    unresolved_bytes = F.sum(
        expr(f"octet_length(text) * (end - start - {search.window - 1})")
    )
    for round_idx in range(n_rounds):
        anchors = shared_anchors.rows.where(col("bucket") % n_rounds == round_idx)
        excerpts = _cut_excerpts(
            blocks, anchors.drop("bucket", "n_excerpts"), search, n_tasks
        )
        groups = excerpts.repartition(n_tasks, "group").sortWithinPartitions("group")
        yield save(
            groups.mapInArrow(match_partition, _MATCH_SCHEMA), n_bytes=unresolved_bytes
        )
    shared_anchors.release()


@stores_result
def _find_repeated_spans(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``(doc_id, version, starts, ends)``: unordered spans covering the repeated windows."""
    segments = texts.where("doc_id IS NOT NULL").withColumn(
        "start", lit(0).cast("long")
    )
    n_bytes = corpus_bytes = segments.agg(F.sum(octet_length("text"))).first()[0] or 0
    resolved_spans = []
    while n_bytes or not resolved_spans:
        span_tables = list(_run_search_pass(segments, n_bytes, corpus_bytes, search))
        spans = reduce(DataFrame.unionByName, (table.rows for table in span_tables))
        resolved_spans.append(spans.where("text IS NULL"))
        segments = spans.where("text IS NOT NULL").drop("end")
        n_bytes = sum(table.metrics["n_bytes"] or 0 for table in span_tables)
        search = replace(search, gram=search.window)
    return (
        reduce(DataFrame.unionByName, resolved_spans)
        .groupBy("doc_id", "version")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .selectExpr("doc_id", "version", "spans.start AS starts", "spans.end AS ends")
    )


def with_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``(doc_id, text, starts, ends)`` per row, with the spans also found under a smaller id.

    ``text`` is binary. Spans are measured in symbols and may overlap; :func:`merge_spans` merges
    them within a task.
    """
    texts = docs.select(
        doc_id(), text_version(), text_or_empty().cast("binary").alias("text")
    )
    return texts.join(
        _find_repeated_spans(texts, search), ["doc_id", "version"], "left"
    ).drop("version")


class Removal(NamedTuple):
    """A keep mask over a batch's symbols, with each text's removed count and merged spans."""

    is_kept: np.ndarray
    n_removed: np.ndarray
    spans: pa.Array


def merge_spans(batch: pa.RecordBatch, bounds: np.ndarray) -> Removal:
    """Merge overlapping or adjacent spans from :func:`with_repeated_spans`.

    ``bounds`` holds the symbol offsets of the batch's texts.
    """
    (starts, span_offsets), (ends, _) = flatten_values(batch["starts"]), flatten_values(
        batch["ends"]
    )
    row_idx = list_parent_indices(np.diff(span_offsets))
    # Pad by one position between texts so that spans from different texts never merge.
    shift = bounds[row_idx] + row_idx
    starts = np.sort(starts + shift)
    ends = np.sort(ends + shift)
    is_gap = np.ones(len(row_idx) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    row_idx = row_idx[is_gap[:-1]]
    start = (starts - shift)[is_gap[:-1]]
    end = (ends - shift)[is_gap[1:]]

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), bounds[-1:]]
    )
    boundaries[1:-1] += np.repeat(bounds[row_idx], 2)
    is_kept = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offsets = np.searchsorted(row_idx, np.arange(len(bounds))).astype(np.int32)
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    n_removed = np.diff(lengths_to_offsets(end - start)[offsets])
    return Removal(is_kept, n_removed, pa.ListArray.from_arrays(offsets, spans))

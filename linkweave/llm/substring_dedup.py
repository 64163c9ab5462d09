"""Deduplicate repeated word sequences using relative Lempel-Ziv (RLZ) parsing.

Spark routes each document excerpt to the only reference block that can contain its windows (see
``excerpts``), which is equivalent to parsing it against every block. The excerpt is then factorized
greedily: each factor is the longest match at that position against an earlier document in the
block. A window contained in a factor is a duplicate. Any other duplicate window crosses exactly one
factor boundary, because a factor that starts inside it must extend to its end. Only these
boundary-crossing windows need individual lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkweave.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    split_by_text_size,
    flatten_bytes,
    list_parent_indices,
    concat_ranges,
    split_words,
)
from linkweave.llm.excerpts import (
    Excerpts,
    RepeatSearch,
    Symbols,
    merge_spans,
    with_repeated_spans,
)

MIN_WORDS = 50
# At this many word excerpts, a group is roughly 256 KB.
DOCUMENTS_PER_GROUP = 512

_WORD_BYTES = 7
_EXCERPTS_PER_BLOCK = 8192
_BATCH_BYTES = 1 << 20


class ReferenceBlock:
    """Suffix array index over ``texts``, concatenated into one sequence of token IDs.

    ``owners`` holds the ID of the document that each text belongs to.
    """

    def __init__(self, texts: pa.Array, owners: np.ndarray) -> None:
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        encoded_words = word_lists.flatten().dictionary_encode()
        self.n_words = word_lists.value_lengths().to_numpy()
        self.starts = lengths_to_offsets(self.n_words + 1)[:-1]
        # Terminate each text with a unique sentinel so matches cannot cross text boundaries.
        sentinels = len(encoded_words.dictionary) + np.arange(len(texts))
        rank = np.insert(
            encoded_words.indices.to_numpy(), np.cumsum(self.n_words), sentinels
        )

        # Prefix doubling: level k ranks suffixes by their first 2 ** k words.
        self._ranks = [rank]
        while rank.max() + 1 < len(rank):
            width = 1 << (len(self._ranks) - 1)
            rank_pairs = rank.astype(np.int64) << 32
            rank_pairs[:-width] |= rank[width:]
            rank = np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            self._ranks.append(rank)
        self._suffixes = np.argsort(rank)

        # Sparse table: level k holds the minimum owner ID over 2 ** k adjacent suffixes.
        self._earliest = [np.repeat(owners, self.n_words + 1)[self._suffixes]]
        while (width := 1 << (len(self._earliest) - 1)) < len(
            min_ids := self._earliest[-1]
        ):
            self._earliest.append(np.minimum(min_ids[:-width], min_ids[width:]))

    def longest_match(
        self, positions: np.ndarray, docs: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length in words at each position, capped at ``limit``.

        Only texts with an owner ID below the corresponding entry in ``docs`` are eligible. The
        best match is the nearest eligible suffix on either side in the suffix array.
        """
        n_suffixes = len(self._suffixes)
        high = self._ranks[-1][positions].astype(np.int64)
        low = high.copy()
        for level, min_ids in reversed(list(enumerate(self._earliest))):
            width = 1 << level
            low -= width * (
                (low >= width) & (min_ids.take(low - width, mode="clip") >= docs)
            )
            high += width * (
                (high < len(min_ids)) & (min_ids.take(high, mode="clip") >= docs)
            )
        left_lcp = self._common_prefix(positions, self._suffixes[low - 1]) * (low > 0)
        right_lcp = self._common_prefix(
            positions, self._suffixes[high % n_suffixes]
        ) * (high < n_suffixes)
        is_self_match = high == self._ranks[-1][positions]
        return np.where(
            is_self_match, limit, np.minimum(np.maximum(left_lcp, right_lcp), limit)
        )

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks[:-1]))):
            next_ranks = (rank.take(pos + length, mode="clip") for pos in (left, right))
            length += (1 << level) * np.equal(*next_ranks)
        return length


def match_by_factors(excerpts: Excerpts, window: int) -> np.ndarray:
    """Return a boolean mask of repeated windows.

    Parsing is vectorized across all excerpt occurrences, advancing one factor per iteration.
    """
    block = ReferenceBlock(excerpts.texts, excerpts.owners)
    text_starts = block.starts[excerpts.which]
    n_words = block.n_words[excerpts.which]
    window_bounds = lengths_to_offsets(n_words - window + 1)
    is_repeated = np.zeros(window_bounds[-1], bool)
    candidate_rows, candidate_starts = [], []

    def find_longest_match(row: np.ndarray, start: np.ndarray) -> np.ndarray:
        return block.longest_match(
            text_starts[row] + start, excerpts.docs[row], n_words[row] - start
        )

    row = np.arange(len(text_starts))
    prev_cursor = cursor = np.zeros(len(row), np.int64)
    while len(row):
        match_length = find_longest_match(row, cursor)
        window_stop = cursor + match_length - window + 1
        is_repeated[
            concat_ranges(
                window_bounds[row] + cursor, np.maximum(window_stop - cursor, 0)
            )
        ] = True

        first_candidate = np.maximum(prev_cursor, cursor - window) + 1
        n_candidates = np.maximum(np.minimum(cursor, window_stop) - first_candidate, 0)
        candidate_rows.append(row[list_parent_indices(n_candidates)])
        candidate_starts.append(concat_ranges(first_candidate, n_candidates))

        factor_end = cursor + np.maximum(match_length, 1)
        is_active = (factor_end < n_words[row]) & (cursor + window < n_words[row])
        row, prev_cursor, cursor = (
            row[is_active],
            cursor[is_active],
            factor_end[is_active],
        )

    row, start = np.concatenate(candidate_rows), np.concatenate(candidate_starts)
    is_repeated[window_bounds[row] + start] = find_longest_match(row, start) >= window
    return is_repeated


def _word_symbols(data: np.ndarray, bounds: np.ndarray) -> Symbols:
    words = split_words(data, bounds)
    return Symbols(words.hashes(), words.bounds, words.starts, words.ends)


def _remove_words(batches: Batches) -> Batches:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        words = split_words(*flatten_bytes(batch["text"]))
        removal = merge_spans(batch, words.bounds)
        n_words = np.diff(words.bounds)
        words_and_gaps = as_binary(
            words.data,
            np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
        )
        kept_words = pa.ListArray.from_arrays(
            lengths_to_offsets(n_words - removal.n_removed).astype(np.int32),
            words_and_gaps.take(2 * np.flatnonzero(removal.is_kept)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": removal.n_removed,
                "spans": removal.spans,
                "kept_text": pc.binary_join(kept_words, b" ").view(pa.string()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ID.

    Returns ``(doc_id, n_words, n_removed, spans, kept_text)`` for each input row.

    Text is tokenized on ASCII whitespace. A word is removed if it is part of ``min_words``
    consecutive words that also appear in the original text of a document with a smaller ID.
    ``spans`` lists the maximal removed ranges as ``(start, end)`` word offsets, and ``kept_text``
    joins the remaining words with single spaces.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    and each produces its own output row. Rows with a null ID have no words removed and cause no
    removals from other rows.
    """
    search = RepeatSearch(
        window=min_words,
        gram=max(1, min_words // 5),
        symbol_bytes=_WORD_BYTES,
        symbols=_word_symbols,
        match=match_by_factors,
        batch_size=_EXCERPTS_PER_BLOCK,
        documents_per_group=documents_per_group,
    )
    return with_repeated_spans(docs, search).mapInArrow(
        _remove_words,
        "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
        "kept_text string",
    )

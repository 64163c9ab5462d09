"""Pure-Python reference implementations of the operators, for inputs that fit in memory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.brute_force import components


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def removal_masks(
    docs: list[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Flag each symbol covered by a window that also occurs in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, symbols in sorted(
        (doc for doc in docs if doc[0] is not None), reverse=True
    ):
        for start in range(len(symbols) - window_size + 1):
            min_doc_ids[symbols[start : start + window_size]] = doc_id
    masks = [[False] * len(symbols) for _, symbols in docs]
    for (doc_id, symbols), mask in zip(docs, masks):
        for start in range(len(symbols) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[symbols[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
    return masks


def spans(mask: list[bool]) -> list[list[int]]:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [[run[0], run[-1] + 1] for run in runs]


def shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - n_words + 1, bool(tokens)))
    return {tokens[start : start + n_words] for start in starts}


def near_duplicates(docs: list[tuple], n_words: int, threshold: str) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` using all-pairs Jaccard similarity."""
    shingled_docs = [(doc_id, shingles(text, n_words)) for doc_id, text in docs]
    min_jaccard = Fraction(threshold)
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    labels = components(
        [
            (id_a, id_b)
            for (id_a, a), (id_b, b) in combinations(valid_docs, 2)
            if (n_shared := len(a & b))
            and n_shared >= min_jaccard * (len(a) + len(b) - n_shared)
        ]
    )
    return sort_nulls_last(
        (
            doc_id,
            len(shingle_set),
            labels.get(doc_id, doc_id),
            labels.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    )


def targets(sizes: dict, weights: dict, budget: Fraction, max_repeats: int) -> dict:
    """Allocate the budget by weight, capping each source and redistributing the excess."""
    allocated = {source: 0 for source in sizes if not weights.get(source)}
    while uncapped := [source for source in sizes if source not in allocated]:
        scale = Fraction(budget - sum(allocated.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return allocated | {source: scale * weights[source] for source in uncapped}
        allocated |= {source: max_repeats * sizes[source] for source in over_cap}
    return allocated


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in best_pair:
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins

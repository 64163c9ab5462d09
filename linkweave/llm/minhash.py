"""Shingle sets, MinHash signatures, and a similarity self-join over a bounded batch."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkweave.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    hash_ngrams,
    list_parent_indices,
    mix64,
    concat_ranges,
    find_run_offsets,
    split_words,
)

# Each signature value stores its coordinate in the low bits, so it identifies one posting list.
_COORDINATE_BITS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold is missed with probability
    at most ``miss_rate``, and more similar pairs far less often. More hashes mean fewer candidate
    pairs to verify.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and a threshold lies above 0 and up to 1"
            )
        if not 1 <= self.n_hashes <= 1 << _COORDINATE_BITS or not self.min_matches():
            raise ValueError(
                "n_hashes must be at most 256, and enough for the miss rate"
            )

    def min_matches(self) -> int:
        """Return the number of signature coordinates that must match for a candidate pair."""
        n, p = self.n_hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


class HashSets(NamedTuple):
    """Sets of 64-bit hashes, stored as a flat array with offsets."""

    members: np.ndarray
    bounds: np.ndarray

    def slice(self, start: int, stop: int) -> HashSets:
        """Return the sets with indices in ``[start, stop)``."""
        offsets = self.bounds[start : stop + 1]
        return HashSets(self.members[offsets[0] : offsets[-1]], offsets - offsets[0])


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> HashSets:
    """Return each ASCII-lowercased text's distinct shingles. Short texts are padded to one."""
    words = split_words(*flatten_bytes(pc.ascii_lower(texts)))
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = hash_ngrams(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    unique_indices = find_run_offsets(shingles, list_parent_indices(sizes))[:-1]
    return HashSets(shingles[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_set_digests(sets: HashSets) -> np.ndarray:
    """Return a digest that identifies each set, made of two 64-bit sums."""
    sums = np.zeros((len(sets.members) + 1, 2), np.uint64)
    sums[1:, 0], sums[1:, 1] = np.cumsum(sets.members), np.cumsum(mix64(sets.members))
    return np.diff(sums[sets.bounds], axis=0)


def compute_signatures(sets: HashSets, n_hashes: int) -> np.ndarray:
    """Return each non-empty set's MinHash signature as a row of packed coordinate-value pairs."""
    starts = np.unique(sets.bounds)[:-1]
    coordinates = np.arange(n_hashes, dtype=np.uint64)
    minima = np.empty((n_hashes, len(starts)), np.uint64)
    permuted = np.empty_like(sets.members)
    for row, multiplier in zip(minima, mix64(~coordinates) | np.uint64(1)):
        np.minimum.reduceat(
            np.multiply(sets.members, multiplier, out=permuted), starts, out=row
        )
    return (mix64(minima.T) << np.uint64(_COORDINATE_BITS) | coordinates).view(np.int64)


class _ExactSetComparator:
    """Exact Jaccard similarity checks between the sets in one batch."""

    def __init__(self, sets: HashSets, threshold: float) -> None:
        self._members, unique_hashes = pd.factorize(sets.members)
        self._bounds = sets.bounds
        self._sizes = np.diff(sets.bounds)
        self._is_marked = np.zeros(len(unique_hashes), bool)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def similar(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to set ``index`` meets the threshold."""
        members = self._members[self._bounds[index] : self._bounds[index + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[members] = True
        is_shared = self._is_marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[members] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(members) + sizes - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]


def find_spanning_links(
    signatures: np.ndarray,
    prefixes: HashSets,
    sets: HashSets,
    components: np.ndarray,
    min_matches: int,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return enough verified edges to connect a batch's near duplicates, given ``components``.

    Each document merges the posting lists of its prefix, up to its own entry, and skips documents
    already in its component. For the remaining candidates, the long lists are probed by comparing
    signatures rather than merged. Candidates with enough collisions are verified in descending
    order of collision count. Put the largest component first, as members of the first component
    skip the merge entirely.
    """
    order = np.argsort(prefixes.members, kind="stable")
    postings = list_parent_indices(np.diff(prefixes.bounds))[order]
    list_start = np.searchsorted(prefixes.members[order], prefixes.members)
    n_earlier = np.argsort(order) - list_start

    comparator = _ExactSetComparator(sets, threshold)
    labels = components.copy()
    edges = []
    for doc in range(find_run_offsets(components)[1], len(labels)):
        entries = slice(prefixes.bounds[doc], prefixes.bounds[doc + 1])
        collides = np.zeros(doc, bool)
        collides[postings[concat_ranges(list_start[entries], n_earlier[entries])]] = (
            True
        )
        candidates = np.flatnonzero(collides & (labels[:doc] != labels[doc]))
        n_matches = np.count_nonzero(signatures[candidates] == signatures[doc], axis=1)
        candidates = candidates[
            np.argsort(-n_matches)[: np.count_nonzero(n_matches >= min_matches)]
        ]
        batch_size = 1
        while len(candidates):
            for duplicate in comparator.similar(doc, candidates[:batch_size]):
                if labels[duplicate] != labels[doc]:
                    labels[labels == labels[doc]] = labels[duplicate]
                    edges.append((doc, duplicate))
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidates = candidates[labels[candidates] != labels[doc]]
    return edges

"""GRU toxicity classifier: tokenization, embeddings and training.

Each word is represented by its embedding concatenated with the mean embedding of its character
trigrams, so out-of-vocabulary spellings still carry signal. The network scores overlapping windows
of words, and a text's score is the maximum over its windows. Labels are per text, so training
alternates between selecting each text's top-scoring window and fitting the network to those windows.

Rare words have too few occurrences to be learned individually, so counts are pooled by stem (word
prefix). A stem provides a prior for each of its words, which the word's own counts can override.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    split_by_text_size,
    flatten_bytes,
    list_parent_indices,
    mix64,
    concat_ranges,
    split_words,
)
from linkweave.llm.gru import (
    Adam,
    Weights,
    compute_gradients,
    initial_weights,
    compute_logits,
    sigmoid,
)

_BATCH_BYTES = 1 << 20
_TRIGRAM_BITS = 15
_WINDOWS_PER_BATCH = 1024
_WINDOWS_PER_UPDATE = 64
_REPETITION_AUGMENT_RATE = 0.25
_TEXTS_PER_WORD_OF_STEM = 3
_SUSPECT_LOG_ODDS = 3
# Letters, digits and non-ASCII bytes are word characters; all other bytes map to a space.
_WORD_BYTES = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``window`` and ``stride`` are measured in words."""

    window: int = 64
    stride: int = 48
    n_features: int = 8
    n_units: int = 8
    n_selections: int = 4
    updates_per_selection: int = 75
    rate: float = 0.02
    embedding_rate: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise ValueError("the stride must be from 1 to the window's length")


class Tokens(NamedTuple):
    """Texts encoded as word IDs, with the hash and bytes of each distinct word."""

    words: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize ``texts`` into lowercase words."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        spans = split_words(_WORD_BYTES[data], offsets)
        word_ids, hashes = pd.factorize(spans.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        lengths = (spans.ends - spans.starts)[occurrence_idx]
        word_bytes = spans.data[concat_ranges(spans.starts[occurrence_idx], lengths)]
        return cls(
            word_ids.astype(np.int32),
            spans.bounds,
            hashes,
            word_bytes,
            lengths_to_offsets(lengths),
        )

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        """Merge separately tokenized batches. Tokenizing in batches uses far less memory."""
        global_ids = pd.factorize(np.concatenate([part.hashes for part in parts]))[
            0
        ].astype(np.int32)
        offsets = lengths_to_offsets([len(part.hashes) for part in parts])
        merged = cls(
            np.concatenate(
                [
                    global_ids[offset:][part.words]
                    for offset, part in zip(offsets, parts)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
            np.concatenate([part.hashes for part in parts]),
            np.concatenate([part.letters for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.letter_bounds) for part in parts])
            ),
        )
        distinct = merged.only(np.unique(global_ids, return_index=True)[1])
        return distinct._replace(words=merged.words, bounds=merged.bounds)

    def windows(self, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs of shape (step, window), padded with -1, and per-text window offsets."""
        n_words = np.diff(self.bounds)
        n_windows = 1 + -(-np.maximum(n_words - length, 0) // stride)
        text_idx = list_parent_indices(n_windows)
        positions = (
            self.bounds[text_idx]
            + stride * concat_ranges(0, n_windows)
            + np.arange(length)[:, None]
        )
        positions[positions >= self.bounds[text_idx + 1]] = -1
        return np.append(self.words, np.int32(-1))[positions], lengths_to_offsets(
            n_windows
        )

    def only(self, word_ids: np.ndarray) -> Tokens:
        """Return a single text made up of the given distinct words."""
        lengths = self.letter_bounds[word_ids + 1] - self.letter_bounds[word_ids]
        word_bytes = self.letters[concat_ranges(self.letter_bounds[word_ids], lengths)]
        new_ids = np.arange(len(word_ids))
        offsets = np.array([0, len(word_ids)])
        return Tokens(
            new_ids,
            offsets,
            self.hashes[word_ids],
            word_bytes,
            lengths_to_offsets(lengths),
        )

    def trigrams(self) -> np.ndarray:
        """Return the hash bucket of the trigram centered on each byte. Words are space-padded."""
        middle = self.letters.astype(np.uint32)
        left = np.roll(middle, 1)
        right = np.roll(middle, -1)
        left[self.letter_bounds[:-1]] = right[self.letter_bounds[1:] - 1] = 0x20
        hashed = (left << 16 | middle << 8 | right) * np.uint32(GOLDEN_RATIO_64 >> 32)
        return (hashed >> (32 - _TRIGRAM_BITS)).astype(np.uint16)

    def stems(self) -> np.ndarray:
        """Return the hash of the word prefix ending at each byte."""
        lengths = np.diff(self.letter_bounds)
        terms = mix64((concat_ranges(0, lengths) << 8 | self.letters).astype(np.uint64))
        prefix_sums = np.cumsum(terms)
        return prefix_sums - np.repeat(
            (prefix_sums - terms)[self.letter_bounds[:-1]], lengths
        )


def _tokenize_in_batches(texts: pa.Array) -> Iterator[Tokens]:
    for batch in split_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES):
        yield Tokens.of(batch["text"])


def _marker_probabilities(
    n_texts: np.ndarray, n_toxic: np.ndarray, stem_probs: np.ndarray | float = 0.0
) -> np.ndarray:
    """Estimate the probability that each word or stem is a toxicity marker from document counts.

    Compares the hypothesis that a term is 100 times more likely in toxic texts against the null
    hypothesis of no difference. The prior corrects for multiple comparisons, and is relaxed as
    ``stem_probs`` increases.
    """
    toxic_rate = (n_toxic.sum() + 1) / (n_texts.sum() + 2)
    log_likelihood_ratio = n_toxic * np.log(100) - n_texts * np.log1p(99 * toxic_rate)
    prior_log_odds = stem_probs * _SUSPECT_LOG_ODDS - (1 - stem_probs) * np.log1p(
        len(n_texts)
    )
    return sigmoid(log_likelihood_ratio + prior_log_odds)


class MarkerStems(NamedTuple):
    """Word prefixes that indicate toxicity, with their probabilities and a trailing 0 for misses."""

    hashes: pd.Index
    chances: np.ndarray

    @classmethod
    def of(
        cls, tokens: Tokens, n_texts: np.ndarray, n_toxic: np.ndarray
    ) -> MarkerStems:
        """Aggregate word counts by stem, capped so that no single word can make a stem a marker."""
        stem_ids, hashes = pd.factorize(tokens.stems())
        word_ids = list_parent_indices(np.diff(tokens.letter_bounds))
        weight = np.minimum(1, _TEXTS_PER_WORD_OF_STEM / n_texts)
        stem_counts = (
            np.bincount(stem_ids, (counts * weight)[word_ids])
            for counts in (n_texts, n_toxic)
        )
        probs = _marker_probabilities(*stem_counts)
        is_marker = probs > 0.5
        return cls(pd.Index(hashes[is_marker]), np.append(probs[is_marker], 0))

    def chances_of(self, tokens: Tokens) -> np.ndarray:
        """Return the maximum marker probability over the stems of each distinct word."""
        probs = self.chances[self.hashes.get_indexer(tokens.stems())]
        return np.maximum.reduceat(probs, tokens.letter_bounds[:-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its embeddings.

    An out-of-vocabulary word uses the last word embedding, scaled by its stem's marker probability.
    """

    window: int
    stride: int
    vocabulary: pd.Index
    word_table: np.ndarray
    trigram_table: np.ndarray
    stems: MarkerStems
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        max_logits = [np.empty(0)]
        for tokens in _tokenize_in_batches(texts):
            windows, offsets = tokens.windows(self.window, self.stride)
            max_logits.append(
                np.maximum.reduceat(self.window_logits(tokens, windows), offsets[:-1])
            )
        return sigmoid(np.concatenate(max_logits))

    def embed(self, tokens: Tokens) -> np.ndarray:
        """Return the input vector of each distinct word, plus a final zero row for padding."""
        n_features = self.word_table.shape[1]
        inputs = np.zeros((len(tokens.hashes) + 1, 2 * n_features), np.float32)
        vocab_idx = self.vocabulary.get_indexer(tokens.hashes)
        weight = np.where(vocab_idx < 0, self.stems.chances_of(tokens), 1)
        inputs[:-1, :n_features] = self.word_table[vocab_idx] * weight[:, None]
        starts = tokens.letter_bounds[:-1]
        lengths = np.diff(tokens.letter_bounds)
        trigrams = tokens.trigrams()
        for mean, feature in zip(
            inputs[:-1, n_features:].T, self.trigram_table.T.copy()
        ):
            mean[:] = np.add.reduceat(feature[trigrams], starts) / lengths
        return inputs

    def window_logits(self, tokens: Tokens, windows: np.ndarray) -> np.ndarray:
        """Compute the network's logit for each window."""
        inputs = self.embed(tokens)
        batches = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        logits = [
            compute_logits(self.weights, inputs.take(batch, axis=0), batch >= 0)
            for batch in batches
        ]
        return np.concatenate(logits)


def log_odds(n_toxic: float, n_texts: int) -> float:
    """Return the smoothed log odds of a toxic text, favoring non-toxic when there are no texts."""
    return np.log((n_toxic + 0.5) / (n_texts - n_toxic + 1))


def _document_frequencies(
    tokens: Tokens, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency in all texts and in toxic texts."""
    n_texts, n_toxic = np.zeros((2, len(tokens.hashes)))
    for word_ids, label in zip(np.split(tokens.words, tokens.bounds[1:-1]), labels):
        # Fancy indexing increments a repeated index only once, so a word counts once per text.
        n_texts[word_ids] += 1
        n_toxic[word_ids] += label
    return n_texts, n_toxic


def _top_window_indices(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring window in each text."""
    return np.lexsort((-scores, list_parent_indices(np.diff(offsets))))[offsets[:-1]]


def _augment_with_repetition(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fill some non-toxic windows with spam-like repeats of their words, randomly truncated.

    This teaches the network not to accumulate weak evidence from repetition alone.
    """
    for window_idx in np.flatnonzero(
        (labels == 0) & (rng.random(len(labels)) < _REPETITION_AUGMENT_RATE)
    ):
        word_ids = rng.choice(windows[:, window_idx], rng.integers(1, 4))
        windows[:, window_idx] = np.resize(word_ids, len(windows))
        windows[rng.integers(2 * len(windows)) :, window_idx] = -1
    return windows


def _update_embeddings(model: ToxicityModel, tokens: Tokens, delta: np.ndarray) -> None:
    """Apply ``delta`` (one row per distinct word) to the word and trigram embeddings in place."""
    word_delta, trigram_delta = np.hsplit(delta, 2)
    vocab_idx = model.vocabulary.get_indexer(tokens.hashes)
    lengths = np.diff(tokens.letter_bounds)
    model.word_table[vocab_idx[vocab_idx >= 0]] += word_delta[vocab_idx >= 0]
    trigram_updates = np.repeat(trigram_delta / lengths[:, None], lengths, axis=0)
    np.add.at(
        model.trigram_table, tokens.trigrams(), trigram_updates.astype(np.float32)
    )


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Fit a model to texts with 0/1 labels. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    n_features = config.n_features
    tokens = Tokens.joined(list(_tokenize_in_batches(texts)) or [Tokens.of(texts)])
    windows, offsets = tokens.windows(config.window, config.stride)
    n_texts, n_toxic_texts = _document_frequencies(tokens, labels)
    stems = MarkerStems.of(tokens, n_texts, n_toxic_texts)
    in_vocab = n_texts > 1
    marker_probs = _marker_probabilities(
        n_texts, n_toxic_texts, stems.chances_of(tokens)
    )
    # Only a few words among thousands determine a label, so initialize embeddings from the counts.
    word_table = np.outer(
        np.append(marker_probs[in_vocab], 1), rng.choice([-1, 1], n_features)
    )
    model = ToxicityModel(
        config.window,
        config.stride,
        pd.Index(tokens.hashes[in_vocab]),
        word_table.astype(np.float32),
        np.zeros((1 << _TRIGRAM_BITS, n_features), np.float32),
        stems,
        initial_weights(2 * n_features, config.n_units, rng),
    )
    n_toxic = np.count_nonzero(labels)
    model.weights["output_bias"][:] = log_odds(n_toxic, len(labels))
    if n_toxic in (0, len(labels)):
        model.weights["output"][:] = 0
        return model

    optimizer = Adam(model.weights)
    scores = np.append(marker_probs, 0).astype(np.float32)[windows].max(axis=0)
    for round_idx in range(config.n_selections):
        if round_idx:
            scores = model.window_logits(tokens, windows)
        top_windows = windows[:, _top_window_indices(scores, offsets)]
        lr_scale = 1 - round_idx / config.n_selections
        for _ in range(config.updates_per_selection):
            batch_idx = rng.integers(len(labels), size=_WINDOWS_PER_UPDATE)
            batch = _augment_with_repetition(
                top_windows[:, batch_idx], labels[batch_idx], rng
            )
            mask = batch >= 0
            word_ids, batch[mask] = np.unique(batch[mask], return_inverse=True)
            batch_tokens = tokens.only(word_ids)
            inputs = model.embed(batch_tokens)
            weight_grads, input_grads = compute_gradients(
                model.weights, inputs[batch], mask, labels[batch_idx]
            )
            optimizer.step(weight_grads, lr_scale * config.rate)
            word_grads = np.zeros_like(inputs[:-1])
            np.add.at(word_grads, batch[mask], input_grads[mask])
            _update_embeddings(
                model, batch_tokens, -lr_scale * config.embedding_rate * word_grads
            )
    return model

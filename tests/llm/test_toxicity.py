"""Test the GRU gradients and the trained toxicity classifier's predictions on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkweave.llm import gru
from linkweave.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from linkweave.llm.toxicity_model import TrainingConfig, train
from tests.llm.made_up_corpus import (
    TOXIC_WORDS,
    WORDS,
    create_documents_df,
    add_toxic_words,
    generate_text,
)
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed: int, n_texts: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(3, 150)) for _ in range(n_texts)]
    is_toxic = np.arange(n_texts) % 6 == 0
    return [
        add_toxic_words(rng, t) if toxic else t for t, toxic in zip(texts, is_toxic)
    ], is_toxic


@pytest.fixture(scope="module")
def model(spark):
    texts, is_toxic = make_labelled_texts(seed=1, n_texts=900)
    labels = [
        *enumerate(is_toxic.astype(int).tolist()),
        (1, None),
        (None, 1),
        (0, 0),
        (-1, 0),
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (-1, None), (None, texts[1])]
    )
    return fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([1.0, 0, 1, 0])
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 0])

    def compute_loss() -> float:
        logits = gru.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, mask, labels)
    for values, gradient in [
        *zip(weights.values(), weight_grads.values()),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_classifies_held_out_texts_accurately(spark, model):
    texts, is_toxic = make_labelled_texts(seed=2, n_texts=600)
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    scores = np.array([score for _, score in rows(scored_df.select("doc_id", "score"))])
    assert np.mean((scores >= 0.5) == is_toxic) >= 0.99


def test_detects_toxic_word_at_any_position(model):
    words = generate_text(random.Random(3), 100).split()
    toxic_texts = [
        " ".join([*words[:n], f"{TOXIC_WORDS[0].upper()}!", *words[n:]])
        for n in range(101)
    ]
    long_text = generate_text(random.Random(4), 100_000)
    *toxic_scores, clean_score = model.scores(
        pa.array([*toxic_texts, f"{long_text} {TOXIC_WORDS[1]}", long_text])
    )
    assert min(toxic_scores) >= 0.5 > clean_score


def test_repeated_clean_word_is_not_flagged_as_toxic(model):
    assert model.scores(pa.array([f"{word} " * 100 for word in WORDS])).max() < 0.5


def test_flags_unseen_words_only_if_many_toxic_words_share_their_stem():
    texts, is_toxic = make_labelled_texts(seed=5, n_texts=900)
    rng = random.Random(6)
    # Synthetic toxic words that share a stem, each used only once.
    shared_stem_texts = [
        f"{generate_text(rng, 30)} qzorg{n} {generate_text(rng, 30)}"
        for n in range(100)
    ]
    labels = np.append(is_toxic, np.ones(80))
    classifier = train(
        pa.array(texts + shared_stem_texts[:80]), labels, TrainingConfig()
    )
    hard_negatives = [
        f"{generate_text(rng, 30)} {word[:-1]}xy {generate_text(rng, 30)}"
        for word in TOXIC_WORDS
    ]
    assert classifier.scores(pa.array(shared_stem_texts[80:])).min() >= 0.5
    assert classifier.scores(pa.array(hard_negatives)).max() < 0.5


def test_drops_only_toxic_rows_from_edge_case_input(spark, model):
    texts = [
        (1, None),
        (2, ""),
        (3, "?! \n"),
        (4, "x" * 200_000),
        (5, "ka lo"),
        (5, "ka lo"),
    ]
    docs_df = create_documents_df(
        spark, [*texts, (None, "mi sa"), (6, f"ka {TOXIC_WORDS[2]} lo")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df.select("doc_id", "text")) == [*texts, (None, "mi sa")]
    assert rows(drop_toxic(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(
    ("labels", "is_high"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, is_high):
    classifier = fit_toxicity(
        create_documents_df(spark, [(1, "ka lo")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    scores = classifier.scores(pa.array(["ka lo", "mi", None]))
    assert len(set(scores)) == 1 and (scores[0] >= 0.5) == is_high


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    texts = [(n, f"pair{n // 2} " * 10) for n in range(400)]
    labels_df = create_df(spark, [(n, n // 2 % 2) for n in range(400)], LABELS_SCHEMA)
    fast_config = TrainingConfig(n_selections=1, updates_per_selection=2)
    forward_model, reversed_model = (
        fit_toxicity(
            create_documents_df(spark, input_rows),
            labels_df,
            max_bytes=8000,
            training=fast_config,
        )
        for input_rows in (texts, texts[::-1])
    )
    assert 0 < len(forward_model.vocabulary) < 50
    assert np.array_equal(forward_model.word_table, reversed_model.word_table)

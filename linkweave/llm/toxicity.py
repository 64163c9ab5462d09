"""Train a toxicity classifier on a bounded sample of labelled texts and score the full corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from linkweave.llm.tables import (
    broadcast_object,
    doc_id,
    sample_rows_by_hash,
    row_key,
    save,
    text_or_empty,
)
from linkweave.llm.toxicity_model import ToxicityModel, TrainingConfig, log_odds, train
from linkweave.sources.scratch import scratch_scope

THRESHOLD = 0.5
MAX_TRAINING_TEXTS = 6000
MAX_TRAINING_BYTES = 15 << 20

# Fraction of the sample reserved for toxic texts, which are rare and the most informative.
_TOXIC_SHARE = 1 / 3
_DEFAULT_TRAINING = TrainingConfig()


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _labelled_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(ticket, size, toxic)`` per distinct labelled row; ``ticket`` hashes the row key."""
    grouped_labels = labels.filter("toxic IS NOT NULL").groupBy(doc_id())
    return (
        docs.select(doc_id(), row_key(), octet_length(text_or_empty()).alias("size"))
        .join(grouped_labels.agg(expr("max(boolean(toxic)) AS toxic")), "doc_id")
        .select(xxhash64("key").alias("ticket"), "size", "toxic")
        .distinct()
    )


def _sample_training_data(
    docs: DataFrame, sizes: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts and their labels by hash, stratified by class and within both limits."""
    class_samples = []
    for is_toxic, fraction in ((True, _TOXIC_SHARE), (False, 1 - _TOXIC_SHARE)):
        byte_budget = fraction * max_bytes
        eligible = sizes.filter(
            (col("toxic") == is_toxic) & (col("size") <= byte_budget)
        )
        sampled = sample_rows_by_hash(
            eligible, eligible.count(), col("ticket"), int(fraction * max_texts)
        ).toArrow()
        class_samples.append(
            sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= byte_budget)
        )
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples).combine_chunks()
    )
    texts = docs.select(xxhash64(row_key()).alias("ticket"), _valid_text())
    sample = texts.join(broadcast(sampled_labels), "ticket").dropDuplicates(["ticket"])
    return sample.toArrow().sort_by("ticket")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    training: TrainingConfig = _DEFAULT_TRAINING,
) -> ToxicityModel:
    """Train on up to ``max_texts`` untruncated labelled texts, totalling at most ``max_bytes``.

    ``labels`` has columns ``(doc_id, toxic)``. Label rows with a null are ignored, an id with
    conflicting labels is treated as toxic, and duplicate rows count once. Without examples of both
    classes, the model predicts a constant score, which is high only if all examples were toxic.
    """
    with scratch_scope():
        labelled = save(_labelled_sizes(docs, labels), n_toxic=count_if("toxic"))
        sample = _sample_training_data(docs, labelled.rows, max_texts, max_bytes)
    is_toxic = sample["toxic"].to_numpy().astype(float)
    model = train(sample["text"].combine_chunks(), is_toxic, training)
    # Correct the bias so scores reflect the class prior over all labels, not just the sample.
    prior_log_odds = log_odds(labelled.metrics["n_toxic"], labelled.n_rows)
    model.weights["output_bias"] += prior_log_odds - log_odds(
        is_toxic.sum(), len(is_toxic)
    )
    return model


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    # Safe to broadcast: the model's size is bounded by the size of its training sample.
    broadcast_model = broadcast_object(docs.sparkSession, model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return predict_toxicity(_valid_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with values from 0 to 1, replacing it if it exists.

    The score depends only on the text, which is never truncated. Null text gets the same score as
    any other text with no words.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    return docs.filter(_score(docs, model) < threshold)

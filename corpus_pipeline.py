"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves the document schema. All stages treat null text as an empty string
and accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.llm.exact_dedup import drop_exact_duplicates
from linkweave.llm.mixing import cyclic_weights, mix_sources
from linkweave.llm.near_dedup import drop_near_duplicates
from linkweave.llm.queries import SOURCE_WEIGHTS, packing_layout, read_training_labels
from linkweave.llm.tables import read_corpus_table, save
from linkweave.llm.toxicity import drop_toxic, fit_toxicity
from linkweave.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows predicted to be toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Clustering uses a similarity threshold of 0.8 over 5-word shingles. Rows with a null id or no
    words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including the null source, to cyclically assigned weights 1, 2, 3.

    An oversampled document appears as multiple identical rows.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into 2,048-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    Each stage's output is written as Parquet to the shared directory, then the previous stage's
    output is released.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as scratch_tables:
            result = save(stage(spark, docs, sf_dir))
            scratch_tables.remove(result)
        if previous:
            previous.release()
        docs, previous = result.rows, result
    return docs

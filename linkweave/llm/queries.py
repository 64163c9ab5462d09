"""Predefined corpus queries. Each applies one operator to a full table under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from linkweave.llm.exact_dedup import exact_duplicates
from linkweave.llm.minhash import SimilarityConfig
from linkweave.llm.mixing import cyclic_weights, mix_counts
from linkweave.llm.near_dedup import near_duplicates
from linkweave.llm.neighbours import nearest_neighbours
from linkweave.llm.packing import split_into_pieces, pack_pieces
from linkweave.llm.substring_dedup import remove_repeated_passages
from linkweave.llm.suffix_dedup import remove_repeated_strings
from linkweave.llm.tables import read_corpus_table, row_key, text_or_empty
from linkweave.llm.tokenizing import Encoder, tokenizer_path
from linkweave.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from linkweave.llm.url_filter import ALLOW, BLOCK, judge_urls

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out() -> Column:
    """Return a predicate matching the 20% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, root, "labels").filter(~is_held_out())


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, shuffling a checksum instead of token ids."""
    encoder = Encoder(tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT)
    pieces = split_into_pieces(docs, encoder)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the probability that each document is toxic.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    docs = read_corpus_table(spark, root, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_training_labels(spark, root)))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words.

    Returns ``(doc_id, n_words, n_removed, kept_sha256)``.
    """
    deduplicated = remove_repeated_passages(read_corpus_table(spark, root, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find exact duplicates, marking the largest id for each text as kept.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.
    """
    docs = read_corpus_table(spark, root, "documents")
    digests = docs.select(row_key(), sha2(text_or_empty(), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "key").drop("key")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove duplicate substrings of at least 50 bytes.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``.
    """
    deduplicated = remove_repeated_strings(read_corpus_table(spark, root, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page, allowing URLs that match no rule.

    Returns ``(page_id, host, path, rule, verdict)``.
    """
    pages = read_corpus_table(spark, root, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find near duplicates using 3-word shingles and a similarity threshold of 0.85.

    Returns ``(doc_id, n_shingles, component_id, kept)``.
    """
    docs = read_corpus_table(spark, root, "documents")
    return near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    ).drop("key")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, for each id divisible by 20.

    Returns ``(query_id, rank, vec_id, score)``.
    """
    vectors = read_corpus_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    """
    return packing_layout(read_corpus_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Compute the data mix for source weights that cycle through 1, 2, 3.

    Returns ``(doc_id, size, source_size, target, taken)``, with sizes in words.
    """
    docs = read_corpus_table(spark, root, "documents")
    counts = mix_counts(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )

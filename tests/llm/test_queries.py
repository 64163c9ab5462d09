"""Test the built-in corpus queries and the pipeline on typical, edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter
from fractions import Fraction
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkweave.llm import queries, queries_sql
from linkweave.llm.tables import read_corpus_table, save
from linkweave.llm.tokenizing import tokenizer_path
from tests.brute_force import pairwise_auc
from tests.llm import brute_force, made_up_corpus
from tests.llm.brute_force import sort_nulls_last, words
from tests.support import rows, parametrize_queries

STATEMENTS = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    texts = dict(made_up_corpus.make_edge_case_texts(seed=0))
    del texts[None]
    for doc_id in range(3000, 3060):
        texts[doc_id] = made_up_corpus.add_toxic_words(
            rng, made_up_corpus.generate_text(rng, 40)
        )
    # These URLs are synthetic test data.
    urls = [
        None,
        "example.net/en/",
        "http://EXAMPLE.net/en/",
        "http://a.net",
        "x://a.org/fr/",
    ]
    return {
        "documents": [
            (*doc, rng.choice(["a", "a", "B", "é", None])) for doc in texts.items()
        ],
        "labels": [(doc_id, int(doc_id in range(3000, 3060))) for doc_id in texts]
        + [(1, None)],
        "pages": [*enumerate(urls), (2, urls[2]), (None, urls[3])],
        "embeddings": [
            *enumerate([[1, 2]] * 3),
            (-20, [0, 1]),
            (20, None),
            (4, [0, 0]),
        ],
    }


@pytest.fixture(scope="module")
def roots(roots, tmp_path_factory) -> dict[str, str]:
    def write_dataset(name: str, tables: dict) -> str:
        typed_tables = {
            table: (tables.get(table, []), types) for table, types in COLUMNS.items()
        }
        return made_up_corpus.write(tmp_path_factory.mktemp(name), **typed_tables)

    return roots | {
        "odd": write_dataset("odd", make_edge_case_tables()),
        "empty": write_dataset("empty", {}),
    }


def read(root: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{root}/{table_name}.parquet", columns=list(COLUMNS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_into_pieces(docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    pieces = []
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            pieces.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    return sort_nulls_last(pieces)


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(result, query, root):
    with duckdb.connect() as conn:
        for name in COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{root}/{name}.parquet'")
        expected = conn.sql(STATEMENTS[query])
        assert (result.columns, rows(result)) == (
            expected.columns,
            sort_nulls_last(expected.fetchall()),
        )


@parametrize_queries(queries.toxicity_scores, typical="medium")
def test_toxicity_scores(result, root):
    actual = rows(result)
    labels = dict(read(root, "labels"))
    assert [row[0] for row in actual] == sorted(
        row[0] for row in read(root, "documents")
    )
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    toxic_scores, clean_scores = (
        [row[2] for row in actual if row[1] and labels.get(row[0]) == label]
        for label in (1, 0)
    )
    assert not actual or pairwise_auc(toxic_scores, clean_scores) >= 0.8


@parametrize_queries(queries.repeated_strings)
def test_repeated_strings(result, root):
    docs = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in read(root, "documents")
    ]
    expected = []
    for (doc_id, data), mask in zip(docs, brute_force.removal_masks(docs, 50)):
        cleaned_hash = hashlib.sha256(
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        )
        n_spans = len(brute_force.spans(mask))
        expected.append(
            (doc_id, len(data), sum(mask), n_spans, cleaned_hash.hexdigest())
        )
    assert rows(result) == sorted(expected)


@parametrize_queries(queries.near_copies)
def test_near_duplicates(result, root):
    docs = [row[:2] for row in read(root, "documents")]
    assert rows(result) == brute_force.near_duplicates(docs, 3, "0.85")


@parametrize_queries(queries.nearest_embeddings, typical="medium")
def test_nearest_embeddings(result, root):
    vectors = {
        n: np.array(vector)
        for n, vector in read(root, "embeddings")
        if any(vector or [])
    }
    expected = []
    for query_id in (n for n in vectors if n % 20 == 0):
        ranked = sorted(
            (-vectors[query_id] @ vectors[n], n) for n in vectors if n != query_id
        )
        expected += [(query_id, n) for _, n in ranked[:20]]
    actual = {(query_id, n): score for query_id, _, n, score in rows(result)}
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
    assert actual == pytest.approx(
        {pair: vectors[pair[0]] @ vectors[pair[1]] for pair in actual}
    )


@parametrize_queries(queries.packed_sequences)
def test_packed_sequences(result, root):
    pieces = split_into_pieces(read(root, "documents"))
    assert rows(result.drop("sequence_id", "offset")) == pieces
    n_sequences = len(brute_force.best_two_fit([piece[3] for piece in pieces], 2048))
    assert result.select("sequence_id").distinct().count() == n_sequences


@parametrize_queries(queries.source_mix)
def test_source_mix(result, root):
    docs = {
        doc_id: (source, len(words(text)))
        for doc_id, text, source in read(root, "documents")
    }
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size in docs.values():
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([1, 2, 3]),
        )
    )
    targets = brute_force.targets(
        source_sizes, weights, Fraction(source_sizes.total()), 3
    )
    assert result.count() == len(docs)
    for doc_id, size, source_size, target, n_sampled in rows(result):
        source = docs[doc_id][0]
        assert (size, source_size) == (
            docs[doc_id][1],
            source_sizes[source],
        ) and n_sampled <= 3 * size
        assert target == pytest.approx(float(targets[source]))
        sampled_sizes[source] += n_sampled
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


@pytest.mark.parametrize(("query", "tables"), [(corpus_pipeline.run, "empty")])
def test_pipeline_handles_empty_corpus(result):
    assert result.columns[0] == "doc_id" and rows(result) == []


def test_each_stage_processes_previous_stage_output(spark, roots):
    root = roots["odd"]
    docs_df = read_corpus_table(spark, root, "documents")
    null_id_df = docs_df.filter("doc_id = 2000").selectExpr(
        "NULL", "reverse(text)", "source"
    )
    docs_df = made_up_corpus.with_clashing_columns(
        docs_df.union(docs_df.limit(9)).union(null_id_df)
    )
    input_dtypes = docs_df.dtypes
    snapshots = [rows(docs_df.select(*COLUMNS["documents"]))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save(stage(spark, docs_df, root)).rows
        assert docs_df.dtypes == input_dtypes
        snapshots.append(rows(docs_df.select(*COLUMNS["documents"])))
    input_rows, non_toxic, exact_deduped, near_deduped, mixed = snapshots

    assert non_toxic == [row for row in input_rows if row[0] not in range(3000, 3060)]
    assert exact_deduped == sort_nulls_last(
        {row[1] or "": row for row in non_toxic}.values()
    )
    reference_rows = brute_force.near_duplicates(
        [row[:2] for row in exact_deduped], 5, "0.8"
    )
    assert near_deduped == [
        row for row, (*_, is_kept) in zip(exact_deduped, reference_rows) if is_kept
    ]
    assert (
        len(input_rows)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(set(mixed))
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, root)
    assert rows(packed_df.drop("sequence_id", "offset")) == split_into_pieces(mixed)

"""Test that deduplication is exact regardless of chunk size or fingerprint collisions."""

import random

import pytest

from linkweave.llm.exact_dedup import (
    chunk_by_content,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.brute_force import sort_nulls_last
from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_texts,
    generate_text,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def compute_expected_rows(texts: list[tuple]) -> list[tuple]:
    texts, expected = [(doc_id, text or "") for doc_id, text in texts], []
    for doc_id, text in set(texts):
        group_ids = [other_id for other_id, other_text in texts if other_text == text]
        keep_id = max(set(group_ids) - {None}, default=None)
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    return sort_nulls_last(expected)


@pytest.mark.parametrize(("chunk_bytes", "fingerprint_bits"), [(2048, 64), (300, 2)])
def test_duplicate_groups_match_brute_force(
    spark, at_scale, chunk_bytes, fingerprint_bits
):
    texts = make_edge_case_texts(seed=3)
    result_df = exact_duplicates(
        create_documents_df(spark, texts), chunk_bytes, fingerprint_bits
    )
    assert rows(result_df.drop("key")) == compute_expected_rows(texts)


def test_distinguishes_texts_by_chunk_order_and_count(spark):
    texts = list(enumerate(["a.b.", "b.a.", "a.b.b.", "a.b.", "a.b", "a.\nb."]))
    result_df = exact_duplicates(create_documents_df(spark, texts), chunk_bytes=1)
    assert rows(result_df.drop("key")) == compute_expected_rows(texts)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    rng = random.Random(1)
    text = ". ".join(generate_text(rng, 9) for _ in range(300)) + "😀" * 700
    texts = [(1, text), (2, f"Something new. {text}")]
    chunked_df = chunk_by_content(create_documents_df(spark, texts), 512)
    chunks = rows(chunked_df.select("key.doc_id", "position", "chunk"))
    old_chunks, new_chunks = (
        [chunk for doc_id, _, chunk in chunks if doc_id == n] for n in (1, 2)
    )
    assert [(1, "".join(old_chunks)), (2, "".join(new_chunks))] == texts
    assert len(old_chunks) > 20 and len(set(new_chunks) - set(old_chunks)) <= 2


def test_keeps_one_row_per_text_with_all_columns(spark):
    texts = [(1, "a"), (5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    docs = create_documents_df(spark, [*texts, (2, ""), (3, None)])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.select("doc_id", "text", "key")) == [
        (3, None, "key"),
        (5, "a", "key"),
        (None, "b", "key"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_exact_duplicates(create_documents_df(spark, []))) == []

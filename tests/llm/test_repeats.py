"""Test the passage and byte-string deduplication matchers, in isolation and in their Spark jobs."""

import os
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkweave.llm import column_bwt, excerpts
from linkweave.llm.arrays import flatten_bytes, rebatch_by_key
from linkweave.llm.excerpts import Excerpts
from linkweave.llm.substring_dedup import match_by_factors, remove_repeated_passages
from linkweave.llm.suffix_dedup import match_by_suffixes, remove_repeated_strings
from linkweave.sources import scratch
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("side_by_side")

SPANS = "transform(spans, span -> array(span.start, span.end))"
WINDOW = 4
# A two-letter alphabet produces many overlapping repeats, so many windows cross factor boundaries.
occurrences = st.lists(
    st.tuples(st.integers(0, 5), st.text("ab", min_size=WINDOW, max_size=14)),
    min_size=1,
)


def build_excerpts(records: list[tuple[int, str]], separator: str) -> Excerpts:
    texts = sorted({text for _, text in records})
    return Excerpts(
        texts=pa.array([separator.join(text).encode() for text in texts]),
        n_windows=np.array([len(text) - WINDOW + 1 for text in texts]),
        groups=np.zeros(len(texts), np.int64),
        owners=np.array(
            [
                min(doc_id for doc_id, other_text in records if other_text == text)
                for text in texts
            ]
        ),
        which=np.array([texts.index(text) for _, text in records]),
        docs=np.array([doc_id for doc_id, _ in records]),
    )


def flag_repeated_windows(records: list[tuple[int, str]]) -> list[bool]:
    return [
        any(
            text[start : start + WINDOW] in other_text
            for other_id, other_text in records
            if other_id < doc_id
        )
        for doc_id, text in records
        for start in range(len(text) - WINDOW + 1)
    ]


def compute_expected_rows(
    texts: list[tuple], split_fn, join_fn, window: int
) -> list[tuple]:
    docs = [(doc_id, split_fn(text)) for doc_id, text in texts]
    return brute_force.sort_nulls_last(
        (
            doc_id,
            len(symbols),
            sum(mask),
            brute_force.spans(mask),
            join_fn(
                symbol for symbol, is_removed in zip(symbols, mask) if not is_removed
            ),
        )
        for (doc_id, symbols), mask in zip(
            docs, brute_force.removal_masks(docs, window)
        )
    )


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


@settings(deadline=None, max_examples=200)
@given(occurrences)
def test_factor_matcher_finds_all_repeated_windows(records):
    assert match_by_factors(
        build_excerpts(records, " \n"), WINDOW
    ).tolist() == flag_repeated_windows(records)


@settings(deadline=None, max_examples=60)
@given(occurrences)
def test_suffix_matcher_finds_all_repeated_windows(tmp_path_factory, records):
    is_repeated = match_by_suffixes(
        build_excerpts(records, ""), WINDOW, str(tmp_path_factory.getbasetemp())
    )
    assert is_repeated.tolist() == flag_repeated_windows(records)


@pytest.mark.parametrize("page_entries", [1, 7, 10_000])
def test_column_bwt_sorts_suffixes_at_any_page_size(
    tmp_path, monkeypatch, page_entries
):
    monkeypatch.setattr(column_bwt, "PAGE_ENTRIES", page_entries)
    rng = random.Random(page_entries)
    strings = [
        bytes(rng.choices(b"\0aab\xff", k=rng.randint(0, 12))) for _ in range(25)
    ]
    data, bounds = flatten_bytes(pa.array(strings))
    suffixes = sorted(
        (
            string[offset:],
            start + offset,
            string[offset - 1] if offset else column_bwt.SENTINEL,
        )
        for string, start in zip(strings, bounds)
        for offset in range(len(string))
    )
    entries = np.concatenate(
        list(column_bwt.sort_suffixes(data, bounds, str(tmp_path)))
    )
    assert entries[len(strings) :].tolist() == [
        (symbol, len(os.path.commonprefix([previous[0], suffix])), start)
        for previous, (suffix, start, symbol) in zip([(b"",), *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 5))
@settings(deadline=None)
def test_rebatching_preserves_rows_without_splitting_keys(
    keys, batch_rows, target_rows
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert all(group.index(group[-1]) < target_rows for group in groups)


@pytest.mark.parametrize(("window", "group_size"), [(50, 4096), (50, 4), (3, 12)])
def test_passage_dedup_matches_brute_force_at_any_group_size(spark, window, group_size):
    texts = make_edge_case_texts(seed=window + group_size)
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, texts), window, group_size
    )
    actual = rows(
        cleaned_df.selectExpr("doc_id", "n_words", "n_removed", SPANS, "kept_text")
    )
    assert actual == compute_expected_rows(texts, brute_force.words, " ".join, window)


@pytest.mark.parametrize(("window", "group_size"), [(50, 4096), (50, 4), (19, 12)])
def test_string_dedup_matches_brute_force_at_any_group_size(spark, window, group_size):
    texts = make_edge_case_texts(seed=window + group_size)
    cleaned_df = remove_repeated_strings(
        create_documents_df(spark, texts), window, group_size
    )
    actual = rows(
        cleaned_df.selectExpr("doc_id", "n_bytes", "n_removed", SPANS, "kept_bytes")
    )
    assert actual == compute_expected_rows(texts, utf8, bytes, window)


def test_excerpts_larger_than_corpus_are_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(excerpts, "_BLOCK_BYTES", 1024)
    monkeypatch.setattr(
        excerpts, "_cut_excerpts", cut_spy := Mock(wraps=excerpts._cut_excerpts)
    )
    rng = random.Random(5)
    original = generate_text(rng, 400)
    texts = [(doc_id, apply_random_edits(rng, original, 5)) for doc_id in range(6)]
    cleaned_df = remove_repeated_strings(create_documents_df(spark, texts))
    actual = rows(
        cleaned_df.selectExpr("doc_id", "n_bytes", "n_removed", SPANS, "kept_bytes")
    )
    assert cut_spy.call_count > 1 and actual == compute_expected_rows(
        texts, utf8, bytes, 50
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, remove_repeated_strings]
)
@pytest.mark.parametrize("texts", [[], [(1, None), (2, ""), (3, "short")]])
def test_removes_nothing_when_texts_are_shorter_than_window(spark, operator, texts):
    cleaned_df = operator(create_documents_df(spark, texts))
    assert rows(cleaned_df.select("doc_id", "n_removed", "spans")) == [
        (doc_id, 0, []) for doc_id, _ in texts
    ]


def test_only_spans_remain_in_shared_scratch_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    text = generate_text(random.Random(0), 100)
    cleaned_df = remove_repeated_strings(
        create_documents_df(spark, [(1, f"a{text}b"), (2, f"c{text}d")])
    )
    assert rows(cleaned_df.filter("doc_id = 2").select("kept_bytes")) == [(b"cd",)]
    assert len(list(tmp_path.iterdir())) == 1

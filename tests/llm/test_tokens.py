"""Test tokenization, token counting in flat files, and sequence packing."""

import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkweave.llm.packing import best_two_fit, split_into_pieces, pack_pieces
from linkweave.llm.queries import TOKENIZER_FILE
from linkweave.llm.token_counts import count_tokens, list_token_files
from linkweave.llm.tokenizing import Encoder, tokenizer_path
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_texts,
    with_clashing_columns,
)
from tests.support import create_df, rows

END_TOKEN_ID = 9
FRAGMENTS = [
    *"aZ1.,'sΣİ \t\n\x0b\x1c\x85\u00a0\u0301語😀\0",
    "'re",
    "<|endoftext|>",
    "word",
    ". ",
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("plain_special_tokens", [False, True])
def test_encoder_matches_full_text_tokenization(name, plain_special_tokens):
    rng = random.Random(2)
    texts = [None, *("".join(rng.choices(FRAGMENTS, k=n % 20)) for n in range(3000))]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_special_tokens
    expected = [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [END_TOKEN_ID]
        for t in texts
    ]
    encoder = Encoder(tokenizer_path(name), END_TOKEN_ID, plain_special_tokens)
    for start in (1500, 0):
        token_ids, bounds = encoder(pa.array(texts)[start:])
        assert [
            part.tolist() for part in np.split(token_ids, bounds[1:-1])
        ] == expected[start:]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), (">u2", 1000)]
)
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    lengths_by_file = {
        "closed one": [3, 0, 0, 40, 6, 7, 1],
        "open": [0, 13, 20],
        "empty": [],
        "bare": [30],
    }
    expected = []
    for name, sizes in lengths_by_file.items():
        is_terminated = name == "closed one"
        # The separator's byte pattern also appears across the boundary of adjacent token IDs.
        token_ids = [
            token
            for size in sizes
            for token in [END_TOKEN_ID << 8] * size + [END_TOKEN_ID]
        ]
        data = np.array(token_ids if is_terminated else token_ids[:-1], dtype).tobytes()
        (tmp_path / name).write_bytes(data + b"\x09" * (name == "bare"))
        starts = accumulate((size + 1 for size in sizes), initial=0)
        expected += [
            (name, n, start, size, is_terminated or n < len(sizes) - 1)
            for n, (start, size) in enumerate(zip(starts, sizes))
        ]
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = create_df(
        spark, [(None, 8), ("/nowhere", None)], "path string, length long"
    )
    input_df = with_clashing_columns(files_df.union(files_df).union(invalid_df))
    counts = rows(count_tokens(input_df, END_TOKEN_ID, dtype, block_tokens))
    assert [(path.rpartition("/")[2], *rest) for path, *rest in counts] == sorted(
        expected
    )


def test_count_tokens_handles_empty_input_and_rejects_out_of_range_separator(spark):
    empty_df = create_df(spark, [], "path string, length long")
    assert rows(count_tokens(empty_df, END_TOKEN_ID)) == []
    with pytest.raises(ValueError):
        count_tokens(empty_df, 70_000)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 30), max_size=30))
def test_best_two_fit_matches_brute_force(lengths):
    actual = list(best_two_fit(np.array(lengths, np.int64), 30))
    assert actual == brute_force.best_two_fit(lengths, 30)


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10)) == [
        [5, 3, 2],
        [4, 3, 3],
    ]
    with pytest.raises(ValueError):
        list(best_two_fit(np.array([11]), 10))


def test_packs_every_token_exactly_once_without_gaps(spark):
    texts = make_edge_case_texts(seed=9)
    path = tokenizer_path(TOKENIZER_FILE)
    pieces_df = split_into_pieces(
        create_documents_df(spark, texts), Encoder(path, END_TOKEN_ID), max_length=512
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), capacity=512, shard_pieces=150
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [END_TOKEN_ID],
            "<u4",
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(512, len(token_ids), 512))
        ):
            expected.append(
                (doc_id, piece_index, 512 * piece_index, len(piece), piece.tobytes())
            )
    assert rows(packed_df.select(pieces_df.columns)) == brute_force.sort_nulls_last(
        expected
    )

    placements = rows(packed_df.select("sequence_id", "offset", "length"))
    sequences = [
        list(group) for _, group in groupby(placements, key=lambda row: row[0])
    ]
    for sequence in sequences:
        *offsets, total = accumulate((length for _, _, length in sequence), initial=0)
        assert [offset for _, offset, _ in sequence] == offsets and total <= 512
    unsharded = brute_force.best_two_fit([length for _, _, length in placements], 512)
    n_shards = -(-len(placements) // 150)
    assert n_shards > 1 and len(sequences) <= len(unsharded) + n_shards


def test_packing_handles_null_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        create_df(spark, [(None,), (4,)], "length long"), capacity=4
    )
    assert rows(packed_df) == [(4, 0, 0), (None, 0, 4)]
    encoder = Encoder(tokenizer_path(TOKENIZER_FILE), END_TOKEN_ID)
    assert (
        rows(pack_pieces(split_into_pieces(create_documents_df(spark, []), encoder)))
        == []
    )

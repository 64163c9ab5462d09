"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkweave.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from linkweave.llm.near_dedup import TILE_BYTES, drop_near_duplicates, near_duplicates
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_near_duplicate_cluster(seed: int) -> list[tuple]:
    """Generate variants above and below the similarity threshold, plus a chain of cumulative edits."""
    rng = random.Random(seed)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = chain + [
        apply_random_edits(rng, chain[0], rng.randint(1, 7)) for _ in range(150)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-40:]]
    return list(zip(rng.sample(range(3000, 4000), len(texts)), texts))


@pytest.mark.parametrize(
    ("n_words", "threshold", "tile_bytes"),
    [(3, "0.85", 40_000), (5, "0.8", TILE_BYTES)],
)
def test_components_match_brute_force_at_any_tile_size(
    spark, n_words, threshold, tile_bytes
):
    texts = make_edge_case_texts(seed=n_words) + make_near_duplicate_cluster(
        seed=n_words
    )
    config = SimilarityConfig(n_words, float(threshold))
    result_df = near_duplicates(create_documents_df(spark, texts), config, tile_bytes)
    assert rows(result_df.drop("key")) == brute_force.near_duplicates(
        texts, n_words, threshold
    )


def test_deduplicates_pair_at_threshold_but_not_below(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_numbered_text("a", 104),
        make_numbered_text("a", 84),
        make_numbered_text("b", 104),
        make_numbered_text("b", 83),
        "",
        "",
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id")) == [(0,), (2,), (3,), (4,), (5,)]


def test_empty_input_has_no_near_duplicates(spark):
    assert rows(near_duplicates(create_documents_df(spark, []))) == []


def test_minhash_collisions_have_expected_mean_and_variance():
    pair_words = [[f"w{pair}x{n}" for n in range(100)] for pair in range(400)]
    texts = pa.array(
        [" ".join(part) for words in pair_words for part in (words[:90], words[5:])]
    )
    signatures = compute_signatures(build_shingle_sets(texts, 1), 128)
    n_matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert n_matches.mean() == pytest.approx(0.85 * 128, abs=1)
    assert n_matches.std() == pytest.approx(np.sqrt(128 * 0.85 * 0.15), rel=0.15)
    assert n_matches.min() > SimilarityConfig(threshold=0.85).min_matches() > 80


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"shingle_words": 0}, {"n_hashes": 2}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)

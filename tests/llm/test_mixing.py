"""Source mixing tests: targets respect weights and caps, and sampled documents approximate them."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from linkweave.llm import mixing
from linkweave.llm.mixing import cyclic_weights, mix_counts, mix_sources
from tests.llm import brute_force
from tests.llm.made_up_corpus import create_documents_df, generate_text
from tests.support import create_df, collect_by_key, get_physical_plan, rows

WEIGHTS = {"hot": 1, "b": 2, "tiny": 3, "mute": 1, "É": 2, None: 3}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    sources = Counter(
        {"hot": 900, "b": 200, "tiny": 3, "É": 120, None: 300, "other": 9}
    ).elements()
    generated = [
        (n, generate_text(rng, rng.randint(0, 30)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "mute"),
        (-2, " \n", "mute"),
        (-3, None, "b"),
        (None, "no id", "b"),
    ]
    return (
        generated
        + edge_cases
        + [(-4, "twice the same", "b")] * 2
        + [(-5, "long " * 50_000, "other")]
    )


@pytest.fixture(scope="module")
def weights(spark):
    weight_rows = [*WEIGHTS.items(), ("b", None), ("absent", 5)]
    return create_df(spark, weight_rows, "source string, weight long")


def test_assigns_weights_to_sources_round_robin(spark, at_scale, texts):
    actual = collect_by_key(
        cyclic_weights(create_documents_df(spark, texts), (1, 2, 3))
    )
    assert actual == {
        "b": 1,
        "hot": 2,
        "mute": 3,
        "other": 1,
        "tiny": 2,
        "É": 3,
        None: 1,
    }


@pytest.mark.parametrize("share", ["0.35", "4"])
def test_each_source_is_within_half_a_document_of_its_target(
    spark, texts, weights, share
):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in texts:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.targets(
        source_sizes, WEIGHTS, Fraction(share) * source_sizes.total(), 3
    )
    actual = rows(mix_counts(create_documents_df(spark, texts), weights, float(share)))
    assert [row[:3] for row in actual] == brute_force.sort_nulls_last(
        (doc_id, source, len(brute_force.words(text))) for doc_id, text, source in texts
    )
    for _, source, size, source_size, target, copies in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert 0 <= copies <= 3 and abs(copies - target / max(source_size, 1)) < 1
        sampled_sizes[source] += size * copies
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 15 for source in source_sizes
    )


def test_samples_are_nested_and_independent_of_bucket_count(
    spark, texts, weights, monkeypatch
):
    docs_df = create_documents_df(spark, texts)
    small_sample, large_sample = (
        rows(mix_counts(docs_df, weights, share)) for share in (0.1, 0.12)
    )
    assert all(
        small[-1] <= large[-1] for small, large in zip(small_sample, large_sample)
    )

    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    mixed_df = mix_sources(docs_df, weights, 0.1)
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and "hashpartitioning" not in get_physical_plan(mixed_df)
    )
    assert rows(mixed_df.select("doc_id")) == [
        row[:1] for row in small_sample for _ in range(row[-1])
    ]


def test_empty_input_returns_empty_mix(spark, weights):
    assert rows(mix_counts(create_documents_df(spark, []), weights)) == []

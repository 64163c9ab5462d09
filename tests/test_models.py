"""Tests for model accuracy and for leakage of held-out data."""

import json
import random

import numpy as np
import pytest

from linkweave.learning import suggestions, topics
from linkweave.plans import common_sql, links_sql
from linkweave.sources import schemas
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.support import (
    parse_edges,
    create_edges_df,
    create_df,
    collect_by_key,
    rows,
    fetch_sql_rows,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

ARTICLE_TOPICS = common_sql.build_statement(
    common_sql.HOP,
    common_sql.ARTICLE,
    "SELECT page_id, topic FROM article LEFT JOIN page_topics USING (page_id)",
)
# Minimum number of held-out samples needed for a meaningful quality metric.
MIN_SAMPLES = 100


def split_pairs(root):
    """Return the training adjacency map and the held-out pairs with both vertices in it."""
    pairs = fetch_sql_rows(links_sql.MUTUAL_LINKS, root)
    adjacency = brute_force.neighbours([pair for pair in pairs if sum(pair) % 5])
    return adjacency, [
        pair for pair in pairs if sum(pair) % 5 == 0 and adjacency.keys() >= set(pair)
    ]


def test_held_out_topics_do_not_affect_predictions(spark):
    articles = create_df(
        spark, [(page,) for page in (1, 2, 3, 4, 5, 6, 10)], "page_id long"
    )
    edges = create_edges_df(spark, parse_edges("1>5 5>6 6>5 10>6 2>3"))

    def classify(labels):
        return topics.classify_topics(
            articles, edges, create_df(spark, labels, schemas.PAGE_TOPICS)
        )

    result = classify(
        [(1, "sport"), (2, "arts"), (3, "arts"), (5, "science"), (10, "sport")]
    )
    expected = dict.fromkeys([1, 5, 6, 10], "sport") | dict.fromkeys([2, 3, 4], "arts")
    assert (collect_by_key(result.rows.drop("label_use")), result.score) == (
        expected,
        0.5,
    )
    assert rows(
        classify([(5, "science")]).rows.select("predicted_topic").distinct()
    ) == [(None,)]


def test_suggestions_match_reference_with_salted_hubs(spark, at_scale):
    pairs = brute_force.random_pairs(seed=11)
    actual = suggestions.suggest_partners(stored(create_edges_df(spark, pairs)), k=3)
    assert rows(actual) == brute_force.suggestions(pairs, k=3)


def test_suggestions_count_common_neighbours_of_any_degree(spark):
    rng = random.Random(12)
    pairs = [
        (-degree, n) for degree in (10, 65) for n in rng.sample(range(100), degree)
    ]
    pairs += [(-5000, n) for n in range(5000)] + [(n, n + 7) for n in range(0, 300, 3)]
    actual = suggestions.suggest_partners(stored(create_edges_df(spark, pairs)))
    assert rows(actual) == brute_force.suggestions(pairs, k=10)

"""Tests that suffix totals over Euler tours shuffle each arc a constant number of times."""

from linkweave.operators.bridges import _compute_suffix_totals
from linkweave.session import MIN_ROWS_PER_TASK, settings
from tests.event_log import watching
from tests.support import collect_by_key


def test_long_tour_is_not_fully_shuffled_in_each_doubling_round(spark):
    n_arcs = 20_000
    arcs = spark.range(n_arcs).selectExpr(
        "id AS src",
        "id + 1 AS dst",
        "0L AS component",
        "id + 1 AS next_src",
        f"nullif(id + 2, {n_arcs + 1}) AS next_dst",
        "1L AS n_arcs",
        "id ^ (id + 1) AS cut_high",
        "1L AS cut_low",
    )
    with settings(spark, {MIN_ROWS_PER_TASK: 2000}), watching(spark) as metrics:
        actual = collect_by_key(
            _compute_suffix_totals(arcs).select("src", "n_arcs", "cut_high", "cut_low")
        )
    assert actual == {
        n: (n_arcs - n, n ^ n_arcs, (n_arcs - n) % 2) for n in range(n_arcs)
    }
    assert sum(metrics.shuffled_by_job) < 10 * n_arcs

"""Tests for resolving raw links into edges and mutual link pairs."""

import pytest

from linkweave import Dump, mutual_links, read_dump, resolved_edges
from linkweave.operators import link_reports, redirects
from linkweave.operators.links import resolve_links
from linkweave.session import MAX_ROWS_PER_KEY, settings
from linkweave.sources.scratch import stored
from tests import brute_force
from tests.event_log import watching
from tests.support import (
    parse_edges,
    create_df,
    make_path_edges,
    get_physical_plan,
    rows,
    make_tiny_dump,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

# Each case is (links, redirects, expected edges, expected pairs, page overrides).
CASES = {
    "redirected target": ("1>3 2>1", "3>2", "1>2 2>1", "1>2", {}),
    "redirected source": ("3>1 1>2", "3>2", "1>2 2>1", "1>2", {}),
    "double redirect": ("1>2 4>1", "2>3 3>4", "1>3 4>1", "", {}),
    "broken redirect": ("1>2 2>1", "2>3", "1>2 2>1", "1>2", {"without_page": [3]}),
    "redirect cycle": ("1>2 2>1 3>1", "1>2 2>1", "1>2 2>1 3>2", "1>2", {}),
    "self-loop after redirect": ("1>2 2>1", "2>1", "", "", {}),
    "target is no article": ("1>2 2>1", "", "2>1", "", {"names": {2: ("P2", 1)}}),
    "redirect to no article": (
        "1>2 3>1",
        "2>3",
        "1>3 3>1",
        "1>3",
        {"names": {3: ("P3", 4)}},
    ),
    "one title in two namespaces": (
        "1>3 2>1",
        "",
        "2>1",
        "",
        {"names": {3: ("P2", 1)}},
    ),
    "one name for two pages": (
        "1>2 3>1",
        "",
        "1>2 1>3 3>1",
        "1>3",
        {"names": {3: ("P2", 0)}},
    ),
    "repeats one way": ("1>2 1>2 1>3 4>2 4>3", "3>2", "1>2 4>2", "", {}),
    "null ends": ("1>null null>1", "", "", "", {}),
    "unknown target": ("1>2 2>1", "", "2>1", "", {"target_names": {2: None}}),
    "two destinations": ("1>2 3>1 4>1", "2>3 2>4", "1>3 1>4 3>1 4>1", "1>3 1>4", {}),
    "unknown source": ("1>2 2>1", "", "2>1", "", {"without_page": [2]}),
    "letter case": ("1>2 2>1", "", "2>1", "", {"target_names": {2: ("p2", 0)}}),
}


@pytest.mark.parametrize("case", CASES)
def test_resolves_edges_and_mutual_links(spark, case):
    links, redirect_edges, expected_edges, expected_pairs, overrides = CASES[case]
    dump = make_tiny_dump(
        spark, parse_edges(links), parse_edges(redirect_edges), **overrides
    )
    assert rows(resolved_edges(dump)) == parse_edges(expected_edges)
    assert rows(mutual_links(dump)) == parse_edges(expected_pairs)


def test_mutual_links_supports_custom_namespace(spark):
    dump = make_tiny_dump(
        spark, parse_edges("1>2 2>1 3>4 4>3"), names={3: ("P3", 4), 4: ("P4", 4)}
    )
    assert rows(mutual_links(dump, namespace=4)) == [(3, 4)]


def test_heavily_duplicated_links_are_deduplicated_before_joins(spark, at_scale):
    dump = make_tiny_dump(spark, [(1, 2)] * 500 + [(2, 1)])
    assert rows(resolve_links(dump)) == [(1, 2), (2, 1)]


def test_dump_requires_all_four_tables(spark):
    dump = make_tiny_dump(spark, [])
    with pytest.raises(ValueError, match="wiki_redirect"):
        Dump(dump.page, dump.linktarget, None, dump.pagelinks)


@pytest.mark.parametrize("rows_per_key", [100, 100_000])
def test_mutual_links_uses_one_sample_and_one_column_pruned_scan(
    spark, roots, rows_per_key
):
    dump = read_dump(spark, roots["small"])
    with settings(spark, {MAX_ROWS_PER_KEY: rows_per_key}), watching(spark) as metrics:
        plan = get_physical_plan(mutual_links(dump))
    assert (metrics.n_read, metrics.n_written) == (dump.pagelinks.count(), 0)
    assert ("_salt" in plan) == (rows_per_key == 100)
    assert plan.count("ReadSchema: struct<pl_from:bigint,pl_target_id:bigint>") == 1
    for unexpected in (
        "pl_from_namespace",
        "page_content_model",
        "rd_fragment",
        "Python",
    ):
        assert unexpected not in plan


def test_title_normalization_ignores_case_and_spacing_but_not_accents(spark):
    names = {1: ("Étoile_du_Nord", 0), 2: ("ΟΔΟΣ", 0)}
    targets = {1: (" éTOILE du_nord__", 0), 2: ("οδος", 0), 3: ("Etoile_du_Nord", 0)}
    dump = make_tiny_dump(spark, parse_edges("1>2"), names=names, target_names=targets)
    matches = link_reports.missing_title_matches(dump.page, dump.linktarget)
    assert rows(matches.select("lt_id", "page_id")) == [(1001, 1), (1002, 2)]


HOP_GRAPHS = {
    "long chain beside a cycle": [
        *make_path_edges(range(300)),
        *make_path_edges([500, 501, 502, 503, 501]),
        (700, 700),
    ],
    "only a fork": parse_edges("1>3 1>2"),
    "forks within cycles": parse_edges(
        "1>2 2>3 3>1 3>4 4>5 2>6 6>7 7>8 7>9 10>10 10>1 11>11"
    ),
    "random": brute_force.random_edges(seed=3, n_edges=50),
}


@pytest.mark.parametrize("shape", HOP_GRAPHS)
def test_redirect_chains_resolve_to_final_targets(spark, shape):
    hops = stored(create_df(spark, HOP_GRAPHS[shape], "from_id long, to_id long"))
    expected = brute_force.chain_ends(HOP_GRAPHS[shape])
    assert rows(redirects.find_chain_ends(hops)) == expected

    farthest_first = sorted(expected, key=lambda row: (row[2], row[1]), reverse=True)
    nearest = {row[0]: row for row in farthest_first}
    assert rows(redirects.find_chain_ends(hops, nearest_only=True)) == sorted(
        nearest.values()
    )

"""Test sweep-based URL rule matching against a brute-force check of every rule."""

import random
import re

import pytest

from linkweave.llm.url_filter import judge_urls
from tests.llm.brute_force import sort_nulls_last
from tests.llm.made_up_corpus import with_clashing_columns
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.test/x",
        "://",
        "http://",
        "http://A.TEST",
        "http://É.test/x",
        "x://a.test:80/",
    ),
    *(
        "http://a.test?q=/x",
        "http://a.test/x#/y",
        "http://a.test./x",
        "http://aa.test/\n/x",
    ),
    *(
        "http://b.test/go?to=http://a.test/x",
        "http://" + "a." * 5000 + "test/" + "x" * 50_000,
    ),
]


def compute_expected_verdict(
    page_id: int | None, url: str | None, rules: list[tuple], default: str
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule_name = max(matching_rules, default=(default, None))
    return page_id, host, path, rule_name, verdict


def test_nested_rules_match_brute_force_across_range_partitions(spark, at_scale):
    rng = random.Random(6)

    def generate_host() -> str:
        labels = rng.choices(["a", "aa", "a-", "b", "語"], k=rng.randint(0, 3))
        return ".".join([*labels, rng.choice(["test", "example"])])

    def generate_path() -> str:
        return "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = (
        [f"https://{generate_host()}{generate_path()}" for _ in range(600)]
        + ["http://a.test/x"] * 300
        + EDGE_CASE_URLS
    )
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages_df = create_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    result_df = judge_urls(
        with_clashing_columns(pages_df),
        create_df(spark, rules, RULES_SCHEMA),
        default="block",
    )
    assert rows(
        result_df.select("page_id", "host", "path", "rule", "verdict")
    ) == sort_nulls_last(
        compute_expected_verdict(*page, rules, "block") for page in pages
    )
    assert rows(result_df.select("key", "range").distinct()) == [("key", "range")]


def test_skewed_url_is_spread_across_range_partitions(spark, at_scale):
    pages_df = create_df(spark, [(1, "http://a.test/x")] * 900, PAGES_SCHEMA)
    result_df = judge_urls(
        pages_df, create_df(spark, [("test", "/", "block")], RULES_SCHEMA)
    )
    assert rows(result_df.groupBy("rule", "verdict").count()) == [
        ("test/", "block", 900)
    ]
    assert len(result_df.inputFiles()) == min(18, spark.sparkContext.defaultParallelism)


def test_handles_invalid_and_conflicting_rules(spark):
    rules = [(None, "/", "block"), ("a.test", "/", None), ("a.test", "/", "maybe")]
    rules += [
        ("B.test", None, "block"),
        ("c.test", "/", "allow"),
        ("c.test", "/", "block"),
    ]
    pages_df = create_df(
        spark,
        enumerate(["http://a.test/", "http://b.test", "http://c.test/"]),
        PAGES_SCHEMA,
    )
    result_df = judge_urls(pages_df, create_df(spark, rules, RULES_SCHEMA)).select(
        "page_id", "rule", "verdict"
    )
    assert rows(result_df) == [
        (0, None, "allow"),
        (1, "b.test", "block"),
        (2, "c.test/", "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    rules_df = create_df(spark, [("test", "/", "block")], RULES_SCHEMA)
    pages_df = create_df(spark, [(1, "x://test/")], PAGES_SCHEMA)
    assert rows(judge_urls(pages_df.limit(0), rules_df)) == []
    assert rows(judge_urls(pages_df, rules_df.limit(0)).select("rule", "verdict")) == [
        (None, "allow")
    ]

"""Salting distributes hot keys across partitions without changing results."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from linkweave.operators.skew import HotKeys, skew_join
from linkweave.session import MAX_ROWS_PER_KEY, settings
from linkweave.sources.filesystem import Location
from linkweave.sources.scratch import get_row_count_upper_bound, stored
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a sixth are null and the rest unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END AS key"
    return stored(spark.range(6000).selectExpr(key_expr, "id AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, skewed, how):
    lookup = create_df(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key long, name string"
    )
    assert rows(skew_join(skewed, lookup, "key", how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salting_balances_partition_sizes(spark, skewed):
    with settings(spark, {MAX_ROWS_PER_KEY: 50}):
        hot_keys = HotKeys.of(skewed, "key")
    partitioned = hot_keys.scatter(skewed).repartition(12, *hot_keys.join_keys)
    sizes = [
        size for _, size in rows(partitioned.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 6000
    assert max(sizes) < 2 * 6000 / 12


def test_row_count_bound_is_finite_only_for_selections_from_counted_tables(
    spark, skewed
):
    assert get_row_count_upper_bound(skewed.filter("key > 0").select("value")) == 6000
    for uncounted_df in (
        skewed.union(skewed),
        spark.read.parquet(*skewed.inputFiles()),
    ):
        assert get_row_count_upper_bound(uncounted_df) == math.inf


def test_keys_within_the_limit_are_not_salted(skewed):
    assert not HotKeys.of(skewed.union(skewed), "key")
    assert HotKeys.of(skewed, "key").join_keys == ["key"]


def test_hot_key_in_highly_compressed_file_is_salted(spark):
    links = stored(
        spark.range(0, 3_000_000, 1, 1).selectExpr("7 AS key", "id DIV 500 AS source")
    )
    assert Location(spark, *links.inputFiles()).n_bytes() < 100_000
    hot_keys = HotKeys.of(links, "key")
    sizes = [
        size
        for *_, size in rows(
            hot_keys.scatter(links).groupBy(hot_keys.join_keys).count()
        )
    ]
    assert sum(sizes) == 3_000_000 and max(sizes) < 150_000


def test_detects_hot_keys_for_multiple_key_sets(at_scale, skewed):
    results = HotKeys.of_each(skewed, ["value"], ["key"], ["key", "value"])
    assert [bool(hot_keys) for hot_keys in results] == [False, True, False]


def test_hot_key_row_numbers_match_window_function(at_scale, skewed):
    order = [desc("value")]
    expected = row_number().over(Window.partitionBy("key").orderBy(*order))
    numbered = HotKeys.of(skewed, "key").number(skewed, order)
    assert rows(numbered) == rows(skewed.withColumn("position", expected))


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        skew_join(skewed, skewed, "key", "full")

"""Ranking operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, row_number

from linkweave.operators.skew import HotKeys
from linkweave.sources.scratch import stored


def get_top_k_rows(df: DataFrame, k: int, by: str, ties: str) -> DataFrame:
    """Return the top ``k`` rows by ``by`` descending, then ``ties`` ascending.

    The rank is prepended as the ``place`` column. Each task computes a local top ``k``, so the
    unpartitioned window only processes the final ``k`` rows.
    """
    sort_order = [desc(by), asc(ties)]
    top_k = df.orderBy(*sort_order).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def rank_by_count(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``place``, each row's rank within its group by descending count, as in SQL ``RANK``.

    ``df`` should be materialized. Ranks are computed on a histogram of the counts: counts that sum
    to ``n`` have fewer than ``sqrt(2n)`` distinct values, regardless of group size.
    """
    window = Window.partitionBy(group_col).orderBy(desc(count_col))
    histogram = df.groupBy(group_col, count_col).agg(count("*").alias("n_tied"))
    rank = F.sum("n_tied").over(window) - col("n_tied") + 1
    ranks = histogram.select(group_col, count_col, rank.alias("place"))
    return (
        HotKeys.of(df, group_col, count_col)
        .join(df, ranks)
        .select(*df.columns, "place")
    )


def add_row_numbers(df: DataFrame, by: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers ordered by ``by``. Large inputs are range-partitioned first."""
    single_group = stored(df.withColumn("_all", lit(0)))
    numbered = HotKeys.of(single_group, "_all").number(single_group, [by])
    return numbered.select(*df.columns, (col("position") - 1).alias(output_col))

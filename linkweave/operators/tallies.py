"""Aggregations over a fixed list of categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_by_category(
    df: DataFrame, category_col: str, categories: Iterable[str], value_col: str
) -> DataFrame:
    """Sum ``value_col`` for each of ``categories``, returning 0 for categories with no rows."""
    totals = [
        coalesce(F.sum(when(col(category_col) == name, col(value_col))), lit(0)).alias(
            name
        )
        for name in categories
    ]
    return df.agg(*totals).unpivot([], None, category_col, value_col)

"""Skew-aware joins and rankings.

Hubs and a giant component make link graphs heavily skewed. Adaptive query execution only splits a
skewed join partition when both sides come directly from a shuffle. It does not apply next to an
aggregate, a cached table or streaming state, or to windows. These helpers detect hot keys by
sampling and redistribute them explicitly. The sample only affects partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from linkweave.session import MAX_ROWS_PER_KEY, get_row_limit, estimate_task_count
from linkweave.sources.scratch import get_row_count_upper_bound, stored

# Hot keys are collected and broadcast, so their number is capped. Any key beyond the cap accounts
# for less than 1/100,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 100_000

_SAMPLES_PER_HOT_KEY = 100
_SALT, _N_SALTS = "_salt", "_n_salts"


@dataclass(frozen=True)
class HotKeys:
    """Key values with more rows than a single task should process."""

    _keys: list[str]
    _hot: DataFrame | None = None
    _n_hot_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect hot values of ``keys`` in ``df``, which should be cheap to rescan."""
        return cls.of_each(df, keys)[0]

    @classmethod
    def of_each(cls, df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
        """Detect hot values for each set of key columns from a single sample of ``df``."""
        spark = df.sparkSession
        row_limit = get_row_limit(spark, MAX_ROWS_PER_KEY)
        if get_row_count_upper_bound(df) <= row_limit:
            # The total row count is within the limit, so no key can be hot.
            return [cls(list(keys)) for keys in key_sets]
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_limit)
        key_cols = list(dict.fromkeys(key for keys in key_sets for key in keys))
        n_salts = least(ceil(count("*") / (fraction * row_limit)), lit(MAX_SALTS))
        salt_counts = (
            df.select(key_cols)
            .sample(fraction, seed=0)
            .groupingSets(key_sets, *key_cols)
            .agg(
                n_salts.cast("int").alias(_N_SALTS), F.grouping_id().alias("_left_out")
            )
            .filter(col(_N_SALTS) > 1)
            .orderBy(desc(_N_SALTS))
            .limit(MAX_HOT_KEYS * len(key_sets))
            .toArrow()
        )

        def build_hot_keys(keys: list[str]) -> HotKeys:
            grouping_id = sum(
                1 << bit
                for bit, key in enumerate(reversed(key_cols))
                if key not in keys
            )
            hot = salt_counts.filter(
                pc.equal(salt_counts["_left_out"], grouping_id)
            ).select([*keys, _N_SALTS])
            if not len(hot):
                return cls(keys)
            n_rows = row_limit * pc.sum(hot[_N_SALTS]).as_py()
            return cls(
                keys, broadcast(spark.createDataFrame(hot.combine_chunks())), n_rows
            )

        return [build_hot_keys(list(keys)) for keys in key_sets]

    def __bool__(self) -> bool:
        return self._hot is not None

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self._keys, _SALT] if self else self._keys

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column ``output_col`` indicating whether each row's key is hot."""
        if not self:
            return df.withColumn(output_col, lit(False))
        return (
            self._with_salt_count(df)
            .withColumn(output_col, col(_N_SALTS) > 1)
            .drop(_N_SALTS)
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt rows with hot keys.

        The salt is a hash of the row's content and partition id, so even exact duplicates are
        distributed, and a retried task assigns the same salts as the first attempt.
        """
        if not self:
            return df
        salt = pmod(F.hash(xxhash64(*df.columns), spark_partition_id()), col(_N_SALTS))
        return self._with_salt_count(df).withColumn(_SALT, salt).drop(_N_SALTS)

    def partition(self, df: DataFrame, salt_by: str, n_partitions: int) -> DataFrame:
        """Repartition ``df`` on the join keys, co-locating a key's rows with equal ``salt_by``."""
        if self:
            salt = pmod(F.hash(xxhash64(salt_by)), col(_N_SALTS))
            df = self._with_salt_count(df).withColumn(_SALT, salt).drop(_N_SALTS)
        return df.repartition(n_partitions, *self.join_keys)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt value."""
        if not self:
            return lookup
        salts = explode(sequence(lit(0), col(_N_SALTS) - 1))
        return self._with_salt_count(lookup).withColumn(_SALT, salts).drop(_N_SALTS)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to ``lookup`` on the keys, salting hot keys to spread them across tasks."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be {how!r}")
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(_SALT)
        )

    def look_up(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join ``df`` to a ``lookup`` with one row per key. Both should be materialized.

        Lookup rows for hot keys are broadcast, so the matching rows of ``df`` are not shuffled.
        """
        keys = self._keys
        if not self:
            return df.join(lookup, keys)
        non_skewed = df.join(self._hot, keys, "anti").join(lookup.hint("merge"), keys)
        hot_lookup = broadcast(lookup.join(self._hot, keys, "semi"))
        return non_skewed.unionByName(df.join(hot_lookup, keys))

    def number(
        self, df: DataFrame, order_by: Sequence[Column | str], **aggregates: Column
    ) -> DataFrame:
        """Add per-key ``aggregates`` and ``position``, a one-based row number by ``order_by``.

        Rows with hot keys are range-partitioned, numbered in parallel and then offset by the key's
        row count in the preceding partitions.
        """
        keys = self._keys

        def row_number_over(*partition_cols: str) -> Column:
            return (
                row_number()
                .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
                .cast("long")
            )

        window_cols = {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
        window_cols["position"] = row_number_over(*keys)
        if not self:
            return df.withColumns(window_cols)
        non_skewed = df.join(self._hot, keys, "anti").withColumns(window_cols)
        n_partitions = estimate_task_count(df.sparkSession, self._n_hot_rows)
        partitioned = stored(
            df.join(self._hot, keys, "semi")
            .repartitionByRange(n_partitions, *keys, *order_by)
            .withColumn("_slice", spark_partition_id())
        )
        running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_slice"))
        sizes = partitioned.groupBy(*keys, "_slice").count()
        offsets = sizes.select(
            *keys, "_slice", (running_total - col("count")).alias("_offset")
        )
        if aggregates:
            agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
            offsets = offsets.join(partitioned.groupBy(*keys).agg(*agg_exprs), keys)
        return non_skewed.unionByName(
            partitioned.join(offsets, [*keys, "_slice"])
            .withColumn("position", col("_offset") + row_number_over(*keys, "_slice"))
            .drop("_slice", "_offset")
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Null can also be a hot key: an outer join keeps null-key rows and shuffles them to one task.
        aliases = {key: f"_hot_{key}" for key in self._keys}
        hot = self._hot.withColumnsRenamed(aliases)
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        return (
            df.join(hot, join_condition, "left")
            .drop(*aliases.values())
            .fillna({_N_SALTS: 1})
        )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a ``lookup`` with few rows per ``key``, salting any hot keys."""
    return HotKeys.of(df, key).join(df, lookup, how)


def join_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``vertices`` to both endpoints of ``edges``, adding ``src_<name>`` and ``dst_<name>``.

    If ``edges`` is expensive to recompute, pass materialized edges with a similar key distribution
    as ``sample_from`` for hot key detection.
    """
    endpoint_hot_keys = HotKeys.of_each(
        edges if sample_from is None else sample_from, ["src"], ["dst"]
    )
    for endpoint, hot_keys in zip(("src", "dst"), endpoint_hot_keys):
        aliases = [
            endpoint if name == "vertex" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        edges = hot_keys.join(edges, vertices.toDF(*aliases), how)
    return edges

"""URL allowlist and blocklist filtering using a sort-merge range join.

Reversing a host's labels maps the host and all its subdomains to one key interval: every key with
the prefix ``net.example.``. Any two such intervals are nested or disjoint. URLs and rules are sorted
together by key and scanned once, keeping a stack of active rules. Keys are range-partitioned into
equal-sized partitions, with salting to split hot hosts, and each rule is replicated to every
partition its interval overlaps. Rules are never broadcast, so there is no limit on their number.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_extract,
    reverse,
    shiftrightunsigned,
    split,
    struct,
    substring,
    translate,
    xxhash64,
)

from linkweave.llm.arrays import Batches
from linkweave.llm.tables import save
from linkweave.session import estimate_task_count
from linkweave.sources.scratch import ScratchTable, stores_result

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Range boundaries are broadcast, so cap both their number and their length.
_MAX_RANGES, _MAX_CUT_LENGTH = 100_000, 256
_SAMPLES_PER_RANGE = 20


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Build the reversed-domain sort key: ``www.example.net`` becomes ``net.example.www.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).alias("key")


def _compute_range_boundaries(urls: ScratchTable) -> list[tuple[str, int]]:
    """Sample ``(key, salt)`` boundaries that split the URLs into roughly equal partitions."""
    n_ranges = min(
        _MAX_RANGES, estimate_task_count(urls.rows.sparkSession, urls.n_rows)
    )
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(1, urls.n_rows))
    salted_keys = urls.rows.select(substring("key", 1, _MAX_CUT_LENGTH), "salt")
    sample = sorted(map(tuple, salted_keys.sample(fraction, seed=0).collect()))
    return [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample]


class _HostRules:
    """The rules for one host, indexed by path prefix."""

    def __init__(self, key: str, host: str) -> None:
        self.key, self._host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        if len(path) not in self._lengths:
            self._lengths = sorted([*self._lengths, len(path)], reverse=True)

    def longest_match(self, path: str) -> tuple[str, str] | None:
        """Return the rule name and verdict of the longest prefix match for ``path``, if any."""
        for length in self._lengths:
            if verdict := self._verdicts.get(path[:length]):
                return self._host + path[:length], verdict
        return None


def _match_longest_rules(batches: Batches) -> Batches:
    """Annotate each URL with its longest matching rule. Input rows must be sorted by key."""
    rule_stack: list[_HostRules] = []
    for batch in batches:
        rule_names, verdicts = [], []
        columns = (
            batch[name].to_numpy(False) for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while rule_stack and not key.startswith(rule_stack[-1].key):
                rule_stack.pop()
            if verdict:
                if not rule_stack or rule_stack[-1].key != key:
                    rule_stack.append(_HostRules(key, host))
                rule_stack[-1].add(path, verdict)
                continue
            matches = filter(
                None, (rules.longest_match(path) for rules in reversed(rule_stack))
            )
            name, verdict = max(
                matches, key=lambda match: len(match[0]), default=(None, None)
            )
            rule_names.append(name)
            verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        urls = urls.append_column("rule", pa.array(rule_names, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


@stores_result
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule`` and ``verdict`` columns of ``pages``.

    The host is the part of ``url`` from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased; the path follows up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. All rows are preserved, including duplicates. Every column of ``pages`` is
    shuffled, so pass only the columns you need.

    A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties broken by the longer host, then
    by ``block``. Unmatched URLs get the ``default`` verdict. A null rule path matches every path.
    Rules with a null host, or a verdict other than ``allow`` or ``block``, are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row"),
        _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        shiftrightunsigned(xxhash64(monotonically_increasing_id()), 1).alias("salt"),
    )
    urls = save(parsed.select("*", _host_key(col("host"))))
    boundaries = pages.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(urls)
    )

    @pandas_udf("int")
    def get_partition_id(keys: pd.Series, salts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                bisect_left(boundaries.value, salted_key)
                for salted_key in zip(keys, salts)
            ]
        )

    # "/" sorts immediately after ".", so this is the exclusive upper bound of a rule's interval.
    upper_bound = expr("concat(left(key, length(key) - 1), '/')")
    replicated_rules = (
        rules.where(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii(col("host")).alias("host"), expr("coalesce(path, '') AS path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .select("*", _host_key(col("host")))
        .withColumns(
            {
                "low": get_partition_id("key", lit(-1)),
                "high": get_partition_id(upper_bound, lit(-1)),
            }
        )
        .selectExpr(
            "host", "path", "verdict", "key", "explode(sequence(low, high)) AS range"
        )
    )
    merged = (
        urls.rows.withColumn("range", get_partition_id("key", "salt"))
        .drop("salt")
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartitionById(len(boundaries.value) + 1, "range")
        .sortWithinPartitions("key", col("verdict").isNull())
    )
    schema = merged.selectExpr(
        "row", "host", "path", "verdict AS rule", "verdict"
    ).schema
    classified = merged.mapInArrow(_match_longest_rules, schema).fillna(
        {"verdict": default}
    )
    return classified.select("row.*", "host", "path", "rule", "verdict")

"""Mix sources at target weights using hash-threshold sampling. No Python runs on executors.

Each document gets a sampling hash (the ``ticket`` column) from its id and text. A source is
repeated in full as many times as its target allows, and the remainder is filled by documents whose
hash is below a threshold. The threshold comes from a histogram of sizes over the hash's leading
bits: only the bucket in which the budget runs out is refined, using the next bits. Documents are
never sorted, and samples are nested: a larger budget includes everything a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from linkweave.llm.tables import WORD_PATTERN, doc_id, save, text_or_empty
from linkweave.operators.skew import HotKeys
from linkweave.sources.scratch import stores_result

MAX_REPEATS = 3

_TICKET_BITS, _BUCKET_BITS = 60, 12
_NUM_COPIES_SQL = "passes + if(ticket < threshold, 1, 0)"


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), doc_id(), text_or_empty())
    return shiftrightunsigned(doc_hash, 64 - _TICKET_BITS).alias("ticket")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Materialize ``(doc_id, origin, size, ticket)``, the only columns needed for sampling."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    return save(docs.select(doc_id(), _source_key(), size, _sampling_hash(seed))).rows


@stores_result
def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in source code point order, nulls last."""
    sources = save(
        docs.selectExpr("string(source) AS source", "0 AS corpus").distinct()
    ).rows
    numbered = HotKeys.of(sources, "corpus").number(sources, [asc_nulls_last("source")])
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: allocate the budget by weight, redistributing any excess over a cap."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - capped_size) / uncapped_weight) <= scale
        ):
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _compute_sampling_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return ``(origin, threshold)``: the hash cutoff whose sample size is nearest ``budget``."""
    bucket_window = Window.partitionBy("origin").orderBy("bucket")
    is_resolved = expr("lowest = highest OR budget = 0")
    unresolved = budgets.withColumn("parent", lit(0))
    resolved = []
    for shift in range(_TICKET_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            sized.filter("size > 0")
            .withColumn("parent", shiftright("ticket", shift + _BUCKET_BITS))
            .join(unresolved, ["origin", "parent"])
            .groupBy("origin", "budget", shiftright("ticket", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("ticket").alias("lowest"),
                F.max("ticket").alias("highest"),
            )
        )
        remaining_budget = col("budget") - (
            F.sum("size").over(bucket_window) - col("size")
        )
        boundary = save(
            histogram.withColumn("budget", remaining_budget).filter(
                "0 <= budget AND budget < size"
            ),
            n_unsettled=count_if(~is_resolved),
        )
        resolved.append(boundary.rows.filter(is_resolved))
        if not boundary.metrics["n_unsettled"]:
            break
        unresolved = boundary.rows.filter(~is_resolved)
        unresolved = unresolved.selectExpr("origin", "budget", "bucket AS parent")
    boundaries = reduce(DataFrame.unionByName, resolved)
    return boundaries.selectExpr(
        "origin", "lowest + if(2 * budget >= size, 1, 0) AS threshold"
    )


@stores_result
def _build_sampling_plan(
    sized: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return each source's sampling plan: ``(origin, source_size, target, passes, threshold)``."""
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = save(
        sized.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0))),
        total=F.sum("source_size"),
    )
    budget = share * (sources.metrics["total"] or 0)
    targets = _with_targets(sources.rows, budget, max_repeats).withColumn(
        "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr("origin", "target - passes * source_size AS budget")
    thresholds = _compute_sampling_thresholds(sized, remainders.filter("budget > 0"))
    return (
        targets.drop("weight")
        .join(thresholds, "origin", "left")
        .fillna({"threshold": 0})
    )


@stores_result
def mix_counts(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's copy count as ``(doc_id, source, size, source_size, target, copies)``.

    Sizes are word counts. A budget of ``share`` of all words is split across sources by ``weights``
    ``(source, weight)``, with each source capped at ``max_repeats`` times its size. Documents are
    never split, and a source misses its target by at most half a document.

    Null text has size 0, and a null source is treated like any other. Sources with no words or no
    positive weight are excluded; if a source has several weights, the largest is used. Duplicate
    rows all count and share a sampling hash, so they are sampled together as one document.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    return doc_sizes.join(
        _build_sampling_plan(doc_sizes, weights, share, max_repeats), "origin"
    ).selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"{_NUM_COPIES_SQL} AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` as many times as its copy count from :func:`mix_counts`.

    The texts are not shuffled unless there are too many sources for Spark to broadcast.
    """

    @stores_result
    def build_plan() -> DataFrame:
        return _build_sampling_plan(
            _compute_doc_sizes(docs, seed), weights, share, max_repeats
        )

    docs_with_plan = docs.select(
        _source_key(), _sampling_hash(seed), struct("*").alias("row")
    ).join(build_plan(), "origin")
    return docs_with_plan.selectExpr(
        "row", f"explode(array_repeat(0, int({_NUM_COPIES_SQL})))"
    ).select("row.*")

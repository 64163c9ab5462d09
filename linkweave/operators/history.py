"""History of mutual links and their connected components, from a dump and its change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    lit,
    lpad,
    struct,
    substring_index,
)

from linkweave.functions.changes import utc_date
from linkweave.operators.changes import to_link_versions
from linkweave.operators.components import complete_labels, connected_components
from linkweave.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    LinkResolver,
    pair_edges,
)
from linkweave.operators.propagation import propagate_labels
from linkweave.operators.skew import HotKeys, join_endpoints, skew_join
from linkweave.sources.scratch import stored, stores_result
from linkweave.sources.snapshots import Snapshots
from linkweave.sources.tables import Dump

# If label propagation has not converged after this many rounds, finish with graph contraction.
PROPAGATION_ROUNDS = 6

_SIGN_BIT = -(1 << 63)


def _with_preceding_totals(
    df: DataFrame, keys: list[str], agg_func: Callable[[str], Column], *columns: str
) -> DataFrame:
    """Add ``earlier_<column>``: ``agg_func`` over the key's rows before ``changed_at``.

    ``df`` must be materialized and ``agg_func`` associative. Null timestamps sort first. The window
    is partitioned by key and day, and seeded with a row that aggregates all previous days, so a
    hot key's history is spread over many tasks.
    """
    df = df.withColumn("day", utc_date("changed_at"))
    daily = df.groupBy(*keys, "day").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    frame = (Window.unboundedPreceding, -1)
    past_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(*frame)
    seed_rows = daily.withColumns(
        {name: agg_func(name).over(past_days) for name in columns}
    )
    same_day = (
        Window.partitionBy(*keys, "day")
        .orderBy("is_row", "changed_at")
        .rowsBetween(*frame)
    )
    return (
        df.withColumn("is_row", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {f"earlier_{name}": agg_func(name).over(same_day) for name in columns}
        )
        .filter("is_row")
        .drop("is_row", "day")
    )


def _link_count_deltas(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each change's delta (``step``) to a link's row count, starting from ``links``."""
    latest = F.max(struct("changed_at", "change_id", "is_present")).alias("version")
    versions = stored(
        to_link_versions(changes).groupBy(*LINK_COLUMNS, "changed_at").agg(latest)
    )
    changed_links = links.join(
        versions.select(LINK_COLUMNS).distinct(), LINK_COLUMNS, "semi"
    )
    initial_counts = changed_links.groupBy(LINK_COLUMNS).agg(count("*").alias("n_rows"))
    with_previous = _with_preceding_totals(versions, LINK_COLUMNS, F.max, "version")
    joined = HotKeys.of(versions, *LINK_COLUMNS).join(
        with_previous, initial_counts, "left"
    )
    delta = expr(
        "int(version.is_present) - coalesce(int(earlier_version.is_present), n_rows, 0)"
    )
    return stored(
        joined.select(*LINK_COLUMNS, "changed_at", delta.alias("step")).filter(
            "step <> 0"
        )
    )


def _pair_count_deltas(dump: Dump, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the initial link counts per pair, and their deltas per timestamp.

    ``up`` counts links from ``page_a`` and ``down`` counts links to it. The initial counts cover
    only pairs that are mutual in the dump or affected by a change (``is_touched``).
    """
    resolver = LinkResolver.stored_for(dump)
    links = dump.pagelinks.select(LINK_COLUMNS).dropna()
    if HotKeys.of(links, *LINK_COLUMNS):
        links = stored(links.distinct())
    deltas = stored(
        resolver.resolve(_link_count_deltas(links, changes), "changed_at", "step")
    )
    pair_keys = [
        expr("least(src, dst) AS page_a"),
        expr("greatest(src, dst) AS page_b"),
    ]
    directions = {"up": "src < dst", "down": "src > dst"}
    sums = [
        expr(f"sum(if({cond}, step, 0)) AS {name}") for name, cond in directions.items()
    ]
    dump_edges = resolver.move_ends(links, keep_repeats=True).filter("src <> dst")
    initial_counts = (
        dump_edges.selectExpr("src", "dst", "1L AS step", "false AS is_touched")
        .union(
            deltas.selectExpr(
                "src", "dst", "nvl2(changed_at, 0, step)", "isnotnull(changed_at)"
            )
        )
        .groupBy(pair_keys)
        .agg(*sums, bool_or("is_touched").alias("is_touched"))
        .filter("is_touched OR (up > 0 AND down > 0)")
    )
    pair_deltas = (
        deltas.filter("changed_at IS NOT NULL")
        .groupBy(*pair_keys, "changed_at")
        .agg(*sums)
    )
    return stored(initial_counts), pair_deltas


@stores_result
def pair_periods(dump: Dump, changes: DataFrame) -> DataFrame:
    """Return mutual links' validity periods ``(page_a, page_b, period_no, valid_from, valid_to)``.

    ``valid_from`` is inclusive, and null if the pair is mutual in the dump. ``valid_to`` is
    exclusive, and null for an open period. Changes with the same timestamp apply atomically, so
    periods are never empty or adjacent. Only pairs affected by a change are sorted by time.
    """
    initial_counts, deltas = _pair_count_deltas(dump, changes)
    affected = initial_counts.filter("is_touched AND up + down > 0").drop("is_touched")
    timeline = stored(affected.unionByName(deltas, allowMissingColumns=True))
    running_totals = _with_preceding_totals(timeline, PAIR_COLUMNS, F.sum, "up", "down")
    transitions = stored(
        running_totals.fillna(0, ["earlier_up", "earlier_down"])
        .withColumn(
            "opens", expr("int(earlier_up + up > 0 AND earlier_down + down > 0)")
        )
        .filter("opens <> int(earlier_up > 0 AND earlier_down > 0)")
        .select(*PAIR_COLUMNS, "changed_at", "opens")
    )
    periods = (
        _with_preceding_totals(transitions, PAIR_COLUMNS, F.sum, "opens")
        .groupBy(
            *PAIR_COLUMNS, expr("int(coalesce(earlier_opens, 0) + opens) AS period_no")
        )
        .agg(
            expr("max(if(opens = 1, changed_at, NULL)) AS valid_from"),
            expr("max(if(opens = 0, changed_at, NULL)) AS valid_to"),
        )
    )
    unchanged = initial_counts.filter("NOT is_touched").selectExpr(
        *PAIR_COLUMNS, "1 AS period_no"
    )
    return periods.unionByName(unchanged, allowMissingColumns=True)


def _is_valid_at_end_of(day: Column) -> Column:
    has_started = col("valid_from").isNull() | (utc_date("valid_from") <= day)
    return has_started & (col("valid_to").isNull() | (utc_date("valid_to") > day))


def pairs_by_day(periods: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return ``(as_of_date, page_a, page_b)`` for the pairs valid at the end of each UTC day.

    ``days`` must not contain duplicates.
    """
    daily = periods.withColumn("as_of_date", explode(lit(list(days))))
    return daily.filter(_is_valid_at_end_of(col("as_of_date"))).select(
        "as_of_date", *PAIR_COLUMNS
    )


def _encode_dated_vertex(vertex: Column) -> Column:
    """Encode ``as_of_date`` and ``vertex`` as a string key that preserves id order within a day."""
    hex_id = lpad(F.hex(vertex.bitwiseXOR(_SIGN_BIT)), 16, "0")
    return concat_ws("/", "as_of_date", hex_id)


def _decode_dated_vertex(column: str) -> Column:
    encoded_id = conv(substring_index(column, "/", -1), 16, -10).cast("long")
    return encoded_id.bitwiseXOR(_SIGN_BIT).alias(column)


def _daily_merges(
    pairs: DataFrame, base: DataFrame, snapshots: Snapshots | None
) -> DataFrame:
    """Label each day's ``pairs``, with every ``base`` component contracted to a single vertex."""
    labelled_pairs = join_endpoints(
        stored(pairs.toDF("as_of_date", "src", "dst")), base, "left"
    )
    keys = [
        _encode_dated_vertex(coalesce(f"{end}_component", end)).alias(end)
        for end in ("src", "dst")
    ]
    edges = stored(labelled_pairs.select(keys).filter("src <> dst").distinct())
    result = propagate_labels(edges, PROPAGATION_ROUNDS, snapshots)
    labels = (
        result.labels if result.converged else complete_labels(result.labels, edges)
    )
    day = substring_index("vertex", "/", 1).cast("date").alias("as_of_date")
    return stored(
        labels.select(
            day, _decode_dated_vertex("vertex"), _decode_dated_vertex("component")
        )
    )


@stores_result
def components_by_day(
    periods: DataFrame, days: Sequence[date], snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute end-of-day ``(as_of_date, vertex, component)`` from materialized ``periods``.

    Nearly all pairs are valid on every day, and these are labelled once. The rest form one small
    graph per day. Those graphs are labelled together, checkpointing to ``snapshots``.
    """
    is_stable = _is_valid_at_end_of(lit(min(days))) & _is_valid_at_end_of(
        lit(max(days))
    )
    base = connected_components(pair_edges(periods.filter(is_stable)))
    merges = _daily_merges(
        pairs_by_day(periods.filter(~is_stable), days), base, snapshots
    )
    component_by_day = expr(
        "map_from_entries(collect_list(struct(as_of_date, component)))"
    )
    label_mappings = (
        merges.groupBy("vertex").agg(component_by_day).toDF("component", "merged")
    )
    label_expr = "coalesce(try_element_at(merged, as_of_date), component) AS component"
    return (
        skew_join(base, label_mappings, "component", "left")
        .withColumn("as_of_date", explode(lit(list(days))))
        .selectExpr("as_of_date", "vertex", label_expr)
        .unionByName(merges.join(base, "vertex", "anti"))
    )


def sizes_by_day(labels: DataFrame) -> DataFrame:
    """Return the component sizes ``(as_of_date, component, size)`` of daily labels."""
    return labels.groupBy("as_of_date", "component").agg(count("*").alias("size"))


def with_daily_sizes(labels: DataFrame) -> DataFrame:
    """Add sizes to materialized daily labels, giving ``(as_of_date, vertex, component, size)``."""
    hot_components = HotKeys.of(labels, "as_of_date", "component")
    with_sizes = hot_components.look_up(labels, stored(sizes_by_day(labels)))
    return with_sizes.select("as_of_date", "vertex", "component", "size")

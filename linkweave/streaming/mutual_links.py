"""Mutual link detection over a stream of raw links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from linkweave.operators.links import LINK_COLUMNS, PAIR_COLUMNS, LinkResolver
from linkweave.session import settings
from linkweave.sources.schemas import EDGE_LIST, MUTUAL_LINKS, PAGELINKS
from linkweave.sources.scratch import scratch_scope
from linkweave.sources.workspace import Workspace, create_empty_df
from linkweave.streaming.base import FileStreamJob, QueryChain

# The state holds every edge ever seen, so use RocksDB to keep it on disk and upload only deltas.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# Changelog checkpointing speeds up frequent batches, but each restart replays the log row by row.
_CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class PairingStream(FileStreamJob):
    """Emits each mutual pair ``(page_a, page_b)`` once, in the batch where its second edge arrives.

    Each page pair has one state row, holding the batch timestamp at which each direction was first
    seen. Spark reuses the timestamp when it replays a batch, so exactly one batch matches its own
    timestamp in a row with both directions set, and earlier output is never read. The two
    directions may arrive arbitrarily far apart, so the state has no watermark.
    """

    name = "streamed_mutual_links"
    schema = EDGE_LIST

    def __init__(self, inbox: str, workspace: Workspace) -> None:
        super().__init__(inbox, workspace)
        self._output = workspace.location(self.name)

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        with settings(
            self.workspace.spark,
            {**_STATE_SETTINGS, _CHANGELOG_CHECKPOINTING: bool(every)},
        ):
            return super().start(every, max_files)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pair_key = [
            expr("least(src, dst) AS page_a"),
            expr("greatest(src, dst) AS page_b"),
        ]
        return (
            stream_df.filter("src <> dst")
            .withColumn("now", current_timestamp())
            .groupBy(pair_key)
            .agg(
                expr("first(if(src < dst, now, NULL), true) AS up_since"),
                expr("first(if(src > dst, now, NULL), true) AS down_since"),
            )
            .filter("up_since IS NOT NULL AND down_since IS NOT NULL")
            .filter(current_timestamp().isin(col("up_since"), col("down_since")))
            .select(PAIR_COLUMNS)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet((self._output / f"batch_id={batch_id}").uri, "overwrite")

    def result(self) -> DataFrame:
        spark = self.workspace.spark
        if not self._output.exists():
            return create_empty_df(spark, MUTUAL_LINKS)
        return (
            spark.read.schema(MUTUAL_LINKS)
            .parquet(self._output.uri)
            .select(PAIR_COLUMNS)
        )


class MutualLinkStream(FileStreamJob):
    """Resolves incoming raw links to edges and stages them for a :class:`PairingStream`.

    The plan of a stateful query is fixed at startup. Links are therefore resolved in a separate
    query, which samples each batch to detect its hot targets. A replayed batch writes duplicate
    edges, which the pairing query deduplicates.
    """

    name = "streamed_edges"
    schema = PAGELINKS

    def __init__(
        self, inbox: str, workspace: Workspace, resolver: LinkResolver
    ) -> None:
        super().__init__(inbox, workspace)
        self._resolver = resolver.stored()
        staging_dir = workspace.location(self.name)
        staging_dir.make_folder()
        self.pairing = PairingStream(staging_dir.uri, workspace)

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> QueryChain:
        resolver_query = super().start(every, max_files)
        if not every:
            resolver_query.awaitTermination()
        return QueryChain(resolver_query, self.pairing.start(every))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(LINK_COLUMNS).dropna()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            edges = self._resolver.narrowed_to(batch_df).resolve(batch_df)
            edges.write.parquet(self.pairing.inbox, "append")

    def result(self) -> DataFrame:
        return self.pairing.result()

"""Block-partitioned graph with columnar message passing between blocks.

When every vertex sends along every edge in every superstep, shuffling one row per message costs
several times the payload size. Instead, edges are partitioned into cached blocks of bounded size.
Each step combines a block's messages by receiver, and Spark shuffles one compressed packet per pair
of blocks. Receiver IDs are sent once; later messages identify their receiver by a ``slot`` index.

Edges are partitioned by source. A hub would skew its block, so its edges are partitioned by target
instead, and messages to it are broadcast to every block.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, pmod, when, xxhash64
from pyspark.sql.types import DataType, StructType

from linkweave.operators.graph import step_settings
from linkweave.operators.skew import HotKeys
from linkweave.session import SHUFFLE_PARTITIONS, settings
from linkweave.sources.schemas import build_schema
from linkweave.sources.scratch import ScratchTable, store

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of steps per Spark job before packets are materialized to truncate the lineage.
_STEPS_PER_JOB = 10
# Broadcast address: the packet is delivered to every block.
_ALL_BLOCKS = -1
_PACKET_SCHEMA = "address int, sender int, kind string, n_rows long, content binary"
_PACKET_TYPES = {
    "address": "int32",
    "sender": "int32",
    "kind": "string",
    "n_rows": "int64",
    "content": "binary",
}


def _serialize_table(table: pa.Table) -> bytes:
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT" if field.type == pa.float64() else "DELTA_BINARY_PACKED"
        )
        for field in table.schema
        if field.type in (pa.float64(), pa.int64(), pa.int32())
    }
    sink = pa.BufferOutputStream()
    write_options = {"use_dictionary": False, "write_statistics": False}
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def _encode_packets(
    sender: int, payloads: Iterable[tuple[str, int, pa.Table]]
) -> pa.Table:
    """Serialize each ``(kind, address, table)`` into one packet row for the shuffle."""
    rows = [
        (address, sender, kind, len(table), _serialize_table(table))
        for kind, address, table in payloads
    ]
    records = [dict(zip(_PACKET_TYPES, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(_PACKET_TYPES))


def _decode_packets(*packets: pa.Table) -> dict[str, dict[tuple[int, int], pa.Table]]:
    """Deserialize ``packets`` into tables keyed by kind, then by sorted ``(address, sender)``."""
    tables_by_kind = defaultdict(dict)
    rows = [
        row
        for table in packets
        for row in zip(*(table[name] for name in _PACKET_TYPES))
    ]
    for address, sender, kind, _, content in rows:
        table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
            use_threads=False
        )
        tables_by_kind[kind.as_py()][address.as_py(), sender.as_py()] = table
    return defaultdict(
        dict,
        {kind: dict(sorted(tables_by_kind[kind].items())) for kind in tables_by_kind},
    )


def _split_by_address(
    kind: str, table: pa.Table, addresses: np.ndarray
) -> Iterator[tuple[str, int, pa.Table]]:
    """Split ``table`` into one slice per address. ``addresses`` must be in ascending order."""
    starts = np.flatnonzero(np.diff(addresses, prepend=_ALL_BLOCKS - 1))
    for start, end in zip(starts, [*starts[1:], len(table)]):
        yield kind, int(addresses[start]), table[start:end]


def _pack_edges(key: tuple, edges: pa.Table) -> pa.Table:
    """Index a block's edge endpoints and send the slot-to-vertex mappings to receiving blocks."""
    block_id = key[0].as_py()
    endpoint_cols = ["src_address", "src", "dst_address", "dst"]
    sources = (
        edges.group_by(endpoint_cols[:2], use_threads=False)
        .aggregate([])
        .sort_by("src")
    )
    targets = edges.group_by(endpoint_cols[2:], use_threads=False).aggregate([])
    targets = targets.sort_by([(name, "ascending") for name in endpoint_cols[2:]])
    indexed_edges = (
        edges.drop_columns(["block", *endpoint_cols])
        .append_column("slot", pc.index_in(edges["dst"], targets["dst"]))
        .append_column("sender", pc.index_in(edges["src"], sources["src"]))
        .sort_by([("slot", "ascending"), ("sender", "ascending")])
    )
    key_changed = (
        np.diff(indexed_edges[name].to_numpy(), prepend=-1) != 0
        for name in ("slot", "sender")
    )
    indexed_edges = indexed_edges.filter(np.logical_or(*key_changed))
    weights = (
        indexed_edges["weight"].to_numpy()
        if "weight" in indexed_edges.column_names
        else None
    )
    degree = np.bincount(indexed_edges["sender"].to_numpy(), weights)
    degrees = pa.table({"vertex": sources["src"], "degree": degree})
    target_ids = pa.table({"vertex": targets["dst"]})
    addresses = targets["dst_address"]
    payloads = [
        ("edges", block_id, indexed_edges),
        ("slots", block_id, pa.table({"address": addresses})),
        ("sources", block_id, degrees),
        *_split_by_address("receivers", target_ids, addresses.to_numpy()),
    ]
    if hubs := degrees.filter(pc.equal(sources["src_address"], _ALL_BLOCKS)):
        payloads.append(("hubs", _ALL_BLOCKS, hubs))
    return _encode_packets(block_id, payloads)


def _pack_marks(key: tuple, marks: pa.Table) -> pa.Table:
    return _encode_packets(
        0, [("marks", key[0].as_py(), marks.drop_columns("address"))]
    )


def _concat_tables(tables: Iterable[pa.Table]) -> pa.Table | None:
    return pa.concat_tables(table_list) if (table_list := list(tables)) else None


class Block:
    """A task's view of one block during a step. Vertices are referenced by index into ``ids``.

    ``edges`` is ``(slot, sender, ...)`` sorted by slot, and ``degree`` is each vertex's out-degree
    or total outgoing ``weight``. ``marks`` (vertex attributes) and ``heard`` (incoming messages)
    are ``(vertex, ...)`` rows. These two, ``kept`` (local state) and ``shared`` (broadcast rows)
    are ``None`` if nothing was received.
    """

    def __init__(self, block_id: int, *packets: pa.Table) -> None:
        decoded = _decode_packets(*packets)
        local_key = (block_id, block_id)
        kinds = ("sources", "hubs", "receivers")
        vertex_tables = {
            (kind, *key): table
            for kind in kinds
            for key, table in decoded[kind].items()
        }
        vertex_ids = pa.concat_arrays(
            [table["vertex"].combine_chunks() for table in vertex_tables.values()]
        )
        vertex_ids = vertex_ids.dictionary_encode()
        offsets = np.cumsum([len(table) for table in vertex_tables.values()])
        local_indices = dict(
            zip(vertex_tables, np.split(vertex_ids.indices.to_numpy(), offsets))
        )

        self._number = block_id
        self.ids = vertex_ids.dictionary
        self.degree = np.zeros(len(self.ids))
        # Hubs are replicated to every block and owned by block 0.
        self.is_own = np.ones(len(self.ids), bool)
        for (kind, address, sender), indices in local_indices.items():
            if kind == "sources" or (kind == "hubs" and sender != block_id):
                self.degree[indices] += vertex_tables[kind, address, sender][
                    "degree"
                ].to_numpy()
            if kind == "hubs":
                self.is_own[indices] = block_id == 0

        def resolve_slots(key: tuple[int, int], messages: pa.Table) -> pa.Table:
            indices = local_indices[("receivers", *key)][messages["slot"].to_numpy()]
            return messages.drop_columns("slot").append_column(
                "vertex", pa.array(indices)
            )

        self.edges = decoded["edges"].get(local_key)
        self._slots = decoded["slots"].get(local_key)
        self.heard = _concat_tables(
            resolve_slots(*item) for item in decoded["messages"].items()
        )
        self.kept = decoded["kept"].get(local_key)
        self.shared = _concat_tables(decoded["shared"].values())
        self.marks = _concat_tables(decoded["marks"].values())
        if self.marks:
            indices = pc.index_in(self.marks["vertex"], self.ids)
            indexed_marks = self.marks.drop_columns("vertex").append_column(
                "vertex", indices
            )
            self.marks = indexed_marks.filter(indices.is_valid())

    def outgoing(self, result: StepResult) -> Iterator[tuple[str, int, pa.Table]]:
        """Split a step's ``result`` by destination address, rebasing slots to 0 for each address."""
        if result.kept is not None:
            yield "kept", self._number, result.kept
        if result.shared is not None:
            yield "shared", _ALL_BLOCKS, result.shared
        if result.messages:
            addresses = self._slots["address"].to_numpy()
            slots = result.messages["slot"].to_numpy()
            for kind, address, part in _split_by_address(
                "messages", result.messages, addresses[slots]
            ):
                first_slot = np.searchsorted(addresses, np.int32(address))
                relative_slots = pa.array(
                    part["slot"].to_numpy() - first_slot, pa.int32()
                )
                yield kind, address, part.drop_columns("slot").append_column(
                    "slot", relative_slots
                )


class StepResult(NamedTuple):
    """One block's output from a step, available to the next step through its :class:`Block`.

    ``messages`` is ``(slot, ...)`` sorted by slot. ``kept`` is state carried over within the same
    block, and ``shared`` is a small table broadcast to all blocks.
    """

    messages: pa.Table | None = None
    kept: pa.Table | None = None
    shared: pa.Table | None = None


Step = Callable[[Block], StepResult]


class BlockGraph:
    """Context manager that packs ``(src, dst, ...)`` edges into cached blocks.

    ``edges`` should be cheap to scan; duplicate edges count once. ``n_rows`` determines the block
    count: pass the number of edges, or less if steps need little memory. ``marks`` holds
    ``(vertex, ...)`` attributes that are available to every step in the vertex's block.
    """

    def __init__(
        self, edges: DataFrame, n_rows: int, marks: DataFrame | None = None
    ) -> None:
        self._spark = edges.sparkSession
        self._settings = step_settings(self._spark, n_rows)
        self._n_blocks = self._settings[SHUFFLE_PARTITIONS]
        self._id_type = edges.selectExpr("coalesce(src, dst)").schema[0].dataType
        self._hubs = HotKeys.of(edges.selectExpr("src AS vertex"), "vertex")
        edges = edges.withColumns(
            {endpoint: col(endpoint).cast(self._id_type) for endpoint in ("src", "dst")}
        )
        is_hub = col("src_address") == _ALL_BLOCKS
        block_id = when(is_hub, self._home("dst")).otherwise(col("src_address"))
        partitioned = self._with_address(edges, "src", "src_address").withColumn(
            "block", block_id
        )
        partitioned = partitioned.drop("src_address").repartitionById(
            self._n_blocks, "block"
        )
        for endpoint in ("src", "dst"):
            partitioned = self._with_address(
                partitioned, endpoint, f"{endpoint}_address"
            )
        packets = partitioned.groupBy("block").applyInArrow(_pack_edges, _PACKET_SCHEMA)
        if marks is not None:
            packets = packets.union(self.marking(marks))
        with settings(self._spark, self._settings):
            self._blocks = self._delivered(packets).persist()

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def marking(self, marks: DataFrame) -> DataFrame:
        """Encode ``(vertex, ...)`` rows as packets that the receiving step sees as ``marks``."""
        addressed = self._with_address(
            marks.dropna(subset="vertex"), "vertex", "address"
        )
        return addressed.groupBy("address").applyInArrow(_pack_marks, _PACKET_SCHEMA)

    def advance(
        self, packets: DataFrame | None, step: Step, n_steps: int = 1
    ) -> DataFrame:
        """Run ``n_steps`` steps from the optional input ``packets`` and return the output packets."""

        def run_step(block_id: int, block: Block | None) -> pa.Table:
            return _encode_packets(
                block_id, block.outgoing(step(block)) if block else []
            )

        checkpoint = None
        for step_idx in range(n_steps):
            if step_idx and not step_idx % _STEPS_PER_JOB:
                checkpoint = self._store(packets, checkpoint)
                packets = checkpoint.rows
            packets = self._apply(packets, run_step, _PACKET_SCHEMA)
        return packets

    def settle(self, packets: DataFrame, step: Step) -> DataFrame:
        """Run ``step`` until it sends no more messages and return the materialized packets."""
        n_messages = expr("sum(if(kind = 'messages', n_rows, 0))")
        checkpoint = None
        while checkpoint is None or checkpoint.metrics["n_messages"]:
            packets = self.advance(packets, step, _STEPS_PER_JOB)
            checkpoint = self._store(packets, checkpoint, n_messages=n_messages)
            packets = checkpoint.rows
        return packets

    def finish(
        self,
        packets: DataFrame,
        compute_columns: Callable[[Block], dict],
        **column_types: DataType,
    ) -> ScratchTable:
        """Materialize one ``(vertex, ...)`` row per vertex, with values from ``compute_columns``."""

        def build_output(_: int, block: Block | None) -> pa.Table:
            if not block:
                return pa.table({})
            return pa.table({"vertex": block.ids, **compute_columns(block)}).filter(
                block.is_own
            )

        return self._store(
            self._apply(
                packets,
                build_output,
                build_schema(vertex=self._id_type, **column_types),
            )
        )

    def _home(self, vertex_col: str) -> Column:
        return pmod(xxhash64(col(vertex_col).cast(self._id_type)), self._n_blocks).cast(
            "int"
        )

    def _with_address(
        self, df: DataFrame, vertex_col: str, address_col: str
    ) -> DataFrame:
        flagged = self._hubs.flag(
            df.withColumnRenamed(vertex_col, "vertex"), address_col
        )
        address = when(col(address_col), _ALL_BLOCKS).otherwise(self._home("vertex"))
        return flagged.withColumn(address_col, address).withColumnRenamed(
            "vertex", vertex_col
        )

    def _delivered(self, packets: DataFrame) -> DataFrame:
        target_blocks = f"if(address = {_ALL_BLOCKS}, sequence(0, {self._n_blocks - 1}), array(address))"
        replicated = packets.withColumn("block", explode(expr(target_blocks)))
        return replicated.repartitionById(self._n_blocks, "block")

    def _apply(
        self, packets: DataFrame | None, block_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        def process_block(
            key: tuple, cached: pa.Table, *incoming: pa.Table
        ) -> pa.Table:
            block_id = key[0].as_py()
            has_vertices = {*cached["kind"].to_pylist()} - {"marks"}
            return block_fn(
                block_id, Block(block_id, cached, *incoming) if has_vertices else None
            )

        blocks = self._blocks.toDF(*self._blocks.columns).groupBy("block")
        if packets is None:
            return blocks.applyInArrow(
                lambda key, cached: process_block(key, cached), schema
            )
        cogrouped = blocks.cogroup(self._delivered(packets).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, cached, incoming: process_block(key, cached, incoming), schema
        )

    def _store(
        self, df: DataFrame, previous: ScratchTable | None = None, **metrics: Column
    ) -> ScratchTable:
        with settings(self._spark, self._settings):
            table = store(df, **metrics)
        if previous:
            previous.release()
        return table

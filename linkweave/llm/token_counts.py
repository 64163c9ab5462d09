"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are split into blocks, and each block is scanned for that id independently. This resolves
every document except the first in each block, which may start many blocks earlier. A prefix scan
over one summary row per block then gives its start offset and the number of preceding documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from linkweave.llm.arrays import Batches
from linkweave.llm.files import resolve
from linkweave.llm.tables import save
from linkweave.sources.scratch import stores_result

BLOCK_TOKENS = 8 << 20
_BLOCKS_PER_TASK = 8


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(path, length)`` for the files in a directory or glob, without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def _blocks(files: DataFrame, bytes_per_token: int, block_tokens: int) -> DataFrame:
    """Split each file into token ranges, returning ``(path, first, size, is_last)``."""
    sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    return (
        sizes.selectExpr("path", f"length DIV {bytes_per_token} AS total")
        .filter("total > 0")
        .selectExpr("*", f"explode(sequence(0L, total - 1, {block_tokens}L)) AS first")
        .selectExpr(
            "path",
            "first",
            f"least({block_tokens}, total - first) AS size",
            f"first + {block_tokens} >= total AS is_last",
        )
    )


def _find_document_ends(
    blocks: DataFrame, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Find the document end offsets in each block.

    Returns ``(path, first, ends, limit)``, where ``limit`` is the block's end offset. Tokens after
    a file's last separator form a final document that ends at ``limit``.
    """

    def scan_blocks(batches: Batches) -> Batches:
        for block in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve(block["path"])
            start, size = block["first"], block["size"]
            with filesystem.open_input_file(path) as file:
                raw = file.read_at(
                    size * token_dtype.itemsize, start * token_dtype.itemsize
                )
            tokens = np.frombuffer(raw, token_dtype, size)
            ends = np.flatnonzero(tokens == end_id)
            if block["is_last"] and tokens[-1] != end_id:
                ends = np.append(ends, size)
            row = [[block["path"]], [start], [start + ends], [start + size]]
            yield pa.record_batch(row, names=["path", "first", "ends", "limit"])

    return blocks.mapInArrow(
        scan_blocks, "path string, first long, ends array<long>, limit long"
    )


@stores_result
def count_tokens(
    files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return ``(path, position, start, n_tokens, is_terminated)`` for each document in the files.

    ``files`` has columns ``(path, length)`` with the length in bytes, and ``dtype`` is the NumPy
    dtype of a token id. ``position`` is the document's zero-based index in its file, ``start`` is
    its token offset, and ``n_tokens`` excludes its separator.

    Two consecutive separators delimit an empty document. Tokens after the last separator form an
    unterminated document, and trailing bytes that do not make a full token id are ignored. Empty
    files and rows with a null yield no documents. Duplicate paths are read once.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= end_id <= np.iinfo(token_dtype).max:
        raise ValueError(f"{end_id} is not an id of type {dtype}")
    if block_tokens < 1:
        raise ValueError("block_tokens must be at least 1")
    blocks = save(_blocks(files, token_dtype.itemsize, block_tokens))
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, blocks.n_rows // _BLOCKS_PER_TASK)
    doc_ends = save(
        _find_document_ends(blocks.rows.repartition(n_tasks), end_id, token_dtype)
    ).rows

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = doc_ends.selectExpr(
        "path", "first", "size(ends) AS n", "array_max(ends) AS last"
    )
    prefix_stats = summaries.select(
        "path",
        "first",
        coalesce(F.sum("n").over(preceding_blocks), lit(0)).alias("n_before"),
        coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    return (
        doc_ends.join(prefix_stats, ["path", "first"])
        .selectExpr("*", "posexplode(ends) AS (nth, end)")
        .withColumn("start", expr("coalesce(get(ends, nth - 1), end_before) + 1"))
        .selectExpr(
            "path",
            "n_before + nth AS position",
            "start",
            "end - start AS n_tokens",
            "end < limit AS is_terminated",
        )
    )

"""Component merging keeps a bounded number of edges in memory, regardless of partition size."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from linkweave.operators.components import _find_local_components, connected_components
from linkweave.session import MAX_ROWS_PER_TASK, settings
from tests.support import create_edges_df, collect_by_key, make_path_edges, rows

# Defined at module level because a memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_large_partition_is_merged_in_chunks(spark):
    edges = create_edges_df(spark, make_path_edges(range(1000))).coalesce(1)
    with settings(spark, {MAX_ROWS_PER_TASK: 400}):
        sizes = Counter(
            component for _, component in rows(_find_local_components(edges))
        )
        labels = collect_by_key(connected_components(edges))
    assert max(sizes.values()) == 201
    assert labels == dict.fromkeys(range(1000), 0)


def test_merge_peak_memory_is_bounded_by_chunk_size(spark, monkeypatch):
    edges = create_edges_df(spark, [])
    chunk_size = 100_000
    monkeypatch.setattr(edges, "mapInArrow", lambda func, schema: func)
    with settings(spark, {MAX_ROWS_PER_TASK: 2 * chunk_size}):
        merge = _find_local_components(edges)
    ids = np.random.default_rng(0).permutation(10 * chunk_size)
    batches = pa.table({"src": ids[::2], "dst": ids[1::2]}).to_batches(10_000)
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    tracemalloc.start()
    try:
        n_vertices = sum(len(batch) for batch in merge(iter(batches)))
        peak_bytes = tracemalloc.get_traced_memory()[1] + COUNTING_POOL.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    assert n_vertices == len(ids)
    assert peak_bytes < 128 * chunk_size

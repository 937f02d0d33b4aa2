"""Tests for peak memory usage of dot products between vectors and lists of vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfwise.functions import vectors


def test_peak_memory_stays_below_batch_size_for_long_lists():
    vector = {
        "size": 500,
        "indices": np.arange(500, dtype=np.int32),
        "values": np.ones(500),
    }
    query_vectors = pa.array(
        [vector | {"values": np.full(500, float(n))} for n in range(80)]
    )
    target_lists = pa.array([[vector] * 2 * n for n in range(80)])
    tracemalloc.start()
    dot_products = vectors._chunked_dot_products(query_vectors, target_lists)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert dot_products.to_pylist() == [[500.0 * n] * 2 * n for n in range(80)]
    assert peak_bytes < target_lists.nbytes / 3

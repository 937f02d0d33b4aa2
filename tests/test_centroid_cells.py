"""Tests for peak memory usage when finding the nearest centroids for a batch."""

import tracemalloc

import numpy as np

from shelfwise.search import methods, tiles


def test_peak_memory_stays_near_output_size_with_many_probes():
    points, centroids = np.random.default_rng(1).standard_normal((2, 1000, 8))
    tracemalloc.start()
    cells = methods._find_nearest_cells(
        points, centroids, np.array([1, 2000] + [650] * 998)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cells[0].as_py() == [np.argmax(centroids @ points[0]) * tiles.BANDS]
    assert cells.value_lengths().to_pylist()[1:3] == [1000, 650]
    assert peak_bytes < 1.5 * cells.nbytes

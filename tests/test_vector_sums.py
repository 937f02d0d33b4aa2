"""Tests for the memory usage of vector summation."""

import numpy as np
import pyarrow as pa

from shelfwise.functions.sparse import ENTRIES_PER_CHUNK
from shelfwise.operators import vectors
from tests.builders import VECTOR_TYPE
from tests.helpers import assert_rows, get_physical_plan, table


def test_vectors_are_not_sorted_before_shuffle(spark):
    rows = [(str(n % 2), (9, [n % 2], [1.0])) for n in range(100)]
    vectors_df = table(spark, rows, f"key string, vector {VECTOR_TYPE}")
    sums_df = vectors.sum_vectors(vectors_df, ["key"])
    assert "Sort" not in get_physical_plan(sums_df).split("Exchange")[1]
    assert_rows(sums_df, [("0", (9, [0], [50.0])), ("1", (9, [1], [50.0]))])


def test_batch_of_long_vectors_is_summed_in_chunks():
    vector = {"size": 4096, "indices": np.arange(4096), "values": np.ones(4096)}
    repeated_vectors = pa.record_batch(
        {field: [value] * 200 for field, value in vector.items()}
    )
    batch = pa.record_batch(
        {"key": [1] * 200, "vector": repeated_vectors.to_struct_array()}
    )
    chunks = list(vectors._split_batches([batch]))
    assert max(map(len, chunks)) * 4096 <= ENTRIES_PER_CHUNK
    (row,) = pa.Table.from_batches(
        vectors._sum_consecutive_keys(iter(chunks), 0.0)
    ).to_pylist()
    assert row["vector"]["values"] == [200.0] * 4096

"""Helpers that keep the memory use of Arrow tasks independent of partition and corpus size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20

# Estimated per-row overhead, so that empty rows also count towards the batch size.
ROW_BYTES = 64

# About 50 MB of short strings, and just below the size at which a dict next doubles its hash table.
MAX_CACHE_ENTRIES = 340_000


def slice_by_size(values: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of texts or lists that exceed ``limit`` bytes or elements by at most one row."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``limit`` bytes or elements of ``column``."""
    for batch in batches:
        # Workers are reused across tasks, and Arrow would retain the memory earlier tasks freed.
        pa.default_memory_pool().release_unused()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(batch[column], limit)
        )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, on which ``split`` and ``lower`` only recognize ASCII."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


class BoundedCache(dict):
    """A cache that memoizes ``compute`` for short keys and is cleared when it reaches capacity."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int = MAX_CACHE_ENTRIES) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value

"""Track the running top-k targets for a block of queries within one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HELD_PAIRS = 400_000
_PAIRS_PER_BATCH = 10_000
_DISTANCE_SORT_KEYS = [
    (name, "ascending") for name in ("query", "distance", "target_leader")
]


class TopKBuffer:
    """Buffers rows of ``Matches.pairs`` that closer targets may still evict from a query's top k.

    ``reach`` holds each query's current distance bound: no farther target can enter its top k.
    """

    def __init__(self, queries: pa.RecordBatch, max_distance: float) -> None:
        self.reach = np.full(queries.num_rows, float(max_distance))
        self._keys = queries["key"].take(np.arange(queries.num_rows))
        self._held: list[pa.RecordBatch] = []

    def add(self, pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add pairs to the buffer, flushing early if it is still too large after pruning."""
        for batch in pairs:
            self._held.append(batch)
            if (
                sum(map(len, self._held)) > 2 * _HELD_PAIRS
                and self._cut() > _HELD_PAIRS
            ):
                yield from self.release()
        self._cut()

    def release(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer, yielding all pairs in batches."""
        while self._held:
            batch = self._held.pop()
            for start in range(0, batch.num_rows, _PAIRS_PER_BATCH):
                yield batch.slice(start, _PAIRS_PER_BATCH)

    def _cut(self) -> int:
        if not self._held:
            return 0
        pairs = pa.concat_batches(self._held)
        self._held.clear()
        query_indices = pc.index_in(pairs["query_key"], self._keys)
        order = pc.sort_indices(
            pairs.append_column("query", query_indices), _DISTANCE_SORT_KEYS
        ).to_numpy()
        query = query_indices.to_numpy()[order]
        depth = pairs["depth"].to_numpy()[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        is_kth, in_top_k = rank == depth - 1, rank < depth
        np.minimum.at(
            self.reach, query[is_kth], pairs["distance"].to_numpy()[order[is_kth]]
        )
        top_pairs = pairs.drop_columns("place").take(order[in_top_k])
        self._held.append(top_pairs.append_column("place", pa.array(rank[in_top_k])))
        return top_pairs.num_rows

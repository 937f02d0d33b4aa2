"""T-occurrence search in one shard of an inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A query finds the sets that appear in at least T of its shingles' posting lists. All but the L
longest lists are merged with a heap, skipping sets that cannot appear in T - L of them. Only the
remaining candidates are looked up in the long lists by binary search.

Each posting list entry is a bitmap over a block of consecutive sets. Near duplicates are adjacent
within a shard, so a single heap step or probe covers a whole block of them.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

BLOCK_SETS = 128

# The paper's coefficient for the cost of a probe relative to a merge step.
PROBE_COST = 0.0085


class InvertedIndex:
    """Posting lists over non-empty sets of shingle hashes, with set ids numbered from 0."""

    def __init__(
        self, sets: Sequence[np.ndarray], block_sets: int = BLOCK_SETS
    ) -> None:
        self.sizes = np.array([len(hashes) for hashes in sets])
        self._block_sets = block_sets
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        blocks, bits = np.divmod(
            np.repeat(np.arange(len(sets)), self.sizes)[order], block_sets
        )

        is_list_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_entry_start = is_list_start | (np.diff(blocks, prepend=-1) != 0)
        entries = np.cumsum(is_entry_start) - 1
        self._shingles = hashes[is_list_start]
        self._bounds = np.append(entries[is_list_start], entries[-1] + 1)
        self._blocks = blocks[is_entry_start].tolist()
        self._bits = np.zeros((len(self._blocks), -(-block_sets // 8)), np.uint8)
        np.add.at(self._bits, (entries, bits // 8), (128 >> bits % 8).astype(np.uint8))

    def search(self, query: np.ndarray, required_overlap: np.ndarray) -> np.ndarray:
        """Return each set id ``i`` sharing at least ``required_overlap[i]`` shingles with ``query``.

        Each required overlap must be at least 1. Sets beyond the end of ``required_overlap`` are
        not searched.
        """
        positions = np.searchsorted(self._shingles, query).clip(
            max=len(self._shingles) - 1
        )
        positions = positions[self._shingles[positions] == query]
        is_candidate = required_overlap <= np.minimum(
            self.sizes[: len(required_overlap)], len(positions)
        )
        matches = [np.empty(0, np.int64)]
        if not is_candidate.any():
            return matches[0]

        min_overlap = int(required_overlap[is_candidate].min())
        starts = self._bounds[positions]
        stops = self._bounds[positions + 1]
        longest_first = np.argsort(starts - stops)
        posting_lists = list(
            zip(starts[longest_first].tolist(), stops[longest_first].tolist())
        )
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * log2((stops - starts).max()) + 1)),
        )
        long_lists = posting_lists[:n_long]
        short_lists = posting_lists[n_long:]

        for block, entries in self._merge_skip(short_lists, min_overlap - n_long):
            block_start = block * self._block_sets
            if block_start >= len(required_overlap):
                break
            shortfall = required_overlap[block_start : block_start + self._block_sets]
            shortfall = shortfall - self._occurrences(entries, len(shortfall))
            if shortfall.min() <= n_long:
                shortfall -= self._occurrences(
                    self._probe(long_lists, block), len(shortfall)
                )
                matches.append(block_start + np.flatnonzero(shortfall <= 0))
        return np.concatenate(matches)

    def _merge_skip(
        self, posting_lists: list[tuple[int, int]], min_occurrences: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each block found in at least ``min_occurrences`` lists, along with its entries."""
        blocks = self._blocks
        heap = [(blocks[start], start, stop) for start, stop in posting_lists]
        heapify(heap)
        while len(heap) >= min_occurrences:
            block, popped = heap[0][0], []
            while heap and heap[0][0] == block:
                popped.append(heappop(heap))
            if len(popped) >= min_occurrences:
                yield block, [entry for _, entry, _ in popped]
                target = block + 1
            else:
                # With k = min_occurrences, no block before the k-th list's head is in enough lists.
                popped += [
                    heappop(heap) for _ in range(min_occurrences - 1 - len(popped))
                ]
                target = heap[0][0]
            for _, entry, stop in popped:
                if (entry := bisect_left(blocks, target, entry, stop)) < stop:
                    heappush(heap, (blocks[entry], entry, stop))

    def _probe(self, posting_lists: list[tuple[int, int]], block: int) -> list[int]:
        """Binary search the posting lists for ``block`` and return the matching entries."""
        blocks = self._blocks
        return [
            entry
            for start, stop in posting_lists
            if (entry := bisect_left(blocks, block, start, stop)) < stop
            and blocks[entry] == block
        ]

    def _occurrences(self, entries: list[int], n_sets: int) -> np.ndarray:
        """Count the entries that contain each of a block's first ``n_sets`` sets."""
        return np.unpackbits(self._bits[entries], axis=1, count=n_sets).sum(
            axis=0, dtype=np.int32
        )

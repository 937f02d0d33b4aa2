"""A NumPy view of the sparse vectors in an Arrow batch, for vectorized arithmetic within tasks."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

ENTRIES_PER_CHUNK = 2**17


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def chunk_slices(
    lengths: np.ndarray, chunk_size: int = ENTRIES_PER_CHUNK
) -> list[slice]:
    """Slice rows into chunks of about ``chunk_size`` entries, as batches only limit row count."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // chunk_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(lengths)]
    return [slice(*bounds) for bounds in pairwise(boundaries)]


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


class SparseRows(NamedTuple):
    """Compressed sparse row (CSR) matrix: row ``r`` spans entries ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> Self:
        """Create a CSR view of an Arrow array of non-null vectors."""
        sizes, indices, values = map(vectors.field, ("size", "indices", "values"))
        return cls(
            lengths_to_offsets(indices.value_lengths().to_numpy()),
            indices.flatten().to_numpy().astype(np.int64),
            values.flatten().to_numpy(),
            int(sizes.to_numpy().max(initial=1)),
        )

    def to_arrow(self, vector_type: pa.StructType) -> pa.StructArray:
        """Convert the rows to an Arrow array of vectors."""
        columns = [
            pa.array(np.full(self.height, self.width)),
            pa.ListArray.from_arrays(self.offsets, self.indices),
            pa.ListArray.from_arrays(self.offsets, self.values),
        ]
        return pa.StructArray.from_arrays(columns, vector_type.names).cast(vector_type)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.height), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each entry among its row's stored entries."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def dense(self) -> np.ndarray:
        """Convert the rows to a dense matrix."""
        matrix = np.zeros((self.height, self.width))
        matrix[self.owners, self.indices] = self.values
        return matrix

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        positions = spans(starts, lengths)
        return self._replace(
            offsets=lengths_to_offsets(lengths),
            indices=self.indices[positions],
            values=self.values[positions],
        )

    def keep(self, mask: np.ndarray) -> Self:
        """Filter entries by a boolean mask, preserving all rows."""
        return self._replace(
            offsets=lengths_to_offsets(mask)[self.offsets],
            indices=self.indices[mask],
            values=self.values[mask],
        )

    def sorted_by(self, sort_keys: np.ndarray) -> Self:
        """Sort each row's entries by ascending ``sort_keys``, which must be integers below 2**40."""
        order = np.argsort(self.owners << 40 | sort_keys)
        return self._replace(indices=self.indices[order], values=self.values[order])

    def scaled(self, factors: np.ndarray) -> Self:
        """Multiply each row by its scale factor."""
        return self._replace(values=self.values * np.repeat(factors, self.lengths))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        sums = np.zeros(self.height)
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return sums

    def merged(self, group_ids: np.ndarray) -> Self:
        """Sum rows by group. ``group_ids`` must be zero-based and in ascending order."""
        flat_indices = np.repeat(group_ids * self.width, self.lengths) + self.indices
        order = np.argsort(flat_indices, kind="stable")
        flat_indices = flat_indices[order]
        run_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        flat_indices = flat_indices[run_starts]
        return self._replace(
            offsets=np.searchsorted(
                flat_indices, np.arange(group_ids[-1] + 2) * self.width
            ),
            indices=flat_indices % self.width,
            values=np.add.reduceat(self.values[order], run_starts),
        )

    def projected(self, directions: np.ndarray) -> np.ndarray:
        """Compute each row's dot product with each dense direction, one column per direction."""
        return np.column_stack(
            [
                self.row_sums(direction[self.indices] * self.values)
                for direction in directions
            ]
        )

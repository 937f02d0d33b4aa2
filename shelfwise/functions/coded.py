"""Lossless dictionary encoding for sparse vectors that are shuffled repeatedly.

Weights such as TF-IDF have few distinct values, so each entry is packed into a 32-bit integer: the
feature index in the high bits and the weight's dictionary code in the low bits. Weights missing
from the dictionary get code 0 and are stored in full in ``rare``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwise.functions.columns import ColumnOrName
from shelfwise.functions.sparse import SparseRows, lengths_to_offsets, chunk_slices


class Codebook(NamedTuple):
    """Dictionary of ``common`` weights, stored as bit patterns, for vectors of the given type."""

    common: np.ndarray
    vector_type: DataType

    def coded(self, vector: ColumnOrName) -> Column:
        """Encode a column of non-null vectors."""

        @F.arrow_udf("struct<size: int, entries: binary, rare: binary>")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            lengths = vectors.field("indices").value_lengths().to_numpy()
            return pa.concat_arrays(
                [self.encode(vectors[chunk]) for chunk in chunk_slices(lengths)]
            )

        return encode_vectors(vector)

    def encode(self, vectors: pa.StructArray) -> pa.StructArray:
        """Encode an Arrow array of non-null vectors within a task."""
        rows = SparseRows.from_arrow(vectors)
        sizes = np.full(rows.height, rows.width, np.int32)
        num_codes = 2**32 // rows.width
        positions = pc.index_in(
            rows.values.view(np.int64), pa.array(self.common[: num_codes - 1])
        )
        codes = positions.fill_null(-1).to_numpy() + 1
        entries = (rows.indices * num_codes + codes).astype(np.uint32)
        rare = rows.keep(codes == 0)
        columns = [
            sizes,
            _to_binary_array(rows.offsets, entries),
            _to_binary_array(rare.offsets, rare.values),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "entries", "rare"])

    def decode(self, encoded: pa.StructArray) -> SparseRows:
        """Decode an Arrow array of encoded vectors into sparse rows."""
        sizes = encoded.field("size").to_numpy().astype(np.int64)
        lengths = encoded_lengths(encoded)
        entries = _from_binary_array(encoded.field("entries"), np.uint32)
        indices, codes = np.divmod(entries, np.repeat(2**32 // sizes, lengths))
        values = np.append(0, self.common).view(np.float64)[codes]
        values[codes == 0] = _from_binary_array(encoded.field("rare"), np.float64)
        return SparseRows(
            lengths_to_offsets(lengths), indices, values, int(sizes.max(initial=1))
        )


def encoded_lengths(encoded: pa.StructArray) -> np.ndarray:
    """Return the number of entries in each encoded vector."""
    return pc.binary_length(encoded.field("entries")).to_numpy() // 4


def _to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)

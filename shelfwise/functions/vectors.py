"""Column expressions for sparse vectors.

A vector is a plain ``struct<size: int, indices: array<int>, values: array<double>>`` with ascending
indices. Unlike MLlib's opaque vector type, it works with built-in functions, Arrow and any Parquet
reader. Use ``from_ml_vector`` and ``to_ml_vector`` to convert from and to MLlib vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import ColumnOrName, as_column, evaluate_once
from shelfwise.functions.sparse import (
    SparseRows,
    matrix_to_arrow,
    lengths_to_offsets,
    chunk_slices,
)

DISTANCE_DECIMALS = 6


def make_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a vector struct from its size, indices and values."""
    return F.struct(
        size.alias("size"), indices.alias("indices"), values.alias("values")
    )


def from_array(array_col: ColumnOrName) -> Column:
    """Convert a dense numeric array to a vector struct."""
    values = as_column(array_col).cast("array<double>")
    return make_vector(
        F.size(values), F.transform(values, lambda _, index: index), values
    )


def from_ml_vector(ml_vector: ColumnOrName) -> Column:
    """Convert a sparse or dense MLlib vector to a vector struct."""
    unwrapped = F.unwrap_udt(ml_vector)
    sparse = make_vector(unwrapped["size"], unwrapped["indices"], unwrapped["values"])
    return F.when(unwrapped["type"] == 0, sparse).when(
        unwrapped["type"] == 1, from_array(unwrapped["values"])
    )


def to_ml_vector(vector: ColumnOrName) -> Column:
    """Convert to a sparse MLlib vector via JSON, the only conversion that stays in the JVM."""
    vector_json = F.to_json(
        F.struct(as_column(vector).withField("type", F.lit(0)).alias("vector"))
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def entry_count(vector: ColumnOrName) -> Column:
    """Return the number of stored entries."""
    return F.size(as_column(vector)["indices"])


def entries(vector: ColumnOrName) -> Column:
    """Explode a vector into one ``(feature, weight)`` row per stored entry."""
    vector = as_column(vector)
    return F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "feature", "weight"
    )


def is_nonzero(vector: ColumnOrName) -> Column:
    """Return whether the vector has any nonzero value."""
    return F.exists(as_column(vector)["values"], lambda value: value != 0)


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    values = as_column(vector)["values"]
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)
    )


def scale(vector: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply a vector by a scalar, returning null if either is null."""
    vector, factor = as_column(vector), as_column(factor).cast("double")
    values = evaluate_once(
        factor,
        lambda scalar: F.transform(vector["values"], lambda value: value * scalar),
    )
    return F.when(factor.isNotNull(), vector.withField("values", values))


def unit(vector: ColumnOrName) -> Column:
    """Normalize a vector to unit length. A zero vector stays zero."""
    return scale(vector, F.coalesce(F.try_divide(F.lit(1.0), norm(vector)), F.lit(0.0)))


def prune_small_weights(vector: ColumnOrName, min_weight: float) -> Column:
    """Drop the entries whose absolute value is below ``min_weight``."""
    vector = as_column(vector)
    values = vector["values"]
    return make_vector(
        vector["size"],
        F.filter(
            vector["indices"], lambda _, position: F.abs(values[position]) >= min_weight
        ),
        F.filter(values, lambda value: F.abs(value) >= min_weight),
    )


def fingerprint(vector: ColumnOrName, *context: ColumnOrName) -> Column:
    """Hash a vector and its ``context`` columns into a 128-bit deduplication key.

    Weights are cast to single precision to discard the rounding error introduced by scaling.
    """
    vector = as_column(vector)
    hash_inputs = [*context, vector["indices"], vector["values"].cast("array<float>")]
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0") for salt in (1, 2)
    ]
    return F.unhex(F.concat(*hashes))


def project(vector: ColumnOrName, projection_matrix: np.ndarray) -> Column:
    """Return an array of the vector's dot products with each row of ``projection_matrix``."""

    @F.arrow_udf("array<double>")
    def compute_projections(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            SparseRows.from_arrow(vectors).projected(projection_matrix)
        )

    return compute_projections(vector)


def dot_each(vector: ColumnOrName, others: ColumnOrName) -> Column:
    """Return an array of the dot products of ``vector`` with each vector in ``others``."""

    @F.arrow_udf("array<double>")
    def compute_dot_products(vectors: pa.Array, vector_lists: pa.Array) -> pa.Array:
        return _chunked_dot_products(vectors, vector_lists)

    return compute_dot_products(vector, others)


def _chunked_dot_products(vectors: pa.Array, vector_lists: pa.Array) -> pa.Array:
    """Compute dot products in small chunks, since one row may hold hundreds of vectors."""
    offsets = lengths_to_offsets(vector_lists.value_lengths().to_numpy())
    left_nnz, right_nnz = (
        side.field("indices").value_lengths()
        for side in (vectors, vector_lists.flatten())
    )
    row_nnz = left_nnz.to_numpy() + np.diff(
        lengths_to_offsets(right_nnz.to_numpy())[offsets]
    )
    dots = [
        _dot_products(vectors[chunk], vector_lists[chunk])
        for chunk in chunk_slices(row_nnz)
    ]
    return pa.ListArray.from_arrays(offsets, np.concatenate(dots))


def _dot_products(vectors: pa.Array, vector_lists: pa.Array) -> np.ndarray:
    left = SparseRows.from_arrow(vectors)
    right = SparseRows.from_arrow(vector_lists.flatten())
    left_rows = np.repeat(
        np.arange(left.height), vector_lists.value_lengths().to_numpy()
    )
    left_keys = np.append(
        left.owners * left.width + left.indices, np.iinfo(np.int64).max
    )
    right_keys = np.repeat(left_rows * left.width, right.lengths) + right.indices
    positions = np.searchsorted(left_keys, right_keys)
    weights = np.where(
        left_keys[positions] == right_keys, np.append(left.values, 0.0)[positions], 0.0
    )
    return right.row_sums(weights * right.values)


def distance_from_cosine(cosine: Column) -> Column:
    """Convert cosine similarity to the Euclidean distance between unit vectors.

    The result is rounded so that floating-point noise does not break ties.
    """
    squared_distance = F.when(cosine > 1, 0.0).otherwise(2 - 2 * cosine)
    return F.round(F.sqrt(squared_distance), DISTANCE_DECIMALS)

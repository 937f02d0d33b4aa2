"""Aggregate a DataFrame's vectors into a fixed-size dense matrix, and store matrices as rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.sparse import SparseRows, matrix_to_arrow

MATRIX_SCHEMA = "row bigint, numbers array<double>"


def sum_over_vectors(
    df: DataFrame, block_fn: Callable[[SparseRows], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of ``vector``, per partition and then per matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_results = (
            block_fn(SparseRows.from_arrow(batch["vector"])) for batch in batches
        )
        yield _batch(np.arange(shape[0]), sum(block_results, np.zeros(shape)))

    def sum_row(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _batch(
            list(key),
            sum(_arrow_to_matrix(b["numbers"]).sum(0, keepdims=True) for b in batches),
        )

    partial_sums = df.select("vector").mapInArrow(sum_partition, MATRIX_SCHEMA)
    total = dataframe_to_matrix(
        partial_sums.groupBy("row").applyInArrow(sum_row, MATRIX_SCHEMA)
    )
    return total if len(total) else np.zeros(shape)


def matrix_to_dataframe(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix to a DataFrame with a ``row`` index and a ``numbers`` array per row."""
    return spark.createDataFrame(
        pa.table(_batch(np.arange(len(matrix)), matrix)), MATRIX_SCHEMA
    )


def dataframe_to_matrix(df: DataFrame) -> np.ndarray:
    """Collect a DataFrame into a matrix; the inverse of ``matrix_to_dataframe``."""
    return _arrow_to_matrix(
        df.select("row", "numbers").toArrow().sort_by("row")[1].combine_chunks()
    )


def _batch(row_indices: np.ndarray | list, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"row": row_indices, "numbers": matrix_to_arrow(matrix)})


def _arrow_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array), -1 if len(list_array) else 0)
    )

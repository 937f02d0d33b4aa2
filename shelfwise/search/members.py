"""Persist the rows of one join side for the duration of a search.

Sparse weights repeat across vectors before L2 normalization, so they compress better in raw form.
They are stored unnormalized with columnar compression, and normalized on read.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.functions.sparse import SparseRows, chunk_slices
from shelfwise.operators.vectors import l2_normalize, nonzero
from shelfwise.scratch import spooled


class Members(NamedTuple):
    """Full ``rows`` with normalized ``vector`` and ``key``, and a cheaper ``ids`` projection."""

    rows: DataFrame
    ids: DataFrame


def persist_members(
    df: DataFrame, derived_cols: Mapping[str, Column], is_dense: bool
) -> Members:
    """Persist non-zero vectors with their key and ``derived_cols``, computed after normalizing."""
    normalized = (
        l2_normalize(nonzero(df).withColumn("given", F.col("vector")))
        .withColumn(
            "key", vectors.fingerprint("vector", "is_query", "depth", "category")
        )
        .withColumns(derived_cols)
    )
    if is_dense:
        persisted = spooled(normalized.drop("given"))
        return Members(persisted, persisted.select("category", "id", "key"))

    raw = normalized.withColumn("vector", F.col("given")).drop("given")
    compressed = spooled(
        raw.mapInArrow(_compress_batches, "category string, block binary")
    )

    def read_columns(*names: str) -> DataFrame:
        field_indices = [raw.columns.index(n) for n in names]
        schema = raw.select(*names).schema
        return compressed.mapInArrow(
            lambda batches: _decompress_batches(batches, field_indices, names), schema
        )

    return Members(read_columns(*raw.columns), read_columns("category", "id", "key"))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        categories = pc.dictionary_encode(
            batch["category"], null_encoding="encode"
        ).indices
        for category in categories.unique():
            rows = batch.filter(pc.equal(categories, category))
            for chunk in chunk_slices(
                rows["vector"].field("indices").value_lengths().to_numpy()
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows[chunk])
                block = pa.array([memoryview(sink.getvalue())], pa.binary())
                yield pa.record_batch(
                    {"category": rows["category"][:1], "block": block}
                )


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], field_indices: list[int], names: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(included_fields=field_indices, use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            rows = pa.ipc.open_stream(
                block.as_buffer(), options=options
            ).read_next_batch()
            yield pa.record_batch(
                {
                    n: _normalize_vectors(rows[n]) if n == "vector" else rows[n]
                    for n in names
                }
            )


def _normalize_vectors(raw_vectors: pa.StructArray) -> pa.StructArray:
    rows = SparseRows.from_arrow(raw_vectors)
    with np.errstate(invalid="ignore", over="ignore"):
        norms = np.sqrt(rows.row_sums(rows.values**2))
        factors = np.divide(1.0, norms, out=np.zeros(rows.height), where=norms != 0)
        return rows.scaled(factors).to_arrow(raw_vectors.type)

"""Operators on DataFrames with a ``vector`` column (see ``shelfwise.functions.vectors``)."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfwise.functions import vectors
from shelfwise.functions.coded import Codebook, encoded_lengths
from shelfwise.functions.columns import ColumnOrName
from shelfwise.functions.sparse import SparseRows, chunk_slices
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import frequent_keys
from shelfwise.scratch import staged

# Upper bound on the average number of pairs per left-vector replica in ``compute_dot_products``.
PARTNERS_PER_COPY = 128

# Target number of vector entries sorted per task, and the per-row key overhead in entries.
ENTRIES_PER_TASK = 4_000_000
_KEY_ENTRIES = 12

# Approximate sample size and maximum codebook size, in weights. Neither affects results.
_SAMPLED_WEIGHTS, _COMMON_WEIGHTS = 2**20, 2**16

# Keys with at least this many encoded vectors in one batch are pre-aggregated before the shuffle.
_HOT_KEY_ROWS = 8


def scale_vectors(df: DataFrame, factor: ColumnOrName) -> DataFrame:
    """Multiply each row's vector by ``factor``. The result is null if either is null."""
    return df.withColumn("vector", vectors.scale("vector", factor))


def l2_normalize(df: DataFrame) -> DataFrame:
    """Scale each vector to unit L2 norm. Zero vectors are left unchanged."""
    return df.withColumn("vector", vectors.unit("vector"))


def nonzero(df: DataFrame) -> DataFrame:
    """Return the rows with a non-zero vector."""
    return df.where(vectors.is_nonzero("vector"))


def explode_vectors(df: DataFrame) -> DataFrame:
    """Explode each vector into one ``(..., feature, weight)`` row per stored entry."""
    return df.select("*", vectors.entries("vector")).drop("vector")


def tasks_for_copies(df: DataFrame, vectors_df: DataFrame) -> int | None:
    """Estimate the tasks needed to sort ``df`` with one ``vectors_df`` vector joined to each row.

    Returns ``None`` if the default parallelism is sufficient. Scans both DataFrames.
    """
    (avg_entries,) = vectors_df.agg(
        F.zeroifnull(F.avg(vectors.entry_count("vector")))
    ).first()
    tasks = math.ceil(df.count() * (avg_entries + _KEY_ENTRIES) / ENTRIES_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores if tasks > cores else None


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    min_weight: float = 0.0,
    tasks: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Sum vectors by key, dropping weights whose magnitude is below ``min_weight``.

    Each Arrow batch is pre-aggregated, so a hot key shuffles only one vector per batch, and a task
    never has to hold or sort all the vectors produced by an upstream join. Sums stay sparse,
    whereas MLlib's ``Summarizer`` keeps dense arrays for every key. ``tasks`` sets the number of
    partitions and defaults to the session's shuffle partitions. ``count_as`` names an optional
    output column for the number of vectors in each sum.
    """
    df = df.select(*keys, "vector")
    sort_keys = [(key, "ascending") for key in df.columns[:-1]]
    if count_as:
        df = df.select(*keys, F.lit(1).cast("long").alias(count_as), "vector")

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_consecutive_keys(
                _split_batches([batch.sort_by(sort_keys)]), 0.0, count_as
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_consecutive_keys(_split_batches(batches), min_weight, count_as)

    partial_df = df.mapInArrow(sum_batches, df.schema)
    shuffled_df = (
        partial_df.repartition(tasks, *keys) if tasks else partial_df.repartition(*keys)
    )
    sorted_df = shuffled_df.sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(merge_partial_sums, df.schema)


def fit_codebook(df: DataFrame) -> Codebook:
    """Build a codebook of the most frequent weights from a sample of bounded size."""
    (num_entries,) = df.agg(F.sum(vectors.entry_count("vector"))).first()
    fraction = _SAMPLED_WEIGHTS / max(num_entries or 0, _SAMPLED_WEIGHTS)
    (sampled_values,) = df.select("vector.values").sample(fraction, seed=0).toArrow()
    bit_patterns = pc.list_flatten(sampled_values).to_numpy().view(np.int64)
    weights, counts = np.unique(bit_patterns, return_counts=True)
    common_weights = weights[np.argsort(-counts, kind="stable")[:_COMMON_WEIGHTS]]
    return Codebook(common_weights, df.schema["vector"].dataType)


def sum_encoded_vectors(
    df: DataFrame,
    keys: Sequence[str],
    codebook: Codebook,
    min_weight: float,
    tasks: int,
    count_as: str | None = None,
) -> DataFrame:
    """Sum by key like ``sum_vectors``, scaling each encoded ``vector`` by its row's ``weight``.

    Except for hot keys, vectors are decoded and scaled only after the shuffle. Row order is
    preserved until then, so copies of a vector stay adjacent and compress well in the shuffle.
    """
    count_cols = [F.lit(1).cast("long").alias(count_as)] if count_as else []
    df = df.where(F.col("weight").isNotNull()).select(
        *keys, *count_cols, "weight", "vector"
    )
    vector_type = to_arrow_type(codebook.vector_type)

    def decode_and_scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[span] for span in chunk_slices(encoded_lengths(batch["vector"]))
            ):
                scaled = codebook.decode(chunk["vector"]).scaled(
                    chunk["weight"].to_numpy()
                )
                key_batch = chunk.drop_columns(["weight", "vector"])
                yield key_batch.append_column("vector", scaled.to_arrow(vector_type))

    def sum_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(
                batch, [(key, "ascending") for key in keys]
            ).to_numpy()
            group_ids = np.cumsum(_find_group_starts(batch.select(keys).take(order)))
            is_hot = np.bincount(group_ids)[group_ids] >= _HOT_KEY_ROWS
            yield batch.take(np.sort(order[~is_hot]))
            for sums in _sum_consecutive_keys(
                decode_and_scale([batch.take(order[is_hot])]), 0.0, count_as
            ):
                value_cols = [
                    pa.array(np.ones(len(sums))),
                    codebook.encode(sums["vector"]),
                ]
                yield pa.record_batch(
                    [*sums.columns[:-1], *value_cols], schema=batch.schema
                )

    def compute_final_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_consecutive_keys(decode_and_scale(batches), min_weight, count_as)

    schema = StructType([*df.schema[:-2], StructField("vector", codebook.vector_type)])
    shuffled_df = df.mapInArrow(sum_hot_keys, df.schema).repartition(tasks, *keys)
    return shuffled_df.sortWithinPartitions(*keys).mapInArrow(
        compute_final_sums, schema
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = (
            batch["vector"].field("indices").value_lengths().fill_null(0).to_numpy()
        )
        yield from (batch[span] for span in chunk_slices(lengths))


def _sum_consecutive_keys(
    batches: Iterator[pa.RecordBatch], min_weight: float, count_as: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows by key, carrying over each batch's last group as it may span batches."""
    carryover, agg_cols = [], [count_as, "vector"] if count_as else ["vector"]
    for batch in batches:
        batch = pa.concat_batches(
            [*carryover, batch.filter(batch["vector"].is_valid())]
        )
        if batch.num_rows:
            is_start = _find_group_starts(batch.drop_columns(agg_cols))
            sums = SparseRows.from_arrow(batch["vector"]).merged(
                np.cumsum(is_start) - 1
            )
            groups = batch.filter(is_start)
            if count_as:
                counts = np.add.reduceat(
                    batch[count_as].to_numpy(), np.flatnonzero(is_start)
                )
                count_idx = batch.schema.get_field_index(count_as)
                groups = groups.set_column(
                    count_idx, batch.field(count_idx), pa.array(counts)
                )
            batch = _with_vectors(groups, sums)
            carryover = [batch.slice(batch.num_rows - 1)]
            yield _prune_small_weights(batch.slice(0, batch.num_rows - 1), min_weight)
    yield from (_prune_small_weights(batch, min_weight) for batch in carryover)


def _find_group_starts(key_batch: pa.RecordBatch) -> np.ndarray:
    is_start = np.arange(key_batch.num_rows) == 0
    for column in key_batch.columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def _with_vectors(batch: pa.RecordBatch, sparse_rows: SparseRows) -> pa.RecordBatch:
    columns = [*batch.columns[:-1], sparse_rows.to_arrow(batch["vector"].type)]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _prune_small_weights(batch: pa.RecordBatch, min_weight: float) -> pa.RecordBatch:
    if min_weight == 0:
        return batch
    sparse_rows = SparseRows.from_arrow(batch["vector"])
    return _with_vectors(
        batch, sparse_rows.keep(np.abs(sparse_rows.values) >= min_weight)
    )


def compute_dot_products(
    pairs: DataFrame, left: DataFrame, right: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Add ``dot``, the dot product of the two vectors referenced by each row of ``pairs``.

    ``left`` and ``right`` each contain join keys from ``pairs`` and a vector. Pairs missing either
    vector are dropped. A left vector is replicated once per batch of pairs instead of once per
    pair, so pass the side with the longer vectors as ``left``. If that side is large, set ``tasks``
    to co-partition both sides in one shuffle with at least that many partitions.
    """
    left_keys = left.drop("vector").columns
    if tasks:
        batches_df = _batch_pairs_by_repartition(pairs, left, right, tasks)
    else:
        batches_df = _batch_pairs_by_join(pairs, left, right)
    return (
        batches_df.withColumn("dot", vectors.dot_each("vector", "partner.vector"))
        .select(*left_keys, F.inline_outer(F.arrays_zip("partner", "dot")))
        .select(*left_keys, "partner.*", "dot")
        .select(*pairs.columns, "dot")
    )


def _batch_pairs_by_join(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return left keys, ``vector`` and a ``partner`` array. A small left side may be broadcast."""
    left_keys, right_keys = (df.drop("vector").columns for df in (left, right))
    batch_count = F.ceil(F.count("*") / PARTNERS_PER_COPY).alias("_batches")
    with_counts_df = lookup_join(
        pairs, pairs.groupBy(*left_keys).agg(batch_count), left_keys
    )
    other_cols = [name for name in pairs.columns if name not in left_keys]
    batches_df = (
        lookup_join(with_counts_df, right, right_keys)
        .groupBy(*left_keys, F.pmod(F.xxhash64(*other_cols), "_batches"))
        .agg(F.collect_list(F.struct(*other_cols, "vector")).alias("partner"))
    )
    return lookup_join(batches_df, left, left_keys)


def _batch_pairs_by_repartition(
    pairs: DataFrame, left: DataFrame, right: DataFrame, tasks: int
) -> DataFrame:
    """Batch pairs like ``_batch_pairs_by_join``, co-partitioning both sides on a salted key."""
    left_keys, right_keys = (df.drop("vector").columns for df in (left, right))
    other_cols = [name for name in pairs.columns if name not in left_keys]
    hot_keys_df = staged(
        frequent_keys(pairs, *left_keys, min_count=PARTNERS_PER_COPY + 1)
    )
    batch_count = F.coalesce(F.ceil(F.col("row_count") / PARTNERS_PER_COPY), F.lit(1))
    # With fewer partitions than the session setting, Spark would reshuffle both sides for the join.
    tasks = max(tasks, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Mismatched join key types also trigger a reshuffle, even if only nullability differs.
    key_dtypes = pairs.select(*left_keys).union(left.select(*left_keys)).dtypes
    key_ddl = ", ".join(f"`{name}`: {dtype}" for name, dtype in key_dtypes)
    salted_key = (
        F.struct(*left_keys, "_salt")
        .cast(f"struct<{key_ddl}, _salt: bigint>")
        .alias("_batch")
    )
    batches_df = (
        lookup_join(
            lookup_join(pairs, hot_keys_df, left_keys, "left"), right, right_keys
        )
        .withColumn("_salt", F.pmod(F.xxhash64(*other_cols), batch_count))
        .select(salted_key, F.struct(*other_cols, "vector").alias("partner"))
        .repartition(tasks, "_batch")
        .groupBy("_batch")
        .agg(F.collect_list("partner").alias("partner"))
    )
    replicated_df = (
        lookup_join(left, hot_keys_df, left_keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), batch_count - 1)))
        .select(salted_key, "vector")
        .repartition(tasks, "_batch")
    )
    return batches_df.join(replicated_df.hint("merge"), "_batch").select(
        "_batch.*", "vector", "partner"
    )

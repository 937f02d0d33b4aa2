"""Deduplicate vectors while avoiding a shuffle of those that are already unique.

Only key hashes are counted. Repeated hashes are recorded in a fixed-size bitmap, and only matching
rows are shuffled and grouped by their full key. A false positive therefore adds a little work but
does not affect the result. A second bitmap flags the first row of each duplicate group, so the
other rows are shuffled without their vector, however many partitions they span.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.scratch import spooled

# Maximum bitmap size in 64-bit words, which bounds the data sent to each task.
_WORDS = 2**20

_GROUP_COLUMNS = ("key", "is_query", "category", "depth")


def deduplicate_vectors(members: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the row with the lowest id (``leader``) and the row count (``copies``) per ``key``.

    ``members`` must already be materialized. ``ids`` holds the ``id`` and ``key`` of the same rows.
    """
    payload_cols = members.drop("id", *_GROUP_COLUMNS).columns
    copies = F.lit(1).cast("long").alias("copies")
    singletons = members.select(
        *_GROUP_COLUMNS, F.col("id").alias("leader"), copies, *payload_cols
    )
    hash_counts = ids.groupBy(F.xxhash64("key").alias("hash")).count()
    maybe_duplicate, duplicate_fraction = _build_bitmap_filter(
        hash_counts, F.col("count") > 1, F.xxhash64("key")
    )
    if not duplicate_fraction:
        return singletons
    leaders = ids.filter(maybe_duplicate).groupBy("key").agg(F.min("id").alias("id"))
    row_hash = F.xxhash64("key", "id")
    maybe_leader, _ = _build_bitmap_filter(
        leaders.select(row_hash.alias("hash")), F.lit(True), row_hash
    )
    candidates = members.filter(maybe_duplicate).withColumn("may_lead", maybe_leader)
    deduplicated = candidates.groupBy(*_GROUP_COLUMNS).agg(
        F.min("id").alias("leader"),
        F.count("*").alias("copies"),
        *(
            F.min_by(F.when(F.col("may_lead"), F.col(name)), "id").alias(name)
            for name in payload_cols
        ),
    )
    num_partitions = math.ceil(duplicate_fraction * members.rdd.getNumPartitions())
    return singletons.filter(~maybe_duplicate).union(
        spooled(deduplicated).coalesce(num_partitions)
    )


def _build_bitmap_filter(
    df: DataFrame, condition: Column, probe_hash: Column
) -> tuple[Column, float]:
    """Build a bitmap filter from the ``hash`` values of the rows matching ``condition``.

    Return a membership predicate on ``probe_hash`` and the fraction of rows matching ``condition``.
    The predicate may give a few false positives but no false negatives.
    """
    word_index = F.when(condition, F.pmod(F.shiftright("hash", 6), _WORDS)).otherwise(
        -1
    )
    bitmap = df.groupBy(word_index.alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63)))"), F.count("*")
    )
    word_indices, masks, counts = (
        column.to_numpy() for column in bitmap.toArrow().sort_by("word")
    )
    num_words = _WORDS

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        word_index, bit = np.divmod(hashes.to_numpy() % (64 * num_words), 64)
        pos = word_indices.searchsorted(word_index).clip(max=len(word_indices) - 1)
        return pa.array(
            (word_indices[pos] == word_index) & (masks[pos] >> bit & 1).astype(bool)
        )

    return might_contain(probe_hash), counts[word_indices >= 0].sum() / max(
        counts.sum(), 1
    )

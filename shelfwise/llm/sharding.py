"""Balanced sharding that never splits a group, using minimax contiguous partitioning.

Groups are concatenated in a fixed order. A capacity is feasible if filling the shards greedily
covers all groups, and a binary search finds the smallest feasible capacity.

The greedy check only needs the groups that contain its split points, so the rest stay in Spark.
The search first assumes it can split anywhere, then collects the groups around its split points
and repeats. Uncollected groups can only make a capacity harder to meet, so once all split points
fall on known group boundaries they are optimal for the whole table.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import doc_id, text, row_as_struct
from shelfwise.llm.ordering import running_totals
from shelfwise.scratch import staged

# Approximate number of groups collected on each side of a split point, regardless of corpus size.
GROUPS_PER_CELL = 128


class _DocumentGroup(NamedTuple):
    start: int
    end: int
    first_row: int
    digest: bytes


def assign_shards(
    documents: DataFrame, num_shards: int, group_key: Column | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` is the gapless row index within the shard. ``size`` is the text's UTF-8 length plus one
    byte for a separator, and the checksum lets readers verify a shard. Rows with the same
    ``group_key`` (the text by default) share a shard; null is treated as a regular key. Groups are
    ordered by key digest, which randomises the corpus order, and rows within a group by ``doc_id``,
    nulls last. Duplicate rows each get their own slot.

    The largest shard is as small as that order allows. A group that exceeds the capacity of the
    other shards gets its own shard, so that it does not leave the trailing shards empty.
    """
    rows = _add_sorted_offsets(documents, group_key)
    first_rows = [group.first_row for group in _find_boundary_groups(rows, num_shards)]
    rows = rows.withColumn("shard", _bisect_bounds(first_rows, F.col("rows_before")))
    slot = F.col("rows_before") - F.lit(first_rows)[F.col("shard")]
    return rows.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(
    documents: DataFrame, path: str, num_shards: int, group_key: Column | None = None
) -> None:
    """Write the documents to new ``shard=<n>`` partitions, matching ``assign_shards``.

    Multiple tasks write each shard; reading its files in name order yields its rows in order. An
    existing ``shard`` column is replaced.
    """
    digests = [
        group.digest
        for group in _find_boundary_groups(
            _add_sorted_offsets(documents, group_key), num_shards
        )
    ]
    rows = documents.select(
        _digest(group_key), doc_id(), row_as_struct(documents.drop("shard"))
    )
    sort_keys = "shard", "digest", F.asc_nulls_last("doc_id")
    (
        rows.withColumn("shard", _bisect_bounds(digests, F.col("digest")))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row.*", "shard")
        .write.parquet(path, partitionBy="shard")
    )


def _digest(group_key: Column | None) -> Column:
    key = text() if group_key is None else group_key.cast("string")
    return F.coalesce(F.unhex(F.sha2(key, 256)), F.lit(b"")).alias("digest")


def _add_sorted_offsets(documents: DataFrame, group_key: Column | None) -> DataFrame:
    rows = documents.select(
        doc_id(),
        (F.octet_length(text()).cast("long") + 1).alias("size"),
        F.crc32(text().cast("binary")).alias("text_crc32"),
        _digest(group_key),
        F.monotonically_increasing_id().alias("row"),
    )
    sort_keys = "digest", F.asc_nulls_last("doc_id"), "text_crc32", "row"
    return running_totals(staged(rows), sort_keys, "size")


def _find_boundary_groups(rows: DataFrame, num_shards: int) -> list[_DocumentGroup]:
    """Return the first group of each shard."""
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    groups = rows.groupBy("digest").agg(
        F.min("size_before").alias("start"),
        F.max(F.col("size_before") + F.col("size")).alias("end"),
        F.min("rows_before").alias("first_row"),
    )
    groups = staged(groups.select(*_DocumentGroup._fields))
    num_groups, total_size = groups.agg(F.count("*"), F.max("end")).first()
    if not num_groups:
        return [_DocumentGroup(0, 0, 0, b"")]
    cell_size = GROUPS_PER_CELL * total_size // num_groups
    cells = groups.withColumn(
        "cell",
        F.explode(
            F.expr(f"sequence(start div {cell_size}, (`end` - 1) div {cell_size})")
        ),
    )
    known_groups: list[_DocumentGroup] = []
    while True:
        starts = _minimax_starts(known_groups, total_size, num_shards)
        unresolved = [
            start
            for start in starts
            if _find_group_at_offset(known_groups, start) is None
        ]
        if not unresolved:
            return [_find_group_at_offset(known_groups, start) for start in starts]
        cell_ids = {
            start // cell_size + delta for start in unresolved for delta in (-1, 0, 1)
        }
        fetched = cells.filter(F.col("cell").isin(cell_ids)).drop("cell").collect()
        known_groups = sorted({*known_groups, *map(_DocumentGroup._make, fetched)})


def _minimax_starts(
    known_groups: list[_DocumentGroup], total_size: int, num_shards: int
) -> list[int]:
    """Return shard start offsets for the smallest capacity that keeps ``known_groups`` intact."""

    def split_greedily(capacity: int) -> list[int]:
        bounds = [0]
        while bounds[-1] < total_size and len(bounds) <= num_shards:
            bound = bounds[-1] + capacity
            if group := _find_group_at_offset(known_groups, bound):
                bound = group.start if group.start > bounds[-1] else group.end
            bounds.append(bound)
        return bounds

    min_capacity = bisect_left(
        range(total_size),
        True,
        lo=1,
        key=lambda size: split_greedily(size)[-1] >= total_size,
    )
    return split_greedily(min_capacity)[:-1]


def _find_group_at_offset(
    groups: list[_DocumentGroup], offset: int
) -> _DocumentGroup | None:
    index = bisect_right(groups, offset, key=lambda group: group.start)
    return groups[index - 1] if index and offset < groups[index - 1].end else None


def _bisect_bounds(bounds: list[int], value: Column) -> Column:
    """Binary search the ascending ``bounds`` for the index of the last one that is <= ``value``."""
    steps = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(F.lit(bounds), index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)

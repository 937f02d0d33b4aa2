"""Block nested-loop join on cells, for searches where ``tiles`` would replicate vectors too often.

Input rows have the same schema as in ``tiles``. Each side of a category is packed into blocks of
bounded size, one row per block. A tile is a pair of blocks that its task reads without a shuffle.
Each vector is stored once, so disk usage scales with the vectors, regardless of how many cells they
have or how many blocks they are compared with.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sparse import chunk_slices
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed, spooled, bind_scratch_scope
from shelfwise.search.tiles import TILE_ENTRIES, row_load

# Number of category groups. Each is stored separately, so few tasks scan irrelevant blocks.
SHELVES = 8

# Maximum number of target partitions a task streams against its queries, one block at a time.
TARGETS_PER_TASK = 16

# To avoid a shuffle, a packing task may keep twice its target load and scan this multiple of it.
_SCAN_SPLIT_FACTOR = 16

# Maximum multiple of its target load that a packing task may keep when partitions are skewed.
_SKEW_FACTOR = 3

# A block may exceed its target size by this factor before it is split.
_HEADROOM_FACTOR = 1.25

_BLOCK_SCHEMA = "category string, block binary"

CategoryGroup = tuple[str, ...]


def assign_category_groups(sizes: Mapping[str, int]) -> list[CategoryGroup]:
    """Assign categories to groups round-robin by descending size, to separate the largest ones."""
    categories = sorted(sizes, key=sizes.get, reverse=True)
    return [
        tuple(categories[offset::SHELVES])
        for offset in range(min(SHELVES, len(categories)))
    ]


def pack(
    rows: DataFrame,
    sizes: Mapping[str, int],
    shelves: Sequence[CategoryGroup],
    tile_entries: int = TILE_ENTRIES,
    min_tasks: int = 1,
    peaks: Mapping[str, int] | None = None,
    is_reused: bool = True,
) -> dict[CategoryGroup, DataFrame]:
    """Pack one join side into ``(category, block)`` rows for each category group in ``shelves``.

    ``rows`` must already be materialized. ``sizes`` gives each category's total load and ``peaks``
    its maximum load in one partition; omit ``peaks`` if partitions are uniform. A row's load is its
    ``load`` column if present, otherwise its ``row_load``. Suitably sized partitions are packed
    without a shuffle. Those blocks are materialized only if ``is_reused`` is true; otherwise they
    are packed lazily by the task that reads them.
    """
    total_load = sum(sizes.values())
    num_partitions = rows.rdd.getNumPartitions()
    task_load = min(TILE_ENTRIES, total_load // min_tasks + 1)
    load = F.col("load") if "load" in rows.columns else row_load()
    materialize = checkpointed if is_reused else bind_scratch_scope(spooled)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_blocks(
            batches, _HEADROOM_FACTOR * min(tile_entries, task_load)
        )

    def pack_group(group: CategoryGroup) -> DataFrame:
        block_ranges, total_blocks = {}, 0
        for category in filter(sizes.get, group):
            count = math.ceil(sizes[category] / min(tile_entries, task_load))
            block_ranges[category], total_blocks = [
                total_blocks,
                count,
            ], total_blocks + count
        num_tasks = math.ceil(sum(map(sizes.get, block_ranges)) / task_load)
        group_df = rows.filter(F.col("category").isin(*block_ranges))
        peak_load = sum(map(peaks.get, block_ranges)) if peaks else 0
        is_balanced = (
            peak_load * math.ceil(num_partitions / num_tasks)
            <= _SKEW_FACTOR * task_load
        )
        if (
            is_balanced
            and total_load / (_SCAN_SPLIT_FACTOR * TILE_ENTRIES)
            <= num_tasks
            <= 2 * num_partitions
        ):
            group_df = group_df.withColumn("load", load).coalesce(num_tasks)
            blocks_df = group_df.mapInArrow(pack_partition, _BLOCK_SCHEMA)
            return materialize(blocks_df) if is_reused else blocks_df
        block_range = F.from_json(
            F.lit(json.dumps(block_ranges)), "map<string, array<int>>"
        )[F.col("category")]
        return materialize(
            group_df.withColumn(
                "number", block_range[0] + F.pmod(F.xxhash64("key"), block_range[1])
            )
            .withColumn("task", (F.col("number") % num_tasks).cast("int"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", "number")
            .applyInArrow(_packed, _BLOCK_SCHEMA)
        )

    nonempty = [group for group in shelves if any(map(sizes.get, group))]
    return dict(
        zip(
            nonempty,
            run_in_parallel(rows.sparkSession, pack_group, nonempty),
            strict=True,
        )
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], max_load: float
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    for category in pa.Table.from_batches(buffered)["category"].unique():
        rows = pa.concat_batches(
            [b.filter(pc.equal(b["category"], category)) for b in buffered]
        )
        loads = rows["load"].to_numpy()
        block_load = math.ceil(loads.sum() / math.ceil(loads.sum() / max_load))
        yield from (
            _serialize_block(rows[chunk].drop_columns("load"))
            for chunk in chunk_slices(loads, block_load)
        )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _serialize_block(
        pa.concat_batches(list(batches)).drop_columns(["task", "number"])
    )


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    rows = rows.sort_by("leader")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    block = pa.array([memoryview(sink.getvalue())], pa.binary())
    return pa.record_batch({"category": rows["category"][:1], "block": block})


def join_blocks(
    queries: Mapping[CategoryGroup, DataFrame],
    targets: Mapping[CategoryGroup, DataFrame],
    min_runs: int = 1,
) -> DataFrame:
    """Join each query block to every target block in the same category, without a shuffle.

    Each group's targets are split across at least ``min_runs`` tasks, given that many partitions.
    """

    def join_group(group: CategoryGroup) -> DataFrame:
        num_runs = math.ceil(targets[group].rdd.getNumPartitions() / TARGETS_PER_TASK)
        # Spark streams the left side of this join and buffers one partition of the right.
        streamed_df = (
            targets[group].toDF("category", "targets").coalesce(max(num_runs, min_runs))
        )
        buffered_df = (
            queries[group].toDF("category", "queries").hint("shuffle_replicate_nl")
        )
        return streamed_df.join(buffered_df, "category").select("queries", "targets")

    return reduce(DataFrame.union, map(join_group, queries))


def deserialize_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the query and target batches of each ``join_blocks`` row, each sorted by ``leader``."""
    for batch in batches:
        for block_pair in zip(batch["queries"], batch["targets"], strict=True):
            yield [
                pa.ipc.open_stream(block.as_buffer()).read_next_batch()
                for block in block_pair
            ]

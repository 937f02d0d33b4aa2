"""Partition a join on cells into tiles: blocks of queries and targets that fit in one task.

Each row has a ``category``, ``is_query``, a unique ``key``, a ``vector`` and ``cells``, a sorted
array of ``cell * BANDS + band`` codes. A query and a target in the same category must be compared
if they share a cell in which their bands sum to less than ``BANDS``.

Small cells are grouped into bundles, so a vector is shuffled once for all its cells in a bundle.
Each side of a bundle is ordered by band and salted into blocks of bounded size, and only blocks
with compatible bands form tiles. This spreads a hot cell across many tasks. Vectors are never
broadcast or collected.
"""

import json
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.functions.columns import evaluate_once
from shelfwise.functions.sparse import lengths_to_offsets
from shelfwise.operators.skew import broadcast_if_small, lookup_join

BANDS = 8
TILE_KEY = ("task", "category", "bundle", "tile")

# Number of vector entries a task holds for each side of the join.
TILE_ENTRIES = 2_000_000

# Approximate memory overhead of a row's keys and metadata, measured in vector entries.
ROW_OVERHEAD = 16
MAX_TASKS = 200_000

# Highest average replication factor at which vectors are still worth shuffling.
MAX_REPLICATION = 4

_ROWS_PER_STEP = 512


def total_load() -> Column:
    """Aggregate the shuffle size in vector entries, assuming one copy of each row per cell."""
    return F.sum(row_load() * F.size("cells"))


def row_load() -> Column:
    """Return the size of one copy of a row, measured in vector entries."""
    return vectors.entry_count("vector").cast("long") + ROW_OVERHEAD


def copies_too_often(
    loads: Mapping[str, int], sizes: Mapping[str, int], tile_entries: int
) -> bool:
    """Check if bundling exceeds ``MAX_REPLICATION``. ``sizes`` is each category's ``row_load``."""
    replicated_sizes = (
        min(load, sizes[c] * math.ceil(load / tile_entries))
        for c, load in loads.items()
    )
    return sum(replicated_sizes) > MAX_REPLICATION * sum(sizes.values())


def tile(
    df: DataFrame,
    loads: Mapping[str, int],
    tile_entries: int = TILE_ENTRIES,
    only_own_cells: bool = False,
) -> DataFrame:
    """Replicate rows to their tiles. ``loads`` maps each included category to its ``total_load``.

    A tile's task processes the cells where ``cell % bundles == bundle``. Tiles are compute-bound,
    so they are partitioned by task ID and never coalesced by data size.
    With ``only_own_cells``, intended for cells without bands, each copy keeps only the cells in
    its bundle, and those cells count towards its load.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    combined_load = sum(loads.values())
    bundle_load = min(tile_entries, combined_load // parallelism + 1)
    bundle_ranges, total_bundles = {}, 0
    for category, load in loads.items():
        bundle_ranges[category] = [total_bundles, max(math.ceil(load / bundle_load), 1)]
        total_bundles = sum(bundle_ranges[category])

    bundle_range = F.from_json(
        F.lit(json.dumps(bundle_ranges)), "map<string, array<bigint>>"
    )[F.col("category")]
    bundled_df = df.filter(F.col("category").isin(*bundle_ranges)).withColumns(
        {"first_tile": bundle_range[0], "bundles": bundle_range[1], "load": row_load()}
    )
    if only_own_cells:
        bundled_df = bundled_df.withColumn("cells", F.explode(_cells_by_bundle()))
        code = F.col("cells")[0] % (F.col("bundles") * BANDS)
        bundled_df = bundled_df.withColumns(
            {"code": code, "load": row_load() + F.size("cells")}
        )
    else:
        bundled_df = bundled_df.withColumn("code", F.explode(_min_band_by_bundle()))
    bundled_df = bundled_df.withColumn("bundle", F.expr(f"code div {BANDS}"))
    bundled_df = bundled_df.withColumn("band", (F.col("code") % BANDS).cast("int"))
    band_loads_df = bundled_df.groupBy("category", "bundle").agg(
        _cumulative_band_loads(True), _cumulative_band_loads(False)
    )
    bundled_df = lookup_join(
        bundled_df,
        broadcast_if_small(band_loads_df, total_bundles, 300),
        ["category", "bundle"],
    )

    num_tasks = min(
        max(total_bundles, 1),
        2 * parallelism + combined_load // TILE_ENTRIES,
        MAX_TASKS,
    )
    return (
        bundled_df.withColumn("query_block", _blocks(True, tile_entries))
        .withColumn("target_block", _blocks(False, tile_entries))
        .withColumn(
            "tile", F.expr(f"query_block * (1 + targets[{BANDS}]) + target_block")
        )
        .withColumn(
            "task",
            F.pmod(F.expr("first_tile + bundle + hash(tile)"), num_tasks).cast("int"),
        )
        .select(*TILE_KEY, "bundles", *df.drop("category").columns)
        .repartitionById(num_tasks, "task")
    )


def _cells_by_bundle() -> Column:
    def group_chunk(cells: pa.Array, bundles: pa.Array) -> pa.Array:
        codes = cells.flatten().to_numpy()
        counts = cells.value_lengths().to_numpy()
        row_ids = np.repeat(np.arange(len(cells)), counts)
        group_keys = row_ids << 32 | codes // BANDS % np.repeat(
            bundles.to_numpy(), counts
        )
        order = np.argsort(group_keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        grouped_codes = pa.ListArray.from_arrays(
            np.append(group_starts, len(codes)), codes[order]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(group_starts, lengths_to_offsets(counts)), grouped_codes
        )

    @F.arrow_udf("array<array<int>>")
    def group_by_bundle(cells: pa.Array, bundles: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + _ROWS_PER_STEP)
            for start in range(0, len(cells) or 1, _ROWS_PER_STEP)
        )
        return pa.concat_arrays(
            [group_chunk(cells[chunk], bundles[chunk]) for chunk in chunks]
        )

    return group_by_bundle("cells", "bundles")


def _min_band_by_bundle() -> Column:
    def keep_first_per_bundle(codes: Column) -> Column:
        def is_first_in_bundle(code: Column, index: Column) -> Column:
            return (index == 0) | (F.get(codes, index - 1) < code - code % BANDS)

        return F.filter(codes, is_first_in_bundle)

    return evaluate_once(
        F.expr(f"sort_array(transform(cells, code -> code % (bundles * {BANDS})))"),
        keep_first_per_bundle,
    )


def _side_name(is_query: bool) -> str:
    return "queries" if is_query else "targets"


def _cumulative_band_loads(is_query: bool) -> Column:
    """Aggregate one side's load into exclusive prefix sums by band, followed by the total."""
    prefix_sums = (
        f"sum(if(is_query = {is_query} AND band < {n}, load, 0))"
        for n in range(BANDS + 1)
    )
    return F.expr(f"array({', '.join(prefix_sums)})").alias(_side_name(is_query))


def _blocks(is_query: bool, tile_entries: int) -> Column:
    """Explode to a row's salted block on its own side, or all blocks it must join on the other."""
    offsets_col = _side_name(is_query)
    salted_offset = f"{offsets_col}[band] + pmod(xxhash64(key), {offsets_col}[band + 1] - {offsets_col}[band])"
    eligible_load = f"{offsets_col}[{BANDS} - band]"
    return F.expr(f"""explode(CASE
            WHEN is_query = {is_query} THEN array(({salted_offset}) div {tile_entries})
            WHEN {eligible_load} > 0 THEN sequence(0, ({eligible_load} - 1) div {tile_entries})
        END)""")

"""Similarity matching between the distinct vectors of two tables.

Vectors are L2-normalized and deduplicated first, so a million users who reviewed only the best
seller become one query. The distinct vectors are then joined on their cells and scored: in shuffled
``tiles`` when the replication factor is low, and otherwise in ``blocks``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import DISTANCE_DECIMALS
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed, bind_scratch_scope
from shelfwise.search import blocks, tiles
from shelfwise.search.blocks import deserialize_block_pairs
from shelfwise.search.copies import deduplicate_vectors
from shelfwise.search.members import persist_members
from shelfwise.search.methods import SearchMethod
from shelfwise.search.running import TopKBuffer
from shelfwise.search.scoring import (
    PairDotProducts,
    DotProductMatrix,
    compute_dense_products_by_cell,
    compute_products_by_cell,
    compute_pruned_products,
)

SIDES = ("query", "target")
UNLIMITED_DEPTH = 2**62

# Cosines this close can round to the same distance, so pruning bounds include this tolerance.
COSINE_TOLERANCE = 4e-6

# The join is imbalanced if the targets have over this many times as many entries as the queries.
_SIZE_IMBALANCE_RATIO = 4

_SIDE_FIELDS = ("key", "leader", "copies", "tag")
_PAIRS_PER_BATCH = 10_000
_PAIRS_PER_MERGE = 1_000_000


@dataclass(frozen=True)
class Matches:
    """Pairs of distinct vectors within the distance threshold, and the ids of those vectors.

    ``pairs``: category, depth, distance, ``place`` (a lower bound on the zero-based rank), and the
    ``key``, ``leader`` (minimum id) and ``copies`` (id count) of the ``query_`` and ``target_``
    sides.
    ``members``: category, id and key for each side.
    ``distinct``: one row per key, with its vector.
    ``most_copies``: the maximum number of ids sharing a key, for each side.
    ``target_followers``: the number of duplicate target ids, excluding each key's ``leader``.
    """

    pairs: DataFrame
    members: dict[str, DataFrame]
    distinct: DataFrame
    most_copies: dict[str, int]
    target_followers: int

    def ids(self, side: str) -> DataFrame:
        """Return ``(category, <side>_key, <side>_id)`` for the "query" or "target" side."""
        ids = self.members[side].select("category", "key", "id")
        return ids.toDF("category", f"{side}_key", f"{side}_id")


class _JoinSide:
    """One side of the join: ``members``, ``distinct`` vectors with cells, and size statistics."""

    def __init__(self, members: DataFrame, distinct: DataFrame) -> None:
        self.members, self.distinct = members, distinct
        stats = (
            distinct.groupBy("category", F.spark_partition_id())
            .agg(
                tiles.total_load().alias("load"),
                F.sum(tiles.row_load()).alias("size"),
                F.max("copies").alias("copies"),
                F.sum(F.col("copies") - 1).alias("followers"),
            )
            .groupBy("category")
            .agg(
                F.sum("load").alias("load"),
                F.sum("size").alias("size"),
                F.max("size").alias("peak"),
                F.max("copies").alias("copies"),
                F.sum("followers").alias("followers"),
            )
            .collect()
        )
        self.loads, self.sizes, self.peaks = (
            {row.category: row[name] for row in stats if row.category is not None}
            for name in ("load", "size", "peak")
        )
        self.most_copies = max((row.copies for row in stats), default=0)
        self.followers = sum(row.followers for row in stats)


class VectorIndex:
    """An index of ``(category, id, vector)`` targets, built once for any number of searches.

    If ``is_reused`` is false, targets much larger than the queries are not persisted as blocks.
    """

    def __init__(
        self,
        targets: DataFrame,
        max_distance: float,
        method: SearchMethod,
        tag: Column | None = None,
        is_reused: bool = True,
    ) -> None:
        if max_distance <= 0 or _min_cosine(max_distance) <= 0:
            raise ValueError(
                f"The cut-off must lie between 0 and sqrt(2), not {max_distance}: from sqrt(2) on, "
                "vectors with nothing in common would match."
            )
        self._max_distance = max_distance
        self._tile_entries = method.tile_entries
        self._is_dense = method.has_dense_cells
        self._is_reused = is_reused
        targets = targets.withColumn("depth", F.lit(0))
        self._members = persist_members(
            _with_side_flag(targets, is_query=False), {}, self._is_dense
        )
        cells = method.cells(self._members.rows, _min_cosine(max_distance))
        self._placement = {"cells": cells, "buckets": method.buckets()}
        if tag is not None:
            self._placement["tag"] = tag
        self._lock = Lock()
        self._placed = None
        self._packed = None
        self._rows = None
        # The first search may run in a short-lived batch scope, which the targets must outlive.
        self._merge_targets = bind_scratch_scope(deduplicate_vectors)

    def _queries(self, df: DataFrame) -> _JoinSide:
        members = persist_members(
            _with_side_flag(df, is_query=True), self._placement, self._is_dense
        )
        return _JoinSide(members.ids, deduplicate_vectors(*members))

    def _targets(self) -> _JoinSide:
        """Prepare the target side lazily, so it runs in parallel with the first query side."""
        with self._lock:
            if self._placed is None:
                distinct = self._merge_targets(*self._members).withColumns(
                    self._placement
                )
                self._placed = _JoinSide(self._members.ids, distinct)
        return self._placed

    def _target_rows(self, targets: _JoinSide) -> DataFrame:
        """Return the targets with their cells, checkpointing them on the first tiled search."""
        with self._lock:
            if self._rows is None:
                self._rows = checkpointed(targets.distinct)
        return self._rows

    def _paired_blocks(self, queries: _JoinSide, targets: _JoinSide) -> DataFrame:
        """Join query blocks to target blocks, packing the targets on first use."""
        layout = blocks.assign_category_groups(targets.sizes), self._tile_entries

        def pack(
            side: _JoinSide, **options: int
        ) -> dict[blocks.CategoryGroup, DataFrame]:
            return blocks.pack(
                side.distinct, side.sizes, *layout, peaks=side.peaks, **options
            )

        parallelism = queries.distinct.sparkSession.sparkContext.defaultParallelism
        max_persist_size = max(
            self._tile_entries, _SIZE_IMBALANCE_RATIO * sum(queries.sizes.values())
        )
        if (
            not self._is_reused
            and (target_size := sum(targets.sizes.values())) > max_persist_size
        ):
            streamed_targets = pack(targets, min_tasks=parallelism, is_reused=False)
            # Each run emits its own top-k results, so it needs enough targets to fill a task.
            num_runs = min(parallelism, target_size // tiles.TILE_ENTRIES + 1)
            return blocks.join_blocks(
                pack(queries), streamed_targets, min_runs=num_runs
            )
        with self._lock:
            if self._packed is None:
                self._packed = pack(targets)
        return blocks.join_blocks(
            pack(queries, min_tasks=parallelism, is_reused=False), self._packed
        )

    def match(self, df: DataFrame, only_connecting: bool = False) -> Matches:
        """Match a table of queries against the index. See ``match_vectors``."""
        side_builders = [bind_scratch_scope(lambda: self._queries(df)), self._targets]
        queries, targets = run_in_parallel(
            df.sparkSession, lambda build: build(), side_builders
        )
        distinct = queries.distinct.union(targets.distinct)
        loads = {
            c: n + targets.loads[c]
            for c, n in queries.loads.items()
            if c in targets.loads
        }
        if self._is_dense:
            # A query may be replicated to most bundles, so only target load sets the bundle count.
            loads = {category: targets.loads[category] for category in loads}
        sizes = {
            category: queries.sizes[category] + targets.sizes[category]
            for category in loads
        }
        if not self._is_dense and tiles.copies_too_often(
            loads, sizes, self._tile_entries
        ):
            block_pairs = self._paired_blocks(queries, targets)
            schema = _pair_schema(distinct)
            pairs = _score_blocks(
                block_pairs, schema, self._max_distance, only_connecting
            )
        else:
            distinct = queries.distinct.union(self._target_rows(targets))
            tiled = tiles.tile(
                distinct, loads, self._tile_entries, only_own_cells=self._is_dense
            )
            pairs = _score_tiles(
                tiled, self._max_distance, only_connecting, self._is_dense
            )
        return Matches(
            pairs,
            {"query": queries.members, "target": targets.members},
            distinct,
            {"query": queries.most_copies, "target": targets.most_copies},
            targets.followers,
        )


def match_vectors(
    queries: DataFrame,
    targets: DataFrame,
    max_distance: float,
    method: SearchMethod,
    only_connecting: bool = False,
    tag: Column | None = None,
) -> Matches:
    """Match two tables of ``(category, id, vector)`` within each category.

    An optional ``depth`` column gives the number of nearest targets each query needs. With
    ``only_connecting``, pairs whose endpoints are already connected by other pairs are pruned.
    ``tag`` is computed from each normalized ``vector`` and attached to the distinct vectors and to
    both sides of each pair.
    """
    index = VectorIndex(targets, max_distance, method, tag, is_reused=False)
    return index.match(queries, only_connecting)


def _min_cosine(max_distance: float | np.ndarray) -> float | np.ndarray:
    return 1 - max_distance**2 / 2 - COSINE_TOLERANCE


def _with_side_flag(df: DataFrame, is_query: bool) -> DataFrame:
    depth = F.col("depth") if "depth" in df.columns else F.lit(UNLIMITED_DEPTH)
    side_columns = [
        F.lit(is_query).alias("is_query"),
        depth.cast("long").alias("depth"),
    ]
    return df.select(*side_columns, "category", "id", "vector")


def _pair_schema(df: DataFrame) -> str:
    dtypes = dict(df.dtypes)
    fields = [
        f"{side}_{f} {dtypes[f]}" for side in SIDES for f in _SIDE_FIELDS if f in dtypes
    ]
    return f"category string, depth bigint, {', '.join(fields)}, distance double, place bigint"


def _score_tiles(
    tiled: DataFrame, max_distance: float, only_connecting: bool, is_dense: bool
) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        queries = tile.filter(tile["is_query"])
        targets = tile.filter(pc.invert(tile["is_query"])).sort_by("leader")
        products = (
            compute_dense_products_by_cell if is_dense else compute_products_by_cell
        )(queries, targets)
        pairs = _find_close_pairs(
            queries, targets, products, max_distance, only_connecting
        )
        if is_dense:
            pairs = _merge_top_k_across_cells(pairs, queries["depth"].to_numpy())
        yield from _build_pair_batches(queries, targets, pairs)

    return tiled.groupBy(*tiles.TILE_KEY).applyInArrow(score, _pair_schema(tiled))


def _score_blocks(
    block_pairs: DataFrame, schema: str, max_distance: float, only_connecting: bool
) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[bytes, TopKBuffer] = {}
        for queries, targets in deserialize_block_pairs(batches):
            if (block_key := queries["key"][0].as_py()) not in buffers:
                buffers[block_key] = TopKBuffer(queries, max_distance)
            products = compute_pruned_products(
                queries, targets, _min_cosine(buffers[block_key].reach)
            )
            pairs = _find_close_pairs(
                queries, targets, products, max_distance, only_connecting
            )
            if (depths := queries["depth"].to_numpy()).min() < targets.num_rows:
                pairs = _merge_top_k_across_cells(pairs, depths)
            output = _build_pair_batches(queries, targets, pairs)
            yield from (
                buffers[block_key].add(output)
                if depths.min() < UNLIMITED_DEPTH
                else output
            )
        for buffer in buffers.values():
            yield from buffer.release()

    return block_pairs.mapInArrow(score, schema)


def _build_pair_batches(
    queries: pa.RecordBatch, targets: pa.RecordBatch, pairs: Iterator[list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    fields = [name for name in _SIDE_FIELDS if name in queries.schema.names]
    for query, target, distance, rank in _coalesce_batches(pairs):
        yield pa.record_batch(
            {name: queries[name].take(query) for name in ("category", "depth")}
            | {f"query_{name}": queries[name].take(query) for name in fields}
            | {f"target_{name}": targets[name].take(target) for name in fields}
            | {"distance": distance, "place": rank}
        )


def _find_close_pairs(
    queries: pa.RecordBatch,
    targets: pa.RecordBatch,
    products: Iterator[DotProductMatrix | PairDotProducts],
    max_distance: float,
    only_connecting: bool,
) -> Iterator[list[np.ndarray]]:
    """Yield the query row index, target row index, distance and rank of a tile's matching pairs."""
    if not (queries.num_rows and targets.num_rows):
        return
    depths = queries["depth"].to_numpy()
    labels = np.arange(targets.num_rows)
    bucket_columns = (side["buckets"] for side in (queries, targets))
    buckets = [
        np.asarray(col.flatten()).reshape(len(col), -1) for col in bucket_columns
    ]
    for chunk in products:
        query_rows, target_rows, cosines = chunk
        min_cosines, max_depth = _min_cosine(max_distance), depths[query_rows].max()
        if cosines.max() <= min_cosines:
            continue
        if isinstance(chunk, PairDotProducts):
            cosines *= (buckets[0][query_rows] == buckets[1][target_rows]).any(axis=1)
            query, target, cosine = (values[cosines > min_cosines] for values in chunk)
        else:
            cosines *= (buckets[0][query_rows, None] == buckets[1][target_rows]).any(
                axis=2
            )
            if max_depth < len(target_rows):
                kth_cosines = np.partition(cosines, -max_depth, axis=1)[:, [-max_depth]]
                min_cosines = np.maximum(min_cosines, kth_cosines - COSINE_TOLERANCE)
            row, column = np.divmod(
                np.flatnonzero(cosines > min_cosines), len(target_rows)
            )
            query, target, cosine = (
                query_rows[row],
                target_rows[column],
                cosines[row, column],
            )
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0)).round(DISTANCE_DECIMALS)
        rank = np.empty(len(query), np.int64)
        rank[np.lexsort((distance, query))] = np.arange(len(query)) - np.searchsorted(
            query, query
        )
        selected = np.flatnonzero((distance < max_distance) & (rank < depths[query]))
        if only_connecting:
            selected = selected[
                _select_spanning_pairs(query[selected], target[selected], labels)
            ]
        yield [values[selected] for values in (query, target, distance, rank)]


def _merge_top_k_across_cells(
    chunks: Iterator[list[np.ndarray]], depths: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Re-rank pairs across cells and keep each query's top ``depth`` per merged batch."""
    for query, target, distance, _ in _coalesce_batches(chunks, _PAIRS_PER_MERGE):
        order = np.lexsort((target, distance, query))
        query, target, distance = query[order], target[order], distance[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        selected = np.flatnonzero(rank < depths[query])
        for indices in np.split(
            selected, range(_PAIRS_PER_BATCH, len(selected), _PAIRS_PER_BATCH)
        ):
            yield [values[indices] for values in (query, target, distance, rank)]


def _select_spanning_pairs(
    query: np.ndarray, target: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the indices of a subset of pairs that preserves the connected components.

    Targets with the same label are already connected, so a query needs an edge to only one of
    them. ``labels`` is updated in place for subsequent calls.
    """
    _, selected = np.unique(query * len(labels) + labels[target], return_index=True)
    query = query[selected]
    label = labels[target[selected]]
    merged = np.arange(len(labels))
    np.minimum.at(merged, label, label[np.searchsorted(query, query)])
    labels[:] = merged[labels]
    return selected


def _coalesce_batches(
    chunks: Iterator[list[np.ndarray]], batch_size: int = _PAIRS_PER_BATCH
) -> Iterator[list[np.ndarray]]:
    """Concatenate small chunks of pairs to amortize Arrow's per-batch overhead."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk[0])) >= batch_size:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]

"""Per-tile scoring: dot products between the queries and targets in each cell."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.functions.sparse import SparseRows, lengths_to_offsets, spans
from shelfwise.search.tiles import BANDS

CHUNK_CELLS = 2**19

# Features present in more than this fraction of a cell's targets go into a dense matrix.
COMMON_FEATURE_FRACTION = 1 / 16

# Added to pairs that belong to an earlier cell, pushing their score far below any valid score.
DUPLICATE_PAIR_PENALTY = -1e30

# Upper bounds are computed in float32; this tolerance covers the rounding error.
_BOUND_TOLERANCE = 2e-4
_SKETCH_CELLS = 2**24

# Matrix multiplication is faster once the candidate pairs exceed both this count and fraction.
_CROWD_PAIRS, _CROWD_SHARE = 4096, 1 / 32

_WAITING_PAIRS = 2**19
_ENTRIES_PER_STEP = 2**17


class DotProductMatrix(NamedTuple):
    """A matrix of dot products with the sorted row indices of its queries and targets."""

    queries: np.ndarray
    targets: np.ndarray
    scores: np.ndarray


class PairDotProducts(NamedTuple):
    """Dot products of individual row pairs, sorted by query and then by target."""

    queries: np.ndarray
    targets: np.ndarray
    scores: np.ndarray


def compute_products_by_cell(
    queries: pa.RecordBatch, targets: pa.RecordBatch
) -> Iterator[DotProductMatrix]:
    """Yield a tile's dot products by cell. A pair's score is valid only in its first shared cell.

    Each earlier shared cell acts as an extra feature that adds ``DUPLICATE_PAIR_PENALTY``.
    """
    if not (queries.num_rows and targets.num_rows):
        return
    width = max(
        batch["vector"].field("size").to_numpy().max() for batch in (queries, targets)
    )
    query_rows = _append_cell_features(queries, width, DUPLICATE_PAIR_PENALTY)
    query_cells = _group_rows_by_cell(queries)
    target_rows = _append_cell_features(targets, width, 1.0)
    target_cells = _group_rows_by_cell(targets)
    total_width = max(query_rows.width, target_rows.width)
    for cell in query_cells.keys() & target_cells.keys():
        query_ids = query_cells[cell]
        target_ids = target_cells[cell]
        block = target_rows.take(target_ids)._replace(width=total_width)
        block = block.keep(block.indices < width + cell)
        for chunk, scores in _compute_dot_products(query_rows, query_ids, block):
            yield DotProductMatrix(chunk, target_ids, scores)


def compute_pruned_products(
    queries: pa.RecordBatch, targets: pa.RecordBatch, threshold: float | np.ndarray
) -> Iterator[DotProductMatrix | PairDotProducts]:
    """Score each pair of unit vectors that shares a cell and exceeds ``threshold`` exactly once.

    Low-dimensional sketches give an upper bound on each dot product, and the few remaining
    candidates are scored pairwise. If many remain, as in a cluster of similar vectors, the rest of
    the cell falls back to matrix multiplication. ``threshold`` is a scalar or one value per query.
    """
    width = max(
        batch["vector"].field("size").to_numpy().max() for batch in (queries, targets)
    )
    query_sketches, target_sketches = _build_sketches(
        queries, targets, np.mean(threshold)
    )
    thresholds = np.broadcast_to(threshold - _BOUND_TOLERANCE, queries.num_rows).astype(
        np.float32
    )
    query_rows = _append_cell_features(queries, width, DUPLICATE_PAIR_PENALTY)
    target_rows = _append_cell_features(targets, width, 1.0)
    target_rows = target_rows._replace(width=max(query_rows.width, target_rows.width))
    pending, pending_count = [], 0
    for cell, query_ids, target_ids in _iter_cell_candidates(queries, targets):
        matrix = target_sketches.take(target_ids, axis=0).T
        chunk_size = max(32, CHUNK_CELLS // max(matrix.shape))
        for start in range(0, len(query_ids), chunk_size):
            chunk = query_ids[start : start + chunk_size]
            bounds = query_sketches.take(chunk, axis=0) @ matrix
            (candidates,) = (bounds > thresholds.take(chunk)[:, None]).ravel().nonzero()
            if len(candidates) > max(_CROWD_PAIRS, _CROWD_SHARE * bounds.size):
                sorted_target_ids = np.sort(target_ids)
                block = target_rows.take(sorted_target_ids)
                block = block.keep(block.indices < width + cell)
                for chunk, scores in _compute_dot_products(
                    query_rows, np.sort(query_ids[start:]), block
                ):
                    yield DotProductMatrix(chunk, sorted_target_ids, scores)
                break
            if len(candidates):
                row, column = np.divmod(candidates, len(target_ids))
                pending.append(
                    (cell, chunk[row] * targets.num_rows + target_ids[column])
                )
                if (pending_count := pending_count + len(candidates)) >= _WAITING_PAIRS:
                    yield _score_candidate_pairs(
                        query_rows, target_rows, width, pending
                    )
                    pending, pending_count = [], 0
    if pending:
        yield _score_candidate_pairs(query_rows, target_rows, width, pending)


def _build_sketches(
    queries: pa.RecordBatch, targets: pa.RecordBatch, threshold: float
) -> list[np.ndarray]:
    """Build query and target sketches holding each vector's L2 norm per feature group.

    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on that of their vectors.
    For unrelated vectors it is roughly the product of their L1 norms divided by the group count,
    which is chosen to bring that value to a third of the threshold.
    """
    sides = [SparseRows.from_arrow(batch["vector"]) for batch in (queries, targets)]
    noise = np.prod([np.nansum(np.abs(rows.values)) / rows.height for rows in sides])
    max_groups = _SKETCH_CELLS // max(rows.height for rows in sides)
    num_groups = int(max(min(3 * noise / threshold, max_groups, 1024), 128))
    sketches = [np.zeros((rows.height, num_groups), np.float32) for rows in sides]
    for rows, sketch in zip(sides, sketches, strict=True):
        squares = np.square(rows.values, dtype=np.float32)
        np.add.at(
            sketch.reshape(-1),
            rows.owners * num_groups + rows.indices % num_groups,
            squares,
        )
        np.sqrt(sketch, out=sketch)
    return sketches


def _iter_cell_candidates(
    queries: pa.RecordBatch, targets: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield cells in ascending order with rows that may first pair there, splitting large cells."""
    band_matrices = [_build_band_matrix(batch) for batch in (queries, targets)]
    query_cells, target_cells = map(_sort_cell_rows_by_band, band_matrices)
    for cell in sorted(query_cells.keys() & target_cells.keys()):
        (query_ids, query_bands), (target_ids, target_bands) = (
            query_cells[cell],
            target_cells[cell],
        )
        num_chunks = min(
            1 + len(query_ids) * len(target_ids) // _CROWD_PAIRS, BANDS // 2
        )
        chunk_size = (
            len(query_ids)
            if query_bands[0] == query_bands[-1]
            else len(query_ids) // num_chunks + 1
        )
        for start in range(0, len(query_ids), chunk_size):
            eligible_targets = target_ids[
                : target_bands.searchsorted(BANDS - query_bands[start])
            ]
            for block in _exclude_seen_pairs(
                band_matrices,
                cell,
                query_ids[start : start + chunk_size],
                eligible_targets,
            ):
                yield cell, *block


def _build_band_matrix(batch: pa.RecordBatch) -> SparseRows:
    """Build a sparse row-by-cell matrix of band numbers."""
    cells, bands = np.divmod(batch["cells"].flatten().to_numpy(), BANDS)
    offsets = lengths_to_offsets(batch["cells"].value_lengths().to_numpy())
    return SparseRows(offsets, cells, bands, int(cells.max(initial=0)) + 1)


def _sort_cell_rows_by_band(
    bands: SparseRows,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each cell to its row indices and their bands, sorted by band."""
    sort_keys = np.sort(
        (bands.indices.astype(np.int64) * BANDS + bands.values) << 32 | bands.owners
    )
    row_ids, (cells, sorted_bands) = sort_keys & 2**32 - 1, np.divmod(
        sort_keys >> 32, BANDS
    )
    boundaries = [*np.flatnonzero(np.diff(cells, prepend=-1)).tolist(), len(cells)]
    return {
        int(cells[a]): (row_ids[a:b], sorted_bands[a:b])
        for a, b in pairwise(boundaries)
    }


def _exclude_seen_pairs(
    band_matrices: list[SparseRows], cell: int, queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Skip large blocks of pairs that share an earlier cell, to avoid rescoring dense clusters."""
    stack = [(queries, targets)]
    while stack:
        queries, targets = block = stack.pop()
        if (num_pairs := len(queries) * len(targets)) > 8 * _CROWD_PAIRS:
            block_bands = [
                matrix.take(row_ids)
                for matrix, row_ids in zip(band_matrices, block, strict=True)
            ]
            shared_counts = np.prod(
                [np.bincount(rows.indices)[:cell] for rows in block_bands], axis=0
            )
            if shared_counts.max(initial=0) > num_pairs / 4:
                seen = [
                    rows.owners[rows.indices == shared_counts.argmax()]
                    for rows in block_bands
                ]
                stack.append((np.delete(queries, seen[0]), targets))
                stack.append((queries[seen[0]], np.delete(targets, seen[1])))
                continue
        if num_pairs:
            yield block


def _score_candidate_pairs(
    queries: SparseRows,
    targets: SparseRows,
    width: int,
    candidates: list[tuple[int, np.ndarray]],
) -> PairDotProducts:
    """Deduplicate candidate pairs and score each for the first cell that produced it."""
    cells, pair_codes = zip(*candidates, strict=True)
    unique_pairs, first_indices = np.unique(
        np.concatenate(pair_codes), return_index=True
    )
    feature_limits = width + np.repeat(cells, list(map(len, pair_codes)))[first_indices]
    query, target = np.divmod(unique_pairs, targets.height)
    return PairDotProducts(
        query,
        target,
        compute_pair_products(queries, targets, query, target, feature_limits),
    )


def compute_pair_products(
    queries: SparseRows,
    targets: SparseRows,
    query: np.ndarray,
    target: np.ndarray,
    feature_limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute dot products of pairs sorted by ``query``, using features below each pair's limit."""
    width = max(queries.width, targets.width)
    is_first = np.diff(query, prepend=-1) > 0
    unique_queries = query[is_first]
    slots = np.cumsum(is_first) - 1
    buffer = np.zeros((max(1, CHUNK_CELLS // width), width))
    chunk_ids = (
        slots // len(buffer) + np.cumsum(targets.lengths[target]) // _ENTRIES_PER_STEP
    )
    scores = np.empty(len(query))
    flat_buffer = buffer.reshape(-1)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(query)]
    ):
        left = queries.take(unique_queries[slots[start] : slots[stop - 1] + 1])
        right = targets.take(target[start:stop])
        filled_indices = left.owners * width + left.indices
        flat_buffer[filled_indices] = left.values
        row_offsets = np.repeat(
            (slots[start:stop] - slots[start]) * width, right.lengths
        )
        weights = right.values
        if feature_limits is not None:
            weights = weights * (
                right.indices < np.repeat(feature_limits[start:stop], right.lengths)
            )
        scores[start:stop] = right.row_sums(
            flat_buffer.take(row_offsets + right.indices) * weights
        )
        flat_buffer[filled_indices] = 0.0
    return scores


def compute_dense_products_by_cell(
    queries: pa.RecordBatch, targets: pa.RecordBatch
) -> Iterator[DotProductMatrix]:
    """Yield dense dot products by cell. Assumes one cell per target, so no pair is duplicated."""
    if not (queries.num_rows and targets.num_rows):
        return
    left, right = (
        SparseRows.from_arrow(batch["vector"]).dense() for batch in (queries, targets)
    )
    query_cells = _group_rows_by_cell(queries)
    target_cells = _group_rows_by_cell(targets)
    for cell in query_cells.keys() & target_cells.keys():
        query_ids = query_cells[cell]
        target_ids = target_cells[cell]
        matrix = right[target_ids].T
        chunk_size = max(32, CHUNK_CELLS // max(matrix.shape))
        for chunk in np.split(query_ids, range(chunk_size, len(query_ids), chunk_size)):
            yield DotProductMatrix(chunk, target_ids, left[chunk] @ matrix)


def _flatten_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened cell IDs and the number of cells per row."""
    return (
        batch["cells"].flatten().to_numpy() // BANDS,
        batch["cells"].value_lengths().to_numpy(),
    )


def _append_cell_features(
    batch: pa.RecordBatch, width: int, weight: float
) -> SparseRows:
    """Append each row's cells to its vector as extra features, starting at index ``width``."""
    rows = SparseRows.from_arrow(batch["vector"])
    cells, counts = _flatten_cells(batch)
    row_ends = np.repeat(rows.offsets[1:], counts)
    return SparseRows(
        rows.offsets + lengths_to_offsets(counts),
        np.insert(rows.indices, row_ends, width + cells),
        np.insert(rows.values, row_ends, weight),
        int(width + cells.max(initial=0)) + 1,
    )


def _group_rows_by_cell(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    cells, counts = _flatten_cells(batch)
    bundle_entries = np.flatnonzero(
        cells % batch["bundles"][0].as_py() == batch["bundle"][0].as_py()
    )
    bundle_entries = bundle_entries[np.argsort(cells[bundle_entries], kind="stable")]
    cell_ids, group_starts = np.unique(cells[bundle_entries], return_index=True)
    grouped_row_ids = np.split(
        np.repeat(np.arange(batch.num_rows), counts)[bundle_entries], group_starts[1:]
    )
    return dict(zip(cell_ids.tolist(), grouped_row_ids, strict=True))


def _compute_dot_products(
    queries: SparseRows, chosen: np.ndarray, targets: SparseRows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score common features by dense matrix multiplication and rare ones via posting lists."""
    order = np.argsort(targets.indices)
    group_starts = np.flatnonzero(np.diff(targets.indices[order], prepend=-1))
    features = targets.indices[order[group_starts]]
    frequencies = np.diff(group_starts, append=len(order))
    is_common = frequencies > COMMON_FEATURE_FRACTION * targets.height
    columns, posting_starts, posting_counts = np.zeros((3, targets.width), np.int32)
    columns[features] = np.cumsum(is_common) * is_common
    posting_starts[features], posting_counts[features] = (
        group_starts,
        frequencies * ~is_common,
    )

    def densify_common_features(rows: SparseRows) -> np.ndarray:
        compact = rows._replace(
            indices=columns[rows.indices], width=is_common.sum() + 1
        )
        return compact.dense()[:, 1:]

    matrix = densify_common_features(targets).T
    target_ids = targets.owners
    chunk_size = max(32, CHUNK_CELLS // max(matrix.shape))
    for chunk in np.split(chosen, range(chunk_size, len(chosen), chunk_size)):
        block = queries.take(chunk)
        scores = densify_common_features(block) @ matrix
        rare_entries = np.flatnonzero(posting_counts[block.indices])
        match_counts = posting_counts[block.indices[rare_entries]]
        postings = order[
            spans(posting_starts[block.indices[rare_entries]], match_counts)
        ]
        np.add.at(
            scores.reshape(-1),
            np.repeat(block.owners[rare_entries] * targets.height, match_counts)
            + target_ids[postings],
            np.repeat(block.values[rare_entries], match_counts)
            * targets.values[postings],
        )
        yield chunk, scores

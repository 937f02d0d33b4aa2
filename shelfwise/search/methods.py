"""Candidate generation methods for similarity search.

A method assigns each vector a list of *cells* (blocking keys). A pair is scored if it shares a
cell, regardless of partitioning. Every method reports exact distances for the pairs it finds.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.functions.sampling import SEED
from shelfwise.functions.sparse import SparseRows, lengths_to_offsets
from shelfwise.operators import lsh
from shelfwise.operators.ranking import LIST_LENGTH, top_k
from shelfwise.operators.tfidf import NUM_FEATURES
from shelfwise.search.tiles import BANDS, TILE_ENTRIES

logger = logging.getLogger(__name__)

# Measured recall must exceed the requested recall by this many standard errors.
_STANDARD_ERRORS = 3

_TARGETS_PER_STEP = 1024


@dataclass(frozen=True, kw_only=True)
class SearchMethod(ABC):
    """Base class for search methods. ``tile_entries`` sets task size without affecting results."""

    tile_entries: int = TILE_ENTRIES

    # Whether the vectors are dense and each target has one cell, which allows a cheaper layout.
    has_dense_cells: ClassVar[bool] = False

    @abstractmethod
    def cells(self, targets: DataFrame, min_cosine: float) -> Column:
        """Compute ``cells`` (see ``tiles``) from a row's normalized ``vector`` and ``is_query``."""

    def buckets(self) -> Column:
        """Return a bucket array per ``vector``. A pair must share a bucket at the same index."""
        return F.array(F.lit(0))


def _build_cell_lists(
    selected: SparseRows, cells: np.ndarray, bands: np.ndarray | int = 0
) -> pa.Array:
    codes = cells * BANDS + bands
    sorted_codes = selected._replace(indices=codes).sorted_by(codes).indices
    return pa.ListArray.from_arrays(selected.offsets, sorted_codes.astype(np.int32))


@dataclass(frozen=True)
class ExactSearch(SearchMethod):
    """Exact all-pairs search using prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

    Features are ordered globally by descending mean squared weight. If f is the first feature two
    vectors share, their cosine is at most the product of their suffix norms from f. A vector's
    cells are therefore the features where its suffix norm still exceeds the threshold, and its band
    in each cell is that suffix norm, quantized.
    """

    def cells(self, targets: DataFrame, min_cosine: float) -> Column:
        # One row per feature, so the vector width bounds what is collected to the driver.
        by_feature = targets.select(vectors.entries("vector")).groupBy("feature")
        mean_squares = by_feature.agg(
            F.avg(F.col("weight") * F.col("weight"))
        ).toArrow()
        features, weights = (column.to_numpy() for column in mean_squares)

        @F.arrow_udf("array<int>")
        def assign_prefix_cells(batch: pa.Array) -> pa.Array:
            block = SparseRows.from_arrow(batch)
            ranks = np.full(max(block.width, features.max(initial=0) + 1), -1)
            ranks[features[np.argsort(-weights, kind="stable")]] = np.arange(
                len(features)
            )
            block = block.keep(ranks[block.indices] >= 0)
            block = block.sorted_by(ranks[block.indices])
            cumsum = lengths_to_offsets(block.values**2)
            suffix_sq_norms = (
                np.repeat(cumsum[block.offsets[1:]], block.lengths) - cumsum[:-1]
            )
            in_prefix = suffix_sq_norms > min_cosine**2
            bands = np.log(suffix_sq_norms[in_prefix]) / np.log(min_cosine**2) * BANDS
            prefix = block.keep(in_prefix)
            return _build_cell_lists(
                prefix, ranks[prefix.indices], bands.astype(int).clip(0, BANDS - 1)
            )

        return assign_prefix_cells("vector")


@dataclass(frozen=True)
class ProjectionSearch(ExactSearch):
    """Finds exactly the pairs that share an ``lsh.lsh_buckets`` bucket in at least one hash table.

    With the defaults, recall is about 2/3 at the distance threshold and higher for closer pairs.
    The buckets are too coarse to use as join keys, so they filter the exact search's candidates.
    """

    bucket_length: float = lsh.BUCKET_LENGTH
    num_tables: int = lsh.NUM_TABLES
    seed: int = SEED
    width: int = NUM_FEATURES

    def buckets(self) -> Column:
        directions = lsh.directions(self.num_tables, self.seed, self.width)
        return lsh.buckets_of(vectors.project("vector", directions), self.bucket_length)


@dataclass(frozen=True)
class SignatureSearch(SearchMethod):
    """Approximate search for pairs that share one of their top ``effort`` features by weight.

    A few terms account for most of a TF-IDF vector's norm, so nearly all close pairs share one of
    them. The seed breaks ties between equal weights.
    """

    effort: int = 6
    seed: int = SEED

    def cells(self, targets: DataFrame, min_cosine: float) -> Column:
        signature_size, seed = self.effort, self.seed

        @F.arrow_udf("array<int>")
        def assign_signature_cells(batch: pa.Array) -> pa.Array:
            block = SparseRows.from_arrow(batch)
            weight_desc_key = ((1 - block.values) * (2**19 - 1)).astype(np.int64)
            tiebreakers = np.random.default_rng(seed).integers(2**20, size=block.width)
            block = block.sorted_by(weight_desc_key << 20 | tiebreakers[block.indices])
            top_features = block.keep(block.places < signature_size)
            return _build_cell_lists(top_features, top_features.indices)

        return assign_signature_cells("vector")


@dataclass(frozen=True)
class CentroidSearch(SearchMethod):
    """Inverted file (IVF) search for dense vectors, with the probe count tuned to ``recall``.

    Each target is assigned to one of ``centres`` k-means cells. The centroids are trained for
    ``rounds`` iterations on ``rows_per_centre`` targets each, sampled by a seeded hash. Up to
    ``held_out`` other targets are compared with all targets to estimate how many cells a query must
    probe to reach ``recall`` on its ``list_length`` nearest neighbors. This recall is an average
    over queries distributed like the targets. Every cell is probed if there are too few neighbors
    for a reliable estimate, or if ``recall`` is 1.

    Clustered embeddings need few probes, while unclustered ones need most cells. Setting ``probes``
    fixes the probe count and skips calibration, so there is no recall guarantee.
    """

    centres: int = 1024
    probes: int | None = None
    rows_per_centre: int = 32
    rounds: int = 8
    seed: int = SEED
    recall: float = 0.99
    held_out: int = 1000
    list_length: int = LIST_LENGTH

    has_dense_cells: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1:
            raise ValueError(
                f"The recall must be above 0 and at most 1, not {self.recall}."
            )

    def cells(self, targets: DataFrame, min_cosine: float) -> Column:
        distinct = targets.select("key", "category", "vector").dropDuplicates(["key"])
        train, holdout = self._draw(distinct)
        centroids = self._fit(_to_dense_matrix(train))
        probes = self.probes or self._enough_probes(
            distinct, holdout, centroids, min_cosine
        )

        @F.arrow_udf("array<int>")
        def assign_centroid_cells(batch: pa.Array, is_query: pa.Array) -> pa.Array:
            counts = np.where(is_query.to_numpy(zero_copy_only=False), probes, 1)
            points = SparseRows.from_arrow(batch).dense()
            return _find_nearest_cells(
                points, centroids.reshape(len(centroids), points.shape[1]), counts
            )

        return assign_centroid_cells("vector", "is_query")

    def _draw(self, distinct: DataFrame) -> tuple[pa.Table, pa.Table]:
        """Sample training and holdout targets. The holdout is at most a quarter of the sample."""
        max_holdout = 0 if self.probes else self.held_out
        shuffled = distinct.orderBy(F.xxhash64("key", F.lit(self.seed)), "key")
        sample = shuffled.limit(
            self.centres * self.rows_per_centre + max_holdout
        ).toArrow()
        train_size = len(sample) - min(max_holdout, len(sample) // 4)
        return sample[:train_size], sample[train_size:]

    def _enough_probes(
        self,
        distinct: DataFrame,
        holdout: pa.Table,
        centroids: np.ndarray,
        min_cosine: float,
    ) -> int:
        required_probes = np.sort(
            _count_required_probes(
                distinct, holdout, centroids, min_cosine, self.list_length
            )
        )
        expected_hits = self.recall * len(required_probes)
        cutoff = int(
            expected_hits
            + _STANDARD_ERRORS * np.sqrt(expected_hits * (1 - self.recall))
        )
        probes = (
            int(required_probes[cutoff])
            if cutoff < len(required_probes)
            else len(centroids)
        )
        logger.info(
            "Searching %d of %d cells, which hold %d of the %d neighbours of held-out vectors.",
            probes,
            len(centroids),
            np.count_nonzero(required_probes <= probes),
            len(required_probes),
        )
        return probes

    def _fit(self, points: np.ndarray) -> np.ndarray:
        centroids = points[: self.centres]
        for _ in range(self.rounds):
            sums = np.zeros_like(centroids)
            for point in points:
                sums[np.argmax(centroids @ point)] += point
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        return centroids


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Return each point's nearest cells, preallocating the output as each may have hundreds."""
    offsets = lengths_to_offsets(np.minimum(counts, len(centroids)))
    cells = np.empty(offsets[-1], np.int32)
    for point, (start, stop) in zip(points, pairwise(offsets), strict=True):
        nearest = np.argsort(-(centroids @ point), kind="stable")[: stop - start]
        cells[start:stop] = np.sort(nearest) * BANDS
    return pa.ListArray.from_arrays(offsets, cells)


def _to_dense_matrix(table: pa.Table) -> np.ndarray:
    return SparseRows.from_arrow(table["vector"].combine_chunks()).dense()


def _count_required_probes(
    targets: DataFrame,
    holdout: pa.Table,
    centroids: np.ndarray,
    min_cosine: float,
    k: int,
) -> np.ndarray:
    """Count the probes needed to find each of the ``k`` true neighbors of each holdout target."""
    if not len(holdout):
        return np.empty(0, np.int64)
    points = _to_dense_matrix(holdout)
    categories = holdout["category"].unique()
    point_category = pc.index_in(holdout["category"], categories).to_numpy()

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cosines = np.full((len(points), k + 1), -1.0)
        cells = np.zeros(cosines.shape, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _TARGETS_PER_STEP):
                chunk = batch.slice(start, _TARGETS_PER_STEP)
                block = SparseRows.from_arrow(chunk["vector"]).dense().T
                category = (
                    pc.index_in(chunk["category"], categories).fill_null(-1).to_numpy()
                )
                scores = np.where(
                    point_category[:, None] == category, points @ block, -1.0
                )
                target_cells = np.broadcast_to(
                    np.argmax(centroids @ block, axis=0), scores.shape
                )
                cosines, cells = np.hstack([cosines, scores]), np.hstack(
                    [cells, target_cells]
                )
                top_idx = np.argpartition(-cosines, k, axis=1)[:, : k + 1]
                cosines, cells = (
                    np.take_along_axis(m, top_idx, axis=1) for m in (cosines, cells)
                )
        hits = np.nonzero(cosines > min_cosine)
        yield pa.record_batch(
            {"point": hits[0], "cell": cells[hits], "cosine": cosines[hits]}
        )

    candidates = targets.mapInArrow(
        find_partition_top_k, "point bigint, cell bigint, cosine double"
    )
    # Drop rank 1, which is the holdout target's self-match.
    neighbors = top_k(candidates, ["point"], [F.desc("cosine"), "cell"], k + 1).filter(
        "rank > 1"
    )
    point, cell = (
        column.to_numpy() for column in neighbors.select("point", "cell").toArrow()
    )
    probe_order = np.argsort(-(points @ centroids.T), axis=1, kind="stable")
    return np.argsort(probe_order, axis=1)[point, cell] + 1

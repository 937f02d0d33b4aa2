"""Tests for search over stored blocks: shuffle behavior and results against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.search import blocks, neighbors, scoring, tiles
from shelfwise.search.matching import VectorIndex
from shelfwise.search.methods import ExactSearch, ProjectionSearch, SignatureSearch
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table
from tests.helpers import assert_rows, get_physical_plan, collect_rows

USERS = make_vector_clusters("u", 240, seed=1)
ITEMS = make_vector_clusters("i", 180, seed=2)


@pytest.fixture
def sides(spark):
    return make_vector_table(spark, USERS), make_vector_table(spark, ITEMS)


def test_multi_cell_vectors_are_stored_once_and_matched_without_shuffle(
    sides, monkeypatch
):
    pack_results, original_pack = [], blocks.pack

    def spy_pack(*args, **kwargs):
        pack_results.append(original_pack(*args, **kwargs))
        return pack_results[-1]

    monkeypatch.setattr(blocks, "pack", spy_pack)
    index = VectorIndex(sides[1], 1.0, ExactSearch(tile_entries=1000))
    matches = index.match(sides[0])
    assert "Exchange" not in get_physical_plan(matches.pairs)
    assert_rows(
        neighbors.flatten_pairs(matches), brute_force.find_close_pairs(USERS, ITEMS)
    )
    packed_blocks = [
        block
        for side in pack_results
        for df in side.values()
        for _, block in collect_rows(df)
    ]
    assert (
        sum(len(pa.ipc.open_stream(b).read_all()) for b in packed_blocks)
        == matches.distinct.count()
    )
    index.match(sides[0])
    assert len(pack_results) == 3


@pytest.mark.parametrize(
    "method",
    [SignatureSearch(tile_entries=900), ProjectionSearch(0.004, 3, tile_entries=900)],
)
def test_blocks_in_single_storage_group_match_tiled_search(sides, method, monkeypatch):
    monkeypatch.setattr(blocks, "SHELVES", 1)
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: False)
    expected_rows = collect_rows(neighbors.nearest(*sides, method=method))
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    assert_rows(neighbors.nearest(*sides, method=method), expected_rows)


def test_block_search_returns_no_duplicate_pairs_for_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    rng = random.Random(1)
    cluster = {
        ("A", f"i{n}"): {
            feature: rng.uniform(1, 4) for feature in [*rng.sample(range(9), 6), 9 + n]
        }
        for n in range(700)
    }
    expected_rows = brute_force.top(
        brute_force.drop_self_pairs(brute_force.find_close_pairs(cluster, cluster))
    )
    assert_rows(
        neighbors.find_nearest_excluding_self(make_vector_table(spark, cluster)),
        expected_rows,
    )


@pytest.mark.parametrize("crowd_pairs", [20, 10**9])
def test_pruning_does_not_drop_or_duplicate_matches(monkeypatch, crowd_pairs):
    monkeypatch.setattr(scoring, "_CROWD_PAIRS", crowd_pairs)
    monkeypatch.setattr(scoring, "_WAITING_PAIRS", 500)
    rng = np.random.default_rng(2)
    nonzero_probs = np.where(np.arange(900) % 100 == 50, 0.7, 0.01)
    points = rng.uniform(-0.3, 1, (300, 900)) * (rng.random((300, 900)) < nonzero_probs)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [
        {
            "vector": {"size": 900, "indices": indices, "values": point[indices]},
            "cells": indices * tiles.BANDS,
        }
        for point, indices in zip(points, map(np.flatnonzero, points), strict=True)
    ]
    block = pa.RecordBatch.from_pylist(rows)
    actual = np.zeros((300, 300))
    for queries, targets, scores in scoring.compute_pruned_products(block, block, 0.5):
        pair_indices = (
            np.ix_(queries, targets) if scores.ndim == 2 else (queries, targets)
        )
        actual[pair_indices] += scores * (scores > 0.5)
    cosines = points @ points.T
    np.testing.assert_allclose(actual, cosines * (cosines > 0.5))
